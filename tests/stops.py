"""Fault injection for simulating a job crash during a table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from subledger.sources.folders import Folder
from subledger.sources.stored import StoredTable


@contextmanager
def inject_write_failure(table: str, committed: bool) -> Iterator[None]:
    """Fail the first write to the table directory named `table` and assert that the job raises.

    Data files are always written; `committed` controls whether the version file is written too.
    """
    original_write = StoredTable._write

    def raise_failure(*_):
        raise RuntimeError("stopped by the test")

    def write_and_fail(self, *args):
        if not self.path.endswith(f"/{table}"):
            return original_write(self, *args)
        if not committed:
            monkeypatch.setattr(Folder, "create_text", raise_failure)
        original_write(self, *args)
        return raise_failure()

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(StoredTable, "_write", write_and_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
