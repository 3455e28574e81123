"""Read and write small control files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """List a subfolder's non-hidden entries in sorted order; empty if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def address_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry, which is independent of the session."""
        return self._files.makeQualified(self._path(name)).toString()

    def size_of(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        target_path = self._path(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another run has written {target_path.toString()}")

    def _path(self, name: str):
        return self._new_path(self._root, name)
