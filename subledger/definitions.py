"""Reference SQL definitions, in the DuckDB dialect, for jobs with exact results.

The `sql` directory next to a job's code defines its expected output, written for clarity rather
than performance. The tests compare each job against its definition. A file can declare
dependencies on other files in a first line of the form `-- uses: one, another`.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether `name` has a reference SQL definition."""
    return name in _files()


def get_definition(name: str) -> str:
    """Build a self-contained query for `name` over views named after the raw tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
