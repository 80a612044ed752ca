"""Reference SQL specs that define the expected result of each query.

Each package keeps its specs in its `sql` folder, in DuckDB's dialect and written for clarity rather
than scale. The tests compare every query against its spec. A spec can depend on other specs, which
it declares in a line such as `-- uses: readings, daily_closes`.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _find_sql_files()


def build_spec_sql(name: str) -> str:
    """Build a spec's SQL with its dependencies inlined as CTEs, so it reads only input tables."""
    sql_files = _find_sql_files()
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(spec_name: str) -> None:
        sql = sql_files[spec_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                add_with_dependencies(dependency.strip())
        sql_by_name.setdefault(spec_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{spec_name} AS (\n{sql})" for spec_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
