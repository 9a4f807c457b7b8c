"""Reference query definitions in plain DuckDB SQL, used as documentation and in tests.

Each definition is a file named after its result, in the `sql` directory next to the query. It references
raw tables and other definitions by name, and `build_query` prepends those definitions as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained SQL query that computes `name` from the raw tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table_name
        for table_name in _TABLE_NAME_PATTERN.findall(_load_sql_files()[name])
        if has_definition(table_name)
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
