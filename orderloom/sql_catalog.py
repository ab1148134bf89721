"""Reference SQL implementations of the exact reports, which the tests use to cross-check results.

Each ``sql/<name>.sql`` file in a package holds one DuckDB query. It references the raw tables as
``raw_orders`` and so on, and the results of other SQL files by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def stated_tables() -> dict[str, str]:
    """Return the query in each SQL file, keyed by the name of the table it defines."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_build_order(name: str) -> list[str]:
    """Return a table's transitive dependencies in topological order, followed by the table itself."""
    deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(stated_tables()[name])
        if table in stated_tables()
    ]
    return list(
        dict.fromkeys(
            [
                *[
                    upstream
                    for table in deps
                    for upstream in resolve_build_order(table)
                ],
                name,
            ]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a single query that computes a table from the raw tables, inlining its dependencies as CTEs."""
    ctes = [
        f"{table} AS (\n{stated_tables()[table]})"
        for table in resolve_build_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
