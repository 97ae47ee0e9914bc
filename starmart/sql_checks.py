"""Reference SQL statements that the tests use to verify the Spark queries.

Each package keeps one DuckDB statement per result in its ``sql`` folder. A statement reads the
exported tables, and may reference another statement's result by its file stem.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem."""
    sql_files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def get_sql(name: str) -> str:
    """Return the named statement with its dependencies resolved."""
    return with_dependencies(statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
