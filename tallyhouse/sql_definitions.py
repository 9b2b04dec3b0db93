"""Reference SQL definitions that the tests compare query results against.

Each package keeps them in its ``sql`` directory, one relation per file. They target DuckDB with
its time zone set to UTC, read views named after the tables in a data folder, and favor obvious
correctness over performance. A definition may reference others by file name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)", re.IGNORECASE)


def load_definition(name: str) -> str:
    """Load the named definition as a single statement that depends only on base tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text())


def prepend_dependencies(statement: str) -> str:
    """Prepend the definitions that a statement references as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in dependencies:
                body = _SQL_FILES[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
