"""Reference SQL definitions of job outputs, stored in ``.sql`` files next to the job code.

The statements run on DuckDB over the raw tables and favor clarity over scalability. A statement
can reference another by its file name. The tests compare each job with the statement of the same
name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _load_statements():
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def is_defined(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_statements()


def inline_dependencies(statement: str) -> str:
    """Return ``statement`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def get_definition_sql(name: str) -> str:
    """Return the SQL for ``name`` with dependencies inlined, so it only needs the raw tables."""
    return inline_dependencies(_load_statements()[name])
