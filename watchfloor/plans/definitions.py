"""DuckDB reference queries used to independently verify the results of the Spark jobs.

Each ``.sql`` file contains one SELECT over the input tables. It may declare dependencies on other files in its first
line: ``-- uses: a, b``. Timestamps are returned as timezone-naive UTC.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition(name: str) -> str:
    """Return the named reference query, including its dependencies."""
    return with_dependencies(_read_definition(name))


def with_dependencies(query: str) -> str:
    """Prepend a query's transitive dependencies as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _parse_dependencies(query)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(_read_definition(name))
        pending += dependencies[name]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_definition(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_definition(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"There is no SQL definition of {name}")


def _parse_dependencies(query: str) -> list[str]:
    first_line = query.partition("\n")[0]
    return (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
