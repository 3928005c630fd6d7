"""Reference SQL definitions of the jobs over the source tables, in the DuckDB dialect.

Definitions are stored in the `sql` folder next to each job's code. They specify a job's expected
output regardless of scale, and the tests compare the Spark jobs against them. A first line of
`-- uses: a, b` includes other definitions as CTEs with those names.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _collect_with_dependencies(name: str, queries: dict[str, str]) -> None:
    """Recursively add a definition's dependencies to `queries`, followed by the definition itself."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"Expected one SQL definition named {name!r}, found {len(paths)}"
        )
    sql = paths[0].read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        directive, sql = sql.split("\n", 1)
        for dependency in directive.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_with_dependencies(dependency.strip(), queries)
    queries.setdefault(name, sql.strip())


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    queries: dict[str, str] = {}
    _collect_with_dependencies(name, queries)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
