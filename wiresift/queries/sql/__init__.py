"""DuckDB SQL reference implementations of the queries with exact results, using views named after the tables.

The statements favor readability and correctness over performance. A ``-- uses: a, b`` directive on the first line
declares the other SQL files that a statement depends on.
"""

from importlib import resources

USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
