"""Independent DuckDB SQL implementations of selected queries, for cross-checking results on a single machine.

Each is stored next to this module as ``<query name>.sql`` and reads the tables through views of the same names.
"""

from __future__ import annotations

from importlib.resources import files

# CTEs shared by several queries, in dependency order.
SHARED_CTES = ("decoded_packets", "ordered_packets", "export_lines", "flow_cells")


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def list_sql_queries() -> list[str]:
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(set(names) - set(SHARED_CTES))


def build_statement(query_name: str) -> str:
    """Return a query's SQL as a single statement, prepending the shared CTEs it references."""
    sql = _text(query_name)
    for cte_name in reversed(SHARED_CTES):
        if cte_name in sql:
            sql = f"WITH {cte_name} AS (\n{_text(cte_name)})\nSELECT * FROM (\n{sql})"
    return sql
