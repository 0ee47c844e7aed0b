"""Independent reference queries in DuckDB SQL, run against views named after the tables.

``sql/<query>.sql`` implements one query. An optional first line such as ``-- with: examples`` lists
its dependencies in ``sql/shared``, which are prepended as common table expressions (CTEs).
"""

from importlib.resources import files

HEADER = "-- with:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (entry.name for entry in (files(__package__) / "sql").iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a query, including its shared CTEs."""
    sql = _read_sql(name)
    if not sql.startswith(HEADER):
        return sql
    header, body = sql.split("\n", 1)
    cte_names = header.removeprefix(HEADER).replace(",", " ").split()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(f'shared/{cte_name}')})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _read_sql(name):
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
