"""Load the equivalent SQL for corpus queries that can be expressed in SQL."""

from importlib import resources


def load_equivalent_sql(query_name: str) -> str:
    """Return the query's DuckDB SQL over the source tables, written for clarity, not scale."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
