"""Brute-force reference implementations of some corpus queries in DuckDB SQL, for the tests to compare against."""

from pathlib import Path


def get_sql_definition(query_name: str) -> str:
    """Return the reference SQL for a query. The statement reads its input tables by name."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
