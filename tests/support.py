"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from beatbook.operators.bounded import create_small_df
from beatbook.schemas import COORDINATES, TABLE_SCHEMAS

LOADED_AT = datetime(2026, 4, 1, tzinfo=UTC)

_DEFAULTS = {
    "month": "2026-01",
    "reported_by": "North",
    "falls_within": "North",
    "crime_type": "Burglary",
    "ingested_at": LOADED_AT,
    "checked_at": LOADED_AT,
}


def get_column_names(table: str) -> list[str]:
    return [field.split()[0] for field in TABLE_SCHEMAS[table].split(", ")]


def fill_row_defaults(table: str, rows: list[dict]) -> list[dict]:
    """Fill partial rows with defaults to match the table schema. The first column defaults to the row number."""
    columns = get_column_names(table)
    filled_rows = []
    for row_number, row in enumerate(rows, start=1):
        row = {columns[0]: row_number, **_DEFAULTS, **row}
        row.setdefault("source_month", row["month"])
        row.update(
            {
                name: Decimal(str(row[name]))
                for name in COORDINATES
                if row.get(name) is not None
            }
        )
        filled_rows.append({name: row.get(name) for name in columns})
    return filled_rows


def create_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return create_small_df(
        spark,
        [tuple(row.values()) for row in fill_row_defaults(table, rows)],
        TABLE_SCHEMAS[table],
    )


def write_tables(spark, data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_input_df(spark, table, tables.get(table, [])).toArrow(),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates small floating-point differences."""
    rows = result if isinstance(result, list) else to_dicts(result)
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]

    def sort_key(row: tuple):
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ], floats

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and types match, then compare the rows with `assert_rows_equal`."""
    assert found.schema.names == expected.schema.names
    assert found.schema.types == expected.schema.types
    assert_rows_equal(found, expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
