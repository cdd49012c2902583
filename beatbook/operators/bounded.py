"""Size-checked helpers for moving small results between Spark and the Python driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, collect_list, count, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect an inherently small result, such as one row per month. Raises above `max_rows` instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}.")
    return rows


def small_array_subquery(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> Column:
    """Return a single column as an array-valued scalar subquery, with the same size check as `collect_small`."""
    size_error = raise_error(f"Expected at most {max_rows:,} {description}.")
    array_expr = when(count("*") > max_rows, size_error).otherwise(
        collect_list(*df.columns)
    )
    return df.limit(max_rows + 1).agg(array_expr).scalar()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Eagerly evaluate a join side and broadcast it if it has at most `max_rows`; otherwise leave it to a shuffle join."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))
