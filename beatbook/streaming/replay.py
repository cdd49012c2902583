"""Replay stored tables through a streaming job, to backfill its output or test checkpoint recovery."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from beatbook.sources.scratch import create_temp_folder


def replay(
    tables: Sequence[DataFrame], order_expr: str, deliveries: int = 2
) -> Iterator[list[DataFrame]]:
    """Replay all rows of the tables into file streams in `deliveries` batches, yielding the streams after each.

    Each batch covers an equal-width range of `order_expr`, a non-null integer SQL expression. A job that
    is run to completion after every yield reads each subsequent batch by restarting from its checkpoint.
    """
    spark = tables[0].sparkSession
    sources = [(table, create_temp_folder(spark, "feed")) for table in tables]
    streams = [
        spark.readStream.schema(table.schema).parquet(source_dir)
        for table, source_dir in sources
    ]
    order_col = expr(order_expr)
    min_value, max_value = (
        tables[0]
        .agg(F.min(order_col).alias("first"), F.max(order_col).alias("last"))
        .fillna(0)
        .first()
    )
    boundaries = [
        min_value + (max_value - min_value) * i // deliveries
        for i in range(1, deliveries)
    ]
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        for table, source_dir in sources:
            batch = (
                table if lower_bound is None else table.filter(order_col > lower_bound)
            )
            batch = (
                batch if upper_bound is None else batch.filter(order_col <= upper_bound)
            )
            batch.write.mode("append").parquet(source_dir)
        yield streams
