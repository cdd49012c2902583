"""Exactly-once streaming sinks for the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from beatbook.operators.bounded import collect_small
from beatbook.sources.scratch import stored_for_now
from beatbook.sources.warehouse import Draft, Warehouse

BatchWriter = Callable[[DataFrame], Sequence[Draft]]
# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]

AVAILABLE_NOW: Trigger = {"availableNow": True}


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that publishes the output of `write_batch` for each micro-batch.

    The batch ID is committed with the data, so a batch that Spark replays after a failure is not
    applied twice. The checkpoint is stored in the warehouse because the two are only valid together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.progress(name, -1)
        if batch_id > last_committed_id:
            warehouse.publish(write_batch(batch_df), {name: batch_id})
        elif batch_id == last_committed_id:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {name} is behind its table, so it was lost or replaced."
            )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    ).start()


def publish_snapshots(
    agg_df: DataFrame, warehouse: Warehouse, table: str, trigger: Trigger
) -> StreamingQuery:
    """Sync a small streaming aggregate to a table by overwriting the table after each micro-batch."""
    return publish_batches(
        agg_df,
        warehouse,
        table,
        lambda df: [warehouse.write(table, df)],
        "complete",
        trigger,
    )


def publish_upserts(
    agg_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert a large streaming aggregate into a table by `key`, rewriting only the affected `month` partitions."""

    def upsert_batch(batch_df: DataFrame) -> list[Draft]:
        with stored_for_now(batch_df, warehouse.spark) as updates_df:
            merged_df, months = updates_df, []
            if table in warehouse.tables:
                months = get_nearby_months(updates_df)
                merged_df = null_safe_anti_join(
                    warehouse.read(table, months), updates_df, key
                ).union(updates_df)
            return [
                warehouse.write(
                    table, merged_df.hint("rebalance", "month"), by_month="month"
                ).replacing(months)
            ]

    return publish_batches(agg_df, warehouse, table, upsert_batch, "update", trigger)


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left by micro-batch appends. The table's stream must be stopped first."""
    month_column = warehouse.month_column(table)
    df = warehouse.read(table).hint(
        "rebalance", *([month_column] if month_column else [])
    )
    warehouse.publish([warehouse.write(table, df, month_column)])


def get_nearby_months(df: DataFrame, distance: int = 0) -> list[date]:
    """Return the months within `distance` of any row's `month`, the only partitions relevant to the batch."""
    offsets = (
        df.select("month")
        .distinct()
        .withColumn("shift", expr(f"explode(sequence(-{distance}, {distance}))"))
    )
    nearby_months = offsets.selectExpr("add_months(month, shift) AS month").distinct()
    return [row.month for row in collect_small(nearby_months, "months")]


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no matching join key in `right_df`, treating nulls as equal."""
    return left_df.join(
        right_df,
        [left_df[name].eqNullSafe(right_df[name]) for name in key],
        "left_anti",
    )
