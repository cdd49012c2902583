"""Incrementally maintain a table of each crime's current status from batches of outcome updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from beatbook.operators.bounded import broadcast_if_small, collect_small
from beatbook.sources.scratch import stored_for_now
from beatbook.sources.warehouse import Draft, Warehouse

CASE_STATUS = "case_status"

_COLUMNS = (
    "crime_id",
    "outcome_id",
    "month",
    "falls_within",
    "outcome_type",
    "first_month",
)
_UPDATE_STRUCT = "struct(month, outcome_id, falls_within, outcome_type)"


def merge_latest_outcomes(warehouse: Warehouse, outcomes_df: DataFrame) -> DataFrame:
    """Upsert a batch of outcome fact rows into `case_status`, creating it if needed, and return the table.

    The merge takes the latest outcome and earliest month across existing and incoming rows. It is therefore
    idempotent and order-independent, and a late-arriving update never overwrites a newer one.
    Only crimes in the batch are merged, and only `first_month` partitions with changed rows are rewritten.
    """
    updates_df = outcomes_df.filter("crime_id IS NOT NULL").withColumnRenamed(
        "id", "outcome_id"
    )
    batch_df = updates_df.groupBy("crime_id").agg(
        expr(f"max({_UPDATE_STRUCT}) AS latest"), expr("min(month) AS first_month")
    )
    if CASE_STATUS not in warehouse.tables:
        warehouse.publish([_write_case_status(warehouse, _flatten_statuses(batch_df))])
        return warehouse.read(CASE_STATUS)

    with (
        stored_for_now(batch_df, warehouse.spark) as materialized_df,
        stored_for_now(
            _get_changed_statuses(materialized_df, warehouse.read(CASE_STATUS)),
            warehouse.spark,
        ) as changed_df,
    ):
        affected_months_df = (
            changed_df.selectExpr("explode(array(first_month, old_first_month))")
            .dropna()
            .distinct()
        )
        if months := [
            month for (month,) in collect_small(affected_months_df, "months")
        ]:
            changed_ids_df = broadcast_if_small(changed_df.select("crime_id"))
            unchanged_df = warehouse.read(CASE_STATUS, months).join(
                changed_ids_df, "crime_id", "left_anti"
            )
            warehouse.publish(
                [
                    _write_case_status(
                        warehouse, unchanged_df.union(_flatten_statuses(changed_df))
                    ).replacing(months)
                ]
            )
    return warehouse.read(CASE_STATUS)


def _get_changed_statuses(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the merged status of each new or changed crime, with its previous partition in `old_first_month`."""
    matched_df = existing_df.join(
        broadcast_if_small(batch_df.select("crime_id")), "crime_id", "left_semi"
    )
    matched_df = matched_df.selectExpr(
        "crime_id", f"{_UPDATE_STRUCT} AS old", "first_month AS old_first_month"
    )
    merge_exprs = {
        "latest": greatest("latest", "old"),
        "first_month": least("first_month", "old_first_month"),
    }
    merged_df = batch_df.join(matched_df, "crime_id", "left").withColumns(merge_exprs)
    return merged_df.filter(
        "NOT (latest <=> old AND first_month <=> old_first_month)"
    ).drop("old")


def _flatten_statuses(statuses_df: DataFrame) -> DataFrame:
    return statuses_df.select("crime_id", "latest.*", "first_month").select(*_COLUMNS)


def _write_case_status(warehouse: Warehouse, df: DataFrame) -> Draft:
    return warehouse.write(
        CASE_STATUS, df.hint("rebalance", "first_month"), by_month="first_month"
    )
