"""Streaming jobs over raw crimes and raw outcome updates.

Rows can arrive months late and must not be dropped, so there are no watermarks. Spark's state store is
therefore used only for aggregates. Jobs that need unbounded row-level state look it up in their own
month-partitioned table, which does not need to fit on the executors and has no hot partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from beatbook.functions.dates import month_index
from beatbook.jobs.parallel import run_concurrently
from beatbook.operators.bounded import broadcast_if_small
from beatbook.operators.skew import salted_inner_join
from beatbook.plans.facts import fct_crimes, fct_outcomes
from beatbook.plans.marts import crimes_by_lsoa_latlong_month
from beatbook.sources.scratch import stored_for_now
from beatbook.sources.warehouse import Draft, Warehouse
from beatbook.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    get_nearby_months,
    publish_batches,
    publish_upserts,
    null_safe_anti_join,
)

AREA_MONTH_COUNTS = "live_area_month_counts"
DISTINCT_OUTCOMES = "distinct_outcomes"
OUTCOME_MATCHES = "crime_outcome_matches"
MAX_LAG_MONTHS = 12

_MATCH_STATE_TABLE = "crime_outcome_match_memory"


def follow_area_month_counts(
    raw_crimes: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert into `live_area_month_counts` so that it matches the area-month mart of all crimes received so far."""
    counts = crimes_by_lsoa_latlong_month(fct_crimes(raw_crimes))
    return publish_upserts(
        counts, warehouse, AREA_MONTH_COUNTS, ["lsoa_code", "month"], trigger
    )


def follow_distinct_outcomes(
    raw_outcomes: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append outcomes to `distinct_outcomes`, deduplicated across batches by crime ID, month and outcome type."""

    def stage_batch(batch: DataFrame) -> list[Draft]:
        new_df = batch.distinct()
        if DISTINCT_OUTCOMES in warehouse.tables:
            new_df = null_safe_anti_join(
                new_df,
                warehouse.read(DISTINCT_OUTCOMES, get_nearby_months(batch)),
                new_df.columns,
            )
        return [
            warehouse.write(
                DISTINCT_OUTCOMES, new_df.hint("rebalance", "month"), by_month="month"
            ).appending()
        ]

    updates = (
        fct_outcomes(raw_outcomes)
        .filter("crime_id IS NOT NULL")
        .select("crime_id", "month", "outcome_type")
    )
    return publish_batches(
        updates, warehouse, DISTINCT_OUTCOMES, stage_batch, trigger=trigger
    )


def follow_crime_outcome_matches(
    raw_crimes: DataFrame,
    raw_outcomes: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join crimes to outcome updates 0 to 12 months later on crime ID, appending to `crime_outcome_matches`.

    Each pair is written exactly once, by the batch in which the second of its two rows arrives.
    State for nearby months is read once per batch and filtered to the batch's crime IDs before the join.
    """

    def stage_matches(new_df: DataFrame) -> Draft:
        flagged_df = new_df.withColumn("is_new", lit(True))
        if _MATCH_STATE_TABLE not in warehouse.tables:
            return warehouse.write(
                OUTCOME_MATCHES, _join_new_pairs(flagged_df, has_old=False)
            )
        state_df = warehouse.read(
            _MATCH_STATE_TABLE, get_nearby_months(new_df, MAX_LAG_MONTHS)
        )
        candidates_df = state_df.join(
            broadcast_if_small(new_df.select("crime_id").distinct()),
            "crime_id",
            "left_semi",
        )
        with stored_for_now(
            candidates_df.withColumn("is_new", lit(False)), warehouse.spark
        ) as old_df:
            return warehouse.write(
                OUTCOME_MATCHES,
                _join_new_pairs(flagged_df.unionByName(old_df), has_old=True),
            )

    def stage_batch(batch: DataFrame) -> list[Draft]:
        with stored_for_now(batch, warehouse.spark) as new_df:
            stage_state = partial(
                warehouse.write,
                _MATCH_STATE_TABLE,
                new_df.hint("rebalance", "month"),
                by_month="month",
            )
            return [
                draft.appending()
                for draft in run_concurrently(
                    warehouse.spark, [stage_state, partial(stage_matches, new_df)]
                )
            ]

    crimes = fct_crimes(raw_crimes).selectExpr(
        "true AS is_crime", "id", "crime_id", "crime_type AS kind", "month"
    )
    outcomes = fct_outcomes(raw_outcomes).selectExpr(
        "false", "id", "crime_id", "outcome_type", "month"
    )
    events = crimes.union(outcomes).filter("crime_id IS NOT NULL")
    return publish_batches(
        events, warehouse, OUTCOME_MATCHES, stage_batch, trigger=trigger
    )


def _join_new_pairs(events: DataFrame, has_old: bool) -> DataFrame:
    """Return pairs with at least one new row. The join key excludes old-old pairs and rows over a calendar year apart."""
    crimes = events.filter("is_crime").selectExpr(
        "crime_id",
        "id AS crime_row_id",
        "kind AS crime_type",
        "month AS reported",
        "year(month) AS year",
        "is_new",
    )
    outcomes = events.filter("NOT is_crime").selectExpr(
        "crime_id",
        "id AS outcome_row_id",
        "kind AS outcome_type",
        "month AS updated",
        "is_new",
    )
    outcomes = outcomes.withColumn(
        "year", expr("explode(array(year(updated) - 1, year(updated)))")
    )
    if has_old:
        outcomes = outcomes.withColumn(
            "is_new", expr("explode(if(is_new, array(true, false), array(true)))")
        )
    return (
        salted_inner_join(
            crimes,
            outcomes,
            "crime_id",
            "crime_row_id",
            "outcome_row_id",
            also_on=["year", "is_new"],
        )
        .withColumn("lag_months", month_index("updated") - month_index("reported"))
        .filter(col("lag_months").between(0, MAX_LAG_MONTHS))
        .selectExpr(
            "crime_row_id",
            "outcome_row_id",
            "crime_id",
            "crime_type",
            "outcome_type",
            "lag_months",
        )
    )
