"""Event-time streaming aggregations over raw stop-and-search records.

Searches are published months late, so no watermarks are set and any result can still be updated. Records
with an unparseable timestamp are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc, window
from pyspark.sql.streaming import StreamingQuery

from beatbook.functions.dates import parse_instant, utc_date
from beatbook.functions.geo import has_valid_coordinates
from beatbook.schemas import COORDINATES
from beatbook.sources.warehouse import Warehouse
from beatbook.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    publish_snapshots,
    publish_upserts,
)

WEEKLY_SEARCHES = "weekly_searches"
SEARCH_SLOTS = "search_slots"
BURST_GAP_SECONDS = 30 * 60


def follow_weekly_searches(
    raw_searches: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `weekly_searches`: counts per legislation in 7-day sliding windows starting at each UTC midnight."""
    weekly_counts = (
        _with_event_time(raw_searches)
        .groupBy(window("searched_at", "7 days", "1 day"), "legislation")
        .agg(expr("count(*) AS searches"))
        .select(
            utc_date("window.start").alias("window_start"), "legislation", "searches"
        )
    )
    return publish_snapshots(weekly_counts, warehouse, WEEKLY_SEARCHES, trigger)


def follow_search_slots(
    raw_searches: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `search_slots`: first and last event time and search count per location and 30-minute slot.

    Searches in the same slot always belong to the same burst, so `detect_search_bursts` only needs these
    aggregates. A late record updates a single slot, and a hot location is spread across many keys.
    """
    slot = expr(f"floor(unix_seconds(searched_at) / {BURST_GAP_SECONDS}) AS slot")
    slots = (
        _with_event_time(raw_searches.filter(has_valid_coordinates()))
        .groupBy(*COORDINATES, slot)
        .agg(
            expr("min(searched_at) started_at"),
            expr("max(searched_at) ended_at"),
            expr("count(*) searches"),
        )
        .withColumn("month", trunc(utc_date("started_at"), "month"))
    )
    return publish_upserts(
        slots, warehouse, SEARCH_SLOTS, [*COORDINATES, "slot"], trigger
    )


def detect_search_bursts(slots: DataFrame, min_searches: int = 5) -> DataFrame:
    """Find likely police operations by sessionizing searches per location, with a maximum gap of 30 minutes."""
    over_clause = "OVER (PARTITION BY longitude, latitude ORDER BY slot)"
    return (
        slots.selectExpr(
            "*",
            f"unix_seconds(started_at) - unix_seconds(lag(ended_at) {over_clause}) AS gap",
        )
        .selectExpr("*", f"count_if(gap > {BURST_GAP_SECONDS}) {over_clause} AS burst")
        .groupBy(*COORDINATES, "burst")
        .agg(
            expr("min(started_at) started_at"),
            expr("max(ended_at) ended_at"),
            expr("sum(searches) searches"),
        )
        .filter(col("searches") >= min_searches)
        .drop("burst")
    )


def _with_event_time(raw_searches: DataFrame) -> DataFrame:
    return raw_searches.withColumn("searched_at", parse_instant(col("date"))).filter(
        "searched_at IS NOT NULL"
    )
