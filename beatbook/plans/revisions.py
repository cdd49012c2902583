"""Track how releases revise previously published crimes.

A *restatement* is a valid month folder in a release, identified by `release_date` and `source_month`.
It fully overwrites that month, even if it has no records. The number of restatements is bounded by the
calendar, so they are broadcast. `released_crimes` holds the releases' crime records, with those two columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from beatbook.sources.csv_text import filter_without_pushdown
from beatbook.sources.releases import MONTH_FOLDER

_CRIME_KEY = ("source_month", "crime_id")
_HAS_ID = "crime_id IS NOT NULL"


def release_revisions(
    raw_crimes: DataFrame, released_crimes: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Return the additions, withdrawals, reclassifications and status changes each release would make to stored months.

    Each release is compared independently with the stored table. Duplicate crime IDs within a month are
    resolved by keeping the row with the minimum crime type, breaking ties by the minimum status.
    """
    key_cols = ("release_date", *_CRIME_KEY)
    overlapping_restatements = restatements.join(
        raw_crimes.select("source_month").distinct(), "source_month", "left_semi"
    )
    old_crimes = raw_crimes.filter(_HAS_ID).join(
        broadcast(restatements), "source_month"
    )
    new_crimes = filter_without_pushdown(released_crimes, _HAS_ID).join(
        broadcast(overlapping_restatements), list(MONTH_FOLDER)
    )
    entry_expr = "struct(crime_type, isnull(last_outcome_category) AS unknown, last_outcome_category AS status) AS entry"
    return (
        old_crimes.selectExpr(*key_cols, entry_expr, "false AS is_new")
        .union(new_crimes.selectExpr(*key_cols, entry_expr, "true AS is_new"))
        .groupBy(*key_cols)
        .agg(
            expr("min(entry) FILTER (WHERE NOT is_new) AS old"),
            expr("min(entry) FILTER (WHERE is_new) AS new"),
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *key_cols,
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'withdrawn'
                    WHEN old.crime_type != new.crime_type THEN 'reclassified'
                    ELSE 'status_changed' END AS change""",
            "old.crime_type AS old_type",
            "new.crime_type AS new_type",
            "old.status AS old_status",
            "new.status AS new_status",
        )
    )


def init_type_history(raw_crimes: DataFrame) -> DataFrame:
    """Initialize the SCD Type 2 history with one open version per month and crime ID, using its minimum crime type."""
    crime_types = (
        raw_crimes.filter(_HAS_ID)
        .groupBy(*_CRIME_KEY)
        .agg(expr("min(crime_type) AS crime_type"))
    )
    return crime_types.selectExpr(
        *_CRIME_KEY,
        "1 AS version",
        "crime_type",
        "date(NULL) AS valid_from",
        "date(NULL) AS valid_to",
    )


def advance_type_history(
    history: DataFrame, released_crimes: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Apply a batch of later restatements to the SCD Type 2 history in release order.

    A version is closed by the release that removes or reclassifies its crime. All inputs are converted to
    events with an effective date and a crime type (null if absent), and versions are derived from type changes.
    Duplicate IDs are collapsed, so a crime has at most one event per release.
    """
    next_release_date = expr(
        "lead(release_date) OVER (PARTITION BY source_month ORDER BY release_date) AS valid_to"
    )
    released_intervals = (
        filter_without_pushdown(released_crimes, _HAS_ID)
        .join(
            broadcast(restatements.select(*MONTH_FOLDER, next_release_date)),
            list(MONTH_FOLDER),
        )
        .selectExpr(*_CRIME_KEY, "crime_type", "release_date AS valid_from", "valid_to")
    )
    first_restatements = restatements.groupBy("source_month").agg(
        expr("min(release_date) AS restated")
    )
    stored_intervals = history.join(
        broadcast(first_restatements), "source_month", "left"
    ).selectExpr(
        *_CRIME_KEY,
        "crime_type",
        "valid_from",
        "coalesce(valid_to, restated) AS valid_to",
    )
    # Each interval ends with a tombstone (null crime type), which a record on the same date overrides.
    events = (
        released_intervals.union(stored_intervals)
        .selectExpr(
            *_CRIME_KEY,
            "stack(2, valid_from, crime_type, valid_to, NULL) AS (valid_from, crime_type)",
        )
        .filter("valid_from IS NOT NULL OR crime_type IS NOT NULL")
        .groupBy(*_CRIME_KEY, "valid_from")
        .agg(expr("min(crime_type) AS crime_type"))
    )
    crime_window = (
        "OVER (PARTITION BY source_month, crime_id ORDER BY valid_from NULLS FIRST)"
    )
    return (
        events.selectExpr("*", f"lag(crime_type) {crime_window} AS previous")
        .filter("crime_type IS DISTINCT FROM previous")
        .selectExpr(
            "*",
            f"lead(valid_from) {crime_window} AS valid_to",
            f"int(count(crime_type) {crime_window}) AS version",
        )
        .filter("crime_type IS NOT NULL")
        .select(*_CRIME_KEY, "version", "crime_type", "valid_from", "valid_to")
    )
