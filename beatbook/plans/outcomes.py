"""Crime outcome analyses that join the outcome and crime fact tables across months.

`crime_id` has duplicates on both sides, and a placeholder ID can cause heavy skew. Each side is therefore
aggregated per ID before joining, or the join is salted. A *case* is one distinct non-null `crime_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    expr,
    struct,
)

from beatbook.functions.dates import month_index
from beatbook.operators.series import earliest_month, fill_missing_months, latest_month
from beatbook.operators.skew import salted_join
from beatbook.operators.transitions import state_transitions

NO_UPDATE = "No update"
NOT_RECORDED = "Not recorded"


def build_cases(crimes: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per case with the `month` and attributes of its earliest row, breaking ties by lowest `id`."""
    earliest = F.min(struct("month", "id", *attributes)).alias("first")
    return (
        _filter_with_crime_id(crimes)
        .groupBy("crime_id")
        .agg(earliest)
        .select("crime_id", "first.*")
        .drop("id")
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the update count and the latest update by month for each `crime_id`, breaking ties by highest `id`."""
    agg_exprs = expr("count(*) AS updates"), expr(
        "max(struct(month, id, outcome_type)) AS latest"
    )
    latest = _filter_with_crime_id(outcomes).groupBy("crime_id").agg(*agg_exprs)
    return latest.selectExpr(
        "crime_id", "updates", "latest.month AS outcome_month", "latest.outcome_type"
    )


def outcome_overlap(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count, per force and month, the crimes with an outcome update that were also reported in that month."""
    keys = ("month", "falls_within", "crime_id")
    combined = crimes.selectExpr(*keys, "true AS is_crime").union(
        outcomes.selectExpr(*keys, "false")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            expr("count_if(is_crime) AS reports"),
            expr("count_if(NOT is_crime) AS updates"),
        )
        .groupBy("month", "falls_within")
        .agg(
            expr("sum(reports) AS street_rows"),
            expr("sum(updates) AS outcome_rows"),
            expr("count_if(crime_id IS NOT NULL AND updates > 0) AS outcome_ids"),
            expr(
                "count_if(crime_id IS NOT NULL AND updates > 0 AND reports > 0) AS matched_ids"
            ),
        )
    )


def orphan_outcomes(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return updates with no matching crime in any month. Some are expected because their crimes predate the data."""
    updates = _filter_with_crime_id(outcomes).select(
        "id", "crime_id", "month", "falls_within", "lsoa_code", "outcome_type"
    )
    crime_ids = crimes.select("crime_id").distinct()
    return salted_join(updates, crime_ids, "crime_id", "id", "left_anti")


def crime_latest_outcome(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join each crime row to its latest update. `agrees` flags whether it matches the crime file's status."""
    reports = crimes.select("id", "crime_id", "last_outcome_category")
    return salted_join(
        reports, get_latest_outcomes(outcomes), "crime_id", "id", "left"
    ).selectExpr(
        *reports.columns,
        "coalesce(updates, 0) AS updates",
        "outcome_month",
        "outcome_type",
        "outcome_type = last_outcome_category AS agrees",
    )


def outcome_mix_by_force(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the count and share of cases by latest outcome for each force and crime type."""
    result = expr(
        f"if(updates IS NULL, '{NO_UPDATE}', coalesce(outcome_type, '{NOT_RECORDED}')) AS result"
    )
    return (
        build_cases(crimes, "falls_within", "crime_type")
        .join(get_latest_outcomes(outcomes), "crime_id", "left")
        .select("falls_within", "crime_type", result)
        .groupBy("falls_within", "crime_type", "result")
        .agg(expr("count(*) AS cases"))
        .withColumn(
            "share",
            expr("cases / sum(cases) OVER (PARTITION BY falls_within, crime_type)"),
        )
    )


def with_lag_months(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `lag_months`: the months from each case's month to its first update in or after it, or null if none."""
    # The collected set stays small because it holds at most one entry per month.
    update_months = (
        _filter_with_crime_id(updates)
        .groupBy("crime_id")
        .agg(collect_set(month_index("month")).alias("updated"))
    )
    report_month = month_index("month")
    lag = (
        array_min(F.filter("updated", lambda month: month >= report_month))
        - report_month
    )
    return (
        cases.join(update_months, "crime_id", "left")
        .withColumn("lag_months", lag)
        .drop("updated")
    )


def outcome_lag_cohorts(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the cumulative share of all cases by months to first outcome, for each month and crime type cohort."""
    cohort_window = Window.partitionBy("month", "crime_type")
    cohort_cases = F.sum("cases").over(cohort_window)
    cumulative_cases = F.sum("cases").over(
        cohort_window.orderBy(asc_nulls_last("lag_months"))
    )
    return (
        with_lag_months(build_cases(crimes, "crime_type"), outcomes)
        .groupBy("month", "crime_type", "lag_months")
        .agg(expr("count(*) AS cases"))
        .withColumns(
            {
                "cohort_cases": cohort_cases,
                "cumulative_share": cumulative_cases / cohort_cases,
            }
        )
        .filter("lag_months IS NOT NULL")
    )


def open_case_backlog(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count cases `opened`, first updated (`answered`) and still awaiting an update (`backlog`) per force and month.

    Covers every month from the first crime to the last. The backlog never falls for a force that submits no outcomes.
    """
    events_expr = "stack(2, month, 1L, 0L, add_months(month, lag_months), 0L, 1L) AS (month, opened, answered)"
    monthly_flows = (
        with_lag_months(build_cases(crimes, "falls_within"), outcomes)
        .selectExpr("falls_within", events_expr)
        .filter("month IS NOT NULL")
        .groupBy("falls_within", "month")
        .agg(
            struct(
                F.sum("opened").alias("opened"), F.sum("answered").alias("answered")
            ).alias("flow")
        )
    )
    running_window = Window.partitionBy("falls_within").orderBy("month")
    return (
        fill_missing_months(
            monthly_flows,
            "flow",
            ["falls_within"],
            earliest_month(crimes),
            latest_month(crimes),
        )
        .select("falls_within", "month", "flow.*")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(col("opened") - col("answered")).over(running_window)
        )
    )


def outcome_transitions(outcomes: DataFrame) -> DataFrame:
    """Count transitions between each pair of outcomes, with the mean months spent in the earlier outcome."""
    events = outcomes.dropna(subset=["crime_id", "outcome_type"]).withColumn(
        "month", month_index("month")
    )
    transitions = state_transitions(
        events, key="crime_id", state="outcome_type", time="month", sequence="id"
    )
    return transitions.groupBy(
        col("from_state").alias("from_outcome"), col("to_state").alias("to_outcome")
    ).agg(expr("count(*) AS moves"), expr("avg(duration) AS mean_months"))


def _filter_with_crime_id(df: DataFrame) -> DataFrame:
    return df.filter("crime_id IS NOT NULL")
