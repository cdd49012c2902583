"""Queries for crime outcomes and the publisher's revisions to crime records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.functions.dates import utc_date
from beatbook.jobs import case_status, revisions
from beatbook.plans import charges, outcomes
from beatbook.queries import inputs
from beatbook.schemas import CRIMES
from beatbook.sources.tables import read_table


def outcome_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per force and month, the crimes with an outcome update that also appear in that month's crimes."""
    return outcomes.outcome_overlap(*inputs.read_crimes_and_outcomes(spark, data_dir))


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome updates with no matching crime in any stored month."""
    return outcomes.orphan_outcomes(*inputs.read_crimes_and_outcomes(spark, data_dir))


def crime_latest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crime row to its latest outcome update and flag whether its own status matches."""
    return outcomes.crime_latest_outcome(
        *inputs.read_crimes_and_outcomes(spark, data_dir)
    )


def outcome_mix_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of case outcomes per force and crime type."""
    return outcomes.outcome_mix_by_force(
        *inputs.read_crimes_and_outcomes(spark, data_dir)
    )


def outcome_lag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first outcome per monthly cohort and crime type."""
    return outcomes.outcome_lag_cohorts(
        *inputs.read_crimes_and_outcomes(spark, data_dir)
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each force's cases still awaiting a first outcome at each month end."""
    return outcomes.open_case_backlog(*inputs.read_crimes_and_outcomes(spark, data_dir))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between outcomes."""
    return outcomes.outcome_transitions(inputs.read_outcomes(spark, data_dir))


def charge_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent cases with the predicted probability of a charge within three months and the actual result."""
    return charges.charge_likelihood(*inputs.read_crimes_and_outcomes(spark, data_dir))


def merge_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the status table from earlier loads, upsert the latest load date's updates and return the table."""
    warehouse = inputs.create_warehouse(spark)
    updates = inputs.read_outcomes(spark, data_dir)
    is_latest = (
        utc_date("ingested_at") == updates.agg(utc_date(F.max("ingested_at"))).scalar()
    )
    case_status.merge_latest_outcomes(warehouse, updates.filter(~is_latest))
    return case_status.merge_latest_outcomes(warehouse, updates.filter(is_latest))


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's additions, withdrawals, reclassifications and status changes to the stored crimes."""
    return revisions.preview_revisions(
        read_table(spark, data_dir, CRIMES.table),
        inputs.read_release_files(spark, data_dir),
    )


def crime_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each crime's classification from the stored crimes and all releases."""
    stored_crimes = read_table(spark, data_dir, CRIMES.table)
    return revisions.update_type_history(
        inputs.create_warehouse(spark),
        stored_crimes,
        inputs.read_release_files(spark, data_dir),
    )


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime counts per month, force and type after all releases, flagging recomputed months as `refreshed`."""
    warehouse = inputs.create_warehouse(spark)
    revisions.init_force_month_types(
        warehouse, read_table(spark, data_dir, CRIMES.table)
    )
    refreshed_months = revisions.refresh_changed_months(
        warehouse, inputs.read_release_files(spark, data_dir)
    )
    return warehouse.read(revisions.FORCE_MONTH_TYPES).withColumn(
        "refreshed", col("month").isin(refreshed_months)
    )
