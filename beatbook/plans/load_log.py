"""Load log queries that determine whether a release needs loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct

from beatbook.functions.dates import utc_date

SUCCESS = "success"
FAILURE = "failure"


def last_successful_load(load_log: DataFrame) -> DataFrame:
    """Return the successful load with the highest `id`, if any. Its release may not be the newest ever loaded."""
    return load_log.filter(f"status = '{SUCCESS}'").orderBy(desc("id")).limit(1)


def freshness_gate(load_log: DataFrame, polls: DataFrame) -> DataFrame:
    """Add `last_success_id`, `last_loaded` and `needs_load` to each poll.

    Any release that differs from the last one loaded needs loading, even if older: the publisher may withdraw releases.
    """
    last_load = last_successful_load(load_log).select(
        struct("id", utc_date("crime_last_updated").alias("loaded"))
    )
    return polls.withColumn("last", last_load.scalar()).selectExpr(
        *polls.columns,
        "last.id AS last_success_id",
        "last.loaded AS last_loaded",
        "last.loaded IS DISTINCT FROM release_date AS needs_load",
    )
