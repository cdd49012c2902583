"""Streaming job queries, each replaying a full input table in two batches with a stop and restart between them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.inventory import ROW_COUNT_TABLES, build_month_inventory
from beatbook.plans.report import cast_decimals_to_double
from beatbook.queries import inputs
from beatbook.schemas import COORDINATES, CRIMES, OUTCOMES, SEARCHES, Dataset
from beatbook.sources.tables import read_table
from beatbook.sources.warehouse import Warehouse
from beatbook.streaming import crimes, releases, searches
from beatbook.streaming.replay import replay


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every polled release, rebuild the marts, and return each month's last poll ID and row counts."""
    initial_warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    files = inputs.read_release_files(spark, data_dir)
    batches = replay([inputs.polls(spark, data_dir)], "poll_id")
    releases.start_release_ingestion(
        *next(batches), initial_warehouse, lambda _: files
    ).awaitTermination()

    restarted_warehouse = Warehouse(spark, initial_warehouse.root)
    releases.incremental_refresh(*next(batches), restarted_warehouse, lambda _: files)
    loaded_months_df = build_month_inventory(restarted_warehouse).filter(
        f"last_poll_id IS NOT NULL OR {' + '.join(ROW_COUNT_TABLES)} > 0"
    )
    return loaded_months_df.select("source_month", "last_poll_id", *ROW_COUNT_TABLES)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and invalid records per release, month and dataset as files arrive."""
    warehouse = inputs.create_warehouse(spark)
    for streams in replay([inputs.read_release_files(spark, data_dir)], "file_id"):
        releases.follow_landed_files(*streams, warehouse).awaitTermination()
    return warehouse.read(releases.LANDED_FILES)


def stream_area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update crime counts and mean coordinates per area and month as crimes arrive."""
    warehouse = inputs.create_warehouse(spark)
    for streams in _replay_in_load_order(
        spark, data_dir, {CRIMES: ("crime_id", "month", "lsoa_code", *COORDINATES)}
    ):
        crimes.follow_area_month_counts(*streams, warehouse).awaitTermination()
    return cast_decimals_to_double(
        warehouse.read(crimes.AREA_MONTH_COUNTS).select(
            "lsoa_code", "month", "crimes", *COORDINATES
        )
    )


def stream_distinct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate outcome updates, regardless of how often or how late duplicates arrive."""
    warehouse = inputs.create_warehouse(spark)
    for streams in _replay_in_load_order(
        spark, data_dir, {OUTCOMES: ("crime_id", "month", "outcome_type")}
    ):
        crimes.follow_distinct_outcomes(*streams, warehouse).awaitTermination()
    return warehouse.read(crimes.DISTINCT_OUTCOMES)


def stream_crime_outcome_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crimes to their outcome updates within the next twelve months, regardless of arrival order."""
    warehouse = inputs.create_warehouse(spark)
    columns_by_dataset = {
        CRIMES: ("id", "crime_id", "month", "crime_type"),
        OUTCOMES: ("id", "crime_id", "month", "outcome_type"),
    }
    for streams in _replay_in_load_order(spark, data_dir, columns_by_dataset):
        crimes.follow_crime_outcome_matches(*streams, warehouse).awaitTermination()
    return warehouse.read(crimes.OUTCOME_MATCHES)


def stream_search_weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per legislation in sliding seven-day windows."""
    warehouse = inputs.create_warehouse(spark)
    for streams in _replay_in_load_order(
        spark, data_dir, {SEARCHES: ("date", "legislation")}
    ):
        searches.follow_weekly_searches(*streams, warehouse).awaitTermination()
    return warehouse.read(searches.WEEKLY_SEARCHES)


def stream_search_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more searches at one location, which suggest a policing operation."""
    warehouse = inputs.create_warehouse(spark)
    for streams in _replay_in_load_order(
        spark, data_dir, {SEARCHES: ("date", *COORDINATES)}
    ):
        searches.follow_search_slots(*streams, warehouse).awaitTermination()
    return searches.detect_search_bursts(warehouse.read(searches.SEARCH_SLOTS))


def _replay_in_load_order(
    spark: SparkSession,
    data_dir: str,
    columns_by_dataset: dict[Dataset, tuple[str, ...]],
) -> Iterator[list[DataFrame]]:
    """Replay the selected columns of the raw tables in ingestion order."""
    tables = [
        read_table(spark, data_dir, dataset.table).selectExpr(
            *columns_by_dataset[dataset], "ingested_at"
        )
        for dataset in columns_by_dataset
    ]
    return replay(tables, "unix_micros(ingested_at)")
