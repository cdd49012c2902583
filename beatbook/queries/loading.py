"""Load job queries, each run on its own copy of the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when, zeroifnull

from beatbook.functions.dates import utc_date
from beatbook.jobs import inventory, load, refresh, verdicts
from beatbook.jobs.build import YEAR_TO_DATE
from beatbook.jobs.unpack import load_fetched_volumes
from beatbook.operators.bounded import collect_small, create_small_df
from beatbook.plans import load_log
from beatbook.queries import inputs
from beatbook.schemas import CRIMES, DATASETS, LOAD_LOG
from beatbook.sources.releases import get_first_polls
from beatbook.sources.tables import read_table
from beatbook.sources.warehouse import Draft, Origins, Warehouse


def freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each poll independently for a release that differs from the last one loaded."""
    freshness_df = load_log.freshness_gate(
        read_table(spark, data_dir, LOAD_LOG), inputs.polls(spark, data_dir)
    )
    return freshness_df.drop("polled_at")


def ingest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next pending release and return each month's load status and current row counts."""
    inventory_df = inventory.build_month_inventory(_load_next_release(spark, data_dir))
    return inventory_df.select("source_month", "status", *inventory.ROW_COUNT_TABLES)


def load_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next pending release and return one row per attempted month, with the error if it was rejected."""
    return (
        _load_next_release(spark, data_dir)
        .read(load.MONTH_LOG)
        .select("source_month", "status", "error")
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next pending release, rebuild and validate the marts, and return each area's year-to-date change."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    refresh.monthly_refresh(
        warehouse,
        inputs.read_release_files(spark, data_dir),
        _get_next_due_poll(warehouse, data_dir),
    )
    return warehouse.read(YEAR_TO_DATE).select(
        "lsoa_code", "cy_crimes", "ly_crimes", "crime_change"
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted after staging its crimes, restart it, and count rows and distinct IDs."""
    interrupted_warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    files = inputs.read_release_files(spark, data_dir)
    for attempt in load.plan_loads(
        interrupted_warehouse,
        files,
        _get_next_due_poll(interrupted_warehouse, data_dir),
    ):
        load.draft_months(interrupted_warehouse, files, attempt.folders, [CRIMES])

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    load.load_releases(
        restarted_warehouse, files, _get_next_due_poll(restarted_warehouse, data_dir)
    )
    count_exprs = expr("count(*) AS row_count"), expr(
        "count(DISTINCT id) AS distinct_ids"
    )
    return (
        inventory.raw_row_keys(restarted_warehouse)
        .groupBy("table_name", "source_month")
        .agg(*count_exprs)
    )


def publish_month_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the most recently revised month with one simulated crash, and count the rows visible to readers.

    Returns one row per table and month. `rows_before` comes from a reader opened before the write but queried
    after it, `rows_after_crash` from one opened after two of the three tables were staged, and
    `rows_after` from one opened after the commit. The first two are always equal.
    """
    initial_reader = inputs.create_seeded_warehouse(spark, data_dir)
    files = inputs.read_release_files(spark, data_dir)
    valid_folders = [
        folder for folder in verdicts.validate_folders(files) if folder.is_sound
    ]
    stored_months = initial_reader.months(CRIMES.table)
    revised_folders = [
        folder for folder in valid_folders if folder.source_month in stored_months
    ]
    selected_folders = (revised_folders or valid_folders)[-1:]

    load.draft_months(
        Warehouse(spark, initial_reader.root), files, selected_folders, DATASETS[:-1]
    )
    post_crash_reader = Warehouse(spark, initial_reader.root)
    writer = Warehouse(spark, initial_reader.root)
    writer.publish(load.draft_months(writer, files, selected_folders))

    readers = {
        "rows_before": initial_reader,
        "rows_after_crash": post_crash_reader,
        "rows_after": Warehouse(spark, initial_reader.root),
    }
    row_key_dfs = [
        inventory.raw_row_keys(reader).withColumn("reader", lit(name))
        for name, reader in readers.items()
    ]
    is_replaced = (
        col("source_month")
        .isin([folder.source_month for folder in selected_folders])
        .alias("replaced")
    )
    count_exprs = [expr(f"count_if(reader = '{name}') AS {name}") for name in readers]
    return (
        reduce(DataFrame.union, row_key_dfs)
        .groupBy("table_name", "source_month", is_replaced)
        .agg(*count_exprs)
    )


def ingest_zipped_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped releases in order and return each release's status and resulting table row counts."""
    return load_fetched_volumes(
        inputs.create_seeded_warehouse(spark, data_dir),
        inputs.read_release_archives(spark, data_dir),
    )


def backfill_empty_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty raw tables as of the latest poll and return each month's source release and row counts."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, tables=())
    if polls := verdicts.collect_polls(inputs.polls(spark, data_dir)):
        load.backfill(
            warehouse,
            inputs.read_release_files(spark, data_dir),
            max(poll.polled_at for poll in polls),
        )
    return inventory.build_month_inventory(warehouse).select(
        "source_month", "release_date", *inventory.ROW_COUNT_TABLES
    )


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw crime table after each release overwrites its valid months. Retained rows have an `old_id`."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, (CRIMES.table,))
    replaced_months = load.replace_months(
        warehouse, inputs.read_release_files(spark, data_dir), [CRIMES]
    )
    is_retained = ~col("source_month").isin(replaced_months)
    crimes_df = warehouse.read(CRIMES.table)
    return crimes_df.withColumn("old_id", when(is_retained, col("id"))).selectExpr(
        "id", "old_id", *crimes_df.columns[1:]
    )


def append_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each release as of its first poll, append the results to the load log and return the new rows."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir, (LOAD_LOG,))
    files = inputs.read_release_files(spark, data_dir)
    previous_log_df = warehouse.read(LOAD_LOG)
    warehouse.publish(
        load.draft_log(
            warehouse, verdicts.evaluate_polls(files, _get_first_polls(spark, data_dir))
        )
    )
    new_entries_df = _get_new_log_entries(warehouse, previous_log_df)
    return new_entries_df.select(
        "id",
        "crime_last_updated",
        "status",
        "failed_months",
        "error_message",
        "checked_at",
    )


def recover_failed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each release with simulated write failures for even-numbered months, then retry without them.

    Returns one row per release and `attempt`, with the logged status, failed months and resulting table row counts.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    files = inputs.read_release_files(spark, data_dir)
    previous_log_df = warehouse.read(LOAD_LOG)
    snapshot_dfs = [create_small_df(spark, [], "step int, table_name string")]
    for planned_load in verdicts.evaluate_polls(
        files, _get_first_polls(spark, data_dir)
    ):
        for warehouse_cls in (_FailingInEvenMonths, Warehouse):
            warehouse = warehouse_cls(spark, warehouse.root)
            warehouse.publish(
                load.stage_loads(
                    warehouse, files, [planned_load], rewrite_unchanged=True
                )[1]
            )
            snapshot_dfs.append(
                inventory.raw_row_keys(warehouse).select(
                    lit(len(snapshot_dfs)), "table_name"
                )
            )

    step = col("id") - zeroifnull(previous_log_df.agg(F.max("id")).scalar())
    row_counts_df = inventory.count_by_table(
        reduce(DataFrame.union, snapshot_dfs), "step"
    )
    log_df = (
        _get_new_log_entries(warehouse, previous_log_df)
        .withColumn("step", step)
        .join(row_counts_df, "step", "left")
        .fillna(0)
    )
    attempt_cols = utc_date("crime_last_updated").alias("release_date"), expr(
        "int(2 - step % 2) AS attempt"
    )
    return log_df.select(
        *attempt_cols, "status", "failed_months", *inventory.ROW_COUNT_TABLES
    )


def row_id_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row keys assigned to each release, clearing the months with the highest keys before each load.

    Returns one row per release and raw table: the rows `inserted`, the count of previously unused keys and the key range.
    """
    root = inputs.create_seeded_warehouse(spark, data_dir).root
    files = inputs.read_release_files(spark, data_dir)
    folders = verdicts.validate_folders(files)
    current_keys_df = inventory.raw_row_keys(Warehouse(spark, root))
    release_dates = [
        day
        for (day,) in sorted(
            collect_small(files.select("release_date").distinct(), "releases")
        )
    ]
    issued_keys_df = current_keys_df.withColumn("release_date", lit(None).cast("date"))
    for release_date in release_dates:
        max_id_months = (
            current_keys_df.groupBy("table_name")
            .agg(max_by("source_month", "id"))
            .collect()
        )
        load.clear_months(Warehouse(spark, root), {month for _, month in max_id_months})

        restarted_warehouse = Warehouse(spark, root)
        release_folders = [
            folder
            for folder in folders
            if folder.release_date == release_date and folder.is_sound
        ]
        restarted_warehouse.publish(
            load.draft_months(
                restarted_warehouse, files, release_folders, rewrite_unchanged=True
            )
        )
        current_keys_df = inventory.raw_row_keys(restarted_warehouse)
        inserted_keys_df = current_keys_df.filter(
            col("source_month").isin(
                [folder.source_month for folder in release_folders]
            )
        )
        issued_keys_df = issued_keys_df.union(
            inserted_keys_df.withColumn("release_date", lit(release_date))
        )
    return inventory.summarise_issued_keys(issued_keys_df, release_dates)


class _FailingInEvenMonths(Warehouse):
    """Fault-injecting warehouse that stages a write's files, then raises if it includes an even-numbered month."""

    def restate(self, origins: Origins, *args) -> list[Draft]:
        staged_writes = super().restate(origins, *args)
        if failed_months := {
            month
            for months in origins.values()
            for month in months
            if int(month[-2:]) % 2 == 0
        }:
            raise OSError(f"The storage failed while writing {min(failed_months)}.")
        return staged_writes


def _get_first_polls(spark: SparkSession, data_dir: str) -> list[verdicts.Poll]:
    """Return the first poll of each release that has files, sorted by release date."""
    releases_df = (
        inputs.read_release_files(spark, data_dir).select("release_date").distinct()
    )
    first_polls_df = get_first_polls(inputs.polls(spark, data_dir)).join(
        releases_df, "release_date"
    )
    return sorted(
        verdicts.collect_polls(first_polls_df), key=lambda poll: poll.release_date
    )


def _get_new_log_entries(warehouse: Warehouse, earlier: DataFrame) -> DataFrame:
    """Return the load log rows added since `earlier`, each with its `failed_months` in descending order."""
    failed_months_expr = expr(
        "array_join(sort_array(collect_list(source_month), false), '; ') AS failed_months"
    )
    rejected_df = warehouse.read(load.MONTH_LOG).filter("error IS NOT NULL")
    failed_months_df = rejected_df.groupBy(expr("load_id AS id")).agg(
        failed_months_expr
    )
    return (
        warehouse.read(LOAD_LOG)
        .join(earlier, "id", "left_anti")
        .join(failed_months_df, "id", "left")
    )


def _get_next_due_poll(warehouse: Warehouse, data_dir: str) -> list[verdicts.Poll]:
    """Return a list containing the first pending poll, or an empty list if there is none."""
    return verdicts.get_pending_polls(
        warehouse.read(LOAD_LOG), inputs.polls(warehouse.spark, data_dir)
    )[:1]


def _load_next_release(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    load.load_releases(
        warehouse,
        inputs.read_release_files(spark, data_dir),
        _get_next_due_poll(warehouse, data_dir),
    )
    return warehouse
