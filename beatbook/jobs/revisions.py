"""Track the publisher's revisions incrementally, rewriting only the months that a release affects."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.dates import parse_month
from beatbook.jobs.parallel import run_concurrently
from beatbook.jobs.verdicts import (
    MonthFolder,
    filter_files_by_folders,
    validate_folders,
)
from beatbook.operators.bounded import collect_small, create_small_df
from beatbook.plans import revisions
from beatbook.plans.marts import count_crimes, sum_crimes
from beatbook.schemas import CRIMES
from beatbook.sources.releases import MONTH_FOLDER, scan_dataset
from beatbook.sources.scratch import materialize
from beatbook.sources.warehouse import Draft, Warehouse

TYPE_HISTORY = "crime_type_history"
FORCE_MONTH_TYPES = "agg_crimes_by_force_month_category"
FOLDER_COUNTS = "crimes_by_folder_force_month_category"

_LOG = logging.getLogger(__name__)
_GRAIN = ("month", "falls_within", "crime_type")


def preview_revisions(raw_crimes: DataFrame, files: DataFrame) -> DataFrame:
    """Return the changes that each release's valid folders would make to the stored crimes. Nothing is written."""
    folders, incoming = _read_valid_crimes(files)
    restated = raw_crimes.filter(
        col("source_month").isin([folder.source_month for folder in folders])
    )
    return revisions.release_revisions(
        restated, incoming, _build_restatements(files.sparkSession, folders)
    )


def update_type_history(
    warehouse: Warehouse, raw_crimes: DataFrame, files: DataFrame
) -> DataFrame:
    """Update the crime classification history to the latest release, and return it.

    `raw_crimes` seeds the initial versions and is read only when there is no history yet. Releases up to
    the last one applied are skipped with a warning, so reruns are idempotent.
    """
    is_first_run = TYPE_HISTORY not in warehouse.tables
    watermark = warehouse.progress(TYPE_HISTORY)
    if watermark:
        skipped = (
            files.filter(col("release_date") <= watermark)
            .select("release_date")
            .distinct()
        )
        for (release_date,) in sorted(collect_small(skipped, "releases")):
            _LOG.warning(
                "The type history is at %s, so the release of %s is passed over.",
                watermark,
                release_date,
            )
        files = files.filter(col("release_date") > watermark)
    folders, incoming = _read_valid_crimes(files)
    if is_first_run or folders:
        months = sorted({folder.source_month for folder in folders})
        is_restated = col("source_month").isin(months)
        history = (
            revisions.init_type_history(raw_crimes)
            if is_first_run
            else warehouse.read(TYPE_HISTORY)
        )
        restatements = _build_restatements(warehouse.spark, folders)
        updated = revisions.advance_type_history(
            history.filter(is_restated), incoming, restatements
        )
        updated = (
            updated.union(history.filter(~is_restated)) if is_first_run else updated
        )
        draft = warehouse.write(
            TYPE_HISTORY,
            updated.hint("rebalance", "source_month"),
            by_month="source_month",
        )
        warehouse.publish(
            [draft.replacing(months)],
            {TYPE_HISTORY: str(folders[-1].release_date)} if folders else {},
        )
    return warehouse.read(TYPE_HISTORY)


def init_force_month_types(warehouse: Warehouse, raw_crimes: DataFrame) -> None:
    """Publish crime counts by month, force and type, along with each month folder's partial counts."""
    folder_counts = materialize(_count_by_folder(raw_crimes, "source_month"))
    warehouse.publish(_stage_counts(warehouse, folder_counts, folder_counts))


def refresh_changed_months(warehouse: Warehouse, files: DataFrame) -> list[date]:
    """Apply the releases in order to the tables from `init_force_month_types`, and return the months rewritten.

    Late-arriving rows make a folder contribute to earlier months too. Because each folder's partial counts are
    stored, those months are re-aggregated without reading any crimes that the releases do not affect.
    """
    folders, incoming = _read_valid_crimes(files)
    latest = {folder.source_month: folder for folder in folders}
    is_replaced = col("source_month").isin(list(latest))
    stored_counts = warehouse.read(FOLDER_COUNTS)
    new_counts = materialize(_count_by_folder(incoming, *MONTH_FOLDER))
    affected_months = (
        stored_counts.filter(is_replaced)
        .select("month")
        .union(new_counts.select("month"))
        .distinct()
    )
    months = sorted(row.month for row in collect_small(affected_months, "months"))

    updates = new_counts.join(
        _build_restatements(warehouse.spark, list(latest.values())),
        list(MONTH_FOLDER),
        "left_semi",
    )
    counts = stored_counts.filter(~is_replaced).unionByName(
        updates.drop("release_date")
    )
    counts_draft, totals_draft = _stage_counts(
        warehouse, counts, counts.filter(col("month").isin(months))
    )
    warehouse.publish([counts_draft, totals_draft.replacing(months)])
    return months


def _read_valid_crimes(files: DataFrame) -> tuple[list[MonthFolder], DataFrame]:
    """Return the folders whose crime records are all valid, in release order, along with those records."""
    folders = [
        folder for folder in validate_folders(files, [CRIMES]) if folder.is_sound
    ]
    return folders, scan_dataset(filter_files_by_folders(files, folders), CRIMES)


def _build_restatements(
    spark: SparkSession, folders: Sequence[MonthFolder]
) -> DataFrame:
    rows = [(folder.release_date, folder.source_month) for folder in folders]
    return create_small_df(spark, rows, "release_date date, source_month string")


def _count_by_folder(crimes: DataFrame, *folder_columns: str) -> DataFrame:
    return count_crimes(crimes, *folder_columns, *_GRAIN).withColumn(
        "month", parse_month(col("month"))
    )


def _stage_counts(
    warehouse: Warehouse, folder_counts: DataFrame, counts_to_sum: DataFrame
) -> list[Draft]:
    totals = sum_crimes(counts_to_sum, *_GRAIN).hint("rebalance", "month")
    write_folder_counts = partial(warehouse.write, FOLDER_COUNTS, folder_counts)
    write_totals = partial(warehouse.write, FORCE_MONTH_TYPES, totals, by_month="month")
    return run_concurrently(warehouse.spark, [write_folder_counts, write_totals])
