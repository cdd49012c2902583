"""Load releases into the raw tables.

A load validates the month folders first, writes the valid ones and publishes them atomically together
with its log row. So a month changes in all three tables or in none, an invalid month keeps its old rows
while the others load, and an interrupted load is recovered by rerunning it. The text is read once for
validation and, only where a release changes something, once more to write all three tables.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import StructType

from beatbook.functions.dates import utc_date
from beatbook.jobs.parallel import run_concurrently
from beatbook.jobs.verdicts import (
    Load,
    MonthFolder,
    Poll,
    filter_files_by_folders,
    validate_folders,
    evaluate_polls,
)
from beatbook.operators.bounded import collect_small, create_small_df
from beatbook.operators.keys import ALL_KEYS, find_free_key_range, with_surrogate_keys
from beatbook.plans.load_log import SUCCESS, last_successful_load
from beatbook.schemas import DATASETS, LOAD_LOG, TABLE_SCHEMAS, Dataset
from beatbook.sources.releases import classify_files, repartition_by_month, scan_records
from beatbook.sources.warehouse import Draft, Warehouse

MONTH_LOG = "month_log"

_LOG = logging.getLogger(__name__)
_MAX_ERROR_LENGTH = 500
_SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS},
    LOAD_LOG: TABLE_SCHEMAS[LOAD_LOG],
    MONTH_LOG: "load_id bigint, poll_id bigint, release_date date, source_month string, status string, error string",
}


def open_warehouse(
    spark: SparkSession, root: str, seed: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Open a warehouse for loading. Missing raw tables and logs are copied from `seed`, or else created empty."""
    warehouse, seed = Warehouse(spark, root), seed or {}

    def create_table(table: str) -> Draft:
        if table not in seed:
            return warehouse.write_rows(table, [], _SCHEMAS[table])
        seed_df = seed[table].to(StructType.fromDDL(_SCHEMAS[table]))
        if table in (LOAD_LOG, MONTH_LOG):
            return warehouse.write(table, seed_df)
        return warehouse.write(
            table, seed_df.hint("rebalance", "source_month"), by_month="source_month"
        )

    if missing := [table for table in _SCHEMAS if table not in warehouse.tables]:
        warehouse.publish(
            run_concurrently(spark, (partial(create_table, table) for table in missing))
        )
    return warehouse


def load_releases(
    warehouse: Warehouse, files: DataFrame, polls: Sequence[Poll]
) -> list[Load]:
    """Load each poll's release in order, and return the loads that were not skipped."""
    with logging_failure(warehouse, polls):
        loads, drafts = stage_loads(
            warehouse, files, plan_loads(warehouse, files, polls)
        )
    if loads:
        warehouse.publish(drafts)
    return loads


def backfill(warehouse: Warehouse, files: DataFrame, as_of: datetime) -> list[Load]:
    """Load all available releases in one pass, so that each month is written once, from its latest valid folder."""
    releases = sorted(
        collect_small(files.select("release_date").distinct(), "releases")
    )
    polls = [Poll(release.release_date, as_of) for release in releases]
    with logging_failure(warehouse, polls):
        loads, drafts = stage_loads(warehouse, files, evaluate_polls(files, polls))
    warehouse.publish(drafts)
    return loads


@contextmanager
def logging_failure(warehouse: Warehouse, polls: Sequence[Poll]) -> Iterator[None]:
    """If the block raises, log a failed load for each poll and re-raise."""
    try:
        yield
    except Exception as exc:
        warehouse.publish(
            draft_log(
                warehouse, [Load(poll, damage=_format_error(exc)) for poll in polls]
            )
        )
        raise


def clear_months(warehouse: Warehouse, months: Iterable[str]) -> None:
    """Delete months from all three raw tables. Their surrogate keys are never reused."""
    empty_fingerprints = {dataset.name: "" for dataset in DATASETS}
    folders = [
        MonthFolder(date.today(), month, None, empty_fingerprints) for month in months
    ]
    empty_df = create_small_df(warehouse.spark, [], TABLE_SCHEMAS["release_files"])
    warehouse.publish(draft_months(warehouse, empty_df, folders))


def replace_months(
    warehouse: Warehouse, files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> list[str]:
    """Apply all valid folders in release order, and return the months replaced.

    Intended for manual corrections: it validates and changes only `datasets`, bypasses the freshness check,
    reload window and load log, and also rewrites months whose files are unchanged.
    """
    folders = validate_folders(files, datasets)
    warehouse.publish(
        draft_months(warehouse, files, folders, datasets, rewrite_unchanged=True)
    )
    return sorted({folder.source_month for folder in folders if folder.is_sound})


def last_loaded_release(warehouse: Warehouse) -> date | None:
    """Return the release date of the last successful load, if any."""
    row = (
        last_successful_load(warehouse.read(LOAD_LOG))
        .select(utc_date("crime_last_updated"))
        .first()
    )
    return row[0] if row else None


def plan_loads(
    warehouse: Warehouse, files: DataFrame, polls: Sequence[Poll]
) -> list[Load]:
    """Plan a load per poll, skipping any poll whose release is the last one successfully loaded at that point."""
    last_loaded = last_loaded_release(warehouse)
    if all(poll.release_date == last_loaded for poll in polls):
        return []
    loads = []
    for load in evaluate_polls(files, polls):
        if load.poll.release_date == last_loaded:
            continue
        loads.append(load)
        if load.status == SUCCESS:
            last_loaded = load.poll.release_date
    return loads


def stage_loads(
    warehouse: Warehouse,
    files: DataFrame,
    loads: Sequence[Load],
    rewrite_unchanged: bool = False,
) -> tuple[list[Load], list[Draft]]:
    """Stage the months and log rows of validated loads, and return the load outcomes and the unpublished drafts.

    All months are written in one batch. If that fails, each is retried individually, and a month that still cannot
    be written is rejected with the error, just like one with an invalid record.
    """
    if not loads:
        return [], []
    valid = [folder for load in loads for folder in load.loaded]
    stage = partial(draft_months, warehouse, files, rewrite_unchanged=rewrite_unchanged)
    try:
        drafts, log = run_concurrently(
            warehouse.spark,
            [partial(stage, valid), partial(draft_log, warehouse, loads)],
        )
        return list(loads), drafts + log
    except Exception as exc:
        _LOG.warning(
            "Writing all months together failed, so each is tried alone. %s",
            _format_error(exc),
        )

    drafts = []
    for month in sorted({folder.source_month for folder in valid}):
        try:
            drafts += stage(
                [folder for folder in valid if folder.source_month == month],
                after=drafts,
            )
        except Exception as exc:
            loads = [
                load.failing(month, f"could not be written: {_format_error(exc)}")
                for load in loads
            ]
    return list(loads), drafts + draft_log(warehouse, loads)


def draft_months(
    warehouse: Warehouse,
    files: DataFrame,
    folders: Iterable[MonthFolder],
    datasets: Sequence[Dataset] = DATASETS,
    rewrite_unchanged: bool = False,
    after: Sequence[Draft] = (),
) -> list[Draft]:
    """Stage each month from its last valid folder, in one pass over the changed files. Nothing is published.

    A month partition whose source files are unchanged keeps its rows, with their keys and load time.
    New surrogate keys are higher than all previously issued, including those of the unpublished drafts in `after`.
    """
    latest_folders = {
        folder.source_month: folder for folder in folders if folder.is_sound
    }
    changed = {}
    for dataset in datasets:
        stored = {} if rewrite_unchanged else warehouse.origins(dataset.table)
        incoming = {
            month: folder.fingerprints[dataset.name]
            for month, folder in latest_folders.items()
        }
        if months := {
            month: fingerprint
            for month, fingerprint in incoming.items()
            if fingerprint != stored.get(month)
        }:
            changed[dataset.table] = months

    def get_free_keys(table: str) -> range:
        staged_ranges = [draft.unissued_keys for draft in after if draft.table == table]
        recorded_range = (
            staged_ranges[-1] if staged_ranges else warehouse.unissued_keys(table)
        )
        return (
            find_free_key_range(warehouse.read(table), "id")
            if recorded_range is None
            else recorded_range
        )

    def build_raw_rows(tables: list[str]) -> DataFrame:
        targets = [dataset for dataset in datasets if dataset.table in tables]
        to_load = {
            f"{ds.name}/{month}": latest_folders[month]
            for ds in targets
            for month in changed[ds.table]
        }
        selected = classify_files(filter_files_by_folders(files, to_load.values()))
        selected = selected.filter(
            concat_ws("/", "dataset", "source_month").isin(list(to_load))
        )
        return _to_raw_rows(
            scan_records(repartition_by_month(selected), targets),
            {ds: keys[ds.table] for ds in targets},
        )

    def advance_key_range(draft: Draft) -> Draft:
        (max_id,), free_keys = (
            warehouse.preview(draft).agg(F.max("id")).first(),
            keys[draft.table],
        )
        return replace(
            draft,
            unissued_keys=(
                free_keys if max_id is None else range(max_id + 1, free_keys.stop)
            ),
        )

    keys = dict(
        zip(
            changed,
            run_concurrently(
                warehouse.spark, (partial(get_free_keys, table) for table in changed)
            ),
        )
    )
    drafts = warehouse.restate(changed, build_raw_rows, "source_month")
    return run_concurrently(
        warehouse.spark, (partial(advance_key_range, draft) for draft in drafts)
    )


def draft_log(warehouse: Warehouse, loads: Sequence[Load]) -> list[Draft]:
    """Stage one log row per load and one `month_log` row per attempted folder. Nothing is published."""
    entries = {LOAD_LOG: [], MONTH_LOG: []}
    (next_id,) = warehouse.read(LOAD_LOG).selectExpr("coalesce(max(id), 0) + 1").first()
    for load_id, load in enumerate(loads, start=next_id):
        poll = load.poll
        released_at = datetime.combine(poll.release_date, time(), UTC)
        entries[LOAD_LOG].append(
            (load_id, released_at, load.status, load.error_message, poll.polled_at)
        )
        for folder in load.folders:
            outcome = (
                folder.source_month,
                "loaded" if folder.is_sound else "failed",
                folder.error,
            )
            entries[MONTH_LOG].append(
                (load_id, poll.poll_id, poll.release_date, *outcome)
            )
    writes = (
        partial(warehouse.write_rows, table, rows, _SCHEMAS[table])
        for table, rows in entries.items()
    )
    return [draft.appending() for draft in run_concurrently(warehouse.spark, writes)]


def assign_row_metadata(
    records: DataFrame, loaded_at: datetime, ids: range = ALL_KEYS
) -> DataFrame:
    """Assign each scanned record a unique `id` from `ids`, and the load time as `ingested_at`."""
    return with_surrogate_keys(records, "id", ids).withColumn(
        "ingested_at", lit(loaded_at)
    )


def _to_raw_rows(records: DataFrame, key_ranges: Mapping[Dataset, range]) -> DataFrame:
    """Tag records from several datasets with their raw `table_name` and an `id` from that table's key range."""

    def by_dataset(get_value: Callable[[Dataset], object]) -> Column:
        return coalesce(
            *(
                when(col("dataset") == dataset.name, get_value(dataset))
                for dataset in key_ranges
            )
        )

    keyed_df = assign_row_metadata(
        records, datetime.now(UTC), range(min(map(len, key_ranges.values())))
    )
    id_offset = by_dataset(lambda ds: key_ranges[ds].start)
    table = by_dataset(lambda ds: ds.table)
    return keyed_df.withColumns(
        {"id": col("id") + id_offset, "table_name": table}
    ).drop("release_date", "dataset")


def _format_error(exc: Exception) -> str:
    """Format an exception as a single log line, without the stack trace that Spark includes in its messages."""
    message = " ".join(str(exc).partition("\n\tat ")[0].split())
    return f"{type(exc).__name__}: {message[:_MAX_ERROR_LENGTH]}"
