"""Streaming jobs that track landed files and ingest the releases reported by polls."""

from collections.abc import Callable
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beatbook.jobs.build import BuildReport, build_marts
from beatbook.jobs.load import (
    stage_loads,
    last_loaded_release,
    logging_failure,
    plan_loads,
)
from beatbook.jobs.verdicts import Load, collect_polls
from beatbook.operators.bounded import collect_small
from beatbook.plans.screening import summarize_landed_files
from beatbook.sources.landing import read_landing_area, stream_arrivals
from beatbook.sources.task_io import PART_BYTES
from beatbook.sources.warehouse import Draft, Warehouse
from beatbook.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    publish_batches,
    publish_snapshots,
)

LANDED_FILES = "landed_files"

# Returns the files DataFrame for the given releases. Called per batch, so it picks up newly landed releases.
ReleaseFilesReader = Callable[[set[date]], DataFrame]


def follow_landed_files(
    files: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `landed_files` by applying `summarize_landed_files` to a streaming DataFrame of files."""
    return publish_snapshots(
        summarize_landed_files(files), warehouse, LANDED_FILES, trigger
    )


def follow_landing_area(
    root: str,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    part_bytes: int = PART_BYTES,
) -> StreamingQuery:
    """Maintain `landed_files` for a landing area, running `summarize_landed_files` on a release each time it arrives.

    Files are read the same way as in a load, so a month has invalid records here if and only if a load rejects it.
    """

    def stage_batch(arrivals: DataFrame) -> list[Draft]:
        releases = [
            row.release_date for row in collect_small(arrivals.distinct(), "releases")
        ]
        files = read_landing_area(
            warehouse.spark, root, releases, part_bytes=part_bytes, empty_files=True
        )
        return [
            warehouse.write(
                LANDED_FILES, summarize_landed_files(files), by_month="release_date"
            ).replacing(releases)
        ]

    return publish_batches(
        stream_arrivals(warehouse.spark, root),
        warehouse,
        "arrivals",
        stage_batch,
        trigger=trigger,
    )


def start_release_ingestion(
    polls: DataFrame,
    warehouse: Warehouse,
    read_files: ReleaseFilesReader,
    trigger: Trigger = AVAILABLE_NOW,
    on_loads: Callable[[list[Load]], None] | None = None,
) -> StreamingQuery:
    """Load and log the release of each incoming poll exactly once, in `poll_id` order within a batch.

    There is no watermark, since a release may revise any month. Polls in the same batch are evaluated
    together, and a month that several of them overwrite is written only once. `on_loads` is called with
    each batch's loads just before they are published.
    """

    def stage_batch(batch: DataFrame) -> list[Draft]:
        last_loaded = last_loaded_release(warehouse)
        # Skip leading polls for the currently loaded release, as its files may have been deleted.
        pending_polls = list(
            dropwhile(
                lambda poll: poll.release_date == last_loaded, collect_polls(batch)
            )
        )
        if not pending_polls:
            return []
        with logging_failure(warehouse, pending_polls):
            files = read_files({poll.release_date for poll in pending_polls})
            loads, drafts = stage_loads(
                warehouse, files, plan_loads(warehouse, files, pending_polls)
            )
        if on_loads:
            on_loads(loads)
        return drafts

    return publish_batches(
        polls, warehouse, "release_polls", stage_batch, trigger=trigger
    )


def incremental_refresh(
    polls: DataFrame, warehouse: Warehouse, read_files: ReleaseFilesReader
) -> tuple[list[Load], BuildReport]:
    """Process the polls received since the last run, then rebuild and validate the marts."""
    loads = []
    start_release_ingestion(
        polls, warehouse, read_files, on_loads=loads.extend
    ).awaitTermination()
    return loads, build_marts(warehouse, skip_after_failure=False)
