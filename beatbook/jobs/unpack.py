"""Extract and load zipped releases. `sources.archives` reads the zip archives from a table or from storage."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from beatbook.jobs.inventory import count_by_table, raw_row_keys
from beatbook.jobs.load import stage_loads, last_loaded_release, logging_failure
from beatbook.jobs.verdicts import Load, Poll, collect_polls, evaluate_polls
from beatbook.operators.bounded import broadcast_if_small, create_small_df
from beatbook.sources.archives import (
    find_corrupt_archives,
    stage_members,
    find_path_conflicts,
    commit_members,
    read_members,
    archives_from_table,
    archives_from_paths,
)
from beatbook.sources.folders import Folder, TemporaryFolder
from beatbook.sources.landing import mark_landed
from beatbook.sources.scratch import materialize
from beatbook.sources.task_io import materialize_parts
from beatbook.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def extract_archives(archives: DataFrame, destination: str) -> DataFrame:
    """Extract the valid archives into one folder per release, and return an extraction report.

    The report has a row per file with its `bytes` and `sha256`, and a row per corrupt archive with its `error`.
    An archive also counts as corrupt if a member's name is too long, or if a file path conflicts with a folder.
    Each member is decompressed once, to a staging file that is committed only if its whole archive is valid.
    """
    spark = archives.sparkSession
    staging_dir = TemporaryFolder(spark, destination, "_unpacking")
    try:
        members = materialize(stage_members(archives, staging_dir))
        corrupt = find_corrupt_archives(members)
        conflicts = find_path_conflicts(
            members.join(corrupt, "archive_id", "left_anti")
        )
        rejected = broadcast_if_small(corrupt.union(find_corrupt_archives(conflicts)))
        valid_members = members.join(rejected, "archive_id", "left_anti")
        commit_members(valid_members, staging_dir, Folder(spark, destination))
    finally:
        staging_dir.remove()
    _LOG.info("Unpacked the sound volumes to %s.", destination)
    files = valid_members.filter("NOT endswith(member, '/')")
    extracted = files.selectExpr(
        "archive_id", "release_date", "member", "bytes", "sha256", "true AS ok", "error"
    )
    return extracted.unionByName(
        rejected.selectExpr("*", "false AS ok"), allowMissingColumns=True
    )


def land_release(
    spark: SparkSession, paths: Sequence[str], release_date: date, landing_area: str
) -> str | None:
    """Extract a release's zips and mark it as landed. If any is corrupt, return the error and leave it unmarked."""
    error = _summarise_corrupt_volumes(
        extract_archives(archives_from_paths(spark, paths, release_date), landing_area)
    )
    if not error:
        mark_landed(spark, landing_area, release_date)
    return error


def load_zipped_release(
    warehouse: Warehouse, archives: DataFrame, poll: Poll
) -> Load | None:
    """Load one zipped release, or return None without extracting it if it is the last one loaded.

    Every checksum is verified first. One corrupt archive aborts the release, which is logged as a
    failure: loading only the other archives would overwrite complete months with partial data.
    """
    if poll.release_date == last_loaded_release(warehouse):
        return None
    with logging_failure(warehouse, [poll]):
        members = materialize_parts(read_members(archives))
        files = members.select("release_date", "path", "content", "first_record")
        error = _summarise_corrupt_volumes(members)
        planned = [Load(poll, damage=error)] if error else evaluate_polls(files, [poll])
        (load,), drafts = stage_loads(warehouse, files, planned)
    warehouse.publish(drafts)
    return load


def load_zipped_releases(
    warehouse: Warehouse, archives: DataFrame, polls: Sequence[Poll]
) -> list[Load]:
    """Load each poll's zipped release in order, like `load_releases`."""
    archives_per_poll = (
        archives.filter(col("release_date") == poll.release_date) for poll in polls
    )
    return list(
        filter(
            None, map(partial(load_zipped_release, warehouse), archives_per_poll, polls)
        )
    )


def load_fetched_volumes(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Load a table of downloaded archives release by release, each as of the time its last archive was fetched.

    Returns one row per release: its `status` (`skipped`, `corrupt`, `failure` or `success`), the
    number of months loaded and failed, and the row count of each raw table afterwards.
    """
    spark, results = warehouse.spark, []
    fetches = downloads.groupBy("release_date").agg(
        expr("max(fetched_at) AS polled_at"), expr("NULL AS poll_id")
    )
    snapshots = create_small_df(spark, [], "release_date date, table_name string")
    for poll in collect_polls(fetches):
        archives = archives_from_table(
            downloads.filter(col("release_date") == poll.release_date)
        )
        if (load := load_zipped_release(warehouse, archives, poll)) is None:
            results.append((poll.release_date, "skipped", 0, 0))
        else:
            status = "corrupt" if load.damage else load.status
            results.append(
                (poll.release_date, status, len(load.loaded), len(load.failed))
            )
        snapshots = snapshots.union(
            raw_row_keys(warehouse).select(lit(poll.release_date), "table_name")
        )
    report = create_small_df(
        spark,
        results,
        "release_date date, status string, months_loaded long, months_failed long",
    )
    return report.join(
        count_by_table(snapshots, "release_date"), "release_date", "left"
    ).fillna(0)


def _summarise_corrupt_volumes(members: DataFrame) -> str | None:
    return (
        find_corrupt_archives(members)
        .selectExpr("concat(count(*), ' damaged volume(s): ', min(error))")
        .first()[0]
    )
