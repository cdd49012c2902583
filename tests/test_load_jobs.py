"""Tests for warehouse state after load and update jobs, including reruns and interrupted runs.

The invalid records and the corrupt archive are synthetic.
"""

from datetime import UTC, date, datetime
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from beatbook import Warehouse
from beatbook.jobs import load, revisions
from beatbook.jobs.case_status import CASE_STATUS, merge_latest_outcomes
from beatbook.jobs.inventory import ROW_COUNT_TABLES, build_month_inventory
from beatbook.jobs.parallel import side_by_side
from beatbook.jobs.unpack import load_zipped_release
from beatbook.jobs.verdicts import Poll
from beatbook.plans.facts import fct_outcomes
from beatbook.queries import inputs
from beatbook.queries.definitions import load_sql_definition
from beatbook.schemas import CRIMES, LOAD_LOG, OUTCOMES, SEARCHES
from beatbook.sources.archives import archives_from_table
from beatbook.sources.tables import read_table
from tests.awkward_tables import make_csv_text, make_zip_bytes
from tests.support import assert_rows_equal, to_dicts, run_sql, create_input_df

FIXED_NOW = datetime(2026, 7, 18, tzinfo=UTC)
MAY = Poll(date(2026, 5, 1), FIXED_NOW)
JUNE = Poll(date(2026, 6, 1), FIXED_NOW)


def make_release_file(month, dataset, num_records=1, **overrides):
    record = {
        "month": month,
        "reported_by": "North",
        "falls_within": "North",
        "crime_type": "Drugs",
        **overrides,
    }
    return {
        "path": f"{month}/north-{dataset.file_marker}.csv",
        "content": make_csv_text(dataset, [record] * num_records),
    }


def create_release_df(spark, poll, *files):
    return create_input_df(
        spark,
        "release_files",
        [{**file, "release_date": poll.release_date} for file in files],
    )


def sizes(warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return {
        row["source_month"]: [row[name] for name in ROW_COUNT_TABLES]
        for row in to_dicts(build_month_inventory(reopened))
    }


def get_load_statuses(warehouse):
    return [
        row.status
        for row in Warehouse(warehouse.spark, warehouse.root)
        .read(LOAD_LOG)
        .orderBy("id")
        .collect()
    ]


@pytest.fixture
def stocked(spark, tmp_path):
    """Return a warehouse seeded with one row per raw table per month, January to March."""
    rows = [{"month": f"2026-0{month}"} for month in (1, 2, 3)]
    seed = {
        dataset.table: create_input_df(spark, dataset.table, rows)
        for dataset in (CRIMES, OUTCOMES, SEARCHES)
    }
    return load.open_warehouse(spark, str(tmp_path), seed)


def test_invalid_month_keeps_existing_rows_while_others_are_replaced(spark, stocked):
    files_df = create_release_df(
        spark,
        MAY,
        make_release_file("2026-01", CRIMES, 2),
        make_release_file("2026-02", CRIMES, 5),
        make_release_file("2026-02", SEARCHES, longitude="west"),
        make_release_file("2023-06", OUTCOMES),
        make_release_file("2023-05", OUTCOMES),
    )
    expected = {
        "2023-06": [0, 1, 0],
        "2026-01": [2, 0, 0],
        "2026-02": [1, 1, 1],
        "2026-03": [1, 1, 1],
    }
    for num_attempts in (1, 2):
        (attempt,) = load.load_releases(stocked, files_df, [MAY])
        assert sizes(stocked) == expected
        assert get_load_statuses(stocked) == ["failure"] * num_attempts
    reason = "1 faulty record(s), such as bad_coordinate in 2026-02/north-stop-and-search.csv"
    assert attempt.error_message == f"2026-02: {reason}"
    assert stocked.read(CRIMES.table).select("id").distinct().count() == 4


def test_only_last_loaded_release_is_skipped(spark, stocked):
    files_df = create_release_df(spark, MAY, make_release_file("2026-01", CRIMES, 2))
    files_df = files_df.union(
        create_release_df(spark, JUNE, make_release_file("2026-01", CRIMES, 3))
    )
    assert [
        attempt.poll
        for attempt in load.load_releases(stocked, files_df, [MAY, MAY, JUNE])
    ] == [MAY, JUNE]
    assert load.load_releases(stocked, files_df, [JUNE]) == []
    assert (
        sizes(stocked)["2026-01"] == [3, 0, 0]
        and get_load_statuses(stocked) == ["success"] * 2
    )
    load.load_releases(stocked, files_df, [MAY])
    assert (
        sizes(stocked)["2026-01"] == [2, 0, 0]
        and get_load_statuses(stocked) == ["success"] * 3
    )


def list_partition_files(warehouse):
    return {
        (table, month): warehouse.read(table, [month]).inputFiles()
        for table in ROW_COUNT_TABLES.values()
        for month in ("2026-01", "2026-02")
    }


def test_load_rewrites_only_changed_partitions(spark, stocked):
    unchanged_files = make_release_file("2026-01", CRIMES, 2), make_release_file(
        "2026-02", OUTCOMES, 2
    )
    load.load_releases(
        stocked,
        create_release_df(
            spark, MAY, *unchanged_files, make_release_file("2026-02", SEARCHES)
        ),
        [MAY],
    )
    before = list_partition_files(stocked)

    reopened = load.open_warehouse(spark, stocked.root)
    load.load_releases(
        reopened,
        create_release_df(
            spark, JUNE, *unchanged_files, make_release_file("2026-02", CRIMES, 3)
        ),
        [JUNE],
    )
    rewritten = {
        key
        for key, paths in list_partition_files(reopened).items()
        if paths != before[key]
    }
    assert rewritten == {(CRIMES.table, "2026-02"), (SEARCHES.table, "2026-02")}
    assert sizes(reopened) == {
        "2026-01": [2, 0, 0],
        "2026-02": [3, 2, 0],
        "2026-03": [1, 1, 1],
    }
    assert get_load_statuses(reopened) == ["success"] * 2

    load.replace_months(
        reopened, create_release_df(spark, JUNE, unchanged_files[0]), [CRIMES]
    )
    assert (
        list_partition_files(reopened)[CRIMES.table, "2026-01"]
        != before[CRIMES.table, "2026-01"]
    )


def test_small_files_from_many_tasks_are_compacted_on_write(spark, stocked):
    files = [
        {**make_release_file("2026-01", CRIMES), "path": f"2026-01/{number}-street.csv"}
        for number in range(12)
    ]
    load.load_releases(
        stocked, create_release_df(spark, MAY, *files).repartition(6), [MAY]
    )
    january_df = stocked.read(CRIMES.table, ["2026-01"])
    assert (len(january_df.inputFiles()), january_df.count()) == (1, 12)


def test_change_detection_counts_duplicate_file_parts(spark, stocked):
    part = make_release_file("2026-01", CRIMES)
    load.load_releases(stocked, create_release_df(spark, MAY, part), [MAY])
    load.load_releases(
        stocked, create_release_df(spark, JUNE, part, part, part), [JUNE]
    )
    assert sizes(stocked)["2026-01"] == [3, 0, 0]


@pytest.mark.parametrize(
    "crimes_on_restart", [2, 4], ids=["same files", "corrected files"]
)
def test_crashed_load_commits_nothing_and_resumes(
    spark, stocked, monkeypatch, crimes_on_restart
):
    def create_files_df(num_crimes):
        return create_release_df(
            spark,
            MAY,
            make_release_file("2026-01", CRIMES, num_crimes),
            make_release_file("2026-01", OUTCOMES, 3),
        )

    def fail_publish(drafts):
        raise OSError("power cut")

    before = sizes(stocked)
    monkeypatch.setattr(stocked, "publish", fail_publish)
    with pytest.raises(OSError, match="power cut"):
        load.load_releases(stocked, create_files_df(2), [MAY])
    assert sizes(stocked) == before and get_load_statuses(stocked) == []
    (orphaned_folder,) = [
        folder for folder in stocked.unused_folders() if f"/{CRIMES.table}/" in folder
    ]

    restarted = load.open_warehouse(spark, stocked.root)
    load.load_releases(restarted, create_files_df(crimes_on_restart), [MAY])
    assert sizes(restarted) == {
        **before,
        "2026-01": [crimes_on_restart, 3, 0],
    } and get_load_statuses(restarted) == ["success"]
    assert (orphaned_folder in restarted.unused_folders()) == (crimes_on_restart != 2)


def test_month_write_failure_is_logged_while_other_months_load(
    spark, stocked, monkeypatch
):
    def fail_february_write(df, *args):
        failing_id = expr("if(source_month = '2026-02', raise_error('disk full'), id)")
        return Warehouse._write_apart(stocked, df.withColumn("id", failing_id), *args)

    files_df = create_release_df(
        spark,
        MAY,
        *(make_release_file(f"2026-0{month}", CRIMES, 2) for month in (1, 2, 3)),
    )
    monkeypatch.setattr(stocked, "_write_apart", fail_february_write)
    (attempt,) = load.load_releases(stocked, files_df, [MAY])
    assert sizes(stocked) == {
        "2026-01": [2, 0, 0],
        "2026-02": [1, 1, 1],
        "2026-03": [2, 0, 0],
    }
    assert (
        attempt.error_message.startswith("2026-02: could not be written")
        and "disk full" in attempt.error_message
    )

    monkeypatch.undo()
    load.load_releases(stocked, files_df, [MAY])
    assert sizes(stocked)["2026-02"] == [2, 0, 0] and get_load_statuses(stocked) == [
        "failure",
        "success",
    ]
    assert stocked.read(CRIMES.table).select("id").distinct().count() == 6


def test_read_failure_is_logged_before_raising(spark, stocked):
    files_df = create_release_df(
        spark, MAY, make_release_file("2026-01", CRIMES)
    ).withColumn("content", expr("string(raise_error(path))"))
    with pytest.raises(Exception, match="north-street"):
        load.load_releases(stocked, files_df, [MAY])
    assert sizes(stocked)["2026-01"] == [1, 1, 1] and get_load_statuses(stocked) == [
        "failure"
    ]


def test_load_scans_input_once_to_validate_and_once_to_write(spark, stocked):
    def count_reads(batches):
        for batch in batches:
            read_count.add(batch.num_rows)
            yield batch

    read_count = spark.sparkContext.accumulator(0)
    files_df = create_release_df(
        spark,
        MAY,
        *(
            make_release_file("2026-01", dataset, 2)
            for dataset in (CRIMES, OUTCOMES, SEARCHES)
        ),
    )
    load.load_releases(
        stocked, files_df.mapInArrow(count_reads, files_df.schema), [MAY]
    )
    assert sizes(stocked)["2026-01"] == [2, 2, 2] and read_count.value == 2 * 3


def test_task_retries_do_not_lose_or_duplicate_rows(spark, stocked):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    files = [
        {
            **make_release_file("2026-01", CRIMES, 50),
            "path": f"2026-01/{number}-street.csv",
        }
        for number in range(12)
    ]
    files_df = create_release_df(spark, MAY, *files)
    load.load_releases(
        stocked, files_df.mapInArrow(fail_on_first_attempt, files_df.schema), [MAY]
    )
    assert_rows_equal(
        stocked.read(CRIMES.table).selectExpr("count(*)", "count(DISTINCT id)"),
        [(602, 602)],
    )


def test_month_replacement_is_atomic_for_concurrent_readers(spark, stocked):
    files_df = create_release_df(
        spark,
        MAY,
        *(
            make_release_file("2026-01", dataset, 2)
            for dataset in (CRIMES, OUTCOMES, SEARCHES)
        ),
    )
    observed_counts = [sizes(stocked)["2026-01"]]
    with side_by_side(spark) as submit:
        load_future = submit(load.load_releases, stocked, files_df, [MAY])
        while not load_future.done():
            observed_counts.append(sizes(stocked)["2026-01"])
    observed_counts.append(sizes(stocked)["2026-01"])
    assert [state for state, _ in groupby(observed_counts)] == [[1, 1, 1], [2, 2, 2]]


def test_corrupt_archive_aborts_release_and_is_logged(spark, stocked):
    valid_file = make_release_file("2026-01", CRIMES, 2)
    contents = [
        make_zip_bytes({valid_file["path"]: valid_file["content"]}),
        b"<html>Not found</html>",
    ]
    archives = [
        {"release_date": MAY.release_date, "content": content} for content in contents
    ]
    archives_df = create_input_df(spark, "release_archives", archives)
    before = sizes(stocked)
    assert (
        "1 damaged volume(s)"
        in load_zipped_release(
            stocked, archives_from_table(archives_df), MAY
        ).error_message
    )
    assert sizes(stocked) == before and get_load_statuses(stocked) == ["failure"]


def test_backfill_is_idempotent(spark, tmp_path):
    warehouse = load.open_warehouse(spark, str(tmp_path))
    files_df = create_release_df(
        spark,
        MAY,
        make_release_file("2026-01", CRIMES, 2),
        make_release_file("2026-02", CRIMES, 3),
    )
    files_df = files_df.union(
        create_release_df(
            spark,
            JUNE,
            make_release_file("2026-01", SEARCHES),
            make_release_file("2026-02", CRIMES, crime_type=""),
        )
    )
    for _ in range(2):
        load.backfill(warehouse, files_df, FIXED_NOW)
        assert sizes(warehouse) == {"2026-01": [0, 0, 1], "2026-02": [3, 0, 0]}


def test_incremental_type_history_matches_full_build_and_is_idempotent(
    spark, awkward_dir, warehouse, tmp_path
):
    stored_df = read_table(spark, awkward_dir, CRIMES.table)
    files_df = inputs.read_release_files(spark, awkward_dir)
    expected = to_dicts(
        revisions.update_type_history(
            Warehouse(spark, str(tmp_path / "at-once")), stored_df, files_df
        )
    )
    for cutoff_date in ("2025-09-01", "2025-10-01", "2025-11-01"):
        revisions.update_type_history(
            warehouse, stored_df, files_df.filter(f"release_date <= '{cutoff_date}'")
        )
    for _ in range(2):
        assert_rows_equal(
            revisions.update_type_history(warehouse, stored_df, files_df), expected
        )


def test_refresh_rewrites_only_affected_months(spark, warehouse):
    month_pairs = [
        ("2025-11", "2025-11"),
        ("2025-12", "2025-12"),
        ("2025-12", "2026-01"),
        ("2026-01", "2026-01"),
    ]
    rows = [
        {"crime_id": "c", "month": month, "source_month": source_month}
        for month, source_month in month_pairs
    ]
    revisions.init_force_month_types(
        warehouse, create_input_df(spark, CRIMES.table, rows)
    )
    november_files = warehouse.read(
        revisions.FORCE_MONTH_TYPES, ["2025-11-01"]
    ).inputFiles()
    months = revisions.refresh_changed_months(
        warehouse, create_release_df(spark, MAY, make_release_file("2026-01", OUTCOMES))
    )
    assert months == [date(2025, 12, 1), date(2026, 1, 1)]
    expected = [(date(2025, month, 1), "North", "Burglary", 1) for month in (11, 12)]
    assert_rows_equal(warehouse.read(revisions.FORCE_MONTH_TYPES), expected)
    assert (
        warehouse.read(revisions.FORCE_MONTH_TYPES, ["2025-11-01"]).inputFiles()
        == november_files
    )


def test_case_statuses_are_independent_of_batching(spark, awkward_dir, warehouse):
    updates_df = inputs.read_outcomes(spark, awkward_dir)
    for batch_filter in ("year(month) = 2025", "id <= 400", "id <= 400", "id > 400"):
        statuses_df = merge_latest_outcomes(warehouse, updates_df.filter(batch_filter))
    assert_rows_equal(
        statuses_df, run_sql(awkward_dir, load_sql_definition("merge_latest_outcomes"))
    )


def test_merge_rewrites_only_partitions_with_changed_statuses(spark, warehouse):
    def merge_batch(*updates):
        rows = [
            {"id": outcome_id, "crime_id": crime_id, "month": month}
            for outcome_id, crime_id, month in updates
        ]
        merge_latest_outcomes(
            warehouse, fct_outcomes(create_input_df(spark, OUTCOMES.table, rows))
        )
        return {
            month: warehouse.read(CASE_STATUS, [month]).inputFiles()
            for month in warehouse.months(CASE_STATUS)
        }

    before = merge_batch(
        (1, "a", "2026-01"),
        (2, "b", "2026-02"),
        (3, "c", "2026-03"),
        (4, "d", "2026-04"),
    )
    after = merge_batch((2, "b", "2026-02"), (5, "c", "2026-06"), (6, "d", "2025-12"))
    assert {month for month in after if after[month] == before.get(month)} == {
        "2026-01-01",
        "2026-02-01",
    }
    statuses_df = warehouse.read(CASE_STATUS).selectExpr(
        "crime_id", "outcome_id", "month(first_month)"
    )
    assert_rows_equal(
        statuses_df, [("a", 1, 1), ("b", 2, 2), ("c", 5, 3), ("d", 4, 12)]
    )
