"""Test exactly-once processing when a stream crashes just before or just after publishing a micro-batch."""

from datetime import date
from functools import partial
from itertools import cycle, starmap
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beatbook import Warehouse
from beatbook.jobs.build import CRIME_FACT
from beatbook.jobs.verdicts import validate_folders
from beatbook.plans.report import cast_decimals_to_double
from beatbook.queries import inputs
from beatbook.queries.definitions import load_sql_definition
from beatbook.schemas import CRIMES, LOAD_LOG, OUTCOMES
from beatbook.sources.landing import mark_landed, read_landing_area
from beatbook.sources.tables import read_table
from beatbook.streaming import crimes, releases, searches
from beatbook.streaming.replay import replay
from beatbook.streaming.sinks import compact
from tests.awkward_tables import make_csv_text
from tests.plain_loader import ReferenceWarehouse
from tests.support import assert_rows_equal, run_sql


class CrashingWarehouse(Warehouse):
    def __init__(self, spark, root, after_publishing):
        super().__init__(spark, root)
        self.after_publishing = after_publishing

    def publish(self, staged_writes, progress=None):
        if self.after_publishing:
            super().publish(staged_writes, progress)
        raise OSError("power cut")


def run_with_crashes(spark, root, batches, start_query):
    for streams, after_publishing in zip(batches, cycle([True, False])):
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query(
                *streams, CrashingWarehouse(spark, root, after_publishing)
            ).awaitTermination()
        start_query(*streams, Warehouse(spark, root)).awaitTermination()
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("definition", "tables", "follow", "result"),
    [
        (
            "crimes_by_lsoa_latlong_month",
            ["raw_crimes"],
            crimes.follow_area_month_counts,
            lambda warehouse: cast_decimals_to_double(
                warehouse.read(crimes.AREA_MONTH_COUNTS)
            ),
        ),
        (
            "stream_distinct_outcomes",
            ["raw_outcomes"],
            crimes.follow_distinct_outcomes,
            lambda warehouse: warehouse.read(crimes.DISTINCT_OUTCOMES),
        ),
        (
            "stream_crime_outcome_matches",
            ["raw_crimes", "raw_outcomes"],
            crimes.follow_crime_outcome_matches,
            lambda warehouse: warehouse.read(crimes.OUTCOME_MATCHES),
        ),
        (
            "stream_search_weekly_windows",
            ["raw_stop_and_search"],
            searches.follow_weekly_searches,
            lambda warehouse: warehouse.read(searches.WEEKLY_SEARCHES),
        ),
        (
            "stream_search_bursts",
            ["raw_stop_and_search"],
            searches.follow_search_slots,
            lambda warehouse: searches.detect_search_bursts(
                warehouse.read(searches.SEARCH_SLOTS)
            ),
        ),
    ],
    ids=["area months", "distinct outcomes", "matches", "weekly windows", "bursts"],
)
def test_out_of_order_rows_are_processed_exactly_once_across_crashes(
    spark, awkward_dir, tmp_path, definition, tables, follow, result
):
    batches = replay(
        [read_table(spark, awkward_dir, table) for table in tables],
        "hash(id)",
        deliveries=3,
    )
    warehouse = run_with_crashes(spark, str(tmp_path), batches, follow)
    assert_rows_equal(
        result(warehouse), run_sql(awkward_dir, load_sql_definition(definition))
    )


def test_stream_resumes_after_table_compaction(spark, awkward_dir, warehouse):
    for streams in replay([read_table(spark, awkward_dir, "raw_outcomes")], "hash(id)"):
        crimes.follow_distinct_outcomes(*streams, warehouse).awaitTermination()
        compact(warehouse, crimes.DISTINCT_OUTCOMES)
    outcomes_df = warehouse.read(crimes.DISTINCT_OUTCOMES)
    assert (
        len(outcomes_df.inputFiles())
        == len(warehouse.months(crimes.DISTINCT_OUTCOMES))
        > 1
    )
    assert_rows_equal(
        outcomes_df,
        run_sql(awkward_dir, load_sql_definition("stream_distinct_outcomes")),
    )


def test_starting_stream_does_not_modify_session_config(
    spark, awkward_dir, warehouse, monkeypatch
):
    streams = next(
        replay([read_table(spark, awkward_dir, "raw_stop_and_search")], "id")
    )
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *setting: pytest.fail(f"{setting} was set.")
    )
    searches.follow_weekly_searches(*streams, warehouse).awaitTermination()
    state_partitions = list(Path(warehouse.root).glob("_checkpoints/*/state/0/[0-9]*"))
    assert len(state_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lost_checkpoint_fails_stream_instead_of_dropping_batches(
    spark, awkward_dir, warehouse
):
    warehouse.publish([], {crimes.DISTINCT_OUTCOMES: 5})
    streams = next(replay([read_table(spark, awkward_dir, "raw_outcomes")], "id"))
    with pytest.raises(StreamingQueryException, match="behind its table"):
        crimes.follow_distinct_outcomes(*streams, warehouse).awaitTermination()


def test_landed_files_are_counted_once_across_crashes(spark, awkward_dir, tmp_path):
    batches = replay([inputs.read_release_files(spark, awkward_dir)], "hash(file_id)")
    warehouse = run_with_crashes(
        spark, str(tmp_path), batches, releases.follow_landed_files
    )
    landed_df = warehouse.read(releases.LANDED_FILES)
    files = [
        file
        for release_files in ReferenceWarehouse(awkward_dir).releases.values()
        for file in release_files
        if file.dataset
    ]
    expected = (len(files), sum(len(file.fields()) for file in files))
    assert_rows_equal(landed_df.selectExpr("sum(files)", "sum(records)"), [expected])


def test_landing_area_stream_is_consistent_with_batch_read(spark, tmp_path):
    def write_release(release_date, files):
        for name, content in files.items():
            path = Path(landing_dir, str(release_date), "2026-01", name)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content)
        mark_landed(spark, landing_dir, release_date)
        return [landing_dir]

    landing_dir = f"{tmp_path}/landing"
    first_release = date(2026, 2, 1)
    second_release = date(2026, 3, 1)
    valid_csv = make_csv_text(
        OUTCOMES,
        [{"month": "2026-01", "reported_by": "North", "falls_within": "North"}] * 200,
    )
    files = {
        "empty-outcomes": "",
        "_late-outcomes": "Month\n2026-01\n",
        "large-outcomes": valid_csv,
        "old/outcomes": valid_csv,
    }
    batches = starmap(
        write_release,
        [
            (first_release, files),
            (second_release, {"a-outcomes": valid_csv}),
            (second_release, {"b-outcomes": valid_csv}),
        ],
    )
    start_query = partial(releases.follow_landing_area, part_bytes=300)
    warehouse = run_with_crashes(spark, f"{tmp_path}/warehouse", batches, start_query)
    expected = [
        (first_release, "2026-01", "outcomes", 3, 201, 1),
        (second_release, "2026-01", "outcomes", 2, 400, 0),
    ]
    assert_rows_equal(warehouse.read(releases.LANDED_FILES), expected)
    assert [
        folder.is_sound
        for folder in validate_folders(read_landing_area(spark, landing_dir))
    ] == [False, True]


def test_polls_are_logged_once_across_crashes_and_marts_are_refreshed(
    spark, awkward_dir
):
    reference = ReferenceWarehouse(awkward_dir)
    expected = []
    for poll in reference.polls:
        if (
            statuses := reference.load(poll["release_date"], poll["polled_at"])
        ) is not None:
            load_status = "failure" if "failed" in statuses.values() else "success"
            expected.append((10 + len(expected), load_status, poll["polled_at"]))

    def get_release_files(release_dates):
        return inputs.read_release_files(spark, awkward_dir)

    poll_streams = []

    def start_query(polls_df, warehouse):
        poll_streams.append(polls_df)
        return releases.start_release_ingestion(polls_df, warehouse, get_release_files)

    batches = replay([inputs.polls(spark, awkward_dir)], "poll_id")
    warehouse = run_with_crashes(
        spark,
        inputs.create_seeded_warehouse(spark, awkward_dir).root,
        batches,
        start_query,
    )
    releases.incremental_refresh(poll_streams[-1], warehouse, get_release_files)
    assert_rows_equal(
        warehouse.read(LOAD_LOG)
        .filter("id >= 10")
        .select("id", "status", "checked_at"),
        expected,
    )
    assert_rows_equal(
        warehouse.read(CRIME_FACT).select("id").distinct(),
        warehouse.read(CRIMES.table).select("id"),
    )
    assert warehouse.read(CRIME_FACT).count() == sum(
        map(len, reference.rows[CRIMES].values())
    )
