"""Tests for warehouse publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from beatbook import Warehouse
from beatbook.operators.bounded import create_small_df
from beatbook.sources import scratch
from tests.support import assert_rows_equal


def write_monthly_counts(warehouse, rows):
    return warehouse.write(
        "counts", create_small_df(warehouse.spark, rows, "month string, n int"), "month"
    )


def test_publish_overwrites_only_specified_partitions(warehouse):
    warehouse.publish(
        [
            write_monthly_counts(
                warehouse, [("2026-01", 1), ("2026-02", 2), ("2026-03", 3)]
            )
        ]
    )
    original_files = warehouse.read("counts", ["2026-01"]).inputFiles()
    warehouse.publish(
        [
            write_monthly_counts(warehouse, [("2026-02", 20)]).replacing(
                ["2026-02", "2026-03"]
            )
        ]
    )
    warehouse.publish([write_monthly_counts(warehouse, [("2026-02", 21)]).appending()])
    assert_rows_equal(
        warehouse.read("counts"), [("2026-01", 1), ("2026-02", 20), ("2026-02", 21)]
    )
    assert warehouse.read("counts", ["2026-01"]).inputFiles() == original_files
    assert warehouse.months("counts") == {"2026-01", "2026-02"}
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "month=2026-02",
        "month=2026-03",
    ]


def test_non_restatement_write_clears_partition_origin(warehouse):
    warehouse.publish(
        [
            write_monthly_counts(warehouse, []).restating(
                {"2026-01": "a", "2026-02": "b", "2026-03": "c"}
            )
        ]
    )
    warehouse.publish(
        [write_monthly_counts(warehouse, [("2026-01", 1)]).replacing(["2026-02"])]
    )
    assert warehouse.origins("counts") == {"2026-03": "c"}
    warehouse.publish([write_monthly_counts(warehouse, [])])
    assert warehouse.origins("counts") == {}


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.publish([write_monthly_counts(warehouse, [("2026-01", 1)])], {"job": 1})
    staged_write = write_monthly_counts(warehouse, [("2026-01", 2)])
    reader = Warehouse(spark, warehouse.root)
    warehouse.publish([staged_write], {"job": 2})
    for snapshot, expected in ((reader, 1), (Warehouse(spark, warehouse.root), 2)):
        assert_rows_equal(snapshot.read("counts"), [("2026-01", expected)])
        assert snapshot.progress("job") == expected


def test_concurrent_writer_cannot_overwrite_committed_data(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.publish([write_monthly_counts(warehouse, [("2026-01", 1)])])
    with pytest.raises(FileExistsError):
        stale_writer.publish([write_monthly_counts(stale_writer, [("2026-01", 2)])])
    assert_rows_equal(Warehouse(spark, warehouse.root).read("counts"), [("2026-01", 1)])
    assert len(warehouse.unused_folders()) == 1


def test_restate_reuses_only_completed_unpublished_writes(spark, warehouse):
    def stage_restatement(value_expr):
        df = spark.range(1).selectExpr(
            "'counts' AS table_name", "'2026-01' AS month", f"int({value_expr}) AS n"
        )
        return warehouse.restate(
            {"counts": {"2026-01": "same files"}}, lambda tables: df, "month"
        )[0]

    warehouse.publish([write_monthly_counts(warehouse, [])])
    with pytest.raises(Exception, match="disk full"):
        stage_restatement("raise_error('disk full')")
    staged_write = stage_restatement(1)
    assert_rows_equal(warehouse.preview(staged_write), [("2026-01", 1)])
    assert stage_restatement(1) == staged_write
    warehouse.publish([staged_write])
    assert stage_restatement(1) != staged_write


def test_read_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="counts"):
        warehouse.read("counts")


def test_intermediate_data_is_written_to_scratch_directory(spark):
    root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(
        root in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.stored_for_now(spark.range(3), spark) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3 and folder.parent == Path(root)
    assert not folder.exists() and folder.parent.exists()


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:///work"
