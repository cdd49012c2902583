"""Tests for exporting and restoring the raw tables. The archive corruption is synthetic."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import expr

from beatbook.jobs.export import ExportError, export_snapshot, verify_snapshot
from beatbook.queries import landing
from beatbook.schemas import COORDINATES, CRIMES, DATASETS
from tests.awkward_tables import TEXTS
from tests.plain_loader import ReleaseFile, read_rows, unzip
from tests.support import assert_rows_equal, create_input_df


def test_exported_file_totals_match_raw_rows(data_dir, result_of):
    rows_by_file, expected = defaultdict(list), []
    for dataset in DATASETS:
        for row in read_rows(data_dir, dataset.table):
            rows_by_file[row["source_month"], dataset, row.get("falls_within")].append(
                row
            )
    for (month, dataset, force), rows in rows_by_file.items():
        texts = [
            row[name]
            for row in rows
            for name in dataset.headers
            if name not in COORDINATES
        ]
        numbers = [row[name] for row in rows for name in COORDINATES]
        totals = (
            (texts + numbers).count(None),
            sum(map(len, filter(None, texts))),
            sum(filter(None, numbers)),
        )
        expected.append((month, dataset.name, force, len(rows), *totals))
    exported = result_of(landing.export_snapshot_archive)
    assert_rows_equal(exported.drop_columns("path"), expected)
    assert len(exported["path"].unique()) == len(expected)


def test_export_round_trips_and_verification_detects_mismatches(spark, tmp_path):
    forces = ["a/stop-and-search", "A/Stop-and-search"]
    crimes = [
        {"falls_within": force, "context": text, "longitude": 0}
        for force in forces
        for text in TEXTS * 2
    ]
    raw_tables = {
        dataset.table: create_input_df(
            spark, dataset.table, crimes if dataset is CRIMES else []
        )
        for dataset in DATASETS
    }
    export_snapshot(raw_tables, str(tmp_path))
    (archive_path,) = tmp_path.glob("zip/*")
    members = unzip(archive_path.read_bytes())
    assert members == {
        f"2026-01/{path.name}": path.read_bytes()
        for path in tmp_path.glob("files/2026-01/*")
    }
    restored = [
        row
        for path, text in members.items()
        for row, _ in ReleaseFile(0, date.min, path, text.decode()).checked()
    ]
    assert_rows_equal(raw_tables[CRIMES.table].select(*CRIMES.columns), restored)

    with pytest.raises(FileExistsError):
        export_snapshot(raw_tables, str(tmp_path))
    modified_df = raw_tables[CRIMES.table].withColumn(
        "context", expr("if(id = 1, lower(context), context)")
    )
    with pytest.raises(ExportError, match="not those of the raw tables"):
        verify_snapshot(raw_tables | {CRIMES.table: modified_df}, str(tmp_path))
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(ExportError, match="damaged"):
        verify_snapshot(raw_tables, str(tmp_path))
