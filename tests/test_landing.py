"""Tests for extracting, reading and validating release files. The malformed files are synthetic."""

import csv
import hashlib
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.jobs.load import load_releases
from beatbook.jobs.screen import quarantine_invalid_records
from beatbook.jobs.unpack import extract_archives
from beatbook.jobs.verdicts import collect_polls, validate_folders
from beatbook.operators.bounded import create_small_df
from beatbook.plans.screening import find_invalid_records
from beatbook.queries import inputs, landing
from beatbook.schemas import CRIMES, OUTCOMES, SEARCH_FLAGS, SEARCHES
from beatbook.sources.archives import (
    stage_members,
    commit_members,
    read_members,
    archives_from_table,
    archives_from_paths,
)
from beatbook.sources.csv_text import split_into_parts, read_fields, split_records
from beatbook.sources.folders import Folder
from beatbook.sources.landing import read_release_folder
from beatbook.sources.releases import validate_records, scan_dataset
from beatbook.sources.scratch import materialize
from beatbook.sources.task_io import StorageError, StoredFile
from tests.awkward_tables import make_csv_text, make_zip_bytes
from tests.plain_loader import (
    RAW_DATASETS,
    ReferenceWarehouse,
    parse_month_folders,
    read_rows,
    read_releases,
    unzip,
    get_reload_months,
)
from tests.support import assert_rows_equal, to_dicts, create_input_df

RELEASE_DATE = date(2026, 2, 1)


def list_dataset_files(data_dir, dataset=None):
    files = [file for release in read_releases(data_dir).values() for file in release]
    return [file for file in files if dataset in (None, file.dataset)]


def read_sample_csv(spark, *contents):
    split_df = split_records(
        create_small_df(spark, enumerate(contents), "file int, content string")
    )
    records_df = read_fields(split_df, {"a": "A", "b": "B", "c": "C"}).filter(
        "record IS NOT NULL"
    )
    return records_df.select("file", "record_index", "a", "b", "c")


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (landing.scan_street_csv, CRIMES),
        (landing.scan_outcomes_csv, OUTCOMES),
        (landing.scan_search_csv, SEARCHES),
    ],
    ids=["crimes", "outcomes", "searches"],
)
def test_scans_match_python_csv_module(spark, data_dir, query, dataset):
    files = list_dataset_files(data_dir, dataset)
    expected = [
        (file.release_date, file.folder, *row.values())
        for file in files
        for row, _ in file.checked()
        if row
    ]
    assert_rows_equal(query(spark, data_dir), expected)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('ab ,"\\\r\n#\0é\u2028\U0001f6b2', max_size=6)] * 3),
        min_size=20,
        max_size=60,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, records):
    contents = []
    for dialect in ({}, {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"}):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, **dialect).writerows(
            [("C", "A", "B"), *((c, a, b) for a, b, c in records)]
        )
        contents.append(buffer.getvalue())
    expected = [
        (file, index, *(field or None for field in row))
        for file in (0, 1)
        for index, row in enumerate(records)
    ]
    assert_rows_equal(read_sample_csv(spark, *contents), expected)


def test_parses_stray_quotes_duplicate_headers_and_ragged_records(spark):
    content = 'A,B,A\nlost,5" blade,x\n\n \n""\r\nlost,b,6" nail,surplus'
    expected = [("x", '5" blade'), (None, None), (None, None), ('6" nail', "b")]
    assert_rows_equal(read_sample_csv(spark, content).select("a", "b"), expected)


def test_large_field_is_not_truncated(spark):
    field = 'line, "quoted"\n' * 200_000
    assert_rows_equal(
        read_sample_csv(spark, 'A,B\n"' + field.replace('"', '""') + '",end').select(
            "a", "b"
        ),
        [(field, "end")],
    )


def test_invalid_records_are_counted_per_file(spark, data_dir):
    error_counts = Counter(
        (file.file_id, file.release_date, file.folder, error)
        for file in list_dataset_files(data_dir)
        for _, error in file.checked()
        if error
    )
    assert_rows_equal(
        landing.enforce_raw_schema(spark, data_dir),
        [(*key, count) for key, count in error_counts.items()],
    )


def test_invalid_records_are_quarantined_verbatim(spark, warehouse):
    content = (
        make_csv_text(OUTCOMES, [])
        + "a,2026-01,North,North\nb,2026-01,,North,west\nc,2026-01, ,NULL\nd,2026-01"
    )
    file = {
        "release_date": RELEASE_DATE,
        "path": "2026-01/outcomes",
        "content": content,
    }
    files_df = create_input_df(spark, "release_files", [file])
    assert_rows_equal(
        quarantine_invalid_records(warehouse, files_df).select(
            "record_index", "record", "error"
        ),
        [
            (1, "b,2026-01,,North,west", "bad_coordinate"),
            (3, "d,2026-01", "missing_value"),
        ],
    )


def test_precheck_reports_unparseable_search_fields(spark, data_dir):
    def is_parseable(header, value):
        if header != "Date":
            token = value.strip().lower()
            is_prefix = any(
                literal.startswith(token) for literal in ("true", "yes", "false", "no")
            )
            return token in ("on", "of", "off", "1", "0") or (token and is_prefix)
        try:
            return re.fullmatch(
                r".{10}T[0-2]\d:.{5}(Z|.{6})", value
            ) and datetime.fromisoformat(value)
        except ValueError:
            return False

    headers = [SEARCHES.headers[name] for name in ("date", *SEARCH_FLAGS)]
    unparseable_counts = Counter(
        (file.release_date, file.folder, header, fields[header])
        for file in list_dataset_files(data_dir, SEARCHES)
        for fields in file.fields()
        for header in headers
        if fields.get(header) and not is_parseable(header, fields[header])
    )
    assert_rows_equal(
        landing.precheck_search_casts(spark, data_dir),
        [(*key, count) for key, count in unparseable_counts.items()],
    )


def test_release_row_losses_are_detected_before_loading(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    folders = {
        (day, month): rows
        for day, files in reference.releases.items()
        for month, rows in parse_month_folders(files).items()
    }
    reload_windows = {
        poll["release_date"]: get_reload_months(poll["polled_at"])
        for poll in reversed(reference.polls)
    }
    for dataset in (CRIMES, OUTCOMES, SEARCHES):
        stored_counts = Counter(
            (row["source_month"], row.get("falls_within"))
            for row in read_rows(data_dir, dataset.table)
        )
        released_counts = Counter(
            (
                file.release_date,
                file.folder,
                None if dataset is SEARCHES else fields.get("Falls within"),
            )
            for file in list_dataset_files(data_dir, dataset)
            for fields in file.fields()
        )
        for release_date, folder in folders:
            for (month, force), before in stored_counts.items():
                if (
                    month == folder
                    and (after := released_counts[release_date, month, force]) < before
                ):
                    load_conditions = (
                        month in reload_windows.get(release_date, ()),
                        folders[release_date, month] is not None,
                    )
                    metrics = before, after, 1 - after / before
                    expected.append(
                        (
                            release_date,
                            month,
                            dataset.table,
                            force,
                            *metrics,
                            *load_conditions,
                            all(load_conditions),
                        )
                    )
    assert_rows_equal(result_of(landing.release_row_losses), expected)


def test_predicted_row_losses_match_actual_load(spark, awkward_dir):
    def count_rows():
        rows = [
            (dataset.table, row)
            for dataset in RAW_DATASETS
            for row in to_dicts(warehouse.read(dataset.table))
        ]
        return Counter(
            (row["source_month"], table, row.get("falls_within")) for table, row in rows
        )

    warehouse = inputs.create_seeded_warehouse(spark, awkward_dir)
    poll = collect_polls(inputs.polls(spark, awkward_dir))[1]
    losses_df = landing.release_row_losses(spark, awkward_dir).filter(
        f"release_date = '{poll.release_date}'"
    )
    before = count_rows()
    load_releases(warehouse, inputs.read_release_files(spark, awkward_dir), [poll])
    loss_exprs = (
        "source_month",
        "table_name",
        "falls_within",
        "stored_rows - released_rows",
    )
    assert_rows_equal(
        losses_df.filter("would_erase").selectExpr(*loss_exprs),
        [(*key, n) for key, n in (before - count_rows()).items()],
    )
    assert losses_df.select("would_erase").distinct().count() == 2


def test_coordinates_with_non_ascii_digits_are_invalid(spark):
    record = {"month": "2026-01", "reported_by": "North", "falls_within": "North"}
    content = make_csv_text(
        OUTCOMES, [{**record, "latitude": digits} for digits in ("52", "\u0665\u0662")]
    )
    files_df = create_input_df(
        spark, "release_files", [{"path": "2026-01/outcomes", "content": content}]
    )
    assert_rows_equal(
        find_invalid_records(files_df).select("record_index", "error"),
        [(1, "bad_coordinate")],
    )


def test_only_empty_fields_become_null(spark, data_dir):
    values = {}
    for file in list_dataset_files(data_dir, CRIMES):
        for fields in file.fields():
            for name, header in CRIMES.headers.items():
                values.setdefault((file.release_date, name), []).append(
                    fields.get(header)
                )
    expected = []
    for key, texts in values.items():
        non_empty = [text.strip(" ") for text in texts if text]
        expected.append(
            (
                *key,
                len(texts),
                len(texts) - len(non_empty),
                non_empty.count("") + non_empty.count("NULL"),
            )
        )
    assert_rows_equal(landing.blank_to_null(spark, data_dir), expected)


def test_records_get_unique_ids_and_shared_ingestion_timestamp(spark, data_dir):
    rows = to_dicts(landing.assign_row_metadata(spark, data_dir))
    records = [
        row
        for file in list_dataset_files(data_dir, CRIMES)
        for row, _ in file.checked()
        if row
    ]
    assert len({row["id"] for row in rows}) == len(rows) == len(records)
    assert len({row["ingested_at"] for row in rows} - {None}) == bool(records)


def test_extracted_archives_match_python_zipfile_module(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "release_archives"):
        key = (archive["archive_id"], archive["release_date"])
        members = unzip(archive["content"])
        if members is None:
            expected.append((*key, None, None, None, False, True))
        for name, content in (members or {}).items():
            if not name.endswith("/"):
                expected.append(
                    (
                        *key,
                        name,
                        len(content),
                        hashlib.sha256(content).hexdigest(),
                        True,
                        None,
                    )
                )
    report_df = landing.expand_archives(spark, data_dir)
    assert_rows_equal(report_df.withColumn("error", report_df.error != ""), expected)


def test_extraction_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    members = {
        "2026-01/": "",
        "2026-01/a.csv.gz": "a",
        "../../up.txt": "b",
        "/top.txt": "c",
        "empty": "",
    }
    partly_corrupt_zip = make_zip_bytes(
        {"first.txt": "readable", "second.txt": "intact"}, 0
    ).replace(b"intact", b"broken")
    archives = [
        {"release_date": RELEASE_DATE, "content": content}
        for content in (make_zip_bytes(members), partly_corrupt_zip)
    ]
    for _ in range(2):
        extract_archives(
            archives_from_table(create_input_df(spark, "release_archives", archives)),
            str(tmp_path / "landing"),
        )
        written = {
            str(path.relative_to(tmp_path)): path.read_text()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert written == {
            "landing/2026-02-01/2026-01/a.csv.gz": "a",
            "landing/2026-02-01/_../_../up.txt": "b",
            "landing/2026-02-01/_/top.txt": "c",
            "landing/2026-02-01/empty": "",
        }


def test_unwritable_member_path_fails_only_its_archive(spark, tmp_path):
    contents = [
        {"2026-01/a.csv": "a", "docs/b.txt": "b"},
        {"2026-01/c.csv": "c", "é" * 150: "long"},
        {"notes": "file", "notes/a.txt": "below it"},
        {"docs": "where another volume has a folder"},
    ]
    archives = [
        {"release_date": RELEASE_DATE, "content": make_zip_bytes(members)}
        for members in contents
    ]
    report_df = extract_archives(
        archives_from_table(create_input_df(spark, "release_archives", archives)),
        str(tmp_path),
    )
    expected = [(1, name, True) for name in contents[0]] + [
        (archive_id, None, False) for archive_id in (2, 3, 4)
    ]
    assert_rows_equal(report_df.select("archive_id", "member", "ok"), expected)
    assert sorted(path.name for path in tmp_path.rglob("*") if path.is_file()) == [
        "a.csv",
        "b.txt",
    ]


def test_archives_are_read_once_and_latest_wins_on_path_conflict(spark, tmp_path):
    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    read_count = spark.sparkContext.accumulator(0)
    rows = [
        {"release_date": RELEASE_DATE, "content": make_zip_bytes({"a.txt": text})}
        for text in ("first", "second", "third")
    ]
    archives_df = archives_from_table(create_input_df(spark, "release_archives", rows))
    assert (
        extract_archives(
            archives_df.mapInArrow(count_reads, archives_df.schema), str(tmp_path)
        ).count()
        == read_count.value
        == 3
    )
    assert [path.name for path in tmp_path.iterdir()] == [str(RELEASE_DATE)]
    assert (tmp_path / str(RELEASE_DATE) / "a.txt").read_text() == "third"


def test_commit_members_is_idempotent_but_raises_on_missing_staged_file(
    spark, tmp_path
):
    rows = [
        {"release_date": RELEASE_DATE, "content": make_zip_bytes({"a.txt": "text"})}
    ]
    staging_dir = Folder(spark, tmp_path / "drafts")
    members_df = materialize(
        stage_members(
            archives_from_table(create_input_df(spark, "release_archives", rows)),
            staging_dir,
        )
    )
    for _ in range(2):
        commit_members(members_df, staging_dir, Folder(spark, tmp_path / "landing"))
        assert (
            tmp_path / "landing" / str(RELEASE_DATE) / "a.txt"
        ).read_text() == "text"
    with pytest.raises(Exception, match="FileNotFoundError"):
        commit_members(members_df, staging_dir, Folder(spark, tmp_path / "elsewhere"))


def test_staging_write_failure_is_not_reported_as_corruption(spark, tmp_path):
    (tmp_path / "file").touch()
    archives_df = create_input_df(
        spark,
        "release_archives",
        [{"release_date": RELEASE_DATE, "content": make_zip_bytes({"a.txt": "a"})}],
    )
    with pytest.raises(Exception, match="StorageError"):
        stage_members(
            archives_from_table(archives_df), Folder(spark, tmp_path / "file")
        ).collect()


def test_members_of_single_zip_are_read_in_parallel(spark, tmp_path):
    members = {f"2026-01/{number}.csv": str(number) * number for number in range(50)}
    (tmp_path / "release.zip").write_bytes(make_zip_bytes(members))
    members_df = read_members(
        archives_from_paths(spark, [str(tmp_path / "release.zip")], RELEASE_DATE)
    )
    assert_rows_equal(
        members_df.select("path", "content", "error"),
        [(*pair, None) for pair in members.items()],
    )
    assert members_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_corrupt_and_missing_zip_files_are_reported(spark, tmp_path):
    valid_zip = make_zip_bytes({"2026-01/a.csv": "a"})
    for name, content in {
        "empty": b"",
        "text": b"no zip",
        "short": valid_zip[:-9],
    }.items():
        (tmp_path / name).write_bytes(content)
    paths = [str(tmp_path / name) for name in ("empty", "text", "short", "absent")]
    errors_df = read_members(archives_from_paths(spark, paths, RELEASE_DATE)).filter(
        "error IS NOT NULL"
    )
    assert errors_df.select("archive_id").distinct().count() == 4


def test_storage_failure_is_not_reported_as_corruption(spark, tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise OSError("connection reset")

    with pytest.raises(StorageError, match="connection reset"):
        zipfile.ZipFile(
            StoredFile(FailingStream(make_zip_bytes({"2026-01/a.csv": "a"})))
        )
    with pytest.raises(Exception, match="StorageError"):
        read_members(
            archives_from_paths(spark, [str(tmp_path)], RELEASE_DATE)
        ).collect()


def test_read_release_folder_includes_empty_months(spark, tmp_path):
    expected_files = {
        "2026-01/a b-street.csv": "é",
        "2026-01/50%+-street.csv": "x",
        "2026-01/[1]-street.csv": "y",
    }
    for path, content in {
        **expected_files,
        "2026-01/old/c-street.csv": "z",
        "2025-12/none.csv": "",
        "2025-10": "file",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(content, encoding="utf-8")
    (tmp_path / "2025-11").mkdir()
    files = {
        row["path"]: row["content"]
        for row in to_dicts(read_release_folder(spark, str(tmp_path), RELEASE_DATE))
    }
    assert {
        path: content for path, content in files.items() if content
    } == expected_files
    assert {path.partition("/")[0] for path in files} == {
        "2025-11",
        "2025-12",
        "2026-01",
    }
    with pytest.raises(FileNotFoundError):
        read_release_folder(spark, str(tmp_path / "absent"), RELEASE_DATE)


def test_scan_does_not_open_files_of_other_datasets(spark, tmp_path):
    (tmp_path / "2026-01").mkdir()
    for dataset in (CRIMES, OUTCOMES):
        (tmp_path / "2026-01" / dataset.file_marker).write_text(
            make_csv_text(dataset, [{}])
        )
    files_df = read_release_folder(spark, str(tmp_path), RELEASE_DATE)
    (tmp_path / "2026-01" / OUTCOMES.file_marker).unlink()
    assert scan_dataset(files_df, CRIMES).count() == 1


def test_reads_data_files_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "2026-01").mkdir()
    for name in ("_SUCCESS", "_late 1-street.csv", ".outcomes"):
        (tmp_path / "2026-01" / name).write_text("x")
    expected = [
        ("2026-01/", ""),
        ("2026-01/_late 1-street.csv", "x"),
        ("2026-01/.outcomes", "x"),
    ]
    assert_rows_equal(
        read_release_folder(spark, str(tmp_path), RELEASE_DATE).select(
            "path", "content"
        ),
        expected,
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text('ab,""\r\n\n', max_size=80), st.integers(1, 30))
def test_split_into_parts_repeats_header_and_preserves_records(text, part_bytes):
    def parse_records(content):
        return [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ]

    all_records = parse_records(text)
    start_indices, parts = zip(*split_into_parts(io.BytesIO(text.encode()), part_bytes))
    parts = [parse_records(part.decode()) for part in parts]
    assert list(start_indices) == sorted(
        {sum(len(part) - 1 for part in parts[:index]) for index in range(len(parts))}
    )
    assert all(part[:1] == all_records[:1] for part in parts)
    assert [record for part in parts for record in part[1:]] == all_records[1:]


@pytest.mark.parametrize("source", ["folder", "zip"])
def test_large_files_are_split_without_changing_records(
    spark, awkward_dir, tmp_path, source
):
    file = max(list_dataset_files(awkward_dir, CRIMES), key=lambda f: len(f.content))
    (tmp_path / file.folder).mkdir()
    (tmp_path / file.path).write_bytes(file.content.encode())
    (tmp_path / "release.zip").write_bytes(make_zip_bytes({file.path: file.content}))
    if source == "folder":
        parts_df = read_release_folder(
            spark, str(tmp_path), RELEASE_DATE, part_bytes=300
        )
    else:
        parts_df = read_members(
            archives_from_paths(spark, [str(tmp_path / "release.zip")], RELEASE_DATE),
            part_bytes=300,
        )
    assert parts_df.count() > 10
    assert_rows_equal(
        scan_dataset(parts_df, CRIMES),
        [(RELEASE_DATE, file.folder, *row.values()) for row, _ in file.checked()],
    )

    unsplit_df = create_input_df(
        spark,
        "release_files",
        [{"release_date": RELEASE_DATE, "path": file.path, "content": file.content}],
    )
    assert validate_folders(parts_df) == validate_folders(unsplit_df)
    assert_rows_equal(
        *(
            validate_records(files_df).select("record_index", "record").dropna()
            for files_df in (parts_df, unsplit_df)
        )
    )
