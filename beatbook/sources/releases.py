"""Classify, parse and validate the files of monthly releases.

A files DataFrame has the columns `release_date`, `path` (relative to the release) and `content`. A path
with a trailing slash represents a folder, which matters because an empty month folder restates its
month as having no records. A large file may be split across several rows, each with a copy of the
header and its record offset in `first_record`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    regexp_extract,
    shiftleft,
    shiftright,
    substring_index,
    when,
    xxhash64,
)

from beatbook.functions.dates import in_reload_window
from beatbook.schemas import COORDINATE_TYPE, COORDINATES, DATASETS, Dataset
from beatbook.sources.csv_text import (
    first_record_offset,
    has_headers,
    read_fields,
    split_records,
)

MONTH_FOLDER = ("release_date", "source_month")

_MONTH_PREFIX = r"\A(\d{4}-(?:0[1-9]|1[0-2]))/"
# AQE only splits very large partitions, so a release with few months needs hash buckets to use all cores.
_BUCKETS_PER_MONTH = 8


def classify_files(files: DataFrame) -> DataFrame:
    """Add `source_month`, taken from the path's leading month folder, and `dataset`.

    Only files directly inside a month folder get a dataset. It is matched on file name, regardless of extension.
    """
    file_name = regexp_extract("path", rf"{_MONTH_PREFIX}([^/]+)\z", 2)
    return files.withColumns(
        {
            "source_month": when(
                col("path").rlike(_MONTH_PREFIX), substring_index("path", "/", 1)
            ),
            "dataset": coalesce(
                *(
                    when(file_name.contains(dataset.file_marker), dataset.name)
                    for dataset in DATASETS
                )
            ),
        }
    )


def get_first_polls(polls: DataFrame) -> DataFrame:
    """Return the first poll that reported each release."""
    aggregates = (
        F.min("poll_id").alias("poll_id"),
        min_by("polled_at", "poll_id").alias("polled_at"),
    )
    return polls.groupBy("release_date").agg(*aggregates)


def file_manifest(files: DataFrame, polls: DataFrame) -> DataFrame:
    """Flag whether each file would be included in its release's first load, without reading its content.

    Nested and top-level files get a null `source_month`, since they are never loaded.
    """
    listing = files.drop("content")
    is_direct_child = col("path").rlike(rf"{_MONTH_PREFIX}[^/]+\z")
    return (
        classify_files(listing)
        .withColumn("source_month", when(is_direct_child, col("source_month")))
        .transform(with_window, polls)
        .select(*listing.columns, "source_month", "dataset", "in_window")
        .withColumn("to_load", expr("in_window AND dataset IS NOT NULL"))
    )


def month_window(files: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the month folders in the reload window of each release's first load, with their data file counts."""
    folders = (
        classify_files(files)
        .groupBy(*MONTH_FOLDER)
        .agg(count("dataset").alias("files"))
    )
    return (
        with_window(folders, polls).filter("in_window").select(*MONTH_FOLDER, "files")
    )


def repartition_by_month(files: DataFrame) -> DataFrame:
    """Rebalance classified files by dataset, month and hash bucket, spreading a large file's parts across tasks.

    Otherwise every task would write a small file for every month. The shuffle moves one row per file, not per record.
    """
    bucketed = files.withColumn(
        "lane",
        pmod(xxhash64("path", first_record_offset(files)), lit(_BUCKETS_PER_MONTH)),
    )
    return bucketed.hint("rebalance", "dataset", "source_month", "lane").drop("lane")


def scan_records(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the datasets in one pass, returning `release_date`, `source_month`, `dataset`, `keep` and the raw columns.

    Only the columns of a record's own dataset are populated. Text is unchanged and non-numeric coordinates
    become null. A file missing an expected header produces no rows; `validate_records` reports it.
    """
    headers = {
        name: header for dataset in datasets for name, header in dataset.headers.items()
    }

    def build_column_sql(name: str) -> str:
        dataset_names = [
            f"'{dataset.name}'" for dataset in datasets if name in dataset.headers
        ]
        value_sql = _parse_coordinate_sql(name) if name in COORDINATES else name
        default_sql = "source_month" if name == "month" else "NULL"
        if len(dataset_names) in (0, len(datasets)):
            return value_sql if dataset_names else default_sql
        return (
            f"if(dataset IN ({', '.join(dataset_names)}), {value_sql}, {default_sql})"
        )

    passthrough_cols = (*MONTH_FOLDER, "dataset", *keep)
    split_files = split_records(
        classify_files(files)
        .filter(_is_in_datasets(datasets))
        .select(*passthrough_cols, "content")
    )
    has_all_headers = _case_by_dataset(
        datasets, lambda dataset: has_headers(dataset.headers)
    )
    records = read_fields(
        split_files.withColumn("records", when(has_all_headers, col("records"))),
        headers,
    )
    columns = dict.fromkeys(name for dataset in datasets for name in dataset.columns)
    return records.filter("record IS NOT NULL").selectExpr(
        *passthrough_cols, *(f"{build_column_sql(name)} AS {name}" for name in columns)
    )


def scan_dataset(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Run `scan_records` for one dataset, returning `release_date`, `source_month` and its raw columns."""
    return scan_records(files, [dataset]).drop("dataset")


def scan_fields(
    files: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Read selected columns of one dataset as strings, even from files that are missing other headers."""
    records = read_fields(
        _split_dataset_files(files, dataset),
        {name: dataset.headers[name] for name in columns},
    )
    return records.filter("record IS NOT NULL").select(*MONTH_FOLDER, *columns)


def validate_records(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Validate the datasets in one pass over the files, returning each record with its first `error`.

    `error` is `missing_header`, `bad_coordinate` or `missing_value`, or null for a valid record.
    Any other entry in a month folder produces one row with a null `record`, so every folder is represented.
    """
    return _parse_and_validate_records(files, datasets).drop("file_hash")


def _parse_and_validate_records(
    files: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    def is_missing_required_value(dataset: Dataset) -> Column:
        return expr(
            " OR ".join(["false", *(f"{name} IS NULL" for name in dataset.required)])
        )

    split_files = (
        classify_files(files)
        .filter("source_month IS NOT NULL")
        .withColumn("content", when(_is_in_datasets(datasets), col("content")))
        .transform(split_records)
        .withColumn("file_hash", xxhash64("path", "header"))
        .withColumn(
            "has_headers",
            _case_by_dataset(datasets, lambda dataset: has_headers(dataset.headers)),
        )
    )
    checked_fields = {
        name: dataset.headers[name]
        for dataset in datasets
        for name in (*COORDINATES, *dataset.required)
    }
    bad_coordinate_conditions = [
        f"{name} IS NOT NULL AND {_parse_coordinate_sql(name)} IS NULL"
        for name in COORDINATES
    ]
    error = (
        when(isnull("record"), None)
        .when(~col("has_headers"), "missing_header")
        .when(expr(" OR ".join(bad_coordinate_conditions)), "bad_coordinate")
        .when(_case_by_dataset(datasets, is_missing_required_value), "missing_value")
    )
    return (
        read_fields(split_files, checked_fields)
        .withColumn("error", error)
        .drop("has_headers", *checked_fields)
    )


def validate_months(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return one row per release and month folder with its `error` (null if valid) and `fingerprints`.

    One invalid record in any dataset fails the whole folder. Each dataset has a fingerprint that
    depends on its records, file names and headers, but not on how the files were split into parts.
    """
    fingerprints_sql = ", ".join(
        f"'{dataset.name}', coalesce(max(checksum) FILTER (WHERE dataset = '{dataset.name}' AND records > 0), '')"
        for dataset in datasets
    )
    return (
        _parse_and_validate_records(files, datasets)
        # Group by error first: aggregating strings over all records would force a sort-based aggregation.
        .groupBy(*MONTH_FOLDER, "dataset", expr("concat(error, ' in ', path) AS fault"))
        .agg(
            expr("count(error) AS faults"),
            expr("count(record) AS records"),
            checksum("record", "file_hash").alias("checksum"),
        )
        .groupBy(*MONTH_FOLDER)
        .agg(
            expr(
                "concat(sum(faults), ' faulty record(s), such as ', min(fault)) AS error"
            ),
            expr(f"map({fingerprints_sql}) AS fingerprints"),
        )
    )


def with_window(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """Add `in_window`: whether a row's `source_month` is in the reload window of its release's first load."""
    # Safe to broadcast: there is only one row per release date.
    joined = rows.join(broadcast(get_first_polls(polls)), "release_date", "left")
    return joined.withColumn(
        "in_window", in_reload_window(col("source_month"), col("polled_at"))
    )


def checksum(record_col: str, *context_cols: str) -> Column:
    """Aggregate non-null records and their context columns into an order-independent checksum. Duplicates count."""
    record_hash = when(isnotnull(record_col), xxhash64(record_col, *context_cols))
    hash_halves = shiftright(record_hash, 32), shiftright(
        shiftleft(record_hash, 32), 32
    )
    return concat_ws(":", *map(F.sum, hash_halves))


def _parse_coordinate_sql(name: str) -> str:
    """Build SQL to parse a coordinate, giving null if invalid. Rejects non-ASCII digits, which the cast would accept."""
    return f"if(octet_length({name}) = length({name}), try_cast({name} AS {COORDINATE_TYPE}), NULL)"


def _split_dataset_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    return split_records(
        classify_files(files)
        .filter(col("dataset") == dataset.name)
        .selectExpr(*MONTH_FOLDER, "content")
    )


def _is_in_datasets(datasets: Sequence[Dataset]) -> Column:
    return col("dataset").isin([dataset.name for dataset in datasets])


def _case_by_dataset(
    datasets: Sequence[Dataset], build_expr: Callable[[Dataset], Column]
) -> Column:
    return coalesce(
        *(
            when(col("dataset") == dataset.name, build_expr(dataset))
            for dataset in datasets
        )
    )
