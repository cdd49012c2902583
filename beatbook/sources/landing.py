"""Read extracted releases from storage as DataFrames of files. File contents are read on the executors.

A *landing area* has one folder per release: `<release date>/<YYYY-MM>/<file>`. A release has landed
once its folder contains a `_SUCCESS` marker, which prevents loading a partially extracted month.
Each landing also writes a small notification file to `arrivals` for streaming jobs to consume.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beatbook.operators.bounded import create_small_df
from beatbook.schemas import DATASETS
from beatbook.sources.csv_text import split_into_parts
from beatbook.sources.folders import Folder
from beatbook.sources.task_io import (
    PART_BYTES,
    flat_map,
    open_stored,
    materialize_parts,
)

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[01][0-9]"
_RELEASE_GLOB = f"{_MONTH_GLOB}-[0-3][0-9]"
_SUCCESS_MARKER = "_SUCCESS"
_ARRIVALS_DIR = "arrivals"
_PARTS_SCHEMA = "uri string, content binary, first_record long"
_PATH_EXPR = "url_decode(replace(substring_index(uri, '/', -2), '+', '%2B')) AS path"
# Using the metadata column lets a filter on the path prune files without opening them.
_URI_EXPR = "_metadata.file_path AS uri"
# Files up to this multiple of the part size are read whole instead of being split.
_WHOLE_FILE_PARTS = 4


def read_release_folder(
    spark: SparkSession,
    folder: str,
    release_date: date,
    part_bytes: int = PART_BYTES,
    empty_files: bool = False,
) -> DataFrame:
    """Read the files of one release, adding a row per month folder so that empty months are included.

    Large files are split into parts first. Data files whose names start with `_` or `.` use the same
    code path, because Spark's reader skips hidden files. Zero-byte files have nothing to load, so they are
    listed only if `empty_files` is set.
    """
    release_folder = Folder(spark, folder)
    months = release_folder.matching(_MONTH_GLOB, folders_only=True)
    if not months:
        raise FileNotFoundError(f"There are no month folders in {folder}.")
    binary_files = spark.read.format("binaryFile").load(
        [f"{folder}/{month}" for month in months]
    )
    is_large = col("length") > _WHOLE_FILE_PARTS * part_bytes
    hidden_paths = release_folder.matching(
        f"{_MONTH_GLOB}/[_.]*{{{','.join(dataset.file_marker for dataset in DATASETS)}}}*"
    )
    hidden_uris = create_small_df(
        spark,
        [(Folder(spark, f"{folder}/{path}").uri,) for path in hidden_paths],
        "uri string",
    )

    files = binary_files.filter(~is_large).selectExpr(
        _URI_EXPR, "content", "0L AS first_record"
    )
    uris_to_split = (
        binary_files.filter(is_large).selectExpr(_URI_EXPR).union(hidden_uris)
    )
    if not uris_to_split.isEmpty():
        files = files.union(
            materialize_parts(
                flat_map(uris_to_split, partial(_read_parts, part_bytes), _PARTS_SCHEMA)
            )
        )
    empty_paths = [f"{month}/" for month in months]
    if empty_files:
        empty_paths += set(release_folder.empty_files(f"{_MONTH_GLOB}/*")) - set(
            hidden_paths
        )
    entries = create_small_df(
        spark,
        [(path, "", 0) for path in empty_paths],
        "path string, content string, first_record long",
    )
    entries = entries.union(
        files.selectExpr(_PATH_EXPR, "string(content)", "first_record")
    )
    return entries.select(lit(release_date).alias("release_date"), "*")


def read_landing_area(
    spark: SparkSession, root: str, releases: Iterable[date] | None = None, **options
) -> DataFrame:
    """Read the files of the given releases, which must all have landed. Defaults to every landed release."""
    markers = Folder(spark, root).matching(f"{_RELEASE_GLOB}/{_SUCCESS_MARKER}")
    landed = {date.fromisoformat(marker.partition("/")[0]) for marker in markers}
    requested = landed if releases is None else set(releases)
    if not requested:
        raise FileNotFoundError(f"No release has landed in {root}.")
    if missing := requested - landed:
        raise FileNotFoundError(
            f"The release of {min(missing)} has not fully landed in {root}."
        )
    release_dfs = (
        read_release_folder(spark, f"{root}/{release}", release, **options)
        for release in sorted(requested)
    )
    return reduce(DataFrame.union, release_dfs)


def mark_landed(spark: SparkSession, root: str, release_date: date) -> None:
    """Mark a release as complete and write an arrival notification, even if it has landed before."""
    release_folder = Folder(spark, f"{root}/{release_date}")
    if not release_folder.matching(_SUCCESS_MARKER):
        release_folder.create_text(_SUCCESS_MARKER, "")
    Folder(spark, f"{root}/{_ARRIVALS_DIR}").create_text(
        f"{release_date}-{uuid.uuid4().hex}", str(release_date)
    )


def stream_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the `release_date` of each arrival notification in a landing area."""
    return spark.readStream.text(
        f"{root}/{_ARRIVALS_DIR}/{_RELEASE_GLOB}-*"
    ).selectExpr("date(value) AS release_date")


def _read_parts(part_bytes: int, uri: str) -> Iterator[tuple[str, bytes, int]]:
    with open_stored(uri) as file:
        yield from (
            (uri, part, first_record)
            for first_record, part in split_into_parts(file, part_bytes)
        )
