"""Export the raw tables as a zipped release and verify that they can be restored from it."""

import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    left,
    length,
    lit,
    sha2,
    struct,
    when,
)

from beatbook.jobs.unpack import land_release
from beatbook.operators.bounded import create_small_df
from beatbook.schemas import COORDINATES, DATASETS, Dataset
from beatbook.sources.csv_text import to_csv_record
from beatbook.sources.folders import Folder, TemporaryFolder
from beatbook.sources.landing import read_landing_area
from beatbook.sources.releases import checksum, scan_records
from beatbook.sources.scratch import materialize, get_scratch_root
from beatbook.sources.task_io import resolve_filesystem

_FILE_COLUMNS = ("source_month", "dataset", "falls_within", "path")


class ExportError(RuntimeError):
    """Raised when the exported archive is corrupt or does not exactly match the raw records."""


def export_snapshot(raw_tables: Mapping[str, DataFrame], destination: str) -> DataFrame:
    """Export the raw tables to a new folder as CSV files in `files/<month>/`, with zipped copies in `zip/`.

    Each month has one crime file and one outcome file per force, plus one search file. The zip volumes are then
    extracted and read back as in a normal load, and `ExportError` is raised if any record is lost, added or altered.
    Returns one row per restored file, with its `records`, `empty_fields`, `text_length` and `coordinate_sum`.
    """
    spark = next(iter(raw_tables.values())).sparkSession
    if Folder(spark, destination).matching("*"):
        raise FileExistsError(f"{destination} is not empty.")
    _write_files(_to_csv_records(raw_tables), Folder(spark, destination).uri)
    return verify_snapshot(raw_tables, destination)


def verify_snapshot(raw_tables: Mapping[str, DataFrame], destination: str) -> DataFrame:
    """Reconcile an export with the raw tables by record count and checksum, and return per-file metrics.

    Called by `export_snapshot`, but can also be used to verify an older export.
    """
    spark = next(iter(raw_tables.values())).sparkSession
    zip_paths = [
        f"{destination}/{name}"
        for name in Folder(spark, destination).matching("zip/*.zip")
    ]
    landing_dir = TemporaryFolder(spark, get_scratch_root(spark), "restored")
    try:
        files_df = create_small_df(
            spark, [], "release_date date, path string, content string"
        )
        if zip_paths:
            if error := land_release(spark, zip_paths, date.today(), landing_dir.path):
                raise ExportError(error)
            files_df = read_landing_area(spark, landing_dir.path)
        restored_df = materialize(
            _summarise_files(scan_records(files_df, keep=["path"]))
        )
    finally:
        landing_dir.remove()

    expected_df = (
        _to_csv_records(raw_tables)
        .groupBy(*_FILE_COLUMNS)
        .agg(count("*").alias("records"), checksum("record").alias("checksum"))
    )
    unmatched_df = (
        restored_df.select(*expected_df.columns)
        .union(expected_df)
        .groupBy(*expected_df.columns)
        .count()
        .filter("count = 1")
    )
    if mismatched_path := unmatched_df.agg(F.min("path")).first()[0]:
        raise ExportError(
            f"The records of {mismatched_path} are not those of the raw tables."
        )
    return restored_df.drop("checksum")


def _to_csv_records(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize each raw row as a CSV `record` with its output path.

    Force names are hashed in the path because they may contain arbitrary characters.
    """

    def serialize_dataset(dataset: Dataset) -> DataFrame:
        force = (
            col("falls_within")
            if "falls_within" in dataset.headers
            else lit(None).cast("string")
        )
        file_stem = concat_ws(
            "-",
            "source_month",
            left(sha2(force, 256), lit(24)),
            lit(dataset.file_marker),
        )
        path = concat("source_month", lit("/"), file_stem, lit(".csv"))
        df = raw_tables[dataset.table].select(
            "source_month",
            lit(dataset.name),
            force,
            path,
            to_csv_record(dataset.headers),
        )
        return df.toDF(*_FILE_COLUMNS, "record")

    return reduce(DataFrame.union, map(serialize_dataset, DATASETS))


def _write_files(records_df: DataFrame, uri: str) -> None:
    """Stream each partition to CSV files and its own zip volume. Task retries overwrite the same paths."""
    headers = {dataset.name: ",".join(dataset.headers.values()) for dataset in DATASETS}

    @contextmanager
    def open_atomic(relative_path: str) -> Iterator[pa.NativeFile]:
        fs, root = resolve_filesystem(uri)
        parent_dir = f"{root}/{relative_path.rpartition('/')[0]}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(
            temp_path := f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        ) as file:
            yield file
        fs.move(temp_path, f"{root}/{relative_path}")

    def iter_csv_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, str], str]]:
        for batch in batches:
            for file_key, rows in groupby(
                zip(*batch.to_pydict().values()), itemgetter(0, 1)
            ):
                yield file_key, "\n".join(map(itemgetter(2), rows))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        zip_path = f"zip/volume-{TaskContext.get().partitionId():06d}.zip"
        with open_atomic(zip_path) as zip_stream, zipfile.ZipFile(
            zip_stream, "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for (path, dataset), chunks in groupby(
                iter_csv_chunks(chain([first_batch], batches)), itemgetter(0)
            ):
                with open_atomic(f"files/{path}") as csv_file, archive.open(
                    path, "w", force_zip64=True
                ) as member:
                    for text in chain([headers[dataset]], map(itemgetter(1), chunks)):
                        csv_file.write(data := f"{text}\n".encode())
                        member.write(data)
        yield pa.record_batch({"volume": [zip_path]})

    partitioned_df = (
        records_df.select("path", "dataset", "record")
        .repartition("path")
        .sortWithinPartitions("path")
    )
    partitioned_df.mapInArrow(write_partition, "volume string").write.format(
        "noop"
    ).mode("append").save()


def _summarise_files(records_df: DataFrame) -> DataFrame:
    def build_record_metrics(dataset: Dataset):
        text_cols = [name for name in dataset.headers if name not in COORDINATES]
        empty_fields = expr(
            " + ".join(f"int({name} IS NULL)" for name in dataset.headers)
        ).alias("empty_fields")
        text_length = length(concat_ws("", *text_cols)).alias("text_length")
        metrics = struct(
            empty_fields, text_length, to_csv_record(dataset.headers).alias("record")
        )
        return when(col("dataset") == dataset.name, metrics)

    coordinate_sum_expr = " + ".join(f"coalesce({name}, 0)" for name in COORDINATES)
    return (
        records_df.withColumn("own", coalesce(*map(build_record_metrics, DATASETS)))
        .groupBy(*_FILE_COLUMNS)
        .agg(
            count("*").alias("records"),
            F.sum("own.empty_fields").alias("empty_fields"),
            F.sum("own.text_length").alias("text_length"),
            expr(
                f"cast(sum({coordinate_sum_expr}) AS decimal(24, 6)) AS coordinate_sum"
            ),
            checksum("own.record").alias("checksum"),
        )
    )
