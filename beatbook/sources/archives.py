"""Read zip archives on the executors. Members are streamed, so none has to fit in memory.

A member is identified by its path in the archive, which ends in a slash for a directory. Corruption does not
raise: it produces a row with an `error`, which marks the whole archive as corrupt. Storage failures are
not treated as corruption: they fail the task, which Spark then retries.
"""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from typing import BinaryIO

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from beatbook.functions.text import string_array_literal
from beatbook.sources.csv_text import split_into_parts
from beatbook.sources.folders import Folder
from beatbook.sources.task_io import (
    PART_BYTES,
    StorageError,
    flat_map,
    resolve_filesystem,
    open_stored,
    write_to_storage,
)

# Each archive row is one shard (`share`) of a zip's members. The zip is either inline in `content` or stored at `uri`.
_ARCHIVE_COLUMNS = ("archive_id", "release_date", "content", "uri", "share", "shares")
# The file system limit on name length, and the object store limit on key length minus headroom for a prefix.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 800


def archives_from_table(archives_df: DataFrame) -> DataFrame:
    """Build archive rows from a table with `archive_id`, `release_date` and binary `content`."""
    return archives_df.selectExpr(
        "archive_id",
        "release_date",
        "content",
        "'' AS uri",
        "0L AS share",
        "1 AS shares",
    )


def archives_from_paths(
    spark: SparkSession, paths: Sequence[str], release_date: date
) -> DataFrame:
    """Build archive rows for one release's zip files, of any size. If there are few, each is sharded across tasks."""
    if not paths:
        raise ValueError("A zipped release needs at least one file.")
    num_shards = math.ceil(spark.sparkContext.defaultParallelism / len(paths))
    uris = string_array_literal(Folder(spark, path).uri for path in paths)
    return (
        spark.range(num_shards * len(paths), numPartitions=num_shards * len(paths))
        .selectExpr(
            f"int(id div {num_shards}) AS archive_id",
            f"id % {num_shards} AS share",
            f"{num_shards} AS shares",
        )
        .withColumns(
            {"release_date": lit(release_date), "uri": uris[col("archive_id")]}
        )
        .selectExpr(
            "archive_id",
            "release_date",
            "binary(NULL) AS content",
            "uri",
            "share",
            "shares",
        )
    )


def stage_members(archives_df: DataFrame, staging_dir: Folder) -> DataFrame:
    """Verify and extract each member to its own file in `staging_dir`. Materialize the result before using it.

    Returns each member's `archive_id`, `release_date`, `member`, uncompressed `bytes`, `sha256`, staged file
    (`draft`) and `target` path. A member name that is too long marks its archive as corrupt.
    """
    staging_uri = staging_dir.uri

    def extract_member(name: str, member: BinaryIO) -> Iterable[tuple]:
        target = _sanitize_member_path(name.removesuffix("/"))
        file_id = uuid.uuid4().hex
        if (
            len(target.encode()) > _MAX_PATH_BYTES
            or max(map(len, target.encode().split(b"/"))) > _MAX_NAME_BYTES
        ):
            raise ValueError(f"The name of {name[:60]!r} is too long to unpack.")
        # Spread files across subdirectories because file systems limit the entries per directory.
        staged_file = f"{file_id[:2]}/{file_id}"
        return [
            (
                *write_to_storage(f"{staging_uri}/{staged_file}", member),
                staged_file,
                target,
            )
        ]

    return _flat_map_members(
        archives_df,
        extract_member,
        "bytes bigint, sha256 string, draft string, target string",
    )


def find_path_conflicts(members_df: DataFrame) -> DataFrame:
    """Return an archive `error` for each staged file whose path conflicts with a directory in the same release."""
    depth_sql = "size(split(target, '/')) - int(NOT endswith(member, '/'))"
    required_dirs_sql = f"explode(transform(sequence(0, {depth_sql}), steps -> substring_index(target, '/', steps))) AS target"
    directories_df = members_df.selectExpr("release_date", required_dirs_sql).distinct()
    conflicts_df = members_df.filter("NOT endswith(member, '/')").join(
        directories_df, ["release_date", "target"], "left_semi"
    )
    return conflicts_df.selectExpr(
        "archive_id",
        "release_date",
        "member || ' is both a file and a folder.' AS error",
    )


def read_members(archives_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Verify all members and return them as a release files table, splitting large members across rows."""
    parts_df = _flat_map_members(
        archives_df,
        lambda _, file: split_into_parts(file, part_bytes),
        "first_record long, content binary",
    )
    return parts_df.withColumnRenamed("member", "path").withColumn(
        "content", col("content").cast("string")
    )


def find_corrupt_archives(members_df: DataFrame) -> DataFrame:
    """Return one row per corrupt archive with its `archive_id`, `release_date` and `error`."""
    return (
        members_df.filter("error IS NOT NULL")
        .groupBy("archive_id", "release_date")
        .agg(expr("min(error) AS error"))
    )


def commit_members(
    members_df: DataFrame, staging_dir: Folder, destination: Folder
) -> None:
    """Move staged members to `<destination>/<release date>/<target>`, on storage shared by the executors.

    Each file appears atomically, and duplicate paths resolve to the file from the latest archive. This makes
    task retries and reruns idempotent.
    """
    staging_uri = staging_dir.uri
    destination_uri = destination.uri

    def commit_member(
        release_date: date, target: str, is_folder: bool, staged_file: str, size: int
    ) -> Iterator[tuple[str]]:
        (filesystem, root), (_, staged_path) = resolve_filesystem(
            destination_uri
        ), resolve_filesystem(f"{staging_uri}/{staged_file}")
        path = f"{root}/{release_date}/{target}"
        filesystem.create_dir(path if is_folder else path.rpartition("/")[0])
        if not is_folder:
            source_info, target_info = filesystem.get_file_info([staged_path, path])
            moved_by_earlier_attempt = (
                source_info.type == FileType.NotFound and target_info.size == size
            )
            if not moved_by_earlier_attempt:
                filesystem.move(staged_path, path)
        yield (path,)

    members_by_path = members_df.groupBy(
        "release_date", "target", expr("endswith(member, '/') AS is_folder")
    )
    latest_members_df = members_by_path.agg(
        F.max(struct("archive_id", "sha256", "draft", "bytes")).alias("last")
    )
    moves_df = latest_members_df.select(
        "release_date", "target", "is_folder", "last.draft", "last.bytes"
    )
    # Repartition explicitly: AQE would coalesce partitions by byte size, but the work scales with the file count.
    moves_df = moves_df.repartition(
        members_df.sparkSession.sparkContext.defaultParallelism, "draft"
    )
    flat_map(moves_df, commit_member, "path string").write.format("noop").mode(
        "append"
    ).save()


def _flat_map_members(
    archives_df: DataFrame,
    read_member: Callable[[str, BinaryIO], Iterable[tuple]],
    columns_ddl: str,
) -> DataFrame:
    def read_archive(
        archive_id: int, release_date: date, *source_args
    ) -> Iterator[tuple]:
        try:
            for name, member in _open_members(archive_id, *source_args):
                yield from (
                    (archive_id, release_date, None, name, *values)
                    for values in read_member(name, member)
                )
        except (MemoryError, StorageError):
            raise
        except Exception as exc:
            # Corrupt data raises many unrelated exception types, from zipfile and from each codec.
            yield archive_id, release_date, f"{type(exc).__name__}: {exc}"

    schema = f"archive_id bigint, release_date date, error string, member string, {columns_ddl}"
    return flat_map(archives_df.selectExpr(*_ARCHIVE_COLUMNS), read_archive, schema)


def _open_members(
    archive_id: int, content: bytes, uri: str, shard_index: int, num_shards: int
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield one shard of an archive's members. Assignment is round-robin, offset by ID to balance small archives."""
    with (
        open_stored(uri) if uri else io.BytesIO(content)
    ) as archive_file, zipfile.ZipFile(archive_file) as archive:
        for entry in archive.infolist()[
            (shard_index + archive_id) % num_shards :: num_shards
        ]:
            with archive.open(entry) as member:
                yield entry.filename, member


def _sanitize_member_path(member_path: str) -> str:
    """Prefix empty, `.` and `..` path segments with an underscore to prevent path traversal."""
    return "/".join(
        f"_{segment}" if segment in ("", ".", "..") else segment
        for segment in member_path.split("/")
    )
