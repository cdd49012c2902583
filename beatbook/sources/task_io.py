"""File I/O inside Spark tasks, for cases the built-in data sources do not support."""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.sources.scratch import materialize

# Approximate limit on the bytes of file content per row, Arrow batch and Parquet row group.
PART_BYTES = 16 * 2**20
_COPY_BUFFER_BYTES = 2**20


class StorageError(RuntimeError):
    """A storage failure, which does not imply a corrupt file. It should fail the task so that Spark retries."""


class StoredFile(io.IOBase):
    """A file wrapper whose failed reads raise `StorageError`, because decoders treat `OSError` as corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def read(self, size: int | None = None) -> bytes:
        with _as_storage_error():
            return self._file.read(size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def seekable(self) -> bool:
        return True


@contextmanager
def open_stored(uri: str) -> Iterator[StoredFile]:
    """Open a file by its fully qualified URI. Raises `FileNotFoundError` if it does not exist."""
    with _as_storage_error(unless=FileNotFoundError):
        fs, path = resolve_filesystem(uri)
        file = fs.open_input_file(path)
    with file:
        yield StoredFile(file)


def write_to_storage(uri: str, source: BinaryIO) -> tuple[int, str]:
    """Copy a stream to a new file and return its size and SHA-256. Errors from `source` propagate unchanged."""
    with _as_storage_error():
        fs, path = resolve_filesystem(uri)
        fs.create_dir(path.rpartition("/")[0])
        file = fs.open_output_stream(path, compression=None)
    size, digest = 0, hashlib.sha256()
    try:
        while chunk := source.read(_COPY_BUFFER_BYTES):
            size += len(chunk)
            digest.update(chunk)
            with _as_storage_error():
                file.write(chunk)
    finally:
        with _as_storage_error():
            file.close()
    return size, digest.hexdigest()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI from Spark to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with the values of each row (one row per file) and flatten the results into a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        buffer, buffer_size = [], 0
        for row in (row for values in inputs for row in func(*values)):
            buffer.append(dict(zip(arrow_schema.names, row)))
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffer_size >= PART_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def materialize_parts(parts: DataFrame) -> DataFrame:
    """Materialize file parts to shared scratch storage, so that one task's output can be read in parallel."""
    row_group_options = {
        "parquet.block.size": str(PART_BYTES),
        "parquet.page.size.row.check.min": "1",
    }
    return materialize(parts, **row_group_options)


@contextmanager
def _as_storage_error(unless: type[OSError] | tuple = ()) -> Iterator[None]:
    try:
        yield
    except unless:
        raise
    except OSError as exc:
        raise StorageError(str(exc)) from exc
