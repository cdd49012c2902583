"""Parquet tables with staged writes and atomic, manifest-based commits.

A month must be updated in three tables atomically, which plain overwrites cannot do. Instead, Spark
writes each change to a new folder, and publishing commits a small manifest listing the current folders:

    <root>/<table>/write_id=<name>/[<month column>=<month>/]part-*.parquet
    <root>/_manifests/<number>.json

A job that stops before publishing leaves no changes visible to readers. This module never deletes
table data; `unused_folders` lists what a retention policy may remove.
"""

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.operators.bounded import create_small_df
from beatbook.sources.folders import Folder, TemporaryFolder

_LOG = logging.getLogger(__name__)

# Source file fingerprints, keyed by table and then by month.
Origins = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Draft:
    """A staged write that is not yet visible to readers. By default, publishing it overwrites the whole table."""

    table: str
    schema: StructType
    folders: tuple[str, ...]
    replaced_months: frozenset[str] | None = None
    origins: Mapping[str, str] = field(default_factory=dict)
    unissued_keys: range | None = None

    def replacing(self, months: Iterable[object]) -> "Draft":
        """Return a draft that overwrites only these month partitions, clearing any for which it has no rows."""
        return replace(self, replaced_months=frozenset(map(str, months)))

    def restating(self, fingerprints: Mapping[str, str]) -> "Draft":
        """Return a draft that overwrites the months in `fingerprints` and records each one's source fingerprint."""
        return replace(self.replacing(fingerprints), origins=fingerprints)

    def appending(self) -> "Draft":
        """Return a draft that appends to the table."""
        return self.replacing(())

    def applied_to(self, entry: Mapping) -> dict:
        """Return the table's manifest entry with this draft applied."""
        folders = list(self.folders)
        fingerprints = dict(self.origins)
        if entry and self.replaced_months is not None:
            changed_months = self.replaced_months.union(
                map(_parse_partition_month, folders)
            )
            folders = [
                folder
                for folder in entry["folders"]
                if _parse_partition_month(folder) not in self.replaced_months
            ] + folders
            fingerprints |= {
                month: fingerprint
                for month, fingerprint in entry.get("origins", {}).items()
                if month not in changed_months
            }
        keys = (
            {}
            if self.unissued_keys is None
            else {"keys": [self.unissued_keys.start, self.unissued_keys.stop]}
        )
        return {
            **entry,
            "schema": self.schema.jsonValue(),
            "folders": folders,
            "origins": fingerprints,
            **keys,
        }


class Warehouse:
    """A snapshot of the tables under one root, taken when opened and updated by this instance's own commits.

    Supports any number of concurrent readers and a single writer instance, which several streams may share.
    Reopen the warehouse to see another job's changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        # Written folders are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=16)(self._list_and_scan)
        self._publishing = threading.Lock()
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._manifest = {"number": 0, "tables": {}, "progress": {}}
        if manifest_files := self._manifests.matching("*.json"):
            self._manifest = json.loads(self._manifests.read_text(manifest_files[-1]))

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._manifest["tables"])

    def progress(self, job: str, default=None):
        """Return the progress that a job last committed."""
        return self._manifest["progress"].get(job, default)

    def month_column(self, table: str) -> str | None:
        """Return the table's partition column, if any."""
        folder = next(iter(self._entry(table)["folders"]), "")
        return folder.partition("/")[2].partition("=")[0] or None

    def months(self, table: str) -> set[str]:
        """Return the months that have rows in a month-partitioned table."""
        return {
            _parse_partition_month(folder) for folder in self._entry(table)["folders"]
        }

    def origins(self, table: str) -> Mapping[str, str]:
        """Return the source file fingerprint of each month that is unchanged since it was loaded."""
        return self._entry(table).get("origins", {})

    def unissued_keys(self, table: str) -> range | None:
        """Return the range of row keys that the table has never used, if a load has recorded it."""
        keys = self._entry(table).get("keys")
        return keys and range(*keys)

    def read(self, table: str, months: Iterable[object] | None = None) -> DataFrame:
        """Read a published table, optionally pruned to the given months. Later commits do not affect the result."""
        entry = self._entry(table)
        folders = entry["folders"]
        if months is not None:
            requested_months = set(map(str, months))
            folders = [
                folder
                for folder in folders
                if _parse_partition_month(folder) in requested_months
            ]
        return self._scan(table, StructType.fromJson(entry["schema"]), tuple(folders))

    def preview(self, draft: Draft) -> DataFrame:
        """Read a draft's rows, to validate or build on them before publishing."""
        return self._scan(draft.table, draft.schema, draft.folders)

    def write(self, table: str, df: DataFrame, by_month: str | None = None) -> Draft:
        """Stage a DataFrame in a new folder of the table, partitioned by the `by_month` column if given."""
        write_dir = f"{self._next_write('new')}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{table}/{write_dir}", partitionBy=by_month)
        return self._draft(table, df.schema, write_dir, by_month)

    def restate(
        self,
        fingerprints: Origins,
        build_df: Callable[[list[str]], DataFrame],
        by_month: str,
    ) -> list[Draft]:
        """Stage month partition overwrites for several published tables, in one pass over their rows.

        `build_df` returns the rows of the given tables, with a `table_name` column and the union of their columns.
        Tables already written with the same fingerprints since the last commit are skipped, so a restarted job
        repeats only incomplete writes. Each table's files also contain the other tables' columns, all null.
        """
        write_dirs, pending_tables = {}, []
        for table, month_fingerprints in fingerprints.items():
            prefix = self._next_write(
                hashlib.sha256(
                    repr(sorted(month_fingerprints.items())).encode()
                ).hexdigest()[:16]
            )
            success_markers = Folder(self.spark, f"{self.root}/{table}").matching(
                f"{prefix}-*/_SUCCESS"
            )
            write_dirs[table] = (
                success_markers[0].partition("/")[0]
                if success_markers
                else f"{prefix}-{uuid.uuid4().hex}"
            )
            pending_tables += [] if success_markers else [table]
        if pending_tables:
            self._write_apart(
                build_df(pending_tables),
                {
                    table: f"{self.root}/{table}/{write_dirs[table]}"
                    for table in pending_tables
                },
                by_month,
            )
        schemas = {
            table: StructType.fromJson(self._entry(table)["schema"])
            for table in fingerprints
        }
        drafts = [
            self._draft(table, schemas[table], write_dirs[table], by_month)
            for table in fingerprints
        ]
        return [draft.restating(fingerprints[draft.table]) for draft in drafts]

    def write_rows(self, table: str, rows: Sequence[Sequence], schema: str) -> Draft:
        """Stage a few Python rows, such as log entries, as a single file."""
        if not rows:
            return Draft(table, StructType.fromDDL(schema), ())
        return self.write(table, create_small_df(self.spark, rows, schema).coalesce(1))

    def publish(
        self, drafts: Sequence[Draft], progress: Mapping[str, object] | None = None
    ) -> None:
        """Atomically commit all drafts, together with the job's `progress`.

        Raises `FileExistsError` and commits nothing if another job has published since this instance was opened.
        """
        with self._publishing:
            tables = dict(self._manifest["tables"])
            for draft in drafts:
                tables[draft.table] = draft.applied_to(tables.get(draft.table, {}))
            version = self._manifest["number"] + 1
            merged_progress = {**self._manifest["progress"], **(progress or {})}
            manifest = {
                "number": version,
                "tables": tables,
                "progress": merged_progress,
            }
            self._manifests.create_text(f"{version:012d}.json", json.dumps(manifest))
            self._manifest = manifest
        _LOG.info(
            "Published %s in %s.",
            ", ".join(draft.table for draft in drafts) or "no table",
            self.root,
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: overwritten tables and partitions, and drafts of stopped or running jobs."""
        root = Folder(self.spark, self.root)
        referenced = {
            f"{table}/{folder}"
            for table in self.tables
            for folder in self._entry(table)["folders"]
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        write_dirs = [
            path
            for path in root.matching("*/write_id=*")
            if path not in referenced_parents
        ]
        partition_dirs = [
            path
            for path in root.matching("*/write_id=*/*=*")
            if path.rpartition("/")[0] in referenced_parents
        ]
        return [
            f"{self.root}/{folder}"
            for folder in sorted(write_dirs + partition_dirs)
            if folder not in referenced
        ]

    def _next_write(self, label: str) -> str:
        return f"write_id={self._manifest['number'] + 1}-{label}"

    def _draft(
        self, table: str, schema: StructType, write_dir: str, by_month: str | None
    ) -> Draft:
        folders = (
            Folder(self.spark, f"{self.root}/{table}").matching(
                f"{write_dir}/{by_month}=*"
            )
            if by_month
            else [write_dir]
        )
        return Draft(table, schema, tuple(folders))

    def _write_apart(
        self, df: DataFrame, folders: Mapping[str, str], by_month: str
    ) -> None:
        staging_folder = TemporaryFolder(self.spark, self.root, "_writing")
        try:
            df.write.parquet(
                staging_folder.path, mode="append", partitionBy=["table_name", by_month]
            )
            for table, folder in folders.items():
                for partition_dir in staging_folder.matching(f"table_name={table}"):
                    Folder(
                        self.spark, f"{staging_folder.path}/{partition_dir}"
                    ).move_to(folder)
                    Folder(self.spark, folder).create_text("_SUCCESS", "")
        finally:
            staging_folder.remove()

    def _entry(self, table: str) -> dict:
        if table not in self._manifest["tables"]:
            raise LookupError(f"No table {table!r} has been published in {self.root}.")
        return self._manifest["tables"][table]

    def _list_and_scan(
        self, table: str, schema: StructType, folders: tuple[str, ...]
    ) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("=")[2]
