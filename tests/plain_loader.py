"""Row-by-row reference implementation of the load rules for tests, built on Python's csv and zipfile modules."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from beatbook.schemas import COORDINATES, CRIMES, OUTCOMES, SEARCHES, Dataset

RAW_DATASETS = (CRIMES, OUTCOMES, SEARCHES)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_coordinate(text: str | None) -> Decimal | None:
    try:
        value = Decimal(text or "").quantize(Decimal("0.000001"), ROUND_HALF_UP)
        return value if abs(value) < 1000 else None
    except InvalidOperation:
        return None


def get_reload_months(as_of: datetime) -> set[str]:
    last_index = as_of.year * 12 + as_of.month - 1
    return {
        f"{index // 12}-{index % 12 + 1:02d}"
        for index in range(last_index - 37, last_index + 1)
    }


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


@dataclass
class ReleaseFile:
    file_id: int
    release_date: date
    path: str
    content: str

    @property
    def folder(self) -> str | None:
        match = re.match(r"(\d{4}-(\d\d))/", self.path)
        return match[1] if match and 1 <= int(match[2]) <= 12 else None

    @property
    def dataset(self) -> Dataset | None:
        if self.folder and self.path.count("/") == 1:
            return next(
                (
                    dataset
                    for dataset in (SEARCHES, CRIMES, OUTCOMES)
                    if dataset.file_marker in self.path
                ),
                None,
            )
        return None

    def fields(self) -> list[dict]:
        return list(csv.DictReader(io.StringIO(self.content, newline="")))

    def checked(self) -> list[tuple[dict | None, str | None]]:
        """Parse and validate each CSV record, returning (raw row, error) pairs."""
        return [self._check(record) for record in self.fields()] if self.dataset else []

    def _check(self, record: dict) -> tuple[dict | None, str | None]:
        if not set(self.dataset.headers.values()) <= set(record):
            return None, "missing_header"
        values = {
            "month": self.folder,
            **{
                name: record[header] or None
                for name, header in self.dataset.headers.items()
            },
        }
        row = {
            name: (
                parse_coordinate(values[name]) if name in COORDINATES else values[name]
            )
            for name in self.dataset.columns
        }
        if any(values[name] and row[name] is None for name in COORDINATES):
            return row, "bad_coordinate"
        return row, (
            None
            if all(row[name] for name in self.dataset.required)
            else "missing_value"
        )


def read_releases(data_dir: str) -> dict[date, list[ReleaseFile]]:
    releases = defaultdict(list)
    for row in read_rows(data_dir, "release_files"):
        releases[row["release_date"]].append(ReleaseFile(**row))
    return dict(sorted(releases.items()))


def parse_month_folders(
    files: list[ReleaseFile], datasets=RAW_DATASETS, months: set[str] | None = None
) -> dict[str, dict | None]:
    """Map each month folder to its rows by dataset, or to None if any of its records fails validation."""
    folders = {}
    for month in {
        file.folder
        for file in files
        if file.folder and (months is None or file.folder in months)
    }:
        parsed = {dataset: [] for dataset in datasets}
        for file in files:
            if file.folder == month and file.dataset in parsed:
                parsed[file.dataset] += file.checked()
        has_errors = any(error for records in parsed.values() for _, error in records)
        folders[month] = (
            None
            if has_errors
            else {dataset: [row for row, _ in parsed[dataset]] for dataset in datasets}
        )
    return folders


class ReferenceWarehouse:
    """In-memory warehouse that stores raw rows by dataset and month and tracks the last successfully loaded release."""

    def __init__(self, data_dir: str, empty: bool = False):
        self.rows = {dataset: defaultdict(list) for dataset in RAW_DATASETS}
        for dataset in () if empty else RAW_DATASETS:
            for row in read_rows(data_dir, dataset.table):
                self.rows[dataset][row["source_month"]].append(row)
        self.releases = read_releases(data_dir)
        self.polls = sorted(
            read_rows(data_dir, "release_polls"), key=lambda poll: poll["poll_id"]
        )
        log = read_rows(data_dir, "checklog")
        successes = [
            (row["id"], row["crime_last_updated"].date())
            for row in log
            if row["status"] == "success"
        ]
        self.last_loaded = max(successes)[1] if successes else None

    def apply(
        self,
        files: list[ReleaseFile],
        datasets=RAW_DATASETS,
        months: set[str] | None = None,
    ) -> dict[str, str]:
        """Load the files and return the status of each month folder: `loaded` or `failed`."""
        folders = parse_month_folders(files, datasets, months)
        for month, rows in folders.items():
            for dataset in rows or ():
                self.rows[dataset][month] = rows[dataset]
        return {
            month: "loaded" if rows else "failed" for month, rows in folders.items()
        }

    def load(
        self,
        release_date: date,
        as_of: datetime,
        files: list[ReleaseFile] | None = None,
    ) -> dict[str, str] | None:
        """Load a release's months within the reload window, or return None if it matches the last successful load."""
        if release_date == self.last_loaded:
            return None
        status = self.apply(
            self.releases.get(release_date, []) if files is None else files,
            months=get_reload_months(as_of),
        )
        if "failed" not in status.values():
            self.last_loaded = release_date
        return status

    def load_next(self) -> dict[str, str]:
        pending_polls = [
            poll for poll in self.polls if poll["release_date"] != self.last_loaded
        ]
        return (
            self.load(pending_polls[0]["release_date"], pending_polls[0]["polled_at"])
            if pending_polls
            else {}
        )

    def months(self) -> set[str]:
        return {month for rows in self.rows.values() for month in rows}

    def counts(self, month: str) -> list[int]:
        return [len(self.rows[dataset].get(month, ())) for dataset in RAW_DATASETS]

    def sizes(self) -> dict[tuple[str, str], int]:
        return {
            (dataset.table, month): len(rows)
            for dataset in RAW_DATASETS
            for month, rows in self.rows[dataset].items()
            if rows
        }
