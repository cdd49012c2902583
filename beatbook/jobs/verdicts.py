"""Validate releases before anything is written.

Spark reads and validates the records. Only the results, one per release and month, are collected to the driver.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from beatbook.functions.dates import in_reload_window
from beatbook.operators.bounded import collect_small, create_small_df
from beatbook.plans.load_log import FAILURE, SUCCESS, freshness_gate
from beatbook.schemas import DATASETS, Dataset
from beatbook.sources.releases import classify_files, validate_months


@dataclass(frozen=True)
class Poll:
    """One poll of the publisher: the release reported as current, and the timestamp that sets the reload window."""

    release_date: date
    polled_at: datetime
    poll_id: int | None = None


@dataclass(frozen=True)
class MonthFolder:
    """The validation result for one month of one release, with a fingerprint of each dataset's files."""

    release_date: date
    source_month: str
    error: str | None
    fingerprints: Mapping[str, str]

    @property
    def is_sound(self) -> bool:
        return self.error is None


@dataclass(frozen=True)
class Load:
    """One attempt to load a release: the folders attempted, or the error (`damage`) that aborted it."""

    poll: Poll
    folders: tuple[MonthFolder, ...] = ()
    damage: str | None = None

    @property
    def loaded(self) -> list[MonthFolder]:
        return [folder for folder in self.folders if folder.is_sound]

    @property
    def failed(self) -> list[MonthFolder]:
        return [folder for folder in self.folders if not folder.is_sound]

    @property
    def error_message(self) -> str | None:
        """The error that aborted the load, or the errors of the rejected months, newest first."""
        month_errors = sorted(
            (f"{folder.source_month}: {folder.error}" for folder in self.failed),
            reverse=True,
        )
        return self.damage or "; ".join(month_errors) or None

    @property
    def status(self) -> str:
        return FAILURE if self.error_message else SUCCESS

    def failing(self, month: str, error: str) -> "Load":
        """Return a copy of this load with a previously valid month marked as failed."""
        matching = [folder for folder in self.loaded if folder.source_month == month]
        folders = (
            replace(folder, error=error) if folder in matching else folder
            for folder in self.folders
        )
        return replace(self, folders=tuple(folders))


def collect_polls(polls: DataFrame) -> list[Poll]:
    """Collect a DataFrame of polls into a list, sorted by `poll_id` and then by release."""
    rows = collect_small(
        polls.selectExpr("poll_id", "release_date", "unix_micros(polled_at)"), "polls"
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return [
        Poll(release, epoch + timedelta(microseconds=micros), poll_id)
        for poll_id, release, micros in sorted(rows)
    ]


def get_pending_polls(load_log: DataFrame, polls: DataFrame) -> list[Poll]:
    """Return the polls whose release is not the last one loaded, in order."""
    return collect_polls(freshness_gate(load_log, polls).filter("needs_load"))


def validate_folders(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> list[MonthFolder]:
    """Validate every month folder, and return the results sorted by release and month."""
    results = collect_small(validate_months(files, datasets), "month folders")
    return [MonthFolder(*result) for result in sorted(results)]


def evaluate_polls(files: DataFrame, polls: Sequence[Poll]) -> list[Load]:
    """Return the planned load for each poll. A folder is read once, and only if it is in some poll's reload window."""
    if not polls:
        return []
    poll_rows = [
        (index, poll.release_date, poll.polled_at) for index, poll in enumerate(polls)
    ]
    windows = broadcast(
        create_small_df(
            files.sparkSession, poll_rows, "number int, release date, clock timestamp"
        )
    )
    in_window = expr("release_date = release") & in_reload_window(
        col("source_month"), col("clock")
    )
    polled_files = files.filter(
        col("release_date").isin(sorted({poll.release_date for poll in polls}))
    )
    results = validate_months(
        classify_files(polled_files).join(windows, in_window, "left_semi")
    )
    poll_results = results.join(windows, in_window).selectExpr(
        "number", *results.columns
    )

    folders_by_poll = [[] for _ in polls]
    for index, *result in sorted(collect_small(poll_results, "month folders")):
        folders_by_poll[index].append(MonthFolder(*result))
    return [Load(poll, tuple(folders)) for poll, folders in zip(polls, folders_by_poll)]


def filter_files_by_folders(
    files: DataFrame, folders: Iterable[MonthFolder]
) -> DataFrame:
    """Return the files in the given folders. The separate `release_date` filter allows predicate pushdown."""
    release_by_prefix = {
        f"{folder.release_date}/{folder.source_month}/": folder.release_date
        for folder in folders
    }
    in_folder = expr("concat(release_date, '/', left(path, 8))").isin(
        list(release_by_prefix)
    )
    return files.filter(
        col("release_date").isin(sorted(set(release_by_prefix.values()))) & in_folder
    )
