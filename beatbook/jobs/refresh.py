"""The scheduled monthly job: load new releases, then build the marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from beatbook.jobs.build import BuildReport, build_marts
from beatbook.jobs.load import load_releases
from beatbook.jobs.verdicts import Load, Poll
from beatbook.sources.warehouse import Warehouse


def monthly_refresh(
    warehouse: Warehouse,
    releases: DataFrame,
    polls: Sequence[Poll],
    loader: Callable[
        [Warehouse, DataFrame, Sequence[Poll]], list[Load]
    ] = load_releases,
    skip_after_failure: bool = False,
) -> tuple[list[Load], BuildReport]:
    """Load the polled releases, then rebuild and check every table.

    `releases` is a table of files, or of zip archives if `loader` is `load_zipped_releases`.
    The build runs even if the load was skipped or rejected some months, so a rerun also recovers a run that stopped
    between the two steps. Failed checks are recorded, but are non-blocking unless `skip_after_failure` is set.
    """
    loads = loader(warehouse, releases, polls)
    return loads, build_marts(warehouse, skip_after_failure=skip_after_failure)
