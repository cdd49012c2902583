"""Load police records, build their marts and run queries.

The exit status is 1 if a month or release was rejected or a check failed, so a scheduler can alert on it.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from beatbook.jobs.build import (
    CRIME_FACT,
    YEAR_TO_DATE,
    BuildReport,
    build_marts,
    register_views,
)
from beatbook.jobs.dashboards import publish_dashboards
from beatbook.jobs.export import export_snapshot
from beatbook.jobs.load import backfill, load_releases, open_warehouse
from beatbook.jobs.refresh import monthly_refresh
from beatbook.jobs.report import REPORT_HEADLINES, publish_change_report
from beatbook.jobs.unpack import land_release, load_zipped_releases
from beatbook.jobs.verdicts import Load, Poll
from beatbook.operators.bounded import create_small_df
from beatbook.plans import screening
from beatbook.plans.report import MIN_BASELINE
from beatbook.queries import (
    cases,
    dashboards,
    geography,
    landing,
    loading,
    marts,
    quality,
    streams,
)
from beatbook.schemas import DATASETS, TABLE_SCHEMAS
from beatbook.session import build_session
from beatbook.sources.archives import archives_from_paths
from beatbook.sources.landing import read_landing_area, read_release_folder
from beatbook.sources.scratch import materialize
from beatbook.sources.tables import read_raw_tables
from beatbook.sources.warehouse import Warehouse
from beatbook.streaming.releases import incremental_refresh


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return 0 if args.run(spark or build_session(settings=dict(args.conf)), args) else 1


def get_named_queries() -> dict[str, Callable]:
    """Return the predefined query functions, keyed by name."""
    return {
        name: function
        for module in (
            landing,
            loading,
            marts,
            quality,
            dashboards,
            cases,
            geography,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _unpack(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Extract a release's zip files into a landing area. The release is rejected if any archive is corrupt."""
    error = land_release(spark, args.zip, args.release_date, args.landing)
    print(f"Release {args.release_date}: {error or 'landed.'}")
    return not error


def _screen(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check an extracted release for data that would fail the load, fail the build or delete stored rows (dry run)."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_tables = {dataset.table: warehouse.read(dataset.table) for dataset in DATASETS}
    files_df = read_release_folder(spark, args.folder, args.release_date)
    polls_df = create_small_df(
        spark, [(0, args.as_of, args.release_date)], TABLE_SCHEMAS["release_polls"]
    )
    exceeds_tolerance = col("would_erase") & (col("lost_share") > args.tolerated_loss)
    row_loss_df = (
        screening.find_row_count_drops(files_df, raw_tables, polls_df)
        .filter(exceeds_tolerance)
        .drop("in_window", "sound", "would_erase")
    )
    findings = [
        (
            "Files with faulty records",
            screening.find_invalid_records(files_df).groupBy("path", "error").count(),
            "count",
        ),
        (
            "Unreadable search values",
            screening.count_unparseable_search_fields(files_df),
            "records",
        ),
        ("Force-months that would lose rows", row_loss_df, "lost_share"),
    ]
    return all([_print_findings(*finding) for finding in findings])


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one release into the raw tables, unless it is the last one loaded."""
    release_df, polls, load_fn = _resolve_release(spark, args)
    return _print_loads(
        load_fn(open_warehouse(spark, args.warehouse), release_df, polls)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load all releases in a landing area, taking each month from the latest release in which it is valid."""
    files_df = read_landing_area(spark, args.landing)
    return _print_loads(
        backfill(open_warehouse(spark, args.warehouse), files_df, args.as_of)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild and validate the fact tables and marts."""
    return _print_build(
        build_marts(
            Warehouse(spark, args.warehouse), skip_after_failure=not args.keep_going
        )
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally load the releases polled since the last run, then rebuild and validate."""
    polls_df = (
        spark.readStream.schema(TABLE_SCHEMAS["release_polls"])
        .option("mode", "FAILFAST")
        .json(args.polls)
    )
    read_files = partial(read_landing_area, spark, args.landing)
    loads, report = incremental_refresh(
        polls_df, open_warehouse(spark, args.warehouse), read_files
    )
    return all([_print_loads(loads), _print_build(report)])


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one release, then run the build regardless of the load result."""
    warehouse = open_warehouse(spark, args.warehouse)
    loads, report = monthly_refresh(
        warehouse, *_resolve_release(spark, args), args.skip_after_failure
    )
    return all([_print_loads(loads), _print_build(report)])


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the raw tables as CSV files and zip volumes, and verify that the volumes restore every record."""
    files_df = export_snapshot(read_raw_tables(spark, args.warehouse), args.destination)
    print(f"{files_df.count()} file(s) exported and verified.")
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the tables for the neighbourhood change report."""
    warehouse = Warehouse(spark, args.warehouse)
    if publish_change_report(
        warehouse, *map(warehouse.read, (YEAR_TO_DATE, CRIME_FACT)), args.min_baseline
    ):
        warehouse.read(REPORT_HEADLINES).show(truncate=False, vertical=True)
    else:
        print("No area reaches the baseline, so there is no report.")
    return True


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a pre-aggregated table for each chart in the crime and search dashboards."""
    print(*publish_dashboards(Warehouse(spark, args.warehouse)), sep="\n")
    return True


def _unused(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List folders that no table references. Delete them only when no job is writing or reading an older snapshot."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL against the warehouse tables."""
    register_views(Warehouse(spark, args.warehouse))
    return _output_result(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query against a warehouse or a folder of input tables."""
    return _output_result(
        get_named_queries()[args.name](spark, args.tables), args.output
    )


def _resolve_release(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, list[Poll], Callable]:
    """Return the requested release, its poll, and the load function for its format (zip or folder)."""
    polls = [Poll(args.release_date, args.as_of)]
    if args.zip:
        return (
            archives_from_paths(spark, args.zip, args.release_date),
            polls,
            load_zipped_releases,
        )
    return (
        read_release_folder(spark, args.folder, args.release_date),
        polls,
        load_releases,
    )


def _print_findings(title: str, findings_df: DataFrame, severity_col: str) -> bool:
    """Print the number of findings and show the most severe. Return True if there are none."""
    findings_df = materialize(findings_df)
    count = findings_df.count()
    print(f"{title}: {count}")
    if count:
        findings_df.orderBy(desc(severity_col)).show(truncate=False)
    return not count


def _print_loads(loads: Sequence[Load]) -> bool:
    if not loads:
        print("The current release is already loaded.")
    for load in loads:
        print(f"Release {load.poll.release_date}: {len(load.loaded)} month(s) loaded.")
        if load.error_message:
            print(f"Turned away: {load.error_message}")
    return not any(load.error_message for load in loads)


def _print_build(report: BuildReport) -> bool:
    for table, status in report.status.items():
        print(f"{status:8}{table}")
    return report.ok


def _output_result(result_df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
    return True


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_opts,
        landing_opts,
        as_of_opts,
        release_opts,
        source_opts,
        check_opts,
        output_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    landing_opts.add_argument(
        "--landing",
        required=True,
        help="the folder that holds a folder for each release date",
    )
    as_of_opts.add_argument(
        "--as-of",
        type=_instant,
        default=datetime.now(UTC),
        help="end of the reload window (now)",
    )
    release_opts.add_argument(
        "--release-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    source_group = source_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="the unpacked release, which holds the YYYY-MM folders"
    )
    source_group.add_argument("--zip", nargs="+", help="the release's zip files")
    check_opts.add_argument(
        "--keep-going",
        action="store_true",
        help="also rebuild what depends on a failed table",
    )
    output_opts.add_argument(
        "--output",
        help="a new folder for the whole result, instead of showing its first rows",
    )

    parser = argparse.ArgumentParser(prog="beatbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting as NAME=VALUE",
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("unpack", _unpack, landing_opts, release_opts).add_argument(
        "zip", nargs="+", help="the release's zip files"
    )
    screen_parser = add_command(
        "screen", _screen, warehouse_opts, release_opts, as_of_opts
    )
    screen_parser.add_argument("--folder", required=True, help="the unpacked release")
    screen_parser.add_argument(
        "--tolerated-loss",
        type=float,
        default=0.1,
        help="share of a force-month that may go (0.1)",
    )
    add_command("load", _load, warehouse_opts, release_opts, source_opts, as_of_opts)
    add_command("backfill", _backfill, warehouse_opts, landing_opts, as_of_opts)
    add_command("build", _build, warehouse_opts, check_opts)
    refresh_parser = add_command(
        "refresh", _refresh, warehouse_opts, release_opts, source_opts, as_of_opts
    )
    refresh_parser.add_argument(
        "--skip-after-failure",
        action="store_true",
        help="leave what depends on a failed table",
    )
    add_command("export", _export, warehouse_opts).add_argument(
        "destination", help="a new folder"
    )
    follow_parser = add_command("follow", _follow, warehouse_opts, landing_opts)
    follow_parser.add_argument(
        "--polls",
        required=True,
        help="a folder of JSON lines with poll_id, polled_at, release_date",
    )
    add_command("report", _report, warehouse_opts).add_argument(
        "--min-baseline", type=int, default=MIN_BASELINE
    )
    add_command("dashboards", _dashboards, warehouse_opts)
    add_command("unused", _unused, warehouse_opts)
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("statement")
    query_parser = add_command("query", _query, output_opts)
    queries = get_named_queries()
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument(
        "--tables",
        required=True,
        help="a warehouse, or a folder that holds <table>.parquet",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    return parser
