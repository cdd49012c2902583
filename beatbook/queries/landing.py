"""Landing zone queries that extract, list, read and validate release files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.jobs import export, load, screen, unpack
from beatbook.plans import screening
from beatbook.queries import inputs
from beatbook.schemas import CRIMES, OUTCOMES, SEARCHES
from beatbook.sources import releases
from beatbook.sources.archives import archives_from_table
from beatbook.sources.scratch import new_output_path
from beatbook.sources.tables import read_raw_tables


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archive volumes into release folders, returning one row per file written and per corrupt volume."""
    return unpack.extract_archives(
        archives_from_table(inputs.read_release_archives(spark, data_dir)),
        new_output_path(spark, "landing"),
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its month, its dataset and whether it would be loaded."""
    return releases.file_manifest(
        inputs.read_release_files(spark, data_dir), inputs.polls(spark, data_dir)
    )


def month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's month folders within the 38-month reload window as of its first poll."""
    return releases.month_window(
        inputs.read_release_files(spark, data_dir), inputs.polls(spark, data_dir)
    )


def scan_street_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all crime files into the raw crime schema."""
    return releases.scan_dataset(inputs.read_release_files(spark, data_dir), CRIMES)


def scan_outcomes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all outcome files into the raw outcome schema."""
    return releases.scan_dataset(inputs.read_release_files(spark, data_dir), OUTCOMES)


def scan_search_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all search files into the raw search schema, taking the month from each file's folder."""
    return releases.scan_dataset(inputs.read_release_files(spark, data_dir), SEARCHES)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fields that load as null and null-like strings that do not, per release and crime column."""
    return screening.count_blank_fields(
        inputs.read_release_files(spark, data_dir), CRIMES
    )


def assign_row_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all releases' crime records as raw rows, each with a surrogate key and ingestion timestamp."""
    crimes_with_metadata = load.assign_row_metadata(
        scan_street_csv(spark, data_dir), datetime.now(UTC)
    )
    return crimes_with_metadata.select(
        "id", *CRIMES.columns, "ingested_at", "source_month"
    )


def enforce_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that would cause their month's load to fail, and count them per file and error."""
    invalid_records = screen.quarantine_invalid_records(
        inputs.create_warehouse(spark), inputs.read_release_files(spark, data_dir)
    )
    return invalid_records.groupBy("file_id", *releases.MONTH_FOLDER, "error").agg(
        expr("count(*) AS records")
    )


def precheck_search_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search dates and flags in the releases that the fact build would fail to parse."""
    return screening.count_unparseable_search_fields(
        inputs.read_release_files(spark, data_dir)
    )


def release_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forces and months where a release has fewer rows than are stored, and whether loading it would delete rows."""
    files = inputs.read_release_files(spark, data_dir)
    polls = inputs.polls(spark, data_dir)
    return screening.find_row_count_drops(
        files, read_raw_tables(spark, data_dir), polls
    )


def export_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as a zipped release and read it back, returning one row of totals per file."""
    return export.export_snapshot(
        read_raw_tables(spark, data_dir), new_output_path(spark, "export")
    )
