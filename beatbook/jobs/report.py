"""Publish the tables for the neighbourhood change report."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beatbook.functions.dates import format_long_date
from beatbook.jobs.parallel import run_concurrently
from beatbook.plans.report import (
    MIN_BASELINE,
    change_map_points,
    summarize_exclusions,
    format_headline_stats,
    map_data,
    get_report_scope,
)
from beatbook.sources.warehouse import Warehouse

REPORT_MAP = "report_map"
REPORT_HEADLINES = "report_headlines"
REPORT_EXCLUSIONS = "report_exclusions"


def publish_change_report(
    warehouse: Warehouse,
    year_to_date: DataFrame,
    crimes: DataFrame,
    min_baseline: int = MIN_BASELINE,
    today: date | None = None,
) -> bool:
    """Publish the report from the year-to-date mart and its source crime fact table, if any area qualifies."""
    latest, excluded_forces = get_report_scope(crimes)
    tables = build_report_tables(
        year_to_date,
        crimes.filter(latest.since()),
        excluded_forces,
        min_baseline,
        today,
    )
    return publish_report_tables(warehouse, tables)


def build_report_tables(
    year_to_date: DataFrame,
    current_year_crimes: DataFrame,
    excluded_forces: Sequence[str],
    min_baseline: int = MIN_BASELINE,
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Build the map markers, exclusions and headlines. The headlines list the forces outside the map's geography."""
    map_df = map_data(year_to_date, min_baseline)
    metadata_columns = {
        "min_baseline": lit(min_baseline),
        "excluded_forces": lit(list(excluded_forces)).cast("array<string>"),
        "generated_on": format_long_date(lit(today or datetime.now(UTC).date())),
    }
    return {
        REPORT_MAP: change_map_points(map_df),
        REPORT_HEADLINES: format_headline_stats(map_df).withColumns(metadata_columns),
        REPORT_EXCLUSIONS: summarize_exclusions(
            current_year_crimes, year_to_date, excluded_forces, min_baseline
        ),
    }


def publish_report_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> bool:
    """Publish the output of `build_report_tables` atomically. If no area qualifies, write nothing and return False."""
    if tables[REPORT_MAP].isEmpty():
        return False
    warehouse.publish(
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.write, *table) for table in tables.items()),
        )
    )
    return True
