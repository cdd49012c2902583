"""Rebuild and validate the three fact tables and six marts.

Fact tables keep the raw data's layout: one file per task, with no shuffle or sort. Raw tables are partitioned
by month, so Parquet statistics still let queries on recent months skip older files. Partitioning by event
month would require a full shuffle, or produce a small file per task and month for late-arriving rows.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from beatbook.jobs.parallel import run_concurrently, side_by_side
from beatbook.operators.checks import (
    Check,
    accepted_values,
    count_failures,
    not_null,
    unique,
    unique_combination,
)
from beatbook.plans import facts, marts
from beatbook.schemas import CRIME_TYPES, CRIMES, OUTCOMES, SEARCHES
from beatbook.sources.warehouse import Draft, Warehouse

CRIME_FACT = "fct_crimes"
OUTCOME_FACT = "fct_outcomes"
SEARCH_FACT = "fct_stop_and_search"
BY_CATEGORY = "agg_crimes_by_lsoa_force_month_category"
NATIONAL = "agg_crimes_by_month_category"
FORCE_SHARE = "agg_crimes_by_lsoa_force_month_category_dist"
AREA_MONTHS = "agg_crimes_by_lsoa_latlong_month"
MONTHLY_CHANGE = "agg_crimes_by_lsoa_monthly_vs_prior_year"
YEAR_TO_DATE = "agg_crimes_by_lsoa_ytd_vs_prior_year"

BUILD_STATUS = "build_status"
CHECK_RESULTS = "check_results"
STAGING_ERRORS = "staging_errors"

_STATUS_SCHEMA = "table_name string, status string, run_ok boolean"
_RESULTS_SCHEMA = "table_name string, check_name string, column_name string, failures bigint, passed boolean"
_LOG = logging.getLogger(__name__)

# Violation counts for one table, keyed by (check name, column).
Failures = Mapping[tuple[str, str], int]


@dataclass(frozen=True)
class Model:
    """A table definition: its name, transformation, input tables and data quality checks.

    If `reports_unreadable` is set, the plan also returns the values it could not parse. These are written
    with the rows to avoid parsing twice, but are published only in `staging_errors`.
    """

    table: str
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    checks: tuple[Check, ...] = ()
    reports_unreadable: bool = False


_CATEGORY_CHECKS = (
    not_null("month"),
    not_null("crime_type"),
    accepted_values("crime_type", CRIME_TYPES),
)
_AREA_MONTH_CHECKS = (unique_combination("lsoa_code", "month"), not_null("month"))

# Listed in dependency order: each model must come after its inputs.
MODELS = (
    Model(
        CRIME_FACT, facts.fct_crimes, (CRIMES.table,), (unique("id"), not_null("id"))
    ),
    Model(OUTCOME_FACT, facts.fct_outcomes, (OUTCOMES.table,)),
    Model(
        SEARCH_FACT, facts.typed_searches, (SEARCHES.table,), reports_unreadable=True
    ),
    Model(
        BY_CATEGORY,
        marts.crimes_by_lsoa_force_month_category,
        (CRIME_FACT,),
        (unique_combination(*marts.CATEGORY_GRAIN), *_CATEGORY_CHECKS),
    ),
    Model(
        NATIONAL,
        marts.crimes_by_month_category,
        (BY_CATEGORY,),
        (unique_combination("month", "crime_type"), *_CATEGORY_CHECKS),
    ),
    Model(FORCE_SHARE, marts.force_share, (BY_CATEGORY, NATIONAL)),
    Model(
        AREA_MONTHS,
        marts.crimes_by_lsoa_latlong_month,
        (CRIME_FACT,),
        _AREA_MONTH_CHECKS,
    ),
    Model(
        MONTHLY_CHANGE, marts.monthly_vs_prior_year, (AREA_MONTHS,), _AREA_MONTH_CHECKS
    ),
    Model(
        YEAR_TO_DATE,
        marts.ytd_vs_prior_year,
        (MONTHLY_CHANGE,),
        (
            unique_combination("lsoa_code"),
            not_null("lsoa_code"),
            not_null("longitude"),
            not_null("latitude"),
        ),
    ),
)
ALL_TABLES = tuple(model.table for model in MODELS)
STAGING_VIEWS = {
    CRIMES.table: ("stg_crimes", facts.stg_crimes),
    OUTCOMES.table: ("stg_outcomes", facts.stg_outcomes),
    SEARCHES.table: ("stg_stop_and_search", facts.stg_stop_and_search),
}


@dataclass(frozen=True)
class BuildReport:
    """Violation counts for each table by check and column, or None if the table was skipped."""

    failures: Mapping[str, Failures | None]

    @property
    def status(self) -> dict[str, str]:
        """The status of each table: `passed`, `failed` or `skipped`."""
        return {
            table: _get_table_status(failures)
            for table, failures in self.failures.items()
        }

    @property
    def ok(self) -> bool:
        return all(status == "passed" for status in self.status.values())

    @property
    def results(self) -> list[tuple[str, str, str, int]]:
        """A (table, check, column, violation count) tuple for every check that ran."""
        return [
            (table, *check_key, count)
            for table, failures in self.failures.items()
            for check_key, count in (failures or {}).items()
        ]


def build_marts(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame] | None = None,
    tables: Collection[str] = ALL_TABLES,
    *,
    as_views: Collection[str] = (),
    run_checks: bool = True,
    skip_after_failure: bool = True,
) -> BuildReport:
    """Fully rebuild `tables` from the warehouse's raw tables, or from `raw_tables`, and publish them together.

    Each table is written as soon as its inputs are ready. Checks and downstream models read the written data,
    so no aggregate is computed twice. Tables in `as_views` are checked and used without being materialized.
    With `skip_after_failure`, tables downstream of a failed table are left unchanged. With `run_checks`,
    the build also publishes `build_status`, `check_results` and `staging_errors`.
    """
    raw_tables = raw_tables or {}
    staged_writes: list[Draft] = []
    build_futures: dict[str, Future[DataFrame | None]] = {}
    check_futures: dict[str, Future[Failures | None]] = {}

    def resolve_table(table: str) -> DataFrame:
        if table in build_futures:
            return build_futures[table].result()
        return raw_tables[table] if table in raw_tables else warehouse.read(table)

    def stage_table(table: str, df: DataFrame) -> DataFrame:
        staged_write = warehouse.write(table, df)
        staged_writes.append(
            replace(staged_write, schema=df.drop(facts.UNPARSEABLE_COLUMN).schema)
        )
        return warehouse.preview(staged_write)

    def build_model(model: Model) -> DataFrame | None:
        upstream_results = (
            check_futures[table].result()
            for table in model.inputs
            if table in check_futures
        )
        if skip_after_failure and any(
            _get_table_status(failures) != "passed" for failures in upstream_results
        ):
            return None
        df = model.plan(*map(resolve_table, model.inputs))
        return df if model.table in as_views else stage_table(model.table, df)

    def validate_model(model: Model) -> Failures | None:
        if (df := resolve_table(model.table)) is None:
            return None
        if not run_checks:
            return {}
        failures = dict(
            zip(
                [(check.name, check.column) for check in model.checks],
                count_failures(df, model.checks),
            )
        )
        if model.reports_unreadable:
            errors_df = stage_table(
                STAGING_ERRORS, facts.extract_unparseable_values(df, "id")
            )
            failures["readable", "dates and flags"] = errors_df.count()
        return failures

    with side_by_side(warehouse.spark) as submit:
        for model in MODELS:
            if model.table in tables:
                build_futures[model.table] = submit(build_model, model)
                check_futures[model.table] = submit(validate_model, model)
    report = BuildReport(
        {table: future.result() for table, future in check_futures.items()}
    )
    warehouse.publish(
        [
            *staged_writes,
            *(_stage_build_report(warehouse, report) if run_checks else []),
        ]
    )
    for table, check_name, column, count in report.results:
        if count:
            _LOG.warning(
                "%s failed the check %s of %s with %d violation(s).",
                table,
                check_name,
                column,
                count,
            )
    return report


def register_views(warehouse: Warehouse) -> None:
    """Register a temporary view for every table, plus a staging view for each raw table, for use in `spark.sql`."""
    for table in warehouse.tables:
        df = warehouse.read(table)
        df.createOrReplaceTempView(table)
        if table in STAGING_VIEWS:
            view_name, transform = STAGING_VIEWS[table]
            transform(df).createOrReplaceTempView(view_name)


def _get_table_status(failures: Failures | None) -> str:
    if failures is None:
        return "skipped"
    return "failed" if any(failures.values()) else "passed"


def _stage_build_report(warehouse: Warehouse, report: BuildReport) -> list[Draft]:
    status_rows = [
        (table, status, report.ok) for table, status in report.status.items()
    ]
    result_rows = [
        (*check_key, count, count == 0) for *check_key, count in report.results
    ]
    table_specs = (BUILD_STATUS, status_rows, _STATUS_SCHEMA), (
        CHECK_RESULTS,
        result_rows,
        _RESULTS_SCHEMA,
    )
    return run_concurrently(
        warehouse.spark, (partial(warehouse.write_rows, *spec) for spec in table_specs)
    )
