"""Test the marts against hand-calculated results, along with their build, data quality and reporting jobs."""

from datetime import date

import pytest

from beatbook.jobs import build
from beatbook.jobs.dashboards import publish_dashboards
from beatbook.jobs.report import (
    REPORT_EXCLUSIONS,
    REPORT_HEADLINES,
    REPORT_MAP,
    publish_change_report,
)
from beatbook.operators.bounded import create_small_df
from beatbook.operators.checks import count_failures
from beatbook.plans import (
    areas,
    change,
    coverage,
    crime_dashboard,
    facts,
    marts,
    report,
    search_dashboard,
)
from beatbook.queries.definitions import load_sql_definition
from beatbook.sources.tables import read_raw_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    to_dicts,
    run_sql,
    create_input_df,
)

YTD_PERIOD_LABEL = "2026-01 - 2026-03 vs 2025-01 - 2025-03"
JANUARY = date(2026, 1, 1)


def make_crime_rows(
    month, lsoa_code, force, crime_type, count, crime_id="c", point=(-2, 53)
):
    row = {
        "month": month,
        "lsoa_code": lsoa_code,
        "falls_within": force,
        "crime_type": crime_type,
        "crime_id": crime_id,
    }
    return [{**row, "longitude": point[0], "latitude": point[1]}] * count


SAMPLE_CRIMES = [
    *make_crime_rows("2025-01", "A", "North", "Burglary", 4),
    *make_crime_rows("2025-02", "A", "North", "Burglary", 5),
    *make_crime_rows(
        "2026-01", "A", "North", "Burglary", 3, point=("-1.000050", "52.000050")
    ),
    *make_crime_rows(
        "2026-03", "A", "North", "Burglary", 2, point=("-1.000200", "52.000200")
    ),
    *make_crime_rows("2025-01", "B", "South", "Burglary", 32),
    *make_crime_rows("2026-01", "B", "South", "Burglary", 31),
    *make_crime_rows(
        "2025-01", "C", "South", "Anti-social behaviour", 2, crime_id=None
    ),
    *make_crime_rows("2026-01", "C", "South", "Drugs", 1),
    *make_crime_rows("2026-02", "D", "North", "Drugs", 1),
    *make_crime_rows("2025-01", "E", "North", "Robbery", 20),
    *make_crime_rows("2026-01", "E", "North", "Robbery", 50),
    *make_crime_rows("2025-01", "F", "South", "Robbery", 20),
    *make_crime_rows("2026-01", "F", "South", "Robbery", 20),
    *make_crime_rows("2025-01", "G", "South", "Drugs", 6),
    *make_crime_rows("2026-01", None, "Island", "Burglary", 4),
    *make_crime_rows("2026-01", None, "North", "Burglary", 2),
]


def build_crime_facts(spark, rows=SAMPLE_CRIMES):
    return facts.fct_crimes(create_input_df(spark, "raw_crimes", rows))


def build_ytd_comparison(spark, rows=SAMPLE_CRIMES):
    area_months_df = marts.crimes_by_lsoa_latlong_month(build_crime_facts(spark, rows))
    return marts.ytd_vs_prior_year(marts.monthly_vs_prior_year(area_months_df))


def create_raw_tables(spark, crimes=SAMPLE_CRIMES, searches=({},)):
    rows_by_table = {
        "raw_crimes": crimes,
        "raw_outcomes": [{}],
        "raw_stop_and_search": searches,
    }
    return {
        table: create_input_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }


def test_year_to_date_change(spark):
    assert_rows_equal(
        report.cast_decimals_to_double(build_ytd_comparison(spark)),
        [
            ("A", 5, 4, 1, 0.25, -1.0002, 52.0002, YTD_PERIOD_LABEL),
            ("B", 31, 32, -1, -0.0313, -2.0, 53.0, YTD_PERIOD_LABEL),
            ("C", 1, 0, 1, None, -2.0, 53.0, YTD_PERIOD_LABEL),
            ("D", 1, None, None, None, -2.0, 53.0, YTD_PERIOD_LABEL),
            ("E", 50, 20, 30, 1.5, -2.0, 53.0, YTD_PERIOD_LABEL),
            ("F", 20, 20, 0, 0.0, -2.0, 53.0, YTD_PERIOD_LABEL),
        ],
    )


def test_full_baseline_includes_crimes_omitted_from_standard_baseline(spark):
    omitted_df = areas.ytd_full_baseline(build_crime_facts(spark)).filter(
        "omitted_baseline > 0"
    )
    assert_rows_equal(
        report.cast_decimals_to_double(omitted_df),
        [("A", 5, 9, -4, -0.4444, 5), ("G", 0, 6, -6, -1.0, 6)],
    )


def test_like_for_like_excludes_force_months_reported_in_only_one_year(spark):
    counts_df = marts.crimes_by_lsoa_force_month_category(build_crime_facts(spark))
    assert_rows_equal(
        report.cast_decimals_to_double(change.like_for_like_change(counts_df)),
        [
            ("North", 2, 1, 56, 29, 27, 0.931),
            ("South", 1, 0, 52, 58, -6, -0.1034),
            ("Island", 0, 1, 0, 0, 0, None),
            (None, 3, 2, 108, 87, 21, 0.2414),
        ],
    )


def test_area_change_by_crime_type(spark):
    rows = SAMPLE_CRIMES + make_crime_rows("2025-03", "A", "North", "Drugs", 7)
    breakdown_df = change.area_change_by_type(
        marts.crimes_by_lsoa_force_month_category(build_crime_facts(spark, rows))
    )
    expected = [
        ("A", -6, "Burglary", 1, "Drugs", 7),
        ("F", 0, None, 0, None, 0),
        ("D", *[None] * 5),
    ]
    assert_rows_equal(breakdown_df.filter("lsoa_code IN ('A', 'D', 'F')"), expected)


def test_area_change_signals_flag_only_significant_changes(spark):
    counts = [
        ("surge", 16, 0),
        ("lull", 0, 16),
        ("tripled", 3, 1),
        ("quiet", 1, 3),
        ("new", 9, None),
        ("none", 0, 0),
    ]
    signals_df = change.area_change_signals(
        create_small_df(
            spark, counts, "lsoa_code string, cy_crimes long, ly_crimes long"
        )
    )
    assert_rows_equal(
        signals_df.select("lsoa_code", "z_score", "signal"),
        [
            ("surge", 4.0, "above"),
            ("lull", -4.0, "below"),
            ("tripled", 1.0, "in line"),
            ("quiet", -1.0, "in line"),
            ("new", None, "no baseline"),
            ("none", None, "in line"),
        ],
    )


def test_row_with_null_lsoa_can_advance_latest_year(spark):
    assert build_ytd_comparison(
        spark, SAMPLE_CRIMES + make_crime_rows("2027-01", None, "North", "Drugs", 1)
    ).isEmpty()


def test_force_shares(spark):
    shares_df = marts.force_share(
        marts.crimes_by_lsoa_force_month_category(build_crime_facts(spark))
    )
    assert_rows_equal(
        shares_df.filter("total_crimes IN (0, 40)"),
        [
            (JANUARY, 40, "North", 5, 0.125, "Burglary"),
            (JANUARY, 40, "South", 31, 0.775, "Burglary"),
            (JANUARY, 40, "Island", 4, 0.1, "Burglary"),
            (date(2025, 1, 1), 40, "North", 20, 0.5, "Robbery"),
            (date(2025, 1, 1), 40, "South", 20, 0.5, "Robbery"),
            (date(2025, 1, 1), 0, "South", 0, 0.0, "Anti-social behaviour"),
        ],
    )


def test_unmatched_national_total_is_labelled_censored(spark):
    national_df = create_small_df(
        spark,
        [(7, JANUARY, "Shoplifting")],
        "crimes long, month date, crime_type string",
    )
    shares_df = marts.force_share(
        marts.crimes_by_lsoa_force_month_category(build_crime_facts(spark)), national_df
    )
    assert_rows_equal(shares_df, [(JANUARY, 7, "Censored", 0, 0.0, "Shoplifting")])


def test_dashboard_metrics_at_national_level(spark):
    counts_df = marts.crimes_by_lsoa_force_month_category(build_crime_facts(spark))
    assert [
        row["crimes"] for row in to_dicts(coverage.location_coverage(counts_df))
    ] == [195, 4, 2]
    card_df = report.cast_decimals_to_double(
        crime_dashboard.crime_ytd_card(counts_df, by=())
    )
    assert_rows_equal(card_df, [(date(2026, 3, 1), 114, 87, 27, 0.3103)])
    assert_rows_equal(
        crime_dashboard.top_crime_categories(counts_df, by=(), limit=1),
        [("Robbery", 110, 110 / 201, 1, True)],
    )
    top_types_df = crime_dashboard.leading_crime_types(
        counts_df, by=(), limit=1
    ).filter("crimes > 10")
    assert_rows_equal(
        top_types_df,
        [(date(2025, 1, 1), 1, "Robbery", 40), (JANUARY, 1, "Robbery", 70)],
    )
    forecast_df = crime_dashboard.crime_forecast(
        counts_df.filter("month > '2026-01-01'"), by=(), horizon=1
    )
    assert_rows_equal(forecast_df, [(date(2026, 4, 1), 3.0, None, None)])


def test_running_totals_cover_full_month_range_for_each_group(spark):
    rows = [
        {"month": "2025-01", "gender": "F"},
        {"month": "2025-12"},
        {"month": "2026-01"},
    ]
    searches_df = facts.fct_stop_and_search(
        create_input_df(spark, "raw_stop_and_search", rows)
    )
    cumulative_df = search_dashboard.cumulative_searches(searches_df, by=["gender"])
    assert cumulative_df.count() == 26
    assert_rows_equal(
        cumulative_df.filter("month = '2026-01-01'"),
        [("F", JANUARY, 0, 0, 1), (None, JANUARY, 1, 1, 0)],
    )


def test_publish_change_report(spark, warehouse):
    assert not publish_change_report(
        warehouse,
        build_ytd_comparison(spark),
        build_crime_facts(spark),
        min_baseline=33,
    )
    assert warehouse.tables == warehouse.unused_folders() == []

    assert publish_change_report(
        warehouse,
        build_ytd_comparison(spark),
        build_crime_facts(spark),
        today=date(2026, 4, 5),
    )
    markers_df = warehouse.read(REPORT_MAP).select(
        "lsoa_code", "colour_value", "change_label"
    )
    assert_rows_equal(
        markers_df, [("B", -0.0313, "-3.1%"), ("E", 1.0, "150.0%"), ("F", 0.0, "0.0%")]
    )
    assert_rows_equal(
        warehouse.read(REPORT_HEADLINES),
        [(YTD_PERIOD_LABEL, 3, 1, 1, "3", "1", "1", 20, ["Island"], "05 April 2026")],
    )
    assert_rows_equal(
        warehouse.read(REPORT_EXCLUSIONS).filter("falls_within != 'South'"),
        [
            ("Island", "no_geography", 4, 0, 0, 1.0),
            ("North", "missing_code", 2, 0, 0, 2 / 58),
            ("North", "low_baseline", 6, 0, 2, 6 / 58),
            ("North", "mapped", 50, 0, 1, 50 / 58),
        ],
    )


def test_dashboard_tables_match_sql_definitions(spark, awkward_dir, warehouse):
    build.build_marts(warehouse, read_raw_tables(spark, awkward_dir), run_checks=False)
    for table in publish_dashboards(warehouse):
        expected = run_sql(
            awkward_dir, load_sql_definition(table.removeprefix("chart_"))
        )
        assert_tables_equal(warehouse.read(table).toArrow(), expected)


def test_late_arriving_rows_do_not_split_fact_table_into_small_files(spark, warehouse):
    late_df = create_input_df(
        spark,
        "raw_crimes",
        [{**row, "source_month": "2026-03"} for row in SAMPLE_CRIMES],
    )
    warehouse.publish(
        [warehouse.write("raw_crimes", late_df.coalesce(1), by_month="source_month")]
    )
    build.build_marts(warehouse, tables=[build.CRIME_FACT], run_checks=False)
    fact_df = warehouse.read(build.CRIME_FACT)
    assert (len(fact_df.inputFiles()), fact_df.count()) == (1, len(SAMPLE_CRIMES))


def test_failed_check_leaves_downstream_tables_unchanged(spark, warehouse):
    assert build.build_marts(warehouse, create_raw_tables(spark)).ok
    assert_rows_equal(warehouse.read(build.YEAR_TO_DATE), build_ytd_comparison(spark))
    assert_rows_equal(
        warehouse.read(build.FORCE_SHARE),
        marts.force_share(warehouse.read(build.BY_CATEGORY)),
    )
    national_before = to_dicts(warehouse.read(build.NATIONAL))

    crimes = SAMPLE_CRIMES + make_crime_rows("2026-01", "H", "North", "Piracy", 1)
    searches = [
        {"date": "2026-02-30T10:00:00Z"},
        {},
        {"part_of_policing_operation": "maybe"},
    ]
    result = build.build_marts(warehouse, create_raw_tables(spark, crimes, searches))

    assert not result.ok
    assert_rows_equal(
        warehouse.read(build.BUILD_STATUS).filter("status != 'passed'"),
        [
            (build.SEARCH_FACT, "failed", False),
            (build.BY_CATEGORY, "failed", False),
            (build.NATIONAL, "skipped", False),
            (build.FORCE_SHARE, "skipped", False),
        ],
    )
    failed_checks_df = (
        warehouse.read(build.CHECK_RESULTS)
        .filter("NOT passed")
        .select("check_name", "failures")
    )
    assert_rows_equal(failed_checks_df, [("accepted_values", 1), ("readable", 2)])
    expected_errors = [
        (1, "date", "2026-02-30T10:00:00Z"),
        (3, "part_of_policing_operation", "maybe"),
    ]
    assert_rows_equal(warehouse.read(build.STAGING_ERRORS), expected_errors)
    assert warehouse.read(build.SEARCH_FACT).columns == list(facts.SEARCH_FACT_COLUMNS)
    assert_rows_equal(warehouse.read(build.NATIONAL), national_before)
    assert warehouse.read(build.CRIME_FACT).count() == len(crimes)
    assert warehouse.read(build.YEAR_TO_DATE).count() == 7


@pytest.mark.parametrize(
    ("table", "faults", "expected"),
    [
        (build.CRIME_FACT, [{"id": 1}] * 3 + [{"id": None}] * 2, [1, 2]),
        (build.AREA_MONTHS, [{"lsoa_code": None}] * 2 + [{"month": None}], [1, 1]),
        (
            build.NATIONAL,
            [
                {"crime_type": crime_type}
                for crime_type in ("Piracy", "Piracy", "drugs", None)
            ],
            [1, 0, 1, 2],
        ),
    ],
)
def test_each_check_type_detects_violations(spark, table, faults, expected):
    (model,) = [model for model in build.MODELS if model.table == table]
    assert count_failures(build_crime_facts(spark, faults), model.checks) == expected
