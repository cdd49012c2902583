"""Test physical plan properties that running on small inputs would not reveal."""

import re

import pytest

from beatbook.cli import get_named_queries
from beatbook.jobs import build
from beatbook.queries import inputs
from tests.support import settings


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan):
    """Count shuffle exchanges in the main plan tree, excluding broadcasts and scalar subqueries."""
    return plan.partition("\n\n")[0].count("- Exchange")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("fct_crimes", 0),
        ("stg_stop_and_search", 0),
        ("check_not_null", 0),
        ("crimes_by_lsoa_force_month_category", 1),
        ("check_unique", 1),
        ("force_share", 2),
        ("ytd_vs_prior_year", 2),
        ("lsoa_directory", 4),
        ("rolling_annual_crimes", 2),
        ("crime_forecast", 2),
        ("forecast_backtest", 2),
        ("outcome_overlap", 2),
        ("outcome_transitions", 2),
        ("orphan_outcomes", 2),
        ("crime_latest_outcome", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, query, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(get_named_queries()[query](spark, sample_dir), capsys)
    assert count_shuffles(plan) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_ytd_comparison_uses_single_column_pruned_scan(spark, sample_dir, capsys):
    plan = get_query_plan(
        get_named_queries()["ytd_vs_prior_year"](spark, sample_dir), capsys
    )
    scanned_columns = {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "crime_id",
        "month",
        "longitude",
        "latitude",
        "lsoa_code",
    }
    assert plan.count("ReadSchema") == 1


@pytest.fixture(scope="module")
def loaded(spark, sample_dir):
    return inputs.create_seeded_warehouse(spark, sample_dir)


@pytest.mark.parametrize(
    "query",
    [
        "ytd_vs_prior_year",
        "monthly_vs_prior_year",
        "latest_year_rows",
        "like_for_like_change",
        "ytd_full_baseline",
        "crime_ytd_card",
        "search_ytd_card",
    ],
)
def test_month_filter_is_pushed_down_to_all_input_and_warehouse_scans(
    spark, sample_dir, loaded, capsys, query
):
    for input_dir in (sample_dir, loaded.root):
        plan = get_query_plan(get_named_queries()[query](spark, input_dir), capsys)
        assert (
            len(re.findall(r"GreaterThanOrEqual\(month,\d{4}-01\)", plan))
            == plan.count("ReadSchema")
            > 0
        )


def test_monthly_change_model_scans_only_last_two_years(loaded, capsys):
    build.build_marts(
        loaded, tables=[build.CRIME_FACT, build.AREA_MONTHS], run_checks=False
    )
    (model,) = [model for model in build.MODELS if model.table == build.MONTHLY_CHANGE]
    plan = get_query_plan(model.plan(*map(loaded.read, model.inputs)), capsys)
    assert (
        re.search(r"GreaterThanOrEqual\(month,\d{4}-01-01\)", plan)
        and plan.count("ReadSchema") == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        get_named_queries()["repeat_locations"](spark, sample_dir), capsys
    )
