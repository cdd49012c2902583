"""Tests for query correctness when skew on one crime ID and one location triggers the salted plans."""

import pytest

from beatbook.cli import get_named_queries
from beatbook.operators.skew import detect_hot_keys
from beatbook.queries import inputs
from beatbook.queries.definitions import load_sql_definition
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_tables_equal, run_sql, write_tables


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    tables = make_edge_case_tables()
    unmapped_point = {"longitude": "-0.0031", "latitude": "51.4987", "lsoa_code": None}
    tables["raw_crimes"] += [
        {**row, **unmapped_point, "crime_id": "c1"} for row in tables["raw_crimes"]
    ] * 4
    tables["raw_outcomes"] += [
        {**row, "crime_id": key}
        for row in tables["raw_outcomes"]
        for key in ("c2", "?")
    ] * 9
    data_dir = write_tables(spark, tmp_path_factory.mktemp("skewed"), tables)
    assert set(detect_hot_keys(inputs.read_crimes(spark, data_dir), "crime_id")) == {
        "c1"
    }
    assert set(detect_hot_keys(inputs.read_outcomes(spark, data_dir), "crime_id")) == {
        "c2",
        "?",
    }
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        "crime_latest_outcome",
        "orphan_outcomes",
        "outcome_transitions",
        "open_case_backlog",
        "crime_concentration",
        "nearest_lsoa_for_unmapped",
        "stream_crime_outcome_matches",
    ],
)
def test_query_matches_sql_definition_under_skew(spark, skewed_dir, query):
    assert_tables_equal(
        get_named_queries()[query](spark, skewed_dir).toArrow(),
        run_sql(skewed_dir, load_sql_definition(query)),
    )
