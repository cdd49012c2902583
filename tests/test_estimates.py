"""Test the guarantees of approximate and model-based queries against exact results or held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lit, when

from beatbook.operators.bounded import create_small_df
from beatbook.plans import areas, charges, estimates, places, sketches
from beatbook.queries import cases, dashboards, geography, inputs
from beatbook.schemas import CRIME_TYPES
from tests.plain_geometry import min_mean_distance, mean_distance
from tests.plain_loader import read_rows
from tests.support import assert_rows_equal, to_dicts


def read_crime_rows(data_dir, table="raw_crimes"):
    rows = read_rows(data_dir, table)
    for row in rows:
        row["month"] = date.fromisoformat(f"{row['month']}-01")
        row["index"] = to_month_index(row["month"])
    return rows


def to_month_index(month):
    return month.year * 12 + month.month


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def test_approx_distinct_counts_are_within_tolerance(data_dir, result_of):
    ids_by_group = defaultdict(list)
    for row in read_crime_rows(data_dir):
        for key in [
            (force, year)
            for force in (row["falls_within"], None)
            for year in (row["month"].year, None)
        ]:
            ids_by_group[key] += [row["crime_id"]] if row["crime_id"] else []
    result = to_dicts(result_of(dashboards.approx_distinct_crimes))
    assert_rows_equal(
        [tuple(row.values())[:3] for row in result],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for row in result:
        exact_count = len(set(ids_by_group[row["falls_within"], row["crime_year"]]))
        assert abs(row["distinct_estimate"] - exact_count) <= 0.04 * exact_count


def test_approx_quantiles_are_within_rank_error_bound(data_dir, result_of):
    counts = defaultdict(Counter)
    for row in read_crime_rows(data_dir):
        if row["lsoa_code"]:
            counts[row["month"]][row["lsoa_code"]] += row["crime_id"] is not None
    result = to_dicts(result_of(dashboards.approx_area_count_quantiles))
    expected = [
        (month, percentile, len(area_counts))
        for month, area_counts in counts.items()
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert_rows_equal([tuple(row.values())[:3] for row in result], expected)
    for row in result:
        ranks = [
            rank
            for rank, count in enumerate(sorted(counts[row["month"]].values()), 1)
            if count == row["crimes"]
        ]
        assert (
            min(abs(rank - row["areas"] * row["percentile"] / 100) for rank in ranks)
            <= row["areas"] / 100 + 1
        )


def assert_frequent_locations(result, rows):
    exact_counts = Counter(
        (row["crime_type"], row["location"]) for row in rows if row["location"]
    )
    totals = Counter(row["crime_type"] for row in rows if row["location"])
    actual = {(row["crime_type"], row["location"]): row for row in to_dicts(result)}
    assert {
        key for key, count in exact_counts.items() if count * 100 >= totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row["type_rows"] == totals[key[0]]
        assert exact_counts[key] >= 0.008 * row["type_rows"]
        assert abs(row["row_estimate"] - exact_counts[key]) <= 0.001 * row["type_rows"]


def test_finds_all_frequent_locations(data_dir, result_of):
    assert_frequent_locations(
        result_of(dashboards.approx_frequent_locations), read_crime_rows(data_dir)
    )


def test_finds_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark):
    location_expr = "CASE WHEN id % 100 = 0 THEN 'on the line' WHEN id % 127 = 0 THEN 'below it' ELSE string(id) END"
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "'Drugs' AS crime_type", f"{location_expr} AS location"
    )
    assert_frequent_locations(sketches.frequent_locations(df), to_dicts(df))


def test_map_sample_is_complete_representative_and_deterministic(
    spark, data_dir, result_of
):
    geocoded = [
        row
        for row in read_crime_rows(data_dir)
        if None not in (row["crime_id"], row["longitude"], row["latitude"])
    ]
    eligible_by_force = group_rows(
        [row for row in geocoded if row["longitude"] or row["latitude"]], "falls_within"
    )
    sample = to_dicts(result_of(geography.map_point_sample))
    sample_by_force = group_rows(sample, "falls_within")
    assert set(sample_by_force) == set(eligible_by_force)
    for force, rows in eligible_by_force.items():
        by_id = {
            row["id"]: {**row, "weight": len(rows) / min(200, len(rows))}
            for row in rows
        }
        assert (
            len({row["id"] for row in sample_by_force[force]})
            == len(sample_by_force[force])
            == min(200, len(rows))
        )
        assert all(
            row.items() <= by_id[row["id"]].items() for row in sample_by_force[force]
        )
        for key_fn in (lambda row: row["crime_type"], lambda row: row["month"].year):
            population, sampled = Counter(map(key_fn, rows)), Counter(
                map(key_fn, sample_by_force[force])
            )
            assert all(
                abs(
                    sampled[key] / sampled.total()
                    - population[key] / population.total()
                )
                < 0.2
                for key in population
            )
    assert_rows_equal(
        places.map_point_sample(
            inputs.read_crimes(spark, data_dir).repartition(5, "location")
        ),
        sample,
    )


def test_median_centres_match_grid_search_cost(data_dir, result_of):
    valid_rows = [
        row
        for row in read_crime_rows(data_dir)
        if None not in (row["lsoa_code"], row["longitude"], row["latitude"])
    ]
    by_area = group_rows(valid_rows, "lsoa_code")
    result = to_dicts(result_of(geography.area_median_centres))
    assert_rows_equal(
        [tuple(row.values())[:2] for row in result],
        [(area, len(rows)) for area, rows in by_area.items()],
    )
    for row in result:
        points = np.array(
            [
                (crime["longitude"], crime["latitude"])
                for crime in by_area[row["lsoa_code"]]
            ],
            float,
        ) * (0.6, 1)
        assert row["mean_distance"] == pytest.approx(
            mean_distance(points, (0.6 * row["longitude"], row["latitude"]))
        )
        assert row["mean_distance"] <= 1.001 * min_mean_distance(points)


def compute_area_profiles(data_dir):
    by_area = group_rows(
        [row for row in read_crime_rows(data_dir) if row["crime_type"] in CRIME_TYPES],
        "lsoa_code",
    )
    counts = {
        area: Counter(row["crime_type"] for row in rows)
        for area, rows in by_area.items()
    }
    eligible_areas = [
        area
        for area, type_counts in counts.items()
        if area and type_counts.total() >= 20
    ]
    return {
        area: np.array([counts[area][crime_type] for crime_type in CRIME_TYPES])
        for area in eligible_areas
    }


def test_area_clusters_converge_and_are_deterministic(spark, data_dir, result_of):
    counts_by_area = compute_area_profiles(data_dir)
    result = to_dicts(result_of(geography.area_profile_clusters))
    assert_rows_equal(
        [tuple(row.values())[:2] for row in result],
        [(area, counts.sum()) for area, counts in counts_by_area.items()],
    )
    profiles = {area: counts / counts.sum() for area, counts in counts_by_area.items()}
    clusters = group_rows(result, "cluster")
    assert set(clusters) == set(
        range(min(5, len({tuple(shares) for shares in profiles.values()})))
    )
    centroids = {
        key: np.mean([profiles[row["lsoa_code"]] for row in rows], axis=0)
        for key, rows in clusters.items()
    }
    num_misassigned = 0
    for row in result:
        distances = {
            cluster: np.linalg.norm(profiles[row["lsoa_code"]] - centroid)
            for cluster, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster"]], abs=1e-9)
        num_misassigned += min(distances.values()) < row["distance"] - 1e-9
    assert num_misassigned <= 0.01 * len(result)
    assert_rows_equal(
        areas.area_profile_clusters(
            inputs.read_crimes(spark, data_dir).repartition(5, "location")
        ),
        result,
    )


def test_area_clusters_explain_at_least_half_of_variance(spark, sample_dir):
    profiles = np.array(
        [counts / counts.sum() for counts in compute_area_profiles(sample_dir).values()]
    )
    inertia = sum(
        row["distance"] ** 2
        for row in to_dicts(geography.area_profile_clusters(spark, sample_dir))
    )
    assert inertia <= 0.5 * np.square(profiles - profiles.mean(axis=0)).sum()


def test_estimated_force_months_match_observed_marginals(data_dir, result_of):
    observed = Counter(
        (row["falls_within"], row["month"])
        for row in read_crime_rows(data_dir)
        if row["crime_id"]
    )
    result = to_dicts(result_of(dashboards.estimate_missing_force_months))
    forces, months = ({key[axis] for key in observed} for axis in (0, 1))
    expected = [
        (force, month, observed.get((force, month)))
        for force in forces
        for month in months
    ]
    assert_rows_equal([tuple(row.values())[:3] for row in result], expected)
    assert all(row["filled"] == (row["crimes"] or row["expected"]) for row in result)
    for dimension in ("falls_within", "month"):
        for rows in group_rows(
            [row for row in result if row["crimes"]], dimension
        ).values():
            assert sum(row["expected"] for row in rows) == pytest.approx(
                sum(row["crimes"] for row in rows), rel=1e-10
            )


def get_force_type_counts(spark, data_dir):
    return inputs.read_crime_counts(
        spark, data_dir, "falls_within", "crime_type", "month"
    )


def test_seasonal_forecast_covers_every_known_series(data_dir, result_of):
    rows = read_crime_rows(data_dir)
    latest_index = max((row["index"] for row in rows), default=0)
    counts = Counter(
        (row["falls_within"], row["crime_type"], row["index"])
        for row in rows
        if row["crime_id"]
    )
    reported_force_months = {(row["falls_within"], row["index"]) for row in rows}
    expected = [
        (
            force,
            crime_type,
            index,
            (
                counts[force, crime_type, index]
                if (force, index) in reported_force_months
                else None
            ),
        )
        for force, crime_type in {
            key[:2] for key in counts if key[2] <= latest_index - 6
        }
        for index in range(latest_index - 5, latest_index + 1)
    ]
    forecasts = to_dicts(result_of(dashboards.seasonal_crime_forecast))
    result = [{**row, "month": to_month_index(row["month"])} for row in forecasts]
    assert_rows_equal([tuple(row.values())[:4] for row in result], expected)
    assert all(0 <= row["forecast"] < math.inf for row in result)

    scored = [row for row in result if row["actual"] is not None]
    naive_errors = [
        counts[row["falls_within"], row["crime_type"], row["month"] - 12]
        - row["actual"]
        for row in scored
    ]
    assert sum((row["forecast"] - row["actual"]) ** 2 for row in scored) <= sum(
        error**2 for error in naive_errors
    )


def test_holdout_months_do_not_leak_into_forecast(spark, sample_dir):
    counts_df = get_force_type_counts(spark, sample_dir)
    is_holdout = col("month") > add_months(
        lit(counts_df.agg(F.max("month")).first()[0]), -6
    )
    perturbed_df = counts_df.filter(~is_holdout | (col("crime_type") == "Drugs"))
    perturbed_df = perturbed_df.withColumn(
        "crimes", when(is_holdout, 999).otherwise(col("crimes"))
    )
    forecast = to_dicts(estimates.seasonal_crime_forecast(counts_df).drop("actual"))
    assert_rows_equal(
        estimates.seasonal_crime_forecast(perturbed_df).drop("actual"), forecast
    )
    future_forecast_df = estimates.seasonal_crime_forecast(
        counts_df.filter(~is_holdout), hold_back=False
    )
    assert_rows_equal(future_forecast_df.drop("actual"), forecast)


def test_periodic_series_are_forecast_exactly(spark):
    rows = [
        (force, "Drugs", date(year, month, 1), 100 * ((month * step) % 5 + 1))
        for force, step in (("North", 2), ("South", 3))
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
    ]
    counts_df = create_small_df(
        spark, rows, "falls_within string, crime_type string, month date, crimes long"
    )
    result = to_dicts(estimates.seasonal_crime_forecast(counts_df))
    assert len(result) == 12 and all(row["forecast"] == row["actual"] for row in result)


def get_labelled_cases(data_dir):
    rows = sorted(
        read_crime_rows(data_dir),
        key=lambda row: (row["index"], row["id"]),
        reverse=True,
    )
    outcomes = read_crime_rows(data_dir, "raw_outcomes")
    charge_keys = {
        (row["crime_id"], row["index"])
        for row in outcomes
        if row["outcome_type"] == "Charge brought"
    }
    earliest_records = {
        row["crime_id"]: row for row in rows if row["crime_id"]
    }.values()
    for row in earliest_records:
        row["age"] = rows[0]["index"] - row["index"]
        row["charged"] = any(
            (row["crime_id"], row["index"] + lag) in charge_keys for lag in range(4)
        )
    return earliest_records


def test_charge_model_is_no_worse_than_crime_type_base_rate(data_dir, result_of):
    labelled = get_labelled_cases(data_dir)
    result = to_dicts(result_of(cases.charge_likelihood_model))
    columns = ("crime_id", "falls_within", "crime_type", "charged")
    expected = [
        [row[name] for name in columns] for row in labelled if 3 <= row["age"] <= 8
    ]
    assert_rows_equal([tuple(row.values())[:4] for row in result], expected)
    assert all(0 < row["probability"] < 1 for row in result)

    def log_loss(predict_proba):
        return -sum(
            math.log(predict_proba(row) if row["charged"] else 1 - predict_proba(row))
            for row in result
        )

    case_counts = Counter(row["crime_type"] for row in labelled if row["age"] >= 12)
    charge_counts = Counter(
        row["crime_type"] for row in labelled if row["age"] >= 12 and row["charged"]
    )
    baseline_loss = log_loss(
        lambda row: (charge_counts[row["crime_type"]] + 1)
        / (case_counts[row["crime_type"]] + 2)
    )
    # Below this sample size, noise dominates the difference in log loss between two good models.
    assert (
        len(result) < 1000 or log_loss(lambda row: row["probability"]) <= baseline_loss
    )


def test_scored_case_outcomes_do_not_leak_into_predictions(spark, sample_dir):
    crimes = inputs.read_crimes(spark, sample_dir)
    outcomes = inputs.read_outcomes(spark, sample_dir)
    scored_df = charges.charge_likelihood(crimes, outcomes)
    other_outcomes_df = outcomes.join(scored_df, "crime_id", "left_anti")
    rescored_df = charges.charge_likelihood(
        crimes.drop("last_outcome_category"), other_outcomes_df
    )
    assert_rows_equal(rescored_df.drop("charged"), scored_df.drop("charged"))


def test_charge_model_handles_high_cardinality_crime_types(spark):
    columns = (
        "string(id % 3) falls_within",
        "string(id % 5000) crime_type",
        "id % 2 = 0 AND id % 3 > 0 AS charged",
    )
    test_rows = [("1", "4998"), ("0", "4998"), (None, "unseen"), ("1", "4999")]
    test_df = create_small_df(
        spark, test_rows, "falls_within string, crime_type string"
    )
    ranked_df = charges.with_charge_probability(
        test_df, spark.range(300_000).selectExpr(*columns)
    ).orderBy(desc("probability"))
    assert [row[:2] for row in ranked_df.collect()] == [
        test_rows[i] for i in (0, 2, 3, 1)
    ]
