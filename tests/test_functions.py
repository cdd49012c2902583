"""Edge-case tests for column expressions."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit, struct

from beatbook.functions import dates, geo, numbers, text
from beatbook.operators.bounded import create_small_df


def assert_expression_results(spark, expression, value_type, expected):
    df = create_small_df(spark, [(value,) for value in expected], f"value {value_type}")
    assert [row[0] for row in df.select(expression).collect()] == list(
        expected.values()
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (57, 800),
        (-1, 32),
        (5 * 10**12 - 1, 10**17),
        (5 * 10**12, 10**17),
        (10**12, 1),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([3, 32, 160, 800, 4000]))
        for _ in range(500)
    ]
    ratios_df = create_small_df(spark, pairs, "a long, b long").select(
        numbers.rounded_ratio(col("a"), col("b"))
    )
    for (a, b), (ratio,) in zip(pairs, ratios_df.collect(), strict=True):
        assert ratio * 10_000 == int(
            Fraction(a * 10_000, b) + Fraction(1 if a > 0 else -1, 2)
        )


def test_rounded_ratio_is_exact_beyond_long_range(spark):
    total = Decimal("-51500050000000000000.000000")
    mean = numbers.rounded_ratio(col("value"), lit(10**18))
    assert_expression_results(
        spark,
        mean,
        "decimal(28,6)",
        {total: Decimal("-51.5001"), total + Decimal("1e-6"): Decimal("-51.5")},
    )


def test_coordinate_sum_is_exact_for_mixed_signs(spark):
    rng = random.Random(7)
    microdegrees = [
        999_999_999,
        -999_999_999,
        -1,
        0,
        *(rng.randint(1 - 10**9, 10**9 - 1) for _ in range(2000)),
    ]
    values = [Decimal(x).scaleb(-6) for x in microdegrees]
    df = create_small_df(
        spark, [(value,) for value in (*values, None)], "value decimal(9,6)"
    )
    assert df.agg(numbers.coordinate_sum(col("value"))).first()[0] == sum(values)
    assert df.limit(1).agg(numbers.rounded_mean(col("value"))).first()[0] == 1000


def test_relative_change_is_null_for_zero_or_null_baseline(spark):
    change = numbers.relative_change(lit(5), col("value"))
    assert_expression_results(
        spark, change, "long", {4: Decimal("0.25"), 0: None, None: None}
    )


def test_display_formats(spark):
    labels = {
        -0.0313: "-3.1%",
        12.5: "1250.0%",
        0.0005: "0.1%",
        -0.1445: "-14.5%",
        -0.0004: "0.0%",
        None: None,
    }
    assert_expression_results(
        spark, numbers.format_percent(col("value")), "double", labels
    )
    assert_expression_results(
        spark,
        numbers.format_thousands(col("value")),
        "long",
        {0: "0", 999: "999", 1234567: "1,234,567"},
    )
    assert_expression_results(
        spark,
        numbers.clamp(col("value"), -1.0, 1.0),
        "double",
        {-3.0: -1.0, 0.5: 0.5, 9.0: 1.0, None: None},
    )


def test_parse_flag(spark):
    expected = {
        **dict.fromkeys(["True", " tru\n", "Y", "yes", "ON", "1"], True),
        **dict.fromkeys(["FALSE", "fa", "n", "of", "\toff", "0"], False),
        **dict.fromkeys(
            ["o", "2", " ", "NULL", "truest", "t rue", "yes\nno", "\u00a0yes", None]
        ),
    }
    assert_expression_results(spark, text.parse_flag(col("value")), "string", expected)


def test_timestamps_split_into_utc_date_and_time(spark):
    instant = dates.parse_instant(col("value"))
    expected = {
        "2024-07-01T00:30:00+01:00": (date(2024, 6, 30), "23:30:00"),
        "2024-02-28T23:59:59-00:01": (date(2024, 2, 29), "00:00:59"),
        "1969-12-31T23:59:59Z": (date(1969, 12, 31), "23:59:59"),
        **dict.fromkeys(
            [
                "2023-02-29T10:00:00Z",
                "2024-07-01T10:00:60Z",
                "2024-07-01T10:00:00+01:60",
            ],
            (None, None),
        ),
        **dict.fromkeys(
            [
                "2024-07-01T10:00:00",
                "2024-07-01T10:00:00Z\n",
                "2024-7-1T10:00:00Z",
                None,
            ],
            (None, None),
        ),
    }
    assert_expression_results(
        spark,
        struct(dates.utc_date(instant), dates.utc_time(instant)),
        "string",
        expected,
    )


def test_reload_window_ends_at_current_utc_month(spark):
    in_window = dates.in_reload_window(
        col("value"), lit(datetime(2026, 7, 1, tzinfo=UTC))
    )
    expected = {
        "2023-05": False,
        "2023-06": True,
        "2026-07": True,
        "2026-08": False,
        None: False,
    }
    assert_expression_results(spark, in_window, "string", expected)


def test_grid_cell_lower_bound_is_inclusive(spark):
    cells = {
        "0.145": 29,
        "0.144999": 28,
        "-0.005": -1,
        "-0.005001": -2,
        "-0.000001": -1,
        "999.995": 199_999,
    }
    expected = {Decimal(degrees): cell for degrees, cell in cells.items()}
    assert_expression_results(
        spark, geo.grid_cell(col("value"), Decimal("0.005")), "decimal(9,6)", expected
    )
