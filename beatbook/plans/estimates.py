"""Crime count imputation for missing months and forecasting for future months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce

from beatbook.functions.dates import month_index
from beatbook.operators.margins import complete_table
from beatbook.operators.series import earliest_month, fill_missing_months, latest_month
from beatbook.plans.marts import sum_crimes
from beatbook.sources.scratch import materialize

# Pseudocounts added to both sides of a ratio. They shrink a factor towards 1 when there are few observed crimes.
_FACTOR_PRIOR = 30
_GROWTH_PRIOR = 300
_LEVEL_HALF_LIFE_MONTHS = 3

_SERIES_KEYS = ("falls_within", "crime_type")


def estimate_missing_force_months(counts: DataFrame) -> DataFrame:
    """Return every force-month with `filled`: its crime count, or force size times month effect if it has no crimes."""
    observed = sum_crimes(counts, "falls_within", "month").filter("crimes > 0")
    completed = complete_table(observed, "falls_within", "month", "crimes")
    return completed.withColumn("filled", coalesce("crimes", "expected"))


def seasonal_crime_forecast(
    counts: DataFrame, horizon: int = 6, hold_back: bool = True
) -> DataFrame:
    """Forecast crime counts per force and crime type for up to twelve months.

    With `hold_back`, the latest months are held out from training and forecast alongside their
    `actual` counts (null where the force submitted nothing). Otherwise, future months are forecast.

    The model is blended with a seasonal naive forecast (the same month last year). It is fitted twice:
    once for the forecast, and once a horizon earlier as a backtest that determines the blend weight.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon must be between 1 and 12 months.")
    counts = materialize(sum_crimes(counts, *_SERIES_KEYS, "month"))
    end_month = add_months(latest_month(counts), 0 if hold_back else horizon)
    has_submission = "count(crimes) OVER (PARTITION BY falls_within, month) > 0"
    series = (
        fill_missing_months(
            counts.repartition("falls_within"),
            "crimes",
            _SERIES_KEYS,
            earliest_month(counts),
            end_month,
        )
        .withColumn("age", month_index(end_month) - month_index("month"))
        .selectExpr(
            *_SERIES_KEYS,
            "month",
            "age",
            f"if({has_submission}, coalesce(crimes, 0), NULL) AS actual",
        )
        .selectExpr(
            "*",
            "lag(actual, 12) OVER (PARTITION BY falls_within, crime_type ORDER BY month) AS last_year",
        )
    )
    model_inputs = (
        series.selectExpr("*", "explode(array(true, false)) AS is_trial")
        .selectExpr("*", f"if(is_trial, 2, 1) * {horizon:d} - age AS ahead")
        .filter(f"ahead <= {horizon:d}")
    )
    forecasts = materialize(
        _fit_trend_and_seasonality(model_inputs)
        .filter("ahead > 0")
        .fillna(0, ["last_year"])
    )
    blend_weight = "try_divide(sum((actual - last_year) * (model - last_year)), sum(pow(model - last_year, 2)))"
    backtest = forecasts.filter("is_trial AND actual IS NOT NULL")
    return (
        forecasts.filter("NOT is_trial")
        .withColumn(
            "trust",
            backtest.selectExpr(
                f"round(greatest(0D, least(1D, {blend_weight})), 6)"
            ).scalar(),
        )
        .selectExpr(
            *_SERIES_KEYS,
            "month",
            "actual",
            "round(trust * model + (1 - trust) * last_year, 6) AS forecast",
        )
    )


def _fit_trend_and_seasonality(series: DataFrame) -> DataFrame:
    """Add `model` predictions fitted on the training months (`ahead <= 0`), dropping series with no crimes in them.

    The initial estimate uses the force's size and the crime type's national growth. Four correction
    factors are then applied in order, each the ratio of actual to predicted crimes in its group: crime
    type share, crime type seasonality, the force's crime type mix, and the force's recent level.
    Pooling across series makes low-volume series predictable.
    """

    def sum_over(expr: str, *keys: str) -> str:
        return (
            f"coalesce(sum({expr}) OVER (PARTITION BY is_trial, {', '.join(keys)}), 0)"
        )

    def apply_correction(
        df: DataFrame, *keys: str, prior: float = _FACTOR_PRIOR, weight: str = "1"
    ) -> DataFrame:
        actual = sum_over(f"{weight} * known", *keys)
        predicted = sum_over(f"nvl2(known, {weight} * model, NULL)", *keys)
        return df.withColumn(
            "model", F.expr(f"model * ({actual} + {prior}D) / ({predicted} + {prior}D)")
        )

    # Compute growth only from months that a force submitted in both years.
    current_total = sum_over("nvl2(last_year, known, NULL)", "crime_type")
    previous_total = sum_over("nvl2(known, last_year, NULL)", "crime_type")
    return (
        series.selectExpr("*", "if(ahead <= 0, actual, NULL) AS known")
        .selectExpr(
            "*",
            f"{sum_over('known', *_SERIES_KEYS)} AS history",
            f"{sum_over('nvl2(known, 1, 0)', *_SERIES_KEYS)} AS months",
        )
        .filter("history > 0")
        .selectExpr("*", f"{sum_over('known', 'falls_within')} / months AS size")
        .selectExpr(
            "*",
            f"size * pow(({current_total} + {_GROWTH_PRIOR}) / ({previous_total} + {_GROWTH_PRIOR}), ahead / 12) AS model",
        )
        .transform(apply_correction, "crime_type", prior=1e-9)
        .transform(apply_correction, "crime_type", "month(month)")
        .repartition("falls_within")
        .transform(apply_correction, *_SERIES_KEYS)
        .transform(
            apply_correction,
            "falls_within",
            weight=f"pow(2, ahead / {_LEVEL_HALF_LIFE_MONTHS})",
        )
    )
