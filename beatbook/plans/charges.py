"""Estimate the probability that a case leads to a charge soon after it is reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from beatbook.functions.dates import month_index
from beatbook.functions.numbers import clamp
from beatbook.operators.bounded import broadcast_if_small
from beatbook.operators.series import latest_month
from beatbook.plans.outcomes import build_cases, with_lag_months
from beatbook.sources.scratch import materialize

CHARGE_OUTCOME = "Charge brought"
CHARGE_WITHIN_MONTHS = 3
FEATURES = ("falls_within", "crime_type")

# Ages in months. To avoid leakage, every training label is final before the oldest scored case is reported.
_MIN_TRAINING_AGE = 12
_MAX_SCORED_AGE = 8
# Pseudo-counts that shrink the estimates for rare crime types and forces towards the overall rate.
_TYPE_PRIOR_CASES = 10
_FORCE_PRIOR_CASES = 40
_DECIMALS = 9


def build_labelled_cases(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the features, `age` in months and `charged` label of each case whose charge window has elapsed."""
    return (
        with_lag_months(
            build_cases(crimes, *FEATURES),
            outcomes.filter(col("outcome_type") == CHARGE_OUTCOME),
        )
        .withColumn("age", month_index(latest_month(crimes)) - month_index("month"))
        .filter(f"age >= {CHARGE_WITHIN_MONTHS}")
        .selectExpr(
            "crime_id",
            *FEATURES,
            "age",
            f"coalesce(lag_months <= {CHARGE_WITHIN_MONTHS}, false) AS charged",
        )
    )


def with_charge_probability(
    scoring_cases: DataFrame, training_cases: DataFrame
) -> DataFrame:
    """Add the `probability` of a charge, derived from the crime type's odds multiplied by the force's odds ratio.

    A force's odds ratio compares its observed charges with those expected from its mix of crime types. Both are
    joined as lookup tables, so there may be any number of types. Unseen values fall back to the overall rate.
    """
    counts = materialize(
        training_cases.groupBy(*FEATURES).agg(
            expr("count(*) cases"), expr("count_if(charged) charges")
        )
    )
    (base_rate,) = counts.selectExpr(
        "(zeroifnull(sum(charges)) + 1) / (zeroifnull(sum(cases)) + 2)"
    ).first()

    def smoothed_odds(charges: Column, prior_cases: int) -> Column:
        return (charges + prior_cases * base_rate) / (
            F.sum("cases") - charges + prior_cases * (1 - base_rate)
        )

    type_lookup = counts.groupBy("crime_type").agg(
        smoothed_odds(F.sum("charges"), _TYPE_PRIOR_CASES).alias("odds")
    )
    type_lookup = broadcast_if_small(materialize(type_lookup))
    type_odds = coalesce("odds", lit(base_rate / (1 - base_rate)))
    expected_charges = F.sum(col("cases") * type_odds / (1 + type_odds))
    odds_ratio = smoothed_odds(F.sum("charges"), _FORCE_PRIOR_CASES) / smoothed_odds(
        expected_charges, _FORCE_PRIOR_CASES
    )
    force_lookup = (
        counts.join(type_lookup, "crime_type", "left")
        .groupBy("falls_within")
        .agg(odds_ratio.alias("factor"))
    )

    enriched = scoring_cases.join(type_lookup, "crime_type", "left").join(
        broadcast_if_small(force_lookup), "falls_within", "left"
    )
    probability = 1 - 1 / (1 + type_odds * coalesce("factor", lit(1.0)))
    epsilon = 10**-_DECIMALS
    return enriched.select(
        *scoring_cases.columns,
        clamp(F.round(probability, _DECIMALS), epsilon, 1 - epsilon).alias(
            "probability"
        ),
    )


def charge_likelihood(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Train on cases at least a year old and predict a `probability` for those in the latest six labelled months."""
    labelled_cases = materialize(build_labelled_cases(crimes, outcomes))
    scoring_cases = labelled_cases.filter(f"age <= {_MAX_SCORED_AGE}").drop("age")
    return with_charge_probability(
        scoring_cases, labelled_cases.filter(f"age >= {_MIN_TRAINING_AGE}")
    )
