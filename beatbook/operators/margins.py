"""Fit row and column factors that reproduce the marginal totals of an incomplete contingency table.

Given the column factors, each row factor depends only on its own row. The rows therefore stay on the
executors, however many there are, and each update of the column factors takes a single aggregation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import ArrayType

from beatbook.operators.bounded import collect_small
from beatbook.operators.regions import label_connected_components
from beatbook.sources.scratch import materialize

MAX_COLUMNS = 4_096

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so after a step this small the factors are accurate to twelve digits.
_CONVERGENCE_TOLERANCE = 1e-6


def complete_table(
    counts: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Return every `row_key` and `column_key` pair with its observed `value_col` (or null) and `expected` value.

    `counts` holds the observed cells, all positive, and `column_key` has low cardinality, such as months. `expected`
    is the product of a row and a column factor, fitted so that its sums over the observed cells match the marginal
    totals (the Poisson quasi-independence model). It is null if no path of observed cells connects the two labels.
    """
    cells = map_from_entries(collect_list(struct(column_key, value_col))).alias("cells")
    rows_df = materialize(
        counts.groupBy(row_key).agg(cells, F.sum(value_col).alias("total"))
    )
    margins = rows_df.selectExpr("explode(cells)").groupBy("key").sum("value")
    column_totals = dict(
        sorted(collect_small(margins, f"values of {column_key}", MAX_COLUMNS))
    )
    if not column_totals:
        return counts.selectExpr(
            row_key, column_key, value_col, "double(NULL) AS expected"
        )

    rows_df = rows_df.withColumn(
        "labels",
        lit(list(column_totals)).cast(ArrayType(counts.schema[column_key].dataType)),
    )
    rows_df = rows_df.withColumn(
        "observed", expr("transform(labels, label -> cells[label])")
    )
    factors, components = _fit_column_factors(
        rows_df, np.array(list(column_totals.values()), float)
    )
    expected_expr = (
        "if(cell.islands = island, row_factor * cell.factors, NULL) AS expected"
    )
    return (
        _with_row_factors(rows_df, factors)
        .withColumn("islands", lit(components.tolist()))
        .withColumn(
            "island",
            expr(
                "array_max(zip_with(observed, islands, (n, island) -> nvl2(n, island, NULL)))"
            ),
        )
        .withColumn(
            "cell", explode(arrays_zip("labels", "observed", "factors", "islands"))
        )
        .selectExpr(
            row_key,
            f"cell.labels AS {column_key}",
            f"cell.observed AS {value_col}",
            expected_expr,
        )
    )


def _with_row_factors(rows_df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add the column `factors`, `weights` (the factors with 0 for unobserved cells) and the optimal `row_factor`."""
    return (
        rows_df.withColumn("factors", lit(factors.tolist()))
        .withColumn(
            "weights",
            expr("zip_with(observed, factors, (n, factor) -> nvl2(n, factor, 0D))"),
        )
        .withColumn(
            "row_factor",
            expr("total / aggregate(weights, 0D, (so_far, weight) -> so_far + weight)"),
        )
    )


def _compute_column_overlaps(rows_df: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute each column's fitted total in one pass, broken down by the columns it shares rows with."""
    sums_sql = ", ".join(
        f"sum(row_factor * row_factor * weight * weights[{i}] / total)"
        for i in range(len(factors))
    )
    cells = _with_row_factors(rows_df, factors).selectExpr(
        "*", "posexplode(weights) AS (place, weight)"
    )
    overlaps_df = cells.groupBy("place").agg(expr(f"array({sums_sql})"))
    return np.array(
        [
            overlap
            for _, overlap in sorted(collect_small(overlaps_df, "columns", MAX_COLUMNS))
        ]
    )


def _fit_column_factors(
    rows_df: DataFrame, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's factor and connected component: the lowest column index reachable via observed cells.

    One proportional fitting step initialises Newton's method, which, unlike further proportional fitting,
    converges quickly even on sparsely connected tables.
    """
    overlaps = _compute_column_overlaps(rows_df, np.ones(len(totals)))
    sources, targets = overlaps.nonzero()
    components = label_connected_components(len(totals), sources, targets)
    # Only products are identifiable, so fix one factor per component: the largest column's, as it absorbs rounding.
    fixed_idx = [
        np.argmax(totals * (components == component))
        for component in np.unique(components)
    ]
    free_idx = np.delete(np.arange(len(totals)), fixed_idx)
    factors = totals / overlaps.sum(axis=1)
    step = np.zeros(len(totals))
    for _ in range(_MAX_ITERATIONS):
        overlaps = _compute_column_overlaps(rows_df, factors)
        fitted = overlaps.sum(axis=1)
        step[free_idx] = np.linalg.solve(
            (np.diag(fitted) - overlaps)[np.ix_(free_idx, free_idx)],
            (totals - fitted)[free_idx],
        )
        max_change = np.abs(step[sources] - step[targets]).max()
        if max_change < _CONVERGENCE_TOLERANCE:
            return factors * np.exp(step), components
        factors = factors * np.exp(step * np.log1p(max_change) / max_change)
    raise RuntimeError(f"The factors did not converge in {_MAX_ITERATIONS} passes.")
