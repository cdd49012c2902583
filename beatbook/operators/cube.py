"""Exact distinct counts for every grouping set of a few dimensions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    isnotnull,
    sort_array,
    struct,
)


def cube_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    counts: Mapping[str, str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute a cube over non-null, low-cardinality dimensions. A null dimension in the output means "all".

    Both mappings go from output name to the column to count (`*` for rows). A plain `cube` with
    `countDistinct` replicates every row per grouping set and measure before the shuffle. Here each value
    is shuffled once to collect the set of cells it occurs in, values with the same set are
    counted together, and only those few sets are expanded.
    """
    cell = struct(*dimensions)
    additive_counts = df.groupBy(*dimensions).agg(
        *(expr(f"count({source_col}) AS {name}") for name, source_col in counts.items())
    )
    partial_counts = [additive_counts.select(array(cell).alias("cells"), *counts)]
    for name, column in distinct_counts.items():
        # Each set is bounded by the number of cube cells, however often its value occurs.
        cells_by_value = (
            df.filter(isnotnull(column))
            .groupBy(column)
            .agg(sort_array(collect_set(cell)).alias("cells"))
        )
        partial_counts.append(
            cells_by_value.groupBy("cells").agg(expr(f"count(*) AS {name}"))
        )
    dimension_exprs = [
        (f"cell.{name} AS {name}", f"NULL AS {name}") for name in dimensions
    ]
    grouping_sets_sql = ", ".join(
        f"struct({', '.join(grouping_set)})"
        for grouping_set in product(*dimension_exprs)
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_counts,
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(flatten(transform(cells, cell -> array({grouping_sets_sql})))))",
        )
        .groupBy(*dimensions)
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*counts, *distinct_counts)
            )
        )
    )
