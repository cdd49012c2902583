"""Host trust and distrust scores, computed by personalised PageRank over the link graph.

Trust propagates forward, from trusted seeds to the hosts they link to. Distrust propagates backward, from blocked
seeds to the hosts that link to them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from beatbook.llm.frames import skew_aware_join, build_lookup_table
from beatbook.sources.scratch import materialize


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from a seed.

    `edges` has distinct pairs of `source` and `target` hosts, and `seeds` has a `host` and a `trusted` flag.
    Each seed starts with a mass of 1. In every iteration, a host splits `damping` times the mass it just received
    evenly among its neighbours. Its score is the total mass received. This is personalised PageRank, scaled so that
    thresholds do not depend on the number of seeds.

    Each score type underestimates the exact values by at most `tolerance` in L1 norm, regardless of the seed count.
    Hosts missing from the result score 0. The iteration count grows at most logarithmically with the seed count.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be below 1 and the tolerance above 0, or the steps would never end."
        )
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
    )
    transitions = materialize(edges.selectExpr(bidirectional_expr))
    degrees = build_lookup_table(
        transitions.groupBy("trusted", "host").agg(count("*").alias("degree"))
    )

    def materialize_frontier(
        incoming_mass: DataFrame,
    ) -> tuple[DataFrame, dict[bool, float]]:
        """Return the materialized mass per host and, per score type, the total the next iteration will propagate."""
        frontier = materialize(incoming_mass.join(degrees, ["trusted", "host"], "left"))
        return frontier, dict(
            frontier.filter("degree > 0")
            .groupBy("trusted")
            .agg(F.sum("mass") * damping)
            .collect()
        )

    frontier, outgoing_mass = materialize_frontier(
        seeds.select("trusted", "host").dropna().distinct().withColumn("mass", lit(1.0))
    )
    frontiers = [frontier]
    # Each iteration propagates at most `damping` times the previous mass, so a geometric series bounds the residual.
    while any(mass / (1 - damping) > tolerance for mass in outgoing_mass.values()):
        contributions = skew_aware_join(
            transitions, frontier, ["host", "trusted"], "next"
        ).groupBy("trusted", col("next").alias("host"))
        frontier, outgoing_mass = materialize_frontier(
            contributions.agg(
                F.sum(damping * col("mass") / col("degree")).alias("mass")
            )
        )
        frontiers.append(frontier)
    score_aggs = expr("sum(if(trusted, mass, 0)) AS trust"), expr(
        "sum(if(trusted, 0, mass)) AS distrust"
    )
    return reduce(DataFrame.unionByName, frontiers).groupBy("host").agg(*score_aggs)
