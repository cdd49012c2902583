"""Connected components of a graph of any size, by iterative contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from beatbook.llm.frames import skew_aware_join
from beatbook.operators.regions import label_connected_components
from beatbook.sources.scratch import materialize


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, links_at_once: int = 1_000_000
) -> DataFrame:
    """Add `component` to `nodes`: the minimum `node` reachable from each through the `edges` between `a` and `b`.

    In each iteration, tasks find local components within chunks of `links_at_once` edges, and every node takes the
    minimum label that any task found for it. This repeats until no edge connects two different labels. Node IDs
    should be hashes, because a long chain of ascending IDs would converge slowly.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if sum(endpoints.shape[1] for endpoints in pending) >= links_at_once:
                yield _find_local_components(pending)
                pending = []
        if pending:
            yield _find_local_components(pending)

    nodes = nodes.withColumn("component", col("node"))
    edges = edges.select("a", "b")
    while not edges.isEmpty():
        local_labels = edges.hint("rebalance", "b").mapInArrow(
            label_partition, "old long, new long"
        )
        labels = materialize(
            local_labels.filter("old != new")
            .groupBy("old")
            .agg(F.min("new").alias("new"))
        )
        nodes = _relabel_nodes(nodes, labels, "component", "node")
        edges = materialize(
            _relabel_nodes(_relabel_nodes(edges, labels, "a", "b"), labels, "b", "a")
            .filter("a != b")
            .distinct()
        )
    return nodes


def _find_local_components(edges: list[np.ndarray]) -> pa.RecordBatch:
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    return pa.record_batch(
        {
            "old": ids,
            "new": ids[label_connected_components(len(ids), *endpoints.reshape(2, -1))],
        }
    )


def _relabel_nodes(
    df: DataFrame, labels: DataFrame, column: str, spread_by: str
) -> DataFrame:
    joined = skew_aware_join(
        df, labels.withColumnRenamed("old", column), [column], spread_by, "left"
    )
    return joined.withColumn(column, coalesce("new", column)).drop("new")
