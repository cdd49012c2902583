"""Near-duplicate clustering with DartMinHash signatures and LSH banding. Every edge is verified against the texts.

1. Each text's signature is computed once, and texts with identical shingle sets are merged into one *node*.
2. Nodes whose signatures match on a whole band share a *bucket*.
3. Every node is compared with the *leader* of each of its buckets: the member that is in the largest buckets
   overall. This resolves two-node buckets and arbitrarily large groups of near duplicates in linear time.
4. Where a bucket's other members are not yet known to be connected, prefix and bitmap filters generate the few
   remaining candidate pairs. The filters have no false negatives, so buckets need neither a size cap nor an
   all-pairs comparison.
5. The clusters are the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.batches import BATCH_BYTES, list_array, mix64, split_batches
from beatbook.llm.components import with_connected_components
from beatbook.llm.frames import (
    select_id_and_text,
    with_join_hint,
    filter_kept_rows,
    skew_aware_join,
    build_lookup_table,
    text_key,
)
from beatbook.llm.shingles import ShingleSets
from beatbook.operators.skew import detect_hot_keys, salted_join
from beatbook.sources.scratch import materialize

# Two hashes that together identify a weighted shingle set.
_DIGEST_COLUMNS = ("digest", "digest_rest")
_BITMAP_LONGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when their weighted Jaccard similarity on shingles of `words` words is at least `threshold`.

    A pair at the threshold shares no bucket with probability `(1 - threshold ** rows) ** bands`, 5e-8 by default.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    rows: int = 4

    @property
    def lenient(self) -> float:
        """A slightly relaxed threshold for filters, so that floating-point error cannot make them stricter."""
        return self.threshold - 1e-9


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are similar, directly or transitively. See `ShingleSets` for how texts are shingled.

    A cluster is identified by its smallest `doc_id`, nulls last. Exactly one such row is kept, even if duplicated.
    Null, empty and blank texts form one cluster. Texts shorter than a shingle only match exact duplicates.

    Returns one row per input row: `doc_id`, `class_id`, `class_size`, `kept` and `text_key`.
    """
    texts = select_id_and_text(docs, text_key().alias("text_key"))
    signatures = materialize(
        _compute_signatures(texts, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    representative = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key", "row")
    ).alias("first")
    nodes = signatures.groupBy(*_DIGEST_COLUMNS).agg(
        representative, expr("count(*) copies"), *_any_value_aggs("size", "buckets")
    )
    # xxhash64 of a single long is one-to-one, so node IDs are unique.
    nodes = materialize(nodes.withColumn("node", xxhash64("first.row")))

    labelled = materialize(
        with_connected_components(
            nodes.drop("size", "buckets"), _find_similarity_edges(texts, nodes, config)
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("members")
    )
    duplicate_nodes = skew_aware_join(
        labelled, materialize(clusters.filter("members > 1")), ["component"], "node"
    )
    return skew_aware_join(
        signatures,
        materialize(duplicate_nodes.select(*_DIGEST_COLUMNS, "head", "members")),
        _DIGEST_COLUMNS,
        "row",
        "left",
    ).selectExpr(
        "doc_id",
        "if(head IS NULL, doc_id, head.doc_id) AS class_id",
        "coalesce(members, 1L) AS class_size",
        "head IS NULL OR head.row = row AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that `find_near_duplicates` keeps for each cluster, with all its columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, config))


def _any_value_aggs(*columns: str):
    return [any_value(name).alias(name) for name in columns]


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], config.words)
            bands = sets.signatures(config.bands * config.rows).reshape(-1, config.rows)
            buckets = list_array(
                mix64(bands).sum(axis=1).view(np.int64),
                np.full(len(batch), config.bands),
            )
            columns = [
                batch["doc_id"],
                batch["text_key"],
                *sets.digests(),
                sets.totals(sets.weights),
                buckets,
            ]
            yield pa.record_batch(columns, [*long_columns, "buckets"])

    long_columns = ["doc_id", "text_key", *_DIGEST_COLUMNS, "size"]
    return texts.mapInArrow(
        hash_batches,
        ", ".join(f"{name} long" for name in long_columns) + ", buckets array<long>",
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect every pair of similar nodes that shares a bucket."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    members = skew_aware_join(
        node_buckets,
        materialize(node_buckets.groupBy("bucket").count().filter("count > 1")),
        ["bucket"],
        "node",
    )
    # Sum log bucket sizes, so that being in all of a group's buckets outweighs being in one extra huge bucket.
    centrality = F.sum(floor(1000 * log("count"))).over(Window.partitionBy("node"))
    members = materialize(members.withColumn("centrality", centrality))
    candidate_keys = nodes.join(members, "node", "left_semi").selectExpr(
        "node", "first.doc_id id", "first.text_key key"
    )
    candidate_texts = texts.join(
        build_lookup_table(candidate_keys), expr("doc_id <=> id AND text_key = key")
    )
    node_texts = materialize(
        candidate_texts.groupBy("node").agg(*_any_value_aggs("text"))
    )

    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node", "size")).alias("leader")
    )
    followers = skew_aware_join(
        members, materialize(leaders), ["bucket"], "node"
    ).filter("node != leader.node")
    size_filtered = followers.filter(
        least("size", "leader.size") >= config.lenient * greatest("size", "leader.size")
    )
    leader_edges = _verify(
        size_filtered.selectExpr("node a", "leader.node b", "leader.centrality"),
        node_texts,
        config,
    )

    unresolved = _find_unresolved_nodes(followers, leader_edges)
    if unresolved.isEmpty():
        return leader_edges
    candidate_pairs = _generate_candidate_pairs(
        node_texts.join(with_join_hint(unresolved), "node"), config
    )
    return leader_edges.select("a", "b").unionByName(
        _verify(candidate_pairs, node_texts, config)
    )


def _verify(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct rows of `pairs` where the exact similarity of nodes `a` and `b` meets the threshold."""
    columns = pairs.columns

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text_a", "text_b"):
            sets_a, sets_b = (
                ShingleSets.of(batch[name], config.words)
                for name in ("text_a", "text_b")
            )
            yield batch.select(columns).filter(
                sets_a.similarities(sets_b) >= config.threshold
            )

    with_texts = materialize(pairs.distinct())
    hot_keys = detect_hot_keys(
        with_texts.select("a").union(with_texts.select("b")), "a"
    )
    for join_key, salt_col in ("ab", "ba"):
        with_texts = salted_join(
            with_texts,
            node_texts.toDF(join_key, f"text_{join_key}"),
            join_key,
            salt_col,
            hot=hot_keys,
        )
    return materialize(with_texts.mapInArrow(filter_similar_pairs, pairs.schema))


def _find_unresolved_nodes(followers: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return the followers in buckets where they span more than one `family`, with its centrality as `standing`.

    A node's family is the most central leader it has an edge to, or else the node itself, so each family is connected.
    """
    families = leader_edges.groupBy(col("a").alias("node")).agg(
        F.max(struct("centrality", "b")).alias("best")
    )
    assignments = followers.join(
        build_lookup_table(families), "node", "left"
    ).selectExpr(
        "bucket",
        "node",
        "coalesce(best.b, node) AS family",
        "coalesce(best.centrality, centrality) AS standing",
    )
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(expr("min(family) < max(family) AS mixed"))
        .filter("mixed")
    )
    unresolved = skew_aware_join(
        assignments, materialize(mixed_buckets), ["bucket"], "node"
    )
    return materialize(unresolved.select("node", "family", "standing").distinct())


def _generate_candidate_pairs(
    unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate cross-family candidate pairs (`a`, `b`) by prefix and bitmap filtering, with no false negatives.

    Shingles are ordered from rare to common. The overlap of two sets is at most the weight remaining in either from
    their first shared shingle onward, and must be at least `t / (1 + t)` of their combined size for threshold `t`.
    It is therefore enough to join on a short prefix, which excludes boilerplate quoted by many different texts.
    Variants of one text that differ in different places do match on their prefixes; the bitmap filter prunes them.
    """
    min_overlap_ratio = config.lenient / (1 + config.lenient)
    prefixes = _select_prefix_shingles(unresolved, config).withColumn(
        "as_smaller", col("left") >= 2 * min_overlap_ratio * col("size")
    )
    min_size = F.min(when(col("as_smaller"), col("size"))).alias("smallest")
    shingle_stats = materialize(
        prefixes.groupBy("shingle").agg(
            max_by("family", "standing").alias("main"), min_size
        )
    )
    prefixes = skew_aware_join(prefixes, shingle_stats, ["shingle"], "node")
    prefixes = prefixes.filter(
        col("left") >= min_overlap_ratio * (col("size") + col("smallest"))
    )

    # Include `is_main` in the join key so that pairs within a shingle's main family are never even generated.
    node_struct = "struct(size, node, family, left, bitmap)"
    is_main_expr = (
        "explode(if(family = main, array(false), array(false, true))) AS is_main"
    )
    larger = prefixes.selectExpr("shingle", is_main_expr, f"{node_struct} AS x")
    smaller = prefixes.filter("as_smaller").selectExpr(
        "shingle", "family = main AS is_main", f"{node_struct} AS y"
    )
    pairs = larger.join(smaller, ["shingle", "is_main"]).filter(
        "x.family != y.family AND y < x"
    )
    total_size = col("x.size") + col("y.size")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])" for i in range(_BITMAP_LONGS)
        )
    )
    pairs = pairs.filter(
        least("x.left", "y.left") >= min_overlap_ratio * total_size
    ).filter(total_size - hamming_distance >= 2 * min_overlap_ratio * total_size)
    return pairs.selectExpr("x.node AS a", "y.node AS b")


def _select_prefix_shingles(
    unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Select each node's prefix: its rarest cross-family shingles whose suffix weight (`left`) still allows a match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], config.words)
            shingle_cols = (
                sets.totals(sets.weights)[sets.owners],
                sets.shingles.view(np.int64),
                sets.weights,
            )
            yield pa.record_batch(
                [
                    *batch.select(column_names[:3]).take(sets.owners).columns,
                    *shingle_cols,
                ],
                column_names,
            )

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", max_bytes=BATCH_BYTES // 8):
            bitmaps = (
                ShingleSets.of(batch["text"], config.words)
                .bitmaps(_BITMAP_LONGS)
                .ravel()
            )
            bitmap_lists = list_array(bitmaps, np.full(len(batch), _BITMAP_LONGS))
            yield pa.record_batch({"node": batch["node"], "bitmap": bitmap_lists})

    column_names = ["node", "family", "standing", "size", "shingle", "weight"]
    node_shingles = unresolved.mapInArrow(
        explode_shingles, ", ".join(f"{name} long" for name in column_names)
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        expr("count(*) holders"), expr("min(family) < max(family) AS mixed")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    shared_shingles = skew_aware_join(
        node_shingles, materialize(shingle_stats.filter("mixed")), ["shingle"], "node"
    ).withColumn("left", suffix_weight)
    prefixes = shared_shingles.filter(
        col("left") >= config.lenient * col("size")
    ).select(*column_names[:-1], "left")
    return materialize(
        prefixes.join(
            unresolved.mapInArrow(compute_bitmaps, "node long, bitmap array<long>"),
            "node",
        )
    )
