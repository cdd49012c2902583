"""Test exact and near deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from beatbook.llm import frames, near_dedup
from beatbook.llm.components import with_connected_components
from beatbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from beatbook.llm.near_dedup import find_near_duplicates
from beatbook.llm.shingles import ShingleSets
from beatbook.operators.bounded import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    fail_first_attempt,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, to_dicts

DUPLICATE_ROWS = [
    (i, random.Random(i).choice([" ", "  ", "\n"]).join(split_words(prose(i % 40, 6))))
    for i in range(300)
]
DUPLICATE_ROWS += [
    (None, DUPLICATE_ROWS[0][1]),
    (-1, "\U0001f6b2 a"),
    (-2, "\U0001f6b2a"),
    *EDGE_CASE_ROWS,
]


def expected_dedup_results(groups):
    """Return (ID, canonical ID, group size, keep flag) per row, given ID groups that list the canonical ID first."""
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups
        for i, doc_id in enumerate(ids)
    ]


def group_exact_duplicates(rows):
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups.setdefault("".join(split_words(text)), []).append(doc_id)
    return groups


@pytest.mark.parametrize("fan_in", [2, 16])
def test_exact_duplicate_groups_are_independent_of_fan_in(spark, fan_in):
    actual = find_exact_duplicates(
        make_documents(spark, DUPLICATE_ROWS).repartition(11), fan_in
    ).drop("text_key")
    groups = group_exact_duplicates(DUPLICATE_ROWS).items()
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups
        for row in expected_dedup_results([ids])
    ]
    assert_rows_equal(actual, expected)


def test_hash_collisions_do_not_merge_different_texts(spark):
    actual = find_exact_duplicates(
        make_documents(spark, DUPLICATE_ROWS), digest=lambda text: lit("00")
    )
    assert_rows_equal(
        actual.drop("digest", "text_key"),
        expected_dedup_results(group_exact_duplicates(DUPLICATE_ROWS).values()),
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_exact_dedup_keeps_one_row_per_group_and_preserves_schema(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = make_documents(spark, DUPLICATE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = [
        (row["doc_id"], "".join(split_words(row["text"])))
        for row in to_dicts(deduped_df)
    ]
    assert_rows_equal(
        actual,
        [
            (ids[0], text)
            for text, ids in group_exact_duplicates(DUPLICATE_ROWS).items()
        ],
    )


def weighted_set(text):
    words = split_words((text or "").lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        (shingle, unit)
        for shingle, count in counts.items()
        for unit in range(count.bit_length())
    }


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def group_near_duplicates(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [weighted_set(text) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            labels[labels == labels[b]] = labels[a]
    return [
        [rows[i][0] for i in np.flatnonzero(labels == label)] for label in set(labels)
    ]


def make_borderline_rows():
    """Generate variants on both sides of the similarity threshold, edit chains, and texts with varying overlap."""
    texts = [apply_random_edits(prose(i % 6, 150), i, 1 + i % 5) for i in range(150)]
    for i in range(40):
        texts.append(apply_random_edits(texts[-1], -i, 2))
    texts += [
        f"{prose('passage', 70)} {prose(i % 90, 8 + i % 7)} {prose(-i, i % 11)}"
        for i in range(200)
    ]
    texts += [
        prose("edge", 44),
        prose("edge", 36),
        prose("beyond", 44),
        prose("beyond", 35),
    ]
    texts += [prose(seed, 60) + " buy it now or never" * 200 for seed in (7, 8)]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_near_duplicate_clusters_match_brute_force(spark):
    actual = find_near_duplicates(make_documents(spark, make_borderline_rows())).drop(
        "text_key"
    )
    assert_rows_equal(
        actual, expected_dedup_results(group_near_duplicates(make_borderline_rows()))
    )


def test_large_clusters_and_shared_passages_scale_linearly_and_tolerate_task_failures(
    spark, monkeypatch
):
    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    pair_counts = []
    original_verify = near_dedup._verify
    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = [apply_random_edits(prose("base", 200), i, i % 4) for i in range(1000)]
    texts += [f"{prose('passage', 100)} {prose(i, 30)}" for i in range(1000)]
    # Variants of a text not in the corpus: each replaces a different pair of words, and none are near-duplicates.
    for first, second in combinations(range(4, 88, 5), 2):
        words = prose("absent", 94).split()
        words[first] = words[second] = f"own{first}-{second}"
        texts.append(" ".join(words))
    actual = find_near_duplicates(
        fail_first_attempt(
            create_small_df(spark, enumerate(texts), "doc_id long, text string")
        )
    )
    assert_rows_equal(
        actual.drop("text_key"),
        expected_dedup_results([range(1000), *([i] for i in range(1000, len(texts)))]),
    )
    assert pair_counts[0] < 5 * len(texts) and pair_counts[1] < len(texts)


@pytest.mark.parametrize(
    "texts",
    [
        (prose(1, 300), apply_random_edits(prose(1, 300), 2, 8)),
        (prose(1, 6), prose(1, 7)),
        (prose(1, 3000), prose(1, 900)),
        (f"{prose(1, 9)} " * 3, f"{prose(1, 9)} " * 40),
        ("", "other"),
    ],
    ids=["edited", "tiny", "unequal sizes", "unequal weights", "disjoint"],
)
def test_minhash_signatures_approximate_jaccard_similarity(texts):
    exact_similarity = jaccard(*map(weighted_set, texts))
    left_signature, right_signature = ShingleSets.of(pa.array(texts), 5).signatures(
        2048
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        exact_similarity, abs=0.04
    )
    unbatched_sets = [ShingleSets.of(pa.array([text]), 5) for text in texts]
    assert np.array_equal(unbatched_sets[1].signatures(2048)[0], right_signature)
    assert unbatched_sets[0].similarities(unbatched_sets[1]).tolist() == [
        exact_similarity
    ]


def test_connected_components_of_long_chain_and_star_across_partitions(spark):
    edges = (
        spark.range(1, 300)
        .filter("id != 200")
        .selectExpr("xxhash64(id) a", "xxhash64(least(id - 1, 200L)) b")
    )
    nodes = spark.range(301).selectExpr("id", "xxhash64(id) node")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(edges), "hint", lambda df, *_: df.repartition(4))
        components = with_connected_components(nodes, edges, links_at_once=1)
    component_stats = (
        components.groupBy("component")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .drop("component")
    )
    assert_rows_equal(component_stats, [(0, 199, 200), (200, 299, 100), (300, 300, 1)])


@pytest.mark.parametrize("find", [find_exact_duplicates, find_near_duplicates])
def test_empty_input_returns_no_rows(spark, find):
    assert to_dicts(find(make_documents(spark, []))) == []
