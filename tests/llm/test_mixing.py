"""Test source mixing against a reference that reallocates the budget iteratively and sorts by sampling hash."""

from collections import Counter
from itertools import accumulate, cycle

import pytest

from beatbook.llm import frames, mixing
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, split_words
from tests.support import assert_rows_equal, to_dicts, settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + [
    "B",
    "a",
    "a",
    "\uff5e",
    "\U0001f6b2",
    "\U0001f6b2",
    "\U0001f6b2",
    None,
]
ROWS = [(i, prose(i, i * 7 % 90), SOURCES[i % 20]) for i in range(2000)] + [
    (-1, None, "wordless")
]
ROWS += [(doc_id, text and text[:20_000], "a") for doc_id, text in EDGE_CASE_ROWS]


def reference_targets(budget, rows=ROWS):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    while weights:
        words_per_weight = (budget * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if weights[name] * words_per_weight > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        targets |= {
            name: 2.0 * sizes[name] for name in capped_sources if weights.pop(name)
        }
    return targets


def test_thresholds_match_sorted_reference_and_samples_are_nested_across_budgets(spark):
    docs = make_documents(spark, ROWS, SCHEMA)
    budgets = [0.0, 0.3, 1.5, 3.0]
    plan = to_dicts(
        mixing.plan_mix(docs, mixing.cyclic_weights([3, 1, 2]), budgets, bucket_bits=4)
    )
    sizes_by_hash = Counter()
    for text, source, sampling_hash in docs.select(
        "text", "source", mixing._sampling_hash(0)
    ).collect():
        sizes_by_hash[sampling_hash, source] += len(split_words(text))

    previous_copies = Counter()
    for budget in budgets:
        rows = [row for row in plan if row["budget"] == budget]
        assert_rows_equal(
            [(row["doc_id"], row["size"]) for row in rows],
            [(row[0], len(split_words(row[1]))) for row in ROWS],
        )
        for source, target in reference_targets(budget).items():
            source_rows = [row for row in rows if row["source"] == source]
            sizes = [
                sizes_by_hash[key]
                for key in sorted(key for key in sizes_by_hash if key[1] == source)
            ]
            closest_total = min(
                accumulate([0, *sizes * 2]),
                key=lambda total: abs(total - int(target + 0.5)),
            )
            assert sum(row["taken"] for row in source_rows) == closest_total
            assert all(
                row["target"] == pytest.approx(target)
                and row["source_size"] == sum(sizes)
                for row in source_rows
            )
        assert all(row["copies"] in (0, 1, 2) for row in rows)
        copies = Counter(row["doc_id"] for row in rows for _ in range(row["copies"]))
        assert previous_copies <= copies
        previous_copies = copies


def test_mixed_row_counts_match_plan(spark):
    docs = make_documents(spark, ROWS, SCHEMA)
    weight = mixing.fixed_weights({"hot": 1, "a": 0.7, None: 5})
    plan = to_dicts(mixing.plan_mix(docs, weight, [0.6]))
    mixed = mixing.mix_sources(docs.repartition(5), weight, 0.6)
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(
        mixed.select("doc_id"),
        [(row["doc_id"],) for row in plan for _ in range(row["copies"])],
    )
    assert {row["source"] for row in plan if row["copies"]} == {"hot", "a", None}


def test_handles_sources_above_broadcast_limit_and_skewed_null_source(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (i, prose(i, 1 + i % 9), f"host{i % 701}" if i % 3 == 0 else None)
        for i in range(9000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = to_dicts(
            mixing.plan_mix(
                make_documents(spark, rows, SCHEMA),
                mixing.cyclic_weights([3, 1, 2]),
                [0.4],
            )
        )
    targets = reference_targets(0.4, rows)
    sampled_words = Counter()
    assert_rows_equal(
        [(row["doc_id"], row["target"]) for row in plan],
        [(doc_id, targets[source]) for doc_id, _, source in rows],
    )
    for row in plan:
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        to_dicts(
            mixing.plan_mix(
                make_documents(spark, [], SCHEMA), mixing.cyclic_weights([1])
            )
        )
        == []
    )
