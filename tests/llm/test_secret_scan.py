"""Test detected secret spans against Python regex matches. All keys, tokens and passwords are synthetic test data."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from beatbook.llm import queries
from beatbook.llm.secret_scan import (
    ALPHABET,
    generate_labelled_samples,
    scan_secrets,
    train_markov_models,
)
from beatbook.operators.bounded import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, make_documents, prose
from tests.support import assert_rows_equal, to_dicts

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token=",
    "API_KEY': '",
    "PassWd : ",
    "AKIA",
    "MADEUP00",
    "0123456789ab",
    "x.",
    " ",
    "\n",
    "\U0001f6b2é",
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_rule_based_spans_match_python_regex(spark, tmp_path):
    rows = [
        (i, "".join(random.Random(i).choices(FRAGMENTS, k=i % 40))) for i in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (-1, "token=token = swallowed"),
        (-2, f"\U0001f6b2 secret: {'ab12' * 6}\n" * 5000),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = to_dicts(queries.secret_findings(spark, str(tmp_path)))
    for row in actual:
        row["spans"] = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("random")
        )
    doc_spans = [(doc_id, ",".join(reference_spans(text))) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            *map(spans.count, REFERENCE_RULES),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in doc_spans
    ]
    assert_rows_equal(actual, expected)


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark):
    models = train_markov_models(
        generate_labelled_samples(
            make_documents(spark, [(i, prose(i, 200)) for i in range(50)])
        )
    )
    rng = random.Random(4)
    words = [word for word in VOCABULARY if word.isascii()]
    alphabets = [
        ALPHABET,
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ] * 100
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    styles = [
        "_".join,
        "-".join,
        "/".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)) + "2024",
    ] * 60
    identifiers = [style(rng.choices(words, k=4)) for style in styles]
    rows = [(i, f"é {value}.") for i, value in enumerate(keys + identifiers)] + [
        (-1, f"token={keys[1]}")
    ]
    spans = {
        row["doc_id"]: row["spans"]
        for row in to_dicts(scan_secrets(make_documents(spark, rows), models))
    }
    assert (
        sum(
            spans[i] == [{"kind": "random", "start": 2, "end": 34, "value_start": 2}]
            for i in range(300)
        )
        >= 294
    )
    assert sum(bool(spans[i]) for i in range(300, 600)) <= 3
    assert spans[-1] == [{"kind": "assign", "start": 0, "end": 38, "value_start": 6}]


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    samples = [
        ("ab", True),
        ("a!b", True),
        ("aa", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    models = train_markov_models(
        create_small_df(spark, samples, "sample string, is_random boolean")
    )
    smoothing = len(ALPHABET) / 2
    expected = math.log2(
        (2.5 / (2 + smoothing)) ** 2 / (1.5 * 0.5 / (1 + smoothing) ** 2)
    )
    assert spark.range(1).select(models.log_ratio(lit("ab"))).first()[
        0
    ] == pytest.approx(expected, abs=0.002)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        to_dicts(
            scan_secrets(docs, train_markov_models(generate_labelled_samples(docs)))
        )
        == []
    )
