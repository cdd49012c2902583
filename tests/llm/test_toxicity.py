"""Test toxicity scoring on held-out texts. The insults are synthetic test data."""

import pytest

from beatbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    abuse,
    make_documents,
    apply_random_edits,
    prose,
)
from tests.support import assert_rows_equal, to_dicts

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_rows(doc_ids):
    return [
        (doc_id, (prose if doc_id % 5 else abuse)(doc_id, 20 + doc_id * 37 % 400))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    # Near-duplicates of one toxic text share a rare, benign word that the model must not learn as toxic.
    near_duplicates = [
        (i, apply_random_edits(abuse("copied", 300), i, 1) + " marmalade")
        for i in range(-300, 0)
    ]
    labels = [(i, int(i % 5 == 0 or i < 0)) for i in range(-300, 500)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 0),
    ]
    docs = make_documents(
        spark, make_labelled_rows(range(500)) + near_duplicates + EDGE_CASE_ROWS
    )
    return train_toxicity(docs, make_documents(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_texts(spark, model):
    scored = to_dicts(
        score_toxicity(
            make_documents(spark, make_labelled_rows(range(1000, 1500))), model
        )
    )
    assert len(scored) == 500 and all(0 <= row["score"] <= 1 for row in scored)
    assert [
        row for row in scored if (row["score"] >= 0.3) != (row["doc_id"] % 5 == 0)
    ] == []


def test_detects_toxicity_in_mixed_case_and_at_end_of_long_text(spark, model):
    clean = [
        *EDGE_CASE_ROWS,
        (1, "marmalade " + prose(1, 20) + " marmalade"),
        (2, "loafing oafish " + prose(2, 20)),
    ]
    toxic = [
        (3, prose(3, 30) + " \u201cOAF\u201d!! Dolt,nitwit"),
        (4, prose(4, 3000) + " " + abuse(4, 3000)),
    ]
    docs = make_documents(spark, clean + toxic)
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean)
    assert_rows_equal(
        score_toxicity(docs.filter("doc_id IN (9000, 9001, 9002)"), model).select(
            "score"
        ),
        [(0.0,)] * 3,
    )


def test_detects_toxicity_despite_invalid_utf8(spark, model):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "'oaf dolt nitwit' || string(X'FFE280') AS text"
    )
    assert score_toxicity(docs, model).first().score >= 0.3


def test_model_trained_without_labels_scores_near_zero(spark):
    docs = make_documents(spark, make_labelled_rows(range(10)))
    untrained_model = train_toxicity(docs, make_documents(spark, [], LABELS_SCHEMA))
    assert all(
        row["score"] < 0.02 for row in to_dicts(score_toxicity(docs, untrained_model))
    )
    assert to_dicts(score_toxicity(make_documents(spark, []), untrained_model)) == []
