"""Test the corpus pipeline with injected toxic and duplicate documents. The insults are synthetic test data."""

from collections import Counter

import corpus_pipeline
from beatbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    abuse,
    make_documents,
    apply_random_edits,
    prose,
)
from tests.support import to_dicts

SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, corpus_dir, rows, labels):
    make_documents(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    make_documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {i: prose(i, 150) for i in range(300)} | {
        i: abuse(i, 150) for i in range(300, 400)
    }
    texts |= {i: texts[i - 400].replace(" ", "\t") for i in range(400, 420)}
    texts |= {i: apply_random_edits(texts[i - 400], i, 2) for i in range(420, 440)}
    rows = [
        (*row, ["web", "web", "books", None][i % 4])
        for i, row in enumerate([*texts.items(), *EDGE_CASE_ROWS])
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(i, int(i >= 300)) for i in range(0, 400, 2)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    ids_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert name == "packing" or docs.dtypes == input_dtypes
        ids_by_stage.append(
            Counter(row["doc_id"] for row in to_dicts(docs) if not row.get("start"))
        )

    (
        input_ids,
        non_toxic_ids,
        exact_deduped_ids,
        near_deduped_ids,
        mixed_ids,
        packed_ids,
    ) = ids_by_stage
    assert input_ids - non_toxic_ids == Counter(range(300, 400))
    assert non_toxic_ids - exact_deduped_ids == Counter(
        [*range(400, 420), 9000, 9001, 9004]
    )
    assert exact_deduped_ids - near_deduped_ids == Counter([*range(420, 440), 9003])
    assert (
        mixed_ids <= near_deduped_ids + near_deduped_ids
        and mixed_ids != near_deduped_ids
    )
    assert packed_ids == mixed_ids


def test_empty_input_returns_no_chunks(spark, tmp_path):
    chunks = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert to_dicts(chunks) == [] and chunks.columns[-2:] == ["sequence_id", "offset"]
