"""Test the registered corpus queries on the sample tables against their SQL definitions or reference libraries."""

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from beatbook.llm import queries
from beatbook.llm.definitions import get_sql_definition
from beatbook.llm.tokenizing import tokenizer_path
from tests.plain_loader import read_rows
from tests.support import assert_rows_equal, assert_tables_equal, to_dicts


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.exact_duplicates, queries.near_duplicates],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(get_sql_definition(query.__name__)))
    assert_tables_equal(query(spark, sample_dir).toArrow(), expected)


def test_token_counts_match_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        token_count = len(tokenizer.encode(doc["text"] or "", add_special_tokens=False))
        expected.append(
            (
                doc["doc_id"],
                len((doc["text"] or "").encode()),
                token_count,
                token_count > 2048,
            )
        )
    assert_rows_equal(queries.document_tokens(spark, sample_dir), expected)


def test_toxicity_model_beats_majority_baseline_on_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    scored = [
        row
        for row in to_dicts(queries.toxicity_scores(spark, sample_dir))
        if row["doc_id"] in labels
    ]
    held_out = [
        (labels[row["doc_id"]], row["predicted"]) for row in scored if row["held_out"]
    ]
    assert 0.15 < len(held_out) / len(scored) < 0.35
    assert sum(label != predicted for label, predicted in held_out) <= 0.6 * sum(
        label for label, _ in held_out
    )
