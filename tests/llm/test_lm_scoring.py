"""Test language model scores against a reference PPM implementation with explicit symbol exclusion sets."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from beatbook.llm import ppm
from beatbook.llm.lm_scoring import BEGIN, END, score_documents
from beatbook.operators.bounded import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, split_words
from tests.support import assert_rows_equal

ROWS = (
    [(i, prose(i, 40)) for i in range(60)]
    + [(63, "Unseen QZ# \u4e16\u754c banetio")]
    + EDGE_CASE_ROWS
)


def reference_tokenize(text):
    return [word.encode().lower() for word in split_words(text)]


def count_ngrams(text, order):
    padded = BEGIN * order + b" ".join(reference_tokenize(text)) + END
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def reference_scores(rows, order):
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    vocab = Counter(
        word for text in train_texts for word in [*reference_tokenize(text), None]
    )
    context_counts = defaultdict(Counter)
    for ngram, count in sum(
        (count_ngrams(text, order) for text in train_texts), Counter()
    ).items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_prob(ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            candidates = {
                symbol: n
                for symbol, n in context_counts[ngram[start:-1]].items()
                if symbol not in excluded
            }
            if ngram[-1] in candidates:
                return math.log10(
                    escape_prob
                    * candidates[ngram[-1]]
                    / (sum(candidates.values()) + len(candidates))
                )
            escape_prob *= (
                len(candidates) / (sum(candidates.values()) + len(candidates))
                if candidates
                else 1
            )
            excluded |= set(candidates)
        return math.log10(escape_prob / (256 - len(excluded)))

    total_tokens = vocab.total()
    for doc_id, text in rows:
        counts, ngrams = [
            vocab[word] for word in [*reference_tokenize(text), None]
        ], count_ngrams(text, order)
        unigram_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(vocab) + 1)))
            for count in counts
        )
        ppm_score = sum(
            frequency * log_prob(ngram) for ngram, frequency in ngrams.items()
        )
        token_stats = len(counts), sum(map(bool, counts)), total_tokens
        yield doc_id, not (
            doc_id or 0
        ) % 3, *token_stats, unigram_score, ppm_score, -ppm_score * math.log2(
            10
        ) / ngrams.total()


@pytest.mark.parametrize(
    ("order", "broadcast_entries"), [(4, 500_000), (2, 150), (0, 0)]
)
def test_scores_are_independent_of_broadcast_size(spark, order, broadcast_entries):
    scored_df = score_documents(
        make_documents(spark, ROWS), expr("doc_id % 3 != 0"), order, broadcast_entries
    )
    assert_rows_equal(scored_df, list(reference_scores(ROWS, order)))


@pytest.mark.parametrize(
    "rows", [[], [(0, "nothing to learn from")]], ids=["no documents", "no training"]
)
def test_empty_training_set_gives_uniform_byte_distribution(spark, rows):
    assert_rows_equal(
        score_documents(make_documents(spark, rows), lit(False), order=1),
        list(reference_scores(rows, 1)),
    )


def test_symbol_probabilities_sum_to_one_per_context(spark):
    counts = count_ngrams("abracadabra cabbage", 2)
    query_ngrams = [
        context + bytes([symbol])
        for context in (b"ab", b"za", b"zz")
        for symbol in range(256)
    ]
    rows = [
        (int.from_bytes(ngram, "little"), counts[ngram])
        for ngram in {*counts, *query_ngrams}
    ]
    log_probs = ppm.with_log_probabilities(
        create_small_df(spark, rows, "gram long, count long"), 2
    )
    sums = log_probs.groupBy(col("gram") % 256**2).agg(
        expr("sum(pow(10, log_p)) total"), F.count("*").alias("n")
    )
    assert_rows_equal(sums.filter("n = 256").select("total"), [(1.0,)] * 3)
