"""Compression-based toxicity scoring: compare a text's compressed size under toxic and non-toxic dictionaries.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic documents. A text is split into windows,
each window is compressed with both, and the bytes saved by the toxic dictionary are the window's *gain*. Windows
whose gain reaches a calibrated threshold provide the features for a logistic regression.

Abuse is usually a few words in otherwise normal text, so two measures reduce the noise from chance matches.
Each word and its stem are encoded as fixed-width hash codes, so that only whole words and stems match.
Each dictionary also holds only the codes that are *discriminative* for its class, not those frequent in both.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, arrow_udf, desc, expr, split

from beatbook.llm.batches import (
    HASH_INCREMENT,
    TextBytes,
    list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    split_batches,
)
from beatbook.llm.frames import (
    hash_sample,
    select_id_and_text,
    build_lookup_table,
    sanitised_text,
)
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.scratch import materialize

WINDOW_WORDS = 32
STEM_BYTES = 6

_NUM_FOLDS = 4
_MIN_GAINS = (1, 4, 8, 12)
# The frequency ratio between classes and the G-test statistic a code needs to count as discriminative.
_MIN_RATIO, _MIN_SIGNIFICANCE = 8, 15
# Cap on a code's count per document or window, so that a word repeated in one text does not look discriminative.
_MAX_USES = 3
# Prior for the regression's intercept and weights, and the strength of the L2 regularisation towards it.
_PRIOR = np.array([-4.0, 0, 0, 0, 0, 0])
_PULL = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, the window gain threshold, and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    min_gain: int
    weights: np.ndarray

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield toxicity probabilities for each array of non-null texts. A text with no words scores 0."""
        compressors = _build_compressors(self.dictionaries)
        for texts in batches:
            scores = [np.empty(0)]
            for batch in split_batches([pa.record_batch({"text": texts})], "text"):
                gains, word_counts = _window_gains(batch["text"], compressors)
                scores.append(
                    _logistic(
                        _extract_features(gains, word_counts, self.min_gain)
                        @ self.weights
                    )
                    * (word_counts > 0)
                )
            yield pa.array(np.concatenate(scores))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    dictionary_bytes: int = 65_536,
) -> ToxicityModel:
    """Train a model on about `max_examples` of the documents covered by `labels` (`doc_id`, `toxic` 0 or 1).

    Label rows containing nulls are ignored, and a document is toxic if any of its labels is. Exact duplicates
    and most near-duplicates are removed. The gain threshold and the regression are calibrated on out-of-fold
    gains. Without toxic examples, no text scores above 0.02.
    """
    # Sample again: the labels are already sampled, but one labelled ID can match any number of rows.
    examples = hash_sample(
        materialize(_sample_training_examples(docs, labels, max_examples)),
        max_examples,
        "family",
    )
    *fold_dictionaries, dictionaries = _train_dictionaries(
        examples, dictionary_bytes // 8
    )

    def extract_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = list(map(_build_compressors, fold_dictionaries))
        for batch in split_batches(batches, "text"):
            for fold in batch["fold"].unique():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                gains, word_counts = _window_gains(
                    fold_batch["text"], compressors[fold.as_py()]
                )
                features = np.hstack(
                    [
                        _extract_features(gains, word_counts, min_gain)
                        for min_gain in _MIN_GAINS
                    ]
                )
                feature_array = list_array(
                    features.ravel(), np.full(len(fold_batch), features.shape[1])
                )
                yield fold_batch.select(["family", "toxic"]).append_column(
                    "features", feature_array
                )

    feature_table = examples.mapInArrow(
        extract_out_of_fold_features, "family long, toxic int, features array<double>"
    ).toArrow()
    feature_table = feature_table.sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    features = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(len(feature_table), len(_MIN_GAINS), len(_PRIOR))
    )
    fits = [
        _fit_logistic_regression(features[:, i], feature_table["toxic"].to_numpy())
        for i in range(len(_MIN_GAINS))
    ]
    best_idx = np.argmin([loss for loss, _ in fits])
    return ToxicityModel(dictionaries, _MIN_GAINS[best_idx], fits[best_idx][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 per input row, based only on its text. A text with no words scores 0."""
    return docs.select("doc_id", _make_scorer(model)(sanitised_text()).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.filter(_make_scorer(model)(sanitised_text()) < threshold)


def _make_scorer(model: ToxicityModel):
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return toxicity


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample one `text` per label and near-duplicate group (`family`), and assign each group a `fold`.

    Most near-duplicates share the minimum hash of their five-word shingles; the few that do not share the maximum.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic)) > 0) toxic"))
    )
    examples = select_id_and_text(docs).join(
        build_lookup_table(hash_sample(doc_labels, max_examples, "doc_id")), "doc_id"
    )
    shingle_hashes = expr(
        "transform(sequence(1, greatest(size(words) - 4, 1)), at -> xxhash64(slice(words, at, 5)))"
    )
    for select_hash in (array_min, array_max):
        duplicate_groups = examples.withColumn("words", split("text", " ")).groupBy(
            select_hash(shingle_hashes).alias("family"), "toxic"
        )
        examples = duplicate_groups.agg(F.min("text").alias("text"))
    return examples.withColumn(
        "fold", expr(f"int(pmod(xxhash64(family), {_NUM_FOLDS}))")
    )


def _train_dictionaries(
    examples: DataFrame, max_codes: int
) -> list[tuple[bytes, bytes]]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            codes, word_counts = _encode_words(batch["text"])
            unique_codes, inverse = np.unique(codes.ravel(), return_inverse=True)
            pairs, pair_counts = np.unique(
                inverse * len(batch) + owners(2 * word_counts), return_counts=True
            )
            code_idx, doc_idx = np.divmod(
                np.repeat(pairs, np.minimum(pair_counts, _MAX_USES)), len(batch)
            )
            col_idx = (
                batch["toxic"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
            )[doc_idx].astype(np.int64)
            counts = np.bincount(
                col_idx * len(unique_codes) + code_idx,
                minlength=len(count_cols) * len(unique_codes),
            )
            yield pa.record_batch(
                [unique_codes.view(np.int64), *np.split(counts, len(count_cols))],
                ["code", *count_cols],
            )

    def get_count_cols(toxic: int, held_out_fold: int) -> list[str]:
        return [
            f"uses_{toxic}_{fold}"
            for fold in range(_NUM_FOLDS)
            if fold != held_out_fold
        ]

    def build_contrast_sql(toxic: int, held_out_fold: int) -> str:
        class_cols = get_count_cols(toxic, held_out_fold)
        other_cols = get_count_cols(1 - toxic, held_out_fold)
        class_share = (1 + sum(totals[name] or 0 for name in class_cols)) / (
            2 + sum(totals[name] or 0 for name in class_cols + other_cols)
        )
        return f"{held_out_fold}, {toxic}, {' + '.join(class_cols)}, {' + '.join(other_cols)}, double({class_share})"

    count_cols = get_count_cols(0, _NUM_FOLDS) + get_count_cols(1, _NUM_FOLDS)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    schema = ", ".join(f"{name} long" for name in ["code", *count_cols])
    counts = materialize(
        examples.mapInArrow(count_codes, schema).groupBy("code").agg(*sum_exprs)
    )
    totals = counts.agg(*sum_exprs).first()

    contrasts = [
        build_contrast_sql(toxic, held_out_fold)
        for held_out_fold in range(_NUM_FOLDS + 1)
        for toxic in (0, 1)
    ]
    stack_expr = f"stack({len(contrasts)}, {', '.join(contrasts)}) AS (left_out, toxic, here, there, share)"
    g_test_terms = (
        "here * ln(here / (here + there) / share)",
        "there * ln(there / (here + there) / (1 - share))",
    )
    discriminative_codes = (
        counts.selectExpr("code", stack_expr)
        .filter(f"here / share > {_MIN_RATIO} * there / (1 - share)")
        .withColumn(
            "significance",
            expr(
                f"if(here > 0, 2 * ({g_test_terms[0]} + zeroifnull({g_test_terms[1]})), 0)"
            ),
        )
        .filter(f"significance >= {_MIN_SIGNIFICANCE}")
    )
    selected_codes = [([], []) for _ in range(_NUM_FOLDS + 1)]
    for row in top_n_per_group(
        discriminative_codes,
        ["left_out", "toxic"],
        [desc("significance"), "code"],
        max_codes,
    ).collect():
        selected_codes[row.left_out][row.toxic].append(row.code)
    return [
        tuple(np.array(sorted(codes), np.int64).tobytes() for codes in pair)
        for pair in selected_codes
    ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hash codes of every lower-cased word, and the word count of each text."""
    text = TextBytes.of(pc.utf8_lower(texts))
    data = text.data
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # Treat characters with these UTF-8 lead bytes as separators: Latin-1 punctuation, typographic marks and emoji.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
            False
        )
    starts, lengths, word_counts = text.runs(is_word_byte)
    stem_codes = mix64(text.numbers(starts, np.minimum(lengths, STEM_BYTES)))
    return np.stack([text.hashes(starts, lengths), stem_codes], axis=1), word_counts


def _build_compressors(
    dictionaries: tuple[bytes, bytes],
) -> list[zstandard.ZstdCompressor]:
    # Setting a target length disables entropy coding of unmatched literals, which would only add noise.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=19,
        window_log=18,
    )
    compressors = []
    repeats = np.arange(_MAX_USES, dtype=np.uint64)[:, None]
    for content in dictionaries:
        code_variants = (
            np.frombuffer(content, np.uint64) + repeats * HASH_INCREMENT
        ).tobytes()
        dictionary = zstandard.ZstdCompressionDict(
            bytes(16) + code_variants + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _window_counts(word_counts: np.ndarray) -> np.ndarray:
    return -(-word_counts // WINDOW_WORDS)


def _window_gains(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compression gain of every window in every text, and the word count of each text."""
    codes, word_counts = _encode_words(texts)
    window_offsets = lengths_to_offsets(_window_counts(word_counts))
    # Zero-pad each window. A barely compressible one would otherwise be stored uncompressed, hiding small gains.
    windows = np.zeros((window_offsets[-1], WINDOW_WORDS + 2, 2), np.uint64)
    windows[
        np.divmod(
            concat_ranges(window_offsets[:-1] * WINDOW_WORDS, word_counts), WINDOW_WORDS
        )
    ] = codes
    windows = list(
        map(
            bytes,
            _disambiguate_repeated_codes(windows.reshape(-1, 2 * (WINDOW_WORDS + 2))),
        )
    )
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
        for compressor in compressors
    )
    return non_toxic_sizes - toxic_sizes, word_counts


def _disambiguate_repeated_codes(windows: np.ndarray) -> np.ndarray:
    """Re-encode the first repeats of a code, which would otherwise match within the window and add no gain."""
    windows, repeats = np.sort(windows, axis=1), np.zeros_like(windows)
    for lag in range(1, _MAX_USES):
        repeats[:, lag:] += windows[:, lag:] == windows[:, :-lag]
    return windows + repeats * HASH_INCREMENT * (windows != 0)


def _extract_features(
    gains: np.ndarray, word_counts: np.ndarray, min_gain: int
) -> np.ndarray:
    """Build per-text features: intercept; log1p of thresholded gain and loss, hit count and word count; hit rate."""
    window_counts = _window_counts(word_counts)
    window_metrics = (
        gains * (gains >= min_gain),
        -gains * (-gains >= min_gain),
        gains >= min_gain,
    )
    total_gain, total_loss, hits = (
        np.bincount(owners(window_counts), metric, len(word_counts))
        for metric in window_metrics
    )
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            *np.log1p([total_gain, total_loss, hits, word_counts]),
            hits / np.maximum(window_counts, 1),
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression using Newton's method with step halving, and return its loss and weights."""

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return log_losses.sum() + _PULL / 2 * ((weights - _PRIOR) ** 2).sum()

    weights = _PRIOR
    while True:
        probs = _logistic(features @ weights)
        neg_gradient = features.T @ (labels - probs) - _PULL * (weights - _PRIOR)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features
            + _PULL * np.eye(len(weights)),
            neg_gradient,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return loss(weights), weights
        weights = weights + step
