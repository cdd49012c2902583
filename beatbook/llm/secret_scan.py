"""Secret detection with regex rules and character-level Markov models, using only built-in Spark functions.

The rules match assignments such as `password = ...`, access key IDs and long hexadecimal strings. In addition,
every long run of key-like characters is scored by two first-order Markov models, one for random strings and one
for ordinary identifiers. A run is flagged if it is much more likely under the random model. Scanning takes a single
pass with no shuffle, and the trained model is embedded in the query plan as a fixed-size literal.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    col,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from beatbook.llm.frames import hash_sample, select_id_and_text, sanitised_text

ALPHABET = string.ascii_letters + string.digits + "+/_-"
RANDOM_KIND = "random"

# A character transition has the index `128 * ord(prev_char) + ord(next_char)`.
_ASCII_SIZE = 128
_START_SYMBOL = "^"
_BLOCK_SIZE = 64


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that finds leftmost, non-overlapping matches.

    `group` captures the secret value, which must end the match. Values shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class MarkovModels:
    """Per-transition log-likelihood ratios, in bits, of the random-string model to the identifier model."""

    step_bits: tuple[float, ...]

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty string over `ALPHABET`, in bits. Positive means random."""
        ratios = split(lit(",".join(map(repr, self.step_bits))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transition_indices(value), lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def train_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both models to the strings in `sample`, labelled by the boolean column `is_random`.

    Characters outside `ALPHABET` and rows with nulls are dropped. Counts are smoothed, so empty input gives a log
    ratio of 0 for every transition. Only transition counts, two per character pair, are collected to the driver.
    """
    cleaned = samples.select(
        "is_random", regexp_replace("sample", f"[^{ALPHABET}]", "").alias("sample")
    )
    transitions = (
        cleaned.dropna()
        .filter("sample != ''")
        .select("is_random", explode(_transition_indices(col("sample"))))
    )
    counts = Counter(
        {
            (is_random, idx): n
            for is_random, idx, n in transitions.groupBy(*transitions.columns)
            .count()
            .collect()
        }
    )

    log_ratios = [0.0] * _ASCII_SIZE**2
    for prev_char in _START_SYMBOL + ALPHABET:
        transition_indices = [
            _ASCII_SIZE * ord(prev_char) + ord(next_char) for next_char in ALPHABET
        ]
        for is_random, sign in ((True, 1), (False, -1)):
            total = sum(counts[is_random, idx] + 0.5 for idx in transition_indices)
            for idx in transition_indices:
                log_ratios[idx] += sign * math.log2(
                    (counts[is_random, idx] + 0.5) / total
                )
    return MarkovModels(tuple(round(ratio, 3) for ratio in log_ratios))


def generate_labelled_samples(
    docs: DataFrame, sample_docs: int = 300, words_per_doc: int = 250
) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Uses up to `words_per_doc` words from each of about `sample_docs` documents. Ordinary samples are those words,
    alone or combined into identifiers, paths and dated names. Random samples are digests of the same words, in
    encodings commonly used for keys and tokens.
    """

    def sample_evenly(words: Column) -> Column:
        return F.filter(words, lambda _, i: i % ceil(size(words) / words_per_doc) == 0)

    words = _bind_once(
        regexp_extract_all("text", lit(r"\b[A-Za-z]{2,40}\b"), 0), sample_evenly
    )
    sample = hash_sample(
        select_id_and_text(docs), sample_docs, "doc_id", "text"
    ).select("doc_id", words.alias("words"))
    pairs = sample.selectExpr(
        "doc_id", "posexplode(arrays_zip(words, reverse(words))) AS (position, pair)"
    ).selectExpr(
        "position",
        "pair.words AS a",
        "pair.`1` AS b",
        "sha2(concat_ws(' ', doc_id, position, a), 256) AS digest",
    )
    ordinary_exprs = (
        "a",
        "a || lower(b)",
        "lower(a || '_' || b)",
        "lower(a) || initcap(b)",
        "initcap(a) || initcap(b) || crc32(digest) % 100",
        "upper(a || '_' || b)",
        "concat_ws('/', '', a, b || '-' || a)",
        "concat_ws('-', a, crc32(digest) % 10000, crc32(a) % 100) || '_' || b",
        "string(crc32(digest))",
    )
    random_exprs = (
        "digest",
        "upper(digest)",
        "base64(unhex(digest))",
        "translate(base64(unhex(digest)), '+/', '-_')",
        "upper(translate(base64(unhex(digest)), '+/', ''))",
        "lower(translate(base64(unhex(digest)), '+/', ''))",
    )
    sample_exprs = [
        f"elt(position % {len(exprs)} + 1, {', '.join(exprs)})"
        for exprs in (ordinary_exprs, random_exprs)
    ]
    return pairs.selectExpr(
        f"stack(2, {sample_exprs[0]}, false, {sample_exprs[1]}, true) AS (sample, is_random)"
    )


def secret_spans(
    text: Column, models: MarkovModels, min_length: int = 16, min_bits: float = 20.0
) -> Column:
    """Return the secrets in a non-null text as an array of `kind`, `start`, exclusive `end` and `value_start` structs.

    Offsets are in code points. `value_start` is the offset of the secret value, after the name in an assignment.
    Spans are sorted by start, then by `RULES` order. A run of at least `min_length` characters from `ALPHABET` is
    reported as `random` if its log-likelihood ratio is at least `min_bits` and no rule span contains it.
    """
    rule_spans = [
        _find_rule_spans(text, rule, rule_index)
        for rule_index, rule in enumerate(RULES)
    ]
    runs = _find_rule_spans(
        text,
        SecretRule(RANDOM_KIND, f"(?<![{ALPHABET}])[{ALPHABET}]{{{min_length:d},}}"),
        len(RULES),
    )
    model_spans = F.filter(runs, lambda run: models.log_ratio(run.value) >= min_bits)

    def drop_covered_spans(spans: Column) -> Column:
        max_ends = _exclusive_scan(transform(spans, lambda span: span.end), greatest)
        masked = zip_with(
            spans,
            max_ends,
            lambda span, end: when((span.kind != RANDOM_KIND) | (span.end > end), span),
        )
        return array_compact(masked)

    spans = _bind_once(sort_array(concat(*rule_spans, model_spans)), drop_covered_spans)
    locations = transform(
        spans,
        lambda span: struct(
            span.kind, span.start, span.end, span.end - F.length(span.value)
        ),
    )
    return locations.cast(
        "array<struct<kind: string, start: int, end: int, value_start: int>>"
    )


def scan_secrets(
    docs: DataFrame, models: MarkovModels, min_length: int = 16, min_bits: float = 20.0
) -> DataFrame:
    """Return `doc_id` and `spans` (see `secret_spans`) for each input row. Null or empty text gives an empty array."""
    return docs.select(
        "doc_id",
        secret_spans(sanitised_text(), models, min_length, min_bits).alias("spans"),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def _transition_indices(value: Column) -> Column:
    """Return the transition indices of a non-empty ASCII string, including the transition from the start symbol."""
    return _bind_once(
        transform(
            split(concat(lit(_START_SYMBOL), value), ""),
            lambda character: F.ascii(character),
        ),
        lambda codes: transform(
            F.slice(codes, 2, F.length(value)),
            lambda code, i: codes[i] * _ASCII_SIZE + code,
        ),
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans and matched values. Offsets are prefix sums of the match and gap lengths."""

    def build_span(match: Column, offset: Column, length: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        fields = {
            "start": offset + length - F.length(match),
            "order": lit(rule_index),
            "kind": lit(rule.kind),
        }
        fields |= {"end": offset + length, "value": value}
        return struct(*(column.alias(name) for name, column in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        spans = _bind_once(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            lambda lengths: transform(
                _exclusive_scan(lengths, lambda a, b: a + b),
                lambda offset, i: build_span(matches[i], offset, lengths[i]),
            ),
        )
        valid_spans = F.filter(
            spans, lambda span: F.length(span.value) >= rule.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return _bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array using `combine`, starting from 0.

    Appending to an array copies it, so the scan runs in blocks to avoid quadratic time on texts with many matches.
    """

    def accumulate(acc: Column, item: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), item))

    def scan(items: Column, initial: Column) -> Column:
        return F.slice(aggregate(items, array(initial), accumulate), 1, size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    return _bind_once(_bind_once(values, split_into_blocks), scan_blocks)
