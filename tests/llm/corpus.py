"""Helpers for building small test corpora. All text, including the insults, is synthetic."""

import random
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beatbook.operators.bounded import create_small_df

SYLLABLES = ("ba", "ne", "tio", "ru", "sté", "mo", "ki", "la", "per", "un", "do", "sh")
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES[:4])
]
INSULTS = ("nitwit", "oaf", "blockhead", "dolt")
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "text_key",
    "kept",
    "size",
    "ticket",
    "score",
    "length",
    "node",
    "threshold",
    "a.b",
)


def prose(seed, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def abuse(seed, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(max(3, words // 40)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "one"),
    (9004, "Twice the very same row, word for word."),
    (9004, "Twice the very same row, word for word."),
    (9005, "One ID with this text"),
    (9005, "and with another"),
    (None, "A text without an ID"),
    (None, "Another text\u00a0without\u2003one, \U0001f6b2 İSTANBUL ΟΔΟΣ e\u0301 \x00"),
    (9006, prose("long", 160_000)),
    (9007, "x" * 5_000),
    (-9008, "ONE"),
]


def make_documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    return (
        create_small_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .repartition(3)
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task at the end of its first attempt to force a retry."""

    def raise_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(raise_on_first_attempt, df.schema)
