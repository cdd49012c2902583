"""Prediction by partial matching (PPM) over a byte-context trie, stored as one Spark table per depth.

A *gram* is a byte context plus the following symbol, packed into an integer with the oldest byte least significant.
Its parent in the trie is the gram with that byte dropped. A symbol is coded in the longest context it followed in
training. Backing off from each longer observed context costs an *escape*, whose count is the number of distinct
symbols in that context (method C). Symbols of an escaped context are *excluded* from the shorter contexts.

A context has at most 256 symbols and a gram at most 256 children, so window partitions and join groups stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    log10,
    posexplode,
    shiftright,
)

from beatbook.sources.scratch import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6


def with_log_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """Add `log_p`, the log10 probability of each gram's symbol given its context.

    `grams` must contain distinct `gram` values with `order` bytes of context and their training `count`, which may be 0.
    """
    suffixes_by_depth = array(
        *(shiftright("gram", 8 * (order - depth)) for depth in range(order + 1))
    )
    suffixes = grams.select(
        "count", posexplode(suffixes_by_depth).alias("depth", "gram")
    )
    nodes = suffixes.groupBy("depth", "gram").agg(F.sum("count").alias("count"))
    trie = materialize(nodes.sortWithinPartitions("depth"))

    level = _with_context_totals(trie.filter("depth = 0"), 0)
    level = level.withColumn("after_escape", -log10(ALPHABET_SIZE - col("symbols")))
    for depth in range(1, order + 1):
        level = _compute_next_level(level, trie.filter(f"depth = {depth}"), depth)
    return level.selectExpr(
        "gram",
        "count",
        f"{_log_probability_sql('count', 'total', 'symbols', 'after_escape')} AS log_p",
    )


def _log_probability_sql(
    count: str, total: str, symbols: str, after_escape: str
) -> str:
    """Build the SQL for a symbol's log10 probability in a context. An empty context has no escape penalty."""
    return f"""CASE WHEN {count} > 0 THEN log10({count} / ({total} + {symbols}))
                    WHEN {total} > 0 THEN log10({symbols} / ({total} + {symbols})) + {after_escape}
                    ELSE {after_escape} END"""


def _compute_next_level(
    parents: DataFrame, children: DataFrame, depth: int
) -> DataFrame:
    """Compute the next trie level, including `after_escape`, the backoff log10 probability of an unseen symbol.

    Every symbol seen in a context is also seen in its parent, so exclusion reduces to subtracting counts.
    """
    columns = ("gram", "count", "total", "symbols", "after_escape")
    parents = parents.select(*(col(name).alias(f"parent_{name}") for name in columns))
    level = _with_context_totals(
        children.join(parents, shiftright("gram", 8) == col("parent_gram")), depth
    )
    level = level.withColumn(
        "excluded",
        expr("sum(if(count > 0, parent_count, 0)) OVER (PARTITION BY context)"),
    )
    backoff_sql = _log_probability_sql(
        "parent_count",
        "(parent_total - excluded)",
        "(parent_symbols - symbols)",
        "parent_after_escape",
    )
    return level.withColumn(
        "after_escape", expr(f"if(count = 0, {backoff_sql}, NULL)")
    ).select(*columns)


def _with_context_totals(level: DataFrame, depth: int) -> DataFrame:
    window = Window.partitionBy("context")
    totals = {
        "total": F.sum("count").over(window),
        "symbols": count_if(col("count") > 0).over(window),
    }
    return level.withColumn(
        "context", col("gram") % ALPHABET_SIZE**depth
    ).withColumns(totals)
