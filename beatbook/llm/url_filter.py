"""Allow or block web pages using URL rules, falling back to the host's trust scores in the link graph."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from beatbook.llm.frames import ascii_lower, skew_aware_join
from beatbook.llm.link_graph import propagate_trust
from beatbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Match anchors with absolute or scheme-relative URLs. Skip nofollow, ugc and sponsored: they are not endorsements.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)(?![^<>]*\srel\s*=\s*["']?[\w\s]*?\b(?:nofollow|ugc|sponsored)\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lower-case host and its subdomains, under the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as allowed or blocked.

    The longest matching rule applies, with ties going to the first. An unmatched page is blocked if its host's
    distrust is at least `min_distrust` and exceeds its trust. `seeds` has the columns `host` and `trusted`. By
    default the seeds are the hosts with more than half of their pages allowed, or blocked, by the rules.

    A null URL or one without `://` gets an empty host and path, is excluded from the graph and is allowed.
    A null `html` has no links. Multiple links from one host to another are deduplicated into a single edge.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.
    """
    url = coalesce("url", lit(""))
    linked_hosts = array_distinct(
        transform(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)), ascii_lower)
    )
    parsed_df = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        linked_hosts.alias("linked"),
    )
    rule_results = materialize(
        parsed_df.withColumn("fit", _longest_matching_rule(rules)).select(
            *parsed_df.columns, "fit.*"
        )
    )

    pages_with_host = rule_results.filter("host != ''")
    edges = (
        pages_with_host.selectExpr("host AS source", "explode(linked) AS target")
        .filter("source != target")
        .distinct()
    )
    trust_scores = materialize(
        propagate_trust(
            edges,
            _get_seed_hosts(pages_with_host) if seeds is None else seeds,
            damping,
            tolerance,
        )
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    salted_df = rule_results.withColumn("page", F.hash("page_id", "path"))
    scored_df = skew_aware_join(
        salted_df, trust_scores, ["host"], "page", "left"
    ).fillna(0.0, ["trust", "distrust"])
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def build_match_expr(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(build_match_expr, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _get_seed_hosts(rule_results: DataFrame) -> DataFrame:
    majority_exprs = [
        expr(f"2 * count_if(verdict = '{verdict}') > count(*) AS {verdict}ed")
        for verdict in (ALLOW, BLOCK)
    ]
    return (
        rule_results.groupBy("host")
        .agg(*majority_exprs)
        .filter("allowed OR blocked")
        .selectExpr("host", "allowed AS trusted")
    )
