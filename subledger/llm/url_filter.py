"""Classify URLs as allowed or blocked using explicit site rules, then mined association rules.

FP-growth finds frequent token itemsets among blocked URLs. Itemsets with enough support and
confidence become rules, which are matched to URLs through an inverted index keyed on each rule's
rarest token. Everything runs as DataFrame operations, without Python workers.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.operators.rows import union_by_name
from subledger.operators.skew import lookup_join
from subledger.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the host (first `://` to `/`, `?` or `#`) and lowercase A-Z; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no host part."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct tokens prefixed by component, e.g. `host:shop` or `path:cart`."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(_WORD_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_site_rules(pages: DataFrame, rules: Iterable[SiteRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` with its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties are broken by the longer host, then by
    preferring block over allow.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in reversed(sorted_rules)
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    url_parts = {"host": extract_host("url"), "path": extract_path("url")}
    parsed_pages = pages.select("page_id", "url").withColumns(url_parts)
    return parsed_pages.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 10,
    mined_tokens: int = 10,
) -> DataFrame:
    """Mine association rules that predict `block` from rows of `url` and `verdict`.

    A rule must match at least a `min_support` fraction of the distinct blocked URLs, and no fewer
    than `min_urls` of them. At least `min_confidence` of the labelled URLs it matches must be
    blocked, and no proper subset of it may be a rule. Returns each rule's sorted `items`, its
    rarest token as `anchor`, its `blocked` URL count and its `confidence`.

    FP-growth enumerates all 2^n subsets of a URL's n frequent tokens, so it only runs on URLs with
    at most `mined_tokens` of them. Itemsets from longer URLs are extended one token at a time and
    pruned once they cannot become a rule. Counts are computed over all URLs, and the result does
    not depend on `mined_tokens`. Input rows are deduplicated, and rows with nulls are dropped.
    """
    is_blocked = (F.col("verdict") == BLOCK).cast("long").alias("blocked")
    urls = materialize(labelled_urls.select("url", is_blocked).dropna().distinct())
    min_count = max(
        min_urls, math.ceil(min_support * urls.where("blocked = 1").count())
    )

    tokens = urls.select(
        "*", F.lit(1).alias("urls"), F.explode(url_tokens("url")).alias("token")
    )
    frequent_tokens = _sum_url_counts(tokens, "token").where(
        F.col("blocked") >= min_count
    )
    frequent_tokens = materialize(
        frequent_tokens.select("token", F.col("urls").alias("reach"))
    )
    baskets = materialize(
        lookup_join(tokens, frequent_tokens, ["token"], "inner", "url")
        .groupBy("url", "blocked", "urls")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .drop("url")
    )
    support_filter = partial(
        _filter_by_support, baskets=baskets, frequent=frequent_tokens, needed=min_count
    )
    blocked_baskets = baskets.where("blocked = 1").select("tokens")
    is_short = F.size("tokens") <= mined_tokens
    is_confident = F.col("confidence") >= min_confidence
    itemset_dfs = [
        support_filter(
            _find_frequent_itemsets(
                blocked_baskets.where(is_short).toDF("items"), min_count
            )
        ),
        *_grow_itemsets(
            blocked_baskets.where(~is_short).distinct(), support_filter, is_confident
        ),
    ]
    rules = (
        union_by_name(itemset_dfs)
        .where(is_confident)
        .select("items", "anchor", "blocked", "confidence")
    )
    rules = materialize(rules.distinct())
    subset_matches = _join_matching_rules(
        rules.select(F.col("items").alias("tokens")), rules
    )
    redundant_rules = subset_matches.where("items != tokens").select(
        F.col("tokens").alias("items")
    )
    return rules.join(redundant_rules, "items", "left_anti")


def classify_urls(site_verdicts: DataFrame, block_rules: DataFrame) -> DataFrame:
    """Fill null verdicts from `apply_site_rules`: block if a mined rule matches, otherwise allow.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and, for URLs blocked by mined rules, the
    highest-confidence `mined_rule`. A null URL or one without `://` has an empty host and path and
    is allowed. Duplicate rows and null IDs are preserved; empty input produces empty output.
    """
    unmatched_urls = site_verdicts.where("rule IS NULL").select("url").distinct()
    rule_priority = F.struct("confidence", "blocked", "items")
    blocked_urls = (
        _join_matching_rules(
            unmatched_urls.withColumn("tokens", url_tokens("url")), block_rules
        )
        .groupBy("url")
        .agg(F.array_join(F.max_by("items", rule_priority), " ").alias("mined_rule"))
    )
    mined_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("verdict", mined_verdict).alias("verdict")
    joined = lookup_join(site_verdicts, blocked_urls, ["url"], "left", "page_id")
    return joined.select("page_id", "host", "path", "rule", verdict, "mined_rule")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _find_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return the itemsets that occur in at least `needed` baskets, as sorted `items` arrays."""
    # Subtract 0.5 because FP-growth rounds minSupport * row count up to an integer.
    min_support = (needed - 0.5) / max(baskets.count(), needed)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.select(F.sort_array("items").alias("items"))


def _grow_itemsets(
    baskets: DataFrame,
    support_filter: Callable[[DataFrame], DataFrame],
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets level by level, including every minimal confident one in `baskets`.

    An itemset is extended only if it is below the confidence threshold and matches fewer allowed
    URLs than each of its proper subsets. A token that excludes no allowed URL cannot raise the
    confidence of any superset.
    """
    allowed_count = (F.col("urls") - F.col("blocked")).alias("allowed")
    distinct_tokens = baskets.select(F.explode("tokens").alias("token")).distinct()
    candidates = distinct_tokens.select(
        F.array("token").alias("items"), F.lit(math.inf).alias("to_beat")
    )
    while not candidates.isEmpty():
        frequent_itemsets = materialize(support_filter(candidates))
        yield frequent_itemsets
        extendable = frequent_itemsets.where(
            ~is_confident & (allowed_count < F.col("to_beat"))
        )
        candidates = materialize(
            _join_matching_rules(
                baskets, extendable.select("items", "anchor", allowed_count)
            )
            .select(
                "items",
                "allowed",
                F.explode(F.array_except("tokens", "items")).alias("token"),
            )
            .distinct()
            .groupBy(
                F.sort_array(F.array_append("items", F.col("token"))).alias("items")
            )
            .agg(F.min("allowed").alias("to_beat"), F.count("*").alias("growing_parts"))
            .where(F.col("growing_parts") == F.size("items"))
            .drop("growing_parts")
        )


def _filter_by_support(
    sets: DataFrame, baskets: DataFrame, frequent: DataFrame, needed: int
) -> DataFrame:
    """Keep itemsets in at least `needed` blocked baskets, adding anchor, counts and confidence."""
    anchored = (
        sets.withColumn("token", F.explode("items"))
        .join(frequent, "token")
        .groupBy(sets.columns)
        .agg(F.min_by("token", F.struct("reach", "token")).alias("anchor"))
    )
    return (
        _sum_url_counts(
            _join_matching_rules(_sum_url_counts(baskets, "tokens"), anchored),
            *anchored.columns,
        )
        .where(F.col("blocked") >= needed)
        .withColumn("confidence", F.col("blocked") / F.col("urls"))
    )


def _sum_url_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `items` are a subset of the row's `tokens`."""
    exploded = df.withColumn("anchor", F.explode("tokens"))
    candidates = lookup_join(exploded, rules, ["anchor"], "inner", "tokens")
    return candidates.where(F.size(F.array_except("items", "tokens")) == 0)
