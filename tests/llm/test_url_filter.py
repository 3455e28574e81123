"""Tests for URL filtering: site rules on hand-written cases, mined rules against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from subledger.llm import jobs
from subledger.llm.url_filter import apply_site_rules, classify_urls, mine_block_rules
from subledger.operators.rows import from_values
from tests.llm.rows import collect_by_id

CASES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://a.com/fr/?to=http://b.com/de/": ("a.com", "/fr/", "com/fr/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://Ä.com:80/de/": ("Ä.com:80", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, rows):
    schema = "page_id long, url string, rule string"
    return from_values(spark, [(*row, "extra") for row in rows], schema)


def reference_rules(verdict_by_url: dict[str, str], needed: int) -> dict[tuple, int]:
    blocked_counts = Counter()
    total_counts = Counter()
    for url, verdict in verdict_by_url.items():
        host, path = (re.findall(r"\w+", part) for part in url.split("/", 3)[2:])
        tokens = sorted(
            {*(f"host:{word}" for word in host), *(f"path:{word}" for word in path)}
        )
        itemsets = [
            items
            for n in range(1, len(tokens) + 1)
            for items in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == "block" else [])
    candidates = {
        items: n
        for items, n in blocked_counts.items()
        if n >= max(needed, 0.95 * total_counts[items])
    }
    return {
        items: n
        for items, n in candidates.items()
        if not any({*other} < {*items} for other in candidates)
    }


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path, capsys):
    make_pages(spark, list(enumerate(CASES))).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = jobs.url_verdicts(spark, str(tmp_path))
    rows = collect_by_id(verdicts)
    assert {url: rows[page_id][1:5] for page_id, url in enumerate(CASES)} == CASES
    verdicts.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_mines_minimal_high_confidence_rules_that_match_unseen_urls(spark, as_if_large):
    sites = {"free-bets": 1, "free-books": 0, "safe-bets": 0, "casino": 1, "news": 0}
    verdict_by_url = {
        f"http://{site}.{tld}/{topic}/{n}": (
            "block" if is_blocked or tld + topic == "netads" else "allow"
        )
        for site, is_blocked in sites.items()
        for tld in ("com", "net")
        for topic in ("ads", "page")
        for n in range(3)
    }
    rows = [
        *verdict_by_url.items(),
        *verdict_by_url.items(),
        (None, "block"),
        ("http://casino.com/", None),
    ]
    rules = mine_block_rules(
        from_values(spark, rows, "url string, verdict string"), min_urls=6
    )
    assert {
        tuple(row["items"]): row.blocked for row in rules.collect()
    } == reference_rules(verdict_by_url, 6)

    unseen = [
        (1, "http://bets.FREE.io/"),
        (1, "http://bets.FREE.io/"),
        (2, "http://free.io/bets"),
    ]
    unseen += [(3, "http://casino.org/"), (None, "http://casino.io/" + "a/" * 50_000)]
    classified_df = classify_urls(
        apply_site_rules(make_pages(spark, unseen), jobs.SITE_RULES), rules
    )
    assert classified_df.select("page_id", "verdict", "mined_rule").orderBy(
        "page_id"
    ).collect() == [
        (None, "block", "host:casino"),
        *[(1, "block", "host:bets host:free")] * 2,
        (2, "allow", None),
        (3, "allow", None),
    ]


def test_frequent_long_urls_cause_no_itemset_explosion_or_missed_rules(spark):
    spam_words, shared_words = (
        [f"{stem}{n}" for n in range(60)] for stem in ("part", "menu")
    )
    rows = [
        (f"http://spam.com/{'/'.join(spam_words + shared_words)}/{n}", "block")
        for n in range(20)
    ]
    rows += [(f"http://a.com/{'/'.join(shared_words)}/{n}", "allow") for n in range(20)]
    rules = mine_block_rules(
        from_values(spark, rows, "url string, verdict string"), mined_tokens=6
    )
    expected = [["host:spam"], *([f"path:{word}"] for word in sorted(spam_words))]
    assert sorted(row["items"] for row in rules.collect()) == expected


@pytest.mark.parametrize("mined_tokens", [0, 7])
def test_mined_rules_are_independent_of_long_url_threshold(spark, mined_tokens):
    rng, verdict_by_url = random.Random(0), {}
    for n in range(300):
        words = rng.sample("abcdefghi", rng.randint(1, 8))
        is_blocked = {*"abc"} <= {*words} or {*"de"} <= {*words} or rng.random() < 0.1
        verdict_by_url[f"http://site.com/{'/'.join(words)}/{n}"] = (
            "block" if is_blocked else "allow"
        )
    df = from_values(spark, list(verdict_by_url.items()), "url string, verdict string")
    rules = mine_block_rules(df, mined_tokens=mined_tokens).collect()
    expected = reference_rules(verdict_by_url, 10)
    assert {len(items) for items in expected} >= {2, 3, 4}
    assert sorted((tuple(row["items"]), row.blocked) for row in rules) == sorted(
        expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    verdicts = apply_site_rules(make_pages(spark, []), [])
    assert classify_urls(verdicts, mine_block_rules(verdicts)).collect() == []
