import random
import re
from collections import Counter
from itertools import combinations

import pytest

from loadloom.llm.queries import URL_RULES, read_table, url_verdicts
from loadloom.llm.url_filter import (
    apply_rules,
    filter_urls,
    mine_validated_rules,
    mine_rules,
)
from tests.llm.corpus import collect_by_id, sort_rows, with_conflicting_columns

# All URLs in this file are synthetic.
CASES = [
    ("https://a.com/x", "a.com", "/x", "com/", "allow"),
    (
        "https://Blog.EXAMPLE.com/en/1?x=/y#z",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
    ("http://É.net/fr/?next=http://b.com/", "É.net", "/fr/", "net/fr/", "block"),
    ("http://a.com?path=/x", "a.com", "", None, "allow"),
    ("a.com/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://a.org/" + "w/" * 20_000, "a.org", "/" + "w/" * 20_000, None, "allow"),
]
WORD_PATTERN = re.compile(r"[^\W_]+")


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_examples_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


def test_longest_rule_takes_precedence_and_edge_case_urls_are_allowed(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    verdicts_df = filter_urls(
        make_pages_df(spark, [*rows, rows[1], (None, CASES[1][0])]), URL_RULES
    )
    expected = [
        *((page_id, *case) for page_id, case in enumerate(CASES)),
        (1, *CASES[1]),
        (None, *CASES[1]),
    ]
    assert sort_rows(
        verdicts_df.drop("mined_rule", "confidence").collect()
    ) == sort_rows(expected)


def test_block_rule_takes_precedence_on_equal_length(spark):
    matched_df = apply_rules(
        make_pages_df(spark, [(0, "http://a.org/bc")]),
        {"a.org/": "allow", "org/bc": "block"},
    )
    assert matched_df.first().rule == "org/bc"


@pytest.mark.parametrize("max_items", [8, 1])
def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    spark, max_items
):
    rng, rows = random.Random(0), []
    for i in range(400):
        host_words = rng.sample(["free", "bets", "news", "shop", "pills"], 2)
        folder = rng.choice(["en", "buy", "faq"])
        should_block = (
            set(host_words) == {"free", "bets"}
            or "pills" in host_words
            and folder == "buy"
        )
        rows.append(
            (
                f"http://{'-'.join(host_words)}.test/{folder}/{i}",
                should_block != (i % 97 == 0),
            )
        )
    baskets = [
        (
            {f"host:{word}" for word in re.split("[-.]", url.split("/")[2])}
            | {f"path:{url.split('/')[3]}"},
            blocked,
        )
        for url, blocked in rows
    ]
    rule_metrics = {}
    for itemset in {
        frozenset(subset)
        for basket, _ in baskets
        for n in range(1, 5)
        for subset in combinations(basket, n)
    }:
        labels = [blocked for basket, blocked in baskets if itemset <= basket]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.95:
            rule_metrics[itemset] = (
                sum(labels) / sum(blocked for _, blocked in rows),
                sum(labels) / len(labels),
            )
    expected = {
        itemset: metrics
        for itemset, metrics in rule_metrics.items()
        if not any(other < itemset for other in rule_metrics)
    }

    examples_df = make_examples_df(
        spark, [*rows, *rows[:50], (None, True), ("http://free.test/", None)]
    )
    mined_rules_df = mine_rules(examples_df, max_items=max_items)
    assert {
        frozenset(row["items"]): (row.support, row.confidence)
        for row in mined_rules_df.collect()
    } == expected
    unseen_pages = [
        (0, "http://bets.free.org/"),
        (1, "http://free.org/bets"),
        (2, "http://free-bets.com/"),
    ]
    verdicts = collect_by_id(
        filter_urls(make_pages_df(spark, unseen_pages), URL_RULES, mined_rules_df),
        "page_id",
    )
    assert [verdicts[page_id].verdict for page_id in range(3)] == [
        "block",
        "allow",
        "allow",
    ]
    assert verdicts[0].mined_rule == ["host:bets", "host:free"]


def test_duplicate_rows_matching_multiple_mined_rules_do_not_fan_out(spark):
    rules = [(["host:bets"], 0.5, 0.96), (["path:buy"], 0.1, 0.99)]
    mined_rules_df = spark.createDataFrame(
        rules, "items array<string>, support double, confidence double"
    )
    rows = [
        (0, "http://bets.org/buy"),
        (0, "http://bets.org/buy"),
        (None, "http://bets.org/buy"),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), URL_RULES, mined_rules_df
    ).select("page_id", "verdict", "mined_rule")
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        (page_id, "block", ["path:buy"]) for page_id, _ in rows
    )


def test_long_shared_prefix_does_not_cause_candidate_explosion(spark):
    prefix = "/".join(f"folder{i}" for i in range(40))
    rows = [
        (f"http://a.test/{prefix}/{'ads' if n % 2 else 'text'}/{n}", n % 2 == 1)
        for n in range(60)
    ]
    assert [
        row["items"] for row in mine_rules(make_examples_df(spark, rows)).collect()
    ] == [["path:ads"]]


def test_rule_can_include_least_predictive_token_of_long_url(spark):
    folders = [f"folder{i}" for i in range(9)]
    base_url = f"http://hot/{'/'.join(folders)}"
    rows = [
        (f"{base_url}/{'get' if n % 2 else 'read'}/{n}", n % 2 == 1) for n in range(40)
    ]
    rows += [(f"http://calm/get/{n}", False) for n in range(200)]
    mined_rules = {
        frozenset(row["items"]): row[1:]
        for row in mine_rules(make_examples_df(spark, rows)).collect()
    }
    shared_tokens = ["host:hot", *(f"path:{folder}" for folder in folders)]
    assert mined_rules == {
        frozenset([token, "path:get"]): (1.0, 1.0) for token in shared_tokens
    }


def test_validated_rules_require_support_from_multiple_sites(spark):
    rows = [(f"http://m{n % 3}.spam.net:80/fr/{n}", True) for n in range(90)]
    paths = ("free/bets", "free/news", "paid/bets")
    rows += [
        (f"http://site{n % 4}.org/{path}/{n}", path == "free/bets")
        for n in range(100, 112)
        for path in paths
    ]
    (rule,) = mine_validated_rules(make_examples_df(spark, rows)).collect()
    assert sorted(rule["items"]) == ["path:bets", "path:free"]


def parse_url(url):
    host, path, query = re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups()
    return {"host": host.lower(), "path": path, "query": query}


def tokenize_url(url):
    return frozenset(
        f"{name}:{word}"
        for name, part in parse_url(url).items()
        for word in WORD_PATTERN.findall(part.lower())
    )


def expected_rule_verdict(url):
    host, path, _ = parse_url(url).values()
    host_rules = (
        rule for rule in URL_RULES if f".{host}".endswith(f".{rule.split('/')[0]}")
    )
    return URL_RULES.get(
        max(
            (rule for rule in host_rules if path.startswith(rule[rule.index("/") :])),
            key=len,
            default="",
        )
    )


def find_rules_by_brute_force(labels_by_url):
    """Yield the token set of every minimal rule that still holds when its top-supporting site is excluded."""
    rows = [
        (tokenize_url(url), ".".join(parse_url(url)["host"].split(".")[-2:]), blocked)
        for url, blocked in labels_by_url.items()
    ]
    min_count = max(5, sum(labels_by_url.values()) / 100)
    token_counts = Counter(
        token for tokens, _, blocked in rows if blocked for token in tokens
    )
    baskets = {
        frozenset(token for token in tokens if token_counts[token] >= min_count)
        for tokens, _, blocked in rows
        if blocked
    }
    minimal_rules = []
    for size in range(1, 1 + max(map(len, baskets))):
        for itemset in {
            frozenset(subset)
            for basket in baskets
            for subset in combinations(basket, size)
        }:
            matches = [
                (site, blocked) for tokens, site, blocked in rows if itemset <= tokens
            ]
            is_rule = sum(blocked for _, blocked in matches) >= max(
                min_count, 0.95 * len(matches)
            )
            if is_rule and not any(map(itemset.issuperset, minimal_rules)):
                minimal_rules.append(itemset)
                _, top_site = max(
                    (hits, site)
                    for site, hits in Counter(
                        site for site, blocked in matches if blocked
                    ).items()
                )
                other_site_labels = [
                    blocked for site, blocked in matches if site != top_site
                ]
                if sum(other_site_labels) >= max(5, 0.95 * len(other_site_labels)):
                    yield itemset


@pytest.mark.parametrize("own_labels", [False, True])
def test_verdicts_match_brute_force(spark, corpus, own_labels):
    urls = dict(read_table(spark, corpus, "pages").select("page_id", "url").collect())
    labels_by_url = {
        url: expected_rule_verdict(url) == "block"
        for url in urls.values()
        if expected_rule_verdict(url)
    }
    if own_labels:
        labels_by_url = {
            url: {"path:en", "path:html"} <= tokenize_url(url) for url in urls.values()
        }
    rules = list(find_rules_by_brute_force(labels_by_url))
    mined_verdicts = {
        url: "block" if any(map(tokenize_url(url).issuperset, rules)) else "allow"
        for url in urls.values()
    }
    actual = url_verdicts(
        spark,
        corpus,
        make_examples_df(spark, list(labels_by_url.items())) if own_labels else None,
    ).collect()
    expected = {
        page_id: expected_rule_verdict(url) or mined_verdicts[url]
        for page_id, url in urls.items()
    }
    assert {row.page_id: row.verdict for row in actual} == expected
    assert not own_labels or ["path:en", "path:html"] in [
        row.mined_rule for row in actual
    ]


def test_empty_tables_and_examples_with_no_shared_tokens(spark):
    assert filter_urls(make_pages_df(spark, []), URL_RULES).collect() == []
    assert (
        filter_urls(make_pages_df(spark, [(0, "http://a.com/")]), {}).first().verdict
        == "allow"
    )
    assert (
        mine_rules(
            make_examples_df(spark, [(f"http://h{i}", True) for i in range(9)])
        ).collect()
        == []
    )
