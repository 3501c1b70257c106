import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_df, make_arrow_table
from tests.support import assert_rows
from weighbridge.llm.queries import SITE_RULES, page_url_verdicts
from weighbridge.llm.url_filter import classify_urls, mine_block_rules

HOSTS = ("casino", "free", "news", "shop")
PATHS = ("pills", "books", "maps")


def is_unwanted(host, path):
    return host == "casino" or (host, path) == ("free", "pills")


@pytest.fixture(scope="module")
def examples():
    """Return synthetic (host, path, label) examples with 5% label noise."""
    rng = random.Random(2)
    pairs = [(rng.choice(HOSTS), rng.choice(PATHS)) for _ in range(600)]
    return [(*pair, is_unwanted(*pair) != (rng.random() < 0.05)) for pair in pairs]


@pytest.fixture(scope="module")
def rules(spark, examples):
    rows = [
        (f"http://{host}.test/{path}/{i}", blocked)
        for i, (host, path, blocked) in enumerate(examples)
    ]
    ignored_rows = [rows[0]] * 300 + [(None, True), ("http://news.test/", None)]
    return mine_block_rules(
        spark.createDataFrame(rows + ignored_rows, "url string, blocked boolean")
    )


def brute_force_minimal_rules(baskets, significance=0.05):
    """Return (tokens, confidence, support) for each minimal rule by enumerating all itemsets."""
    tokens = sorted(set().union(*(basket for basket, _ in baskets)))
    minimal_rules = []
    n_frequent = sum(
        sum(blocked for basket, blocked in baskets if token in basket) >= 5
        for token in tokens
    )
    base_rate = sum(blocked for _, blocked in baskets) / len(baskets)

    def likelihood_ratio(labels):
        block_rate = sum(labels) / len(labels)
        return math.prod(
            base_rate / block_rate if label else (1 - base_rate) / (1 - block_rate)
            for label in labels
        )

    for size in range(1, len(tokens) + 1):
        for itemset in map(set, itertools.combinations(tokens, size)):
            labels = [blocked for basket, blocked in baskets if itemset <= basket]
            meets_thresholds = sum(labels) >= 5 and sum(labels) / len(labels) >= 0.8
            if meets_thresholds and size > 1 and significance:
                meets_thresholds = (
                    likelihood_ratio(labels) <= significance / n_frequent**size
                )
            if meets_thresholds and not any(
                set(rule[0]) < itemset for rule in minimal_rules
            ):
                minimal_rules.append(
                    (
                        sorted(itemset),
                        sum(labels) / len(labels),
                        sum(labels) / len(baskets),
                    )
                )
    return minimal_rules


def test_mined_rules_match_brute_force_minimal_rules(rules, examples):
    expected = brute_force_minimal_rules(
        [
            ({f"host:{host}", "host:test", f"path:{path}"}, blocked)
            for host, path, blocked in examples
        ]
    )
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]
    assert_rows(rules.drop("token"), expected)


@pytest.mark.parametrize(
    "tree_tokens, significance", [(0, None), (5, None), (12, None), (3, 0.05)]
)
def test_rules_are_independent_of_pattern_base_splitting(
    spark, tree_tokens, significance
):
    rng = random.Random(4)
    paths = [{word for word in "abcdefg" if rng.random() < 0.6} for _ in range(300)]
    labels = [
        ({"a", "b", "c"} <= path or {"d", "e"} <= path) != (rng.random() < 0.1)
        for path in paths
    ]
    baskets = [
        ({"host:test", *(f"path:{word}" for word in path)}, blocked)
        for path, blocked in zip(paths, labels)
    ]
    expected = brute_force_minimal_rules(baskets, significance)
    assert {2, 3} <= {len(rule[0]) for rule in expected}
    urls = [f"http://test/{'/'.join(sorted(path))}/{i}" for i, path in enumerate(paths)]
    labelled_df = spark.createDataFrame(
        list(zip(urls, labels)), "url string, blocked boolean"
    )
    rules_df = mine_block_rules(
        labelled_df, significance=significance, tree_tokens=tree_tokens
    ).drop("token")
    assert sorted(map(tuple, rules_df.collect())) == sorted(expected)


def test_mined_rules_classify_unseen_urls(spark, either_scale, rules):
    pairs = list(itertools.product(HOSTS, PATHS))
    urls = [
        f"https://m.{host.upper()}.example/x/{path}?q=casino" for host, path in pairs
    ]
    verdicts = classify_urls(
        make_df(spark, enumerate(urls), "pages"), [], rules
    ).select("page_id", "verdict")
    assert_rows(
        verdicts,
        [
            (i, "block" if is_unwanted(*pair) else "allow")
            for i, pair in enumerate(pairs)
        ],
    )


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, rules):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        "http://casino.org/de/#a": ("casino.org", "/de/", None, "block"),
        "casino.example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = classify_urls(
        make_df(spark, [(None, url) for url in cases] * 2, "pages"), SITE_RULES, rules
    )
    assert_rows(
        verdicts.select("url", "host", "path", "rule", "verdict"),
        [(url, *cases[url]) for url in cases] * 2,
    )


@pytest.mark.parametrize(("blocked", "n_rules"), [("true", 66), ("id % 2 = 0", 0)])
def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(
    spark, blocked, n_rules
):
    path = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    labelled_df = spark.range(50).selectExpr(
        f"concat('http://spam.test/{path}/', id) AS url", f"{blocked} AS blocked"
    )
    assert [
        len(rule.rule_tokens) for rule in mine_block_rules(labelled_df).collect()
    ] == [1] * n_rules


def test_mines_only_true_rule_from_long_urls_with_noisy_labels(spark):
    rng = random.Random(5)
    words = ["".join(pair) for pair in itertools.product("abcde", "uvwxyz")]
    paths = [rng.sample(words, 18) for _ in range(1000)]
    labels = [{"au", "bv", "cw"} <= set(path) or rng.random() < 0.35 for path in paths]
    rows = [
        (f"http://a.test/{'/'.join(path)}", label) for path, label in zip(paths, labels)
    ]
    rules = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean"), min_confidence=0.97
    )
    assert [rule.rule_tokens for rule in rules.collect()] == [
        ["path:au", "path:bv", "path:cw"]
    ]


def test_rule_mined_from_labelled_documents_blocks_unlabelled_pages(spark, tmp_path):
    hosts = ["casino", "news"] * 10
    pages = [
        (i, f"http://{host}.example.com/en/{i}{['', '/', '.html'][i % 3]}")
        for i, host in enumerate(hosts)
    ]
    labels = [(i, 1, 0) for i in range(12)] + [
        (i, i % 4 // 2, i % 4 // 2) for i in range(0, 12, 2)
    ]
    for name, rows in {"pages": pages, "labels": labels}.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    verdicts = page_url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict", "rule_tokens"
    )
    expected_by_host = {"casino": ("block", ["host:casino"]), "news": ("allow", None)}
    assert_rows(
        verdicts, [(i, None, *expected_by_host[host]) for i, host in enumerate(hosts)]
    )
