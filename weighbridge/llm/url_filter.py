"""URL allow/block filtering using only built-in Spark functions and Spark's FP-growth.

Hand-written site rules take precedence. Other URLs are blocked if they contain a token itemset that
is frequent in the labelled URLs and predicts a block with high confidence and statistical significance.

FP-growth enumerates every frequent itemset, and their number grows exponentially with the token count.
Its input is therefore pruned of tokens that cannot appear in any further rule. If the transactions are
still too long, they are split into one conditional pattern base per token, as FP-growth does
internally, and each base is pruned in turn.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weighbridge.llm.expressions import ascii_lower, record, text_or_empty
from weighbridge.operators.joins import lookup_join
from weighbridge.session import get_shuffle_partitions
from weighbridge.validation import require_choice, require_columns
from weighbridge.workspace import SizeEstimate, measure, store

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        require_choice("verdict", self.verdict, (ALLOW, BLOCK))

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct alphabetic tokens from the host, path and query, prefixed by component (``host:shop``)."""

    def extract_tokens(prefix: str, group_index: int) -> Column:
        text = ascii_lower(
            F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group_index)
        )
        return F.transform(
            F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0),
            lambda x: F.concat(F.lit(prefix), x),
        )

    return F.array_distinct(
        F.concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    )


def mine_block_rules(
    labelled: DataFrame,
    min_confidence: float = 0.8,
    min_support: float = 0.001,
    min_count: int = 5,
    significance: float | None = 0.05,
    tree_tokens: int = 16,
) -> DataFrame:
    """Mine association rules that predict the boolean ``blocked`` label from the tokens of ``url``.

    A rule must match at least ``min_count`` blocked URLs, making up at least ``min_support`` of all
    labelled URLs. Some itemsets reach high confidence by chance, so a multiple-testing correction is
    applied: with T frequent tokens, the Chernoff bound on the probability of a rule of s > 1 tokens
    under random labels must be at most ``significance`` / T^s. Supersets of shorter rules are dropped.
    Rows with nulls are ignored, rows are deduplicated, and long URLs are never truncated.

    Conditional pattern bases are split until none has a frequent itemset of more than ``tree_tokens``
    tokens. This only affects how the work is partitioned, not which rules are found.

    Returns ``rule_tokens``, ``confidence``, ``support`` and ``token``, the rule's least frequent
    token, which serves as its index key.
    """
    require_columns(labelled, ["url", "blocked"])
    observation = Observation()
    examples = labelled.select("url", "blocked").dropna().distinct()
    examples = store(
        examples.observe(
            observation,
            F.expr("count(1) AS n"),
            F.expr("count_if(blocked) AS n_blocked"),
        )
    )
    n_examples = observation.get["n"]
    n_blocked = observation.get["n_blocked"]
    min_blocked = max(min_count, math.ceil(min_support * n_examples), 1)

    root_exprs = [
        "CAST(array() AS array<string>) AS prefix",
        f"{n_examples - n_blocked}L AS prefix_allowed",
    ]
    tokenized = examples.withColumn("tokens", url_tokens("url"))
    pattern_bases = tokenized.selectExpr(
        "unhex(md5(url)) AS example", "blocked", *root_exprs, "tokens"
    )
    token_counts = measure(_count_prefix_extensions(pattern_bases, min_blocked), store)
    criteria = _RuleCriteria(
        min_blocked,
        min_confidence,
        significance,
        n_blocked / max(n_examples, 1),
        token_counts.n_rows,
    )
    rules = measure(
        reduce(
            DataFrame.union,
            _mine_rules_by_prefix(
                pattern_bases, token_counts.df, criteria, tree_tokens
            ),
        ).select(
            F.sort_array("rule_tokens").alias("rule_tokens"),
            F.expr("n_blocked / n AS confidence"),
            (F.col("n_blocked") / max(n_examples, 1)).alias("support"),
            F.col("rule_tokens")[0].alias("token"),
        )
    )
    subset_matches = _join_matching_rules(
        rules.df.select(F.col("rule_tokens").alias("tokens")), rules
    )
    redundant = (
        subset_matches.filter("rule_tokens != tokens")
        .select(F.col("tokens").alias("rule_tokens"))
        .distinct()
    )
    return rules.df.join(redundant, "rule_tokens", "left_anti")


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each URL, returning ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the name of the longest matching site rule (ties go to the first listed), or null. When
    it is null, the highest-confidence matching mined rule, if any, blocks the URL and is reported in
    ``rule_tokens`` and ``confidence``. A null URL or one without ``://`` has an empty host and
    path and is allowed. URL length is unlimited. Duplicate rows are preserved, and other
    columns are dropped.
    """
    require_columns(pages, ["page_id", "url"])
    parsed = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    dotted_host = F.concat(F.lit("."), "host")
    site_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            record(rule=rule.name, verdict=rule.verdict),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    with_site_rule = parsed.withColumn(
        "site",
        F.coalesce(
            *site_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        ),
    )

    unmatched = with_site_rule.filter("site IS NULL").select(
        "url", url_tokens("url").alias("tokens")
    )
    best_rule = F.max(F.struct("confidence", "rule_tokens")).alias("mined")
    blocked = (
        _join_matching_rules(unmatched, measure(mined_rules))
        .groupBy("url")
        .agg(best_rule)
    )
    verdict = F.coalesce(
        "site.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    )
    return lookup_join(with_site_rule, blocked, ["url"], spread_by=["page_id"]).select(
        *parsed.columns,
        "site.rule",
        verdict.alias("verdict"),
        "mined.rule_tokens",
        "mined.confidence",
    )


@dataclass(frozen=True)
class _RuleCriteria:
    """Support, confidence and significance thresholds that an itemset must meet to become a rule."""

    min_blocked: int
    min_confidence: float
    significance: float | None
    blocked_share: float
    n_tokens: int

    def needed(self, length: int) -> float:
        """Return the minimum number of blocked URLs a rule of this length needs to be significant."""
        if self.significance is None or length < 2:
            return self.min_blocked
        if not 0 < self.blocked_share < 1:
            return math.inf
        return max(
            self.min_blocked,
            math.floor(self._surprise(length) / -math.log(self.blocked_share)),
        )

    def is_rule(self) -> Column:
        """Return whether ``rule_tokens`` meets the thresholds, given ``n`` matching URLs, ``n_blocked`` of them blocked."""
        length = F.size("rule_tokens")
        n_blocked = F.col("n_blocked")
        n = F.col("n")
        is_confident = (n_blocked >= self.min_blocked) & (
            n_blocked / n >= self.min_confidence
        )
        if self.significance is None:
            return is_confident
        outcomes = (n_blocked, self.blocked_share), (
            n - n_blocked,
            1 - self.blocked_share,
        )
        divergence = sum(
            F.coalesce(observed * F.log(F.try_divide(observed, n * prior)), F.lit(0))
            for observed, prior in outcomes
        )
        return is_confident & (
            (length < 2)
            | (
                (n_blocked > n * self.blocked_share)
                & (divergence >= self._surprise(length))
            )
        )

    def _surprise(self, length):
        return length * math.log(max(self.n_tokens, 1)) - math.log(self.significance)


def _mine_rules_by_prefix(
    pattern_bases: DataFrame,
    counts: DataFrame,
    criteria: _RuleCriteria,
    tree_tokens: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``rule_tokens`` (rarest first), ``n_blocked`` and ``n`` that cover all minimal rules.

    ``pattern_bases`` has one row per ``prefix`` and matching ``example``, with the ``tokens`` that can
    extend the prefix.
    """
    for length in itertools.count(1):
        yield counts.filter(criteria.is_rule()).select("rule_tokens", "n_blocked", "n")
        # Prune tokens that exclude no allowed URL, since they cannot improve a longer rule.
        min_blocked = criteria.needed(length + 1)
        candidates = counts.filter("n_allowed < prefix_allowed").filter(
            ~criteria.is_rule() & (F.col("n_blocked") >= min_blocked)
        )
        candidates = measure(
            candidates.select(
                "prefix", "token", F.struct("n", "token", "n_allowed").alias("item")
            )
        )
        if candidates.n_rows < 2:
            return
        occurrences = pattern_bases.select(
            "example", "blocked", "prefix", F.explode("tokens").alias("token")
        )
        baskets = store(
            lookup_join(
                occurrences,
                candidates,
                ["prefix", "token"],
                "inner",
                spread_by=["example"],
            )
            .groupBy("example", "blocked", "prefix")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter("size(items) > 1")
        )
        long_basket_counts = (
            baskets.filter(F.size("items") > tree_tokens).groupBy("prefix").count()
        )
        prefixes_to_split = measure(
            long_basket_counts.filter(F.col("count") >= min_blocked)
        )
        baskets = lookup_join(
            baskets, prefixes_to_split, ["prefix"], spread_by=["example"]
        )
        yield from _mine_fp_growth_rules(
            baskets.filter("count IS NULL"), min_blocked, criteria
        )
        if not prefixes_to_split.n_rows:
            return
        pattern_bases = (
            baskets.filter("count IS NOT NULL")
            .selectExpr(
                "*", "posexplode(slice(items, 1, size(items) - 1)) AS (place, item)"
            )
            .selectExpr(
                "example",
                "blocked",
                "array_append(prefix, item.token) AS prefix",
                "item.n_allowed AS prefix_allowed",
                "slice(items.token, place + 2, size(items)) AS tokens",
            )
        )
        counts = store(_count_prefix_extensions(pattern_bases, min_blocked))


def _count_prefix_extensions(pattern_bases: DataFrame, min_blocked: float) -> DataFrame:
    """Count URLs per prefix and extension token, keeping pairs found in at least ``min_blocked`` blocked URLs."""
    return (
        pattern_bases.select(
            "blocked", "prefix", "prefix_allowed", F.explode("tokens").alias("token")
        )
        .groupBy("prefix", "prefix_allowed", "token")
        .agg(F.expr("count(1) AS n"), F.expr("count_if(blocked) AS n_blocked"))
        .filter(F.col("n_blocked") >= min_blocked)
        .selectExpr(
            "*",
            "n - n_blocked AS n_allowed",
            "array_append(prefix, token) AS rule_tokens",
        )
    )


def _mine_fp_growth_rules(
    baskets: DataFrame, min_blocked: float, criteria: _RuleCriteria
) -> Iterator[DataFrame]:
    """Yield the rules FP-growth finds in each conditional pattern base, or nothing if there are too few baskets.

    All bases are mined in a single run. To keep them separate, each item name encodes the token's
    zero-padded count (so names sort rarest first), then the prefix, then the token.
    """
    item_names_sql = "transform(items, item -> concat_ws(' ', lpad(item.n, 19, '0'), prefix, item.token))"
    label_sql = f"if(blocked, array(concat_ws(' ', '{BLOCK}', prefix)), array())"
    transactions = baskets.selectExpr(f"concat({item_names_sql}, {label_sql}) AS items")
    if (n_transactions := transactions.count()) < min_blocked:
        return
    fp_growth = FPGrowth(
        minSupport=(min_blocked - 0.5) / n_transactions,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    tokens_sql = "transform(names, name -> substring_index(name, ' ', -1))"
    yield store(
        fp_growth.fit(transactions)
        .freqItemsets.selectExpr(
            f"sort_array(filter(items, name -> NOT startswith(name, '{BLOCK}'))) AS names",
            "*",
        )
        .filter("size(names) > 1")
        .groupBy("names")
        .agg(
            F.expr("max(freq) AS n"),
            F.expr("max(if(size(items) > size(names), freq, 0)) AS n_blocked"),
        )
        .selectExpr("*", "split(names[0], ' ') AS words")
        .selectExpr(
            f"concat(slice(words, 2, size(words) - 2), {tokens_sql}) AS rule_tokens",
            "n_blocked",
            "n",
        )
        .filter(criteria.is_rule())
    )


def _join_matching_rules(df: DataFrame, rules: SizeEstimate) -> DataFrame:
    """Join each row to every rule that is a subset of its ``tokens``, using the rule's index token as the join key."""
    exploded = df.withColumn("token", F.explode("tokens"))
    return lookup_join(exploded, rules, ["token"], "inner").filter(
        "size(array_except(rule_tokens, tokens)) = 0"
    )
