"""Scan for credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query over trigrams. The postings of those trigrams are
intersected to find candidate texts, and the regex runs only on those candidates.
A rule with no required trigrams falls back to a full scan.
"""

from __future__ import annotations

import json
import operator
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.expressions import let, find_pattern_matches, record, text_or_empty
from weighbridge.llm.trigram_query import Clause, Term, build_trigram_query
from weighbridge.operators.joins import lookup_join
from weighbridge.validation import require_columns

_CHUNK_BYTES = 4096
_TERMS_PER_MASK = 63


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose matches are reported if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of some widely used credentials.
RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from ``trigram`` (three UTF-8 bytes) to the ``text_key`` of each text containing it.

    Texts are keyed by hash, so duplicates share postings and a collision only adds a candidate.
    If ``trigrams`` (ASCII only) is given, each text yields one row per listed trigram it contains.
    Otherwise it yields one row per position; to scan a corpus with changing rules, save the distinct
    rows and pass them to :func:`find_secrets`.
    """

    def split_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data) + 1, F.lit(_CHUNK_BYTES))
        return F.transform(
            starts, lambda start: data.substr(start, F.lit(_CHUNK_BYTES + 2))
        )

    text = text_or_empty("text")
    if trigrams is not None:
        # A prefilter of three character classes rejects most positions before the alternation is tried.
        pattern = f"(?={''.join(map(_build_character_class, zip(*trigrams)))})(?=({_build_alternation(trigrams)}))"
        matched_trigrams = F.array_distinct(
            F.regexp_extract_all(text, F.lit(pattern), 1)
        ).cast("array<binary>")
        # explode_outer stops Spark from running the regex a second time to filter out empty arrays.
        trigrams_df = docs.select(
            F.xxhash64(text).alias("text_key"), matched_trigrams.alias("held")
        )
        return trigrams_df.selectExpr(
            "explode_outer(held) AS trigram", "text_key"
        ).dropna()
    return (
        docs.select(
            F.xxhash64(text).alias("text_key"),
            F.explode(let(text.cast("binary"), split_chunks)).alias("stretch"),
        )
        .filter("length(stretch) >= 3")
        .selectExpr(
            "text_key", "stretch", "explode(sequence(1, length(stretch) - 2)) AS start"
        )
        .selectExpr("substring(stretch, start, 3) AS trigram", "text_key")
    )


def find_candidate_texts(
    postings: DataFrame, queries: Sequence[frozenset[Clause]]
) -> DataFrame:
    """Return each ``text_key`` that satisfies any query, with ``satisfied``, an array of one flag per query.

    Postings for unrelated trigrams are dropped map-side, and the rest are aggregated into bitmasks
    with one bit per term, so at most one small row per text is shuffled.
    """
    terms = sorted(
        {term for query in queries for clause in query for term in clause}, key=sorted
    )
    bits = {
        term: (f"mask{i // _TERMS_PER_MASK}", 1 << i % _TERMS_PER_MASK)
        for i, term in enumerate(terms)
    }
    masks = sorted({mask for mask, _ in bits.values()})

    def build_masks(term_subset: Sequence[Term]) -> dict[str, int]:
        return {
            mask: sum(bits[term][1] for term in term_subset if bits[term][0] == mask)
            for mask in masks
        }

    def clause_to_sql(clause: Clause) -> str:
        return " AND ".join(
            f"({mask} & {value}L) = {value}L"
            for mask, value in build_masks(clause).items()
            if value
        )

    terms_by_trigram = defaultdict(list)
    for term in terms:
        for trigram in sorted(term):
            terms_by_trigram[trigram].append(term)
    rows = json.dumps(
        [
            {"trigram": trigram, **build_masks(term_subset)}
            for trigram, term_subset in terms_by_trigram.items()
        ]
    )
    row_type = (
        f"array<struct<trigram string, {', '.join(f'{mask} long' for mask in masks)}>>"
    )
    # Safe to broadcast: the lookup table's size depends only on the rules.
    lookup_df = postings.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows), row_type))
    )
    predicates = [
        F.expr(" OR ".join(sorted(map(clause_to_sql, query)))) for query in queries
    ]
    return (
        postings.join(
            F.broadcast(
                lookup_df.withColumn("trigram", F.col("trigram").cast("binary"))
            ),
            "trigram",
        )
        .groupBy("text_key")
        .agg(*(F.bit_or(mask).alias(mask) for mask in masks))
        .filter(reduce(operator.or_, predicates))
        .select("text_key", F.array(*predicates).alias("satisfied"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans`` for each row. Spans are full matches, sorted by start, then rule.

    Matches of the same rule never overlap; matches of different rules may. Null or empty text has no
    matches, and long texts are not truncated. Duplicate rows are preserved, and extra columns are
    ignored. ``postings`` is an optional precomputed index that must cover ``docs``.
    """
    require_columns(docs, ["doc_id", "text"])
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    text = text_or_empty("text")
    texts = docs.select("doc_id", "text", F.xxhash64(text).alias("text_key"))
    if queries:
        trigrams = {
            trigram
            for query in queries.values()
            for clause in query
            for term in clause
            for trigram in term
        }
        postings = build_trigram_index(docs, trigrams) if postings is None else postings
        candidates = find_candidate_texts(postings, list(queries.values()))
        texts = lookup_join(texts, candidates, ["text_key"], spread_by=["doc_id"])
    is_candidate = {rule: F.col("satisfied")[i] for i, rule in enumerate(queries)}
    matches = [
        _find_rule_matches(text, rule, rank, is_candidate.get(rule, F.lit(True)))
        for rank, rule in enumerate(rules)
    ]
    spans = F.transform(
        F.sort_array(F.concat(*matches)),
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    return texts.select("doc_id", "text", spans.alias("spans"))


def _build_character_class(characters: Collection[str]) -> str:
    return f"[{''.join(map(re.escape, sorted(set(characters))))}]"


def _build_alternation(strings: Collection[str]) -> str:
    """Build a regex for equal-length strings, merging first characters with the same suffixes into one branch."""
    if "" in strings:
        return ""
    branches = defaultdict(set)
    for prefix in sorted({string[0] for string in strings}):
        branches[
            _build_alternation(
                [string[1:] for string in strings if string[0] == prefix]
            )
        ].add(prefix)
    return f"(?:{'|'.join(_build_character_class(prefixes) + suffix for suffix, prefixes in branches.items()) or '(?!)'})"


def _find_rule_matches(
    text: Column, rule: SecretRule, rank: int, is_candidate: Column
) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = find_pattern_matches(text, rule.pattern, is_candidate)
    if rule.min_length:
        matches = F.filter(matches, meets_min_length)
    return F.transform(
        matches,
        lambda match: record(
            start=match["start"], rank=rank, end=match["end"], kind=rule.kind
        ),
    )
