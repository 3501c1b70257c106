import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_df_from_texts, generate_text
from tests.support import assert_matches_sql, assert_rows, settings
from weighbridge.llm import lexical_search
from weighbridge.llm.lexical_search import (
    Bm25,
    Postings,
    build_inverted_index,
    rank_documents,
    score_top_k_candidates,
)
from weighbridge.llm.queries import benchmark_rankings


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(docs, queries, k, k1=8, b=75):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    query_terms = defaultdict(Counter)
    for item_id, text in set(queries):
        query_terms[item_id] += count_terms(text)

    def score(query, tf):
        length_norm = 100 - b + b * tf.total() * len(docs) // n_terms
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in query.elements()
            if t in tf
        )

    for item_id, query in query_terms.items():
        ranked = sorted(
            (-score(query, terms), doc_id is None, doc_id) for doc_id, terms in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        )


def test_benchmark_rankings_match_reference_sql(spark, data):
    assert_matches_sql(benchmark_rankings(spark, data), benchmark_rankings, data)


@pytest.mark.parametrize(
    "shard_bytes, k, bm25", [(16 << 20, 10, (8, 75)), (3000, 3, (12, 100))]
)
def test_edge_cases_and_ties_match_brute_force_for_any_shard_size(
    spark, either_scale, monkeypatch, shard_bytes, k, bm25
):
    monkeypatch.setattr(lexical_search, "_QUERY_TERMS_PER_BLOCK", shard_bytes // 10)
    docs = [(500 - i, generate_text(i if i % 3 else 0, 40)) for i in range(240)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "One"),
        (20, generate_text(20, 100_000)),
        (21, "éà a_b-c 1x² K"),
    ]
    queries = [(i, generate_text(i, 12)) for i in range(15)] + [
        (20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    queries += [
        (None, "ONE two"),
        (1, generate_text(1, 12)),
        (2, "same"),
        (40, "unheard"),
    ]
    queries += [(41, "ÉÀ B 1X² k"), (42, generate_text(7, 900))]
    colliding_cols = {
        name: F.lit("extra")
        for name in ("term", "shard", "block", "score", "rank", "docs", "df", "n")
    }
    index = build_inverted_index(
        make_df(spark, docs).withColumns(colliding_cols).repartition(3), shard_bytes
    )
    actual = rank_documents(
        index,
        make_df(spark, queries, "benchmark").withColumns(colliding_cols),
        k,
        Bm25(*bm25),
    )
    assert_rows(actual, brute_force_bm25(docs, queries, k, *bm25))


def test_zero_idf_term_returns_no_results(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id = 7, 'all rare', 'all') AS text"
    )
    actual = rank_documents(
        build_inverted_index(docs),
        make_df_from_texts(spark, ["all", "all rare"], "benchmark"),
    )
    assert [row[:3] for row in actual.collect()] == [(1, 1, 7)]


@pytest.mark.parametrize(
    "texts, queries",
    [([], ["a"]), ([None, "?"], ["a"]), (["a"], []), (["a"], [None, "b"])],
)
def test_empty_or_unmatched_input_returns_no_results(spark, texts, queries):
    assert (
        rank_documents(
            build_inverted_index(make_df_from_texts(spark, texts)),
            make_df_from_texts(spark, queries, "benchmark"),
        ).collect()
        == []
    )


def test_frequent_term_is_probed_only_for_remaining_candidates():
    class LookupSpy:
        def take(self, indices, mode):
            probed.extend(indices.tolist())
            return np.full(len(indices), 5)

    probed = []
    rare = Postings(np.array([3, 40, 77, 90]), np.array([100, 96, 95, 10]), 100)
    docs, scores = score_top_k_candidates(
        [rare, Postings(np.arange(1000), LookupSpy(), 5)], [1, 1], n_docs=1000, k=2
    )
    assert (
        probed == [3, 40, 77]
        and docs.tolist() == [3, 40]
        and scores.tolist() == [105, 101]
    )


def test_document_that_can_still_tie_is_not_pruned():
    postings = [
        Postings(np.array([5]), np.array([7]), 7),
        Postings(np.array([0, 1]), np.array([7, 2]), 7),
    ]
    docs, scores = score_top_k_candidates(postings, [1, 1], n_docs=6, k=1)
    assert docs.tolist() == [0, 5] and scores.tolist() == [7, 7]


def test_score_floor_prunes_candidates_but_keeps_ties():
    postings = [
        Postings(np.array([2, 5]), np.array([9, 6]), 9),
        Postings(np.arange(8), np.full(8, 3), 3),
    ]
    candidates = [
        score_top_k_candidates(postings, [1, 1], n_docs=8, k=4, floor=floor)[0].tolist()
        for floor in (1, 9, 12, 13)
    ]
    assert candidates == [list(range(8)), [2, 5], [2], []]


def test_single_task_maintains_top_k_across_shards_and_batches(spark):
    # A third of the texts are duplicates, and later duplicates have smaller ids.
    docs = [
        (900 - i if i % 50 else None, generate_text(i if i % 3 else 0, 30))
        for i in range(600)
    ]
    queries = [(i, generate_text(i, 8)) for i in range(12)]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        actual = rank_documents(
            build_inverted_index(make_df(spark, docs), 2000),
            make_df(spark, queries, "benchmark"),
            k=5,
        )
        assert_rows(actual, brute_force_bm25(docs, queries, 5))
