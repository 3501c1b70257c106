import math
import random
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_df_from_texts,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows
from weighbridge.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from weighbridge.llm.maxent import FEATURES, MaxEnt
from weighbridge.llm.queries import document_likelihoods


def tokens_of(text):
    return [*split_words(text, lower=True), None]


def reference_unigram_scores(texts, counts):
    divisor = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        yield len(tokens), sum(t in counts for t in tokens), sum(
            math.log10((counts[t] + 1) / divisor) for t in tokens
        )


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    model = MaxEnt.from_frequencies(rng.integers(1, 50, 256), levels=2, hash_bits=6)
    return model._replace(
        weights=rng.normal(0, 0.5, model.weights.shape).astype(np.float32)
    )


def test_conditional_probabilities_sum_to_one(random_model):
    symbols = np.array([[200, 3, 77, last] for last in range(256)]).ravel()
    scores = random_model.log10_probabilities(symbols, np.tile(np.arange(4), 256))
    assert np.sum(10 ** scores[3::4]) == pytest.approx(1, abs=1e-5)
    assert len(set(scores[::4])) == 1


def test_gradient_from_counts_matches_finite_difference(random_model):
    symbols = np.random.default_rng(1).integers(0, 256, 300)
    positions = np.arange(300)
    counts = random_model.empty_counts()
    random_model.add_counts(counts, symbols, positions)
    delta = (
        np.random.default_rng(2)
        .normal(0, 0.003, random_model.weights.shape)
        .astype(np.float32)
    )
    loglik_plus, loglik_minus = (
        random_model._replace(weights=random_model.weights + step)
        .log10_probabilities(symbols, positions)
        .sum()
        for step in (delta, -delta)
    )
    assert (loglik_plus - loglik_minus) * math.log(10) / 2 == pytest.approx(
        np.sum((counts[0] - counts[1]) * delta), 0.01
    )


def test_counts_do_not_overflow_on_long_run_of_one_symbol():
    model = MaxEnt.from_frequencies(np.eye(16)[4], levels=1, hash_bits=4)
    n = 200_000
    counts = model.empty_counts()
    model.add_counts(counts, np.full(n, 4), np.arange(n))
    assert counts[0].max() >= n - 3
    assert counts[1] == pytest.approx(counts[0])


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, data
):
    docs = read_parquet_rows(data)
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out)
        if not is_held_out
        for token in tokens_of(doc["text"])
    )
    unigram_scores = reference_unigram_scores([doc["text"] for doc in docs], counts)
    actual = document_likelihoods(spark, data)
    assert_rows(
        actual.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (doc["doc_id"], is_held_out, counts.total(), *stats)
            for doc, is_held_out, stats in zip(docs, held_out, unigram_scores)
        ],
    )
    assert (
        actual.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


def test_words_outside_broadcast_vocabulary_are_counted_via_join(spark):
    train_texts = [*EDGE_CASE_TEXTS, "w" * 5000, *(generate_text(i) for i in range(20))]
    texts = [*train_texts, "never seen " * 50, generate_text(77, 50_000)]
    model = train_language_model(
        make_df_from_texts(spark, train_texts),
        TrainingConfig(common_words=20, hash_bits=8, n_batches=1),
    )
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    actual = score_documents(
        make_df(spark, [(None, text) for text in texts] * 2), model
    )
    assert_rows(
        actual.select("n_tokens", "n_known", "unigram_score"),
        list(reference_unigram_scores(texts, counts)) * 2,
    )


def test_learns_word_order_and_skip_grams_regardless_of_partitioning(spark):
    rng = random.Random(5)
    word_pairs = [("either", "or"), ("neither", "nor")]
    texts = [
        " ".join(
            f" {rng.choice('abcdefgh')} ".join(rng.choice(word_pairs))
            for _ in range(20)
        )
        for _ in range(60)
    ]
    eval_docs = make_df_from_texts(
        spark, ["either unseen or", "either unseen nor", "or unseen either"]
    )

    def train_and_score(n_partitions):
        docs = make_df_from_texts(spark, texts).repartition(n_partitions)
        model = train_language_model(docs, TrainingConfig(hash_bits=10, n_batches=2))
        return [
            row.score for row in sorted(score_documents(eval_docs, model).collect())
        ]

    correct_score, wrong_pair_score, wrong_order_score = scores = train_and_score(1)
    assert correct_score > max(wrong_pair_score, wrong_order_score) + 0.3
    assert train_and_score(5) == pytest.approx(scores, rel=1e-5)


def reference_log10_probability(maxent, history, symbol):
    """Compute the log10 probability with a hierarchical softmax, one level per digit of the symbol.

    The logits at each level are the bias plus one hashed row of weights per feature.
    """
    levels, _, n_rows, width = maxent.weights.shape

    def hash_to_row(distances, prefix):
        hashed = 0
        for distance in distances:
            hashed = (
                (hashed + (history[-distance] + 1 if distance <= len(history) else 0))
                * 0x9E3779B1
                % 2**32
            )
            hashed ^= hashed >> 15
        return (hashed + prefix) * 0x9E3779B1 % 2**32 * n_rows >> 32

    total = 0.0
    for level in range(levels):
        prefix, digit = divmod(symbol // width ** (levels - 1 - level), width)
        rows = [
            table[hash_to_row(distances, prefix)]
            for table, distances in zip(maxent.weights[level], FEATURES)
        ]
        exp_logits = [
            math.exp(sum(map(float, scores)))
            for scores in zip(maxent.bias[level][prefix], *rows)
        ]
        total += math.log10(exp_logits[digit] / sum(exp_logits))
    return total


def test_scores_match_reference_implementation(spark):
    train_texts = [generate_text(i) for i in range(30)]
    model = train_language_model(
        make_df_from_texts(spark, train_texts),
        TrainingConfig(levels=2, hash_bits=8, n_batches=1),
    )
    counts = Counter(
        (token or "").encode() for text in train_texts for token in tokens_of(text)
    )
    frequent_words = sorted(
        sorted(counts, key=lambda word: (-counts[word], word))[:127]
    )

    def word_to_symbol(word):
        *boundaries, key = (
            token[:8].ljust(8, b"\0") for token in [*frequent_words, word]
        )
        return (
            2 * frequent_words.index(word) + 1
            if word in frequent_words
            else 2 * bisect_left(boundaries, key)
        )

    symbol_counts = Counter(range(0, 256, 2))
    for word, count in counts.items():
        symbol_counts[word_to_symbol(word)] += count + 1

    def score_text(text):
        words = [(token or "").encode() for token in tokens_of(text)]
        symbols = list(map(word_to_symbol, words))
        return sum(
            reference_log10_probability(model.maxent, symbols[:i], symbol)
            + math.log10((counts[word] + 1) / symbol_counts[symbol])
            for i, (word, symbol) in enumerate(zip(words, symbols))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        generate_text("unseen"),
        generate_text("foreign", lang="de"),
    ]
    actual = [
        row.score
        for row in sorted(
            score_documents(make_df_from_texts(spark, texts), model).collect()
        )
    ]
    assert actual == pytest.approx(list(map(score_text, texts)), rel=1e-5)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(
        make_df(spark, []), TrainingConfig(hash_bits=4, n_batches=1)
    )
    (row,) = score_documents(make_df_from_texts(spark, ["two words"]), model).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 0), abs=1e-5)
