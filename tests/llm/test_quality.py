import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_text_column,
    make_df,
    generate_text,
    read_parquet_rows,
    split_words,
)
from weighbridge.llm import quality
from weighbridge.llm.outliers import chi_squared_quantile, fit_mcd, noisy_distance
from weighbridge.llm.quality import evaluate_quality, text_statistics
from weighbridge.llm.queries import document_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(5)
            }
        ),
    ]


def fitted(spark, strata, **options):
    names = [name for name, points in strata.items() for _ in points]
    points_df = spark.createDataFrame(
        pa.table(
            {"stratum": names, "x": np.concatenate(list(strata.values())).tolist()}
        )
    )
    return {row.stratum: row for row in fit_mcd(points_df, 2, **options).df.collect()}


def test_counts_match_reference_implementation(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b\n",
        "b\n",
        "\n",
        "\r\n",
        "é😀|",
        "<#>\t",
        "\u00a0",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
        + [generate_text(0, 30_000) * 2]
    )
    for text, stats in zip(
        texts, evaluate_text_column(spark, texts, text_statistics("text"))
    ):
        assert [stats[name] for name in COUNT_COLUMNS] == reference_counts(text)


def test_mcd_is_robust_to_20_percent_outliers_and_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 240.0], [240.0, 225.0]])
    large = np.vstack(
        [
            rng.multivariate_normal([50, -20], covariance, 8000),
            rng.normal([90, -150], 5, (2000, 2)),
        ]
    )
    small = np.vstack([rng.normal(0, 20, (9, 2)), rng.normal(300, 20, (3, 2))])
    estimates = fitted(
        spark,
        {
            "clean": large[:8000],
            "large": large,
            "small": small,
            "tied": np.ones((40, 2)),
        },
    )

    assert estimates["large"].center == pytest.approx([50, -20], abs=1)
    whitening = np.reshape(estimates["clean"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.1)
    best_subset = min(
        itertools.combinations(small, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates["small"].center == pytest.approx(np.mean(best_subset, axis=0))
    assert (estimates["tied"].center, estimates["tied"].whitening) == (
        [1, 1],
        [1, 0, 0, 1],
    )


def test_chi_squared_quantiles_approximate_reference_values():
    assert [chi_squared_quantile(p, 6) for p in (0.5, 0.975, 0.999)] == pytest.approx(
        [5.348, 14.449, 22.458], rel=0.02
    )


def test_detects_outliers_per_source(spark):
    def generate_delimited_text(seed):
        return generate_text(seed).replace(" ", "|| ")

    rows = [(i, generate_text(i), "en", "stories") for i in range(40)] + [
        (100 + i, generate_delimited_text(i), "en", None) for i in range(40)
    ]
    rows += [
        (200 + i, generate_text(i, lang="de"), "de", f"tiny {i}") for i in range(40)
    ] + [(300, generate_text(0), None, None)]
    rejected = [(-1, generate_delimited_text(50), "en", "stories")] * 100 + [
        (-2, generate_text(50), "en", None),
        (-3, generate_delimited_text(0), "de", "new"),
    ]
    rejected += [
        (-4, None, "en", "stories"),
        (-5, generate_text(0, 9), "en", "stories"),
        (-6, "la " * 50, "en", "stories"),
    ]
    results = evaluate_quality(make_df(spark, rows + rejected)).collect()
    assert len(results) == len(rows + rejected) and all(
        row.kept == (row.doc_id >= 0) for row in results
    )
    assert {row.doc_id for row in results if row.base_failed} == {-4, -5, -6}
    assert all(row.distance is not None for row in results)


def test_rejects_low_quality_text_regardless_of_group_size(spark):
    sizes = (1, 2, 5, 28, 29, 30, 31)
    low_quality_text = generate_text("junk").replace(" ", "|| ")
    rows = [
        (0, generate_text((size, i)), f"language {size}", "web")
        for size in sizes
        for i in range(1, size)
    ]
    results = evaluate_quality(
        make_df(
            spark,
            rows
            + [(size, low_quality_text, f"language {size}", "web") for size in sizes],
        )
    ).collect()
    assert all(
        row.kept == (row.doc_id == 0) and row.distance is not None for row in results
    )
    distances = {row.doc_id: row.distance for row in results}
    assert distances[29] == pytest.approx(distances[30], rel=0.02)


def test_detects_multivariate_outlier_only_with_correlations(spark, monkeypatch):
    def generate_sentences(seed, capitalize_every, period_every):
        words = (
            word if i % capitalize_every else word.title()
            for i, word in enumerate(generate_text(seed, 4000).split())
        )
        return " ".join(
            word + "." * (i % period_every == 0) for i, word in enumerate(words)
        )

    def get_rejected_ids():
        return [
            row.doc_id for row in evaluate_quality(docs).filter("NOT kept").collect()
        ]

    def diagonal_covariance_distance(x, noise, estimate):
        variances = F.transform(
            f"{estimate}.covariance",
            lambda value, i: F.when(i % 7 == 0, value).otherwise(0.0),
        )
        return noisy_distance(
            x, noise, F.col(estimate).withField("covariance", variances)
        )

    # Capitalization and period frequencies vary widely but are correlated, except in the last document.
    rows = [
        (i, generate_sentences(i, 3 + i % 10, 3 + i % 10), "en", "web")
        for i in range(60)
    ]
    docs = make_df(spark, [*rows, (-1, generate_sentences(-1, 4, 11), "en", "web")])
    assert get_rejected_ids() == [-1]
    monkeypatch.setattr(quality, "noisy_distance", diagonal_covariance_distance)
    assert get_rejected_ids() == []


def test_quality_filter_agrees_with_held_out_labels(spark, data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data, "labels")
    }
    base_passed_rows = [
        row for row in document_quality(spark, data).collect() if not row.base_failed
    ]
    high_quality_kept, low_quality_kept = (
        [row.kept for row in base_passed_rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1
