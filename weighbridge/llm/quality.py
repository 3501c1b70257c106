"""Filter low-quality documents with two heuristic rules, then robust multivariate outlier detection.

Feature distributions vary by language and source, so each group is scored against its own minimum
covariance determinant (MCD) estimate, which is robust to outliers within the group. The fewer documents
a source has, the more its estimate is shrunk towards the language estimate, which is in turn shrunk
towards the corpus estimate. Statistics of short texts are noisy, so each distance accounts for the
text's own sampling variance.

Texts are read once; only their statistics are stored and shuffled.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import sql_array, sql_double
from weighbridge.llm.batches import map_texts, to_struct_array
from weighbridge.llm.outliers import (
    chi_squared_quantile,
    fit_mcd,
    noisy_distance,
    shrink_estimate,
)
from weighbridge.operators.joins import lookup_join
from weighbridge.validation import require_columns
from weighbridge.workspace import store

WINDOW_WORDS = 5

# Byte values counted by each statistic. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_non_letters": bytes(
        byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha()
    ),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)
_WORD_COUNT_FIELDS = ("n_words", "n_lines", "n_dup_lines", "n_repeat_words")
_STATISTICS_TYPE = pa.struct(
    (name, pa.int64()) for name in (*_WORD_COUNT_FIELDS, *_BYTE_CLASSES)
)

# Maps each feature to its sampling variance. The square root of a proportion of n items has variance b / 4n
# if occurrences come in bursts of b, like the digits of a number. The added constants smooth very short texts.
FEATURES = {
    "ln((word_chars + 50) / (n_words + 10))": "1 / (4 * (n_words + 10))",
    "sqrt(n_symbols / (word_chars + 100))": "2 / (4 * (word_chars + 100))",
    "sqrt(n_capitals / (word_chars + 100))": "4 / (4 * (word_chars + 100))",
    "sqrt(n_non_letters / (word_chars + 100))": "8 / (4 * (word_chars + 100))",
    "sqrt(n_dup_lines / (n_lines + 3))": "1 / (4 * (n_lines + 3))",
    "sqrt(n_repeat_words / (n_words + 10))": f"{2 * WINDOW_WORDS} / (4 * (n_words + 10))",
}
_GROUP_COLUMNS = ["lang", "source"]
# A document's stratum keys, as JSON arrays of labels: corpus, language, and (language, source).
_STRATA = ("'[]'", "to_json(array(lang))", "to_json(array(lang, source))")


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all zero for null or empty text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line.
    - ``n_repeat_words``: words inside any five-word window that occurs more than once.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (ASCII) and ``n_non_letters`` (visible ASCII).
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            _STATISTICS_TYPE,
            *np.array([_compute_statistics(text) for text in texts.to_pylist()]).T,
        )

    return map_texts(text, compute_batch, _STATISTICS_TYPE)


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    tail_probability: float = 1e-6,
    center_docs: float = 6,
    covariance_docs: float = 12,
    ridge: float = 0.01,
) -> DataFrame:
    """Return ``doc_id``, :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many repeated
    words. The rest are kept unless their Mahalanobis ``distance`` has a p-value below ``tail_probability``
    under a normal distribution. Each of them gets a distance, regardless of group size.

    Estimates are fitted on all documents that pass the heuristic rules, after deduplication; duplicate
    rows are preserved in the output. Null is treated as a regular language or source value. A group's
    own center has a weight of 0.5 at ``center_docs`` documents, and its covariance at ``covariance_docs``.
    ``ridge`` is the fraction of a feature's corpus-wide variance added to every text's noise, regardless
    of length. Texts are not truncated, and extra columns are ignored.
    """
    require_columns(docs, ["doc_id", "text", *_GROUP_COLUMNS])
    group_cols = (F.col(name).cast("string").alias(name) for name in _GROUP_COLUMNS)
    counts_df = store(
        docs.select("doc_id", *group_cols, text_statistics("text").alias("counts"))
    )
    features_df = counts_df.selectExpr(
        "doc_id", *_GROUP_COLUMNS, "counts.*"
    ).selectExpr(
        "*",
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
        f"{sql_array(FEATURES)} AS x",
        f"{sql_array(FEATURES.values())} AS noise",
    )

    dims = range(len(FEATURES))
    training_df = store(
        features_df.filter("NOT base_failed")
        .select(*_GROUP_COLUMNS, "x", "noise")
        .distinct()
    )
    noise_floors, typical_noise = training_df.selectExpr(
        sql_array(f"coalesce({sql_double(ridge)} * var_pop(x[{i}]), 0)" for i in dims),
        sql_array(f"coalesce(exp(avg(ln(noise[{i}]))), 1)" for i in dims),
    ).first()
    scales = np.sqrt(np.add(noise_floors, typical_noise), dtype=np.float32)
    x = F.expr(sql_array(f"x[{i}] / {sql_double(scales[i])}" for i in dims))
    noise = sql_array(
        f"(noise[{i}] + {sql_double(noise_floors[i])}) / {sql_double(scales[i] ** 2)}"
        for i in dims
    )

    estimates = _fit_group_estimates(
        training_df.withColumn("x", x), center_docs, covariance_docs
    )
    cutoff = chi_squared_quantile(1 - tail_probability, len(FEATURES)) ** 0.5
    return (
        lookup_join(
            features_df.withColumns({"x": x, "noise": F.expr(noise)}),
            estimates,
            _GROUP_COLUMNS,
            spread_by=["doc_id"],
        )
        .select(
            "doc_id",
            *_STATISTICS_TYPE.names,
            "base_failed",
            noisy_distance("x", "noise", "estimate").alias("distance"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
    )


def _fit_group_estimates(
    points: DataFrame, center_docs: float, covariance_docs: float
) -> DataFrame:
    """Return an ``estimate`` per language and source. Strata at all three levels are fitted together."""
    fitted = fit_mcd(
        points.selectExpr(f"explode({sql_array(_STRATA)}) AS stratum", "x"),
        len(FEATURES),
    )
    estimates = fitted.df.selectExpr(
        "from_json(stratum, 'array<string>') AS labels",
        "struct(n, center, covariance) AS own",
    )
    corpus, languages, sources = (
        estimates.filter(F.size("labels") == depth) for depth in range(len(_STRATA))
    )
    shrunk_estimate = shrink_estimate("own", "wider", center_docs, covariance_docs)
    languages = languages.withColumn("wider", corpus.select("own").scalar())
    languages = languages.select(
        F.col("labels")[0].alias("lang"), shrunk_estimate.alias("wider")
    )
    sources = sources.selectExpr("labels[0] AS lang", "labels[1] AS source", "own")
    # The language rows are a subset of the fitted rows, so reuse the measured size as an upper bound.
    with_language = lookup_join(
        sources, fitted._replace(df=languages), ["lang"], spread_by=["source"]
    )
    return with_language.select(*_GROUP_COLUMNS, shrunk_estimate.alias("estimate"))


def _compute_statistics(text: bytes) -> list[int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *byte_counts.tolist(),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS))),
        )
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    occurrences = np.fromiter(
        map(Counter(ngrams).__getitem__, ngrams), np.int64, len(ngrams)
    )
    return WINDOW_WORDS + int(
        np.minimum(np.diff(np.flatnonzero(occurrences > 1)), WINDOW_WORDS).sum()
    )
