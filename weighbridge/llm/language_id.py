"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark aggregates the partial counts. The log-probability
matrix is sparse and bounded in size regardless of the number of languages. It is broadcast so that texts
are scored without a shuffle: each text's bucket counts are computed once and multiplied by the matrix.

Naive Bayes alone would assign any text to some language with near certainty, so the likelihood is also
compared with a random baseline. A text's *gain* is the log-likelihood ratio of its n-grams under uniform
noise plus the language's distribution versus uniform noise alone. The expected gain for each language is
estimated by leave-one-out over its training n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.batches import (
    SPACE,
    normalize_texts,
    map_texts,
    ngram_hashes,
    sizes_to_offsets,
    chunk_texts,
    concat_ranges,
    to_struct_array,
)
from weighbridge.validation import require_columns
from weighbridge.workspace import store

UNDETERMINED = "und"
LONGEST_NGRAM = 4
HASH_BITS = 16  # Per n-gram length.

_N_BUCKETS = LONGEST_NGRAM << HASH_BITS
_DOC_COUNT_BUCKET = _N_BUCKETS  # Reserved bucket for the document count.
_LANGUAGE_BATCH_SIZE = 64
# Nats added to both the observed and expected gain, so that a few letters cannot determine the fit.
_FIT_SMOOTHING = 12.0
# Keeps chunks small enough to pack a text index and a bucket into one 32-bit key.
_CHUNK_BYTES = 250_000
_PREDICTION = pa.struct({"language": pa.string(), "score": pa.float64()})
_MODEL_ROW_SCHEMA = "lang string, n_docs long, floor float, usual_gain array<double>, buckets array<int>, values array<float>"


class LanguageClassifier(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    row_start: (
        np.ndarray
    )  # Per-language CSR offsets into ``buckets`` and ``values`` (their log probabilities).
    buckets: np.ndarray
    values: np.ndarray
    floor: (
        np.ndarray
    )  # Per-language default log probability for buckets that are not stored.
    usual_gain: (
        np.ndarray
    )  # Expected gain per n-gram on held-out text, with shape (n_languages, LONGEST_NGRAM).
    seen: np.ndarray  # Mask of the buckets stored for at least one language.

    def log_probabilities(
        self, languages: np.ndarray, bucket_to_row: np.ndarray
    ) -> np.ndarray:
        """Return a dense submatrix with one row per bucket mapped by ``bucket_to_row`` and one column per language."""
        sizes = self.row_start[languages + 1] - self.row_start[languages]
        indices = concat_ranges(self.row_start[languages], sizes)
        dense = np.tile(self.floor[languages], (bucket_to_row.max() + 2, 1))
        dense[
            bucket_to_row[self.buckets[indices]],
            np.repeat(np.arange(len(languages)), sizes),
        ] = self.values[indices]
        return dense[:-1]


def train_language_classifier(
    docs: DataFrame, smoothing: float = 0.1, model_cells: int = 1 << 22
) -> LanguageClassifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    Any number of languages is supported. The budget of ``model_cells`` eight-byte cells is split evenly
    between them, with at least one each. Each language stores its most frequent buckets, and its
    remaining counts are spread uniformly over the other buckets.
    """
    require_columns(docs, ["text", "lang"])
    text = F.col("text").cast("string")
    labelled = docs.filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    counts = store(
        labelled.select(
            F.col("lang").cast("string").alias("lang"),
            text.cast("binary").alias("text"),
        )
        .mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    languages_per_bucket = counts.groupBy("bucket").count()
    n_seen, n_languages = languages_per_bucket.selectExpr(
        "count(1) - 1", "coalesce(max(count), 1)"
    ).first()

    def build_row(language_counts: pa.Table) -> pa.Table:
        return _build_model_row(
            language_counts, smoothing, n_seen, max(model_cells // n_languages, 1)
        )

    rows = (
        counts.groupBy("lang")
        .applyInArrow(build_row, _MODEL_ROW_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    n_docs = rows["n_docs"].to_numpy()
    buckets = rows["buckets"].combine_chunks()
    return LanguageClassifier(
        languages=rows["lang"].to_pylist(),
        log_prior=np.log(n_docs / n_docs.sum()),
        row_start=sizes_to_offsets(buckets.value_lengths().to_numpy()),
        buckets=buckets.flatten().to_numpy(),
        values=rows["values"].combine_chunks().flatten().to_numpy(),
        floor=rows["floor"].to_numpy(),
        usual_gain=rows["usual_gain"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, LONGEST_NGRAM),
        seen=np.bincount(buckets.flatten().to_numpy(), minlength=_N_BUCKETS) > 0,
    )


def predict_language(text: Column | str, classifier: LanguageClassifier) -> Column:
    """Return a struct of the most likely ``language`` (ties break alphabetically) and a ``score`` from 0 to 1.

    The score is the posterior probability, capped by the lowest ratio of observed to expected gain
    across n-gram lengths. It is therefore low for gibberish and for languages not seen in training.
    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the classifier
    was trained on no data. Texts are never truncated, and the prediction depends only on the text:
    duplicate rows get the same result, and other columns are ignored.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(classifier))
    return map_texts(
        text,
        lambda chunk: _predict(chunk, LanguageClassifier(*broadcast_model.value)),
        _PREDICTION,
        _CHUNK_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    By default, any language seen in training matches. All input columns are preserved, regardless of their names.
    """
    prediction = predict_language("text", classifier)
    matches_language = (
        prediction["score"] > 0
        if languages is None
        else prediction["language"].isin(list(languages))
    )
    return docs.filter(matches_language & (prediction["score"] >= min_score))


def _hash_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and position, and the number of positions per text."""
    padding = LONGEST_NGRAM - 1
    normalized = normalize_texts(texts, "LM", padding)
    buckets = np.stack(
        list(ngram_hashes(np.maximum(normalized.codes, SPACE), LONGEST_NGRAM))
    )
    buckets >>= 32 - HASH_BITS
    buckets += np.arange(0, _N_BUCKETS, 1 << HASH_BITS, dtype=np.uint32)[:, None]
    return buckets, np.diff(normalized.starts)


def _padding_buckets() -> np.ndarray:
    """Return the buckets of the all-space padding n-grams, which are excluded from the counts."""
    return _hash_ngram_buckets(pa.array([b""]))[0][:, 0]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        counts = counts_by_lang.pop(language)
        counts[_padding_buckets()] = 0
        nonzero = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )

    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        indices_by_lang = np.split(
            np.argsort(labels.indices), np.cumsum(np.bincount(labels.indices))
        )
        for language, row_indices in zip(
            labels.dictionary.to_pylist(), indices_by_lang
        ):
            counts = (
                counts_by_lang.pop(language)
                if language in counts_by_lang
                else np.zeros(_N_BUCKETS + 1, np.int64)
            )
            counts[_DOC_COUNT_BUCKET] += len(row_indices)
            for texts in chunk_texts(batch["text"].take(row_indices), _CHUNK_BYTES):
                for buckets in _hash_ngram_buckets(texts)[0]:
                    np.add.at(counts, buckets, 1)
            counts_by_lang[language] = counts
            if len(counts_by_lang) > _LANGUAGE_BATCH_SIZE:
                yield flush(next(iter(counts_by_lang)))
    yield from map(flush, list(counts_by_lang))


def _build_model_row(
    counts: pa.Table, smoothing: float, n_seen: int, n_cells: int
) -> pa.Table:
    counts = counts.sort_by([("n", "descending"), ("bucket", "ascending")])
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    n_docs, bucket, n = (
        n[bucket == _DOC_COUNT_BUCKET],
        bucket[bucket != _DOC_COUNT_BUCKET],
        n[bucket != _DOC_COUNT_BUCKET],
    )
    total = n.sum() + smoothing * n_seen
    floor_count = n[n_cells:].sum() / max(n_seen - n_cells, 1)

    above_cutoff = n - 1 > n[n_cells:].max(initial=0)
    gains = n * _gain((n - 1 - floor_count) * above_cutoff / total)
    gain, n_grams = (
        np.bincount(bucket >> HASH_BITS, weights, LONGEST_NGRAM)
        for weights in (gains, n)
    )
    return pa.table(
        {
            "lang": counts["lang"][:1],
            "n_docs": n_docs,
            "floor": [np.float32(np.log((floor_count + smoothing) / total))],
            "usual_gain": [gain / np.maximum(n_grams, 1)],
            "buckets": [bucket[:n_cells].astype(np.int32)],
            "values": [np.log((n[:n_cells] + smoothing) / total).astype(np.float32)],
        }
    )


def _gain(prob_above_floor: np.ndarray) -> np.ndarray:
    return np.log1p(_N_BUCKETS * prob_above_floor)


def _sparse_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct buckets, their counts, and the start offset of each (text, n-gram length) pair."""
    keys, sizes = _hash_ngram_buckets(texts)
    keys += np.repeat(np.arange(len(texts), dtype=np.uint32) * _N_BUCKETS, sizes)
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys % _N_BUCKETS).astype(np.intp)
    non_padding_mask = np.ones(_N_BUCKETS, np.float32)
    non_padding_mask[_padding_buckets()] = 0
    offsets = np.searchsorted(
        keys >> HASH_BITS, np.arange(len(texts) * LONGEST_NGRAM + 1, dtype=np.uint32)
    )
    return buckets, counts.astype(np.float32) * non_padding_mask.take(buckets), offsets


def _predict(texts: pa.Array, model: LanguageClassifier) -> pa.Array:
    if not model.languages:
        return to_struct_array(
            _PREDICTION, [UNDETERMINED] * len(texts), np.zeros(len(texts))
        )
    buckets, counts, offsets = _sparse_counts(texts)
    active_buckets = np.flatnonzero(np.bincount(buckets))
    bucket_to_row = np.full(_N_BUCKETS, -1, np.int32)
    bucket_to_row[active_buckets] = np.arange(len(active_buckets))
    rows = bucket_to_row.take(buckets)
    spans = [slice(*bounds) for bounds in pairwise(offsets[::LONGEST_NGRAM].tolist())]

    best_lang, running_max, sum_exp = (
        np.zeros(len(texts), int),
        np.full(len(texts), -np.inf),
        np.zeros(len(texts)),
    )
    for start in range(0, len(model.languages), _LANGUAGE_BATCH_SIZE):
        lang_ids = np.arange(
            start, min(start + _LANGUAGE_BATCH_SIZE, len(model.languages))
        )
        matrix = (
            model.log_probabilities(lang_ids, bucket_to_row)
            * model.seen[active_buckets, None]
        )
        log_likelihood = np.array(
            [
                np.einsum("i,ij->j", counts[span], matrix.take(rows[span], axis=0))
                for span in spans
            ]
        )
        # N-grams of different lengths cover the same characters, so average their log-likelihoods.
        log_joint = log_likelihood / LONGEST_NGRAM + model.log_prior[lang_ids]
        new_max = np.maximum(running_max, log_joint.max(axis=1))
        sum_exp = sum_exp * np.exp(running_max - new_max) + np.exp(
            log_joint - new_max[:, None]
        ).sum(axis=1)
        best_lang, running_max = (
            np.where(
                new_max > running_max, start + log_joint.argmax(axis=1), best_lang
            ),
            new_max,
        )

    gains = np.empty(len(counts), np.float32)
    for lang_id in np.unique(best_lang):
        probabilities = np.exp(
            model.log_probabilities(np.array([lang_id]), bucket_to_row).ravel()
        )
        row_gains = _gain(np.maximum(probabilities - np.exp(model.floor[lang_id]), 0))
        for text_idx in np.flatnonzero(best_lang == lang_id).tolist():
            gains[spans[text_idx]] = row_gains.take(rows[spans[text_idx]])
    gain, n_grams = (
        np.add.reduceat(x, offsets[:-1]).reshape(-1, LONGEST_NGRAM)
        for x in (gains * counts, counts)
    )
    fit = (
        (gain + _FIT_SMOOTHING)
        / (n_grams * model.usual_gain[best_lang] + _FIT_SMOOTHING)
    ).min(axis=1)

    has_letter = [
        any(map(str.isalpha, text.decode("utf-8", "replace")))
        for text in texts.to_pylist()
    ]
    labels = [
        model.languages[i] if is_valid else UNDETERMINED
        for i, is_valid in zip(best_lang.tolist(), has_letter)
    ]
    return to_struct_array(
        _PREDICTION, labels, np.minimum(1 / sum_exp, fit) * has_letter
    )
