"""Train a word-level maximum-entropy language model on a corpus and use it to score documents.

Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended.

The softmax in :mod:`maxent` predicts symbols. A symbol is either one of the most frequent tokens or
the alphabetical range of words between them, so a class groups words with similar prefixes. Within
a range, a word's probability is proportional to its add-one-smoothed training count, with mass
reserved for one unseen word. All word counts are exact. The count table grows with the corpus and
stays distributed: only the most frequent entries are broadcast, and the rest are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.batches import (
    map_texts,
    sizes_to_offsets,
    chunk_texts,
    concat_ranges,
    to_struct_array,
)
from weighbridge.llm.expressions import text_or_empty
from weighbridge.llm.maxent import CLASS_WIDTH, MaxEnt
from weighbridge.operators.joins import salted_join
from weighbridge.validation import require_columns
from weighbridge.workspace import store

END_TOKEN = ""
_CHUNK_BYTES = 3 << 20
_LONGEST_COMMON_WORD = 64
# Each training task emits a full gradient, so it needs enough tokens to amortise that cost while staying cheap to retry.
_FEWEST_TASK_TOKENS = 2_500_000
_MOST_TASK_TOKENS = 50_000_000
_RARE_WORD = pa.struct({"word": pa.string(), "n": pa.int64()})
_PARTIAL_SCORE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "common_log_counts": pa.float64(),
        "symbol_score": pa.float64(),
        "rare": pa.list_(_RARE_WORD),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each epoch splits the documents into ``n_batches`` batches. Spark aggregates a batch's gradient before
    the weights are updated, so the model does not depend on partitioning or task retries.
    """

    levels: int = 3
    hash_bits: int = 14
    epochs: int = 1
    n_batches: int = 4
    step: float = 0.4
    penalty: float = 8.0
    common_words: int = 1 << 18  # Maximum number of word counts to broadcast.


class _Lexicon(NamedTuple):
    words: pa.Array  # The common words.
    log_counts: np.ndarray
    symbols: np.ndarray
    borders: (
        np.ndarray
    )  # Range boundaries: sort keys of the words that have a dedicated symbol.

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index among the common words (-1 if absent) and its symbol."""
        index = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        symbols = np.append(self.symbols, 0)[index]
        symbols[index < 0] = _range_symbols(words.filter(index < 0), self.borders)
        return index, symbols


class LanguageModel(NamedTuple):
    counts: DataFrame  # ``word`` and ``count`` of every training token.
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast
    mass: np.ndarray  # Sum of add-one-smoothed word counts per symbol.
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token of every row, including duplicates. Null text is treated as empty."""
    require_columns(docs, ["doc_id", "text"])
    sc = docs.sparkSession.sparkContext
    text = text_or_empty("text").cast("binary").alias("text")
    partial_counts = docs.select(text).mapInArrow(
        _count_words, "word string, count long"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(1)"
    ).first()

    lexicon = sc.broadcast(tuple(_build_lexicon(counts, config)))
    mass = _symbol_mass(counts, lexicon, CLASS_WIDTH**config.levels)
    maxent = MaxEnt.from_frequencies(mass, config.levels, config.hash_bits)
    batch_tokens = n_tokens // config.n_batches
    target_parallelism = min(sc.defaultParallelism, batch_tokens // _FEWEST_TASK_TOKENS)
    n_tasks = max(target_parallelism, batch_tokens // _MOST_TASK_TOKENS + 1)
    for epoch in range(config.epochs):
        batch_col = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), config.n_batches)
        for batch in range(config.n_batches):
            texts = docs.filter(batch_col == batch).select(text).coalesce(n_tasks)
            maxent = maxent.updated(
                _gradient_counts(texts, lexicon, maxent), config.step, config.penalty
            )
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, mass, maxent)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per row, including duplicates.

    ``score`` is the log10 probability of the full text, and ``unigram_score`` is the same under an
    add-one-smoothed unigram baseline. ``n_known`` counts tokens seen in training. Null or empty text
    is scored as a single end token. A model trained on no data scores every text 0. Texts are never
    truncated, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    lexicon = model.lexicon
    maxent = docs.sparkSession.sparkContext.broadcast(tuple(model.maxent))
    log_mass = np.log10(np.maximum(model.mass, 1))

    def score_chunk(texts: pa.Array) -> pa.Array:
        return _partial_scores(
            texts, _Lexicon(*lexicon.value), MaxEnt(*maxent.value), log_mass
        )

    scored = docs.select(
        "doc_id",
        map_texts("text", score_chunk, _PARTIAL_SCORE, _CHUNK_BYTES).alias("part"),
    )
    # Materialise the row IDs before using them so that task retries cannot change them.
    partial_scores = store(
        scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part.*")
    )
    rare_stats = (
        salted_join(
            partial_scores.select("row", F.inline("rare")),
            model.counts,
            ["word"],
            "inner",
            spread_by=["row"],
        )
        .groupBy("row")
        .agg(
            F.expr("sum(n) AS n_rare"),
            F.expr("sum(n * log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_counts = F.expr("common_log_counts + coalesce(rare_log_counts, 0)")
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_common + coalesce(n_rare, 0) AS n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("unigram_score"),
        (log_counts + F.col("symbol_score")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count per text."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    # A trailing space makes the split emit an empty string, which serves as the end token.
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, END_TOKEN)
    )
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_texts(batch["text"], 8 * _CHUNK_BYTES):
            counts = pc.value_counts(
                pa.chunked_array(
                    [_tokenize(chunk)[0] for chunk in chunk_texts(texts, 1 << 20)]
                )
            )
            yield pa.record_batch(counts.flatten(), ["word", "count"])


def _sort_keys(words: pa.Array) -> np.ndarray:
    """Return the first eight bytes of each word, interpreted as a big-endian integer."""
    prefixes = pc.binary_slice(words.cast(pa.binary()), 0, 8).to_numpy(
        zero_copy_only=False
    )
    return prefixes.astype("S8").view(">u8").astype(np.uint64)


def _range_symbols(words: pa.Array, boundaries: np.ndarray) -> np.ndarray:
    """Return each word's range symbol. Ranges use even symbols; the frequent words between them use odd ones."""
    return 2 * np.searchsorted(boundaries, _sort_keys(words))


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> _Lexicon:
    # Choose the broadcast frequency cutoff from a histogram of the counts to avoid sorting the table.
    short_words = counts.filter(F.octet_length("word") <= _LONGEST_COMMON_WORD)
    binned = short_words.withColumn("band", F.floor(16 * F.log2("count")))
    histogram = sorted(binned.groupBy("band").count().collect(), reverse=True)
    top_bands = [
        band
        for (band, _), n in zip(histogram, np.cumsum([n for _, n in histogram]))
        if n <= config.common_words
    ]
    common = binned.filter(F.col("band").isin(top_bands)).drop("band").toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])

    words = common["word"].combine_chunks().cast(pa.string())
    frequent_indices = pc.sort_indices(
        words[: CLASS_WIDTH**config.levels // 2 - 1]
    ).to_numpy()
    boundaries = _sort_keys(words.take(frequent_indices))
    symbols = _range_symbols(words, boundaries)
    symbols[frequent_indices] = 2 * np.arange(len(frequent_indices)) + 1
    return _Lexicon(
        words, np.log10(common["count"].to_numpy() + 1), symbols, boundaries
    )


def _symbol_mass(counts: DataFrame, lexicon: Broadcast, n_symbols: int) -> np.ndarray:
    def sum_partition_mass(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab = _Lexicon(*lexicon.value)
        mass = np.zeros(n_symbols)
        is_frequent = vocab.symbols % 2 == 1
        frequent_vocab = vocab._replace(
            words=vocab.words.filter(is_frequent), symbols=vocab.symbols[is_frequent]
        )
        for batch in batches:
            mass += np.bincount(
                frequent_vocab.look_up(batch["word"])[1],
                batch["count"].to_numpy() + 1,
                n_symbols,
            )
        yield pa.record_batch({"symbol": np.arange(n_symbols), "mass": mass})

    totals = (
        counts.mapInArrow(sum_partition_mass, "symbol long, mass double")
        .groupBy("symbol")
        .agg(F.sum("mass"))
        .collect()
    )
    mass = np.zeros(n_symbols)
    for symbol, total in totals:
        mass[symbol] = total
    # Reserve mass for one unseen word in each range.
    mass[: 2 * len(_Lexicon(*lexicon.value).borders) + 1 : 2] += 1
    return mass


def _gradient_counts(
    texts: DataFrame, lexicon: Broadcast, maxent: MaxEnt
) -> np.ndarray:
    """Aggregate the counts from :meth:`MaxEnt.add_counts` over all texts, shuffling by block to sum them."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(tuple(maxent))
    block_size = maxent.weights.shape[2]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = MaxEnt(*broadcast_model.value)
        vocab = _Lexicon(*lexicon.value)
        counts = model.empty_counts()
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                tokens, sizes = _tokenize(chunk)
                model.add_counts(
                    counts,
                    vocab.look_up(tokens)[1],
                    concat_ranges(np.zeros_like(sizes), sizes),
                )
        blocks = counts.reshape(-1, block_size)
        return (
            _block_row(block, values)
            for block, values in enumerate(blocks)
            if values.any()
        )

    schema = "block long, values binary"
    block_sums = (
        texts.mapInArrow(compute_partial_counts, schema)
        .repartition("block")
        .mapInArrow(_sum_blocks, schema)
        .toArrow()
    )
    broadcast_model.unpersist()
    totals = maxent.empty_counts()
    for block, values in zip(block_sums["block"].to_pylist(), block_sums["values"]):
        totals.reshape(-1, block_size)[block] = np.frombuffer(
            values.as_buffer(), np.float32
        )
    return totals


def _block_row(block: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block], "values": [values.astype(np.float32).tobytes()]}
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block, values in zip(batch["block"].to_pylist(), batch["values"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                values.as_buffer(), np.float32
            ).astype(np.float64)
    return (_block_row(block, values) for block, values in totals.items())


def _partial_scores(
    texts: pa.Array, lexicon: _Lexicon, maxent: MaxEnt, log_mass: np.ndarray
) -> pa.Array:
    """Return each text's score components, plus its rare words and how often they occur in the text.

    Training counts for the rare words are not included and must be joined in afterwards.
    """
    tokens, sizes = _tokenize(texts)
    index, symbols = lexicon.look_up(tokens)
    symbol_scores = (
        maxent.log10_probabilities(symbols, concat_ranges(np.zeros_like(sizes), sizes))
        - log_mass[symbols]
    )
    offsets = sizes_to_offsets(sizes)[:-1]
    is_rare = index < 0

    rare_tokens = tokens.filter(is_rare).dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), sizes)[is_rare]
    pairs, occurrences = np.unique(
        (text_indices << 32) + rare_tokens.indices.to_numpy(), return_counts=True
    )
    entries = to_struct_array(
        _RARE_WORD, rare_tokens.dictionary.take(pairs & 0xFFFFFFFF), occurrences
    )
    return to_struct_array(
        _PARTIAL_SCORE,
        sizes,
        np.add.reduceat(~is_rare, offsets, dtype=np.int64),
        np.add.reduceat(np.append(lexicon.log_counts, 0)[index], offsets),
        np.add.reduceat(symbol_scores, offsets),
        pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))), entries
        ),
    )
