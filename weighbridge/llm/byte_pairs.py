"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

Each task splits a large batch of the corpus into words and stores the distinct words as linked
lists of tokens. An inverted index maps each mergeable token pair to its positions. Merges are
applied in rank order, each to all its positions at once, and only the two neighbours of a merged
pair are looked up and reindexed. Token ids match those of the ``tiktoken`` library. No shuffle is
needed, and each task holds one batch in memory at a time.

Token ids are stored as binary, four little-endian bytes each, the layout that training code memory-maps.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.llm.batches import (
    to_binary_array,
    chunk_texts,
    rebatch_by_size,
    from_binary_array,
)
from weighbridge.llm.expressions import text_or_empty
from weighbridge.llm.word_split import (
    SPLIT_PATTERN,
    split_words,
    unassigned_code_points,
)
from weighbridge.validation import require_columns

_ID_TYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A BPE vocabulary in which each token's id is also its merge rank."""

    tokens: pa.Array  # Token bytes indexed by id; null for unused ids.
    byte_ids: np.ndarray
    pairs: (
        np.ndarray
    )  # Sorted keys of all mergeable token pairs, followed by a max-value sentinel.
    merged: np.ndarray

    def merge_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NO_MERGE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file on the driver. Each line holds a base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def build_vocabulary(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary and its merge table from token ranks. Every byte must be a token, and ranks must be unique."""
    byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
    by_rank = {rank: t for t, rank in ranks.items()}
    if None in byte_ids or len(by_rank) < len(ranks):
        raise ValueError("the ranks must be distinct and cover all 256 bytes")
    merges = sorted(
        (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    )
    pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
    tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
    return Vocabulary(
        tokens,
        np.array(byte_ids, np.int32),
        np.array(pairs, np.int64),
        np.array(merged, np.int32),
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    slab_bytes: int = 12 << 20,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``.

    Each match of ``pattern`` is encoded separately. Identical pairs in a word merge left to right, and a word
    that is already a token is not split. Special tokens are not supported and are encoded as ordinary text.
    Null or empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. ``slab_bytes`` is the target
    batch size; a longer text enlarges its batch. Duplicate rows and null document ids are preserved, and
    other columns are ignored.

    ``round_trip`` adds a ``decoded`` column, avoiding the extra Python worker that :func:`decode_ids` would need.
    """
    require_columns(docs, ["doc_id", "text"])
    sc = docs.sparkSession.sparkContext
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the pattern's groups must not capture: write them as (?:...)")
    vocab_bc = sc.broadcast(tuple(vocabulary))
    unassigned_bc = sc.broadcast(unassigned_code_points())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocab_bc.value)
        splitter = partial(
            split_words, pattern=compiled, unassigned=unassigned_bc.value
        )
        for table in rebatch_by_size(batches, "text", slab_bytes):
            ids = pa.chunked_array(_encode_texts(table["text"], vocab, splitter))
            for batch in pa.table({"doc_id": table["doc_id"], "ids": ids}).to_batches():
                yield (
                    batch.append_column("decoded", _decode(batch["ids"], vocab.tokens))
                    if round_trip
                    else batch
                )

    texts = docs.select("doc_id", text_or_empty("text").cast("binary")).toDF(
        "doc_id", "text"
    )
    schema = StructType([texts.schema["doc_id"]]).add("ids", "binary")
    return texts.mapInArrow(
        encode, schema.add("decoded", "binary") if round_trip else schema
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which can be cast to a string. Return null if ``ids`` is null or has an unknown id."""
    tokens_bc = SparkSession.active().sparkContext.broadcast(vocabulary.tokens)

    def decode(packed_ids: pa.Array) -> pa.Array:
        return _decode(packed_ids, tokens_bc.value)

    return F.arrow_udf(decode, "binary")(ids)


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each word."""
    word_ids = pc.index_in(words, vocabulary.tokens)
    packed_ids = to_binary_array(
        word_ids.fill_null(0).to_numpy().astype(_ID_TYPE), np.arange(len(words) + 1)
    )
    return pc.replace_with_mask(
        packed_ids,
        word_ids.is_null(),
        _MergeState(words.filter(word_ids.is_null()), vocabulary).run(),
    )


def _decode(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, starts = from_binary_array(packed_ids, _ID_TYPE)
    token_bytes = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    return pc.binary_join(
        pa.ListArray.from_arrays(starts, token_bytes, mask=packed_ids.is_null()), b""
    )


def _encode_texts(
    texts: pa.ChunkedArray, vocabulary: Vocabulary, splitter: Callable[[str], list[str]]
) -> Iterator[pa.Array]:
    def pretokenize(batch: pa.Array) -> pa.ListArray:
        words = [
            splitter(text.decode("utf-8", "replace")) for text in batch.to_pylist()
        ]
        # Append a dummy word so the chunk is not dropped when all its texts are empty.
        return pa.array([*words, [" "]], pa.list_(pa.binary()))

    word_batches = [
        pretokenize(batch)
        for chunk in texts.chunks
        for batch in chunk_texts(chunk, 1 << 19)
    ]
    words = pa.chunked_array(batch.values for batch in word_batches).dictionary_encode()
    word_ids = encode_words(words.chunk(0).dictionary, vocabulary)
    for batch, dict_chunk in zip(word_batches, words.chunks, strict=True):
        ids, word_starts = from_binary_array(
            word_ids.take(dict_chunk.indices), _ID_TYPE
        )
        yield to_binary_array(ids, word_starts[batch.offsets.to_numpy()[:-1]])


class _MergeState:
    """Sentinel-separated words as doubly linked lists of tokens, each stored at the position of its first byte."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = from_binary_array(words)
        self.vocabulary = vocabulary
        self.gaps = offsets + np.arange(len(offsets))
        self.token = np.insert(vocabulary.byte_ids[data], offsets, _NO_MERGE)
        self.before = np.arange(-1, len(self.token) - 1, dtype=np.int32)
        self.after = self.before + 2
        # Rank of merging each token with the next. Index entries that disagree with this are stale.
        self.merge = np.full_like(self.token, _NO_MERGE)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for pos in np.array_split(self.before[1:], len(self.token) // (1 << 18) + 1):
            self._file(pos, vocabulary.merge_of(self.token[pos], self.token[pos + 1]))

    def run(self) -> pa.Array:
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            pos = np.concatenate(self.index.pop(rank))
            pos = pos[self.merge[pos] == rank]
            if len(pos):
                self._apply(rank, np.sort(pos).astype(np.intp))
        token_pos = np.flatnonzero(self.token != _NO_MERGE)
        return to_binary_array(
            self.token[token_pos].astype(_ID_TYPE),
            np.searchsorted(token_pos, self.gaps),
        )

    def _apply(self, rank: int, candidates: np.ndarray) -> None:
        pos = self._without_overlaps(candidates)
        second = self.after[pos]
        left, right = self.before[pos], self.after[second]
        left_token = self.token[left]
        adjacent = np.flatnonzero(left[1:] == second[:-1])
        left[adjacent + 1], left_token[adjacent + 1] = pos[adjacent], rank
        left_rank = self.vocabulary.merge_of(left_token, rank)
        right_rank = self.vocabulary.merge_of(rank, self.token[right])

        # A new pair with a lower rank takes priority, so defer later merges in the same word.
        priority_pos = pos[np.minimum(left_rank, right_rank) < rank]
        if len(priority_pos):
            word_start = self.gaps[self.gaps.searchsorted(candidates) - 1]
            deferred = candidates[
                priority_pos.searchsorted(candidates)
                > priority_pos.searchsorted(word_start)
            ]
            self._file(deferred, np.full(len(deferred), rank))
            ready = ~np.isin(pos, deferred)
            pos, second, left, right, left_rank, right_rank = (
                x[ready] for x in (pos, second, left, right, left_rank, right_rank)
            )

        self.token[pos], self.after[pos], self.before[right] = rank, right, pos
        self.token[second] = self.merge[second] = _NO_MERGE
        self._file(pos, right_rank)
        self._file(left, left_rank)

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other pair from the left."""
        overlaps = self.after[pos[:-1]] == pos[1:]
        if not overlaps.any():
            return pos
        indices = np.arange(len(pos))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return pos[(indices - run_starts) % 2 == 0]

    def _file(self, pos: np.ndarray, ranks: np.ndarray) -> None:
        self.merge[pos] = ranks
        mergeable = np.flatnonzero(ranks != _NO_MERGE)
        if not len(mergeable):
            return
        mergeable = mergeable[ranks[mergeable].argsort()]
        pos = pos[mergeable].astype(np.int32)
        ranks = ranks[mergeable]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.index:
                heapq.heappush(self.ranks, rank)
            self.index.setdefault(rank, []).append(pos[start:stop])
