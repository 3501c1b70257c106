"""BM25 document ranking using term-at-a-time scoring with limited accumulators (Moffat and Zobel 1996).

The inverted index is partitioned by document into size-bounded shards, so even frequent terms have
short posting lists. Each shard's postings are joined to the queries that contain their terms.
Within a shard, query terms are processed rarest first. Once the upper bounds of the remaining terms
cannot reach the k-th best partial score, no new accumulators are created, and the longer posting lists
of frequent terms are only probed for the remaining candidates. Scores and rankings stay exact.
Each task maintains a running top k per query across shards, so the pruning threshold keeps rising
and the task emits at most k documents per query, regardless of how many shards it searches.

A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weighbridge.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_texts,
    rebatch_by_size,
    from_binary_array,
)
from weighbridge.llm.expressions import ascii_lower, text_or_empty
from weighbridge.operators.joins import lookup_join
from weighbridge.session import get_shuffle_partitions
from weighbridge.validation import require_columns
from weighbridge.workspace import measure, store

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_POSTINGS_SCHEMA = "shard long, term binary, n_docs long, n_occurrences long, docs binary, counts binary, doc_ids array<long>"
_QUERY_TERMS_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """Parameters for BM25 with integer arithmetic, which makes scores independent of summation order.

    Let N be the document count, L the total term count, n the document length, tf the term frequency
    and df the document frequency. Using floor division, each occurrence of a term in the query adds ::

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf / (1000 tf + k1_tenths * m))

    where ``m = 100 - b_percent + b_percent * n * N / L``.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths may not be negative, and b_percent runs from 0 to 100"
            )


class Postings(NamedTuple):
    """A term's posting list within one shard."""

    docs: np.ndarray  # Sorted ascending.
    impacts: np.ndarray
    bound: int  # Maximum impact.


class _Hit(NamedTuple):
    """A search result, with fields ordered so that the best hit sorts first."""

    minus_score: int
    lacks_id: bool
    doc_id: int | None


def build_inverted_index(docs: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Build an inverted index with one row per ``shard`` and ``term``.

    ``docs`` holds the packed shard-local document indices and ``counts`` the packed term frequencies.
    The empty term is a sentinel row listing all of a shard's ``doc_ids`` and document lengths. Texts
    are never truncated. Null texts and texts without terms are skipped, duplicate rows are indexed as
    separate documents, and other columns are ignored. Persist the index to reuse it across searches.
    """
    require_columns(docs, ["doc_id", "text"])

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_docs in enumerate(
            rebatch_by_size(batches, "text", shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _index_shard(shard_id, shard_docs)

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(index_partition, _POSTINGS_SCHEMA)


def rank_documents(
    index: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top ``k`` positive-scoring documents per query ``item_id``.

    Ties are broken by ascending id, nulls last. A query that matches no document, such as a null or
    empty one, returns no rows. Query rows are deduplicated, different texts with the same id are
    combined into one query, and null is treated as a regular id.
    """
    require_columns(queries, ["item_id", "text"], "the queries")
    if k < 1:
        raise ValueError("k must be positive")
    terms = F.regexp_extract_all(
        ascii_lower(text_or_empty("text")), F.lit(TERM_PATTERN), 0
    ).cast("array<binary>")
    occurrences = (
        queries.select("item_id", "text")
        .distinct()
        .select("item_id", F.explode(terms).alias("term"))
    )
    query_terms, n_query_terms, _ = measure(
        occurrences.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    )

    # Hash queries into size-bounded blocks. Each block also needs the empty-term sentinel row.
    block = F.pmod(
        F.xxhash64("item_id"), max(math.ceil(n_query_terms / _QUERY_TERMS_PER_BLOCK), 1)
    ).alias("block")
    block_terms = query_terms.groupBy(block, "term").agg(
        F.collect_list(F.struct("item_id", "repeats")).alias("users")
    )
    block_terms = block_terms.unionByName(
        query_terms.select(block, F.lit(b"").alias("term")).distinct(),
        allowMissingColumns=True,
    )
    postings = store(
        lookup_join(
            index,
            block_terms.select("term").distinct(),
            ["term"],
            "inner",
            spread_by=["shard"],
        )
    )
    term_stats = store(
        postings.groupBy("term").agg(
            F.sum("n_docs").alias("df"), F.sum("n_occurrences").alias("n")
        )
    )
    n_docs, n_terms = term_stats.where("length(term) = 0").select(
        "df", "n"
    ).first() or (0, 0)
    idf_weights = term_stats.selectExpr(
        "term", "df", f"floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1))) AS weight"
    )
    schema = StructType(
        [query_terms.schema["item_id"], *StructType.fromDDL("doc_id long, score long")]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in _group_batches_by(batches, "block"):
            top_hits = defaultdict(list)
            for shard_batches in _group_batches_by(block_batches, "shard"):
                _search_shard(
                    pa.Table.from_batches(shard_batches),
                    top_hits,
                    k,
                    bm25,
                    n_docs,
                    n_terms,
                )
            rows = [
                (item_id, hit.doc_id, -hit.minus_score)
                for item_id, hits in top_hits.items()
                for hit in hits
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return (
        lookup_join(
            postings.drop("n_occurrences"),
            block_terms.join(idf_weights, "term"),
            ["term"],
            "inner",
            spread_by=["shard"],
        )
        .repartition(get_shuffle_partitions(index.sparkSession), "shard", "block")
        .sortWithinPartitions("block", "shard")
        .mapInArrow(search_partition, schema)
        .select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .where(F.col("rank") <= k)
    )


def score_top_k_candidates(
    posting_lists: Sequence[Postings],
    weights: Sequence[int],
    n_docs: int,
    k: int,
    floor: int = 1,
):
    """Return candidate documents for the top ``k``, including ties, and their exact scores.

    ``posting_lists`` must be ordered rarest term first. Candidates must also score at least ``floor``,
    for example the k-th best score from earlier shards.
    """
    remaining_bound = sum(
        weight * postings.bound for postings, weight in zip(posting_lists, weights)
    )
    accumulators = np.zeros(n_docs, np.int64)
    threshold = floor
    processed_bound = 0
    terms = zip(posting_lists, weights)
    for postings, weight in terms:
        accumulators[postings.docs] += weight * postings.impacts
        processed_bound = processed_bound + weight * postings.bound
        remaining_bound = remaining_bound - weight * postings.bound
        if remaining_bound < processed_bound:
            threshold = _kth_best(accumulators[accumulators >= threshold], k, threshold)
        if remaining_bound < threshold:
            break

    candidates = np.flatnonzero(accumulators >= max(threshold - remaining_bound, 1))
    scores = accumulators[candidates]
    for postings, weight in terms:
        if not len(candidates):
            break
        idx = postings.docs.searchsorted(candidates)
        scores += (
            weight
            * postings.impacts.take(idx, mode="clip")
            * (postings.docs.take(idx, mode="clip") == candidates)
        )
        remaining_bound -= weight * postings.bound
        is_competitive = scores >= _kth_best(scores, k, threshold) - remaining_bound
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    return candidates, scores


def _kth_best(scores: np.ndarray, k: int, min_score: int) -> int:
    return (
        max(int(np.partition(scores, -k)[-k]), min_score)
        if len(scores) >= k
        else min_score
    )


def _group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by ``column``, yielding an iterator of batch slices for each group."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            if start < stop
        )

    chunks = (chunk for batch in batches for chunk in split_batch(batch))
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk[column][0].as_py())
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` and return a flat array of terms and the term count of each text."""
    strings = texts.to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *strings, b""]).translate(_TERM_BYTES), np.uint8
    )
    in_term = data != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
    return to_binary_array(data[in_term], sizes_to_offsets(ends - starts)), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _index_shard(shard_id: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for texts in docs["text"].chunks for chunk in chunk_texts(texts, 1 << 19)
    )
    terms, lengths = zip(*map(_split_terms, chunks))
    lengths = np.concatenate(lengths)
    doc_ids = docs["doc_id"].combine_chunks().filter(lengths > 0)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return
    terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
    doc_indices = np.arange(len(lengths))
    term_doc_keys = terms.indices.to_numpy() * np.int64(len(lengths)) + np.repeat(
        doc_indices, lengths
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    starts = np.searchsorted(
        term_doc_keys, np.arange(len(terms.dictionary) + 1) * len(lengths)
    )

    def build_batch(
        vocab: pa.Array,
        offsets: np.ndarray,
        posting_docs: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ):
        packed = [
            to_binary_array(values.astype(np.min_scalar_type(values.max())), offsets)
            for values in (posting_docs, counts)
        ]
        columns = [
            np.full(len(vocab), shard_id),
            vocab,
            np.diff(offsets),
            np.add.reduceat(counts, offsets[:-1]),
        ]
        return pa.record_batch(
            [*columns, *packed, ids],
            [field.split()[0] for field in _POSTINGS_SCHEMA.split(", ")],
        )

    sentinel_offsets = np.array([0, len(lengths)])
    yield build_batch(
        pa.array([b""]),
        sentinel_offsets,
        doc_indices,
        lengths,
        pa.ListArray.from_arrays(sentinel_offsets, doc_ids),
    )
    yield build_batch(
        terms.dictionary,
        starts,
        term_doc_keys % len(lengths),
        term_freqs,
        pa.nulls(len(starts) - 1, pa.list_(pa.int64())),
    )


def _unpack_column(rows: pa.RecordBatch, name: str) -> np.ndarray:
    """Decode a binary column into a flat int64 array. All rows were packed with the same minimal unsigned dtype."""
    (data, _), n_values = from_binary_array(rows[name]), rows["n_docs"].to_numpy().sum()
    return data.view(f"u{len(data) // n_values if n_values else 1}").astype(np.int64)


def _search_shard(
    shard: pa.Table,
    top_hits: defaultdict[Hashable, list[_Hit]],
    k: int,
    bm25: Bm25,
    n_docs: int,
    n_terms: int,
) -> None:
    """Search one shard for each query in a block and merge the results into ``top_hits`` in place."""
    # The empty-term sentinel covers every document, so it sorts last.
    shard = (
        shard.sort_by([("df", "ascending"), ("term", "descending")])
        .combine_chunks()
        .to_batches()[0]
    )
    shard, sentinel = shard[:-1], shard[-1:]
    offsets = sizes_to_offsets(shard["n_docs"].to_numpy())
    doc_ids = sentinel["doc_ids"].flatten()
    docs = _unpack_column(shard, "docs")
    counts = _unpack_column(shard, "counts")
    lengths = _unpack_column(sentinel, "counts").tolist()
    norms = np.array(
        [
            100 - bm25.b_percent + bm25.b_percent * length * n_docs // n_terms
            for length in lengths
        ]
    )
    impacts = 10**9 * counts // (1000 * counts + bm25.k1_tenths * norms[docs])
    bounds = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    posting_lists = list(
        map(
            Postings,
            np.split(docs, offsets[1:-1]),
            np.split(impacts, offsets[1:-1]),
            bounds,
        )
    )

    query_terms = shard["users"].flatten()
    term_indices = pc.list_parent_indices(shard["users"]).to_numpy()
    weights = (
        shard["weight"].to_numpy()[term_indices]
        * query_terms.field("repeats").to_numpy()
    )
    item_ids = query_terms.field("item_id").dictionary_encode(null_encoding="encode")
    query_indices = item_ids.indices.to_numpy()
    id_rank = pc.rank(doc_ids).to_numpy()
    rows_by_query = np.split(
        np.argsort(query_indices, kind="stable"), np.cumsum(np.bincount(query_indices))
    )
    for item_id, rows in zip(item_ids.dictionary.to_pylist(), rows_by_query):
        hits = top_hits[item_id]
        floor = -hits[-1].minus_score if len(hits) == k else 1
        candidates, scores = score_top_k_candidates(
            [posting_lists[i] for i in term_indices[rows]],
            weights[rows].tolist(),
            len(doc_ids),
            k,
            floor,
        )
        top_indices = np.lexsort((id_rank[candidates], -scores))[:k]
        shard_hits = zip(
            doc_ids.take(candidates[top_indices]).to_pylist(),
            scores[top_indices].tolist(),
        )
        hits[:] = sorted(
            [
                *hits,
                *(_Hit(-score, doc_id is None, doc_id) for doc_id, score in shard_hits),
            ]
        )[:k]
