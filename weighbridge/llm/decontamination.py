"""Detection of benchmark passages in documents, including edited or reformatted copies.

Texts are lowercased, and each run of characters other than letters and digits is collapsed to one
space. Benchmark items are split into overlapping windows, and a document is contaminated if any
substring is within the allowed edit distance of a window; :mod:`qgram_filter` finds all such matches.
Items too short for reliable fuzzy matching must match exactly, on word boundaries.

The index is broadcast, so searching the documents needs no shuffle. A large benchmark is indexed in
shards of bounded size, one at a time. Each shard scans the texts once and stores only its matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.batches import (
    SPACE,
    NormalizedTexts,
    normalize_texts,
    map_texts,
    sizes_to_offsets,
    chunk_texts,
    concat_ranges,
    to_struct_array,
)
from weighbridge.llm.expressions import text_or_empty
from weighbridge.llm.phrases import find_phrases, build_phrase_automaton
from weighbridge.llm.qgram_filter import (
    WindowIndex,
    WindowSearch,
    find_window_matches,
    index_windows,
)
from weighbridge.operators.joins import lookup_join
from weighbridge.validation import require_columns
from weighbridge.workspace import measure, store

_MATCH_CATEGORIES = "LMN"


@dataclass(frozen=True)
class PassageSearchConfig(WindowSearch):
    """Configuration for matching benchmark passages.

    Items shorter than ``min_length`` characters must match exactly. Items without letters or digits are
    compared without normalization. ``index_bytes`` sets the benchmark shard size and does not affect results.
    """

    min_length: int = 20
    index_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.min_length < self.q:
            raise ValueError("min_length may not be below q")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``passages``, an array with one entry per matching benchmark item.

    An entry holds the ``item_id``; the ``start`` and ``end``, in code points, of the span from the
    first to the last match; the minimum ``edits`` of any window; and the ``share`` of the item's windows
    that matched. Entries are sorted by these fields. Texts are never truncated, and null, empty or blank
    texts on either side match nothing. Duplicate documents are preserved, benchmark rows are
    deduplicated, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    return _search_benchmark(docs, F.struct("doc_id"), benchmark, config).select(
        "row.doc_id", "passages"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_passages` finds a match, preserving all columns regardless of name."""
    require_columns(docs, ["text"])
    return (
        _search_benchmark(docs, F.struct("*"), benchmark, config)
        .filter("size(passages) = 0")
        .select("row.*")
    )


class _BenchmarkShard(NamedTuple):
    """Search index for one benchmark shard, with items numbered from 0."""

    item_ids: pa.Array
    long_items: np.ndarray
    windows: tuple  # Fields of the ``WindowIndex`` built from the long items.
    short_items: Automaton | None
    wordless_items: Automaton | None


def _search_benchmark(
    docs: DataFrame, row: Column, benchmark: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    texts = benchmark.select(
        "item_id", text_or_empty("text").cast("binary").alias("text")
    )
    items, _, n_bytes = measure(texts.distinct())
    n_shards = max(math.ceil(n_bytes / config.index_bytes), 1)
    *earlier_shards, last_shard = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == i)
        for i in range(n_shards)
    )

    # Key matches by a hash of the text, since document ids may be null or duplicated.
    digest = F.unhex(F.sha2(text_or_empty("text"), 256)).alias("digest")
    shard_matches = []
    for shard in earlier_shards:
        passages, shard_bc = _build_passages_column(shard, config)
        # With a plain explode, Spark would run the search an extra time to filter out texts without matches.
        entries = docs.select(digest, passages).select(
            "digest", F.explode_outer("passages").alias("entry")
        )
        # Deduplicate matches from identical texts. This also writes a few files instead of one small file per task.
        shard_matches.append(store(entries.filter("entry IS NOT NULL").distinct()))
        shard_bc.destroy()
    passages, _ = _build_passages_column(last_shard, config)
    if not shard_matches:
        return docs.select(
            row.alias("row"), F.sort_array(F.array_distinct(passages)).alias("passages")
        )
    prior_matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(F.collect_set("entry").alias("entries"))
    )
    joined = lookup_join(
        docs.select(row.alias("row"), digest, passages),
        prior_matches,
        ["digest"],
        spread_by=["row"],
    )
    return joined.selectExpr(
        "row",
        "sort_array(array_union(passages, coalesce(entries, array()))) AS passages",
    )


def _build_passages_column(
    items: DataFrame, config: PassageSearchConfig
) -> tuple[Column, Broadcast]:
    """Return the ``passages`` column for these items and the broadcast index it depends on."""
    shard = _index_shard(items.toArrow().combine_chunks(), config)
    shard_bc = items.sparkSession.sparkContext.broadcast(tuple(shard))
    metric_fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int64(),
        "share": pa.float64(),
    }
    entry_type = pa.struct({"item_id": shard.item_ids.type, **metric_fields})
    passages = map_texts(
        "text",
        lambda texts: _find_passages(
            texts, _BenchmarkShard(*shard_bc.value), config, entry_type
        ),
        pa.list_(entry_type),
        1 << 19,
    )
    return passages.alias("passages"), shard_bc


def _index_shard(items: pa.Table, config: PassageSearchConfig) -> _BenchmarkShard:
    texts = items["text"].combine_chunks()
    normalized = (
        normalize_texts(chunk, _MATCH_CATEGORIES, gap=1).codes[1:]
        for chunk in chunk_texts(texts, 1 << 19)
    )
    codes = np.concatenate([np.zeros(1, np.uint32), *normalized])
    gaps = np.flatnonzero(codes == 0)
    starts = gaps[:-1] + 1
    lengths = np.diff(gaps) - 1 - (codes[gaps[1:] - 1] == SPACE)
    is_long = lengths >= config.min_length
    short_items = [
        (_decode_code_points(codes[starts[i] :][: lengths[i]]), i)
        for i in np.flatnonzero(~is_long & (lengths > 0)).tolist()
    ]
    wordless_items = [
        (texts[i].as_py().decode("utf-8", "replace").strip(), i)
        for i in np.flatnonzero(lengths == 0).tolist()
    ]
    return _BenchmarkShard(
        item_ids=items["item_id"].combine_chunks(),
        long_items=np.flatnonzero(is_long),
        windows=tuple(index_windows(codes, starts[is_long], lengths[is_long], config)),
        short_items=build_phrase_automaton(short_items),
        wordless_items=build_phrase_automaton(
            [(symbols, i) for symbols, i in wordless_items if symbols]
        ),
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _find_passages(
    texts: pa.Array,
    shard: _BenchmarkShard,
    config: PassageSearchConfig,
    entry_type: pa.StructType,
) -> pa.Array:
    # Pad enough that a match spanning two texts always exceeds the allowed edit distance.
    gap = config.band_step + 1
    normalized = normalize_texts(texts, _MATCH_CATEGORIES, gap)
    fuzzy_matches, share = _find_fuzzy_matches(normalized, gap, shard, config)
    exact_matches = (
        np.array(list(_find_exact_matches(texts, normalized, gap, shard)), np.int64)
        .reshape(-1, 5)
        .T
    )
    text_idx, item_idx, *metrics = *np.hstack(
        [fuzzy_matches, exact_matches]
    ), np.append(share, np.ones(exact_matches.shape[1]))
    order = np.argsort(text_idx, kind="stable")
    entries = to_struct_array(
        entry_type,
        shard.item_ids.take(item_idx[order]),
        *(column[order] for column in metrics),
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), entries
    )


def _find_fuzzy_matches(
    normalized: NormalizedTexts,
    gap: int,
    shard: _BenchmarkShard,
    config: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of text index, item index, start, end and edits for long items, and the share of windows matched."""
    index = WindowIndex(*shard.windows)
    matches = np.empty((5, 0), np.int64)
    for batch in find_window_matches(normalized.codes, index, config):
        text_idx = (
            np.searchsorted(normalized.starts, (batch[1] + batch[2]) // 2, "right") - 1
        )
        matches, _ = _merge_matches(np.hstack([matches, np.vstack([text_idx, batch])]))

    first_owner = index.owner_start[matches[1]]
    n_owners = index.owner_start[matches[1] + 1] - first_owner
    matches = np.repeat(matches, n_owners, axis=1)
    matches[1] = index.owners[concat_ranges(first_owner, n_owners)]
    (text_idx, item_idx, start, end, edits), n_windows = _merge_matches(matches)
    clipped_bounds = np.clip(
        [start, end - 1],
        normalized.starts[text_idx],
        normalized.starts[text_idx + 1] - gap - 1,
    )
    start, last = normalized.origin[clipped_bounds] - normalized.origin_starts[text_idx]
    return (
        np.stack([text_idx, shard.long_items[item_idx], start, last + 1, edits]),
        n_windows / index.n_windows[item_idx],
    )


def _merge_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge matches by text and target (window or item), returning the merged matches and group sizes."""
    text_idx, target_idx, start, end, edits = matches[:, np.lexsort(matches[1::-1])]
    group_starts = np.flatnonzero(
        np.diff(text_idx, prepend=-1) | np.diff(target_idx, prepend=-1)
    )
    aggregates = (
        np.minimum.reduceat(start, group_starts),
        np.maximum.reduceat(end, group_starts),
        np.minimum.reduceat(edits, group_starts),
    )
    return np.stack(
        [text_idx[group_starts], target_idx[group_starts], *aggregates]
    ), np.diff(group_starts, append=len(text_idx))


def _find_exact_matches(
    texts: pa.Array, normalized: NormalizedTexts, gap: int, shard: _BenchmarkShard
):
    """Yield text index, item index, start, end and zero edits for each short or symbol-only item found in a text."""
    if shard.short_items:
        for text_idx, (offset, stop) in enumerate(pairwise(normalized.starts.tolist())):
            for item_idx, start, end in find_phrases(
                shard.short_items,
                _decode_code_points(normalized.codes[offset : stop - gap]),
            ):
                start, last = (
                    normalized.origin[[offset + start, offset + end - 1]]
                    - normalized.origin_starts[text_idx]
                )
                yield text_idx, item_idx, start, last + 1, 0
    if shard.wordless_items:
        for text_idx, raw in enumerate(texts.to_pylist()):
            for item_idx, start, end in find_phrases(
                shard.wordless_items, raw.decode("utf-8", "replace")
            ):
                yield text_idx, item_idx, start, end, 0
