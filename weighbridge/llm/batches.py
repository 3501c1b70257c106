"""Size-bounded batching of texts for NumPy processing, and related array utilities."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weighbridge.llm.expressions import text_or_empty

SPACE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each at most ``chunk_bytes`` in size excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 16)
    boundaries = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    yield from (
        texts[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    )
    # Workers are reused across stages, and memory retained by Arrow's pool is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.Table]:
    """Regroup Spark's batches into tables of about ``target_size`` bytes or list elements of ``column``."""
    buffered, buffered_size = [], 0
    for batch in batches:
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        ends = buffered_size + sizes_to_offsets(size_fn(batch[column]).to_numpy() + 16)
        start = 0
        for stop in (np.flatnonzero(np.diff(ends // target_size)) + 1).tolist():
            yield pa.Table.from_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
            pa.default_memory_pool().release_unused()
        if start < len(batch):
            buffered.append(batch[start:])
        buffered_size = ends[-1] % target_size
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = 1 << 18,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts in an Arrow UDF. Nulls are passed as empty texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(chunk) for chunk in chunk_texts(texts, chunk_bytes)], return_type
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))(
        text_or_empty(text).cast("binary")
    )


def to_struct_array(struct_type: pa.StructType, *columns) -> pa.StructArray:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    binary: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array. Inverse of :func:`to_binary_array`."""
    binary = binary.cast(pa.large_binary())
    dtype = np.dtype(dtype)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class NormalizedTexts(NamedTuple):
    """Normalized texts concatenated into one array of code points."""

    codes: np.ndarray
    starts: (
        np.ndarray
    )  # Start offset of each text in ``codes``, followed by the length of ``codes``.
    origin: np.ndarray  # Position of each code point before normalization.
    origin_starts: np.ndarray


def normalize_texts(texts: pa.Array, categories: str, gap: int) -> NormalizedTexts:
    """Lowercase the texts and collapse each run of characters outside the major Unicode ``categories`` to a space.

    Leading runs are dropped. The output is padded with ``gap`` zeros before, between and after the texts.
    """
    strings = [text.decode("utf-8", "replace") for text in texts.to_pylist()]
    starts = gap + sizes_to_offsets([len(string) + gap for string in strings])
    codes = np.frombuffer(
        (" " * gap).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup_table = np.zeros(unique_codes[-1] + 1, np.uint32)
    lookup_table[unique_codes] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in map(chr, unique_codes)
    ]
    codes = lookup_table.take(codes)
    codes[starts[:, None] - np.arange(1, gap + 1)] = 0
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] > SPACE
    origin = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes.take(origin), np.searchsorted(origin, starts), origin, starts
    )


def ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield 32-bit n-gram hashes for n from 1 to ``max_n``, at each position where the longest n-gram fits.

    Only the high bits are well mixed.
    """
    n_positions = max(len(codes) - max_n + 1, 0)
    hashes = np.ones(n_positions, np.uint32)
    for shift in range(max_n):
        hashes = (hashes + codes[shift : shift + n_positions]) * _HASH_MULTIPLIER
        yield hashes
