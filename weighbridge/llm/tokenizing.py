"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are stored as binary, four little-endian bytes each, the layout that training code memory-maps.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from weighbridge.llm.batches import (
    map_texts,
    sizes_to_offsets,
    chunk_texts,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 18 << 20
_SCAN_BYTES = 1 << 19

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    0x100 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]

# Lead bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with
# C2, E1, E2 or E3. "<" is excluded because whitespace before a special token must not be split.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def token_ids(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Encode a text without adding special tokens, then append ``end_id``. Null text yields only ``end_id``.

    The tokenizer is loaded on the driver and broadcast to the executors. With a plain byte-level
    tokenizer, each distinct word in a batch is encoded only once; the resulting ids are identical.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word if _supports_word_splitting(tokenizer) else _encode_full_texts
    )
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (ids.tobytes() + end_bytes for ids in encode(texts, tokenizer_bc.value)),
            pa.binary(),
            size=len(texts),
        )

    return map_texts(text, encode_batch, pa.binary(), _CHUNK_BYTES)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span the word boundaries used by :func:`_split_words`."""
    config = json.loads(tokenizer.to_str())
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"^[^<]|[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        not config["normalizer"]
        and required.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(crosses_boundary)
    )


def _encode_full_texts(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(
                text.as_py().decode("utf-8", "replace"), add_special_tokens=False
            ).ids,
            ID_TYPE,
        )


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and each word's start offset."""
    ids = array("I")
    offsets = array("q", [0])
    tokenize = tokenizer.model.tokenize
    for word in words.to_pylist():
        text = word.decode("utf-8", "replace")
        if text.removeprefix(" ").isalpha():
            # Alphabetic words need no pre-tokenization, so apply the BPE merges directly.
            ids.extend(
                [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            )
        else:
            ids.extend(tokenizer.encode(text, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return np.asarray(ids, ID_TYPE), np.asarray(offsets)


def _encode_by_word(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[np.ndarray]:
    words, text_starts = zip(*map(_split_words, chunk_texts(texts, _SCAN_BYTES)))
    words = pa.chunked_array(words).dictionary_encode()
    word_token_ids, token_offsets = _encode_words(words.chunk(0).dictionary, tokenizer)
    token_counts = np.diff(token_offsets)
    for chunk, starts in zip(words.chunks, text_starts, strict=True):
        word_indices = chunk.indices.to_numpy()
        ids = word_token_ids[
            concat_ranges(token_offsets[word_indices], token_counts[word_indices])
        ]
        yield from np.split(
            ids, sizes_to_offsets(token_counts[word_indices])[starts[1:]]
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level token boundaries; return the words and each text's first word index.

    Boundaries fall before the last whitespace preceding a visible character (and after it, if it is a
    newline), and between a letter and a period or comma.
    """
    strings = texts.to_pylist()
    data = np.frombuffer(b"".join([*strings, b" "]), np.uint8)
    text_starts = sizes_to_offsets(list(map(len, strings)))
    is_boundary = np.zeros(len(data), bool)
    whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))[:-1]
    is_boundary[whitespace_idx] = _IS_VISIBLE_LEAD_BYTE[data[whitespace_idx + 1]]
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_idx] = (data[punctuation_idx - 1] | 0x20) - ord("a") < 26
    # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
    is_boundary[text_starts - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (data[:-1] == ord("\n"))
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    # Append an empty sentinel word so the array has an entry even if all texts are empty.
    offsets = np.append(starts, starts[-1]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, np.searchsorted(starts, text_starts[:-1])
