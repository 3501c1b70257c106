"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance.

Only ids and fingerprints are shuffled to find the groups. Fingerprints are deduplicated before
the search, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.llm.batches import map_texts
from weighbridge.llm.components import component_roots
from weighbridge.llm.hamming_trie import BITS, hamming_links
from weighbridge.operators.joins import salted_join
from weighbridge.validation import require_columns
from weighbridge.workspace import store

SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority vote over the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, A to Z are lowercased, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms one shingle. Null texts and texts without words return zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, pa.int64())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Null texts and texts without words get fingerprint zero and are matched like any other. Long texts
    are not truncated. Duplicate rows are preserved, and other columns are ignored. ``component_id``
    is null only if every id in the group is null.
    """
    require_columns(docs, ["doc_id", "text"])
    fingerprints = store(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprint_roots = store(
        _with_component_roots(fingerprints, F.col("doc_id"), max_distance)
    )
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components = salted_join(
        fingerprint_roots.drop("first"), component_ids, ["root"]
    ).drop("root")
    return salted_join(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    require_columns(docs, ["doc_id", "text"])
    # Ids may be null or duplicated, so include a hash of the text to help distinguish rows.
    row_key = F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )
    fingerprints = docs.select(
        row_key.alias("identity"), simhash("text", shingle_words).alias("fingerprint")
    )
    groups = _with_component_roots(
        fingerprints, F.col("identity"), max_distance
    ).groupBy("root")
    # A string join key needs no implicit cast, so the window and the join share a single shuffle of the rows.
    canonical_keys = groups.agg(F.min("first").cast("string").alias("identity"))
    return (
        docs.select(
            row_key.cast("string").alias("identity"), F.struct("*").alias("row")
        )
        # Spark also applies the row number limit before the shuffle, so heavily duplicated rows do not cause skew.
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter("copy = 1")
        .join(canonical_keys, "identity")
        .select("row.*")
    )


def _with_component_roots(
    fingerprints: DataFrame, id_col: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum id (``first``) and its component's minimum fingerprint (``root``)."""
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    )
    roots = component_roots(
        hamming_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct_fingerprints.join(roots, "fingerprint", "left")
    return joined.select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
