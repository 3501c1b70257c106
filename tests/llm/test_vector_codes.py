import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import read_parquet_rows
from tests.support import assert_rows
from weighbridge.llm import hilbert_blocks, vector_codes
from weighbridge.llm.hilbert_blocks import (
    split_into_blocks,
    sum_by_centroid,
    hilbert_keys,
    hilbert_order,
    find_candidate_centroids,
)
from weighbridge.llm.queries import embedding_codes
from weighbridge.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_arrow_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_quantize(rows):
    valid_rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    valid_rows.sort(
        key=lambda row: (row["vec_id"] is None, row["vec_id"] or 0, row["embedding"])
    )
    vectors = np.array(
        [[math.floor(4096 * x) for x in row["embedding"]] for row in valid_rows]
    )
    codes, errors, codebook_values = [""] * len(valid_rows), 0, []
    for points in np.split(vectors, 8, axis=1):
        centroids = points[:16].copy()
        for _ in range(6):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codes = [
            f"{code}{index:02x}"
            for code, index in zip(
                codes, squared_distances(points, centroids).argmin(axis=1)
            )
        ]
        errors += squared_distances(points, centroids).min(axis=1)
        codebook_values += centroids.ravel().tolist()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors.tolist()):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (row["vec_id"], *encoded, error_by_label[row["label"]], digest)
        for row, *encoded in zip(valid_rows, codes, errors.tolist())
    ]


@pytest.mark.parametrize("n_axes, bits", [(1, 5), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_prunes_candidates_and_single_candidate_blocks_use_precomputed_sums():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = centroids[rng.integers(16, size=20_001)] + rng.integers(
        -150, 150, (20_001, 8)
    )
    blocks = split_into_blocks(points[hilbert_order(points)], 32)
    n_candidates = find_candidate_centroids(blocks, centroids).sum(axis=1)
    assert (
        n_candidates.mean()
        < 1.5
        < 10
        < find_candidate_centroids(split_into_blocks(points, 32), centroids)
        .sum(axis=1)
        .mean()
    )

    blocks.points[n_candidates == 1] = 0
    nearest = squared_distances(points, centroids).argmin(axis=1)
    expected = [
        [*points[nearest == index].sum(axis=0), (nearest == index).sum()]
        for index in range(16)
    ]
    assert sum_by_centroid(blocks, centroids).tolist() == expected


@pytest.mark.parametrize(
    "low, span",
    [(0, 1), (-8000, 16_383), (-8000, 16_384), (2**31 - 5, 9), (-(2**28), 2**29)],
)
def test_distance_kernels_are_exact_across_int32_boundary(monkeypatch, low, span):
    monkeypatch.setattr(hilbert_blocks, "_KERNEL_CELLS", 200)
    rng = np.random.default_rng(span)
    points, centroids = (
        low + span * rng.integers(2, size=shape) for shape in ((90, 32, 8), (16, 8))
    )
    candidate_mask = rng.permuted(np.arange(16) <= np.arange(90)[:, None] % 16, axis=1)
    points[:, 0], centroids[0], candidate_mask[0] = low + span, low, np.arange(16) == 0
    expected = np.where(
        candidate_mask[:, None],
        squared_distances(points.reshape(-1, 8), centroids).reshape(90, 32, 16),
        2**63 - 1,
    )
    nearest, distance = hilbert_blocks.find_nearest_centroids(
        points, candidate_mask, centroids
    )
    assert np.array_equal(nearest, expected.argmin(axis=2)) and np.array_equal(
        distance, expected.min(axis=2)
    )


def test_embedding_codes_match_brute_force(spark, data):
    assert_rows(
        embedding_codes(spark, data),
        brute_force_quantize(read_parquet_rows(data, "embeddings")),
    )


@pytest.mark.parametrize("n_vectors, dimension", [(5, 8), (900, 16), (60, 8 * 70)])
def test_ties_duplicates_and_invalid_rows_match_brute_force(
    spark, either_scale, tmp_path, n_vectors, dimension
):
    rng = np.random.default_rng(n_vectors)
    # Low-cardinality values produce many ties, and a third of the rows share the same vector.
    vectors = (rng.integers(-5, 5, (n_vectors, dimension)) / 8192).tolist()
    rows = [
        (n_vectors - i, vectors[i if i % 3 else 0], [None, 1, 2][i % 4 % 3])
        for i in range(n_vectors)
    ]
    invalid_rows = [
        (-i, [x, *vectors[1][1:]], 1)
        for i, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    table = make_arrow_table(
        [
            *rows,
            rows[-1],
            (None, vectors[2], None),
            (-7, None, 1),
            (-8, [], 1),
            *invalid_rows,
        ]
    )
    for name in ("codes", "error", "errors", "row", "part", "length", "with.dot"):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_rows(
        embedding_codes(spark, str(tmp_path)), brute_force_quantize(table.to_pylist())
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [math.nan] * 8, None)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    pq.write_table(make_arrow_table(rows), tmp_path / "embeddings.parquet")
    assert embedding_codes(spark, str(tmp_path)).collect() == []


def test_training_is_independent_of_partitioning_and_codes_decode_to_centroids(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(300, 12)).astype(np.float32)
    df = spark.createDataFrame(
        make_arrow_table([*enumerate(vectors.tolist()), (-1, [1.0] * 5)])
    )
    codebooks = train_codebooks(
        df.coalesce(1), n_parts=3, n_entries=20, n_rounds=2, scale=64
    )
    monkeypatch.setattr(vector_codes, "_COMPONENTS_AT_ONCE", 500)
    assert np.array_equal(
        train_codebooks(df.repartition(5), 3, 20, 2, 64).entries, codebooks.entries
    )

    decoded = (
        encode_vectors(df, codebooks)
        .select("vec_id", "error", decode_vectors("codes", codebooks))
        .collect()
    )
    assert sorted(row.vec_id for row in decoded) == list(range(300))
    for vec_id, error, vector in decoded:
        assert (
            error
            == (
                (np.floor(64 * vectors[vec_id]) - np.floor(64 * np.array(vector))) ** 2
            ).sum()
        )


@pytest.mark.parametrize(
    "vector, message", [([1.0] * 12, "equal parts"), ([1e30] * 8, "too large")]
)
def test_rejects_vectors_that_cannot_be_quantized(spark, vector, message):
    with pytest.raises(ValueError, match=message):
        train_codebooks(spark.createDataFrame(make_arrow_table([(1, vector)])))
