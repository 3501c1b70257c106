import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_text_column,
    make_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows
from weighbridge.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
    tokenize_into_pieces,
)
from weighbridge.llm.queries import document_packing
from weighbridge.llm.tokenizing import token_ids


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_contiguous_packing(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        ".",
        ",",
        "...",
        "'s",
        "'",
        "a",
    ]
    fragments += ["The", "é", "ж", "中", "😀", "12", "<|endoftext|>", "@", "[", "\x7f"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
        + [generate_text(0, 120_000)]
    )
    texts += ["ends in blank lines\n\n"] * 20
    actual = evaluate_text_column(
        spark, texts, token_ids("text", tokenizer_path(name), end_id=2)
    )
    assert list(map(unpacked, actual)) == reference_token_ids(
        texts, tokenizer_path(name)
    )


def test_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        lengths, capacity = rng.choices(
            range(1, 30), k=rng.randrange(9)
        ), rng.randrange(50)
        selected = solve_subset_sum(
            [lengths.count(length) for length in range(50)],
            capacity,
            rng.random() < 0.5,
        )
        sums = (
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in itertools.combinations(lengths, size)
        )
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        ) and selected <= Counter(lengths)


def test_packing_plan_beats_best_fit_decreasing_and_has_bounded_size():
    # Best-fit decreasing packs both length-5 chunks together and needs a third sequence.
    assert list(plan_sequences({5: 2, 4: 2, 3: 2}, 12)) == [({5: 1, 4: 1, 3: 1}, 2)]
    counts = {length: 10**10 // (length + 50) for length in range(1, 1025)}
    plan = list(plan_sequences(counts, 1024))
    packed_counts = Counter()
    for combination, repeats in plan:
        packed_counts.update({length: n * repeats for length, n in combination.items()})
    assert packed_counts == counts and len(plan) < 4000
    assert (
        sum(repeats for _, repeats in plan)
        < 1.001 * sum(length * n for length, n in counts.items()) / 1024
    )


def test_chunks_match_reference_and_packing_is_near_optimal(spark, data):
    docs, expected = read_parquet_rows(data), []
    for doc, ids in zip(
        docs, reference_token_ids([doc["text"] for doc in docs], tokenizer_path())
    ):
        for chunk_index, (start, end) in enumerate(
            itertools.pairwise([0, *sorted(range(len(ids), 0, -1024))])
        ):
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    chunks = document_packing(spark, data).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert_contiguous_packing(chunks, 1024)
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.005 * math.ceil(
        sum(row[3] for row in expected) / 1024
    )


def test_assembled_sequences_preserve_all_chunks(spark, either_scale):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " a" * 15),
        (21, " a" * 16),
        (None, generate_text(1)),
        *[(22, "hot copy")] * 50,
    ]
    chunks_df = tokenize_into_pieces(
        make_df(spark, rows), tokenizer_path(), end_id=2, capacity=16
    )
    assert_rows(
        chunks_df.filter("doc_id IN (20, 21)").drop("ids"),
        [(20, 0, 0, 16), (21, 0, 0, 1), (21, 1, 1, 16)],
    )
    packed_df = pack_pieces(chunks_df, capacity=16)
    packed_chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in packed_chunks) == Counter(
        map(tuple, chunks_df.collect())
    )
    assert_contiguous_packing(packed_chunks, 16)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id][c.offset : c.offset + c.length] == unpacked(c.ids)
        for c in packed_chunks
    )


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=16,
        )


def test_rejects_columns_that_conflict_with_output_columns(spark):
    with pytest.raises(ValueError, match="rename column.* offset"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", "1 AS length", "7 AS Offset"
            )
        )
