import os
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_df_from_texts,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows
from weighbridge.llm.byte_pairs import (
    decode_ids,
    encode_documents,
    encode_words,
    read_ranks,
    build_vocabulary,
)
from weighbridge.llm.queries import RANKS_FILE, document_token_ids
from weighbridge.llm.word_split import SPLIT_PATTERN

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_test_ranks(file_name=RANKS_FILE):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_corpus_documents_match_tiktoken_and_round_trip(spark, data):
    encode = make_reference_encoder(load_test_ranks())
    expected = []
    for doc in read_parquet_rows(data):
        ids = encode(doc["text"])
        text = doc["text"].encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text).hexdigest(),
            )
        )
    assert_rows(document_token_ids(spark, data), expected)


@pytest.mark.parametrize(
    "name, slab_bytes", [(RANKS_FILE, 12 << 20), ("byte_bpe_multi_50k.tiktoken", 4000)]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, slab_bytes):
    rng = random.Random(1)
    ranks = load_test_ranks(name)
    alphabet = [*"aes'lt .0-=\n\t\r\x1c\x85\xa0 é²٣中😀́", "'ll", "  ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)),
    ]
    texts += [
        generate_text(1, 200_000, "ru"),
        generate_text(2, 2000).replace(" ", ""),
        *(unit * 5001 for unit in ("a", "th", " ", "=-")),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    vocabulary = build_vocabulary(ranks)
    encode = make_reference_encoder(ranks)
    encoded = encode_documents(
        make_df(spark, rows).withColumn("ids", F.lit("extra")),
        vocabulary,
        slab_bytes=slab_bytes,
    )
    expected = [(doc_id, encode(text), text or "") for doc_id, text in rows]
    assert_rows(
        encoded.select("*", decode_ids("ids", vocabulary).cast("string")), expected
    )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    # After a letter or digit, 's is one token; any other symbol is grouped with the apostrophe instead.
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join([*characters[start : start + 4096], ""])
        for start in range(0, len(characters), 4096)
    ]
    ranks = load_test_ranks()
    actual = dict(
        encode_documents(
            make_df_from_texts(spark, texts), build_vocabulary(ranks)
        ).collect()
    )
    assert [
        i
        for i, ids in enumerate(map(make_reference_encoder(ranks), texts))
        if actual[i] != ids
    ] == []


def test_rejects_pattern_with_capture_groups(spark):
    with pytest.raises(ValueError, match="must not capture"):
        encode_documents(
            make_df_from_texts(spark, ["a b"]),
            build_vocabulary(BYTE_RANKS),
            pattern=r"( ?)\w+",
        )


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranks = BYTE_RANKS | {
        token: 300 + 2 * i for i, token in enumerate(rng.sample(tokens, 40))
    }
    words = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 40))) for _ in range(200)
    ]
    actual = encode_words(pa.array(words, pa.binary()), build_vocabulary(ranks))
    assert actual.to_pylist() == list(map(make_reference_encoder(ranks), words))


def test_encodes_million_byte_word_in_one_step_per_merge():
    vocabulary = build_vocabulary(BYTE_RANKS | {b"aa": 256, b"aaaa": 257})
    assert encode_words(pa.array([b"a" * 1_000_003]), vocabulary).to_pylist() == [
        pack_ids([257] * 250_000 + [256, 97])
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encodes_empty_and_null_input(spark, texts):
    assert_rows(
        encode_documents(
            make_df_from_texts(spark, texts), build_vocabulary(BYTE_RANKS)
        ),
        [(i, b"") for i in range(len(texts))],
    )


def test_unknown_token_ids_decode_to_null(spark):
    packed_ids = [
        pack_ids([104, 300]),
        b"",
        None,
        pack_ids([104, 299]),
        pack_ids([2**32 - 1]),
        pack_ids([0xC3]),
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(packed_ids)), "n int, ids binary"
    ).coalesce(1)
    decoded = ids_df.select(
        "n", decode_ids("ids", build_vocabulary(BYTE_RANKS | {b"ey": 300}))
    )
    assert_rows(decoded, enumerate([b"hey", b"", None, None, None, b"\xc3"]))


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}])
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError, match="all 256 bytes"):
        build_vocabulary(ranks)
