import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_df_from_texts,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows, settings
from weighbridge.llm.components import component_roots
from weighbridge.llm.hamming_trie import hamming_links
from weighbridge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from weighbridge.llm.queries import document_near_duplicates
from weighbridge.session import TASK_ROWS_KEY


def plain_fingerprint(text) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_component_roots(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def brute_force_hamming_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_duplicate_groups_match_brute_force(spark, data):
    docs = sorted(read_parquet_rows(data), key=lambda doc: doc["doc_id"])
    fingerprints = [plain_fingerprint(doc["text"]) for doc in docs]
    roots = reference_component_roots(
        range(len(docs)), brute_force_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc["doc_id"], f"{fingerprints[i]:016x}", docs[roots[i]]["doc_id"])
        for i, doc in enumerate(docs)
    ]
    assert_rows(document_near_duplicates(spark, data), expected)


def test_fingerprints_of_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of four", "x " * 70_000]
    groups = sorted(near_duplicate_groups(make_df_from_texts(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in groups] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in groups] == [0, 0, 0, *range(3, len(texts))]


@pytest.mark.parametrize(
    "distance, task_rows", [(3, 10**6), (3, 150), (0, 10**6), (1, 10**6), (6, 10**6)]
)
def test_hamming_trie_components_match_brute_force(spark, distance, task_rows):
    rng, fingerprints = random.Random(distance), {0, 2**63, 2**64 - 1}
    for _ in range(700):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            ),
        }
    # Add a skewed bucket: fingerprints that share a whole block but are sparse enough that one edge affects the components.
    for _ in range(600):
        base = 0xBEEF << 48 | rng.getrandbits(48)
        fingerprints |= {
            base,
            base ^ sum(1 << 16 * block + rng.randrange(16) for block in range(3)),
        }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    with settings(
        spark,
        {TASK_ROWS_KEY: task_rows, "spark.sql.execution.arrow.maxRecordsPerBatch": 100},
    ):
        edges = hamming_links(
            spark.createDataFrame(pa.table({"fingerprint": signed})), distance
        ).collect()
    expected = [
        (signed[i], signed[j])
        for i, j in brute_force_hamming_pairs(list(fingerprints), distance)
    ]
    assert reference_component_roots(signed, edges) == reference_component_roots(
        signed, expected
    )
    assert all(edge.parent < edge.node for edge in edges)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges = hamming_links(
        spark.range(4096).withColumnRenamed("id", "fingerprint"), 3
    ).collect()
    assert len(edges) < 4 * 4096 and set(
        reference_component_roots(range(4096), edges).values()
    ) == {0}


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    roots = component_roots(spark.createDataFrame(edges, "node long, parent long"))
    assert_rows(
        roots,
        [(node, -30) for node in range(-29, 30)]
        + [(node, 100) for node in (*range(101, 400), 999)],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(0, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text.upper()),
        (7, generate_text(1)),
        (7, generate_text(1)),
        (7, generate_text(2)),
    ]
    rows += [(None, generate_text(3)), (None, generate_text(3)), (9, None), (8, "")]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows(
        deduplicated_df,
        [
            (3, long_text + " more"),
            (7, generate_text(1)),
            (7, generate_text(2)),
            (None, generate_text(3)),
            (8, ""),
        ],
    )


def test_texts_are_shuffled_only_once(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(make_df_from_texts(spark, ["a", "b"])).explain()
    # One shuffle for the input rows and one for the IDs to retain.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(identity") == 2
