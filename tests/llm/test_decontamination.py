import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_df_from_texts,
    generate_text,
    read_parquet_rows,
)
from weighbridge.llm import qgram_filter
from weighbridge.llm.batches import normalize_texts
from weighbridge.llm.decontamination import (
    PassageSearchConfig,
    find_benchmark_passages,
    drop_contaminated,
)
from weighbridge.llm.qgram_filter import (
    WindowSearch,
    find_window_matches,
    index_windows,
)
from weighbridge.llm.queries import document_contamination
from weighbridge.sources.files import Folder


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using the full DP table."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, start=1):
        row = np.append(i, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "search, hits_at_once",
    [
        (PassageSearchConfig(), 1 << 19),
        (
            PassageSearchConfig(
                window=30, stride=7, error_rate=0.2, q=3, index_bytes=300
            ),
            500,
        ),
    ],
)
def test_qgram_filter_matches_brute_force_alignment(
    spark, monkeypatch, search, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(qgram_filter, "_POSITIONS_AT_ONCE", hits_at_once)
    rng = random.Random(4)
    items = [generate_text(f"item {n_words}", n_words) for n_words in (5, 9, 16, 24)]
    # Synthetic copies with typos, some at the very start or end of their documents.
    copies = [
        apply_random_edits(rng.choice(items), rng.randrange(22), rng) for _ in range(48)
    ]
    texts = [
        f"{generate_text(i, i % 3 * 6)} {copy} {generate_text(-i, i % 2 * 6)}".strip()
        for i, copy in enumerate(copies)
    ]

    expected = {}
    for item_id, item in enumerate(items):
        width = min(len(item), search.window)
        starts = {*range(0, len(item) - width, search.stride), len(item) - width}
        for doc_id, text in enumerate(texts):
            edits = np.array(
                [
                    substring_edit_distance(
                        item[start : start + width], normalize_text(text)
                    )
                    for start in starts
                ]
            )
            if edits.min() <= search.edits(width):
                expected[doc_id, item_id] = (
                    edits.min(),
                    np.mean(edits <= search.edits(width)),
                )
    rows = find_benchmark_passages(
        make_df_from_texts(spark, texts).coalesce(2),
        make_df_from_texts(spark, items, "benchmark"),
        search,
    ).collect()
    assert {
        (row.doc_id, p.item_id): (p.edits, p.share)
        for row in rows
        for p in row.passages
    } == expected
    assert 10 < len(expected) < len(texts)


def build_passage_index(passage, search):
    return index_windows(
        to_code_points(passage, 1), np.array([1]), np.array([len(passage)]), search
    )


def to_code_points(text, gap):
    return normalize_texts(pa.array([text], pa.binary()), "LN", gap).codes


@pytest.mark.parametrize("search", [WindowSearch(), WindowSearch(error_rate=0.25, q=5)])
def test_finds_match_with_max_edits_at_any_positions(search):
    rng = random.Random(6)
    for length in range(20, 81):
        passage = "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), length)))
        index = build_passage_index(passage, search)
        max_edits = int(search.edits(length))
        for _ in range(12):
            # Worst case: each edit affects a different q-gram.
            edited = passage
            for gram in sorted(
                rng.sample(range(length // search.q), max_edits), reverse=True
            ):
                pos = gram * search.q + rng.randrange(search.q)
                edited = (
                    edited[:pos]
                    + rng.choice(["", "x", "x" + edited[pos]])
                    + edited[pos + 1 :]
                )
            matches = np.hstack(
                list(
                    find_window_matches(
                        to_code_points(edited, search.band_step + 1), index, search
                    )
                )
            )
            assert matches[3].min() == substring_edit_distance(passage, edited)


@pytest.mark.parametrize(
    "item, text, found",
    [
        (
            "Who wrote Hamlet?",
            "Quiz: WHO wrote\n'Hamlet'? Guess.",
            "WHO wrote\n'Hamlet",
        ),
        ("Who wrote Hamlet?", "who wrote Hamlets", None),
        ("Who wrote Hamlet?", "who wrote a Hamlet", None),
        (
            "中华人民共和国的首都是哪一座城市呢？",
            "请问中华人民共和国的首都是哪一座城市呢我不知道",
            "中华人民共和国的首都是哪一座城市呢",
        ),
        ("x", "x, then 😀 x and xx", "x, then 😀 x"),
        (" +-*/ ", "é +-*/", "+-*/"),
        ("+-*/", "a+-*/b", None),
    ],
)
def test_short_items_require_exact_whole_word_match(spark, item, text, found):
    benchmark = make_df(
        spark, [(2, item), (1, item), (3, generate_text("item", 30))], "benchmark"
    ).coalesce(1)
    rows = sorted(
        find_benchmark_passages(
            make_df_from_texts(spark, ["who wrote", text, None]).coalesce(1), benchmark
        ).collect()
    )
    expected = [(1, item_id, found, 0, 1.0) for item_id in (1, 2) if found]
    assert [
        (row[0], p.item_id, text[p.start : p.end], p.edits, p.share)
        for row in rows
        for p in row[1]
    ] == expected


def test_sharded_benchmark_gives_same_rows_without_materializing_text(
    spark, either_scale, store_folder
):
    def get_stored_bytes():
        return store_folder.size_of("") + Folder(
            spark, spark.sparkContext.getCheckpointDir()
        ).size_of("")

    items = [*(generate_text(f"item {i}", 30) for i in range(6)), "a short one"]
    rows = [
        (
            i % 7 or None,
            f"{generate_text(i, 3000)} {' '.join(items[i % 10 : i % 10 + 3])}",
        )
        for i in [*range(40), 3]
    ]
    docs = make_df(spark, rows)
    benchmark = make_df_from_texts(spark, items, "benchmark")
    expected = find_benchmark_passages(docs, benchmark).collect()
    config = PassageSearchConfig(index_bytes=500)
    bytes_before = get_stored_bytes()
    assert sorted(
        find_benchmark_passages(docs, benchmark, config).collect(), key=repr
    ) == sorted(expected, key=repr)
    assert (
        drop_contaminated(docs, benchmark, config).count()
        == sum(not row.passages for row in expected)
        == 12
    )
    assert get_stored_bytes() - bytes_before < sum(len(text) for _, text in rows) / 5


def test_work_is_bounded_for_repetitive_text_and_frequent_qgrams(monkeypatch):
    def spy_dense_regions(text_positions, *args):
        regions = dense_regions(text_positions, *args)
        call_stats.append((len(text_positions), regions.shape[1]))
        return regions

    dense_regions = qgram_filter._dense_regions
    search = WindowSearch()
    monkeypatch.setattr(qgram_filter, "_dense_regions", spy_dense_regions)
    call_stats, zeros_index = [], build_passage_index("0 " * 500 + "0", search)
    assert (
        np.hstack(
            list(
                find_window_matches(to_code_points("0 " * 8000, 9), zeros_index, search)
            )
        )[3].min()
        == 0
    )
    assert np.sum(call_stats, axis=0)[1] < 5000

    def make_frequent_qgram_text(first_code_point):
        return "".join(
            f"{'formulas' if i % 2 else chr(first_code_point + i) * 8}"
            for i in range(4000)
        )

    call_stats, frequent_index = [], build_passage_index(
        make_frequent_qgram_text(0x4E00), search
    )
    assert not list(
        find_window_matches(
            to_code_points(make_frequent_qgram_text(0x6000), 9), frequent_index, search
        )
    )
    assert np.sum(call_stats) < 100


def test_incidental_phrase_overlaps_are_pruned_before_alignment(monkeypatch):
    def spy_shares_halves(marks, window, *args):
        passed = shares_halves(marks, window, *args)
        call_stats.append((len(window), passed.sum()))
        return passed

    call_stats = []
    shares_halves = qgram_filter._shares_halves
    search = WindowSearch()
    monkeypatch.setattr(qgram_filter, "_shares_halves", spy_shares_halves)
    phrases = [generate_text(i, 9)[:25].strip() for i in range(300)]
    list(
        find_window_matches(
            to_code_points(" ".join(phrases[::-2]), 9),
            build_passage_index(" ".join(phrases), search),
            search,
        )
    )
    n_regions, n_aligned = np.sum(call_stats, axis=0)
    assert n_regions > 2000 and n_aligned < n_regions / 100


def test_reformatted_passage_offsets_refer_to_original_text(spark):
    item = generate_text("item", 30)
    reformatted = item.upper().replace(" ", " -\n ")
    docs = make_df_from_texts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"😀  ... {generate_text(1)} «{reformatted}» {generate_text(2, 100_000)}",
        ],
    )
    benchmark = make_df(
        spark, [(7, item), (7, item), (8, None), (9, ""), (10, " \n")], "benchmark"
    )
    (row,) = (
        find_benchmark_passages(docs, benchmark).filter("size(passages) > 0").collect()
    )
    start = len(f"😀  ... {generate_text(1)} «")
    assert [tuple(passage) for passage in row.passages] == [
        (7, start, start + len(reformatted), 0, 1.0)
    ]
    assert drop_contaminated(docs, benchmark).count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_TEXTS) + 1
    )


def test_matches_do_not_span_document_boundaries(spark):
    item = generate_text("item", 30)[:90]
    docs = make_df_from_texts(spark, [item[:45], item[45:]]).coalesce(1)
    assert (
        drop_contaminated(docs, make_df_from_texts(spark, [item], "benchmark")).count()
        == 2
    )


def test_flags_all_verbatim_matches_with_few_false_positives(spark, data):
    items = [item["text"] for item in read_parquet_rows(data, "benchmark")]
    verbatim = {
        doc["doc_id"]
        for doc in read_parquet_rows(data)
        if any(item in doc["text"] for item in items)
    }
    flagged = {
        row.doc_id
        for row in document_contamination(spark, data).filter("contaminated").collect()
    }
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.1 * len(verbatim)
