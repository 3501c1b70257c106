"""Test the pipeline and every query on edge-case and empty tables. All PII in these tests is synthetic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_df_from_texts,
    generate_text,
    make_arrow_table,
)
from weighbridge.llm import queries

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [
    (i, generate_text(i, lang=lang), lang, "web", 0)
    for i, lang in enumerate(["en", "de"] * 10)
]
ROWS = {
    "documents": [
        *CLEAN_DOCS,
        *[(30, generate_text(30), None, None, None)] * 2,
        (None, generate_text(31), "en"),
        (32, generate_text(32) + " write to nobody@example.org", "en"),
        (33, generate_text(33, 60_000), "en"),
        (34, generate_text(33, 60_000) + " edited", "en"),
        (35, f"{generate_text(35)} {BENCHMARK_TEXT}", "en"),
        *((40 + i, text, "en") for i, text in enumerate([None, "", " ", "12 34"])),
        (44, "Wczoraj poszliśmy do sklepu po chleb i mleko.", None),
        (45, "xqzv kjwq zzxp qqvk", None),
        (46, f"{generate_text(46)} Who wrote Hamlet?", "en"),
    ],
    "pages": [
        (None, None, None),
        *[(1, "http://a.net/en/3", "<p>twice")] * 2,
        *((2, t, t) for t in EDGE_CASE_TEXTS),
    ],
    "benchmark": [
        (None, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (1, None),
        (2, ""),
        (3, "Who wrote Hamlet?"),
    ],
    "labels": [(None, None, None), (3, 0, None), (3, 1, 0)],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity copy fingerprint root passages prediction score held_out spans text_key satisfied host path site "
    "token tokens blocked ids piece start length offset slice rank counts x stratum kept word part _salt with.dot "
    "digest entries noise estimate held prefix"
).split()
QUERIES = {
    queries.document_near_duplicates: "documents",
    queries.page_url_verdicts: "pages",
    queries.document_languages: "documents",
    queries.document_contamination: "documents",
    queries.document_personal_data: "documents",
    queries.document_packing: "documents",
    queries.document_likelihoods: "documents",
    queries.document_secrets: "documents",
    queries.document_quality: "documents",
    queries.page_main_texts: "pages",
    queries.document_token_ids: "documents",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    data_dirs = {
        dataset: str(tmp_path_factory.mktemp(dataset)) for dataset in ("odd", "empty")
    }
    for name in SCHEMAS:
        table = make_arrow_table(name, ROWS[name])
        pq.write_table(table[:0], f"{data_dirs['empty']}/{name}.parquet")
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, f"{data_dirs['odd']}/{name}.parquet")
    return data_dirs


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run the queries concurrently, since a single small query leaves most cores idle."""

    def collect_rows(query, dataset):
        return query(spark, folders[dataset]).collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            (query, dataset): pool.submit(collect_rows, query, dataset)
            for query in QUERIES
            for dataset in folders
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_result_per_edge_case_row_and_handles_empty_input(results, query):
    rows = [
        row for row in results[query, "odd"].result() if not row.asDict().get("piece")
    ]
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in ROWS[QUERIES[query]]
    )
    values = [value for row in rows for value in row]
    assert "extra" not in values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert results[query, "empty"].result() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.page_url_verdicts,
        queries.document_personal_data,
        queries.document_secrets,
    ],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, folders, capsys, query):
    query(spark, folders["odd"]).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folders, tmp_path):
    docs, dropped_ids = spark.read.parquet(f"{folders['odd']}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_id_counts = Counter(row.doc_id for row in docs.collect())
        stage(spark, docs, folders["odd"]).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = sorted(
            (input_id_counts - Counter(row.doc_id for row in docs.collect())).elements()
        )
        assert docs.dtypes == input_dtypes
    assert list(dropped_ids.values()) == [
        [40, 41, 42, 43, 44, 45],
        [30, 34],
        [35, 46],
        [],
    ]
    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert all(output_by_id[doc_id].text == text for doc_id, text, *_ in CLEAN_DOCS)
    assert output_by_id[32].text == generate_text(
        32
    ) + " write to [email]" and output_by_id[32].n_chars == len(output_by_id[32].text)
    assert {value for row in output_by_id.values() for value in row[5:]} == {"extra"}

    packed_df = corpus_pipeline.run(spark, folders["odd"]).select(
        "doc_id", "piece", "ids"
    )
    assert Counter(packed_df.collect()) == Counter(
        queries.build_training_chunks(docs).select(packed_df.columns).collect()
    )


def test_empty_corpus_produces_empty_output(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).collect() == []


def test_language_filter_does_not_drop_unlabeled_corpus(spark, folders):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_df_from_texts(spark, ["words", "123", None]), folders["odd"]
    )
    assert [row.text for row in filtered_df.collect()] == ["words"]
