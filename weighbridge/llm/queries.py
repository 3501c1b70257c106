"""Queries that apply the corpus operators to full tables in a data directory."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.byte_pairs import encode_documents, read_ranks, build_vocabulary
from weighbridge.llm.decontamination import find_benchmark_passages
from weighbridge.llm.expressions import format_spans
from weighbridge.llm.language_id import predict_language, train_language_classifier
from weighbridge.llm.language_model import score_documents, train_language_model
from weighbridge.llm.lexical_search import build_inverted_index, rank_documents
from weighbridge.llm.main_text import extract_main_text
from weighbridge.llm.near_duplicates import near_duplicate_groups
from weighbridge.llm.packing import pack_pieces, tokenize_into_pieces
from weighbridge.llm.personal_data import CORE_RECOGNIZERS, find_pii_spans
from weighbridge.llm.quality import evaluate_quality
from weighbridge.llm.secret_scan import CORE_RULES, find_secrets
from weighbridge.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_path,
)
from weighbridge.llm.vector_codes import encode_vectors, train_codebooks
from weighbridge.operators.joins import lookup_join
from weighbridge.sources.files import Folder
from weighbridge.workspace import store

__all__ = [
    "benchmark_rankings",
    "document_contamination",
    "document_languages",
    "document_likelihoods",
    "document_near_duplicates",
    "document_packing",
    "document_personal_data",
    "document_quality",
    "document_secrets",
    "document_token_ids",
    "embedding_codes",
    "page_main_texts",
    "page_url_verdicts",
]

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
RANKS_FILE = "byte_bpe_50k.tiktoken"
_BYTES_PER_TASK = 1 << 19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file is repartitioned, since it would otherwise use only one core."""
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    table = spark.read.parquet(folder.child(file_name))
    if len(table.inputFiles()) > 1:
        return table
    n_tasks = folder.size_of(file_name) // _BYTES_PER_TASK
    n_cores = spark.sparkContext.defaultParallelism
    return table.repartition(min(n_tasks, n_cores)) if 1 < n_tasks <= 256 else table


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching site rule or mined rule.

    Rules are mined from pages whose path ends in the id of a labelled document. A page is
    labelled as blocked if that document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = F.expr("max(toxic = 1 OR quality = 0) AS blocked")
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_blocked)
    )
    doc_id = F.regexp_extract(
        url_path("url"), r"/([0-9]++)(?:/|\.html?)?$", 1
    ).try_cast("long")
    examples = (
        pages.select("url")
        .distinct()
        .withColumn("doc_id", doc_id)
        .join(labels, "doc_id")
    )
    return classify_urls(pages, SITE_RULES, mine_block_rules(examples)).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. A third of the documents are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = predict_language(
        "text", train_language_classifier(docs.filter(~held_out))
    )
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "prediction.language AS lang_pred", "prediction.score"
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and ``item_id:start:end`` spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    spans = F.transform(
        "passages", lambda passage: passage.withField("kind", passage["item_id"])
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        (F.size("passages") > 0).alias("contaminated"),
        F.size("passages").cast("long").alias("n_items"),
        format_spans(spans).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, and all of its PII spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs.select("doc_id", find_pii_spans("text").alias("spans"))
    return _build_span_report(
        spans_df, [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = build_training_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks with the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return tokenize_into_pieces(
        docs, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigram and language model log10 probabilities per document. A seventh are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret assignment, access key and long hex string counts, and all of its secret spans."""
    spans_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in CORE_RULES])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, filter result and outlier distance within its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with its length in code points."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid vector by product quantization with eight subvectors.

    Returns the hex code, the quantization error, the total error for the vector's label and a digest
    of the codebooks. Null labels form one group.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(
        vectors, n_parts=8, n_entries=16, n_rounds=6, scale=4096
    )
    encoded_df = store(encode_vectors(vectors, codebooks, keep=["vec_id", "label"]))
    label_errors = encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup_join(
        encoded_df, label_errors, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.expr(
            "array_join(transform(codes, code -> lpad(lower(hex(code)), 2, '0')), '') AS code"
        ),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, with their ranks and scores."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(build_inverted_index(docs), benchmark, k=10)


def document_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = build_vocabulary(
        read_ranks(_tokenizer_path(tokenizer_dir, RANKS_FILE))
    )
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.expr("length(ids) DIV 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_span_report(spans_df: DataFrame, core_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest for spans of the core kinds, plus the formatted list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
