"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage
except the last preserves its input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.decontamination import drop_contaminated
from weighbridge.llm.language_id import filter_by_language, train_language_classifier
from weighbridge.llm.near_duplicates import drop_near_duplicates
from weighbridge.llm.packing import pack_pieces
from weighbridge.llm.personal_data import mask_pii
from weighbridge.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    build_training_chunks,
)
from weighbridge.workspace import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts without a confident prediction.

    Drops gibberish, languages with no labelled examples, and null, empty or letterless texts, regardless of
    length, as well as texts on which three or more languages tie. A missing label alone does not drop a row;
    with no labels at all, every text with letters is kept. Duplicate rows are kept or dropped together,
    and extra columns are preserved.
    """
    classifier = train_language_classifier(docs)
    return (
        filter_by_language(docs, classifier)
        if classifier.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of near or exact duplicates.

    Null and empty texts get fingerprint 0, and long texts are fingerprinted in full. Extra columns are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Long texts are searched in full, and short benchmark items require an
    exact match. Duplicate rows are kept or dropped together, and extra columns are preserved.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars``; both are null for a null text.

    All rows are kept, including empty texts and duplicates. Long texts are scanned in full, and extra
    columns are preserved.
    """
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence.

    A null or empty text yields one chunk containing only the end token; long texts are split as needed.
    Duplicate rows are each packed, equal-length chunks are ordered by a hash of their id, and extra
    columns are dropped.
    """
    return pack_pieces(
        build_training_chunks(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    Each intermediate result is deleted as soon as the next is written to limit storage use.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    return materialize_steps(
        docs, (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    )
