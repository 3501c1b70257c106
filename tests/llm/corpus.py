"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}
SYLLABLES = {
    "en": "th er ing on an wh ly ble sh ed ou st".split(),
    "de": "sch ein ung ü keit ver ß ach tz ge pf ö".split(),
    "ru": "ст но ен ов ра ли ко по ый ть ще жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÉÀ İß \u00a0no\u00a0break\u2003 \x1c\x85 𝔘😀 \x00 end\n",
    "12345 !!! ...",
    "same same same same same same same",
    "line\nline\r\nline\n\n \n \nline",
]


def generate_text(seed, n_words=80, lang="en") -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text, lower=False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_arrow_table(table_name, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_from_texts(spark, texts, table_name="documents"):
    return make_df(spark, enumerate(texts), table_name)


def read_parquet_rows(data_dir, table_name="documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def evaluate_text_column(spark, texts, column) -> list:
    """Evaluate a column expression over ``text`` and return the values in input order."""
    return [
        value
        for _, value in sorted(
            make_df_from_texts(spark, texts).select("doc_id", column).collect()
        )
    ]
