"""All addresses and numbers in these tests are synthetic or are published examples from the relevant standards."""

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_text_column,
    make_df_from_texts,
    read_parquet_rows,
)
from tests.support import assert_rows
from weighbridge.llm.personal_data import CORE_RECOGNIZERS, mask_pii, find_pii_spans
from weighbridge.llm.queries import document_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_reference_on_random_text(spark):
    rng = random.Random(6)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "0",
        "00000000000255",
        "256",
        "1.2",
        "1.2.3.4",
        "é😀",
        "\n",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+49 30 1234567",
        "order ",
        "x",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    for text, spans in zip(
        texts, evaluate_text_column(spark, texts, find_pii_spans("text"))
    ):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text


def test_pii_counts_and_digests_match_reference(spark, data):
    expected = []
    for doc in read_parquet_rows(data):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [[span[0] for span in spans].count(kind) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows(document_personal_data(spark, data).drop("spans"), expected)


def test_masking_depends_on_checksums_and_context(spark):
    unchanged = [
        None,
        "",
        "GB82 WEST 1234 5698 7654 33",
        "4111111111111112",
        "Order 219-09-9999",
        "we counted 030 1234 5678 sheep",
    ]
    cases = {
        "to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": "to [iban] or [iban].",
        "😀 a@example.org, 10.0.0.1": "😀 [email], [ip]",
        "4111 1111 1111 1111 1225 then": "[embedded_card] 1225 then",
        "+1 (202) 555-0143 4111111111111111": "[us_phone] [embedded_card]",
        "call +1 (202) 555-0143": "call [phone]",
        "SSN 219-09-9999": "SSN [ssn]",
        "Téléphone: 030 1234 5678.": "Téléphone: [local_phone].",
        "me@10.0.0.1!": "[email]!",
        **{text: text for text in unchanged},
    }
    masked_df = mask_pii(make_df_from_texts(spark, cases))
    assert_rows(masked_df.select("doc_id", "text"), enumerate(cases.values()))


def test_context_adjusts_score_and_covered_fallback_span_is_dropped(spark):
    texts = [
        f"{word} 4111111111111111" for word in ("Visa", "just", "invoice", "discard")
    ]
    actual = evaluate_text_column(spark, texts, find_pii_spans("text"))
    assert [(span.kind, span.score) for (span,) in actual] == [
        ("card", score) for score in (1.0, 0.8, 0.55, 0.8)
    ]


def test_handles_long_repetitive_texts_and_many_spans(spark):
    repetitive_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    actual = evaluate_text_column(
        spark, repetitive_texts, find_pii_spans("text", CORE_RECOGNIZERS)
    )
    assert [[span[:3] for span in spans] for spans in actual] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]
    masked_df = mask_pii(
        make_df_from_texts(spark, ["é😀 a@b.org " * 30_000 + "x" * 3000])
    )
    assert masked_df.first().text == "é😀 [email] " * 30_000 + "x" * 3000
