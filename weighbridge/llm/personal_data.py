"""Detect and mask personal data (PII) using only built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator (Luhn, mod-97 or a range check) confirms them, and nearby
context words raise or lower their score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.expressions import (
    let,
    mask_spans,
    find_pattern_matches,
    running_max_end,
    record,
    text_or_empty,
)
from weighbridge.validation import require_columns

CHARS_BEFORE, CHARS_AFTER = 40, 20
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25

# Context words in English, German, French and Spanish. The last list indicates non-personal identifiers.
EMAIL_WORDS = ("email", "mail", "contact", "kontakt", "courriel", "correo")
ADDRESS_WORDS = ("ip", "address", "host", "client", "login", "adresse", "dirección")
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
BANK_CONTEXT_WORDS = (
    "iban",
    "account",
    "bank",
    "transfer",
    "konto",
    "compte",
    "cuenta",
)
SSN_CONTEXT_WORDS = ("ssn", "social security", "taxpayer")
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "version",
    "rechnung",
    "facture",
    "pedido",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def passes_luhn(value: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    weighted = F.transform(digits, lambda digit, i: digit.cast("int") * (1 + i % 2))
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN is 1 modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    characters = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_valid_card_number(value: Column) -> Column:
    return _digit_count_validator(14, 19)(value) & passes_luhn(value)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a valid match without context. ``clue`` is a cheap prefilter regex that
    any text with a match must satisfy. Spans from a ``fallback`` are dropped if another span covers them.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[Column], Column] | None = None
    clue: str = "[0-9]"
    fallback: bool = False


# Possessive quantifiers and lookbehinds do not change what these four patterns match. They keep
# matching linear-time and avoid stack overflows on very long runs of letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        EMAIL_WORDS,
        clue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ADDRESS_WORDS,
        _has_valid_octets,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, CARD_WORDS, _is_valid_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        PHONE_CONTEXT_WORDS,
        _digit_count_validator(10, 15),
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
        0.9,
        BANK_CONTEXT_WORDS,
        passes_mod_97,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        r"[2-6](?<![0-9]{2})[0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        0.6,
        CARD_WORDS,
        passes_luhn,
        fallback=True,
    ),
    Recognizer(
        "us_phone",
        r"(?:\+1[ .-]?\(?|\()[0-9]{3}[) .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.5,
        SSN_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9][ ()./0-9-]{7,18}[0-9]",
        0.2,
        PHONE_CONTEXT_WORDS,
        _digit_count_validator(9, 12),
        fallback=True,
    ),
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of PII spans with their ``score``, ordered by start and then by recognizer.

    Null or empty text yields no spans. The context window stops at the neighbouring match of the same
    kind. With the default ``min_score``, context cannot remove a core recognizer's span. Text is scanned
    in full at any length, and is the only input: duplicate rows get the same spans, and other columns are ignored.
    """
    text = text_or_empty(text)
    prefilters = sorted({recognizer.clue for recognizer in recognizers})

    def find_candidate_spans(prefilter_hits: Column) -> Column:
        span_arrays = (
            _score_matches(
                text,
                recognizer,
                rank,
                prefilter_hits[prefilters.index(recognizer.clue)],
            )
            for rank, recognizer in enumerate(recognizers)
        )
        return F.sort_array(
            F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)
        )

    def drop_covered_fallbacks(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: ~span["fallback"] | (span["end"] > max_ends[i])
            ),
        )

    spans = let(
        let(F.array(*map(text.rlike, prefilters)), find_candidate_spans),
        drop_covered_fallbacks,
    )
    return F.transform(
        spans,
        lambda span: record(
            **{name: span[name] for name in ("kind", "start", "end", "score")}
        ),
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind in brackets, keeping all other columns regardless of name.

    Null and empty text are unchanged. All rows are returned, including duplicates.
    """
    require_columns(docs, ["text"])
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )


def _score_matches(
    text: Column, recognizer: Recognizer, rank: int, passes_prefilter: Column
) -> Column:
    def score_match(match: Column) -> Column:
        before = F.right(match["before"], F.lit(CHARS_BEFORE))
        after = F.left(match["after"], F.lit(CHARS_AFTER))
        bonus = (
            _contains_any_word(F.concat_ws(" ", before, after), recognizer.context)
            * CONTEXT_BONUS
        )
        penalty = _contains_any_word(before, NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
        score = F.round(
            F.greatest(
                F.least(bonus - penalty + recognizer.score, F.lit(1.0)), F.lit(0.0)
            ),
            6,
        )
        sort_fields = {"start": match["start"], "rank": rank, "end": match["end"]}
        return record(
            **sort_fields,
            kind=recognizer.kind,
            score=score,
            fallback=recognizer.fallback,
        )

    matches = find_pattern_matches(text, recognizer.pattern, passes_prefilter)
    if recognizer.is_valid:
        matches = F.filter(matches, lambda match: recognizer.is_valid(match["value"]))
    return F.transform(matches, score_match)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
    ).cast("int")
