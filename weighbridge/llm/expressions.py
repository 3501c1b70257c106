"""Column expressions for texts and regex match spans. All of them run in the JVM.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column

_SCAN_BLOCK = 64
_PAGE_SIZE = 1024


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array function Spark would reevaluate it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column], levels: int = 2
) -> Column:
    """Return the prefix scan of an integer array under an associative ``combine``, with a leading zero.

    Appending to an array copies it, so small blocks are scanned separately and then combined with
    the running total of the preceding blocks. Two ``levels`` of blocking keep the cost linear for any array.
    """

    def step(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    if not levels:
        return F.aggregate(values, F.array(F.lit(0)), step)

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            starts,
            lambda start: prefix_scan(F.slice(items, start, _SCAN_BLOCK), combine, 0),
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _SCAN_BLOCK), lambda value: combine(carry, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        totals = F.transform(
            F.slice(blocks, 1, F.size(blocks) - 1), lambda block: block[_SCAN_BLOCK]
        )
        return F.flatten(
            F.zip_with(blocks, prefix_scan(totals, combine, levels - 1), apply_carry)
        )

    return let(let(values, scan_blocks), merge_blocks)


def find_pattern_matches(text: Column, pattern: str, prefilter: Column) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it up to
    the adjacent matches. Only texts for which ``prefilter`` is true are searched.
    """

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return let(
            ends,
            lambda end: F.transform(
                values, lambda value, i: build_match(value, end[i + 1], gaps, i)
            ),
        )

    def build_match(value: Column, end: Column, gaps: Column, i: Column) -> Column:
        return record(
            start=end - F.length(value),
            end=end,
            value=value,
            before=gaps[i],
            after=gaps[i + 1],
        )

    segments = record(
        values=F.regexp_extract_all(text, F.lit(pattern), 0),
        gaps=F.split(text, pattern),
    )
    # Use a null-safe comparison, since a null would not short-circuit the regex evaluation.
    return F.when(
        prefilter.eqNullSafe(True) & text.rlike(pattern), let(segments, locate_matches)
    ).otherwise(F.array())


def record(**fields: Column | str | float) -> Column:
    """Build a struct from columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], F.greatest)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind, e.g. ``[email]``. Spans must be sorted by start.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """

    def rebuild_text(context: Column) -> Column:
        matches = context["spans"]
        max_ends = context["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            pages = F.slice(
                context["pages"],
                (start / _PAGE_SIZE).cast("int") + 1,
                ((end - start) / _PAGE_SIZE).cast("int") + 2,
            )
            return F.array_join(pages, "").substr(start % _PAGE_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            masked = F.concat(
                slice_text(max_ends[i], span["start"]),
                F.lit("["),
                span["kind"],
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], masked)

        return F.concat(
            F.array_join(F.transform(matches, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    # Indexing into a UTF-8 string requires a linear scan, so split the text into fixed-size pages first.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)

    def mask(matches: Column) -> Column:
        context = record(spans=matches, reach=running_max_end(matches), pages=pages)
        return F.when(F.size(matches) > 0, let(context, rebuild_text)).otherwise(text)

    return let(spans, mask)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
