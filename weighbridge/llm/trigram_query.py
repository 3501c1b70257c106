"""Derive the trigrams a text must contain to match a regular expression (based on Cox 2012).

The pattern is expanded into alternatives, each a sequence of positions. A position is either a set of
allowed characters or ``UNKNOWN``, a wildcard for any substring. Unsupported constructs become
``UNKNOWN``, so a query may produce false positives but never false negatives.
"""

from __future__ import annotations

import math
import re
from itertools import product
from re import _constants as syntax
from re import _parser

Term = frozenset[str]  # OR of trigrams.
Clause = frozenset[Term]  # AND of terms.
Expansion = tuple[frozenset[str] | None, ...]

UNKNOWN = None
MAX_EXPANSIONS = 256
MAX_TERM_TRIGRAMS = 16
_PRINTABLE = range(0x20, 0x7F)
# Java interprets nested classes, class intersections, Unicode case folding and free-spacing mode differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-zA-Z]*[uUx]")


def build_trigram_query(pattern: str) -> frozenset[Clause] | None:
    """Return an OR of clauses that every matching text satisfies, or None if no required trigram can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        parsed = _parser.parse(pattern)
    except re.error:
        return None
    clauses = {
        _build_clause(expansion)
        for expansion in _expand_sequence(
            parsed, bool(parsed.state.flags & re.IGNORECASE)
        )
    }
    if not all(clauses):
        return None
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _build_clause(expansion: Expansion) -> Clause:
    windows = (
        window
        for window in zip(expansion, expansion[1:], expansion[2:])
        if UNKNOWN not in window
    )
    selective_windows = (
        window for window in windows if math.prod(map(len, window)) <= MAX_TERM_TRIGRAMS
    )
    return frozenset(
        frozenset(map("".join, product(*window))) for window in selective_windows
    )


def _expand_sequence(sequence, ignore_case: bool) -> list[Expansion]:
    return _concatenate(
        [_expand_node(opcode, value, ignore_case) for opcode, value in sequence]
    )


def _concatenate(parts: list[list[Expansion]]) -> list[Expansion]:
    expansions = [()]
    for part in parts:
        suffixes = (
            part if len(expansions) * len(part) <= MAX_EXPANSIONS else [(UNKNOWN,)]
        )
        expansions = [prefix + suffix for prefix in expansions for suffix in suffixes]
    return expansions


def _expand_node(opcode, value, ignore_case: bool) -> list[Expansion]:
    match opcode:
        case syntax.LITERAL:
            return [(_expand_character_class([(opcode, value)], ignore_case),)]
        case syntax.IN:
            return [(_expand_character_class(value, ignore_case),)]
        case syntax.BRANCH:
            return [
                expansion
                for branch in value[1]
                for expansion in _expand_sequence(branch, ignore_case)
            ]
        case syntax.SUBPATTERN:
            _, flags_on, flags_off, inner = value
            return _expand_sequence(
                inner,
                bool(ignore_case or flags_on & re.IGNORECASE)
                and not flags_off & re.IGNORECASE,
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, inner = value
            inner_expansions = _expand_sequence(inner, ignore_case)
            if (min_repeats, max_repeats) == (0, 1):
                return [(), *inner_expansions]
            # Unrolling more than three repetitions yields no new trigrams.
            n_unrolled = min(min_repeats, 3)
            return _concatenate(
                [inner_expansions] * n_unrolled
                + [[(UNKNOWN,)]] * (max_repeats > n_unrolled)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [()]
    return [(UNKNOWN,)]


def _expand_character_class(members, ignore_case: bool) -> frozenset[str] | None:
    characters = ""
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return UNKNOWN
        first, last = value if opcode == syntax.RANGE else (value, value)
        if first not in _PRINTABLE or last not in _PRINTABLE:
            return UNKNOWN
        characters += "".join(map(chr, range(first, last + 1)))
    return frozenset(characters + characters.swapcase() if ignore_case else characters)
