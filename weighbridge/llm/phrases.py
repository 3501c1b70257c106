"""Exact, whole-word matching of many short phrases in one pass, using an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import regex

# Scripts written without spaces between words, where any position may be a word boundary.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def build_phrase_automaton(
    phrases: Sequence[tuple[str, int]],
) -> ahocorasick.Automaton | None:
    """Build an automaton from (non-empty phrase, ID) pairs, or return None if there are no phrases."""
    automaton = ahocorasick.Automaton()
    for phrase, phrase_id in phrases:
        if phrase not in automaton:
            automaton.add_word(phrase, (len(phrase), []))
        automaton.get(phrase)[1].append(phrase_id)
    automaton.make_automaton()
    return automaton if phrases else None


def find_phrases(
    automaton: ahocorasick.Automaton, text: str
) -> Iterator[tuple[int, int, int]]:
    """Return each matching phrase's ID, the start of its first occurrence and the end of its last."""
    matches = {}
    for last_index, (length, phrase_ids) in automaton.iter(text):
        start, end = last_index + 1 - length, last_index + 1
        if _is_word_boundary(text, start) and _is_word_boundary(text, end):
            matches.setdefault(phrase_ids[0], [phrase_ids, start, end])[2] = end
    return (
        (phrase_id, start, end)
        for phrase_ids, start, end in matches.values()
        for phrase_id in phrase_ids
    )


def _is_word_boundary(text: str, pos: int) -> bool:
    if pos in (0, len(text)):
        return True
    adjacent = text[pos - 1 : pos + 1]
    return adjacent.strip() != adjacent or (
        not adjacent.isascii() and bool(_UNSPACED_SCRIPT_PATTERN.search(adjacent))
    )
