"""Pre-tokenization for byte-pair encoding (BPE), with exactly the same word boundaries as ``tiktoken``.

Letter and digit classes depend on the Unicode version, and ``regex`` often supports a newer one than
``tiktoken``. A letter added between those versions would be grouped with adjacent letters by ``regex`` but
split off by ``tiktoken``, causing training/serving skew in the token ids. Characters unknown to ``tiktoken``
are therefore masked with a permanently unassigned code point before matching.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_UNASSIGNED_CODEPOINT = 0xFFFF
_SURROGATES = slice(0xD800, 0xE000)


@cache
def unassigned_code_points() -> np.ndarray:
    """Return a boolean mask of the code points that the installed ``tiktoken`` treats as unassigned.

    Detection relies on ``tiktoken`` dropping any text that its pattern does not match.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "assigned",
        pat_str=r"\P{Cn}{1,16}",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unassigned = np.ones(sys.maxunicode + 1, bool)
    all_chars = _from_codepoints(np.delete(np.arange(len(unassigned)), _SURROGATES))
    unassigned[_to_codepoints(bytes(encoding.encode_ordinary(all_chars)).decode())] = (
        False
    )
    return unassigned


def split_words(text: str, pattern: regex.Pattern, unassigned: np.ndarray) -> list[str]:
    """Return all matches of ``pattern``, treating the code points flagged in ``unassigned`` as unassigned.

    The pattern must not contain capture groups.
    """
    if (
        not text.isascii()
        and (is_unassigned := unassigned.take(codepoints := _to_codepoints(text))).any()
    ):
        masked_text = _from_codepoints(
            np.where(is_unassigned, _UNASSIGNED_CODEPOINT, codepoints)
        )
        return [
            text[match.start() : match.end()]
            for match in pattern.finditer(masked_text, concurrent=False)
        ]
    return pattern.findall(text, concurrent=False)


def _to_codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_codepoints(codepoints: np.ndarray) -> str:
    return codepoints.astype("<u4").tobytes().decode("utf-32-le")
