"""Split text with a regex, using the same Unicode letter and number classes as ``tiktoken``.

The ``regex`` module and ``tiktoken`` each bundle their own Unicode tables, so they can disagree on recently added
characters. Both are probed once on the driver; ``tiktoken`` is never used to encode documents.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Mapping

import numpy as np
import regex
import tiktoken

# One placeholder per class, and one that is in neither class. Split patterns do not use any of them as a literal.
_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0"}
_OTHER_PLACEHOLDER = "#"


@functools.cache
def class_stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` classifies differently to a placeholder from its ``tiktoken`` class."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_map, tiktoken_map = {}, {}
    for pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        # tiktoken skips text that does not match the pattern, so this encoding acts as a filter.
        class_filter = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_map |= dict.fromkeys(
            bytes(class_filter.encode_ordinary(all_chars)).decode(), placeholder
        )
        regex_map |= dict.fromkeys(regex.findall(pattern, all_chars), placeholder)
    return {
        ord(char): tiktoken_map.get(char, _OTHER_PLACEHOLDER)
        for char, _ in sorted(regex_map.items() ^ tiktoken_map.items())
    }


def split_words(text: str, pattern: str, placeholders: Mapping[int, str]) -> list[str]:
    """Match ``pattern`` against the text with ``placeholders`` substituted, and return the original substrings."""
    if not placeholders:
        return regex.findall(pattern, text)
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(pattern, text.translate(placeholders))
    ]
