"""A word-to-token-ids cache with vectorised lookups over a block of text.

Sequential lookups in a million-word dictionary are dominated by memory latency. This cache splits, hashes,
compares and expands a block's words with array operations, so only cache misses are handled in Python.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np

_KEY_BYTES, _ROW_BYTES = 24, 32
_IDS_PER_SLOT = 2
# Masks that select a word's bytes within a row, indexed by word length.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _ROW_BYTES, -1, np.uint8) * np.uint8(255)).view(
    "<u8"
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_WORD_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Slots store the full word, so hash collisions never cause false hits. Words over 24 bytes are not cached.
    Words are split on whitespace and, with ``cut_stops``, between a lowercase ASCII letter and a full stop or comma.
    """

    def __init__(
        self,
        encode_word: Callable[[bytes], bytes],
        slot_bits: int,
        cut_stops: bool = False,
    ):
        self._encode_word = encode_word
        self._slot_bits = slot_bits
        self._cut_stops = cut_stops
        # Each row has three uint64s for the key, and one that packs the pool offset and count of the word's ids.
        self._rows = np.zeros((1 << slot_bits, _ROW_BYTES // 8), np.uint64)
        self._pool = np.zeros(_IDS_PER_SLOT << slot_bits, "<u4")
        self._used = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, which must be valid UTF-8. Large inputs are chunked at word boundaries."""
        if sum(map(len, texts)) > 1 << 20:
            return [
                b"".join(
                    self._encode_block([chunk])[0]
                    for chunk in _WORD_CHUNK_PATTERN.findall(text)
                )
                for text in texts
            ]
        return self._encode_block(texts)

    def _encode_block(self, texts: list[bytes]) -> list[bytes]:
        data = b" ".join([b"", *texts, b" " * _ROW_BYTES])
        starts, ends = self._word_bounds(np.frombuffer(data, np.uint8))
        pool_offsets, counts = self._look_up(data, starts, ends)
        output_offsets = np.append(0, counts.cumsum())
        ids = self._pool.take(
            np.repeat(pool_offsets - output_offsets[:-1], counts)
            + np.arange(output_offsets[-1])
        )
        text_offsets = output_offsets[
            starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
        ].tolist()
        return [
            ids[start:end].tobytes() for start, end in itertools.pairwise(text_offsets)
        ]

    def _word_bounds(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        in_word = (chars != ord(" ")) & (chars - ord("\t") > 4)
        is_boundary = ~(in_word[:-1] & in_word[1:])
        if self._cut_stops:
            is_boundary |= (chars[:-1] - ord("a") < 26) & (
                (chars[1:] == ord(".")) | (chars[1:] == ord(","))
            )
        return (
            np.flatnonzero(is_boundary & in_word[1:]) + 1,
            np.flatnonzero(is_boundary & in_word[:-1]) + 1,
        )

    def _look_up(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count."""
        if self._used > 0.9 * (_IDS_PER_SLOT << self._slot_bits):
            self._rows[:], self._used = 0, 0
        # UTF-8 never contains 0xFF, so inverted bytes are non-zero and cannot match padding or an empty slot.
        windows = np.ndarray(
            len(data) - _ROW_BYTES + 1, f"V{_ROW_BYTES}", data, strides=1
        )
        keys = ~windows[starts].view("<u8").reshape(-1, 4) & _KEY_MASKS.take(
            ends - starts, axis=0, mode="clip"
        )
        hashes = (
            keys[:, 0] * _HASH_MULTIPLIERS[0]
            + keys[:, 1] * _HASH_MULTIPLIERS[1]
            + keys[:, 2] * _HASH_MULTIPLIERS[2]
        )
        slots = (
            (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIERS[0] >> (64 - self._slot_bits)
        ).view(np.int64)

        row_diffs = self._rows.take(slots, axis=0) ^ keys
        is_long = ends - starts > _KEY_BYTES
        misses = np.flatnonzero(
            ((row_diffs[:, 0] | row_diffs[:, 1] | row_diffs[:, 2]) != 0) | is_long
        )
        pool_spans = row_diffs[:, 3].astype(np.int64)
        pool_spans[misses] = self._learn(
            [data[a:b] for a, b in zip(starts[misses].tolist(), ends[misses].tolist())]
        )

        cacheable = misses[~is_long[misses]]
        keys[cacheable, 3] = pool_spans[cacheable]
        self._rows[slots[cacheable]] = keys[cacheable]
        return pool_spans >> 32, pool_spans & 0xFFFFFFFF

    def _learn(self, words: list[bytes]) -> np.ndarray:
        index_by_word = defaultdict(itertools.count().__next__)
        word_indices = np.fromiter(map(index_by_word.__getitem__, words), np.int64)
        encoded = list(map(self._encode_word, index_by_word))
        ids = np.frombuffer(b"".join(encoded), "<u4")
        counts = np.fromiter(map(len, encoded), np.int64) // 4
        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[offset : self._used] = ids
        return (((offset + counts.cumsum() - counts) << 32) | counts)[word_indices]
