"""A canonical, length-limited Huffman code whose output is decoded in independent blocks."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 256
# A code, plus up to seven preceding bits in its first byte, must fit in one 32-bit read.
MAX_CODE_BITS = 25


class EncodedSequence(NamedTuple):
    """An encoded sequence of ids. ``checkpoints`` holds the bit offset of each block of ``IDS_PER_BLOCK`` ids."""

    n_tokens: int
    checkpoints: np.ndarray
    bits: bytes


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990)."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot be coded in at most {max_bits} bits (limit: {MAX_CODE_BITS})"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    count_order = np.argsort(counts, kind="stable")
    leaves = counts[count_order].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[count_order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned in (length, id) order, so the lengths alone define them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype("<u4")
        self.lengths = lengths[order].astype(np.uint8)
        self._width = int(self.lengths.max(initial=1))
        self._slots = 1 << (self._width - self.lengths.astype(np.int64))

    @cached_property
    def _encoding_table(self) -> np.ndarray:
        """Lookup table from id to a 64-bit word with the code in the top bits and its length in the lowest byte."""
        table = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64)
        table[self.ids] = (np.cumsum(self._slots) - self._slots).astype(np.uint64) << (
            64 - self._width
        ) | self.lengths
        return table

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from the next input bits to the id and length of the code they start with."""
        return tuple(
            np.resize(np.repeat(arr, self._slots), 1 << self._width)
            for arr in (self.ids, self.lengths)
        )

    def encode(self, ids: np.ndarray) -> EncodedSequence:
        if not len(ids):
            return EncodedSequence(0, np.zeros(0, np.int64), b"")
        entries = self._encoding_table.take(ids)
        lengths = entries & 0xFF
        codes = entries ^ lengths
        offsets = lengths.cumsum() - lengths
        shifts = offsets & 63
        # Pack the stream into 64-bit words. Only the last code that starts in a word can overflow into the next.
        last_idx = np.append(np.flatnonzero(shifts[1:] < shifts[:-1]), len(ids) - 1)
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, np.append(0, last_idx[:-1] + 1)),
            np.uint64(0),
        )
        words[1:] |= codes[last_idx] << (64 - shifts[last_idx])
        n_bytes = (int(offsets[-1] + lengths[-1]) + 7) // 8
        return EncodedSequence(
            len(ids),
            offsets[::IDS_PER_BLOCK].astype(np.int64),
            words.astype(">u8").tobytes()[:n_bytes],
        )

    def decode(self, sequences: list[EncodedSequence]) -> list[np.ndarray]:
        """Decode all blocks of all sequences in one vectorised pass, with one table lookup per id."""
        table_ids, table_lengths = self._decoding_table
        # A partial final block reads past the end of its sequence; the extra ids are trimmed below.
        stream = b"".join(seq.bits for seq in sequences) + bytes(IDS_PER_BLOCK * 4 + 4)
        words = np.ndarray(len(stream) - 3, ">u4", stream, strides=1).astype(np.uint32)
        starts = 8 * np.cumsum([0, *(len(seq.bits) for seq in sequences)])
        cursors = np.concatenate(
            [
                starts[:0],
                *(seq.checkpoints + start for seq, start in zip(sequences, starts)),
            ]
        )

        decoded = np.empty((IDS_PER_BLOCK, len(cursors)), "<u4")
        for step in range(IDS_PER_BLOCK):
            lookahead = (words[cursors >> 3] >> (32 - self._width - (cursors & 7))) & (
                (1 << self._width) - 1
            )
            decoded[step] = table_ids[lookahead]
            cursors += table_lengths[lookahead]
        ids = decoded.T.ravel()
        offsets = IDS_PER_BLOCK * np.cumsum(
            [0, *(len(seq.checkpoints) for seq in sequences)]
        )
        return [
            ids[offset : offset + seq.n_tokens]
            for seq, offset in zip(sequences, offsets)
        ]
