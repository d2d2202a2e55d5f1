"""Vectorized byte-level BPE that applies each merge across a corpus shard instead of encoding word by word.

Each task collects the distinct words of a shard into a single symbol array. An inverted index maps every token
pair to its positions, so each merge is applied to all words at once, in rank order, and only the neighbours of
the merged positions are reindexed. No shuffle is required.

The token ids match ``tiktoken`` without special tokens. Null text is treated as empty and produces no ids. Rows
are encoded independently, so duplicates, document ids and other columns do not affect the result. Empty input
produces empty output.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tidings.llm.character_classes import class_stand_ins, split_words
from tidings.llm.common import map_blocks, text_or_empty, tune_for_text
from tidings.llm.tokens import ID_TYPE

# The pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 8 << 20
_NO_SYMBOL = -1


class MergeTable:
    """Maps each mergeable token pair to the rank of the merged token, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            ((ranks[token[:split]] << 32) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_SYMBOL)]
        ).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if the pair cannot be merged."""
        pairs = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], _NO_SYMBOL
        ).astype(np.int32)


class _MergeState:
    """Stores words as one doubly linked list of symbols, with a separator before and after each word."""

    def __init__(self, words: list[bytes], table: MergeTable):
        self._table = table
        self.gaps = np.cumsum([0, *(len(word) + 1 for word in words)])
        self.symbols = table.byte_ids[
            np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ]
        self.symbols[self.gaps] = _NO_SYMBOL
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_rank = np.full(len(positions), _NO_SYMBOL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for chunk in np.array_split(positions[:-1], len(positions) // 250_000 + 1):
            self._index_pairs(chunk)

    def run(self) -> None:
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            # Lazy deletion: entries whose pair has since changed stay in the index and are skipped here.
            positions = candidates[self._pair_rank[candidates] == rank]
            if len(positions):
                self._merge(self._without_overlaps(np.unique(positions)), rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping merges: in a run such as ``aaaaa``, keep every second pair, starting from the left."""
        overlaps_previous = np.concatenate(
            [[False], self._after[positions[:-1]] == positions[1:]]
        )
        if not overlaps_previous.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self.symbols[positions] = rank
        self.symbols[right_positions] = self._pair_rank[right_positions] = _NO_SYMBOL
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._index_pairs(np.concatenate([self._before[positions], positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._table.rank(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        self._pair_rank[positions] = ranks
        order = np.flatnonzero(ranks >= 0)
        order = order[np.argsort(ranks[order])]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._due, rank)
            self._index[rank].append(positions[start:end])


def encode_words(words: list[bytes], table: MergeTable) -> pa.ListArray:
    """Return the token ids of each word."""
    state = _MergeState(words, table)
    state.run()
    is_token = state.symbols >= 0
    return pa.ListArray.from_arrays(
        np.cumsum(is_token, dtype=np.int32)[state.gaps], state.symbols[is_token]
    )


class BytePairCodec:
    """Encodes and decodes text using a BPE rank file, in which each line holds a base64 token and its rank."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        tune_for_text(spark)
        entries = (
            line.split()
            for line in Path(ranks_path).read_bytes().splitlines()
            if line.strip()
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern

    def encode(
        self, text: Column | str = "text", shard_bytes: int = SHARD_BYTES
    ) -> Column:
        """Encode the full text as token ids.

        Each task holds about ``shard_bytes`` of text at a time and uses 15 times that much memory.
        """
        return map_blocks(text_or_empty(text), self._encoder(), "binary", shard_bytes)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. The result is null if ``ids`` is null or contains an out-of-vocabulary id."""
        return map_blocks(ids, self._decoder(), "binary")

    def round_trip(
        self, text: Column | str = "text", shard_bytes: int = SHARD_BYTES
    ) -> Column:
        """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them.

        Use this when both are needed. With separate ``encode`` and ``decode`` calls, each task would write to a
        second Python worker in bursts without reading from it, which can block the socket between them.
        """
        encode, decode = self._encoder(), self._decoder()

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decode(ids.to_pylist())], ["ids", "decoded"]
            )

        return map_blocks(
            text_or_empty(text),
            encode_and_decode,
            "ids binary, decoded binary",
            shard_bytes,
        )

    def _encoder(self) -> Callable[[list[str]], pa.Array]:
        table = MergeTable(self._ranks)
        pattern = self._pattern
        placeholders = class_stand_ins()

        def index_words(
            texts: list[str], replacements: dict[int, str]
        ) -> tuple[dict[str, int], list[np.ndarray]]:
            word_index = defaultdict(itertools.count().__next__)
            word_lists = (split_words(text, pattern, replacements) for text in texts)
            return word_index, [
                np.fromiter(map(word_index.__getitem__, words), np.int32)
                for words in word_lists
            ]

        def encode_shard(texts: list[str]) -> pa.Array:
            word_index, documents = index_words(texts, {})
            # Characters that need a placeholder are rare, and the distinct words are faster to scan than the texts.
            if not placeholders.keys().isdisjoint(map(ord, set("".join(word_index)))):
                word_index, documents = index_words(texts, placeholders)
            token_ids = encode_words([word.encode() for word in word_index], table)
            ids = (
                token_ids.take(indices).flatten().to_numpy().astype(ID_TYPE).tobytes()
                for indices in documents
            )
            return pa.array(ids, pa.binary())

        return encode_shard

    def _decoder(self) -> Callable[[list[bytes | None]], pa.Array]:
        tokens = {rank: token for token, rank in self._ranks.items()}
        unknown_id = max(tokens) + 1
        vocab = pa.array(
            [tokens.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )

        def decode_block(block: list[bytes | None]) -> pa.Array:
            id_arrays = [
                (
                    None
                    if ids is None
                    else np.minimum(np.frombuffer(ids, ID_TYPE), unknown_id)
                )
                for ids in block
            ]
            id_lists = pa.array(id_arrays, pa.list_(pa.uint32()))
            pieces = pa.ListArray.from_arrays(
                id_lists.offsets, vocab.take(id_lists.values), mask=id_lists.is_null()
            )
            return pc.binary_join(pieces, pa.scalar(b""))

        return decode_block
