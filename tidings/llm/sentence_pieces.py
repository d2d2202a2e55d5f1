"""Exact encoding for SentencePiece BPE models, using backtracking instead of iterative merging.

A token list is the encoding of its text if and only if every adjacent pair is compatible: rerunning BPE on the pair's
characters yields the same two tokens. The encoder therefore scans left to right and, among the pieces matched by an
Aho-Corasick automaton at each position, picks the longest that is compatible with the previous token. If there is
none, it backtracks by one token and marks the position in a bitfield so that it is never retried.

Each task splits its texts into words at boundaries that no piece can span, and tokenizes each distinct word once. No
shuffle is needed. The ids match the ``sentencepiece`` library with sampling disabled. Null is treated as empty text,
which encodes to just the BOS and EOS ids. Rows are encoded independently, so duplicates, ties and other columns have
no effect, and empty input gives empty output. Long texts are encoded without truncation, in linear time and memory.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tidings.llm.common import map_blocks, text_or_empty, tune_for_text
from tidings.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, read_piece_model
from tidings.llm.tokens import ID_TYPE, pack_ids

_BLOCK_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 40
# Map Python's surrogate escapes for invalid UTF-8 so that each invalid byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class BacktrackingTokenizer:
    """Splits words into the same tokens as BPE. ``scores`` maps pieces to merge priorities, highest first."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._is_compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(
            self._survives_merging
        )
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            prefixes = tuple(
                piece[:end]
                for end in range(len(piece), 0, -1)
                if end == 1 or piece[:end] in scores
            )
            self._automaton.add_word(piece, (len(piece) - 1, prefixes))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        """Tokenize a word. An out-of-vocabulary character that cannot be merged becomes its own token."""
        # Candidate pieces per start position, longest first. Matches are ordered by end, so the longest is stored last.
        candidates = list(word)
        for last_index, (distance_to_start, prefixes) in self._automaton.iter(word):
            candidates[last_index - distance_to_start] = prefixes

        is_compatible = self._is_compatible
        failed_positions = bytearray(len(word) // 8 + 1)
        tokens, position = [""], 0
        while position < len(word):
            for piece in candidates[position]:
                end = position + len(piece)
                if not failed_positions[end >> 3] & 1 << (end & 7) and is_compatible(
                    tokens[-1], piece
                ):
                    tokens.append(piece)
                    position = end
                    break
            else:
                # This prefix has a unique encoding, so any other path to this position would fail too.
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(tokens.pop())
        return tokens[1:]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` reproduces these tokens. ``left`` is empty at the start of a word."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf)
                for a, b in itertools.pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


class PieceEncoder:
    """Encodes blocks of UTF-8 texts, with an LRU cache for the ids of short words."""

    def __init__(self, model: PieceModel, word_cache_size: int):
        self._model = model
        self._split = BacktrackingTokenizer(model.scores).split
        self._packed = {
            piece: pack_ids([token_id]) for piece, token_id in model.ids.items()
        }
        self._remembered = functools.lru_cache(word_cache_size)(self._encode_word)
        # Text can be split between two bytes that are never adjacent in a piece, but not inside a UTF-8 character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in model.ids for pair in itertools.pairwise(piece.encode())
        }:
            self._may_cut[left, right] = False

    def encode(self, texts: list[bytes], add_ends: bool) -> pa.Array:
        prefix = b" " if self._model.adds_leading_space else b""
        normalized_texts = [
            text and prefix + text.replace(WORD_BOUNDARY_MARKER.encode(), b" ")
            for text in texts
        ]
        words, text_offsets = self._words(normalized_texts)
        dictionary_array = words.dictionary_encode()
        word_ids = self._word_ids(dictionary_array.dictionary.to_pylist())
        ids = pc.binary_join(
            pa.ListArray.from_arrays(
                text_offsets, word_ids.take(dictionary_array.indices)
            ),
            b"",
        )
        if not add_ends:
            return ids
        return pc.binary_join_element_wise(
            pack_ids([self._model.begin_id]), ids, pack_ids([self._model.end_id]), b""
        )

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words, and each text's start offset in it followed by the final end offset."""
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[byte_values[:-1], byte_values[1:]]
        is_boundary[text_bounds] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, word_offsets.searchsorted(text_bounds).astype(np.int32)

    def _word_ids(self, words: list[str]) -> pa.Array:
        encode_cached = self._remembered
        encode = self._encode_word
        ids = [
            (
                encode_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else encode(word)
            )
            for word in words
        ]
        return pa.array(ids, pa.binary())

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [
                self._packed.get(token) or self._spell_in_bytes(token)
                for token in self._split(word)
            ]
        )

    def _spell_in_bytes(self, character: str) -> bytes:
        return pack_ids([self._model.byte_ids[byte] for byte in character.encode()])


class PieceDecoder:
    """Decodes arbitrary id sequences to text, including sequences the encoder would never produce."""

    def __init__(self, model: PieceModel):
        self._spellings = pa.array(model.spellings, pa.binary())
        self._is_control = np.array(
            [not piece_bytes for piece_bytes in model.spellings]
        )
        word_start_ids = {
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        }
        self._loses_space = word_start_ids if model.adds_leading_space else set()

    def decode(self, block: list[bytes | None]) -> pa.Array:
        texts = [
            None if ids is None else self._text(np.frombuffer(ids, ID_TYPE))
            for ids in block
        ]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray) -> str | None:
        if ids.max(initial=0) >= len(self._spellings):
            return None
        # Decode each run separately: bytes on either side of a control id must not combine into one character.
        control_positions = [
            -1,
            *np.flatnonzero(self._is_control[ids]).tolist(),
            len(ids),
        ]
        runs = [
            ids[left + 1 : right]
            for left, right in itertools.pairwise(control_positions)
            if right > left + 1
        ]
        text = "".join(map(self._spell, runs))
        return text[1:] if runs and runs[0][0] in self._loses_space else text

    def _spell(self, ids: np.ndarray) -> str:
        pieces = self._spellings.take(ids)
        data = pieces.buffers()[2][: pieces.total_values_length].to_pybytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )


class SentencePieceCodec:
    """Encodes and decodes columns using a ``.model`` file, which is read on the driver, not on executors.

    Each Python worker caches the ids of up to ``word_cache_size`` words, at about 250 bytes per entry.
    """

    def __init__(
        self, spark: SparkSession, model_path: str, word_cache_size: int = 400_000
    ):
        # Broadcast plain values only, because broadcast variables do not ship code.
        self._shared = tune_for_text(spark).sparkContext.broadcast(
            {"model": vars(read_piece_model(model_path))}
        )
        self._remembered_words = word_cache_size

    def encode(self, text: Column | str = "text", add_ends: bool = True) -> Column:
        """Encode the full text to token ids, adding the BOS and EOS ids by default."""
        return self._map(
            _to_utf8_bytes(text),
            lambda encoder, _, texts: encoder.encode(texts, add_ends),
            "binary",
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text; return null if ``ids`` is null or contains an out-of-vocabulary id."""
        return self._map(ids, lambda _, decoder, block: decoder.decode(block), "string")

    def round_trip(self, text: Column | str = "text", add_ends: bool = True) -> Column:
        """Encode and decode in the same Python worker, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(
            encoder: PieceEncoder, decoder: PieceDecoder, texts: list[bytes]
        ) -> pa.Array:
            ids = encoder.encode(texts, add_ends)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids.to_pylist())], ["ids", "decoded"]
            )

        return self._map(
            _to_utf8_bytes(text), encode_and_decode, "ids binary, decoded string"
        )

    def _map(
        self,
        values: Column,
        func: Callable[[PieceEncoder, PieceDecoder, list], pa.Array],
        return_type: str,
    ) -> Column:
        broadcast_state = self._shared
        word_cache_size = self._remembered_words

        def process_block(block: list) -> pa.Array:
            # Workers reuse the broadcast value across tasks, so the automaton and word cache stored in it persist too.
            state = broadcast_state.value
            if "coders" not in state:
                model = PieceModel(**state["model"])
                state["coders"] = PieceEncoder(model, word_cache_size), PieceDecoder(
                    model
                )
            return func(*state["coders"], block)

        return map_blocks(values, process_block, return_type, _BLOCK_BYTES)


def _to_utf8_bytes(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")
