"""Read the vocabulary from a SentencePiece ``.model`` file, which is a serialized Protocol Buffers message."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE = 1
_TRAINING = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
# Enum values for the piece types and the BPE model type.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with word boundary markers replaced by spaces.

    ``ids`` and ``scores`` cover only normal pieces. ``spellings`` holds the decoded bytes for every token id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    spellings: list[bytes]
    begin_id: int
    end_id: int
    adds_leading_space: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalization. Raise ValueError for unsupported models."""
    fields = list(_fields(Path(path).read_bytes()))
    pieces = [
        {_SCORE: 0.0, _KIND: _NORMAL, **dict(_fields(value))}
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINING, _NORMALISER, _DENORMALISER)
    )
    control_ids = {
        piece[_TEXT]: token_id
        for token_id, piece in enumerate(pieces)
        if piece[_KIND] == _CONTROL
    }
    bos_eos_ids = [
        control_ids.get(trainer_spec.get(_BEGIN_PIECE, b"<s>")),
        control_ids.get(trainer_spec.get(_END_PIECE, b"</s>")),
    ]
    unsupported_checks = {
        "is not of the merge type": trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "has no begin or end piece": None in bos_eos_ids,
        "rewrites characters": normalizer_spec.get(_CHARACTER_MAP)
        or denormalizer_spec.get(_CHARACTER_MAP),
        "removes extra spaces": normalizer_spec.get(_REMOVE_EXTRA_SPACES, True),
        "does not mark the starts of words": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normalizer_spec.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": {piece[_KIND] for piece in pieces}
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if errors := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(
            f"{path} cannot be encoded exactly, because it {' and '.join(errors)}"
        )

    ids = {}
    scores = {}
    byte_ids = {}
    token_bytes = []
    for token_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
        if piece[_KIND] == _NORMAL:
            ids[text], scores[text] = token_id, piece[_SCORE]
            token_bytes.append(text.encode())
        elif piece[_KIND] == _BYTE:
            byte = int(text.strip("<>"), 16)
            byte_ids[byte] = token_id
            token_bytes.append(bytes([byte]))
        else:
            token_bytes.append(
                trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if piece[_KIND] == _UNKNOWN
                else b""
            )
    return PieceModel(
        ids,
        scores,
        byte_ids,
        token_bytes,
        *bos_eos_ids,
        bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        match wire_type:
            case 0:
                yield field_number, _read_varint(stream)
            case 2:
                yield field_number, stream.read(_read_varint(stream))
            case 5:
                yield field_number, struct.unpack("<f", stream.read(4))[0]
            case _:
                raise ValueError("this is not a SentencePiece model")


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("the SentencePiece model is cut short")
