"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Throughout this package, token ids are stored as one binary value per document: little-endian unsigned 32-bit
integers, which ``numpy.frombuffer(ids, "<u4")`` reads without a copy and Spark slices and hashes natively.
"""

from __future__ import annotations

import functools
import json
import re
import string
import struct
import unicodedata
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, shiftright
from tokenizers import Tokenizer

from tidings.llm.common import map_blocks, text_or_empty, tune_for_text
from tidings.llm.word_table import WordCache

ID_TYPE, ID_BYTES = "<u4", 4
# Pipeline config of the published word-level vocabulary. The fast paths below are valid only for these steps.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")
# UTF-8 lead bytes of the combining marks U+0300 to U+036F.
_COMBINING_MARK_LEAD_BYTES = (0xCC, 0xCD)
_PUNCTUATION = string.punctuation.encode()
# Byte-level models map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = (*range(33), *range(127, 161), 173)
_BYTE_TO_CODE_POINT = {
    byte: 256 + offset for offset, byte in enumerate(_UNPRINTABLE_BYTES)
}


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def id_count(ids: Column | str) -> Column:
    return shiftright(octet_length(ids), 2).cast("long")


def _make_fast_word_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build a word encoder for a byte-level tokenizer that lowercases and splits off trailing punctuation.

    Words that need no further normalisation or splitting go directly to the tokenizer's model, which is five
    times faster than the full pipeline.
    """
    tokenize = tokenizer.model.tokenize
    encode_punctuation = functools.lru_cache(1000)(
        functools.partial(_encode_full_text, tokenizer)
    )

    def encode(word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        letters = stem.decode()
        normalized = letters.lower()
        if not stem.isalpha():
            if not (normalized.isalpha() and _has_simple_lowercasing(letters)):
                return _encode_full_text(tokenizer, word)
            normalized = (
                normalized.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        return pack_ids(
            [token.id for token in tokenize(normalized)]
        ) + encode_punctuation(word[len(stem) :])

    return encode


def _has_simple_lowercasing(letters: str) -> bool:
    """Check for NFC Latin, Greek or Cyrillic without capital sigma, whose lowercase form depends on position."""
    return (
        max(letters) < "\u0530"
        and "Σ" not in letters
        and unicodedata.is_normalized("NFC", letters)
    )


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def make_text_encoder(
    tokenizer_json: str, slot_bits: int
) -> Callable[[list[bytes]], list[bytes]]:
    """Build a batch encoder that caches words if the tokenizer config allows, and otherwise encodes whole texts."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [token["content"] for token in config["added_tokens"]]
    has_known_steps = all(
        config[stage] == steps for stage, steps in _WORD_LEVEL_STEPS.items()
    )
    if (
        not has_known_steps
        or config["model"].get("dropout")
        or not all(map(_SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens))
    ):
        return lambda texts: [_encode_full_text(tokenizer, text) for text in texts]
    cache = WordCache(_make_fast_word_encoder(tokenizer), slot_bits, cut_stops=True)
    # Lowercasing early could produce an added token, or compose a mark that does not compose with the uppercase letter.
    unsafe_patterns = [
        *_COMBINING_MARK_LEAD_BYTES,
        *(token.encode() for token in added_tokens),
    ]

    def lowercase_if_safe(text: bytes) -> bytes:
        lowered = text.lower()
        return (
            text if any(pattern in lowered for pattern in unsafe_patterns) else lowered
        )

    return lambda texts: cache.encode(list(map(lowercase_if_safe, texts)))


def token_ids(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    text: Column | str = "text",
    slot_bits: int = 22,
) -> Column:
    """Return the full text's token ids followed by ``end_id``, adding no other special tokens. Null counts as empty.

    With the word-level vocabulary, each Python worker caches encoded words in ``2 ** slot_bits`` slots of
    40 bytes. The tokenizer file is read on the driver, not on executors.
    """
    broadcast_state = tune_for_text(spark).sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_bytes = pack_ids([end_id])

    def encode_block(texts: list[bytes]) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = make_text_encoder(state["definition"], slot_bits)
        return pa.array(
            [ids + end_bytes for ids in state["encode"](texts)], pa.binary()
        )

    return map_blocks(
        text_or_empty(text).cast("binary"), encode_block, "binary", max_bytes=1 << 18
    )
