"""Tests for byte-level BPE encoding, with tiktoken as the reference."""

import base64
import hashlib
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_doc_ids
from tidings.llm import plans
from tidings.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, MergeTable, encode_words
from tidings.llm.character_classes import class_stand_ins, split_words
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.tokens import pack_ids


def load_ranks(name):
    lines = Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(name, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=load_ranks(name), special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[plans.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return (
        MergeTable(load_ranks(request.param)),
        make_reference_encoder(request.param, r"(?s).+"),
        load_ranks(request.param),
    )


@settings(deadline=None, max_examples=60)
@given(
    words=st.lists(
        st.text("aab=-. é0", min_size=1, max_size=70) | st.text(min_size=1), max_size=8
    )
)
def test_repeated_and_overlapping_pairs_merge_left_to_right(vocabulary, words):
    merge_table, encode, _ = vocabulary
    assert encode_words([word.encode() for word in words], merge_table).to_pylist() == [
        encode(word) for word in words
    ]


def test_every_vocabulary_token_encodes_to_its_rank(vocabulary):
    merge_table, _, ranks = vocabulary
    tokens = [token for token in ranks if token]
    assert encode_words(tokens, merge_table).to_pylist() == [
        [ranks[token]] for token in tokens
    ]


def test_corpus_digests_match_tiktoken(spark, corpus_dir, texts):
    def compute_digests(text, ids):
        return (
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encode = make_reference_encoder(plans.BYTE_RANKS)
    expected = [
        (doc_id, *compute_digests(text, encode(text))) for doc_id, text in texts.items()
    ]
    assert_rows_equal(plans.byte_pair_digests(spark, corpus_dir), expected)


def test_codec_handles_small_shards_edge_case_rows_and_unknown_ids(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(plans.BYTE_RANKS))
    rows = [*with_doc_ids(EDGE_CASE_TEXTS), (4, "one"), (None, "a" * 300_000)]
    round_trip_col = codec.decode(codec.encode(shard_bytes=100)).cast("string")
    assert_rows_equal(
        make_documents_df(spark, rows).select("doc_id", round_trip_col),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert make_documents_df(spark, []).select(round_trip_col).isEmpty()

    ids_df = make_df(
        spark, [(None,), (pack_ids([64, 99_999]),), (pack_ids([64]),)], "ids binary"
    )
    assert_rows_equal(
        ids_df.select(codec.decode(col("ids")).cast("string")),
        [(None,), (None,), ("a",)],
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # With these merges, the token ids reveal whether a character is split from the next letter, digit or punctuation.
    pairs = [bytes([byte, next_byte]) for byte in range(256) for next_byte in b"a1!"]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *pairs])
    }
    reference_encoding, presplit_encoding = (
        tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"[^\x00]+")
    )
    for batch_start in range(1, sys.maxunicode, 1 << 14):
        code_points = (
            code_point
            for code_point in range(batch_start, batch_start + (1 << 14))
            if not 0xD800 <= code_point < 0xE000
        )
        text = "".join(
            "{0}a{0}1{0}!".format(chr(code_point))
            for code_point in code_points
            if code_point <= sys.maxunicode
        )
        words = split_words(text, SPLIT_PATTERN, class_stand_ins())
        ids_match = presplit_encoding.encode_ordinary(
            "\0".join(words)
        ) == reference_encoding.encode_ordinary(text)
        assert ids_match, hex(batch_start)


def test_recent_unicode_letters_match_tiktoken(spark):
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}2"
        for code_point in [0x323B0, *list(class_stand_ins())[::50]]
    ]
    codec = BytePairCodec(spark, resolve_tokenizer_path(plans.BYTE_RANKS))
    encode = make_reference_encoder(plans.BYTE_RANKS)
    encoded_df = make_documents_df(spark, with_doc_ids(texts)).select(
        "doc_id", codec.encode()
    )
    assert_rows_equal(
        encoded_df, with_doc_ids(pack_ids(encode(text)) for text in texts)
    )
