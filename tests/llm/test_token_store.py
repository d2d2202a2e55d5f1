"""Tests for Huffman coding, tokenization and the Huffman-encoded token store."""

import itertools
import string
import sys
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_doc_ids
from tidings.llm import plans
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.huffman import (
    IDS_PER_BLOCK,
    EncodedSequence,
    HuffmanCode,
    compute_code_lengths,
)
from tidings.llm.token_store import TokenStore
from tidings.llm.tokens import pack_ids, make_text_encoder, token_ids
from tidings.session import session_settings


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (lengths @ counts, lengths.max() <= max_bits, (0.5**lengths).sum()) == (
        min_cost,
        True,
        1,
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 4, 7, 2]), np.array([1, 3, 2, 3]))
    assert code.encode(np.array([9, 7, 2, 4])).bits == bytes(
        [0b0_10_110_11, 0b1_0000000]
    )


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently(max_bits):
    lengths = compute_code_lengths(2 ** np.arange(40), max_bits)
    code = HuffmanCode(np.arange(40), lengths)
    ids = np.random.default_rng(0).integers(40, size=3 * IDS_PER_BLOCK + 5)
    encoded = code.encode(ids)
    third_block = EncodedSequence(
        IDS_PER_BLOCK, encoded.checkpoints[2:3], bytes(10) + encoded.bits[10:]
    )
    decoded = code.decode([encoded, code.encode(ids[:0]), third_block])
    assert lengths.max() == max_bits
    assert [sequence.tolist() for sequence in decoded] == [
        ids.tolist(),
        [],
        ids[2 * IDS_PER_BLOCK : 3 * IDS_PER_BLOCK].tolist(),
    ]


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_and_without_word_cache(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    ids_col = token_ids(spark, resolve_tokenizer_path(name), end_id=7, slot_bits=2)
    expected = [
        pack_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for text in EDGE_CASE_TEXTS
    ]
    actual = (
        make_documents_df(spark, with_doc_ids(EDGE_CASE_TEXTS))
        .select("doc_id", ids_col)
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row[1]) for row in actual] == expected


@pytest.fixture(scope="module")
def both_encoders():
    path = resolve_tokenizer_path(plans.WORD_TOKENIZER)
    return make_text_encoder(
        Path(path).read_text("utf-8"), slot_bits=4
    ), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=1000)
@given(
    text=st.text("aBsS'.,!<|>1 \néÉßàíİΣσЖǅ\u0301\u00a0\u2126…")
    | st.text(st.characters(max_codepoint=0x600))
)
def test_fast_paths_preserve_token_ids(both_encoders, text):
    fast_encode, tokenizer = both_encoders
    assert fast_encode([text.encode(), b""]) == [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids),
        b"",
    ]


def test_every_fast_path_character_matches_reference(both_encoders):
    fast_encode, tokenizer = both_encoders
    text = " ".join(
        f"a{chr(code_point)} {chr(code_point)}b." for code_point in range(0x600)
    )
    assert fast_encode([text.encode(), b""]) == [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids),
        b"",
    ]


def test_words_sharing_prefix_cache_slot_or_special_token_do_not_collide(both_encoders):
    fast_encode, tokenizer = both_encoders
    words = [
        "a" * 23,
        "a" * 24,
        "a" * 25,
        "a" * 24 + "b",
        "a",
        "a\0",
        "\0" * 24,
        "<|ENDOFTEXT|>",
        "A<|endoftext|>.",
    ]
    for text in [*words, " ".join(words), " ".join(words) * 7000]:
        assert fast_encode([text.encode()]) == [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        ]


def test_stored_token_digests_match_corpus(spark, corpus_dir, word_ids):
    offsets = itertools.accumulate(
        (len(ids) + 1 for ids in word_ids.values()), initial=0
    )
    expected = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        for (doc_id, ids), offset in zip(word_ids.items(), offsets)
    ]
    assert_rows_equal(plans.stored_token_digests(spark, corpus_dir), expected)


def test_files_are_sorted_and_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (doc_id, pack_ids([doc_id % 7, 70_000] * doc_id))
        for doc_id in range(200, -1, -1)
    ]
    rows += [(5, pack_ids([1])), rows[0], (None, pack_ids([3])), (-1, None)]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "10",
    }
    with session_settings(spark, small_files_conf):
        docs_df = make_df(spark, rows, "doc_id bigint, ids binary").selectExpr(
            "*", "1 AS bits", "2 AS record"
        )
        TokenStore(spark, tmp_path).write(docs_df)

    stored_rows = [
        row
        for path in sorted(tmp_path.glob("records/part-*"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert (
        sum(len(row["bits"]) for row in stored_rows)
        < sum(len(ids or b"") for _, ids in rows) / 10
    )
    store = TokenStore(spark, tmp_path)
    assert_rows_equal(
        store.read().selectExpr("doc_id", "lower(hex(ids))"),
        [(i, (ids or b"").hex()) for i, ids in rows],
    )
    offsets = itertools.accumulate((row["n_tokens"] for row in stored_rows), initial=0)
    assert_rows_equal(
        store.index().select("doc_id", "start"),
        [(row["doc_id"], offset) for row, offset in zip(stored_rows, offsets)],
    )


@pytest.mark.parametrize("rows", [[], [(1, b"")], [(1, pack_ids([5] * 300))]])
def test_store_round_trips_with_zero_or_one_distinct_token_id(spark, tmp_path, rows):
    store = TokenStore(spark, tmp_path).write(
        make_df(spark, rows, "doc_id bigint, ids binary")
    )
    assert [(row.doc_id, bytes(row.ids)) for row in store.read().collect()] == rows
    assert store.index().count() == len(rows)


def test_uppercase_letters_with_combining_marks_match_reference():
    tokenizer_json = Path(resolve_tokenizer_path(plans.WORD_TOKENIZER)).read_text(
        "utf-8"
    )
    marks = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.combining(chr(code_point))
    ]
    texts = [
        " ".join(f"{letter}{mark}a" for letter in string.ascii_uppercase)
        for mark in marks
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = make_text_encoder(tokenizer_json, slot_bits=12)(
        [text.encode() for text in texts]
    )
    assert not [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != pack_ids(encoding.ids)
    ]
