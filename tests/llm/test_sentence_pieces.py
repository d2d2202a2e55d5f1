"""Tests for the backtracking tokenizer against the sentencepiece library and a naive BPE implementation."""

import hashlib
import itertools
import pickle
import random
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    generate_text,
)
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.piece_model import read_piece_model
from tidings.llm.plans import PIECE_MODEL, sentence_piece_digests
from tidings.llm.sentence_pieces import (
    BacktrackingTokenizer,
    PieceDecoder,
    PieceEncoder,
    SentencePieceCodec,
)
from tidings.llm.tokens import pack_ids


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def assert_matches_sentencepiece(path, texts):
    ids = PieceEncoder(read_piece_model(path), 1000).encode(
        [text.encode() for text in texts], add_ends=False
    )
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert not [
        text[:80]
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != pack_ids(expected_ids)
    ]


def test_corpus_round_trip_matches_sentencepiece(spark, corpus_dir, texts, library):
    expected = []
    for doc_id, text in texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    report_df = sentence_piece_digests(spark, corpus_dir)
    assert_rows_equal(report_df, expected)
    assert "Exchange" not in get_physical_plan(report_df)


def test_encodes_every_code_point(path):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_sentencepiece(
        path,
        ["a".join(characters[i : i + 500]) for i in range(0, len(characters), 500)],
    )


def test_encodes_single_and_concatenated_pieces(path):
    pieces = list(read_piece_model(path).ids)
    rng = random.Random(0)
    concatenated = [
        "".join(piece.strip() for piece in rng.choices(pieces, k=6))
        for _ in range(20_000)
    ]
    assert_matches_sentencepiece(path, pieces + concatenated)


def test_encodes_repeated_patterns_with_tied_merge_scores(path):
    patterns = [" ", "▁", "-", "=", ".", "a", "ab", " \t", "*"]
    texts = [
        f"{prefix}{pattern * n}{suffix}"
        for pattern in patterns
        for n in range(70)
        for prefix in ("", "x")
        for suffix in ("", "the")
    ]
    assert_matches_sentencepiece(path, texts)


def test_encodes_long_texts_with_and_without_spaces(path):
    text_without_spaces = "".join(
        generate_text(1, 40_000).lower().replace(".", "").split()
    )
    assert_matches_sentencepiece(
        path,
        [generate_text(0, 400_000), text_without_spaces, "x" * 300_001, " " * 100_001],
    )


@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    # These vocabularies cover tied scores, pieces unreachable by any merge, and out-of-vocabulary characters.
    scores = {
        "".join(rng.choices("abc", k=rng.randint(1, 5))): rng.randint(0, 12)
        for _ in range(60)
    }

    def split_with_naive_bpe(word):
        symbols = list(word)
        while candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(itertools.pairwise(symbols))
            if a + b in scores
        ]:
            merge_index = min(candidates)[1]
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols

    words = [
        "".join(rng.choices("abcd", [9, 9, 9, 1], k=rng.randint(0, 30)))
        for _ in range(2000)
    ]
    assert list(map(BacktrackingTokenizer(scores).split, words)) == list(
        map(split_with_naive_bpe, words)
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(path, library):
    model = read_piece_model(path)
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        *map(model.ids.get, [" ", "  ", " a", "a"]),
        *map(model.byte_ids.get, "é▁😀 ".encode()),
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randint(0, 7)) for _ in range(20_000)]
    sequences += [[token_id] for token_id in range(len(model.spellings))]
    assert PieceDecoder(model).decode(list(map(pack_ids, sequences))).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_encodes_edge_case_and_duplicate_rows_with_extra_columns(spark, path, library):
    codec = SentencePieceCodec(spark, path)
    rows = with_doc_ids(EDGE_CASE_TEXTS) * 2 + [(None, "<s>")]
    encoded_df = make_documents_df(spark, rows).select(
        "doc_id", codec.encode(add_ends=False)
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, pack_ids(library.encode(text or ""))) for doc_id, text in rows],
    )
    assert_rows_equal(
        make_documents_df(spark, [(1, None)]).select(codec.encode()),
        [(pack_ids([1, 2]),)],
    )
    assert make_documents_df(spark, []).select(codec.round_trip()).collect() == []


def test_null_and_unknown_ids_decode_to_null(spark, path):
    ids_df = make_df(
        spark,
        with_doc_ids([None, b"", pack_ids([264, 32_000]), pack_ids([1, 264, 2])]),
        "n int, ids binary",
    )
    decoded_df = ids_df.select("n", SentencePieceCodec(spark, path).decode(col("ids")))
    assert_rows_equal(decoded_df, with_doc_ids([None, "", None, "a"]))


def test_broadcast_does_not_require_package_on_executors(spark, path):
    assert b"tidings.llm" not in pickle.dumps(
        SentencePieceCodec(spark, path)._shared.value
    )


def test_non_default_model_settings_are_applied_or_rejected(path, tmp_path):
    def write_model_with_field(field):
        # A field appended to a protobuf message overrides its earlier value.
        (tmp_path / "changed.model").write_bytes(Path(path).read_bytes() + field)
        return str(tmp_path / "changed.model")

    no_leading_space = b"\x1a\x02\x18\x00"
    remove_extra_spaces = b"\x1a\x02\x20\x01"
    unigram = b"\x12\x02\x18\x01"
    assert_matches_sentencepiece(
        write_model_with_field(no_leading_space), ["one two", " one", ""]
    )
    for field, message in [
        (remove_extra_spaces, "extra spaces"),
        (unigram, "merge type"),
    ]:
        with pytest.raises(ValueError, match=message):
            read_piece_model(write_model_with_field(field))
