"""Tests for sequence packing: each token is packed exactly once, limits are respected and padding stays low."""

import random
import zlib
from collections import defaultdict

import pytest

from tests.builders import make_df
from tidings.llm import packing, plans
from tidings.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tidings.llm.tokens import pack_ids

EXAMPLES_SCHEMA = "doc_id bigint, ids binary, mask binary"


def group_and_check_pieces(pieces, key_col, position_col):
    """Group pieces by ``key_col``, asserting that each group is contiguous and starts at position 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert (
            piece[position_col]
            == sum(previous.length for previous in groups[piece[key_col]])
            and piece.length > 0
        )
        groups[piece[key_col]].append(piece)
    return groups


def test_corpus_pieces_cover_all_tokens_with_low_padding(spark, corpus_dir, word_ids):
    pieces = plans.packed_piece_digests(spark, corpus_dir).collect()
    by_document = group_and_check_pieces(pieces, "doc_id", "start")
    for doc_id, ids in word_ids.items():
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids) + 1
        for piece in by_document[doc_id]:
            expected_ids = [*ids, 1][piece.start : piece.start + piece.length]
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids) + 1,
                zlib.crc32(pack_ids(expected_ids)),
            )
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_and_check_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)


@pytest.mark.parametrize("max_gap", [None, 0])
def test_respects_token_segment_and_loss_limits_across_windows(spark, max_gap):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    sizes = [
        (rng.choice([0, 5, 30, 60, 250]), rng.choice([1, 8, 35, 90]))
        for _ in range(300)
    ]
    masks = [bytes(prompt_len) + b"\1" * answer_len for prompt_len, answer_len in sizes]
    rows = [(i, pack_ids(range(len(mask))), mask) for i, mask in enumerate(masks)]
    pieces = pack_examples(
        make_df(spark, rows, EXAMPLES_SCHEMA), limits, "mask", max_gap, window=37
    ).collect()

    for sequence in group_and_check_pieces(pieces, "sequence_id", "offset").values():
        assert len(sequence) <= 4 and sum(piece.length for piece in sequence) <= 100
        assert (
            sum(piece.loss_tokens for piece in sequence)
            == sum(sum(piece.loss_mask) for piece in sequence)
            <= 40
        )
    by_example = group_and_check_pieces(pieces, "doc_id", "start")
    for i, ids, mask in rows:
        example_pieces = by_example[i]
        assert (
            b"".join(piece.ids for piece in example_pieces),
            b"".join(piece.loss_mask for piece in example_pieces),
        ) == (ids, mask)
        assert (
            len(example_pieces) == 1
            or max_gap is not None
            or len(mask) > 100
            or sum(mask) > 40
        )


@pytest.mark.parametrize("seed", range(5))
def test_window_packing_matches_reference_dot_product_heuristic(seed):
    rng = random.Random(seed)
    capacity = (1009, 5, 401)
    demands = [
        (length, 1, rng.randint(0, min(length, 300)))
        for length in rng.sample(range(1, 700), 80)
    ]
    pending, expected = dict(enumerate(demands)), []
    while pending:
        free, sequence = capacity, []
        while candidates := [
            i
            for i in pending
            if all(
                required <= available for required, available in zip(pending[i], free)
            )
        ]:
            scores = {
                i: sum(d * f / c**2 for d, f, c in zip(pending[i], free, capacity))
                for i in candidates
            }
            sequence.append(max(scores, key=scores.get))
            free = [
                available - required
                for available, required in zip(free, pending.pop(sequence[-1]))
            ]
        expected.append(sequence)

    masks = [
        (b"\1" * loss_tokens).ljust(length, b"\0") for length, _, loss_tokens in demands
    ]
    pieces = [
        packing._Piece(i, 0, len(mask), pack_ids(list(mask)), mask)
        for i, mask in enumerate(masks)
    ]
    assert [
        [piece.doc_id for piece in packed]
        for packed in packing._pack_pieces(pieces, SequenceLimits(*capacity), None)
    ] == expected


def test_complementary_examples_share_a_sequence(spark):
    masks = [bytes(65) + b"\1" * 5, b"\1" * 30] * 20
    rows = [(i, pack_ids([i] * len(mask)), mask) for i, mask in enumerate(masks)]
    pieces_df = pack_examples(
        make_df(spark, rows, EXAMPLES_SCHEMA), SequenceLimits(100, 8, 35), "mask"
    )
    assert pieces_df.select("sequence_id").distinct().count() == 20


def test_splits_equal_length_examples_to_fill_gaps_deterministically(spark):
    examples_df = make_df(
        spark, [(i, pack_ids([i] * 55), None) for i in range(200)], EXAMPLES_SCHEMA
    )
    runs = (
        pack_examples(df, SequenceLimits(100), max_gap=0)
        for df in (examples_df, examples_df.repartition(7))
    )
    first, second = (sorted(run.collect()) for run in runs)
    assert first == second and len({piece.sequence_id for piece in first}) == 110


def test_assembles_sequences_from_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, b"", None),
        *[(3, pack_ids([7, 8]), b"\0")] * 2,
        (None, pack_ids([9]), None),
    ]
    examples_df = make_df(spark, rows, EXAMPLES_SCHEMA).selectExpr(
        "*", "0 AS start", "0 AS n", "0 AS turn"
    )
    [sequence] = assemble_sequences(
        pack_examples(examples_df, SequenceLimits(7), "mask"), 7, pad_id=3
    ).collect()
    assert (sequence.ids, sequence.segment_lengths) == (
        pack_ids([7, 8, 7, 8, 9, 3, 3]),
        [2, 2, 1],
    )
    assert list(sequence.loss_mask) == [0, 1, 0, 1, 1, 0, 0]
    assert (
        len(
            assemble_sequences(pack_examples(examples_df.filter("doc_id = 3")), 7)
            .first()
            .ids
        )
        == 16
    )
    assert assemble_sequences(
        pack_examples(make_df(spark, [], EXAMPLES_SCHEMA))
    ).isEmpty()


def test_padding_stays_low_when_short_documents_hit_segment_limit(spark):
    rows = [(i, pack_ids(range(9 + i % 5)), None) for i in range(5000)]
    pieces = pack_examples(
        make_df(spark, rows, EXAMPLES_SCHEMA), SequenceLimits(), max_gap=16
    ).collect()
    by_document = group_and_check_pieces(pieces, "doc_id", "start")
    sequences = group_and_check_pieces(pieces, "sequence_id", "offset").values()
    assert [b"".join(piece.ids for piece in by_document[i]) for i, _, _ in rows] == [
        ids for _, ids, _ in rows
    ]
    lengths = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(map(len, sequences)) <= 64
    assert sum(lengths) > 0.95 * sum(
        length if length.bit_count() == 1 else 2048 for length in lengths
    )


def test_sequences_match_reference_dot_product_packer(spark):
    rng, capacity = random.Random(0), (997, 4, 401)
    pending = {
        i: (length, 1, rng.randint(1, min(length, 300)))
        for i, length in enumerate(range(40, 700, 7))
    }
    rows = [
        (i, pack_ids(range(n)), bytes(n - loss_tokens) + b"\1" * loss_tokens)
        for i, (n, _, loss_tokens) in pending.items()
    ]
    expected = []
    while pending:
        expected.append([])
        free = capacity
        while candidates := [
            i
            for i, demand in pending.items()
            if all(d <= f for d, f in zip(demand, free))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    d * f / c**2 for d, f, c in zip(pending[i], free, capacity)
                ),
            )
            free = [f - d for f, d in zip(free, pending.pop(best))]
            expected[-1].append(best)

    pieces = pack_examples(
        make_df(spark, rows, EXAMPLES_SCHEMA), SequenceLimits(*capacity), "mask"
    ).collect()
    sequences = group_and_check_pieces(pieces, "sequence_id", "offset").values()
    assert sorted(
        [piece.doc_id for piece in sequence] for sequence in sequences
    ) == sorted(expected)
