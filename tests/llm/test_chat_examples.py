"""Tests for building and packing loss-masked chat examples. The chat turns defined here are synthetic."""

import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import read_stored_rows
from tidings.llm import plans
from tidings.llm.chat_examples import build_chat_examples
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.tokens import pack_ids

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
END_OF_TEXT_ID = plans.WORD_LEVEL_EOS_ID


@pytest.fixture(scope="module")
def example_by_hand():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.WORD_TOKENIZER))

    def build_example(turns):
        ids, mask = [], b""
        for role, text in turns:
            role_ids, text_ids = (
                tokenizer.encode(value or "", add_special_tokens=False).ids
                + [END_OF_TEXT_ID]
                for value in (role, text)
            )
            ids = ids + role_ids + text_ids
            mask = (
                mask
                + bytes(len(role_ids))
                + bytes([role == "assistant"]) * len(text_ids)
            )
        return ids, mask

    return build_example


def test_handles_edge_case_rows_and_splits_long_conversations(spark, example_by_hand):
    long_conversation = [
        (2, turn, ("user", "assistant")[turn % 2], f"line {turn}") for turn in range(10)
    ]
    edge_case_rows = [
        (1, 0, None, "Hi"),
        (1, 1, "assistant", None),
        (1, 3, "assistant", "so long " * 20_000),
    ]
    dropped_rows = [
        edge_case_rows[0],
        (1, 3, "user", "a tie"),
        (1, None, "user", "no place"),
        (None, 0, "user", "no chat"),
    ]
    turns_df = make_df(
        spark, long_conversation[::-1] + edge_case_rows + dropped_rows, TURNS_SCHEMA
    ).selectExpr("*", "0 AS ids", "0 AS said", "0 AS run")
    expected = []
    for rows in (
        edge_case_rows,
        long_conversation[:4],
        long_conversation[4:8],
        long_conversation[8:],
    ):
        ids, mask = example_by_hand(row[2:] for row in rows)
        expected.append((*rows[0][:2], len(rows), pack_ids(ids), mask))
    tokenizer_path = resolve_tokenizer_path(plans.WORD_TOKENIZER)
    assert_rows_equal(
        build_chat_examples(turns_df, tokenizer_path, END_OF_TEXT_ID, max_turns=4).drop(
            "doc_id"
        ),
        expected,
    )
    assert build_chat_examples(
        make_df(spark, [], TURNS_SCHEMA), tokenizer_path, END_OF_TEXT_ID
    ).isEmpty()


def test_packing_sample_conversations_preserves_all_tokens_and_respects_limits(
    spark, data_root, example_by_hand
):
    conversations = defaultdict(list)
    packed_token_counts = defaultdict(int)
    sequences = defaultdict(list)
    for row in sorted(
        read_stored_rows(data_root / "sf0.1", "conversations"),
        key=lambda row: row["turn"],
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    examples = {
        conv_id: example_by_hand(turns) for conv_id, turns in conversations.items()
    }
    for segment in (
        plans.packed_conversations(spark, str(data_root / "sf0.1"))
        .orderBy("start")
        .collect()
    ):
        ids, mask = (
            values[segment.start : segment.start + segment.length]
            for values in examples[segment.conv_id]
        )
        assert (segment.start, segment.loss_tokens) == (
            packed_token_counts[segment.conv_id],
            sum(mask),
        )
        assert segment.ids_crc32 == zlib.crc32(pack_ids(ids))
        packed_token_counts[segment.conv_id] += segment.length
        sequences[segment.sequence_id].append((segment.length, 1, segment.loss_tokens))
    assert packed_token_counts == {
        conv_id: len(ids) for conv_id, (ids, _) in examples.items()
    }

    limits = plans.CHAT_LIMITS
    sequence_totals = [
        list(map(sum, zip(*segments))) for segments in sequences.values()
    ]
    for totals, limit in zip(
        zip(*sequence_totals), (limits.tokens, limits.segments, limits.loss_tokens)
    ):
        assert 0.99 * limit <= max(totals) <= limit
    assert sum(packed_token_counts.values()) > 0.9 * limits.tokens * len(sequences)
