"""Tests for conversation repair against exhaustive search. All turns are synthetic, most deliberately malformed."""

import itertools
import random

import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.plain_repair import (
    find_min_cost_repair,
    detect_faults,
    get_role_initials,
    reference_repairs,
    transcript_digest,
)
from tidings.llm.conversation_repair import repair_conversations, transcript_digests
from tidings.llm.derivation import EditCosts, find_min_cost_steps, row_steps

ROLES = ["system", "user", "assistant", "tool"]
COLLIDING_COLUMNS = ["row", "first", "key", "size", "fault", "position", "edit", "a.b"]


def make_turns_df(spark, rows):
    turns_df = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def make_random_rows(rng, count):
    texts = [
        None,
        " \n",
        "Again.",
        "Cut off",
        *(f"Line {rng.random()}{punctuation}" for punctuation in ".!?." * count),
    ]
    return [
        (rng.choices([*ROLES, None], [2, 9, 9, 1, 1])[0], rng.choice(texts))
        for _ in range(count)
    ]


def build_row_steps(rows, costs):
    return [
        row_steps(initial, fault, costs)
        for initial, fault in zip(get_role_initials(rows), detect_faults(rows))
    ]


def assert_repair_matches_reference(spark, input_rows, **options):
    result = repair_conversations(make_turns_df(spark, input_rows), **options)
    expected = reference_repairs(input_rows)
    assert_rows_equal(
        result.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, repaired) in expected.items()
        for i, turn in enumerate(repaired)
    ]
    assert_rows_equal(
        result.turns.select("conv_id", "position", "role", "text"), expected_turns
    )
    expected_digests = [
        (conv_id, transcript_digest(repaired))
        for conv_id, (_, repaired) in expected.items()
        if repaired
    ]
    assert_rows_equal(transcript_digests(result.turns), expected_digests)
    return result


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=3, delete=3, insert=1, truncated=0),
        EditCosts(0, 0, 1, 1),
    ],
)
def test_min_cost_steps_match_exhaustive_search_on_all_short_conversations(costs):
    turn_templates = list(itertools.product(ROLES, ["{}.", "{}", " "]))
    for templates in (
        combination
        for length in range(4)
        for combination in itertools.product(turn_templates, repeat=length)
    ):
        rows = [(role, text.format(i)) for i, (role, text) in enumerate(templates)]
        [step] = find_min_cost_steps(build_row_steps(rows, costs), True, costs)
        assert (step.cost, step.audit) == find_min_cost_repair(
            rows, costs, exhaustive=True
        )[:2]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=2, truncated=1)]
)
def test_repair_is_independent_of_chunk_size(costs):
    rng = random.Random(0)
    for _ in range(150):
        rows = [
            (role, text or "")
            for role, text in make_random_rows(rng, rng.randint(1, 30))
        ]
        steps_per_row, chunk_size = build_row_steps(rows, costs), rng.randint(1, 7)
        steps_per_chunk = [
            find_min_cost_steps(steps_per_row[i : i + chunk_size], False, costs)
            for i in range(0, len(steps_per_row), chunk_size)
        ]
        [step] = find_min_cost_steps(steps_per_chunk, True, costs)
        assert (step.cost, step.audit) == find_min_cost_repair(rows, costs)[:2]


@pytest.mark.parametrize("rows_per_run", [1, 128])
def test_skewed_conversation_sizes_match_reference(spark, rows_per_run):
    rng = random.Random(1)
    conversation_sizes = {conv_id: rng.randint(1, 9) for conv_id in range(120)} | {
        500: 300,
        None: 5,
    }
    input_rows = [
        (conv_id, rng.choice([turn, turn, turn, turn + 1, None]), *row)
        for conv_id, size in conversation_sizes.items()
        for turn, row in enumerate(make_random_rows(rng, size))
    ]
    assert_repair_matches_reference(
        spark, input_rows + input_rows[:20], rows_per_run=rows_per_run
    )


def test_handles_every_edit_type_and_very_long_text(spark):
    valid_turns = [
        (1, turn, ROLES[1 + turn % 2], f"Turn {turn}.") for turn in range(14)
    ]
    long_text = "word " * 1_000_000 + "end.\n"
    input_rows = [
        *valid_turns,
        (2, 0, "system", "Be brief."),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    result = assert_repair_matches_reference(
        spark, [*input_rows, (2, 4, "user", "Yes!"), (3, None, None, None)]
    )
    assert_rows_equal(
        result.report.select("conv_id", "audit"), [(1, "K" * 14), (2, "KKDR"), (3, "D")]
    )

    single_turn_result = repair_conversations(
        make_turns_df(spark, [(1, 7, "assistant", "Hello.")]), EditCosts(insert=1)
    )
    assert_rows_equal(
        single_turn_result.turns,
        [(1, 0, None, "user", "", "I"), (1, 1, 7, "assistant", "Hello.", "K")],
    )


def test_handles_empty_input(spark):
    assert_repair_matches_reference(spark, [])


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
