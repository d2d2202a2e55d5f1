"""Tests for tool-call linking. All chat turns are synthetic, and some are deliberately malformed."""

import itertools
import json
import random

import pytest

from tests.builders import make_df
from tests.compare import get_physical_plan
from tidings.llm import strict_json, tool_calls
from tidings.llm.tool_calls import link_tool_calls, build_transcripts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "f": {
        "type": "object",
        "properties": {"x": {"type": "integer", "maximum": 9}},
        "additionalProperties": False,
    }
}


def make_tool_call(call_id, name="f", **arguments):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments})}</tool_call>"


def make_tool_result(call_id, content="ok"):
    return json.dumps({"id": call_id, "content": content})


def summarize_linked_calls(linked_rows, conv_id):
    rows = sorted(linked_rows, key=lambda row: (row.turn or 0, row.step, row.json))
    return [
        (row.kind, row.call_id, *row.problems) for row in rows if row.conv_id == conv_id
    ]


def test_random_calls_follow_first_valid_topological_order(spark):
    rng, rows, expected = random.Random(0), [], {}
    tools = {"f": {"type": "object"}}
    for conv_id in range(60):
        call_ids = rng.sample("abcdef", rng.randint(1, 6))
        deps = {
            call_id: rng.sample(call_ids[:i], rng.randint(0, min(i, 2)))
            for i, call_id in enumerate(call_ids)
        }
        input_order, answered_ids = rng.sample(call_ids, len(call_ids)), rng.sample(
            call_ids, rng.randint(0, len(call_ids))
        )
        calls = (
            make_tool_call(call_id, **{dep: f"$ref:{dep}" for dep in deps[call_id]})
            for call_id in input_order
        )
        rows.append((conv_id, 0, "assistant", "".join(calls)))
        rows += [
            (conv_id, turn, "tool", make_tool_result(call_id))
            for turn, call_id in enumerate([*answered_ids, "z"], 1)
        ]

        orders = itertools.permutations(input_order)
        expected_order = next(
            order
            for order in orders
            if all(
                set(deps[call_id]) <= set(order[:i]) for i, call_id in enumerate(order)
            )
        )
        steps = {
            call_id: [("call", call_id), ("result", call_id)]
            for call_id in answered_ids
        }
        expected[conv_id] = [
            step
            for call_id in expected_order
            for step in steps.get(call_id, [("call", call_id, "no_result")])
        ]
        expected[conv_id].append(("result", "z", "no_call"))
    linked_rows = link_tool_calls(make_df(spark, rows, TURNS_SCHEMA), tools).collect()
    assert {
        conv_id: summarize_linked_calls(linked_rows, conv_id) for conv_id in expected
    } == expected


def test_calls_follow_dependencies_and_results_follow_calls(spark):
    turns = [
        (0, "user", "é?"),
        (
            1,
            "assistant",
            f"Wait. {make_tool_call('c', x='$ref:b')}{make_tool_call('b', x='$ref:a')}{make_tool_call('a', x=2.0)}",
        ),
        *(
            (2 + i, "tool", make_tool_result(call_id, {"z": 1.50, "a": None}))
            for i, call_id in enumerate("bca")
        ),
        (5, "assistant", make_tool_call("d", x="$ref:a")),
        (6, "tool", make_tool_result("d")),
    ]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    linked_df = link_tool_calls(
        make_df(spark, rows, TURNS_SCHEMA).selectExpr(
            "*", "0 AS step", "0 AS call_id", "0 AS json"
        ),
        TOOLS,
    )
    expected = [("message", None)] * 2 + [
        (kind, call_id) for call_id in "abcd" for kind in ("call", "result")
    ]
    assert (
        summarize_linked_calls(linked_df.collect(), 1)
        == summarize_linked_calls(linked_df.collect(), None)
        == expected
    )

    record = build_transcripts(linked_df).filter("conv_id = 1").first()
    assert record.n_problems == 0 and record.json == strict_json.canonical(
        json.loads(record.json)
    )
    assert record.json.startswith(
        '[{"content":"é?","role":"user"},{"content":"Wait.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"x":2},"id":"a","name":"f"}},'
        '{"content":{"a":null,"z":1.5},"role":"tool","tool_call_id":"a"},'
    )
    assert build_transcripts(linked_df, turns_per_record=5).count() == 4


def test_reports_all_validation_errors_without_dropping_rows(spark):
    cyclic_calls = make_tool_call("a", x="$ref:b") + make_tool_call("b", x="$ref:a")
    result_turn = ("tool", make_tool_result("a"))
    call_turn = ("assistant", make_tool_call("a"))
    conversations = {
        1: [
            ("assistant", make_tool_call("a", "g") + make_tool_call("b", x=10, y=1)),
            result_turn,
        ],
        2: [
            ("assistant", cyclic_calls + make_tool_call("c", x="$ref:d")),
            ("assistant", make_tool_call("d")),
        ],
        3: [
            result_turn,
            call_turn,
            call_turn,
            result_turn,
            result_turn,
            ("tool", make_tool_result("z")),
        ],
        4: [
            ("assistant", make_tool_call("a")[:20]),
            ("tool", None),
            (None, None),
            ("user", make_tool_call("a")),
            ("user", "x" * 10**6),
        ],
        6: [
            (
                "assistant",
                make_tool_call("a", "g", x="</tool_call>")
                + make_tool_call("b", x=json.loads("[" * 70 + "]" * 70)),
            )
        ],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rows += [
        (5, None, "assistant", make_tool_call("a")),
        (5, None, "assistant", make_tool_call("a")),
        (5, 1, "tool", make_tool_result("a")),
    ]
    linked_rows = link_tool_calls(make_df(spark, rows, TURNS_SCHEMA), TOOLS).collect()
    assert summarize_linked_calls(linked_rows, 1) == [
        ("call", "a", "unknown_tool"),
        ("result", "a"),
        ("call", "b", "additionalProperties at $.y", "maximum at $.x", "no_result"),
    ]
    assert summarize_linked_calls(linked_rows, 2) == [
        ("call", "c", "no_result", "unknown_reference"),
        ("call", "a", "cycle", "no_result"),
        ("call", "b", "cycle", "no_result"),
        ("call", "d", "no_result"),
    ]
    trailing_errors = [
        ("call", "a", "repeated_id"),
        ("result", "a", "repeated_id"),
        ("result", "z", "no_call"),
    ]
    assert summarize_linked_calls(linked_rows, 3) == [
        ("result", "a", "before_call"),
        ("call", "a"),
        ("result", "a"),
        *trailing_errors,
    ]
    assert summarize_linked_calls(linked_rows, 4) == [
        ("call", None, "malformed"),
        ("result", None, "malformed"),
        *[("message", None)] * 3,
    ]
    assert summarize_linked_calls(linked_rows, 5) == [
        ("call", "a"),
        ("call", "a"),
        ("result", "a"),
    ]
    assert summarize_linked_calls(linked_rows, 6) == [
        ("call", "a", "no_result", "unknown_tool"),
        ("call", None, "too_deep"),
    ]


def test_links_calls_and_results_with_shuffled_hash_join(spark):
    rows = [(1, 1, 1, "call", "a", "{}"), (1, 2, 0, "result", "a", "{}")]
    parts_df = make_df(
        spark,
        rows,
        "conv_id bigint, turn bigint, step int, kind string, call_id string, json string",
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        tool_calls._build_call_result_links(parts_df)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 100 + "]" * 100,
        "[" * 10**5,
        "{} x",
    ],
    ids=range(7),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        strict_json.parse(text)


def test_reports_schema_keyword_violations():
    item_schema = {"type": ["integer", "null"], "minimum": 0}
    schema = {
        "required": ["z"],
        "properties": {"a": {"items": item_schema}, "b": {"enum": [1]}},
        "additionalProperties": item_schema,
    }
    violations = strict_json.iter_violations(
        {"a": [1, None, True, -1], "b": True, "c": 0.5}, schema
    )
    assert list(violations) == [
        "required at $.z",
        "type at $.a[2]",
        "minimum at $.a[3]",
        "enum at $.b",
        "type at $.c",
    ]


def test_schema_keywords_are_enforced_or_rejected_as_unsupported():
    properties = {
        "a": {"pattern": "^x", "maxLength": 2},
        "b": {"anyOf": [{"const": 1}, {"type": "string"}]},
    }
    violations = strict_json.iter_violations(
        {"a": "yes", "b": 2}, {"properties": properties}
    )
    assert list(violations) == ["maxLength at $.a", "pattern at $.a", "anyOf at $.b"]
    assert not list(
        strict_json.iter_violations({"a": "x", "b": 1}, {"properties": properties})
    )
    with pytest.raises(ValueError, match="multipleOf"):
        strict_json.check_supported_keywords(
            {"properties": {"a": {"anyOf": [{"multipleOf": 2}]}}}
        )


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(
        link_tool_calls(make_df(spark, [], TURNS_SCHEMA), TOOLS)
    ).isEmpty()
