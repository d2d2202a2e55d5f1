"""Link tool calls to their results in chat transcripts, then order, validate and serialise them as canonical JSON.

A turn is ``(conv_id, turn, role, text)``. An assistant's text may contain any number of blocks such as::

    <tool_call>{"id": "b", "name": "weather", "arguments": {"city": "$ref:a"}}</tool_call>

where ``$ref:a`` references the result of call ``a``. The text of a turn with the role ``tool`` is one result,
``{"id": "b", "content": ...}``. Results may arrive in any later turn and in any order.

Calls and results are hash joined on conversation and call id. Calls are only ever collected per turn, so
conversations can be arbitrarily long.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidings.llm import strict_json
from tidings.llm.common import map_blocks, text_or_empty, working_space
from tidings.storage.scratch import materialize

REFERENCE_PREFIX = "$ref:"
_OPENING, _CLOSING = "<tool_call>", "</tool_call>"
_PART_DDL = "step int, kind string, call_id string, needs array<string>, problems array<string>, json string"
_STRING_LIST_TYPE = pa.list_(pa.string())
_PART_ARROW_TYPE = pa.struct(
    {"step": pa.int32(), "kind": pa.string(), "call_id": pa.string()}
    | {"needs": _STRING_LIST_TYPE, "problems": _STRING_LIST_TYPE, "json": pa.string()}
)
_MESSAGE_COLUMNS = ["conv_id", "turn", "step", "kind", "call_id", "problems", "json"]


def link_tool_calls(
    turns: DataFrame, tools: Mapping[str, Mapping[str, Any]], max_depth: int = 64
) -> DataFrame:
    """Return ``(conv_id, turn, step, kind, call_id, problems, json)`` for every message, call and result.

    ``tools`` maps each tool to the JSON Schema of its arguments; schemas with unsupported keywords are rejected.
    When sorted by ``turn`` and ``step``, a turn's message comes first, each call follows its dependencies, and
    each result directly follows its call and inherits its ``turn``. Ties between calls keep their original order.

    No rows are dropped. Validation errors are listed alphabetically in ``problems``:

    - ``malformed``: not a JSON object in the format above; ``json`` then holds the raw text.
    - ``too_deep``: nested more than ``max_depth`` levels deep; ``json`` also holds the raw text.
    - ``unknown_tool``, or a schema violation such as ``required at $.city``.
    - ``cycle``: the call is part of, or depends on, a reference cycle; such calls come last.
    - ``unknown_reference``: a reference matches no call in this or an earlier turn.
    - ``repeated_id``: duplicates the id of an earlier call or result of the same kind. Only the first is linked.
    - ``before_call``: the result's turn precedes its call's, so it is not linked.
    - ``no_result`` or ``no_call``: there is no matching result or call.

    Null text is treated as empty, a null role is written as null, and null turns sort first. Rows with a null
    ``conv_id`` form one conversation. Input rows are not deduplicated, and extra columns are ignored.
    Empty input produces empty output.
    """
    for schema in tools.values():
        strict_json.check_supported_keywords(schema)
    with working_space(turns.sparkSession) as materialize_result:
        parsed_turns = turns.select(
            "conv_id", "turn", _parse_turn_parts(tools, max_depth).alias("parts")
        )
        parts = materialize(
            parsed_turns.select("conv_id", "turn", inline("parts")), "parts"
        )
        with_id = parts.filter("call_id IS NOT NULL").withColumn(
            "at", struct("turn", "step", "call_id")
        )
        links = materialize(_build_call_result_links(with_id), "links")
        linked = _join_within_conversation(
            _join_within_conversation(with_id, links, "call_id"),
            _find_unresolved_calls(with_id, links),
            "at",
        )
        without_id = parts.filter("call_id IS NULL")
        return materialize_result(
            without_id.select(_MESSAGE_COLUMNS).unionByName(
                _reorder_results_after_calls(linked).select(_MESSAGE_COLUMNS)
            )
        )


def build_transcripts(messages: DataFrame, turns_per_record: int = 1000) -> DataFrame:
    """Aggregate linked messages into one canonical JSON array per conversation: ``(conv_id, part, n_problems, json)``.

    Long conversations are split, with a new ``part`` every ``turns_per_record`` turn numbers.
    """
    sorted_json = sort_array(collect_list(struct("turn", "step", "json")))["json"]
    return messages.groupBy(
        "conv_id", floor(col("turn") / turns_per_record).alias("part")
    ).agg(
        F.sum(size("problems")).alias("n_problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _message_sort_key() -> Column:
    return struct("turn", "step", xxhash64("json").alias("tie"))


def _build_call_result_links(parts: DataFrame) -> DataFrame:
    """Return the sort keys of each id's first ``call`` and of the first ``result`` that does not precede it."""

    def get_first_occurrence(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("conv_id", "call_id").agg(F.min("place").alias(output_col))

    positions = parts.select(
        "conv_id", "call_id", "kind", "turn", _message_sort_key().alias("place")
    )
    calls = get_first_occurrence(positions.filter("kind = 'call'"), "call")
    results = _join_within_conversation(
        positions.filter("kind = 'result'"), calls, "call_id"
    ).filter(~_is_before_call())
    return _join_within_conversation(
        calls, get_first_occurrence(results, "result"), "call_id", "full"
    )


def _is_before_call() -> Column:
    return col("call").isNotNull() & (struct("turn") < struct("call.turn"))


def _find_unresolved_calls(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Return calls with a cross-turn reference that matches no call in an earlier turn."""
    references = parts.select(
        "conv_id", "turn", "at", explode("needs").alias("call_id")
    )
    # Comparing structs is null-safe, with nulls sorting first.
    is_earlier = col("call").isNotNull() & (struct("call.turn") < struct("turn"))
    unresolved = _join_within_conversation(references, links, "call_id").filter(
        ~is_earlier
    )
    return unresolved.select("conv_id", "at", lit(True).alias("unresolved")).distinct()


def _reorder_results_after_calls(linked: DataFrame) -> DataFrame:
    """Move each call's first result directly after it, and add the problems that are only detectable after the join."""
    is_call = col("kind") == "call"
    is_first = _message_sort_key() == when(is_call, col("call")).otherwise(
        col("result")
    )
    link_problems = array(
        when(_is_before_call(), "before_call").when(~is_first, "repeated_id"),
        when(is_first & col("result").isNull(), "no_result"),
        when(col("call").isNull(), "no_call"),
        when(col("unresolved"), "unknown_reference"),
    )
    should_move = ~is_call & is_first & col("call").isNotNull()
    return linked.withColumns(
        {
            "turn": when(should_move, col("call.turn")).otherwise(col("turn")),
            "step": when(should_move, col("call.step") + 1).otherwise(col("step")),
            "problems": sort_array(concat("problems", array_compact(link_problems))),
        }
    )


def _join_within_conversation(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Hash join on ``conv_id`` (null-safe) and ``join_key``. ``right`` must have one row per key."""
    left, right = (
        df.withColumn("conversation", struct("conv_id")).drop("conv_id")
        for df in (left, right)
    )
    joined = left.join(right.hint("shuffle_hash"), ["conversation", join_key], how)
    return joined.withColumn("conv_id", col("conversation.conv_id")).drop(
        "conversation"
    )


def _parse_turn_parts(tools: Mapping[str, Mapping[str, Any]], max_depth: int) -> Column:
    def parse_block(turns: list[dict]) -> pa.Array:
        parts = [
            list(_split_turn(turn["role"], turn["text"], tools, max_depth))
            for turn in turns
        ]
        return pa.array(parts, pa.list_(_PART_ARROW_TYPE))

    turn = struct("role", text_or_empty().alias("text"))
    return map_blocks(
        turn, parse_block, f"array<struct<{_PART_DDL}>>", max_bytes=1 << 18
    )


def _split_turn(
    role: str | None, text: str, tools: Mapping[str, Mapping[str, Any]], max_depth: int
) -> Iterator[tuple]:
    if role == "tool":
        result, problem = _parse_part(text, False, max_depth)
        if result is None:
            yield 0, "result", None, [], [problem], strict_json.canonical(
                {"role": role, "raw": text}
            )
        else:
            message = {
                "role": role,
                "tool_call_id": result["id"],
                "content": result.get("content"),
            }
            yield 0, "result", result["id"], [], [], strict_json.canonical(message)
        return

    content, raw_calls = (
        _extract_call_blocks(text)
        if role == "assistant" and _OPENING in text
        else (text, [])
    )
    if content or not raw_calls:
        yield 0, "message", None, [], [], strict_json.canonical(
            {"role": role, "content": content}
        )
    parsed = [_parse_part(raw, True, max_depth) for raw in raw_calls]
    calls = [call for call, _ in parsed]
    dependencies = [
        _extract_references(call["arguments"]) if call else set() for call in calls
    ]
    index_by_id = {
        call["id"]: i for i, call in reversed(list(enumerate(calls))) if call
    }
    ordered = _topological_order(
        [
            {index_by_id[dep] for dep in deps if dep in index_by_id}
            for deps in dependencies
        ]
    )
    cyclic = set(range(len(calls))) - set(ordered)
    for rank, i in enumerate([*ordered, *sorted(cyclic)]):
        # Calls use odd steps; even steps are reserved for their results.
        step, (call, problem) = 2 * rank + 1, parsed[i]
        if call is None:
            yield step, "call", None, [], [problem], strict_json.canonical(
                {"role": role, "raw": raw_calls[i]}
            )
            continue
        problems = ["unknown_tool"]
        if call["name"] in tools:
            references = {REFERENCE_PREFIX + dep for dep in dependencies[i]}
            problems = list(
                strict_json.iter_violations(
                    call["arguments"], tools[call["name"]], exempt=references
                )
            )
        message = strict_json.canonical({"role": role, "tool_call": call})
        yield step, "call", call["id"], sorted(
            dependencies[i].difference(index_by_id)
        ), problems + ["cycle"] * (i in cyclic), message


def _extract_call_blocks(text: str) -> tuple[str, list[str]]:
    """Return the text outside call blocks and each block's contents. Closing tags inside a block's JSON are ignored."""
    text_segments, blocks, position = [], [], 0
    while (opening := text.find(_OPENING, position)) >= 0:
        text_segments.append(text[position:opening])
        start = json_end = opening + len(_OPENING)
        while text[json_end : json_end + 1].isspace():
            json_end += 1
        with suppress(ValueError, RecursionError):
            json_end = json.JSONDecoder().raw_decode(text, json_end)[1]
        end = closing if (closing := text.find(_CLOSING, json_end)) >= 0 else len(text)
        blocks.append(text[start:end])
        position = end + len(_CLOSING)
    return "".join([*text_segments, text[position:]]).strip(), blocks


def _parse_part(
    text: str, is_call: bool, max_depth: int
) -> tuple[dict | None, str | None]:
    """Parse a call or result into ``(part, problem)``. Arguments may be a JSON-encoded string, as in some chat logs."""
    try:
        part = strict_json.parse(text, max_depth)
        required_keys = ("id", "name") if is_call else ("id",)
        if not isinstance(part, dict) or not all(
            isinstance(part.get(key), str) for key in required_keys
        ):
            return None, "malformed"
        if is_call:
            arguments = part.get("arguments", {})
            arguments = (
                strict_json.parse(arguments, max_depth)
                if isinstance(arguments, str)
                else arguments
            )
            part = {"id": part["id"], "name": part["name"], "arguments": arguments}
        return part, None
    except strict_json.NestingTooDeepError:
        return None, "too_deep"
    except ValueError:
        return None, "malformed"


def _extract_references(arguments: Any) -> set[str]:
    strings = (value for value in strict_json.walk(arguments) if isinstance(value, str))
    return {
        value.removeprefix(REFERENCE_PREFIX)
        for value in strings
        if value.startswith(REFERENCE_PREFIX)
    }


def _topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort calls with Kahn's algorithm, breaking ties by index. Calls in or dependent on a cycle are omitted."""
    dependents: list[list[int]] = [[] for _ in dependencies]
    for i, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(i)
    in_degree = [len(deps) for deps in dependencies]
    ready = [i for i, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for i in dependents[order[-1]]:
            in_degree[i] -= 1
            if not in_degree[i]:
                heapq.heappush(ready, i)
    return order
