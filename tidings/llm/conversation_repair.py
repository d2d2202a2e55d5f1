"""Repair conversations at minimum edit cost to an optional system turn followed by complete user-assistant exchanges.

Spark sorts the rows, detects their faults and encodes each run of consecutive rows as two characters per row, so the
repair never sends text to Python. The search in ``derivation`` solves each run and then merges adjacent runs in a tree
reduction, so a conversation of any length is distributed across tasks. Only its edit script (``audit``, one character
per edit) is ever held in full.

The rows of a conversation are ordered by turn, nulls first, with ties broken by role and text. Rows with a null
``conv_id`` form one conversation. A role is identified by its first letter, and a null role is neither system, user
nor assistant. Null or empty text is blank, a repeated row is a duplicate, and text of any length is compared in full.
Other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    lag,
    left,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tidings.llm.common import (
    WHITE_SPACE,
    to_record_batches,
    iter_rows,
    text_or_empty,
    tune_for_text,
    working_space,
)
from tidings.llm.derivation import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    SOUND,
    TRUNCATED,
    EditCosts,
    Step,
    find_min_cost_steps,
    row_steps,
)
from tidings.operators.ordering import save_sorted
from tidings.operators.skew import skew_join
from tidings.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

_FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_MERGE_FAN_IN = 16
_STEPS_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)
_STEPS_DDL = "array<struct<source: int, target: int, cost: bigint, audit: string>>"
_EDITS_SCHEMA = pa.schema(
    {
        "first": pa.int64(),
        "position": pa.int64(),
        "row": pa.int64(),
        "edit": pa.string(),
        "due": pa.string(),
    }
)


@dataclass(frozen=True)
class RepairResult:
    """``report`` has one row per conversation, and ``turns`` has one row per turn of the repaired conversations.

    The report counts missing turn numbers (``gaps``), rows that are ``blank``, a ``duplicate`` of an earlier role and
    text, or ``truncated`` (not ending in one of ``.!?``), and ``illegal`` pairs of adjacent roles. ``audit`` lists
    the edits in order, one letter each for Keep, Rerole, Delete or Insert, and ``cost`` is their total cost.

    ``turns`` has ``(conv_id, position, turn, role, text, edit)``. Inserted turns have empty text and a null ``turn``.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), rows_per_run: int = 128
) -> RepairResult:
    """Repair ``(conv_id, turn, role, text)`` rows, breaking cost ties by the lexicographically smallest ``audit``.

    Blank and duplicate rows are always deleted. ``rows_per_run`` sets the number of rows per search and does not
    affect the result.
    """
    if rows_per_run < 1:
        raise ValueError(f"a run needs at least one row, not {rows_per_run}")
    spark = turns.sparkSession
    with working_space(spark) as persist_result:
        input_df = turns.select(
            "conv_id", "turn", "role", text_or_empty().alias("text")
        )
        rows_df = save_sorted(
            input_df, input_df.columns, new_scratch_path(spark, "turns"), "row"
        )
        flags_df, conversations_df = _detect_faults(rows_df)
        runs_df, metrics = materialize_and_measure(
            _split_into_runs(flags_df, rows_per_run), F.max("parts").alias("parts")
        )
        repairs_df = materialize(
            _find_min_cost_repairs(runs_df, metrics["parts"] or 1, costs), "repairs"
        )

        report_df = conversations_df.join(_count_faults(runs_df), "first").join(
            repairs_df, "first"
        )
        return RepairResult(
            persist_result(
                report_df.select(
                    "key.conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit"
                )
            ),
            persist_result(_apply_repairs(repairs_df, rows_df, conversations_df)),
        )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)``, hashing each repaired conversation's ``role:text`` lines joined by newlines.

    SHA-256 must be computed sequentially, so each conversation is streamed through a single task, batch by batch.
    """
    tune_for_text(turns.sparkSession)
    lines_df = turns.select(
        "conv_id",
        "position",
        concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    sorted_df = (
        lines_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
    )

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in itertools.groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, line in group:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            schema = pa.schema(
                [first_batch.schema.field("conv_id"), ("sha256", pa.string())]
            )
            yield from to_record_batches(
                compute_digests(iter_rows(itertools.chain([first_batch], batches))),
                schema,
            )

    return sorted_df.mapInArrow(
        hash_partition,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string",
    )


def _detect_faults(rows_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's role initial and first fault, and each conversation's row range, keyed by its ``first`` row."""
    last_character = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_character == "", BLANK)
        .when(last_character.isin(*".!?"), SOUND)
        .otherwise(TRUNCATED)
    )
    # Wrap the keys in structs to make joins on them null-safe.
    flags_df = rows_df.select(
        "row",
        "turn",
        struct("conv_id").alias("key"),
        struct("conv_id", "role", unhex(sha2("text", 256)).alias("digest")).alias(
            "content"
        ),
        when(col("role").rlike(r"\A[sua]"), left("role", lit(1)))
        .otherwise("?")
        .alias("initial"),
        fault.alias("fault"),
    )
    flags_df = materialize(flags_df, "marks")

    turn = col("turn").cast("long")
    gaps = coalesce(F.max(turn) - F.min(turn) + 1 - count_distinct(turn), lit(0))
    ranges_df = flags_df.groupBy("key").agg(
        F.min("row").alias("first"), count("*").alias("size"), gaps.alias("gaps")
    )
    conversations_df = materialize(ranges_df, "conversations")

    originals_df = (
        flags_df.groupBy("content")
        .agg(F.min("row").alias("row"))
        .select("row", lit(True).alias("is_original"))
    )
    is_duplicate = col("is_original").isNull() & (col("fault") != BLANK)
    with_ranges_df = skew_join(
        flags_df.drop("turn", "content"), conversations_df.drop("gaps"), ["key"]
    )
    joined_df = with_ranges_df.join(originals_df, "row", "left")
    return (
        joined_df.withColumn(
            "fault", when(is_duplicate, DUPLICATE).otherwise(col("fault"))
        ),
        conversations_df,
    )


def _split_into_runs(flags_df: DataFrame, rows_per_run: int) -> DataFrame:
    """Return the ``initials`` and ``faults`` strings of each run, with its index ``part`` out of ``parts`` runs."""
    part = expr(f"(row - first) div {rows_per_run}").alias("part")
    parts = expr(f"(size - 1) div {rows_per_run} + 1").alias("parts")
    sorted_rows = sort_array(collect_list(struct("row", "initial", "fault")))
    encoded_cols = (
        array_join(sorted_rows[name], "").alias(f"{name}s")
        for name in ("initial", "fault")
    )
    return flags_df.groupBy("first", part, parts).agg(*encoded_cols)


def _count_faults(runs_df: DataFrame) -> DataFrame:
    counts = {name: regexp_count("faults", lit(code)) for name, code in _FAULTS.items()}
    run_stats_df = runs_df.withColumns(counts).select(
        "first",
        "part",
        *counts,
        (
            length("initials")
            - 1
            - regexp_count("initials", lit(_VALID_ROLE_PAIR_PATTERN))
        ).alias("illegal"),
        left("initials", lit(1)).alias("head"),
        right("initials", lit(1)).alias("tail"),
    )
    boundary_pair = concat(
        lag("tail").over(Window.partitionBy("first").orderBy("part")), "head"
    )
    illegal_count = col("illegal") + when(
        ~boundary_pair.rlike(_VALID_ROLE_PAIR_PATTERN), 1
    ).otherwise(0)
    totals = (F.sum(name).alias(name) for name in (*counts, "illegal"))
    return (
        run_stats_df.withColumn("illegal", illegal_count).groupBy("first").agg(*totals)
    )


def _find_min_cost_repairs(
    runs_df: DataFrame, max_parts: int, costs: EditCosts
) -> DataFrame:
    """Return ``(first, cost, audit)`` per conversation. Those reduced to a single part skip later merge levels."""
    is_complete = col("parts") == 1
    level_df = runs_df.select(
        "first", "part", "parts", _solve_runs(is_complete, costs).alias("steps")
    )
    completed_dfs = []
    while max_parts > 1:
        level_df = materialize(level_df, "parts")
        completed_dfs.append(level_df.filter(is_complete))
        grouped = level_df.filter(~is_complete).groupBy(
            "first",
            expr(f"part div {_MERGE_FAN_IN}").alias("part"),
            expr(f"(parts - 1) div {_MERGE_FAN_IN} + 1").alias("parts"),
        )
        members_df = grouped.agg(
            sort_array(collect_list(struct("part", "steps")))["steps"].alias("members")
        )
        level_df = members_df.select(
            "first", "part", "parts", _merge_parts(is_complete, costs).alias("steps")
        )
        max_parts = -(-max_parts // _MERGE_FAN_IN)
    repairs_df = functools.reduce(DataFrame.union, [*completed_dfs, level_df])
    return repairs_df.select("first", inline("steps")).select("first", "cost", "audit")


def _solve_runs(is_complete: Column, costs: EditCosts) -> Column:
    def solve_partition(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_row_steps = functools.cache(functools.partial(row_steps, costs=costs))

        # Memoize, since most conversations share their role and fault sequence with many others.
        @functools.lru_cache(1 << 14)
        def solve(initials: str, faults: str, complete: bool) -> list[Step]:
            return find_min_cost_steps(
                list(map(cached_row_steps, initials, faults)), complete, costs
            )

        for columns in batches:
            yield pa.array(
                map(solve, *(column.to_pylist() for column in columns)), _STEPS_TYPE
            )

    return arrow_udf(solve_partition, _STEPS_DDL).asNondeterministic()(
        "initials", "faults", is_complete
    )


def _merge_parts(is_complete: Column, costs: EditCosts) -> Column:
    def merge_group(members: pa.Scalar, complete: bool) -> list[Step]:
        return find_min_cost_steps(
            [[Step(**step) for step in part] for part in members.as_py()],
            complete,
            costs,
        )

    def merge_batch(members: pa.Array, complete: pa.Array) -> pa.Array:
        return pa.array(map(merge_group, members, complete.to_pylist()), _STEPS_TYPE)

    return arrow_udf(merge_batch, _STEPS_DDL).asNondeterministic()(
        "members", is_complete
    )


def _apply_repairs(
    repairs_df: DataFrame, rows_df: DataFrame, conversations_df: DataFrame
) -> DataFrame:
    """Expand the edit scripts into repaired turns. Text is joined on row number, which is never a skewed key."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (edit for row in iter_rows(batches) for edit in _expand_audit(*row)),
            _EDITS_SCHEMA,
        )

    schema = "first bigint, position bigint, row bigint, edit string, due string"
    edits_df = materialize(
        repairs_df.select("first", "audit").mapInArrow(expand_partition, schema),
        "edits",
    )
    role = when(col("edit") == KEEP, col("role")).otherwise(col("due"))
    retained_df = (
        edits_df.filter(col("edit") != INSERT)
        .join(rows_df, "row")
        .withColumn("role", role)
    )
    inserted_df = edits_df.filter(col("edit") == INSERT).join(conversations_df, "first")
    return retained_df.select(
        "conv_id", "position", "turn", "role", "text", "edit"
    ).union(
        inserted_df.select("key.conv_id", "position", lit(None), "due", lit(""), "edit")
    )


def _expand_audit(first_row: int, audit: str) -> Iterator[tuple]:
    num_turns = len(audit) - audit.count(DELETE)
    position, row = 0, first_row
    for edit in audit:
        if edit != DELETE:
            # A repaired conversation ends with an assistant turn, and the roles before it alternate.
            yield first_row, position, row, edit, (
                "assistant" if (num_turns - position) % 2 else "user"
            )
            position += 1
        row += edit != INSERT
