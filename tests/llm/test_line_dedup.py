"""Tests for line deduplication against a reference that maps each line to the first document containing it."""

import hashlib
import math
import random
import re

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
)
from tidings.llm import line_dedup, plans
from tidings.llm.line_dedup import deduplicate_lines, build_keep_bitmaps


def reference_line_dedup(rows):
    first_doc_by_line = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r") for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10
            or first_doc_by_line.setdefault(key.encode().lower(), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_corpus_digests_match_reference(spark, corpus_dir, texts):
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in reference_line_dedup(texts.items())
    ]
    digests_df = plans.line_dedup_digests(spark, corpus_dir)
    assert_rows_equal(digests_df, expected)
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))


def test_handles_skewed_lines_near_matches_duplicate_rows_and_null_ids(spark):
    rng = random.Random(0)
    lines = [
        "Hot line of all",
        " HOT LINE OF ALL\r",
        "Ünïcode Line 1",
        "ünïcode Line 1",
        "Ünïcode LINE 1",
    ]
    lines += ["\u00a0Hot line of all", "nine char", "ten  chars", "😀" * 9, ""]
    lines += [f"rarer line {i}" for i in range(150)]
    texts = [
        "\n".join(rng.choices(lines[:10] * 15 + lines, k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    rows = with_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "\n".join(rng.choices(lines, k=20_000))]
    )
    rows += [
        rows[0],
        rows[50],
        (3, texts[70]),
        (None, texts[1]),
        (None, "only without id"),
        (None, "only without id"),
    ]

    docs_df = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_lines(docs_df, dropped_column="position")
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "position"),
        [(*row[:2], row[3]) for row in reference_line_dedup(rows)],
    )
    assert (
        deduplicated_df.select([f"`{name}`" for name in COLLIDING_COLUMNS[1:]])
        .distinct()
        .count()
        == 1
    )


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    shared_lines = ["first shared line", "second shared line"]
    rows = [
        (1, "\n".join(shared_lines * 2)),
        (2, "\n".join(["a", *shared_lines, shared_lines[0], "b", shared_lines[1]])),
        (3, "c"),
    ]
    bitmaps = (
        build_keep_bitmaps(make_documents_df(spark, rows)).drop("text_hash").collect()
    )
    assert [tuple(row) for row in bitmaps] == [(2, 4, [1, 4, 5, 6])]


def test_marking_first_documents_uses_single_range_shuffle(spark):
    occurrences_df = line_dedup._extract_line_occurrences(
        spark.createDataFrame([(1, "a")], "doc_id long, text string"), 1
    )
    plan = get_physical_plan(
        line_dedup._mark_first_documents(occurrences_df, occurrences_df["doc_id"] % 4)
    )
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]


def test_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
