"""Tests for the quality rules and the filter cascade."""

import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    raise_error,
    sequence,
    size,
    transform,
)

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    generate_text,
    read_stored_rows,
    split_on_whitespace,
)
from tidings.llm import plans, quality
from tidings.llm.quality import (
    ALL_RULES,
    Rule,
    RuleProfile,
    first_rejecting_rule,
    filter_by_quality,
    plan_cascade,
)


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_metrics_match_reference_without_python_udfs_or_shuffle(
    spark, corpus_dir, texts
):
    verdicts_df = plans.quality_verdicts(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    rows = collect_rows(verdicts_df)
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in texts.items()],
    )
    filtered_df = filter_by_quality(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in rows if row[-1]]
    )


def test_ngram_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    monkeypatch.setattr(quality, "_POSITION_BITS", 62)
    text = "a b c d e f g a b c h i j k"
    assert (
        make_documents_df(spark, [(1, text)])
        .select(quality.text_statistics()["n_repeat_words"])
        .first()[0]
        == 6
    )


def test_verdicts_match_labels(spark, data_dir):
    is_high_quality = {
        row["doc_id"]: row["quality"] == 1
        for row in read_stored_rows(data_dir, "labels")
    }
    labelled_rows = [
        row
        for row in plans.quality_verdicts(spark, data_dir).collect()
        if row.doc_id in is_high_quality
    ]
    correct = [
        row.kept == is_high_quality[row.doc_id]
        for row in labelled_rows
        if not row.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct) > 100


def test_each_rule_rejects_its_target_defect(spark):
    valid_text = generate_text(1)
    text_by_rule = {
        "few_words": " ".join(valid_text.split()[:49]),
        "repeated_words": "buy this now " * 40,
        "word_length": " ".join(word * 4 for word in valid_text.split()),
        "symbols": valid_text.replace(" ", " | "),
        "few_letters": " ".join(str(i**3) for i in range(100)),
        "capitals": valid_text.upper(),
        "repeated_lines": valid_text + "\nMenu" * 9,
        "bullet_lines": "- " + valid_text.replace("\n", "\n- "),
        "cut_off_lines": valid_text.replace(".", "..."),
        "filler_text": valid_text + " Lorem ipsum",
        None: valid_text,
    }
    cascade = [RuleProfile(rule, 1, 0) for rule in ALL_RULES]
    verdicts_df = make_documents_df(spark, with_doc_ids(text_by_rule.values())).select(
        "doc_id", first_rejecting_rule(cascade)
    )
    assert_rows_equal(verdicts_df, with_doc_ids(text_by_rule))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def expensive_predicate(text):
        return (
            size(array_distinct(transform(sequence(lit(0), length(text) * 50), F.hex)))
            > 0
        )

    rules = [
        Rule("costly", lambda text: expensive_predicate(text) & text.startswith("b")),
        Rule(
            "redundant", lambda text: expensive_predicate(text) & text.startswith("a")
        ),
        Rule("idle", lambda text: text == ""),
        Rule("cheap", lambda text: text.startswith("a")),
    ]
    cascade = plan_cascade(
        make_documents_df(
            spark, with_doc_ids(["a" * 200, "a" * 200, "b" * 200, "c" * 200] * 50)
        ),
        rules,
    )
    expected = [("cheap", 0.5), ("costly", 0.5), ("idle", 0), ("redundant", 0)]
    assert [(step.rule.name, step.rejected_share) for step in cascade] == expected


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("all", lambda text: length(text) >= 0),
        Rule("never", lambda text: raise_error(text).isNull()),
    ]
    verdict_col = first_rejecting_rule([RuleProfile(rule, 1, 0) for rule in rules])
    assert make_documents_df(spark, [(1, "a")]).select(verdict_col).first()[0] == "all"


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (None, generate_text(1)),
        (5, generate_text(2)),
        (5, generate_text(2)),
    ]
    docs_df = make_documents_df(spark, with_doc_ids(EDGE_CASE_TEXTS) + valid_rows)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), valid_rows)
    assert filter_by_quality(make_documents_df(spark, [])).isEmpty()
