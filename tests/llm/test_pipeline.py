"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    generate_text,
    write_documents,
)
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.plans import WORD_TOKENIZER
from tidings.llm.tokens import pack_ids
from tidings.storage.scratch import materialize

FOOTER = "\nAll rights are reserved by the publisher."


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    single_line_text = generate_text(3, 300).replace("\n", " ")
    input_texts = [
        generate_text(1) + FOOTER,
        generate_text(2) + FOOTER,
        single_line_text,
        single_line_text + " More.",
    ]
    input_texts += [generate_text(4) + " ada@post.example", generate_text(1)]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*input_texts, generate_text(5).upper(), *EDGE_CASE_TEXTS]
        )
    ]
    token_ids_by_doc = defaultdict(bytes)
    for piece in (
        corpus_pipeline.run(spark, write_documents(tmp_path, rows))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] += piece.ids

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = {
        0: input_texts[0],
        1: generate_text(2),
        2: single_line_text,
        4: generate_text(4) + " [EMAIL]",
    }
    assert token_ids_by_doc == {
        i: pack_ids([*tokenizer.encode(text).ids, 1]) for i, text in expected.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    rows = [
        *with_doc_ids([*EDGE_CASE_TEXTS, generate_text(1) + " ada@post.example"]),
        (20, generate_text(2)),
        (20, generate_text(2)),
        (None, generate_text(2)),
    ]
    docs_df = materialize(
        make_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes
        result_rows = result_df.collect()
        # Line dedup removes every line of the duplicate with a null ID, so that row is dropped.
        assert len(result_rows) == {
            "quality_rules": 4,
            "line_dedup": len(rows) - 1,
        }.get(name, len(rows))
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in result_rows
        )
    assert packing_stage(spark, docs_df, "unused").filter("start = 0").count() == len(
        rows
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_multi_megabyte_text_is_not_truncated(spark, tmp_path):
    text = generate_text(6, 300_000)
    pieces_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, [(1, text, None), (2, text, None)])
    )
    expected_ids = (
        Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER)).encode(text).ids
    )
    is_intact = b"".join(
        piece.ids for piece in pieces_df.orderBy("doc_id", "start").collect()
    ) == pack_ids([*expected_ids, 1])
    assert is_intact
