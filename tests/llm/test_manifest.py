"""Tests for the manifest against in-memory Merkle trees. All documents and modifications are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.plain_manifest import (
    compute_root_from_proof,
    leaf_of,
    reference_manifest,
)
from tidings.llm.manifest import Manifest, write_manifest
from tidings.session import session_settings

COLLIDING_COLUMNS = [
    "label",
    "first",
    "size",
    "digest",
    "key",
    "rank",
    "found",
    "proof",
    "count",
    "a.b",
]


def make_docs_df(spark, rows):
    docs_df = make_df(
        spark,
        rows,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
    ).repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def make_corpus_rows(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (
            n * 7919 % 1009 - 50,
            source,
            "en",
            n,
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
        )
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("arity, band_levels", [(3, 8), (3, 2), (2, 3)])
def test_roots_and_proofs_match_reference_across_tree_shapes(
    spark, tmp_path, arity, band_levels
):
    source_sizes = {f"s{size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 82)} | {
        None: 5,
        "": 1,
        "￮": 2,
        "😀": 200,
    }
    rows = make_corpus_rows(source_sizes)
    rows += [
        rows[40],
        (rows[41][0], *rows[41][1:4], "same id"),
        (None,) * 5,
        (5000, "s1", None, 1, "é" * 3_000_000),
    ]
    root, proofs = reference_manifest(rows, arity)

    write_manifest(
        make_docs_df(spark, rows),
        str(tmp_path / "m [1]"),
        arity=arity,
        band_levels=band_levels,
    )
    manifest = Manifest(spark, str(tmp_path / "m [1]"))
    assert manifest.root == root
    assert_rows_equal(manifest.proofs(), proofs)
    assert_rows_equal(
        manifest.subroots().select("source", "subroot"),
        {(proof[1], proof[3]) for proof in proofs},
    )
    assert_rows_equal(
        manifest.verify(make_docs_df(spark, rows)).groupBy("verified").sum("copies"),
        [(True, len(rows))],
    )


def test_distinguishes_modified_unknown_and_missing_documents(spark, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 1, "") for doc_id in range(20)]
    manifest = write_manifest(
        make_docs_df(spark, rows), str(tmp_path / "m"), band_levels=1
    )
    root, proofs = reference_manifest(rows)
    proof_by_doc_id = {proof[0]: proof[-1] for proof in proofs}

    modified_rows = [(0, "a", "en", 1, None), (1, "a", "en", 1, "")]
    report_df = manifest.verify(
        make_docs_df(spark, [*modified_rows, *rows[3:], (99, "a", "en", 1, "")])
    )
    expected = [
        (row[0], compute_root_from_proof(leaf_of(row), proof_by_doc_id[row[0]]), False)
        for row in modified_rows
    ]
    expected += [(row[0], root, True) for row in rows[3:]] + [(99, None, False)]
    assert_rows_equal(report_df.select("doc_id", "folded_root", "verified"), expected)
    assert_rows_equal(
        manifest.missing(make_docs_df(spark, [*modified_rows, *rows[3:]])).select(
            "doc_id"
        ),
        [(0,), (1,), (2,)],
    )
    assert_rows_equal(
        manifest.proofs(col("doc_id") == 7).select("proof"), [(proof_by_doc_id[7],)]
    )


def test_skewed_source_is_split_across_tasks(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_manifest(
            make_docs_df(spark, make_corpus_rows({"hot": 900})),
            str(tmp_path / "m"),
            band_levels=3,
        )
    assert manifest.root == reference_manifest(make_corpus_rows({"hot": 900}))[0]
    assert len(list(tmp_path.glob("m/lower/band-0/part-*"))) > 4


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    row = (1, None, None, None, None)
    single_leaf_manifest = write_manifest(
        make_docs_df(spark, [row]), str(tmp_path / "lone")
    )
    assert_rows_equal(
        single_leaf_manifest.verify(make_docs_df(spark, [row])),
        [(1, 1, leaf_of(row), leaf_of(row), [], leaf_of(row), True)],
    )

    empty_manifest = write_manifest(make_docs_df(spark, []), str(tmp_path / "empty"))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert_rows_equal(
        empty_manifest.verify(make_docs_df(spark, [row])).select("verified"), [(False,)]
    )
