"""Tests for the byte-level language classifier: gradients, held-out accuracy and label leakage."""

import zlib

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    generate_text,
    read_stored_rows,
    write_documents,
)
from tidings.llm import plans
from tidings.llm.language import ByteNetwork, train_language_model

SYLLABLES = {"aa": ("ka", "lo", "mi", "tu"), "bb": ("ak", "ol", "im", "ut")}


def test_forward_pass_matches_naive_convolution():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = rng.integers(256, size=(4, 24), dtype=np.uint8)
    for window, actual in zip(windows, network.probabilities(windows)):
        pooled = []
        for filter_idx, width in enumerate(np.repeat([2, 3, 4, 5], 12)):
            kernel = network.filters[:, filter_idx].reshape(5, -1)
            responses = [
                sum(
                    kernel[i] @ network.embedding[window[pos + i]] for i in range(width)
                )
                for pos in range(20)
            ]
            pooled.append(max(max(responses) + network.filter_bias[filter_idx], 0))
        exp_logits = np.exp(np.array(pooled) @ network.output + network.output_bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def make_labelled_docs(docs_per_language):
    return [
        (doc_id, generate_text(doc_id, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * docs_per_language)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = rng.integers(97, 123, (4, 40)).astype(np.uint8)
    labels = np.arange(4) % 3

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(4), labels].astype(float)
        ).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        idx = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss_before = compute_loss()
        parameter[idx] += 1e-3
        assert (compute_loss() - loss_before) / 1e-3 == pytest.approx(
            gradient[idx], rel=0.05
        )


def test_held_out_accuracy(spark, data_dir):
    lang_by_doc_id = {row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir)}
    rows = plans.language_predictions(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
            for doc_id in lang_by_doc_id
        ],
    )
    correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_docs(30)
    relabelled_rows = [
        (i, text, "cc" if zlib.crc32(str(i).encode()) % 5 == 0 else lang)
        for i, text, lang in rows
    ]
    original_df = plans.language_predictions(
        spark, write_documents(tmp_path / "first", rows)
    )
    relabelled_df = plans.language_predictions(
        spark, write_documents(tmp_path / "second", relabelled_rows[::-1])
    )
    assert_rows_equal(relabelled_df, collect_rows(original_df))


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    training_rows = [
        *make_labelled_docs(40),
        (None, None, "cc"),
        (None, "123", "cc"),
        (None, "kalo", None),
    ]
    model = train_language_model(
        make_df(spark, training_rows, "doc_id bigint, text string, lang string"),
        steps=150,
    )
    assert model.languages == ("aa", "bb")

    mostly_bb_text = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        2, 20_000, SYLLABLES["bb"]
    )
    rows = [
        *with_doc_ids([*EDGE_CASE_TEXTS, "12 + 3!"]),
        (None, mostly_bb_text),
        (None, mostly_bb_text),
    ]
    predictions = (
        make_documents_df(spark, rows)
        .select("doc_id", model.predict().alias("p"))
        .select("doc_id", "p.*")
        .collect()
    )
    assert sorted(
        row.doc_id for row in predictions if (row.lang, row.score) == ("und", 0)
    ) == [0, 1, 2, 3, 9]
    assert [
        (row.lang, round(row.score, 1)) for row in predictions if row.doc_id is None
    ] == [("bb", 0.9)] * 2


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, "a", None)], [("und", 0.0)]), ([(1, "a", "aa")], [("aa", 1.0)])],
)
def test_input_with_zero_or_one_language(spark, tmp_path, rows, expected):
    predictions_df = plans.language_predictions(spark, write_documents(tmp_path, rows))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), expected)


def test_training_covers_every_language_or_raises(spark):
    docs_df = spark.range(501).selectExpr(
        "concat('word ', id) AS text", "concat('l', id) AS lang"
    )
    assert len(train_language_model(docs_df, steps=1).languages) == 501
    with pytest.raises(ValueError, match="too small"):
        train_language_model(docs_df, sample_size=1000)
