"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.annotated_sentences import precision_and_recall
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    generate_text,
)
from tidings.llm import plans
from tidings.llm.crf import UNLABELLED, Graph, RandomField
from tidings.llm.pii import PiiTagger, fit_tagger, redact_documents
from tidings.llm.pii_examples import (
    CUE_WORDS,
    UNSURE,
    generate_synthetic_examples,
    build_training_examples,
    apply_weak_labels,
)
from tidings.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans

LINES = generate_text(0, 4000).split("\n")
FRAGMENTS = [
    *"a@.._+- (😀",
    "0",
    "12",
    "255",
    "256",
    "1.2.3",
    "b.c",
    "4111111111111111",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(part) <= 255 for part in match.split(".")),
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (*m.span(), i)
        for i, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [
        (PATTERN_KINDS[i], start, end)
        for start, end, i in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(generate_synthetic_examples(LINES, 1200), CUE_WORDS)


def get_model_only_spans(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end, is_pattern_match in tagger.tag([text])[0]
        if not is_pattern_match
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert find_pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_marginals_are_exact_on_a_tree():
    rng = np.random.default_rng(0)
    field = RandomField(rng.normal(size=(3, 4)), rng.normal(size=(2, 3, 3)))
    edges = [np.array([[0, 1], [1, 2]]), np.array([[3], [1]])]
    unnormalized = np.zeros((3, 4))
    for labels in itertools.product(range(3), repeat=4):
        pairwise_score = sum(
            field.potentials[kind, labels[a], labels[b]]
            for kind, endpoints in enumerate(edges)
            for a, b in endpoints.T
        )
        unnormalized[labels, range(4)] += np.exp(
            field.weights[labels, range(4)].sum() + pairwise_score
        )
    graph = Graph(np.arange(4)[None], np.full(4, UNLABELLED), edges)
    assert field.marginals(graph) == pytest.approx(
        unnormalized / unnormalized.sum(axis=0)
    )


def brute_force_marginals(field, graph):
    n_labels, n_nodes = field.weights.shape
    unnormalized = np.zeros((n_labels, n_nodes))
    for labels in map(np.array, itertools.product(range(n_labels), repeat=n_nodes)):
        if all((graph.known == UNLABELLED) | (graph.known == labels)):
            pairwise_score = sum(
                table[*labels[endpoints]].sum()
                for table, endpoints in zip(field.potentials, graph.edges)
            )
            unnormalized[labels, range(n_nodes)] += np.exp(
                field.weights[labels, range(n_nodes)].sum() + pairwise_score
            )
    return unnormalized / unnormalized.sum(axis=0)


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_labels_on_loopy_graph_approximate_brute_force(seed):
    rng = np.random.default_rng(seed)
    field = RandomField(
        rng.normal(size=(3, 7)), 0.8 * np.eye(3) + rng.normal(0, 0.3, (2, 3, 3))
    )
    # Model a two-word name mentioned three times, plus a pattern match that is similar to both words.
    edges = [
        np.array([[0, 2, 4], [1, 3, 5]]),
        np.array([[0, 0, 1, 1, 6, 6], [2, 4, 3, 5, 0, 1]]),
    ]
    graph = Graph(np.arange(7)[None], np.array([UNLABELLED] * 6 + [2]), edges)
    expected = brute_force_marginals(field, graph)
    assert field.marginals(graph) == pytest.approx(expected, abs=0.02)
    assert expected[field.decode(graph), range(7)] == pytest.approx(
        expected.max(axis=0), abs=0.02
    )


def test_belief_propagation_converges_on_long_chain():
    field = RandomField(np.array([[0.02], [0.0]]), 9 * (np.eye(2) - 1)[None])
    chain = Graph(
        np.zeros((1, 30), int),
        np.array([1] + [UNLABELLED] * 29),
        [np.array([range(29), range(1, 30)])],
    )
    assert field.decode(chain).tolist() == [1] * 30


def test_weak_labels_mark_ambiguous_tokens_as_unsure():
    text = 'Rain fell on Main Street, said Dr. Quill. the main password = "0a1b2c3d4e5f6a7b8c" is from 2004'
    [(_, spans)] = apply_weak_labels([text])
    label_by_token = {text[start:end]: kind for kind, start, end in spans}
    assert label_by_token == {
        "Street": UNSURE,
        "Dr": UNSURE,
        "Quill": "name",
        "0a1b2c3d4e5f6a7b8c": "secret",
    }


def test_default_training_generalizes_to_non_template_sentences():
    tagger = fit_tagger(build_training_examples(LINES, 2400), CUE_WORDS)
    precision, recall = precision_and_recall(tagger)
    assert precision >= 0.8 and recall >= 0.5
    assert get_model_only_spans(tagger, "John Smith lives at 12 Main Street") == [
        ("name", "John Smith")
    ]
    assert (
        get_model_only_spans(
            tagger, "Dear Customer, or Dear Sir, please contact Sales."
        )
        == []
    )


def test_spans_are_independent_of_batching(tagger):
    texts = [text for text, _ in generate_synthetic_examples(LINES, 100, seed=2)]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_peak_memory_per_token_is_bounded_on_long_table(tagger):
    table_text = "\n".join(f"Row{i} {i % 977} Total {i * 7}" for i in range(40_000))
    tracemalloc.start()
    spans = get_model_only_spans(
        tagger, f"we met Dr. Okafor.\n{table_text}\nand Okafor left"
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert spans == [("name", "Okafor")] * 2 and peak_bytes < 400 * 160_000


def test_tagging_distant_and_similar_mentions_requires_skip_edges(tagger):
    filler = f" {generate_text(5, 3000)} "
    cases = {
        f"we met Dr. Okafor in Lisbon.{filler}and Okafor left Lisbon": [
            ("name", "Okafor")
        ]
        * 2,
        f"as Keller left,{filler}write to maria.keller@post.example": [
            ("name", "Keller")
        ],
        f"see 555-3436 and see 123-4567 and{filler}at +1 (974) 555-3436": [
            ("phone", "555-3436")
        ],
    }
    potentials = (
        tagger.field.potentials * np.array([1, 0, 0], np.float32)[:, None, None]
    )
    linear_chain_tagger = PiiTagger(
        tagger.vocabularies, RandomField(tagger.field.weights, potentials)
    )
    for text, expected in cases.items():
        assert get_model_only_spans(tagger, text) == expected
        assert len(get_model_only_spans(linear_chain_tagger, text)) < len(expected)


def test_held_out_accuracy_and_no_false_positives_on_clean_texts(tagger):
    examples = generate_synthetic_examples(
        generate_text(1, 2000).split("\n"), 300, seed=1
    )
    expected, predicted = set(), set()
    for i, ((_, gold_spans), predicted_spans) in enumerate(
        zip(examples, tagger.tag([text for text, _ in examples]))
    ):
        expected |= {(i, kind, end) for kind, _, end in gold_spans}
        predicted |= {(i, kind, end) for kind, _, end, _ in predicted_spans}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))
    clean_texts = [generate_text(seed, 2000) for seed in range(20)] + [
        "And so. " * 500,
        "The Apache License, Version 2.0, of 2004",
    ]
    assert not any(tagger.tag(clean_texts))


def test_corpus_report_matches_reference_spans(spark, corpus_dir, texts):
    rows = plans.personal_data_spans(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.n_email for row in rows
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_redaction_handles_edge_case_rows(spark, tagger):
    pii_text = (
        "😀 Dear Ada Quill, mail 1.2.3.4@host.example or pay 4111 1111 1111 1111."
    )
    docs_df = make_documents_df(
        spark, [*with_doc_ids(EDGE_CASE_TEXTS), (None, pii_text), (None, pii_text)]
    )
    redacted_df = redact_documents(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *with_doc_ids(EDGE_CASE_TEXTS),
        *[(None, "😀 Dear [NAME], mail [EMAIL] or pay [CARD].")] * 2,
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    assert redact_documents(make_documents_df(spark, [])).isEmpty()
