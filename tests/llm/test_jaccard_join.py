"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_doc_ids
from tidings.llm import crowded_lists, jaccard_join, plans
from tidings.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidings.llm.shingles import JaccardSimilarity


def reference_groups(rows, similarity):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, 1))
        return {tuple(words[i : i + similarity.words]) for i in starts if words}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if (
            100 * overlap
            >= similarity.percent * (len(shingles_a) + len(shingles_b) - overlap)
            and components[a] != components[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


def make_mutated_texts(seed, count, vocab_size):
    """Generate related texts through random single-word edits, so that many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(vocab_size)}" for _ in range(size)]
        for size in (1, 3, 8, 12, 25, 40, 70, 150)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = [
                f"W{rng.randrange(vocab_size)}"
            ] * rng.randint(0, 1)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def make_templated_texts(count):
    """Generate copies of a template with 12 words replaced, so most pairs fall just below 90% trigram similarity."""
    rng, positions = random.Random(count), range(1200)
    replacements = (set(rng.sample(positions, 12)) for _ in range(count))
    return [
        " ".join(f"own{i}x{pos}" if pos in replaced else f"w{pos}" for pos in positions)
        for i, replaced in enumerate(replacements)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each verification call."""
    original_verify = jaccard_join._PostingListJoin._verified
    pair_counts = []

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.select("doc_id", "other_doc_id").distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard_join._PostingListJoin, "_verified", verify_spy)
    return pair_counts


def test_corpus_components_match_reference(spark, corpus_dir, texts):
    expected = reference_groups(texts.items(), JaccardSimilarity(3, 90))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows_equal(plans.near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "similarity, vocabulary, boundary",
    [
        (JaccardSimilarity(3, 90), 500, 40),
        (JaccardSimilarity(1, 50), 300, 1000),
        (JaccardSimilarity(2, 80), 6, 0),
    ],
)
def test_groups_match_reference_for_any_size_boundary(
    spark, monkeypatch, similarity, vocabulary, boundary
):
    monkeypatch.setattr(jaccard_join, "_LANE_MEMBERS", 3)
    texts = make_mutated_texts(vocabulary, 400, vocabulary)
    rows = with_doc_ids([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    rows += [(0, texts[0]), (1, texts[2]), (None, texts[3]), (None, texts[3])]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows), similarity, boundary),
        reference_groups(rows, similarity),
    )


def test_long_texts_with_different_parity_signature_lengths(spark):
    words = [f"w{i}" for i in range(4300)]
    rows = with_doc_ids(
        " ".join(words[:size])
        for size in (510, 520, 1000, 1030, 2040, 4090, 4100, 4300)
    )
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)),
        reference_groups(rows, JaccardSimilarity()),
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, compared):
    words = [f"w{i}" for i in range(300)]
    near_duplicates = [
        " ".join([*words[: i % 300], f"own{i}", *words[i % 300 + 1 :]])
        for i in range(1500)
    ]
    docs_df = make_documents_df(
        spark, with_doc_ids([*near_duplicates, "", "", "another text"])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(0,), (1500,), (1501,), (1502,)]
    )
    assert sum(compared) < 20 * len(near_duplicates)


def test_candidate_pairs_grow_subquadratically_for_templated_texts(spark, compared):
    rows = with_doc_ids(make_templated_texts(200))
    similarity = JaccardSimilarity(3, 90)
    expected = reference_groups(rows, similarity)
    assert 100 < len({component for *_, component in expected}) < len(rows)
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows), similarity), expected
    )

    baseline_pair_count = sum(compared)
    compared.clear()
    near_duplicate_groups(
        make_documents_df(spark, with_doc_ids(make_templated_texts(4 * len(rows)))),
        similarity,
    )
    assert sum(compared) < 8 * baseline_pair_count


@pytest.mark.parametrize(
    "similarity, vocabulary, boundary",
    [(JaccardSimilarity(2, 80), 6, 0), (JaccardSimilarity(1, 70), 300, 30)],
)
def test_groups_match_reference_when_all_posting_lists_are_scanned_in_buckets(
    spark, monkeypatch, similarity, vocabulary, boundary
):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_SET", 0)
    monkeypatch.setattr(jaccard_join, "_SCAN_SPEEDUP", 1e9)
    monkeypatch.setattr(crowded_lists, "_LANE_SHINGLES", 1500)
    texts = make_mutated_texts(vocabulary, 400, vocabulary)
    rows = with_doc_ids([*texts, *EDGE_CASE_TEXTS])
    rows += [
        rows[5],
        (0, texts[0]),
        (1, texts[2]),
        (6, ""),
        (7, None),
        (None, texts[3]),
    ]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows), similarity, boundary),
        reference_groups(rows, similarity),
    )


def test_size_boundary_increases_with_posting_list_cost():
    def make_costs(posting_list_cost):
        return [(size, size**2, size, posting_list_cost) for size in (10, 100, 1000)]

    assert [
        choose_size_boundary(make_costs(cost), JaccardSimilarity()) for cost in (0, 1e5)
    ] == [0, 100]
    close_costs = [
        (5, 30, 20, 50),
        (12, 40, 25, 50),
        (100, 5500, 1000, 50),
        (1000, 5e5, 1e4, 50),
    ]
    assert choose_size_boundary(close_costs, JaccardSimilarity()) == 12


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
