"""Exact similarity join for posting lists whose pairs mostly fall just below the threshold, such as templated texts.

These lists have too many candidate pairs to shuffle, so the shingle sets are shuffled instead. Lists with similar
members are merged (``crowd``) and hashed into buckets of bounded size (``lane``). Each task takes two buckets, computes
exact overlaps with an inverted index, and returns fewer edges than it received sets. Each set is replicated once per
bucket of its merged list, and candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tidings.llm.shingles import JaccardSimilarity
from tidings.storage.scratch import materialize

# A bucket holds about 16 MB of hashes. The fixed overhead per set limits the number of small sets in a bucket.
_LANE_SHINGLES, _SET_OVERHEAD = 1 << 21, 128


def scan_posting_lists(
    members: DataFrame, docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(source, target)`` edges between labels that preserve the connectivity of each list's similar pairs.

    ``members`` has columns ``(signature, doc_id, size, label, largest)``: ``label`` is the document's known component
    and ``largest`` is the largest component in its list. Buckets of that component are never compared with each other.
    """
    assignments = _places(members)
    texts = docs.join(assignments, "doc_id", "left_semi").distinct()
    sets = materialize(
        texts.select("doc_id", similarity.shingle_set().alias("set")), "shingles"
    )
    partner = explode(sequence(lit(0), "last_partner")).alias("partner")
    replicas = assignments.join(sets.filter(size("set") > 0), "doc_id").select(
        "crowd", "lane", "label", "set", partner
    )
    replicas = replicas.withColumns(
        {"low": least("lane", "partner"), "high": greatest("lane", "partner")}
    )

    def scan_bucket_pair(table: pa.Table) -> pa.Table:
        edges = np.array(
            list(_spanning_forest(table, similarity.percent)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "source": table["label"].take(edges[:, 0]),
                "target": table["label"].take(edges[:, 1]),
            }
        )

    schema = members.select(
        col("label").alias("source"), col("label").alias("target")
    ).schema
    return replicas.groupBy("crowd", "low", "high").applyInArrow(
        scan_bucket_pair, schema
    )


def _places(members: DataFrame) -> DataFrame:
    """Assign documents to buckets, returning ``(crowd, doc_id, label, lane, last_partner)``.

    Each document is compared with buckets 0 to ``last_partner``, inclusive.
    """
    # A template produces many lists with nearly the same members. Merge them by min-hash so they are scanned once.
    merge_key = xxhash64(F.min(xxhash64("doc_id")), F.min("largest")).alias("crowd")
    keyed = members.join(
        materialize(members.groupBy("signature").agg(merge_key), "crowds"), "signature"
    )
    is_outside = (col("label") != col("largest")).alias("is_outside")
    sets = materialize(
        keyed.select("crowd", "doc_id", "size", "label", is_outside).distinct(),
        "crowded",
    )

    def count_buckets(condition: Column) -> Column:
        weight = when(condition, col("size") + _SET_OVERHEAD).otherwise(0)
        return ceil(F.sum(weight) / _LANE_SHINGLES)

    outside = col("is_outside")
    counts = sets.groupBy("crowd").agg(
        count_buckets(outside).alias("outer"), count_buckets(~outside).alias("inner")
    )
    doc_hash = xxhash64("doc_id")
    n_outer = col("outer")
    n_inner = col("inner")
    bucket = (
        when(outside, pmod(doc_hash, n_outer))
        .otherwise(n_outer + pmod(doc_hash, n_inner))
        .alias("lane")
    )
    last_partner = (when(outside, n_outer + n_inner).otherwise(n_outer) - 1).alias(
        "last_partner"
    )
    bucketed = sets.join(materialize(counts, "lanes"), "crowd").select(
        "crowd", "doc_id", "label", bucket, last_partner
    )
    return materialize(bucketed.distinct(), "places")


def _diff_from_majority(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(row, shingle)`` entries where each set differs from the majority, sorted by row.

    This preserves the symmetric difference of any two sets and removes the template's long posting lists from the scan.
    """
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_common = 2 * np.bincount(shingles) > len(sizes)
    common = np.flatnonzero(is_common)
    in_common = is_common[shingles]
    is_missing = np.ones((len(sizes), len(common)), bool)
    is_missing[
        rows[in_common], (np.cumsum(is_common, dtype=np.int32) - 1)[shingles[in_common]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.concatenate([rows[~in_common], missing_rows])
    shingles = np.concatenate([shingles[~in_common], common[missing_cols]])
    order = np.argsort(rows, kind="stable")
    return rows[order], shingles[order]


def _spanning_forest(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar rows, one from each bucket, that merge previously separate components."""
    sets = table["set"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bucket, low, high = (table[name].to_numpy() for name in ("lane", "low", "high"))
    components = (
        table["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )

    rows, shingles = _diff_from_majority(sets.flatten().to_numpy(), sizes)
    row_starts = rows.searchsorted(np.arange(len(sizes) + 1))
    postings = rows[np.argsort(shingles)]
    list_lengths = np.bincount(shingles)
    list_ends = np.cumsum(list_lengths)
    # Sets are similar if (100 - percent) * (sum of sizes) >= (100 + percent) * (size of symmetric difference).
    slack = (100 - percent) * sizes - (100 + percent) * np.diff(row_starts)

    is_target = bucket == high
    for probe in np.flatnonzero(bucket == low):
        probe_shingles = shingles[row_starts[probe] : row_starts[probe + 1]]
        lengths = list_lengths[probe_shingles]
        offsets = np.repeat(
            list_ends[probe_shingles] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        overlap = np.bincount(postings[offsets], minlength=len(sizes))
        is_similar = 2 * (100 + percent) * overlap + slack >= -slack[probe]
        matches = np.flatnonzero(
            is_similar & is_target & (components != components[probe])
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from ((probe, match) for match in matches[first_indices])
