"""Near-duplicate detection using an exact, size-aware Jaccard similarity join (based on Deng, Tao and Li, 2018).

Identical shingle sets are deduplicated first. The rest are indexed under signatures built from their rarest shingles:

- A small set is indexed under each two-shingle subset of its prefix. This needs more index entries, but the
  resulting posting lists rarely contain false positives.
- A large set has too many subsets, so it is indexed under each single shingle of its prefix.

The size boundary between the two is chosen by estimated cost. Similar sets always share a posting list, and every
edge is verified against the full sets. Lists are never expanded into all pairs: members are first compared with their
list's leader, and then only with members of other components. The cost is therefore linear in the number of
near-duplicates of a text. A list whose pairs mostly fall just below the threshold would still produce a quadratic
number of candidates, so ``crowded_lists`` scans it instead. Lists, matches and candidates are never capped.

Null texts and texts without words match nothing. Rows that share a ``doc_id`` are treated as one document with the
edges of all its texts. Rows with a null id match nothing and get a null component. Other columns are ignored, and
``drop_near_duplicates`` passes them through. Empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tidings.graph.components import connected_components
from tidings.llm.common import working_space
from tidings.llm.crowded_lists import scan_posting_lists
from tidings.llm.shingles import (
    JaccardSimilarity,
    count_shingles,
    parity_distance,
    short_parity_distance,
    summary,
)
from tidings.storage.scratch import materialize, materialize_and_measure, scratch_space

log = logging.getLogger(__name__)

# Approximate cost of joining and checking one candidate pair, measured in index entries.
_CANDIDATE_PAIR_COST = 8
# Sample one in this many posting lists to estimate the total number of candidate pairs.
_SAMPLED_POSTING_LISTS = 32
_LANE_MEMBERS = 256
# Cost of shuffling a member's full set for a scan, measured in candidate pairs.
_PAIRS_PER_SET = 64
# Scanning a pair takes nanoseconds, while shuffling and joining a candidate takes microseconds.
_SCAN_SPEEDUP = 1024
_BUCKET_COLUMNS = ["signature", "other_size", "other_reach"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    boundary: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, where ``component_id`` is the component's smallest id.

    ``boundary`` overrides the maximum size of a small set. It affects performance only, never the result.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    with working_space(spark) as persist:
        counters = spark.sparkContext.broadcast(count_shingles(docs, similarity))
        summaries = materialize(
            docs.select("doc_id", summary(similarity, counters).alias("s")).select(
                "doc_id", "s.*"
            )
        )
        counters.unpersist()

        eligible = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        originals = materialize(
            eligible.groupBy("fingerprint").agg(F.min("doc_id").alias("original"))
        )
        with_original = eligible.join(originals, "fingerprint")
        exact_edges = with_original.select(
            col("doc_id").alias("source"), col("original").alias("target")
        )
        sets = materialize(
            with_original.filter("doc_id = original").drop("fingerprint", "original"),
            "sets",
        )

        if boundary is None:
            boundary = choose_size_boundary(_estimate_costs_by_size(sets), similarity)
            log.info("sets of up to %d shingles are joined by their subsets", boundary)
        edges = _PostingListJoin(docs, sets, similarity).spanning_links(
            _build_index_entries(sets, similarity, boundary)
        )
        components = connected_components(edges.unionByName(exact_edges)).select(
            col("node").alias("doc_id"), "component"
        )
        labelled = summaries.join(components, "doc_id", "left")
        return persist(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest ``doc_id`` in each near-duplicate component."""
    with working_space(docs.sparkSession) as persist:
        duplicates = persist(
            near_duplicate_groups(docs, similarity)
            .filter("doc_id != component_id")
            .select("doc_id")
        )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def choose_size_boundary(
    costs: Sequence[tuple[int, float, float, float]], similarity: JaccardSimilarity
) -> int:
    """Return the lowest-cost size boundary, given ``(max size, subsets, postings, candidate pairs)`` per size class.

    Small sets near the boundary incur both costs, because large sets must also find them in the single-shingle lists.
    """

    def total_cost(boundary: int) -> float:
        return sum(
            subsets * (size <= boundary)
            + (postings + _CANDIDATE_PAIR_COST * candidates)
            * (100 * size > similarity.percent * boundary)
            for size, subsets, postings, candidates in costs
        )

    return min(
        [0, *(size for size, *_ in costs)],
        key=lambda boundary: (total_cost(boundary), -boundary),
    )


def _estimate_costs_by_size(sets: DataFrame) -> list[tuple[int, float, float, float]]:
    """Estimate join costs per size class. With four classes per power of two, at most 124 rows are collected."""
    sized = sets.select(
        floor(4 * log2("n_shingles")).alias("class"), "n_shingles", "prefix"
    )
    postings = (F.size("prefix") - 1).cast("double")
    entries = sized.groupBy("class").agg(
        F.max("n_shingles"), F.sum(postings * (postings + 1) / 2), F.sum(postings)
    )

    exploded = sized.select(
        "class", explode(_single_shingle_signatures()).alias("shingle")
    )
    sampled_counts = (
        exploded.filter(col("shingle") % _SAMPLED_POSTING_LISTS == 0)
        .groupBy("shingle", "class")
        .count()
    )
    class_counts = collect_list(struct("class", "count"))
    lists = sampled_counts.groupBy("shingle").agg(
        F.sum("count").alias("length"), class_counts.alias("by")
    )
    # Regardless of list length, a member is joined in two passes: with the leader, then with other components.
    n_pairs = (
        col("count").cast("double")
        * least(col("length") - 1, lit(2))
        * _SAMPLED_POSTING_LISTS
    )
    pairs_by_class = dict(
        lists.select("length", inline("by"))
        .groupBy("class")
        .agg(F.sum(n_pairs))
        .collect()
    )
    return [
        (size, n_subsets, n_postings, pairs_by_class.get(key, 0.0))
        for key, size, n_subsets, n_postings in entries.collect()
    ]


def _single_shingle_signatures() -> Column:
    return F.slice("prefix", 1, F.size("prefix") - 1)


def _build_index_entries(
    sets: DataFrame, similarity: JaccardSimilarity, boundary: int
) -> DataFrame:
    """Build the inverted index entries ``(signature, doc_id, size, reach)``.

    ``reach`` bounds the overlap with any set whose first shared signature is this one (positional filter).
    """
    sized = sets.select("doc_id", col("n_shingles").cast("int").alias("size"), "prefix")
    large = sized.filter(100 * col("size").cast("long") > similarity.percent * boundary)
    postings = large.select(
        "doc_id",
        "size",
        posexplode(_single_shingle_signatures()).alias("skipped", "signature"),
    )

    second_shingles = posexplode(F.slice("prefix", 2, F.size("prefix"))).alias(
        "skipped", "second"
    )
    small = sized.filter(col("size") <= boundary).select("*", second_shingles)
    small = small.withColumn("first", explode(F.slice("prefix", 1, col("skipped") + 1)))
    subsets = small.select(
        "doc_id", "size", "skipped", xxhash64("first", "second").alias("signature")
    )
    overlap_bound = (col("size") - col("skipped")).alias("reach")
    return postings.unionByName(subsets).select(
        "signature", "doc_id", "size", overlap_bound
    )


def _with_other_prefix(rows: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except the join keys with ``other_``, for the right side of a self-join."""
    return rows.toDF(
        *(name if name in join_keys else f"other_{name}" for name in rows.columns)
    )


class _PostingListJoin:
    """Self-joins within posting lists. Inputs are materialized so adaptive query execution can split skewed lists."""

    def __init__(self, docs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity):
        self._docs, self._similarity = docs, similarity
        self._sets = sets.withColumn("size", col("n_shingles").cast("int"))

    def spanning_links(self, entries: DataFrame) -> DataFrame:
        """Return ``(source, target)`` edges that give the same connected components as all similar pairs."""
        # The smaller set of a similar pair must also pass the overlap bound against a set of its own size.
        can_be_smaller = self._similarity.allows(col("reach"), col("size"), col("size"))
        lists = entries.groupBy("signature").agg(
            ((count("*") > 1) & bool_or(can_be_smaller)).alias("useful")
        )
        shared_signatures = materialize(
            lists.filter("useful").select("signature"), "lists"
        )
        members = materialize(
            entries.join(shared_signatures, "signature", "left_semi"), "members"
        )

        # The leader is the member with the fewest rarer shingles, as it is closest to the list's shared content.
        sort_key = struct(
            (col("size") - col("reach")).alias("skipped"), "doc_id", "size", "reach"
        )
        leaders = (
            members.groupBy("signature")
            .agg(F.min(sort_key).alias("leader"))
            .select("signature", "leader.*")
        )
        with_leader = members.join(
            materialize(
                _with_other_prefix(leaders.drop("skipped"), "signature"), "leaders"
            ),
            "signature",
        )
        followers = with_leader.filter(
            "doc_id != other_doc_id OR size != other_size OR reach != other_reach"
        )

        components = connected_components(
            self._verified(followers.filter(self._within_reach()))
        )
        labels = materialize(
            components.select(
                col("node").alias("doc_id"), col("component").alias("label")
            ),
            "labels",
        )

        labelled = followers.select(members.columns).join(labels, "doc_id", "left")
        remaining = materialize(
            labelled.withColumn("label", coalesce("label", "doc_id")), "followers"
        )
        return labels.toDF("source", "target").unionByName(
            self._links_across_groups(remaining)
        )

    def _links_across_groups(self, members: DataFrame) -> DataFrame:
        """Find edges in lists that still span several components, using candidate pairs or a scan if it is cheaper."""
        label_counts = members.groupBy("signature", "label").count()
        largest = F.max(struct("count", "label"))["label"]
        length = F.sum("count")
        n_outside = (length - F.max("count")).alias("outsiders")
        lists = label_counts.groupBy("signature").agg(
            largest.alias("largest"), length.alias("length"), n_outside
        )
        lists = materialize(lists.filter("outsiders > 0"), "lists")
        parities = self._sets.select("doc_id", "size", "short_parity")
        unresolved = members.join(
            lists.select("signature", "largest"), "signature"
        ).join(parities, ["doc_id", "size"])
        members = materialize(unresolved, "divided")
        buckets = materialize(
            _with_other_prefix(members, "signature").groupBy(_BUCKET_COLUMNS).count(),
            "shapes",
        )

        dense_lists, metrics = materialize_and_measure(
            self._crowded(lists, members, buckets), label="crowded"
        )
        if not metrics["rows"]:
            return self._verified(self._pairs_across_groups(members, buckets))
        pair_edges = self._verified(
            self._pairs_across_groups(
                members.join(dense_lists, "signature", "left_anti"), buckets
            )
        )
        scan_edges = scan_posting_lists(
            members.join(dense_lists, "signature", "left_semi"),
            self._docs,
            self._similarity,
        )
        return pair_edges.unionByName(scan_edges)

    def _probes(self, members: DataFrame, buckets: DataFrame) -> DataFrame:
        """Join members outside their list's largest component to the buckets with a compatible size and ``reach``."""
        return (
            members.filter("label != largest")
            .join(buckets, "signature")
            .filter(self._within_reach())
        )

    def _crowded(
        self, lists: DataFrame, members: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Return the signatures of lists that are cheaper to scan than to join. Pairs are counted, not generated."""
        long_lists = lists.filter(col("outsiders") > _PAIRS_PER_SET)
        probes = self._probes(
            members.join(long_lists, "signature", "left_semi"), buckets
        )
        pair_counts = (
            probes.groupBy("signature")
            .agg(F.sum("count").alias("pairs"))
            .join(long_lists, "signature")
        )
        scan_cost = col("length") * (_PAIRS_PER_SET + col("outsiders") / _SCAN_SPEEDUP)
        return pair_counts.filter(col("pairs") > scan_cost).select("signature")

    def _pairs_across_groups(self, members: DataFrame, buckets: DataFrame) -> DataFrame:
        """Pair probes with members of other components, keeping candidates that pass the short parity filter."""
        buckets = buckets.select(
            *_BUCKET_COLUMNS, ceil(col("count") / _LANE_MEMBERS).alias("lanes")
        )
        others = _with_other_prefix(members.drop("largest"), "signature").join(
            buckets, _BUCKET_COLUMNS
        )
        others = others.withColumn(
            "lane", pmod(xxhash64("other_doc_id"), "lanes")
        ).drop("lanes")
        probes = self._probes(members, buckets).withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )

        is_new_pair = (col("other_label") == col("largest")) | (
            col("label") < col("other_label")
        )
        distance = short_parity_distance(col("short_parity"), col("other_short_parity"))
        return probes.join(others, [*_BUCKET_COLUMNS, "lane"]).filter(
            is_new_pair & self._within(distance)
        )

    def _within_reach(self) -> Column:
        return self._similarity.allows(
            least("reach", "other_reach"), col("size"), col("other_size")
        )

    def _within(self, distance: Column) -> Column:
        """Check whether sets that differ in at least ``distance`` shingles can meet the similarity threshold."""
        max_overlap = shiftright(
            col("size").cast("long") + col("other_size") - distance, 1
        )
        return self._similarity.allows(max_overlap, col("size"), col("other_size"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose full sets are similar. Sets are recomputed only for pairs that pass the parity filter."""
        parities = self._sets.select("doc_id", "size", "parity")
        pairs = (
            pairs.select("doc_id", "other_doc_id").distinct().join(parities, "doc_id")
        )
        pairs = pairs.join(_with_other_prefix(parities), "other_doc_id")
        candidates = pairs.filter(
            self._within(parity_distance(col("parity"), col("other_parity")))
        )
        with scratch_space(pairs.sparkSession) as persist:
            pairs, metrics = materialize_and_measure(
                candidates.select("doc_id", "other_doc_id"), label="pairs"
            )
            if metrics["rows"]:
                doc_ids = materialize(
                    pairs.select(
                        explode(array(*pairs.columns)).alias("doc_id")
                    ).distinct()
                )
                texts = self._docs.join(doc_ids, "doc_id", "left_semi")
                sets = materialize(
                    texts.select("doc_id", self._similarity.shingle_set().alias("set")),
                    "shingles",
                )
                overlap = F.size(array_intersect("set", "other_set"))
                is_similar = self._similarity.allows(
                    overlap, F.size("set"), F.size("other_set")
                )
                pairs = (
                    pairs.join(sets, "doc_id")
                    .join(_with_other_prefix(sets), "other_doc_id")
                    .filter(is_similar)
                )
            return persist(
                pairs.select(
                    col("doc_id").alias("source"), col("other_doc_id").alias("target")
                )
            )
