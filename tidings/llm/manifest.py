"""Merkle manifest for a corpus: one root hash covering all documents, with a short inclusion proof for each.

Each row is a leaf. A source's leaves, ordered by ``doc_id``, form a tree with a ``subroot``. The subroots, ordered by
source, form the top-level tree with the ``root``, so each source can be compared or replaced independently. Texts are
read once and never shuffled. The trees are computed by ``merkle_sweeps``.

In every field, null hashes differently from an empty string, and null sources and ids sort first. Texts are hashed in
full regardless of length. Duplicate rows get separate leaves, and rows with the same id are ordered by digest.
Columns that are not hashed are ignored. An empty table has no leaves, and its root is None.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
)

from tidings.functions.fields import quoted
from tidings.llm.common import tune_for_text, working_space
from tidings.llm.merkle_sweeps import (
    PROOF_PLACEHOLDER,
    NODE_POSITION_COLUMNS,
    MerkleForest,
    leaf_label,
)
from tidings.operators.ordering import save_sorted
from tidings.operators.skew import skew_join
from tidings.sinks.parquet import save_parquet
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SUMMARY_FILENAME = "manifest.json"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded unambiguously as ``<byte length>:<value>``, or ``-`` for null."""
    values = [col(quoted(name)).cast("string") for name in fields]
    length_prefixed = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*length_prefixed), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf digest and its proof, without reading the manifest.

    A proof has one step per level: a parent's concatenated child digests, with ``*`` for the child on the leaf's path.
    """
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(replace(step, lit(PROOF_PLACEHOLDER), digest), 256),
    )


def sibling_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered leaf to root and left to right."""
    return sha2(replace(array_join(proof, ""), lit(PROOF_PLACEHOLDER)), 256)


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = LEAF_FIELDS,
    arity: int = 3,
    band_levels: int = 8,
) -> Manifest:
    """Write the manifest for ``docs`` to a new directory.

    Each task processes subtrees of ``arity ** band_levels`` nodes. ``band_levels`` does not affect the digests.
    """
    if arity < 2 or band_levels < 1:
        raise ValueError(
            "a node needs room for two children, and a band at least one level"
        )
    spark = docs.sparkSession
    with working_space(spark):
        hashed = materialize(
            docs.select("source", "doc_id", leaf_digest(fields).alias("digest")),
            "hashed",
        )
        ranked = save_sorted(
            hashed, hashed.columns, new_scratch_path(spark, "ranked"), "rank"
        )
        # Wrap the join key in a struct to make the join null-safe.
        ranked = ranked.withColumn("key", struct("source"))
        source_ranges = ranked.groupBy("key").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
        source_ranges, metrics = materialize_and_measure(
            source_ranges, F.max("size").alias("largest"), label="extents"
        )
        source_count = metrics["rows"]
        max_source_size = metrics["largest"] or 0

        leaves = skew_join(ranked, source_ranges, ["key"]).select(
            leaf_label("rank"), "first", "size", *hashed.columns
        )
        lower = MerkleForest(
            save_parquet(leaves, f"{path}/leaves"),
            max_source_size,
            f"{path}/lower",
            arity,
            band_levels,
        )
        lower.grow()

        subroots = lower.roots().join(
            source_ranges.select("first", "key.source"), "first"
        )
        subroots = materialize(
            subroots.select(
                "source", "digest", struct(NODE_POSITION_COLUMNS).alias("below")
            ),
            "subroots",
        )
        ranked_subroots = save_sorted(
            subroots, ["source"], new_scratch_path(spark, "numbered"), "rank"
        )
        range_columns = lit(1).cast("long").alias("first"), lit(source_count).cast(
            "long"
        ).alias("size")
        sources = save_parquet(
            ranked_subroots.select(
                leaf_label("rank"), *range_columns, *subroots.columns
            ),
            f"{path}/sources",
        )
        upper = MerkleForest(sources, source_count, f"{path}/upper", arity, band_levels)
        upper.grow()
        root_row = upper.roots().first()

    summary = {
        "root": root_row and root_row.digest,
        "fields": list(fields),
        "arity": arity,
        "band_levels": band_levels,
        "source_count": source_count,
        "largest_source": max_source_size,
    }
    # Write the summary last so that an incomplete manifest cannot be opened.
    Folder(spark, path).publish_text(_SUMMARY_FILENAME, json.dumps(summary))
    return Manifest(spark, path)


class Manifest:
    """Reader for a manifest directory created by ``write_manifest``."""

    def __init__(self, spark: SparkSession, path: str):
        summary = json.loads(
            Folder(tune_for_text(spark), path).read_text(_SUMMARY_FILENAME)
        )
        leaves, sources = (
            spark.read.parquet(escape_glob(f"{path}/{name}"))
            for name in ("leaves", "sources")
        )
        tree_params = summary["arity"], summary["band_levels"]
        self.root: str | None = summary["root"]
        self._fields = summary["fields"]
        self._lower = MerkleForest(
            leaves, summary["largest_source"], f"{path}/lower", *tree_params
        )
        self._upper = MerkleForest(
            sources, summary["source_count"], f"{path}/upper", *tree_params
        )

    def subroots(self) -> DataFrame:
        """Return ``(source, documents, subroot)`` for each source."""
        return self._upper.leaves.selectExpr(
            "source", "below.size AS documents", "digest AS subroot"
        )

    def proofs(self, predicate: Column | None = None) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, proof)`` per leaf. ``predicate`` can filter on id and source."""
        leaves = (
            self._lower.leaves
            if predicate is None
            else self._lower.leaves.filter(predicate)
        )
        return self._with_proofs(leaves).selectExpr(
            "doc_id", "source", "digest AS leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Rehash each document and verify it against the root using its proof from the manifest.

        Returns ``(doc_id, copies, leaf, subroot, proof, folded_root, verified)`` per distinct document, where ``leaf``
        is the recorded digest. A modified document is compared with the first leaf that has its id. Unknown ids get a
        null leaf and proof. A document is verified only if its recomputed root matches the manifest root.
        """
        leaves = self._lower.leaves.withColumn("key", struct("doc_id"))
        first_leaf = F.min(struct(*NODE_POSITION_COLUMNS, "digest"))
        leaves_by_digest = leaves.groupBy(col("digest").alias("found")).agg(
            first_leaf.alias("same_content")
        )
        leaves_by_id = leaves.groupBy("key").agg(first_leaf.alias("same_id"))
        doc_digests = docs.groupBy(
            struct("doc_id").alias("key"), leaf_digest(self._fields).alias("found")
        ).count()
        matched = doc_digests.join(leaves_by_digest, "found", "left").join(
            leaves_by_id, "key", "left"
        )
        matched = matched.withColumn("entry", coalesce("same_content", "same_id"))
        matched = materialize(
            matched.selectExpr("key.doc_id", "count AS copies", "found", "entry.*"),
            "matched",
        )

        known_docs = self._with_proofs(matched.filter("label IS NOT NULL"))
        all_docs = known_docs.unionByName(
            matched.filter("label IS NULL"), allowMissingColumns=True
        )
        with_roots = all_docs.withColumn(
            "folded_root", compute_root_from_proof("found", "proof")
        ).withColumnRenamed("digest", "leaf")
        verified = coalesce(col("folded_root") == self.root, lit(False)).alias(
            "verified"
        )
        return with_roots.select(
            "doc_id", "copies", "leaf", "subroot", "proof", "folded_root", verified
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, source, leaf)`` for each leaf whose document is missing from ``docs`` or was modified."""
        unmatched_leaves = self._lower.leaves.join(
            docs.select(leaf_digest(self._fields).alias("digest")),
            "digest",
            "left_anti",
        )
        return unmatched_leaves.selectExpr("doc_id", "source", "digest AS leaf")

    def _with_proofs(self, target_leaves: DataFrame) -> DataFrame:
        sources = self._upper.leaves
        root_proofs = self._upper.roots().select(
            *NODE_POSITION_COLUMNS, array().cast("array<string>").alias("proof")
        )
        suffixes = self._upper.deliver_proofs(
            root_proofs, sources.select(*NODE_POSITION_COLUMNS, "below")
        ).select("below.*", "proof")
        with_subroots = skew_join(
            target_leaves,
            sources.selectExpr("below.first", "digest AS subroot"),
            ["first"],
        )
        return self._lower.deliver_proofs(
            materialize(suffixes, "suffixes"), with_subroots
        )
