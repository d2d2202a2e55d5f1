"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is materialized as Parquet and read back by the
next, so losing an executor recomputes at most part of one stage. All stages but the last preserve their input
columns. See each operator's module for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, ltrim

from tidings.llm.common import WHITE_SPACE, read_corpus_table
from tidings.llm.jaccard_join import drop_near_duplicates
from tidings.llm.line_dedup import deduplicate_lines
from tidings.llm.pii import redact_documents
from tidings.llm.plans import pack_documents
from tidings.llm.quality import filter_by_quality
from tidings.llm.shingles import JaccardSimilarity
from tidings.storage.scratch import materialize, scratch_space


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents that become blank as a result."""
    dropped_count_col = f"lost_lines_{uuid.uuid4().hex}"
    is_emptied = (col(dropped_count_col) > 0) & (ltrim("text", lit(WHITE_SPACE)) == "")
    return _refresh_n_chars(
        deduplicate_lines(docs, dropped_column=dropped_count_col)
        .filter(~is_emptied)
        .drop(dropped_count_col)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Empty documents are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and null text stays null."""
    return _refresh_n_chars(redact_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences, one row per segment. Empty text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder. Only the final stage's output is retained."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as persist_result:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir), name)
        return persist_result(final_stage(spark, docs, data_dir))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
