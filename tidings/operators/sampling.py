"""Stratified sampling with a fixed sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tidings.functions.fields import quoted
from tidings.operators.ranking import top_per_group
from tidings.storage.scratch import materialize


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each stratum, or all of its rows if it has fewer.

    Adds ``draw_number``, ``stratum_size`` and ``sample_weight``; the weights sum to the input row count.
    Null is treated as a distinct value in ``strata_cols``.

    Each row's sort key is derived from a hash of the seed, its content and its index among duplicate rows,
    and the rows with the smallest keys are selected. Duplicates are therefore sampled individually, and the
    sample does not depend on file layout, row order or cluster size. Only hashes are shuffled; full rows are
    fetched only once selected.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be positive, not {sample_size}")
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    hashed_df = df.withColumn("_content", expr(f"xxhash64({hash_args})"))
    hash_counts_df = materialize(
        hashed_df.groupBy(struct(*strata_cols).alias("_stratum"), "_content").count(),
        "contents",
    )

    exploded_df = hash_counts_df.withColumn(
        "_copy", explode(sequence(lit(1), least("count", lit(sample_size))))
    )
    candidates_df = exploded_df.withColumn("_lot", _exponential_sort_key(seed))
    selected_df = top_per_group(
        candidates_df, ["_stratum"], ["_lot", "_content"], sample_size, "draw_number"
    )
    stratum_sizes_df = hash_counts_df.groupBy("_stratum").agg(
        F.sum("count").alias("stratum_size")
    )
    # Materialize so the planner has accurate size statistics and can broadcast the result.
    sampled_hashes_df = materialize(
        selected_df.join(stratum_sizes_df, "_stratum").select(
            "_content", "draw_number", "stratum_size"
        ),
        "winners",
    )

    sampled_rows_df = hashed_df.join(
        sampled_hashes_df, "_content", "left_semi"
    ).dropDuplicates(["_content"])
    weight = (col("stratum_size") / least("stratum_size", lit(sample_size))).alias(
        "sample_weight"
    )
    return sampled_rows_df.join(sampled_hashes_df, "_content").select(
        *df.columns, "draw_number", "stratum_size", weight
    )


def _exponential_sort_key(seed: int) -> Column:
    """Return the ``_copy``-th order statistic of ``count`` exponential variates.

    It is computed as a sum of scaled exponential draws (Renyi, 1953). Only a row's smallest few keys
    can be selected, so the rest are never generated, even for a billion duplicates.
    """

    def add_spacing(acc: Column, index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "_content", index), 11) + 0.5
        ) / (1 << 53)
        return acc - log(uniform) / (col("count") - index + 1)

    return aggregate(sequence(lit(1), "_copy"), lit(0.0), add_spacing)
