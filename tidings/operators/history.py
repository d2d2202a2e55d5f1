"""Build SCD Type 2 version history from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tidings.operators.partitions import with_range_slice


def build_change_history(
    updates_df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
    slice_count: int | None = None,
) -> DataFrame:
    """Return one row per update that is the first for its key or changes any of ``tracked_cols``.

    Adds a 1-based ``version_number``, ``valid_from`` and ``valid_to``, which is null for the current
    version. Comparisons are null-safe and treat NaN as equal to NaN. Updates with a null key are dropped.

    To handle skewed keys, the log is range-partitioned into slices. Changes are detected within each
    slice, then reconciled across slices using one summary row per key and slice.
    """
    change_log_df = updates_df.filter(col(key_col).isNotNull()).select(
        key_col, time_col, tiebreak_col, *tracked_cols
    )
    sliced_df = with_range_slice(
        change_log_df, [key_col, time_col, tiebreak_col], slice_count
    ).withColumn("state", struct(*tracked_cols))

    slice_window = Window.partitionBy(key_col, "slice").orderBy(time_col, tiebreak_col)
    changes_df = (
        sliced_df.withColumn(
            "is_repeat", lag("state").over(slice_window).eqNullSafe(col("state"))
        )
        .filter(~col("is_repeat"))
        .withColumns(
            {
                "change": row_number().over(slice_window),
                "next_change_at": lead(time_col).over(slice_window),
            }
        )
    )
    boundaries_df = _compute_slice_boundaries(changes_df, key_col, time_col)
    is_new_version = (col("change") > 1) | ~coalesce("continues", lit(False))
    return (
        changes_df.join(boundaries_df, [key_col, "slice"], "left")
        .filter(is_new_version)
        .select(
            key_col,
            (col("change") + coalesce("number_offset", lit(0)))
            .cast("int")
            .alias("version_number"),
            tiebreak_col,
            *tracked_cols,
            col(time_col).alias("valid_from"),
            coalesce("next_change_at", "later_version_at").alias("valid_to"),
        )
    )


def _compute_slice_boundaries(
    changes_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Compute the metadata needed to reconcile versions across slices.

    Only keys that span multiple slices produce rows, at most two per slice boundary.
    """
    summaries_df = changes_df.groupBy(key_col, "slice").agg(
        count("*").alias("changes"),
        min_by("state", "change").alias("first_state"),
        max_by("state", "change").alias("last_state"),
        F.min(time_col).alias("first_at"),
        F.min(when(col("change") == 2, col(time_col))).alias("second_at"),
    )
    key_window = Window.partitionBy(key_col).orderBy("slice")
    later_slices_window = (
        Window.partitionBy(key_col)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A slice's first row is not a new version if its state matches the last state of the previous slice.
    flagged_df = summaries_df.withColumn(
        "continues", lag("last_state").over(key_window).eqNullSafe(col("first_state"))
    )
    version_count = col("changes") - col("continues").cast("int")
    first_version_at = when(col("continues"), col("second_at")).otherwise(
        col("first_at")
    )
    boundaries_df = flagged_df.select(
        key_col,
        "slice",
        "continues",
        (F.sum(version_count).over(key_window) - col("changes")).alias("number_offset"),
        F.min(first_version_at).over(later_slices_window).alias("later_version_at"),
    )
    return boundaries_df.filter(
        col("continues")
        | (col("number_offset") != 0)
        | col("later_version_at").isNotNull()
    )
