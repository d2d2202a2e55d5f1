"""Streaming top-N ranking of events by tone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from tidings.analytics.tone import ACTOR2_COLUMNS
from tidings.functions.values import is_finite
from tidings.operators.ranking import top_rows
from tidings.sources.events import parse_flat
from tidings.storage.saved_table import SavedTable
from tidings.streaming.job import FeedJob, apply_batches_exactly_once


def track_top_tone(
    feed: DataFrame, folder: str, count: int = 10, interval: str | None = None
) -> FeedJob:
    """Publish the ``count`` lines with the highest tone so far after every batch.

    The output table is the only state: each batch is unioned with it and re-ranked. Ties are broken
    by ascending event id, then by ascending line id.
    """
    events_with_tone = (
        parse_flat(feed)
        .filter(is_finite("avgtone"))
        .select("line_id", *ACTOR2_COLUMNS, "avgtone", "eventid")
    )
    sort_order = [desc("avgtone"), asc_nulls_last("eventid"), asc("line_id")]
    table = SavedTable(feed.sparkSession, f"{folder}/table").create(
        top_rows(events_with_tone, sort_order, count, "tone_rank").schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(table.read().drop("tone_rank"))
        table.replace(top_rows(candidates_df, sort_order, count, "tone_rank"), batch_id)

    return FeedJob(
        apply_batches_exactly_once(
            events_with_tone, table, merge_batch, folder, interval
        ),
        lambda: table.read().drop("eventid"),
    )
