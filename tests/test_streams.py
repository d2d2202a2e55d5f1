"""Tests that streaming jobs produce the same table regardless of batching, input order, restarts and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    BASE_TIMESTAMP,
    make_event_line,
    write_data_folder,
    write_table,
)
from tests.compare import assert_matches_sql, assert_rows_equal, read_records
from tidings.plans.expected import load_expected_sql
from tidings.plans.registry import PLANS
from tidings.sources import file_stream
from tidings.sources.data_folder import read_table, stream_table
from tidings.streaming.bursts import track_conflict_bursts
from tidings.streaming.countries import track_conflict_alerts
from tidings.streaming.top_tone import track_top_tone

FEED_PLANS = [name for name in PLANS if name.startswith("stream_")]


def write_feed_file(data_dir, file_index, rows):
    write_table(
        f"{data_dir}/daily_lines.parquet/{file_index}.parquet", "daily_lines", rows
    )


def make_feed_rows(*hour_offsets, **overrides):
    line = make_event_line(
        **{
            "quadclass": 4,
            "actor1countrycode": "AAA",
            "actor2countrycode": "BBB",
            **overrides,
        }
    )
    return [
        {
            "line_id": 0,
            "arrived_at": BASE_TIMESTAMP + timedelta(hours=hour),
            "line": line,
        }
        for hour in hour_offsets
    ]


@pytest.mark.parametrize("name", FEED_PLANS)
def test_restart_with_replayed_batch_is_idempotent(spark, awkward_dir, tmp_path, name):
    rows = read_records(awkward_dir, "daily_lines")
    random.Random(0).shuffle(rows)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_table(
        input_dir / "country_codes.parquet",
        "country_codes",
        read_records(awkward_dir, "country_codes"),
    )

    write_feed_file(input_dir, 0, rows[:200])
    PLANS[name](spark, str(input_dir), str(output_dir))
    # Simulate a crash after the table write but before Spark commits the batch to the checkpoint.
    for commit_file in Path(output_dir, "progress", "commits").glob("*0*"):
        commit_file.unlink()
    write_feed_file(input_dir, 1, rows[200:])
    assert_matches_sql(
        PLANS[name](spark, str(input_dir), str(output_dir)),
        awkward_dir,
        load_expected_sql(name),
    )


def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_stream, "BYTES_PER_BATCH", 1)
    rows = read_records(awkward_dir, "daily_lines")
    for file_index in range(3):
        write_feed_file(tmp_path, file_index, rows[file_index::3])
    job = track_top_tone(
        stream_table(spark, str(tmp_path), "daily_lines"), str(tmp_path / "out")
    )
    assert_matches_sql(job.finish(), awkward_dir, load_expected_sql("stream_top_tone"))
    assert job.query.lastProgress.batchId == 2


def test_late_event_merges_bursts_across_month_boundary(spark, tmp_path):
    def run_bursts_job():
        bursts_df = track_conflict_bursts(
            stream_table(spark, str(tmp_path), "daily_lines"), str(tmp_path / "out")
        ).finish()
        return bursts_df.select("first_arrival", "last_arrival", "event_count")

    def make_burst(first_hour, last_hour, count):
        return (
            BASE_TIMESTAMP + timedelta(hours=first_hour),
            BASE_TIMESTAMP + timedelta(hours=last_hour),
            count,
        )

    write_feed_file(tmp_path, 0, make_feed_rows(-2000, -7, 5))
    assert_rows_equal(
        run_bursts_job(),
        [make_burst(-2000, -2000, 1), make_burst(-7, -7, 1), make_burst(5, 5, 1)],
    )
    write_feed_file(tmp_path, 1, make_feed_rows(-1))
    assert_rows_equal(
        run_bursts_job(), [make_burst(-2000, -2000, 1), make_burst(-7, 5, 3)]
    )


def test_alert_is_retracted_when_late_data_invalidates_it(spark, tmp_path):
    country_codes_df = read_table(
        spark, write_data_folder(tmp_path / "codes"), "country_codes"
    )

    def run_alerts_job():
        stream_df = stream_table(spark, str(tmp_path), "daily_lines")
        job = track_conflict_alerts(stream_df, country_codes_df, str(tmp_path / "out"))
        return job.finish().selectExpr("day(arrival_date)", "conflict_count")

    write_feed_file(tmp_path, 0, make_feed_rows(48, 49))
    assert_rows_equal(run_alerts_job(), [(3, 2)])
    write_feed_file(tmp_path, 1, make_feed_rows(*range(8)))
    assert_rows_equal(run_alerts_job(), [(1, 8)])


def test_running_job_publishes_after_each_batch(spark, tmp_path):
    write_feed_file(tmp_path, 0, make_feed_rows(0, avgtone=1))
    stream_df = stream_table(spark, str(tmp_path), "daily_lines")
    job = track_top_tone(
        stream_df, str(tmp_path / "out"), count=2, interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert_rows_equal(job.read().select("tone_rank", "avgtone"), [(1, 1.0)])
        write_table(
            tmp_path / "next.parquet",
            "daily_lines",
            make_feed_rows(0, avgtone=3) + make_feed_rows(0, avgtone=0),
        )
        (tmp_path / "next.parquet").rename(
            tmp_path / "daily_lines.parquet" / "1.parquet"
        )
        job.query.processAllAvailable()
        assert_rows_equal(
            job.read().select("tone_rank", "avgtone"), [(1, 3.0), (2, 1.0)]
        )
    finally:
        job.query.stop()
