"""Tests for syncing a table from a raw folder and exporting raw files. All lines and corrupt files are synthetic."""

import gzip
import sys
from pathlib import Path

import pytest

from tests.builders import INF, NAN, make_event_line, make_events_df, write_files
from tests.compare import assert_rows_equal
from tidings import (
    JSON_SCHEMA,
    export_events,
    load_year_table,
    parse_flat,
    scan_folder,
    sync_folder,
)
from tidings.ingest import export, sync
from tidings.schema import ARCHIVE_COLUMN_NAMES
from tidings.session import session_settings
from tidings.storage.versioned_folder import VersionedFolder


def make_event_lines(*event_ids):
    return [
        make_event_line(eventid=event_id) if event_id else "" for event_id in event_ids
    ]


def run(spark, tmp_path):
    """Run a sync and return each file's change status and the resulting table rows."""
    result = sync_folder(
        spark, str(tmp_path / "feed"), str(tmp_path / "table"), attempts=2
    )
    changes = {row.file_name: row.file_change for row in result.changes.collect()}
    return changes, result.table.read().select("file_name", "eventid")


def test_sync_handles_added_changed_compressed_and_removed_files(
    spark, tmp_path, monkeypatch
):
    files = {
        "20140101.csv": make_event_lines(1, 1, None),
        "20140102.csv": make_event_lines(2),
        "20140201.csv": make_event_lines(3),
        "_x.csv": make_event_lines(4),
    }
    feed_dir = Path(write_files(tmp_path / "feed", files))
    assert run(spark, tmp_path)[0] == dict.fromkeys(files, "added")
    february_files = set(tmp_path.glob("table/file_period=201402/*.parquet"))

    for name in ("20140102.csv", "20140201.csv"):
        (feed_dir / name).rename(tmp_path / name)
    write_files(
        feed_dir,
        {
            "20140201.csv.gz": make_event_lines(3),
            "_x.csv": make_event_lines(5),
            "20140301.csv": [],
        },
    )
    changes, synced_df = run(spark, tmp_path)
    unchanged = {"20140101.csv": "same", "20140201.csv": "same"}
    assert changes == unchanged | {
        "20140102.csv": "removed",
        "_x.csv": "changed",
        "20140301.csv": "added",
    }
    expected = [
        *(("20140101.csv", event_id) for event_id in (1, 1, None)),
        ("20140201.csv", 3),
        ("_x.csv", 5),
    ]
    assert_rows_equal(synced_df, expected)
    assert february_files and february_files == set(
        tmp_path.glob("table/file_period=201402/*.parquet")
    )

    monkeypatch.setattr(
        sync, "materialize", lambda *args: pytest.fail("an unchanged folder was read")
    )
    monkeypatch.setattr(
        VersionedFolder, "publish", lambda *args: pytest.fail("the table was rewritten")
    )
    assert set(run(spark, tmp_path)[0].values()) == {"same"}


def test_sync_does_not_mark_unreadable_file_as_loaded_or_removed(spark, tmp_path):
    feed_dir = Path(write_files(tmp_path / "feed", {"1.csv.gz": make_event_lines(1)}))
    run(spark, tmp_path)

    gzip_bytes = gzip.compress("\n".join(make_event_lines(*range(1, 2000))).encode())
    (feed_dir / "1.csv.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            run(spark, tmp_path)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table")).select("eventid"), [(1,)]
    )

    (feed_dir / "1.csv.gz").write_bytes(gzip_bytes)
    changes, synced_df = run(spark, tmp_path)
    assert (changes, synced_df.count()) == ({"1.csv.gz": "changed"}, 1999)

    feed_dir.rename(tmp_path / "unmounted")
    with pytest.raises(FileNotFoundError):
        run(spark, tmp_path)


def test_sync_can_be_retried_after_failure_before_publish(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "feed", {"a.csv": make_event_lines(1)})
    run(spark, tmp_path)
    write_files(
        tmp_path / "feed",
        {"a.csv": make_event_lines(1, 2), "a.csv.gz": make_event_lines(3)},
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedFolder, "publish", lambda *args: 1 / 0)
        run(spark, tmp_path)
    changes, synced_df = run(spark, tmp_path)
    assert changes == {"a.csv": "changed", "a.csv.gz": "added"}
    assert_rows_equal(synced_df, [("a.csv", 1), ("a.csv", 2), ("a.csv.gz", 3)])


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    tones = [NAN, INF, -INF, -0.0, 5e-324, sys.float_info.max, 0.1 + 0.2, 1e-5]
    valid_rows = [
        {"eventday": 20051231, "avgtone": tone, "actor1name": ' "a\\ '}
        for tone in tones
    ]
    valid_rows += [
        {"eventday": 20060101, "eventid": -(2**63)},
        {"eventday": 20060230},
        {},
        {},
    ]
    invalid_rows = [
        {"eventid": i, "sourceurl": f"a{separator}b"}
        for i, separator in enumerate("\t\r\n")
    ]
    events_df = make_events_df(spark, valid_rows + invalid_rows)
    export_events(events_df.limit(1), str(tmp_path / "out"))
    result = export_events(
        events_df.withColumnsRenamed(ARCHIVE_COLUMN_NAMES), str(tmp_path / "out")
    )

    expected_counts = [("2005.csv.gz", 8), ("200601.csv.gz", 1), ("undated.csv.gz", 3)]
    assert_rows_equal(
        scan_folder(spark, result.raw_folder).groupBy("file_name").count(),
        expected_counts,
    )
    loaded_df = load_year_table(
        spark, result.raw_folder, 2005, 2005, cache=False
    ).rows.select("avgtone", "actor1name")
    assert sorted(repr(tuple(row)) for row in loaded_df.collect()) == sorted(
        repr((tone, ' "a\\ ')) for tone in tones
    )
    assert (
        parse_flat(scan_folder(spark, result.raw_folder))
        .filter(f"eventid = {-(2**63)}")
        .count()
        == 1
    )
    assert_rows_equal(
        result.set_aside.select("eventid", "sourceurl"),
        [tuple(row.values()) for row in invalid_rows],
    )
    assert Path(result.header_file).read_text() == "\t".join(JSON_SCHEMA.names) + "\n"


def test_export_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_write_parts = export.write_parts
    monkeypatch.setattr(
        export,
        "write_parts",
        lambda df, *args: original_write_parts(df.limit(1), *args),
    )
    with pytest.raises(RuntimeError, match="of 2 rows, 1 were written"):
        export_events(make_events_df(spark, [{}, {}]), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_events(
            make_events_df(spark, [{}]),
            write_files(tmp_path / "out", {"mine.txt": ["a"]}),
        )
