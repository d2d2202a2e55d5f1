"""Tests for SavedTable writes and maintenance: partition rewrites, versioning and failure recovery."""

import itertools
import math
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import (
    NAN,
    BASE_TIMESTAMP,
    make_event_line,
    make_events_df,
    make_df,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.event_log import logged_events, total_shuffle_written, get_task_metrics
from tidings import (
    SavedTable,
    compact,
    convert_to_parquet,
    lookup_events,
    refresh_events,
)
from tidings.plans import upkeep
from tidings.plans.expected import substitute_fragments
from tidings.session import session_settings
from tidings.sinks import parquet
from tidings.sources.data_folder import SCHEMAS
from tidings.sources.events import parse_flat
from tidings.sources.raw_files import scan_folder
from tidings.storage import saved_table, scratch, versioned_folder
from tidings.storage.folder import Folder
from tidings.storage.lookup import filter_by_ids
from tidings.tables.upkeep import dedupe_events, merge_updates, reload_year

COLUMNS = ["eventid", "eventyear", "nummentions"]
STORED_ROWS = [
    (1, 2004, 1),
    (1, 2005, 1),
    (2, 2005, 2),
    (None, 2005, 3),
    (3, 2006, 4),
    (3, 2006, 4),
    (4, None, 5),
]


@pytest.fixture
def table(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path / "events [1]"), partition_by="eventyear")
    table.replace(
        make_events_df(spark, [dict(zip(COLUMNS, row)) for row in STORED_ROWS])
    )
    return table


def get_partition_files(table, year):
    return {path for path in table.read().inputFiles() if f"eventyear={year}/" in path}


def read_all_parquet_rows(table):
    """Return the rows of every Parquet file under the table path, including hidden files."""
    rows = []
    for path in Path(table.path).rglob("*.parquet"):
        year = path.parent.name.removeprefix("eventyear=")
        for row in pq.ParquetFile(path).read().to_pylist():
            rows.append(
                (
                    row["eventid"],
                    int(year) if year.isdigit() else None,
                    row["nummentions"],
                )
            )
    return rows


def make_updates_df(spark, rows):
    updates = [
        {
            "update_id": update_id,
            "received_at": BASE_TIMESTAMP + timedelta(hours=hour),
            **dict(zip(COLUMNS, values)),
        }
        for update_id, hour, *values in rows
    ]
    return make_df(spark, updates, SCHEMAS["event_updates"])


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    corrections = [(1, 6, 1, 2007, 10), (2, 6, 1, 2007, None), (3, 0, 1, 2006, 30)]
    updates_df = make_updates_df(
        spark, [*corrections, (4, 0, 9, None, 40), (5, 0, None, 2006, 50)]
    )
    files_before = get_partition_files(table, 2006)
    result = merge_updates(table, updates_df, str(tmp_path / "first"))

    expected = [(1, 2007, None), (9, None, 40), *STORED_ROWS[2:]]
    assert_rows_equal(table.read().select(COLUMNS), expected)
    assert_rows_equal(
        result.accepted.select("update_id", "merge_action"),
        [(2, "updated"), (4, "inserted")],
    )
    assert_rows_equal(result.set_aside.select("update_id"), [(5,)])
    assert get_partition_files(table, 2006) == files_before
    assert_rows_equal(read_all_parquet_rows(table), expected)

    merge_updates(table, updates_df, str(tmp_path / "second"))
    assert_rows_equal(table.read().select(COLUMNS), expected)


def get_write_tasks(events):
    return [
        task
        for task in get_task_metrics(events)
        if task["Output Metrics"]["Records Written"]
    ]


@pytest.mark.parametrize("broadcast_limit, shuffles", [("10m", 0), ("-1", 1)])
def test_upsert_shuffles_unchanged_rows_at_most_once(
    spark, tmp_path, monkeypatch, broadcast_limit, shuffles
):
    monkeypatch.setattr(saved_table, "_ROWS_PER_BLOCK", 1000, raising=False)
    # Skewed input: 20% of the rows share one id, 20% have a null id, and 25% have a null year.
    event_id_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS eventid"
    df = spark.range(8000).selectExpr(event_id_expr, "nullif(id % 4, 3) AS eventyear")
    table = SavedTable(spark, str(tmp_path / "events"), "eventyear")
    table.replace(df)
    update_rows = [
        (0, 7),
        (None, 1),
        (-1, None),
        *((event_id, 2) for event_id in range(2, 8000, 185)),
    ]
    updates_df = make_df(spark, update_rows, "eventid bigint, eventyear bigint")
    located_df = scratch.materialize(table.locate(updates_df, ["eventid"]))

    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with session_settings(spark, settings), logged_events(
        spark, tmp_path / "log"
    ) as event_log:
        table.upsert(updates_df, ["eventid"], located=located_df)

    updated_ids = {row[0] for row in update_rows} - {None}
    assert_rows_equal(
        table.read(),
        [*update_rows, *(row for row in collect_rows(df) if row[0] not in updated_ids)],
    )
    assert total_shuffle_written(event_log, "Records") < shuffles * 8000 + 200
    assert not any(
        "SortMergeJoin" in event.get("physicalPlanDescription", "")
        for event in event_log
    )
    # Each year partition has two blocks, plus a separate file for the upserted rows.
    assert all(len(get_partition_files(table, year)) <= 3 for year in range(3))


def test_convert_to_parquet_shuffles_raw_lines_instead_of_parsed_rows(spark, tmp_path):
    lines = [make_event_line(eventid=i, eventyear=2000 + i % 3) for i in range(3000)]
    # Synthetic malformed lines.
    lines += [
        "",
        "cut",
        make_event_line(eventyear="x"),
        make_event_line(eventyear=" 2001 "),
        lines[0],
    ]
    raw_dir = write_files(
        tmp_path / "raw", {"2000.csv": lines[::2], "2001.csv.gz": lines[1::2]}
    )
    parsed_df = parse_flat(scan_folder(spark, raw_dir).select("line"))
    with logged_events(spark, tmp_path / "parsed") as baseline_log:
        SavedTable(spark, str(tmp_path / "plain"), "eventyear").replace(parsed_df)
    with logged_events(spark, tmp_path / "lines") as convert_log:
        table = convert_to_parquet(spark, raw_dir, str(tmp_path / "events"))

    assert_rows_equal(table.read(), collect_rows(parsed_df))
    assert len(table.read().inputFiles()) == 4
    assert total_shuffle_written(convert_log, "Bytes") < 0.8 * total_shuffle_written(
        baseline_log, "Bytes"
    )
    assert {task["Peak Execution Memory"] for task in get_write_tasks(convert_log)} == {
        0
    }


@pytest.mark.parametrize(
    "year, is_grouped, files",
    [
        ("nullif(id div 100, 0)", True, 20),
        ("id % 20", False, 20),
        ("id % 70", False, 70),
    ],
)
def test_write_shuffles_only_when_not_clustered_by_year(
    spark, tmp_path, year, is_grouped, files
):
    df = spark.range(0, 2000, 1, 4).selectExpr("id", f"{year} AS eventyear")
    assert parquet.is_clustered_by(df, "eventyear") == is_grouped
    assert parquet.is_clustered_by(df.filter("id < 0"), "eventyear")

    table = SavedTable(spark, str(tmp_path / "events"), "eventyear")
    with logged_events(spark, tmp_path / "log") as event_log:
        table.replace(df, grouped=is_grouped)
    assert_rows_equal(table.read(), collect_rows(df))
    assert (
        total_shuffle_written(event_log, "Records"),
        len(table.read().inputFiles()),
    ) == (0 if is_grouped else 2000, files)
    assert not is_grouped or {
        task["Peak Execution Memory"] for task in get_write_tasks(event_log)
    } == {0}


def test_reload_year_does_not_shuffle_rows(spark, table, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"2005.csv": [make_event_line(eventid=7, eventyear=2005)] * 100},
    )
    with logged_events(spark, tmp_path / "log") as event_log:
        reload_year(table, raw_dir, 2005, str(tmp_path / "reload"))
    assert (
        table.read().filter("eventyear = 2005").count()
        == 100
        > total_shuffle_written(event_log, "Records")
    )


def test_reader_sees_writes_from_another_instance(spark, table, tmp_path):
    reader = SavedTable(spark, str(tmp_path / "events [1]"))
    assert reader.read().count() == len(STORED_ROWS)
    for batch_id, year in enumerate([2004, 2006]):
        table.replace(table.read().filter(col("eventyear") != year), batch_id)
    assert (reader.read().count(), reader.last_batch()) == (3, 1)


def test_read_after_replace_does_not_return_stale_cache(table):
    assert table.read().cache().count() == len(STORED_ROWS)
    table.replace(table.read().filter("eventyear = 2006"))
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "nummentions", when(col("eventid") == 3, raise_error("lost")).otherwise(0)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_rows_equal(table.read().select(COLUMNS), STORED_ROWS)


def test_write_is_not_published_when_validation_fails(table):
    def fail_validation(staged_df):
        raise ValueError(f"only {staged_df.count()} rows")

    with pytest.raises(ValueError, match="only 2 rows"):
        table.replace(table.read().filter("eventyear = 2006"), check=fail_validation)
    assert_rows_equal(table.read().select(COLUMNS), STORED_ROWS)
    assert_rows_equal(read_all_parquet_rows(table), STORED_ROWS)


def inject_rename_failures(patch, first_call, last_call):
    """Fail the renames in this inclusive, zero-based call range. An unbounded range simulates a process crash."""
    original_move = Folder.move
    call_counter = itertools.count()

    def failing_move(*args, **kwargs):
        if first_call <= next(call_counter) <= last_call:
            raise InterruptedError
        original_move(*args, **kwargs)

    patch.setattr(Folder, "move", failing_move)


@pytest.mark.parametrize("whole", [True, False])
def test_any_rename_failure_preserves_old_rows_for_plain_parquet_readers(
    table, monkeypatch, whole
):
    def overwrite():
        zeroed_df = table.read().withColumn("nummentions", lit(0).cast("long"))
        if whole:
            table.replace(zeroed_df)
        else:
            table.replace_partitions(
                zeroed_df.filter("eventyear < 2006"), lambda year: year in (2004, 2005)
            )

    for fail_at in itertools.count():
        with monkeypatch.context() as patch, suppress(InterruptedError):
            inject_rename_failures(patch, fail_at, fail_at)
            overwrite()
            break
        assert_rows_equal(read_all_parquet_rows(table), STORED_ROWS)
        assert table.versions() == [1]
    assert fail_at >= 4
    expected = [
        (*row[:2], 0) if whole or row[1] in (2004, 2005) else row for row in STORED_ROWS
    ]
    assert_rows_equal(read_all_parquet_rows(table), expected)


@pytest.mark.parametrize("renames", [3, 4, 5])
def test_writer_crash_exposes_no_partial_write_and_rolls_back_on_next_access(
    spark, table, monkeypatch, renames
):
    monkeypatch.setattr(versioned_folder, "PATIENCE_SECONDS", 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failures(patch, renames, math.inf)
        table.replace_partitions(
            table.read().limit(0), lambda year: year in (2004, 2005)
        )
    assert not Path(table.path).exists()
    assert_rows_equal(SavedTable(spark, table.path).read().select(COLUMNS), STORED_ROWS)
    assert_rows_equal(read_all_parquet_rows(table), STORED_ROWS)


def test_restore_works_between_any_two_versions(spark, table):
    versioned_table = SavedTable(spark, table.path, keep_versions=True)
    rows_by_version = {1: STORED_ROWS}
    for apply_change in (
        lambda: versioned_table.upsert(
            make_events_df(spark, [{"eventid": 2, "eventyear": 2007}]), ["eventid"]
        ),
        lambda: versioned_table.replace_partitions(
            versioned_table.read().limit(0), lambda year: year == 2006
        ),
        lambda: versioned_table.replace(versioned_table.read().limit(0)),
    ):
        apply_change()
        rows_by_version[versioned_table.version()] = read_all_parquet_rows(
            versioned_table
        )
    assert [len(rows) for rows in rows_by_version.values()] == [7, 7, 5, 0]

    for version in itertools.chain(*itertools.permutations(rows_by_version, 2)):
        versioned_table.restore(version)
        assert (versioned_table.version(), versioned_table.versions()) == (
            version,
            [1, 2, 3, 4],
        )
        assert_rows_equal(
            read_all_parquet_rows(versioned_table), rows_by_version[version]
        )
    with pytest.raises(ValueError, match="no version 5"):
        versioned_table.restore(5)
    assert_rows_equal(versioned_table.read().select(COLUMNS), rows_by_version[3])
    versioned_table.replace(versioned_table.read())
    assert versioned_table.version() == 5


def test_restore_rejects_version_with_missing_files(spark, table):
    reopened_table = SavedTable(spark, table.path)
    reopened_table.replace_partitions(
        reopened_table.read().limit(0), lambda year: year == 2006
    )
    Path(f"{table.path}.history/version-1/eventyear=2006").rename(
        Path(table.path).with_name("taken away")
    )
    assert reopened_table.versions() == [2]
    with pytest.raises(ValueError, match="no version 1"):
        reopened_table.restore(1)


def test_writer_deletes_only_its_own_files(spark, table):
    table.replace(table.read())
    assert not list(Path(f"{table.path}.history").rglob("*.parquet"))
    SavedTable(spark, table.path).replace(table.read().filter("false"))
    assert len(list(Path(f"{table.path}.history").rglob("*.parquet"))) == 4
    assert read_all_parquet_rows(table) == [] and table.read().count() == 0


def test_compaction_rewrites_only_poorly_sized_partitions_of_plain_parquet(
    spark, tmp_path
):
    path = str(tmp_path / "events")
    for year, num_rows, num_files in [
        (2004, 25, 12),
        (2005, 25, 1),
        (2006, 8, 2),
        (None, 6, 3),
    ]:
        batch_df = spark.range(0, num_rows, 1, num_files).select(
            "id", lit(year).cast("long").alias("eventyear")
        )
        batch_df.write.mode("append").partitionBy("eventyear").parquet(path)
    table = SavedTable(spark, path, "eventyear")
    rows_before = collect_rows(table.read())
    files_before = get_partition_files(table, 2006)

    assert set(compact(table, rows_per_file=10)) == {2004, 2005, None}
    assert_rows_equal(table.read(), rows_before)
    assert get_partition_files(table, 2006) == files_before
    assert (
        max(
            pq.read_metadata(file_path).num_rows
            for file_path in Path(path).rglob("*.parquet")
        )
        <= 10
    )
    assert compact(table, rows_per_file=10) == []

    table.restore(0)
    assert len(get_partition_files(table, 2004)) == 12
    assert_rows_equal(table.read(), rows_before)


def test_compaction_writes_one_file_per_task_without_buffering(spark, tmp_path):
    df = spark.range(0, 18_000, 1, 1).selectExpr(
        "id", "nullif(id div 4500, 3) AS eventyear"
    )
    df.write.partitionBy("eventyear").parquet(str(tmp_path / "events"))
    table = SavedTable(spark, str(tmp_path / "events"), "eventyear")
    with logged_events(spark, tmp_path / "log") as event_log:
        compact(table, rows_per_file=1100)

    write_tasks = [
        task
        for task in get_task_metrics(event_log)
        if task["Output Metrics"]["Records Written"]
    ]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert (
        len(write_tasks) == 20
        and max(task["Output Metrics"]["Records Written"] for task in write_tasks)
        <= 1100
    )
    assert_rows_equal(table.read(), collect_rows(df))


def test_compaction_preserves_lookup_key_sort_order(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path / "events"), "eventyear", lookup_key="id")
    table.replace(
        spark.range(3000).selectExpr("id * 7919 % 3000 AS id", "id % 2 AS eventyear")
    )
    assert set(compact(table, rows_per_file=400)) == {0, 1}
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in Path(table.path).rglob("*.parquet")
    ]
    assert all(ids == sorted(ids) and len(ids) <= 400 for ids in ids_per_file)
    assert sorted(itertools.chain(*ids_per_file)) == list(range(3000))


def test_compaction_merges_daily_load_files(spark, awkward_dir):
    expected_sql = """
        SELECT eventyear, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum,
            count(DISTINCT file_name) AS files_before
        FROM (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM daily_lines)) GROUP BY ALL
    """
    report_df = upkeep.compact_saved_table(spark, awkward_dir)
    assert_matches_sql(
        report_df.drop("files_after", "max_file_rows"),
        awkward_dir,
        substitute_fragments(expected_sql),
    )
    assert report_df.filter("files_after > 2").isEmpty()


def test_refresh_handles_out_of_order_files_and_retries_idempotently(
    spark, table, tmp_path, monkeypatch
):
    def add_feed_file(file_name, mention_counts, year=2005):
        valid_lines = [
            make_event_line(eventid=2, eventday=20050101, eventyear=year, nummentions=n)
            for n in mention_counts
        ]
        write_files(tmp_path / "feed", {file_name: [*valid_lines, "cut"]})

    def run_refresh():
        summary_df = refresh_events(
            spark, str(tmp_path / "feed"), table, str(tmp_path / "job")
        )
        return dict(summary_df.groupBy("eventyear").sum("mention_sum").collect())

    add_feed_file("20140102.csv.gz", [30, 20])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(table, "upsert", lambda *args: 1 / 0)
        run_refresh()
    add_feed_file("20140101.csv", [10])
    assert run_refresh() == {2004: 1, 2005: 1 + 20 + 3, 2006: 8, None: 5}
    quarantine_df = spark.read.parquet(str(tmp_path / "job/quarantine"))
    assert_rows_equal(
        quarantine_df.select("file_name", "line"),
        [("20140101.csv", "cut"), ("20140102.csv.gz", "cut")],
    )

    add_feed_file("20140103.csv", [7], year=2007)
    expected_totals = {2004: 1, 2005: 1 + 3, 2006: 8, 2007: 7, None: 5}
    assert run_refresh() == expected_totals
    with monkeypatch.context() as patch:
        patch.setattr(
            table,
            "read",
            lambda: pytest.fail("a run without new files has read the events"),
        )
        assert run_refresh() == expected_totals
    table.replace(table.read().filter("eventyear = 2004"))
    assert run_refresh() == {2004: 1}


def test_lookup_scans_only_matching_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "ROWS_PER_LOOKUP_GROUP", 1000)
    df = spark.range(60_000).selectExpr(
        "id * 7919 % 60000 * 2 AS EventId", "id % 3 AS Year"
    )
    SavedTable(spark, str(tmp_path / "events"), "Year", lookup_key="EventId").replace(
        df
    )
    # The layout is stored with the table, so a writer that does not specify it still preserves it.
    table = SavedTable(spark, str(tmp_path / "events"))
    table.replace_partitions(table.read().filter("Year = 1"), lambda year: year == 1)

    def count_matched_and_scanned_rows(ids):
        matched_df = filter_by_ids(table.read(), "EventId", ids)
        match_count = len(matched_df.collect())
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return match_count, scan.metrics().apply("numOutputRows").value()

    # Every year has a row group whose min/max range covers each id, so only Bloom filters can prune them.
    assert count_matched_and_scanned_rows([10, 50_000, 119_000]) == (3, 3000)
    assert count_matched_and_scanned_rows([11, 50_001, 119_001]) == (0, 0)
    assert count_matched_and_scanned_rows(list(range(0, 120_000, 401)))[0] == 150


def test_lookup_reports_found_and_missing_ids(spark, table):
    result_df = lookup_events(spark, table.path, [3, None, 1, 3, 2**32 + 1, -(2**63)])
    expected = [(row[0], True, *row) for row in STORED_ROWS if row[0] in (1, 3)]
    expected += [
        (missing_id, False, None, None, None) for missing_id in (2**32 + 1, -(2**63))
    ]
    assert_rows_equal(result_df.select("requested_id", "is_found", *COLUMNS), expected)
    assert lookup_events(spark, table.path, []).isEmpty()


def test_replace_partitions_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(table.read(), lambda year: year == 2005)


def test_reload_year_leaves_other_partitions_unchanged(table, tmp_path):
    wrong_year_line = make_event_line(eventid=8, eventyear=2006)
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "2005.csv.gz": [
                make_event_line(eventid=7, eventyear=2005),
                wrong_year_line,
                "",
            ]
        },
    )
    files_before = get_partition_files(table, 2006)
    for attempt in ("first", "second"):
        result = reload_year(table, raw_dir, 2005, str(tmp_path / attempt))
        assert_rows_equal(
            table.read().select(COLUMNS),
            [(7, 2005, None), *(row for row in STORED_ROWS if row[1] != 2005)],
        )
    assert_rows_equal(
        result.set_aside, [("2005.csv.gz", wrong_year_line), ("2005.csv.gz", "")]
    )
    assert get_partition_files(table, 2006) == files_before

    reload_year(table, raw_dir, 2004, str(tmp_path / "third"))
    assert not get_partition_files(table, 2004)


def test_dedupe_keeps_all_columns_from_a_single_row(spark, tmp_path):
    columns = ["eventid", "nummentions", "avgtone", "actor1name"]
    duplicates = [
        (1, 5, NAN, "a"),
        (1, 5, NAN, "a"),
        (1, 5, -9.0, "b"),
        (1, None, 9.0, "c"),
    ]
    rows = [*duplicates, (None, 1, 1.0, "d"), (2, None, None, None)]
    first_run = dedupe_events(
        make_events_df(spark, [dict(zip(columns, row)) for row in rows]),
        str(tmp_path / "first"),
    )
    expected = [rows[2], rows[5]]
    assert_rows_equal(
        first_run.accepted.select(*columns, "copy_count", "version_count"),
        [(*expected[0], 4, 3), (*expected[1], 1, 1)],
    )
    assert_rows_equal(first_run.set_aside.select(columns), [rows[4]])

    second_run = dedupe_events(first_run.accepted, str(tmp_path / "second"))
    assert_rows_equal(
        second_run.accepted.select(*columns, "copy_count", "version_count"),
        [(*row, 1, 1) for row in expected],
    )


def test_materialize_writes_to_session_shared_dir(spark, shared_dir):
    materialized_df, metrics = scratch.materialize_and_measure(
        spark.range(5), F.sum("id").alias("sum")
    )
    assert all(
        path.startswith(f"file://{shared_dir}/")
        for path in materialized_df.inputFiles()
    )
    assert (sorted(collect_rows(materialized_df)), metrics) == (
        [(i,) for i in range(5)],
        {"rows": 5, "sum": 10},
    )


def test_scratch_space_deletes_intermediates_and_retains_kept_results(spark):
    with scratch.scratch_space(spark) as keep:
        intermediate_df = scratch.materialize(spark.range(5))
        scratch_files = intermediate_df.inputFiles()
        result_df = keep(intermediate_df.filter("id > 2"))
    assert scratch_files and not any(
        Path(path.removeprefix("file://")).exists() for path in scratch_files
    )
    assert_rows_equal(result_df, [(3,), (4,)])
