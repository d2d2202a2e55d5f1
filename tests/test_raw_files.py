"""Tests for selecting raw files by year and loading, converting and rewriting them. All lines are synthetic."""

import bz2
import gzip
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_event_line, make_df, make_lines_df, write_files
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_rows,
)
from tests.event_log import total_result_bytes, logged_events
from tidings import nested_schema, parse_nested, scan_folder, scan_patterns, scan_years
from tidings.ingest.load import convert_to_parquet, load_new_files, load_year_table
from tidings.ingest.screening import screen_lines
from tidings.plans import audits
from tidings.session import session_settings
from tidings.sinks.raw_files import write_single_files, write_raw_folder
from tidings.sources.raw_files import LINES_SCHEMA, stream_folder

FILES = {
    "2004.csv": [make_event_line(eventid=1, eventyear=2004), ""],
    "2005.csv.gz": [
        make_event_line(eventid=2, eventyear=1999),
        make_event_line(eventid=3),
        make_event_line(eventid=3),
    ],
    "200601.csv.gz": [make_event_line(eventid=4, eventyear=2006)],
    "200602 [copy] 100%.csv": [make_event_line(eventid=5, eventyear=2006)],
    "notes.txt": ["not an event"],
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "raw", FILES)


def flatten_file_lines(files):
    return [(name, line) for name, lines in files.items() for line in lines]


def test_scan_reads_plain_and_gzip_files(spark, folder):
    assert_rows_equal(scan_folder(spark, folder), flatten_file_lines(FILES))
    assert_rows_equal(
        scan_folder(spark, f"{folder}notes.txt"), [("notes.txt", "not an event")]
    )


def test_scan_reads_bzip2_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "1979.csv.bz2").write_bytes(bz2.compress(b"a\r\nb\rc\n\nd"))
    assert_rows_equal(
        scan_folder(spark, str(tmp_path)).select("line"),
        [("a",), ("b",), ("c",), ("",), ("d",)],
    )


def test_multipart_files_scan_like_single_files(spark, tmp_path):
    folder = write_raw_folder(
        make_df(spark, flatten_file_lines(FILES), LINES_SCHEMA), str(tmp_path / "parts")
    )
    assert_rows_equal(scan_folder(spark, folder), flatten_file_lines(FILES))
    assert {
        path.suffix for path in Path(folder, "file_name=2005.csv.gz").glob("part-*")
    } == {".gz"}
    assert {
        path.suffix for path in Path(folder, "file_name=2004.csv").glob("part-*")
    } == {".txt"}


@pytest.mark.parametrize(
    "years, ids", [((2005, 2005), [2, 3, 3]), ((2004, 2006), [None, 1, 2, 3, 3, 4, 5])]
)
@pytest.mark.parametrize("cache", [True, False])
def test_year_filter_uses_file_names_not_contents(spark, folder, years, ids, cache):
    table = load_year_table(spark, folder, *years, cache=cache, table_name="chosen")
    assert_rows_equal(
        spark.sql("SELECT eventid FROM chosen"), [(eventid,) for eventid in ids]
    )
    assert spark.catalog.isCached("chosen") == cache
    assert table.cached_rows == (len(ids) if cache else None)


def test_year_filter_matches_subfolder_names(spark, folder):
    write_files(
        f"{folder}2003", {"part-0": ["a"], "part-1.gz": ["b"], "_SUCCESS": ["not data"]}
    )
    assert_rows_equal(
        scan_years(spark, folder, 2003, 2003), [("part-0", "a"), ("part-1.gz", "b")]
    )


def test_files_outside_year_range_are_not_opened(spark, folder):
    Path(folder, "2007.csv.gz").write_bytes(b"this is not gzip")
    assert scan_years(spark, folder, 2004, 2006).count() == 7


def test_nested_table_supports_dot_notation(spark, folder):
    load_year_table(spark, folder, 2004, 2004, nested=True)
    assert_rows_equal(
        spark.sql("SELECT EventId, Actor2.Name, ActionGeo.Lat FROM events"),
        [(1, "", 0.0), (0, "", 0.0)],
    )


@pytest.mark.parametrize("nested", [False, True])
def test_sql_queries_can_use_archive_column_names(spark, folder, nested):
    load_year_table(
        spark, folder, 2006, 2006, cache=False, nested=nested, archive_names=True
    )
    max_id_df = spark.sql(
        "SELECT Year, max(EventId) FROM events WHERE Day IS DISTINCT FROM 1 GROUP BY Year"
    )
    assert_rows_equal(max_id_df, [(2006, 5)])


def test_reload_picks_up_modified_files(spark, folder):
    load_year_table(spark, folder, 2004, 2004)
    write_files(folder, {"2004.csv": [make_event_line(eventid=9)]})
    assert_rows_equal(
        load_year_table(spark, folder, 2004, 2004).rows.select("eventid"), [(9,)]
    )


@pytest.mark.parametrize(
    "slash, years, message",
    [
        ("", (2004, 2005), "must end in"),
        ("/", (2005, 2004), "lies before"),
        ("/", (1978, 2005), "begins in 1979"),
    ],
)
def test_invalid_arguments_are_rejected_before_reading(spark, slash, years, message):
    with pytest.raises(ValueError, match=message):
        load_year_table(spark, "/no/such/folder" + slash, *years)


def test_missing_years_raise_unless_allowed(spark, folder):
    with pytest.raises(FileNotFoundError, match="2002, 2003"):
        load_year_table(spark, folder, 2002, 2004)
    assert (
        load_year_table(spark, folder, 2002, 2004, allow_missing_years=True).cached_rows
        == 2
    )
    assert (
        load_year_table(spark, folder, 1990, 1991, allow_missing_years=True).cached_rows
        == 0
    )


def test_scan_rejects_zip_archive_in_raw_folder(spark, folder):
    Path(folder, "2004.zip").write_bytes(b"PK")
    with pytest.raises(ValueError, match="unpack them first"):
        scan_years(spark, folder, 2004, 2004)


def test_large_gzip_file_is_repartitioned(spark, tmp_path):
    files = {"1979.csv.gz": [str(i**3) for i in range(5000)], "1980.csv.gz": ["small"]}
    lines_df = scan_folder(
        spark, write_files(tmp_path, files), gzip_bytes_per_task=5000
    )
    assert_rows_equal(lines_df, flatten_file_lines(files))
    partition_counts_df = lines_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2000
    assert get_physical_plan(lines_df).count("RoundRobinPartitioning") >= 1


@pytest.mark.parametrize("subfolder", ["", "2004/deep"])
def test_batch_and_stream_reject_zip_archive_at_any_depth(
    spark, folder, tmp_path, subfolder
):
    write_files(f"{folder}{subfolder}", {"2004.ZIP": ["PK"]})
    with pytest.raises(ValueError, match="unpack them first"):
        scan_years(spark, folder, 2004, 2004)
    with pytest.raises(ValueError, match="unpack them first"):
        load_new_files(spark, folder, str(tmp_path / "store"), 1)


def test_stream_fails_on_zip_archive_added_after_initial_listing(spark, tmp_path):
    stream_df = stream_folder(spark, write_files(tmp_path / "inbox", {}))
    write_files(tmp_path / "inbox", {"2004.zip": ["PK"]})
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    with pytest.raises(Exception, match="unpack this zip archive"):
        writer.start(str(tmp_path / "out")).awaitTermination()


def test_file_names_spark_skips_are_read_in_batch_and_rejected_in_stream(
    spark, tmp_path
):
    data = b"\xef\xbb\xbfa\r\nb\r\xc3\xa9\x85\xff\n\nd"
    payloads = {
        "csv": data,
        "csv.gz": gzip.compress(data[:5]) + gzip.compress(data[5:]),
        "csv.bz2": bz2.compress(data),
    }
    files = {
        f"{stem}.{ext}": payloads[ext]
        for stem in ("x", "_x", ".x", "12:00")
        for ext in payloads
    }
    folder = write_files(
        tmp_path / "raw/_sub",
        {"_SUCCESS": ["no"], ".DS_Store": ["no"], "_empty.csv": []},
    )
    for name, content in files.items():
        Path(folder, name).write_bytes(content)

    df = scan_folder(spark, str(tmp_path / "raw")).selectExpr(
        "file_name", "binary(line)"
    )
    assert_rows_equal(
        df,
        [
            (name, line)
            for name in files
            for line in (b"a", b"b", b"\xc3\xa9\x85\xff", b"", b"d")
        ],
    )
    with pytest.raises(ValueError, match="a stream would skip"):
        stream_folder(spark, folder)


def test_py4j_call_count_does_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client_cls = type(spark.sparkContext._gateway._gateway_client)
    calls = []
    original_send = client_cls.send_command

    def send_command_spy(self, command, *args, **kwargs):
        # Don't count 'm' commands: they only release objects, and their timing depends on Python's garbage collector.
        calls.append(not command.startswith("m"))
        return original_send(self, command, *args, **kwargs)

    def count_py4j_calls(num_files):
        folder = write_files(
            tmp_path / str(num_files), {f"{i}.csv": ["a"] for i in range(num_files)}
        )
        calls.clear()
        assert scan_folder(spark, folder).count() == num_files
        return sum(calls)

    monkeypatch.setattr(client_cls, "send_command", send_command_spy)
    assert count_py4j_calls(2) + 20 > count_py4j_calls(200)


def write_multipart_files(folder, num_parts):
    """Write part files for two years, with one subfolder per archive to match the layout of extracted archives."""
    for year in (1979, 1980):
        for i in range(num_parts):
            write_files(
                folder / f"file_name={year}.csv.gz/archive-{i}",
                {"part-0.txt.gz": [str(i)]},
            )
    return f"{folder}/"


def test_driver_result_size_per_part_file_is_bounded(spark, tmp_path):
    def measure_result_bytes(num_parts):
        folder = write_multipart_files(tmp_path / f"raw-{num_parts}", num_parts)
        with logged_events(spark, tmp_path / f"log-{num_parts}") as events:
            lines_df = scan_folder(spark, folder)
        assert_rows_equal(
            lines_df,
            [
                (f"{year}.csv.gz", str(i))
                for year in (1979, 1980)
                for i in range(num_parts)
            ],
        )
        return total_result_bytes(events)

    assert measure_result_bytes(300) - measure_result_bytes(50) < 2 * 250 * 1000


def test_scan_reads_hidden_part_files_and_rejects_zipped_parts(spark, tmp_path):
    parts_dir = tmp_path / "file_name=1979.csv"
    write_files(
        parts_dir,
        {"part-0": ["a"], "part-1": ["b"], "_part-2": ["c"], "_part-3": ["d"]},
    )
    assert_rows_equal(
        scan_folder(spark, str(tmp_path)), [("1979.csv", line) for line in "abcd"]
    )
    write_files(parts_dir, {"part-4.zip": ["PK"], "part-5.zip": ["PK"]})
    with pytest.raises(
        ValueError, match="unpack them first: .*part-4.zip, .*part-5.zip"
    ):
        scan_folder(spark, str(tmp_path))


def test_year_filter_collects_one_row_per_period_not_per_part_file(
    spark, tmp_path, monkeypatch
):
    folder = write_multipart_files(tmp_path, 40)
    df_cls = type(spark.range(0))
    collected = []
    original_to_arrow = df_cls.toArrow
    monkeypatch.setattr(
        df_cls,
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    table = load_year_table(spark, folder, 1980, 1980)
    assert [len(listing) for listing in collected] == [2]
    assert_rows_equal(table.rows.select("eventid"), [(i,) for i in range(40)])


def test_scan_supports_hadoop_only_file_system(spark, folder):
    write_files(f"{folder}2003", {"a.csv": ["a"]})
    with session_settings(
        spark, {"fs.viewfs.mounttable.default.link./raw": f"file://{folder}"}
    ):
        assert_rows_equal(
            scan_years(spark, "viewfs:/raw/", 2003, 2003), [("a.csv", "a")]
        )


def test_batch_and_stream_repartition_large_gzip_file_in_subfolder(spark, tmp_path):
    write_files(
        tmp_path / "raw/2005/deep", {"a.csv.gz": [str(i**3) for i in range(5000)]}
    )
    lines_df = scan_folder(spark, str(tmp_path / "raw"), gzip_bytes_per_task=5000)
    assert (
        lines_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )

    stream_df = stream_folder(spark, str(tmp_path / "raw"), gzip_bytes_per_task=5000)
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.option("checkpointLocation", str(tmp_path / "progress")).start(
        str(tmp_path / "out")
    ).awaitTermination()
    assert len(list(tmp_path.glob("out/part-*"))) > 2


def test_glob_patterns_match_full_names_without_duplicates(spark, tmp_path):
    names = [
        "1997.csv",
        "1997.CSV",
        "2003.csv",
        "2003.csv.gz",
        "200601.csv",
        "1982.csv.gz",
        "1985.csv",
    ]
    folder = write_files(tmp_path, {name: [name] for name in names})
    matched_df = scan_patterns(
        spark, folder, ["{1997,2003}.csv", "198[0-4].csv*", "2006*", "20060?.*"]
    )
    assert_rows_equal(
        matched_df.select("line"),
        [("1997.csv",), ("2003.csv",), ("1982.csv.gz",), ("200601.csv",)],
    )
    assert_rows_equal(
        scan_folder(spark, f"{folder}2006*"), [("200601.csv", "200601.csv")]
    )
    with pytest.raises(FileNotFoundError, match="1999"):
        scan_patterns(spark, folder, ["1997*", "1999*"])
    assert scan_patterns(spark, folder, ["1999*"], allow_unmatched=True).count() == 0


def test_lines_are_written_as_single_files_when_name_allows(spark, tmp_path):
    rows = [
        ("2005.csv.gz", "a"),
        ("2005.csv.gz", ""),
        ("2006.csv", "b"),
        ("_odd:name", "c"),
    ]
    folder = write_single_files(make_df(spark, rows, LINES_SCHEMA), str(tmp_path))
    assert sorted(
        gzip.decompress(Path(folder, "2005.csv.gz").read_bytes()).splitlines()
    ) == [b"", b"a"]
    assert_rows_equal(scan_folder(spark, folder), rows)


def test_chunked_compression_writes_single_ordered_file(spark, tmp_path):
    lines_df = spark.range(30_000).selectExpr(
        "'_2005.csv.gz' AS file_name", "string(id) AS line", "-id AS place"
    )
    folder = write_single_files(lines_df, str(tmp_path), order="place")
    assert _read_gzip_lines(Path(folder, "_2005.csv.gz")) == [
        str(i) for i in reversed(range(30_000))
    ]


@pytest.mark.parametrize("cache", [True, False])
def test_large_files_are_not_packed_into_one_partition(spark, tmp_path, cache):
    rng = random.Random(0)
    large_files = {
        f"1979_{n}.csv.gz": [f"1\t{rng.randbytes(500).hex()}" for _ in range(1000)]
        for n in range(4)
    }
    small_files = {f"1980_{n}.csv.gz": ["2"] for n in range(60)}
    events_df = load_year_table(
        spark, write_files(tmp_path, large_files | small_files), 1979, 1980, cache
    ).rows
    assert (
        events_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4000
    )


def test_convert_to_parquet_overwrites_existing_table(spark, folder, tmp_path):
    convert_to_parquet(spark, folder, str(tmp_path / "table"))
    write_files(folder, {"2004.csv": [make_event_line(eventid=9, eventyear=2004)]})
    events_df = convert_to_parquet(spark, folder, str(tmp_path / "table")).read()
    expected = [
        (9, 2004),
        (2, 1999),
        (3, None),
        (3, None),
        (4, 2006),
        (5, 2006),
        (None, None),
    ]
    assert_rows_equal(events_df.select("eventid", "eventyear"), expected)
    parquet_df = spark.read.parquet(str(tmp_path / "table"))
    assert sorted(parquet_df.columns) == sorted(events_df.columns)
    assert_rows_equal(parquet_df.select("eventid", "eventyear"), expected)


def test_nested_table_round_trips_through_parquet(spark, folder, tmp_path):
    saved_df = convert_to_parquet(
        spark, folder, str(tmp_path / "table"), nested=True
    ).read()
    assert saved_df.schema.simpleString() == nested_schema().simpleString()
    assert_rows_equal(
        saved_df, collect_rows(parse_nested(scan_folder(spark, folder).select("line")))
    )


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    load_new_files(
        spark,
        write_files(input_dir, {"b.csv": [make_event_line(eventid=1)]}),
        output_dir,
        1,
    )
    load_new_files(
        spark,
        write_files(input_dir, {"a +%.csv.gz": [make_event_line(eventid=2), ""]}),
        output_dir,
        2,
    )
    events_df = load_new_files(spark, str(input_dir), output_dir, 3)
    expected = [("b.csv", 1, 1), ("a +%.csv.gz", 2, 2), ("a +%.csv.gz", 2, None)]
    assert_rows_equal(events_df.select("file_name", "run_number", "eventid"), expected)


def test_failed_load_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    files = {f"{day}.csv.gz": [make_event_line(eventid=day)] * 3 for day in range(4)}
    input_dir = write_files(tmp_path / "inbox", files)
    output_dir = str(tmp_path / "store")
    Path(input_dir, "2.csv.gz").write_bytes(b"a download that broke off")
    with pytest.raises(Exception, match="STREAM_FAILED"):
        load_new_files(spark, input_dir, output_dir, 1, files_per_batch=1)

    write_files(input_dir, {"2.csv.gz": files["2.csv.gz"]})
    events_df = load_new_files(spark, input_dir, output_dir, 1, files_per_batch=1)
    assert_rows_equal(
        events_df.groupBy("eventid").count(), [(day, 3) for day in range(4)]
    )


def test_valid_lines_are_loaded_and_invalid_lines_are_quarantined_verbatim(
    spark, tmp_path
):
    expected_verdicts = {
        make_event_line(eventid=1, eventday=20050228, avgtone=1.5): "ok",
        "\t\t": "blank",
        '1\t"cut': "wrong_width",
        make_event_line(eventid=1, eventday=20050228, avgtone="NaN"): "bad_number",
        make_event_line(eventday=20050228): "no_id",
        make_event_line(eventid=1, eventday=20050229): "bad_date",
    }
    result = screen_lines(
        make_lines_df(spark, expected_verdicts), str(tmp_path / "screened")
    )
    assert_rows_equal(result.clean.select("eventid", "avgtone"), [(1, 1.5)])
    assert_rows_equal(
        result.quarantine.select("line", "verdict"), list(expected_verdicts.items())[1:]
    )


def test_rebalance_writes_each_line_once_in_evenly_sized_chunks(
    spark, any_dir, tmp_path
):
    lines = [row["line"] for row in read_records(any_dir, "event_lines")]
    report_rows = collect_rows(
        audits.rebalance_load(spark, any_dir, str(tmp_path / "chunks"))
    )

    chunks = {
        int(path.name.split("-")[1]): _read_gzip_lines(path)
        for path in (tmp_path / "chunks").glob("part-*.gz")
    }
    assert Counter(line for chunk in chunks.values() for line in chunk) == Counter(
        lines
    )
    sizes = [
        (len(chunks.get(i, [])), _count_bytes(chunks.get(i, []))) for i in range(32)
    ]
    assert_rows_equal(
        report_rows,
        [(i, *size, len(lines), _count_bytes(lines)) for i, size in enumerate(sizes)],
    )
    assert all(
        abs(line_count - len(lines) / 32) <= 0.1 * len(lines) / 32 + 8
        for line_count, _ in sizes
    )


def test_format_size_report_matches_written_file_sizes(spark, any_dir, tmp_path):
    lines = [row["line"] for row in read_records(any_dir, "event_lines")]
    report_df = audits.format_size_report(spark, any_dir, str(tmp_path))

    raw_bytes = _count_bytes(lines) + len(lines)
    sizes = {
        path.name: sum(part.stat().st_size for part in path.glob("part-*"))
        for path in tmp_path.iterdir()
    }
    assert_rows_equal(
        report_df,
        [
            (fmt, len(lines), raw_bytes, size, size / raw_bytes)
            for fmt, size in sizes.items()
        ],
    )
    assert sizes["gzip"] < sizes["text"] == raw_bytes < sizes["jsonl"]


def _read_gzip_lines(path):
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def _count_bytes(lines):
    return sum(len(line.encode()) for line in lines)
