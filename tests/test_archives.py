"""Tests for unpacking zip archives to gzip text partitioned by period. Archives are synthetic, some deliberately corrupt."""

import gzip
import io
import itertools
import random
import re
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import write_data_folder, make_zip_bytes
from tests.compare import assert_matches_sql, assert_rows_equal, read_records
from tidings import (
    bad_archives,
    scan_archives,
    scan_folder,
    scan_years,
    unpack_archives,
)
from tidings.ingest import unpack
from tidings.plans import audits, loading
from tidings.plans.expected import substitute_fragments
from tidings.sinks import archive_parts
from tidings.sources import archives
from tidings.storage import task_files


def read_archive_lines(content):
    """Return the lines of an archive's CSV members, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
    except Exception:
        return None
    return [
        line.decode()
        for name, data in members
        if name.endswith(".csv")
        for line in data.splitlines()
    ]


def archives_by_period(data_dir):
    periods = defaultdict(list)
    for row in read_records(data_dir, "event_archives"):
        periods[re.match("[0-9]*", row["archive_name"])[0]].append(
            read_archive_lines(row["content"])
        )
    return periods


def write_downloads(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def test_each_period_contains_lines_from_its_valid_archives(spark, any_dir, tmp_path):
    report_df = loading.archives_to_period_gzip(spark, any_dir, str(tmp_path))

    expected_report, expected_lines = [], []
    for period, period_archives in archives_by_period(any_dir).items():
        lines = [line for archive in period_archives for line in archive or []]
        expected_report.append(
            (
                period,
                len(period_archives),
                period_archives.count(None),
                len(lines),
                len("".join(lines).encode()),
            )
        )
        expected_lines += [(f"{period}.csv.gz", line) for line in lines]
    assert_rows_equal(report_df, expected_report)
    assert_rows_equal(scan_folder(spark, str(tmp_path)), expected_lines)
    assert_rows_equal(
        loading.archives_to_period_gzip(spark, any_dir, str(tmp_path)), expected_report
    )


def test_loads_archives_into_cached_table(spark, any_dir, tmp_path):
    lines = [
        {"line": line}
        for period, period_archives in archives_by_period(any_dir).items()
        if len(period) >= 4 and "1979" <= period[:4] <= "2012"
        for archive in period_archives
        for line in archive or []
    ]
    query = """
        SELECT eventyear, quadclass, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum
        FROM (SELECT $flat_columns FROM (SELECT $fields FROM event_lines)) GROUP BY ALL
    """
    counts_df = loading.archives_to_table(spark, any_dir)
    assert_matches_sql(
        counts_df,
        write_data_folder(tmp_path, event_lines=lines),
        substitute_fragments(query),
    )
    assert spark.catalog.isCached("unpacked_events")


def test_scans_events_directly_from_archives(spark, any_dir, tmp_path):
    all_archives = itertools.chain(*archives_by_period(any_dir).values())
    lines_dir = write_data_folder(
        tmp_path,
        event_lines=[{"line": line} for lines in all_archives for line in lines or []],
    )
    query = """
        SELECT eventyear, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum, avg($tone) AS mean_tone
        FROM (SELECT $flat_columns FROM (SELECT $fields FROM event_lines)) GROUP BY ALL
    """
    assert_matches_sql(
        loading.scan_zip_archives(spark, any_dir),
        lines_dir,
        substitute_fragments(query),
    )


def test_check_archives_reports_corrupt_downloads(spark, any_dir):
    downloads_by_name = defaultdict(list)
    for row in read_records(any_dir, "event_archives"):
        downloads_by_name[row["archive_name"]].append(
            read_archive_lines(row["content"])
        )
    expected = [
        (
            name,
            len(downloads),
            downloads.count(None),
            sum(len(lines or []) for lines in downloads),
            None in downloads,
        )
        for name, downloads in downloads_by_name.items()
    ]
    report_df = audits.check_archives(spark, any_dir)
    assert_rows_equal(
        report_df.selectExpr("* EXCEPT (period, damage)", "damage IS NOT NULL"),
        expected,
    )


def test_handles_mixed_members_line_endings_and_corrupt_archives(spark, tmp_path):
    corrupt_zip = bytearray(
        make_zip_bytes({"a.csv": "first\n", "b.csv": "damaged\n"}, zipfile.ZIP_STORED)
    )
    corrupt_zip[corrupt_zip.index(b"damaged")] ^= 1
    files = {
        "1979.zip": make_zip_bytes(
            {
                "a.csv": "a\r\nb\rc\n\né",
                "note.txt": "no",
                "b.csv": "a\n",
                "empty.csv": "",
            }
        ),
        "200601_1.zip": make_zip_bytes({"a.csv": "x\n"}, zipfile.ZIP_BZIP2),
        "200601_2.zip": bytes(corrupt_zip),
        "200601_3.zip": make_zip_bytes({"a.csv": "cut\n" * 100})[:60],
        "200602.zip": b"<html>Not found</html>",
        "200603.zip": b"",
    }
    raw_dir = unpack_archives(
        spark, write_downloads(tmp_path / "zips", files), str(tmp_path / "raw")
    )

    assert_rows_equal(
        scan_years(spark, raw_dir, 1979, 1979).select("line"),
        [(line,) for line in ["a", "b", "c", "", "é", "a"]],
    )
    assert_rows_equal(scan_years(spark, raw_dir, 2006, 2006), [("200601.csv.gz", "x")])
    assert_rows_equal(
        bad_archives(spark, raw_dir).select("archive_name"),
        [(name,) for name in list(files)[2:]],
    )


def test_lines_are_not_split_at_batch_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_CHARACTERS_PER_RUN", 7)
    monkeypatch.setattr(archive_parts, "_CHARACTERS_PER_PART", 50)
    lines = ["\ufeffmarked", *("é" * (i % 13) for i in range(60))]
    zip_dir = write_downloads(
        tmp_path / "zips", {"1979.zip": make_zip_bytes({"a.csv": "\r\n".join(lines)})}
    )
    raw_dir = unpack_archives(spark, zip_dir, str(tmp_path / "raw"))
    assert_rows_equal(
        scan_folder(spark, raw_dir).select("line"), [(line,) for line in lines]
    )
    assert len(list(Path(raw_dir).glob("file_name=1979.csv.gz/*/part-*"))) > 4


def test_late_arriving_archive_is_appended_without_rewriting_completed_periods(
    spark, tmp_path
):
    zip_dir = write_downloads(
        tmp_path / "zips",
        {
            "1979_1.zip": make_zip_bytes({"a.csv": "a"}),
            "1980.zip": make_zip_bytes({"a.csv": "b"}),
        },
    )
    raw_dir = unpack_archives(spark, zip_dir, str(tmp_path / "raw"))
    existing_files = set(Path(raw_dir).glob("file_name=*/*/part-*"))

    unpack_archives(
        spark,
        write_downloads(
            tmp_path / "zips", {"1979_2.zip": make_zip_bytes({"a.csv": "a"})}
        ),
        raw_dir,
    )
    assert_rows_equal(
        scan_folder(spark, raw_dir),
        [("1979.csv.gz", "a"), ("1979.csv.gz", "a"), ("1980.csv.gz", "b")],
    )
    new_files = set(Path(raw_dir).glob("file_name=*/*/part-*")) - existing_files
    assert [path.parts[-3] for path in new_files] == ["file_name=1979.csv.gz"]


@pytest.mark.parametrize("step", ["stage_archives", "commit_archives"])
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, step
):
    years = range(1979, 1982)
    zip_dir = write_downloads(
        tmp_path / "zips",
        {f"{year}.zip": make_zip_bytes({"a.csv": f"{year}"}) for year in years},
    )
    original_step, calls = getattr(unpack, step), []

    def fail_on_second_batch(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return original_step(*args)

    monkeypatch.setattr(unpack, step, fail_on_second_batch)
    with pytest.raises(InterruptedError):
        unpack_archives(spark, zip_dir, str(tmp_path / "raw"), wave_bytes=1)
    committed_files = set((tmp_path / "raw").glob("file_name=*/*/part-*"))

    raw_dir = unpack_archives(spark, zip_dir, str(tmp_path / "raw"), wave_bytes=1)
    assert_rows_equal(
        scan_folder(spark, raw_dir), [(f"{year}.csv.gz", f"{year}") for year in years]
    )
    assert committed_files and committed_files == set(
        Path(raw_dir).glob("file_name=1979.csv.gz/*/part-*")
    )


def test_repaired_download_with_same_name_is_loaded_exactly_once(spark, tmp_path):
    valid_zip = make_zip_bytes({"a.csv": "a\n" * 100})
    zip_dir = write_downloads(tmp_path / "zip s+%", {"1979 +%.zip": valid_zip[:60]})
    raw_dir = unpack_archives(spark, zip_dir, str(tmp_path / "raw"))
    assert (
        bad_archives(spark, raw_dir).count(),
        scan_folder(spark, raw_dir).count(),
    ) == (1, 0)

    for _ in range(2):
        unpack_archives(
            spark,
            write_downloads(tmp_path / "zip s+%", {"1979 +%.zip": valid_zip}),
            raw_dir,
        )
        assert_rows_equal(
            unpack.unpack_report(spark, raw_dir), [("1979", 1, 0, 100, 100)]
        )
    assert bad_archives(spark, raw_dir).isEmpty()


def test_streams_archive_larger_than_2_gib(spark, tmp_path):
    (tmp_path / "zips").mkdir()
    # Zip archives are read from the end, so seeking first creates a large, valid sparse file that uses almost no disk.
    with open(tmp_path / "zips/1979.zip", "wb") as file:
        file.seek(3 << 30)
        file.write(make_zip_bytes({"a.csv": "a"}))
    raw_dir = unpack_archives(spark, str(tmp_path / "zips"), str(tmp_path / "raw"))
    assert_rows_equal(scan_folder(spark, raw_dir), [("1979.csv.gz", "a")])


def test_members_of_one_archive_are_read_in_parallel(spark, tmp_path):
    members = {f"{i}.csv": f"line {i}\n" for i in range(40)}
    corrupt_zip = bytearray(make_zip_bytes(members, zipfile.ZIP_STORED))
    corrupt_zip[corrupt_zip.index(b"line 39")] ^= 1
    zip_dir = write_downloads(
        tmp_path / "zips",
        {"_1979.zip": make_zip_bytes(members), "1980.zip": bytes(corrupt_zip)},
    )

    status_df = archives.unzip(
        archives.list_archives(spark, zip_dir).filter("period = ''")
    ).filter("line IS NULL")
    assert status_df.select(spark_partition_id()).distinct().count() == min(
        spark.sparkContext.defaultParallelism, 40
    )
    assert_rows_equal(
        scan_archives(spark, zip_dir),
        [("_1979.zip", text.strip()) for text in members.values()],
    )

    raw_dir = Path(unpack_archives(spark, zip_dir, str(tmp_path / "raw")))
    file_contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in raw_dir.rglob("*.txt.gz")
    ]
    assert sorted(file_contents) == sorted(members.values())


def test_connection_error_is_retried_and_not_reported_as_corruption(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    lines = [rng.randbytes(50).hex() for _ in range(4000)]
    zip_dir = write_downloads(
        tmp_path / "zips", {"1979.zip": make_zip_bytes({"a.csv": "\n".join(lines)})}
    )
    raw_dir = str(tmp_path / "raw")

    def reset_connections_after(successful_reads):
        class FlakyConnection(io.FileIO):
            def read(self, size):
                if (
                    next(self.__dict__.setdefault("reads", itertools.count()))
                    >= successful_reads
                ):
                    raise ConnectionResetError("connection reset")
                return super().read(size)

        monkeypatch.setattr(
            task_files,
            "_connect",
            lambda uri: FlakyConnection(uri.removeprefix("file:")),
        )

    reset_connections_after(0)
    with pytest.raises(Exception, match="TransferError.*connection reset"):
        unpack_archives(spark, zip_dir, raw_dir)
    assert bad_archives(spark, raw_dir).isEmpty()

    reset_connections_after(1)
    assert_rows_equal(
        scan_folder(spark, unpack_archives(spark, zip_dir, raw_dir)).select("line"),
        [(line,) for line in lines],
    )


def test_disk_full_error_is_not_reported_as_corruption(spark, tmp_path, monkeypatch):
    def raise_disk_full(uri):
        raise OSError("no space left")

    monkeypatch.setattr(archive_parts, "create_whole", raise_disk_full)
    zip_dir = write_downloads(
        tmp_path / "zips", {"1979.zip": make_zip_bytes({"a.csv": "a"})}
    )
    with pytest.raises(Exception, match="no space left"):
        unpack_archives(spark, zip_dir, str(tmp_path / "raw"))
    assert bad_archives(spark, str(tmp_path / "raw")).isEmpty()
