"""End-to-end CLI tests, from downloaded archives to query results. All archives are synthetic."""

import pytest

from tests.builders import make_event_line, write_files, make_zip_bytes
from tests.compare import assert_rows_equal, read_records
from tidings.__main__ import main
from tidings.plans.registry import PLANS


def test_unpack_query_and_convert(spark, tmp_path, capsys):
    (tmp_path / "zips").mkdir()
    lines = [
        make_event_line(eventyear=1979, actor2name=f"ACTOR {i}", avgtone=i)
        for i in range(3)
    ]
    (tmp_path / "zips" / "1979.zip").write_bytes(
        make_zip_bytes({"1979.csv": "\n".join(lines)})
    )
    zip_dir, raw_dir, table_dir, result_dir = (
        str(tmp_path / name) for name in ("zips", "raw", "table", "answer")
    )

    main(["unpack", zip_dir, raw_dir])
    main(
        [
            "sql",
            raw_dir,
            "SELECT Actor2Name FROM events ORDER BY AvgTone DESC LIMIT 1",
            "--years",
            "1979",
            "1979",
        ]
    )
    assert "ACTOR 2" in capsys.readouterr().out
    main(
        [
            "sql",
            raw_dir,
            "SELECT max(Actor2.Name) FROM events",
            "--years",
            "1979",
            "1979",
            "--nested",
            "--repeat",
            "2",
        ]
    )
    assert "avg_secs" in capsys.readouterr().out
    main(["convert", raw_dir, table_dir, "--save", result_dir])
    assert_rows_equal(spark.read.parquet(result_dir), [(1979, 3, None, 1.0)])


def test_sync_lookup_restore_and_export(spark, tmp_path, capsys):
    raw_dir = write_files(
        tmp_path / "raw", {"20140101.csv": [make_event_line(eventid=7)]}
    )
    table_dir = str(tmp_path / "table")
    main(["sync", raw_dir, table_dir])
    write_files(raw_dir, {"20140101.csv": []})
    main(["sync", raw_dir, table_dir])
    assert "changed" in capsys.readouterr().out

    main(["versions", table_dir, "--restore", "2"])
    main(["lookup", table_dir, "7", "8", "--save", str(tmp_path / "found")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "found")).select("requested_id", "is_found"),
        [(7, True), (8, False)],
    )
    main(["export", table_dir, str(tmp_path / "export")])
    assert "undated.csv.gz" in capsys.readouterr().out


def test_runs_plan_by_name(spark, awkward_dir, tmp_path):
    main(["run", "count_events", awkward_dir, "--save", str(tmp_path / "count")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "count")),
        [(len(read_records(awkward_dir, "world_events")),)],
    )


def test_rejects_output_dir_for_plan_that_writes_no_files(awkward_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "count_events", awkward_dir, "--output", str(tmp_path)])


def test_user_error_exits_with_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["sql", str(tmp_path), "SELECT 1", "--years", "1979", "1980"])
    assert "has no files for 1979, 1980" in capsys.readouterr().err


def test_lists_every_plan_with_description(capsys):
    main(["plans"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description] == list(PLANS)
