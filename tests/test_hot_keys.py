"""Tests for operators that split hot keys, using tiny splits to exercise the partition boundaries."""

import random
import re
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tests.builders import INF, NAN, make_df, write_data_folder
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tidings.analytics.tone import highest_tones
from tidings.operators import skew
from tidings.operators.history import build_change_history
from tidings.operators.ordering import save_sorted
from tidings.operators.percentiles import exact_percentiles
from tidings.operators.ranking import number_per_group
from tidings.schema import FLAT_SCHEMA
from tidings.session import session_settings
from tidings.sinks.parquet import save_parquet
from tidings.sources.data_folder import read_table
from tidings.sinks.raw_files import write_parts
from tidings.tables.upkeep import select_best_per_event


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("slice_count", [1, 40])
def test_change_history(spark, chance, slice_count):
    updates, value = [], None
    for update_id in range(600):
        value = (
            value if chance.random() < 0.85 else chance.choice([1.0, 2.0, NAN, None])
        )
        updates.append(
            (
                chance.choice([1, 1, 1, 2, None, chance.randrange(40)]),
                update_id // 5,
                update_id,
                value,
            )
        )

    expected = []
    for key in {row[0] for row in updates} - {None}:
        key_updates = [row for row in updates if row[0] == key]
        changes = [
            next(run) for _, run in groupby(key_updates, lambda row: repr(row[3]))
        ]
        end_times = [row[1] for row in changes[1:]] + [None]
        expected += [
            (key, version, row[2], row[3], row[1], end)
            for version, (row, end) in enumerate(zip(changes, end_times), 1)
        ]
    updates_df = make_df(
        spark,
        chance.sample(updates, len(updates)),
        "key long, time long, id long, value double",
    )
    assert_rows_equal(
        build_change_history(updates_df, "key", "time", "id", ["value"], slice_count),
        expected,
    )


@pytest.mark.parametrize("slice_count", [1, 30])
def test_exact_percentiles(spark, chance, slice_count):
    hot_key_values = [round(chance.gauss(0, 5), 1) for _ in range(900)]
    groups = {"hot": hot_key_values, None: [1.0, 4.0], "": [7.0], "tied": [2.0] * 300}
    fractions = {"least": 0.0, "low": 0.05, "median": 0.5, "most": 1.0}
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, pairs, "key string, value double")
    probabilities = list(fractions.values())
    expected = [
        (key, len(values), *np.quantile(values, probabilities).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(df, "key", "value", fractions, slice_count), expected
    )


def test_number_per_group(spark, chance):
    rows = [
        (chance.choice("aaabc"), value) for value in chance.sample(range(1000), 300)
    ]
    expected = [
        (key, value, sum(row >= (key, value) for row in rows if row[0] == key))
        for key, value in rows
    ]
    numbered_df = number_per_group(
        make_df(spark, rows, "key string, value int"),
        ["key"],
        [desc("value")],
        "number",
        12,
    )
    assert_rows_equal(numbered_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_salts_hot_key(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 50)
    skewed_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 2900 THEN id END AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        skew.skew_join(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )

    salter = skew.KeySalter(skewed_df, ["key"])
    assert (
        salter.scatter(skewed_df)
        .groupBy(salter.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_save_sorted_keeps_global_order_and_splits_ties_across_partitions(
    spark, tmp_path
):
    key_expr = "CASE WHEN id % 2 = 0 THEN 500 WHEN id > 9 THEN id % 997 END AS key"
    df = spark.range(0, 6000, 1, 4).selectExpr(key_expr, "id")
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "500",
    }
    with session_settings(spark, small_files_conf):
        numbered_rows = sorted(
            collect_rows(
                save_sorted(
                    df, [asc_nulls_last("key")], str(tmp_path / "sorted"), "position"
                )
            )
        )

    files = sorted(Path(tmp_path, "sorted").glob("part-*"))
    stored_rows = [
        tuple(row.values()) for path in files for row in pq.read_table(path).to_pylist()
    ]
    assert numbered_rows == [
        (position, *row) for position, row in enumerate(stored_rows, 1)
    ]
    assert [key for key, _ in stored_rows] == sorted(
        key for key, _ in collect_rows(df) if key is not None
    ) + [None] * 5
    assert len({path.name.split("-")[1] for path in files}) == 8


def test_deduplication_uses_skew_join_when_duplicate_ids_cannot_be_broadcast(
    spark, tmp_path
):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "greatest(id DIV 2, 12500) AS eventid", "xxhash64(id) AS eventday"
    )
    events_df = save_parquet(df.to(FLAT_SCHEMA), str(tmp_path / "events"))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, large_table_conf):
        counts_df = (
            select_best_per_event(events_df)
            .groupBy("copy_count", "version_count")
            .count()
        )
        assert sorted(counts_df.collect()) == [(2, 2, 2499), (25_002, 25_002, 1)]
    assert re.search(
        r"SortMergeJoin\(skew=true\).*LeftSemi", get_physical_plan(counts_df)
    )


def test_skewed_partition_is_written_as_multiple_part_files(spark, tmp_path):
    columns = [
        "string(greatest(id % 6, 3)) AS file_name",
        "sha2(string(id), 256) AS line",
    ]
    lines_df = spark.range(0, 150_000, 1, 8).selectExpr(columns)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        write_parts(
            save_parquet(lines_df, str(tmp_path / "lines")),
            str(tmp_path / "raw"),
            "gzip",
        )
    assert len(list(tmp_path.glob("raw/file_name=3/part-*"))) >= 4


@pytest.mark.parametrize("probe_rows", [2, 3, 20, 1000])
def test_lower_bound_probe_size_does_not_change_ranking(spark, tmp_path, probe_rows):
    tones = [0.0, 0.0, 0.0, None, NAN, INF, *[-1.0] * 30, 5.0, -0.0]
    rows = [
        {"eventid": -i, "actor2code": str(i), "avgtone": tone}
        for i, tone in enumerate(tones)
    ]
    events_df = read_table(
        spark, write_data_folder(tmp_path, world_events=rows), "world_events"
    )
    ranked_df = highest_tones(events_df, 3, probe_rows).select(
        "tone_rank", "actor2code"
    )
    assert_rows_equal(ranked_df, [(1, "36"), (2, "37"), (3, "2")])
