"""Tests for catalog tables: registration, caching, appends, inserts and query benchmarks."""

import math

import pytest
from pyspark.sql.functions import lit, raise_error, udf

from tests.builders import make_event_line, make_df, write_table
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_rows,
)
from tests.event_log import logged_events, get_task_metrics
from tidings import benchmark_statements, scratch_space
from tidings.plans import shapes, tables
from tidings.plans.common import world_events
from tidings.schema import NESTED_FIELDS
from tidings.tables.catalog import (
    TableExistsError,
    append_tables,
    append_to_table,
    cache_columns,
    create_table,
    cache_table_eagerly,
    insert_into,
    list_tables,
    register_table,
    release_cache,
    run_sql,
)


def test_register_table_replaces_existing_table_unless_guarded(spark):
    register_table(spark.range(3), "numbers", cache=True)
    with pytest.raises(TableExistsError):
        register_table(spark.range(5), "NUMBERS", guard=True)
    assert (spark.table("numbers").count(), list_tables(spark)["numbers"]) == (3, True)

    register_table(spark.range(5), "numbers")
    assert (spark.table("numbers").count(), list_tables(spark)["numbers"]) == (5, False)


@pytest.mark.parametrize("compressed", [True, False])
def test_cached_columns_are_read_from_memory_until_released(
    spark, awkward_dir, compressed
):
    events_df = world_events(spark, awkward_dir)
    cached_table = cache_columns(events_df, ["EventYear", "AvgTone"], "hot", compressed)
    assert cached_table.cached_rows == events_df.count()
    assert "Scan In-memory table hot" in get_physical_plan(
        spark.sql("SELECT avgtone FROM hot")
    )
    assert_rows_equal(
        cached_table.rows,
        [
            (row["eventyear"], row["avgtone"])
            for row in read_records(awkward_dir, "world_events")
        ],
    )

    release_cache(spark, "hot")
    assert "In-memory" not in get_physical_plan(spark.sql("SELECT avgtone FROM hot"))


def test_append_tables_unions_by_name_and_reads_from_cache(spark):
    old_df = register_table(
        make_df(spark, [(1, "a"), (1, "a")], "id int, name string"), "old", cache=True
    ).rows
    new_df = register_table(
        make_df(spark, [("b", 2, "x")], "name string, id int, url string"),
        "new",
        cache=True,
    ).rows
    union_df = append_tables(old_df, new_df)
    assert get_physical_plan(union_df).count("Scan In-memory table") == 2
    assert_rows_equal(union_df, [(1, "a", None), (1, "a", None), (2, "b", "x")])
    assert_rows_equal(
        append_tables(new_df, old_df).select(union_df.columns), collect_rows(union_df)
    )


def make_df_with_eval_counter(spark):
    """Return a ten-row DataFrame and an accumulator that counts row evaluations."""
    eval_counter = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: eval_counter.add(1) or value, "long")
    return spark.range(0, 10, 1, 2).select(counting_udf("id").alias("id")), eval_counter


def test_replacing_one_table_keeps_other_table_cached(spark):
    numbers_df = spark.range(7)
    register_table(numbers_df, "first", cache=True)
    register_table(numbers_df, "second")
    assert not list_tables(spark)["second"]
    register_table(spark.range(3), "second")
    assert list_tables(spark)["first"]


@pytest.mark.parametrize("cache", [True, False])
def test_append_under_same_name_reads_existing_rows_from_cache(spark, cache):
    numbers_df, eval_counter = make_df_with_eval_counter(spark)
    register_table(numbers_df, "ev", cache=True)
    register_table(append_tables(spark.table("ev"), spark.range(2)), "ev", cache)
    append_to_table("ev", spark.range(3))
    assert (spark.sql("SELECT sum(id) FROM ev").first()[0], eval_counter.value) == (
        45 + 1 + 3,
        10,
    )
    assert list_tables(spark)["ev"] == cache


def test_unreferenced_caches_are_released(spark):
    def count_internal_views():
        return spark.sql("SHOW VIEWS LIKE '_tidings_part_*'").count()

    register_table(spark.range(4), "ev", cache=True)
    append_to_table("ev", spark.range(3))
    assert count_internal_views() == 2 and not any(
        name.startswith("_") for name in list_tables(spark)
    )
    register_table(spark.range(1), "ev")
    assert count_internal_views() == 0


@pytest.mark.parametrize("cache", [True, False])
@pytest.mark.parametrize("released, other", [("base", "grown"), ("grown", "base")])
def test_releasing_one_table_keeps_other_table_cached(spark, cache, released, other):
    numbers_df, eval_counter = make_df_with_eval_counter(spark)
    register_table(register_table(numbers_df, "base", cache=True).rows, "grown", cache)
    append_to_table("grown", spark.range(0))
    release_cache(spark, released)
    assert (list_tables(spark)[released], list_tables(spark)[other]) == (False, True)
    assert (
        spark.sql(f"SELECT sum(id) FROM {other}").first()[0],
        eval_counter.value,
    ) == (45, 10)

    release_cache(spark, other)
    assert (
        spark.sql(f"SELECT sum(id) FROM {other}").first()[0],
        eval_counter.value,
    ) == (45, 20)


def test_repeated_appends_keep_plan_leaf_count_bounded(spark):
    numbers_df, eval_counter = make_df_with_eval_counter(spark)
    register_table(numbers_df, "ev", cache=True)
    with scratch_space(spark):
        for i in range(100):
            batch_df = spark.range(i, i + 1, 1, 1)
            append_to_table(
                "ev", batch_df.withColumn("late", lit("x")) if i == 50 else batch_df
            )

    query_execution = spark.table("ev")._jdf.queryExecution()
    assert (
        query_execution.analyzed().collectLeaves().size()
        == query_execution.optimizedPlan().collectLeaves().size()
        <= 10
    )
    assert_rows_equal(
        spark.sql("SELECT count(*), sum(id), count(late) FROM ev"),
        [(110, 45 + 4950, 1)],
    )
    assert (
        eval_counter.value,
        list_tables(spark)["ev"],
        spark.table("ev").columns,
    ) == (10, True, ["id", "late"])


def test_failed_append_leaves_table_unchanged(spark):
    register_table(spark.range(4), "ev", cache=True)
    with pytest.raises(Exception, match="lost"):
        append_to_table("ev", spark.range(1).filter(raise_error("lost").isNull()))
    assert (spark.table("ev").count(), spark.catalog.isCached("ev")) == (4, True)


def write_feed_folder(data_dir, events, files):
    """Write a data directory containing the events and a separate Parquet file for each daily file's lines."""
    write_table(f"{data_dir}/world_events.parquet", "world_events", events)
    for i, (name, lines) in enumerate(files.items()):
        rows = [{"file_name": name, "line": line} for line in lines]
        write_table(f"{data_dir}/daily_lines.parquet/{i}.parquet", "daily_lines", rows)
    return str(data_dir)


def test_each_batch_reads_only_its_own_lines(spark, tmp_path):
    files = {
        f"20140{month}01.csv": [make_event_line(quadclass=month)] * 1000
        for month in (1, 2, 3)
    }
    with logged_events(spark, tmp_path / "log") as events:
        tables.grow_cached_table(spark, write_feed_folder(tmp_path, [], files))
    assert (
        3000
        <= sum(
            task["Input Metrics"]["Records Read"] for task in get_task_metrics(events)
        )
        < 3100
    )


@pytest.mark.parametrize(
    "cutoffs, counts",
    [
        (["20140201", "20140301"], [2, 5, 6]),
        (["20140301", "20140201", "20140201"], [2, 2, 5, 6]),
    ],
)
def test_every_line_with_file_name_is_in_exactly_one_batch(
    spark, tmp_path, cutoffs, counts
):
    # Synthetic edge-case file names and malformed lines.
    line = make_event_line(eventid=1)
    files = {
        "": [""],
        "20140131.csv": [None],
        "20140201": [line, line, "cut"],
        "é.csv": [line],
        None: [line],
    }
    report_df = tables.grow_cached_table(
        spark, write_feed_folder(tmp_path, [], files), cutoffs
    )
    assert_rows_equal(
        report_df,
        [
            (stage, "event_table", None, count, None, True)
            for stage, count in enumerate(counts, 1)
        ],
    )


def test_table_unchanged_across_stages_is_aggregated_once(spark, tmp_path):
    base_rows = [{"eventid": 1, "quadclass": 1, "nummentions": 2}] * 2 + [{}]
    with logged_events(spark, tmp_path / "log") as events:
        report_df = tables.grow_cached_table(
            spark, write_feed_folder(tmp_path, base_rows, {"20140101.csv": []})
        )
    class_totals = [(1, 2, 4), (None, 1, None)]
    table_names = ["event_table", "base_table"]
    assert_rows_equal(
        report_df,
        [
            (stage, name, *totals, True)
            for stage in range(4)
            for name in table_names
            for totals in class_totals
        ],
    )

    def count_partial_sums(plan):
        return ("partial_sum(nummentions" in plan["simpleString"]) + sum(
            map(count_partial_sums, plan["children"])
        )

    executed_plans = [
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    assert sum(map(count_partial_sums, executed_plans)) == 4 + 1


def test_run_sql_binds_tables_and_parameters(spark):
    query = "SELECT count(*) FROM numbers WHERE id >= :least"
    result_df = run_sql(spark, query, {"numbers": spark.range(10)}, {"least": 7})
    assert_rows_equal(result_df, [(3,)])


def test_inserts_are_visible_in_cached_table(spark, tmp_path):
    create_table(
        spark, "growing", "id bigint, name string", str(tmp_path / "it's here")
    )
    assert cache_table_eagerly(spark, "growing") == 0
    insert_into("growing", make_df(spark, [("a", 1)], "name string, id bigint"))
    insert_into(
        "growing",
        make_df(spark, [(1, "a", "ignored")], "id bigint, name string, extra string"),
    )
    assert_rows_equal(spark.table("growing"), [(1, "a"), (1, "a")])
    assert spark.catalog.isCached("growing")


def test_insert_into_table_rerun_starts_from_empty_table(spark, awkward_dir, tmp_path):
    first_run_df = tables.insert_into_table(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        tables.insert_into_table(spark, awkward_dir, str(tmp_path)),
        collect_rows(first_run_df),
    )


def test_each_benchmark_iteration_recomputes_full_result(spark):
    eval_counter = spark.sparkContext.accumulator(0)

    def counted(value):
        eval_counter.add(1)
        return value % 3

    spark.udf.register("counted", counted, "long")
    query = "SELECT key, count(*) FROM (SELECT counted(id) AS key FROM range(0, 10, 1, 2)) GROUP BY key"
    [report] = benchmark_statements(spark, {"grouped": query}, iterations=3).collect()
    assert (
        report.query_name,
        report.query_text,
        report.iterations,
        report.result_rows,
    ) == ("grouped", query, 3, 3)
    assert "HashAggregate" in report.query_plan
    assert eval_counter.value == 30


def test_benchmarks_queries_on_cached_events(spark, awkward_dir):
    years = {row["eventyear"] for row in read_records(awkward_dir, "world_events")}
    report = collect_rows(tables.benchmark_sql_queries(spark, awkward_dir))
    assert_rows_equal(
        [row[:3] for row in report],
        [("count", 15, 1), ("top_tone", 15, 10), ("by_year", 15, len(years))],
    )
    assert all(
        0 < min_secs <= avg_secs <= max_secs < math.inf
        for *_, avg_secs, max_secs, min_secs in report
    )


def test_describe_schema_covers_every_nested_leaf_field(spark, any_dir):
    rows = read_records(any_dir, "nested_events")

    def get_field_value(row, field):
        return row[field.struct][field.member] if field.struct else row[field.name]

    expected = [
        (
            field.nested_path,
            field.position,
            "bigint" if field.name == "eventid" else field.nested_type.simpleString(),
            sum(get_field_value(row, field) in (None, "", 0) for row in rows),
        )
        for field in NESTED_FIELDS
    ]
    assert_rows_equal(shapes.describe_schema(spark, any_dir), expected)
