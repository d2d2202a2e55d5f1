"""Tests for reading and writing JSON Lines, checked against Python's JSON parser. The lines built here are synthetic."""

import json
import math
from collections import Counter, defaultdict

from tests.builders import make_edge_case_json_lines, make_lines_df
from tests.compare import assert_rows_equal, connect_duckdb, read_records, collect_rows
from tidings import (
    JSON_SCHEMA,
    load_json_table,
    profile_keys,
    record_value,
    store_json_table,
)
from tidings.plans import loading
from tidings.plans.expected import substitute_fragments
from tidings.sinks.jsonl import to_json_lines
from tidings.sources.jsonl import infer_table, parse_json

EDGE_CASE_RECORDS = [
    '{"n":1,"N":"other","it\'s \\"?\\"":3,"list":[1,null],"big":123456789012345678901234567890}',
    '{"n":1.5,"text":"\\uffee","list":[],"inner":{"x":1}}',
    '{"n":"1","text":"\\ud83d\\ude00","list":null,"inner":{}}',
]


def parse_strict_json_object(line):
    """Parse the line into a dict, or return None if it is not a single valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind_of(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "bigint"
    return "double" if isinstance(value, (int, float)) else "string"


def test_converts_each_line_to_one_object_with_only_present_fields(
    spark, any_dir, tmp_path
):
    json_rows = collect_rows(
        loading.convert_to_jsonl(spark, any_dir, str(tmp_path / "json"))
    )
    query = "SELECT line_id, len(fields), $flat_columns FROM (SELECT line_id, $fields FROM event_lines)"
    parsed = {
        row[0]: row[2 : 2 + (row[1] or 0)]
        for row in connect_duckdb(any_dir).sql(substitute_fragments(query)).fetchall()
    }

    assert sorted(row[0] for row in json_rows) == sorted(parsed)
    for line_id, json_line, member_count, null_count in json_rows:
        values = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in parsed[line_id]
        ]
        assert list(parse_strict_json_object(json_line).items()) == list(
            zip(JSON_SCHEMA.names, values)
        )
        assert (member_count, null_count) == (len(values), values.count(None))
    written_lines = [
        line
        for path in (tmp_path / "json").glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert Counter(written_lines) == Counter(row[1].encode() for row in json_rows)


def test_conversion_with_custom_schema(spark):
    lines_df = make_lines_df(spark, ['a"\\\t1\tinf', "\tx", ""])
    json_df = to_json_lines(lines_df, '`é "name"` string, count int, `score.` float')
    expected = [
        (0, r'{"é \"name\"":"a\"\\","count":1,"score.":null}', 3, 1),
        (1, r'{"é \"name\"":"","count":null}', 2, 1),
        (2, "{}", 0, 0),
    ]
    assert_rows_equal(json_df, expected)


def test_inferred_columns(spark, any_dir):
    values = defaultdict(list)
    for row in read_records(any_dir, "event_json"):
        for key, value in (parse_strict_json_object(row["line"]) or {}).items():
            values[key] += [] if value is None else [value]

    def resolve_column_type(types):
        return (
            types.pop()
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )

    expected = [
        (
            key,
            position,
            resolve_column_type(set(map(kind_of, values[key]))),
            len(values[key]),
        )
        for position, key in enumerate(sorted(values), 1)
    ]
    assert_rows_equal(loading.scan_jsonl_inferred(spark, any_dir), expected)


def test_inferred_table_is_queryable_with_sql(spark, tmp_path):
    lines = [
        '{"id":1,"score":2,"tag":1}',
        '{"id":2,"score":2.5,"tag":"x","new":true}',
        "cut {",
        "{}",
    ]
    (tmp_path / "data.json").write_text("\n".join(lines))
    load_json_table(spark, str(tmp_path), "inferred")
    df = spark.sql("SELECT * FROM inferred")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,new:boolean,score:double,tag:string>"
    )
    assert_rows_equal(
        df, [(1, None, 2.0, "1"), (2, True, 2.5, "x"), (None, None, None, None)]
    )


def test_loads_lines_matching_schema_and_quarantines_the_rest(spark, any_dir, tmp_path):
    types = {field.name: field.dataType.simpleString() for field in JSON_SCHEMA}

    def matches_schema(key, value):
        if key not in types or value is None:
            return True
        if types[key] == "string":
            return isinstance(value, str)
        return kind_of(value) in ("bigint", types[key])

    def cast_value(key, value):
        return float(value) if value is not None and types[key] == "double" else value

    valid_rows, invalid_rows = [], []
    for row in read_records(any_dir, "event_json"):
        record = parse_strict_json_object(row["line"])
        if record is not None and all(
            matches_schema(key, value) for key, value in record.items()
        ):
            valid_rows.append(
                (row["line_id"], *(cast_value(key, record.get(key)) for key in types))
            )
        else:
            invalid_rows.append((row["line_id"], row["line"]))

    assert_rows_equal(
        loading.load_jsonl_events(spark, any_dir, str(tmp_path / "out")), valid_rows
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out")).filter(
        "outcome = 'quarantine'"
    )
    assert_rows_equal(quarantine_df.select("line_id", "line"), invalid_rows)


def test_value_with_nested_duplicate_key_is_not_treated_as_missing(spark):
    lines = ['{"EventId":{"x":1,"x":2}}', '{"Actor1Code":{"x":1,"x":2},"EventId":5}']
    lines += ['{"Other":{"x":1,"x":2},"EventId":5}']
    parsed_df = parse_json(make_lines_df(spark, lines), JSON_SCHEMA)
    assert_rows_equal(
        parsed_df.select("line_id", "is_good"), [(0, False), (1, False), (2, True)]
    )


def test_infers_all_top_level_keys_despite_nested_duplicate_key(spark):
    lines = [
        '{"a":1,"b":{"x":1,"x":2}}',
        '{"a":2}',
        '{"c":[{"}\\"":1,"}\\"":[]}],"a":3,"d":"[{"}',
    ]
    expected = [
        ("a", 1, "bigint", 3),
        ("b", 2, "string", 1),
        ("c", 3, "string", 1),
        ("d", 4, "string", 1),
    ]
    assert_rows_equal(infer_table(make_lines_df(spark, lines)).columns, expected)


def test_reports_and_loads_all_keys_at_high_cardinality(spark):
    lines = [json.dumps({"id": i, f"key{i:05d}": i}) for i in range(10_000)]
    table = infer_table(make_lines_df(spark, [*lines, "cut {"]), columns=["id"])
    assert table.columns.agg({"*": "count", "column_position": "max"}).first() == (
        10_001,
        10_001,
    )
    assert (
        table.rows.dtypes == [("id", "bigint"), ("record", "variant")]
        and table.rows.count() == 10_000
    )
    value_columns = [record_value(key, "bigint") for key in ("key00000", "key00007")]
    assert_rows_equal(table.rows.filter("id = 7").select(value_columns), [(None, 7)])


def test_layout_stays_wide_regardless_of_key_count(spark):
    record = {f"k{i:04d}": i for i in range(1001)}
    df = infer_table(make_lines_df(spark, [json.dumps(record)])).rows
    assert df.dtypes == [(key, "bigint") for key in record]
    assert_rows_equal(df.select("k1000"), [(1000,)])


def test_wide_and_variant_layouts_return_every_key_with_its_inferred_type(spark):
    lines_df = make_lines_df(spark, [*make_edge_case_json_lines(), *EDGE_CASE_RECORDS])
    wide_table = infer_table(lines_df)
    variant_table = infer_table(lines_df, columns=[])
    inferred_columns = sorted(
        variant_table.columns.select("column_name", "data_type").collect()
    )
    extracted_df = variant_table.rows.select(
        [record_value(key, data_type) for key, data_type in inferred_columns]
    )
    assert [data_type for _, data_type in extracted_df.dtypes] == [
        data_type for _, data_type in inferred_columns
    ]
    assert_rows_equal(
        [tuple(row) for row in extracted_df.collect()], wide_table.rows.collect()
    )


def reference_profile(lines):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
    }
    grouped_values = defaultdict(list)
    for line in lines:
        for key, value in (parse_strict_json_object(line) or {}).items():
            grouped_values[key, json_types.get(type(value), "object")].append(value)
    for (key, json_type), values in grouped_values.items():
        numeric_range = (
            (float(min(values)), float(max(values)))
            if json_type == "number"
            else (None, None)
        )
        yield key, json_type, len(values), *numeric_range, *(
            (min(values), max(values)) if json_type == "string" else (None, None)
        )


def test_stored_records_preserve_json_types_and_invalid_lines_are_quarantined(
    spark, any_dir, tmp_path
):
    lines = {row["line_id"]: row["line"] for row in read_records(any_dir, "event_json")}
    assert_rows_equal(
        loading.store_json_records(spark, any_dir, str(tmp_path / "out")),
        reference_profile(lines.values()),
    )
    assert spark.table("json_records").dtypes == [
        ("line_id", "bigint"),
        ("record", "variant"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out")).filter(
        "outcome = 'quarantine'"
    )
    assert_rows_equal(
        quarantine_df.select("line_id", "line"),
        [row for row in lines.items() if parse_strict_json_object(row[1]) is None],
    )


def test_record_value_reads_any_key_without_coercion(spark, tmp_path):
    saved_df = store_json_table(
        make_lines_df(spark, EDGE_CASE_RECORDS), str(tmp_path / "out"), "odd_records"
    ).clean
    assert_rows_equal(profile_keys(saved_df), reference_profile(EDGE_CASE_RECORDS))
    value_columns = [
        record_value("n", data_type)
        for data_type in ("bigint", "double", "boolean", "string")
    ]
    expected = [
        (1, 1.0, None, "1", 3),
        (None, 1.5, None, "1.5", None),
        (None, None, None, "1", None),
    ]
    assert_rows_equal(
        saved_df.select(*value_columns, record_value('it\'s "?"', "bigint")), expected
    )
