"""Tests for parsing tab-delimited lines into flat and nested rows. All lines, valid or malformed, are synthetic."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from tests.builders import INF, NAN, make_event_line, make_lines_df
from tests.compare import assert_rows_equal
from tidings import (
    FLAT_SCHEMA,
    JSON_SCHEMA,
    nested_schema,
    parse_delimited,
    parse_flat,
    parse_nested,
)
from tidings.functions import fields
from tidings.operators.reshape import flatten_events, nest_events
from tidings.schema import NUMERIC_FIELDS


def test_event_schema_has_58_fields_including_24_numeric():
    assert len(FLAT_SCHEMA) == len(JSON_SCHEMA) == 58
    assert len(NUMERIC_FIELDS) == 24
    assert JSON_SCHEMA.names[:6] == [
        "EventId",
        "Day",
        "MonthYear",
        "Year",
        "FractionDate",
        "Actor1Code",
    ]
    assert [
        JSON_SCHEMA.names.index(key)
        for key in ("Actor2Code", "AvgTone", "ActionGeo_Type")
    ] == [15, 34, 49]


def test_output_schemas_are_independent_of_input_data(spark):
    for lines in ([], [""], [make_event_line(eventid="1.5")]):
        lines_df = make_lines_df(spark, lines).select("line")
        assert parse_flat(lines_df).schema.simpleString() == FLAT_SCHEMA.simpleString()
        assert (
            parse_nested(lines_df).schema.simpleString()
            == nested_schema().simpleString()
        )


def test_parse_nested_matches_first_archive_events(spark):
    first_day = {
        "eventday": 19790101,
        "monthyear": 197901,
        "eventyear": 1979,
        "fractiondate": 1979.0027,
    }
    common = {**first_day, "isrootevent": 1, "numsources": 1}
    africa = {
        "actor2code": "AFR",
        "actor2name": "AFRICA",
        "actor2countrycode": "AFR",
        "nummentions": 9,
    }
    farmer = {
        "actor2code": "AGR",
        "actor2name": "FARMER",
        "actor2type1code": "AGR",
        "nummentions": 10,
    }
    nigeria = {
        "type": 1,
        "fullname": "Nigeria",
        "countrycode": "NI",
        "adm1code": "NI",
        "lat": 10.0,
        "long": 8.0,
    }
    farmer |= {
        f"{prefix}_{name}": value
        for prefix in ("actor2geo", "actiongeo")
        for name, value in nigeria.items()
    }

    def make_action(code, quadclass, goldstein_scale):
        codes = {"eventcode": code, "eventbasecode": code, "eventrootcode": code[:2]}
        return {**codes, "quadclass": quadclass, "goldsteinscale": goldstein_scale}

    lines = [
        make_event_line(
            eventid=0,
            **common,
            **africa,
            **make_action("040", 1, 1.0),
            numarticles=9,
            avgtone=5.5263157,
        ),
        make_event_line(
            eventid=1,
            **common,
            **farmer,
            **make_action("030", 1, 4.0),
            numarticles=10,
            avgtone=10.979228,
        ),
        make_event_line(
            eventid=2,
            **common,
            **farmer,
            **make_action("100", 3, -5.0),
            numarticles=10,
            avgtone=10.979228,
        ),
    ]
    nested_df = parse_nested(make_lines_df(spark, lines).select("line"))
    row_strings = [
        row[0] for row in nested_df.select(struct("*").cast("string")).collect()
    ]

    date_fields = "19790101, 197901, 1979, 1979.0027"
    empty_actor = "{, , , , , , , , , }"
    empty_geo = "{0, , , , 0.0, 0.0, 0}"
    nigeria_geo = "{1, Nigeria, NI, NI, 10.0, 8.0, 0}"
    assert sorted(row_strings) == [
        f"{{0, {date_fields}, {empty_actor}, {{AFR, AFRICA, AFR, , , , , , , }}, 1, 040, 040, 04, 1, 1.0, 9, 1, 9, 5.5263157,"
        f" {empty_geo}, {empty_geo}, {empty_geo}, 20130203}}",
        f"{{1, {date_fields}, {empty_actor}, {{AGR, FARMER, , , , , , AGR, , }}, 1, 030, 030, 03, 1, 4.0, 10, 1, 10, 10.979228,"
        f" {empty_geo}, {nigeria_geo}, {nigeria_geo}, 20130203}}",
        f"{{2, {date_fields}, {empty_actor}, {{AGR, FARMER, , , , , , AGR, , }}, 1, 100, 100, 10, 3, -5.0, 10, 1, 10, 10.979228,"
        f" {empty_geo}, {nigeria_geo}, {nigeria_geo}, 20130203}}",
    ]


def test_parse_delimited_handles_missing_extra_and_malformed_fields(spark):
    expected = {
        "1\ta\t2.5\tz": (1, "a", 2.5, "z"),
        "2\t\t\tz": (2, "", None, "z"),
        "3\ta\t\t": (3, "a", None, None),
        "4": (4, None, None, None),
        "5\ta\t1\tz\textra": (5, "a", 1.0, "z"),
        '6\t"q\t1\tz': (6, '"q', 1.0, "z"),
        "7\ta\tabc\tz": (7, "a", None, "z"),
        "8\ta\\b\t1\t z ": (8, "a\\b", 1.0, " z "),
        "9\ta\t1\t\textra": (9, "a", 1.0, ""),
        "\t\t": (None, None, None, None),
        "": (None, None, None, None),
    }
    parsed_df = parse_delimited(
        make_lines_df(spark, expected),
        "id bigint, name string, score double, tag string",
    )
    assert_rows_equal(
        parsed_df,
        [(line_id, *values) for line_id, values in enumerate(expected.values())],
    )


def test_blank_line_parses_to_nulls_when_first_column_is_string(spark):
    parsed_df = parse_delimited(
        make_lines_df(spark, ["", "\t", "\t1"]), "`odd name.` string, number int"
    )
    assert_rows_equal(parsed_df, [(0, None, None), (1, None, None), (2, "", 1)])


def test_parse_delimited_rejects_unsupported_column_types(spark):
    with pytest.raises(ValueError, match="string or a number"):
        parse_delimited(make_lines_df(spark, []), "day date")


def test_numeric_formats_in_nested_and_flat_parsers(spark):
    # Input string -> (nested integer, nested float, flat integer, flat double).
    expected = {
        "": (0, 0.0, None, None),
        "-7": (-7, -7.0, -7, -7.0),
        "040": (40, 40.0, 40, 40.0),
        "+1": (1, 1.0, 1, 1.0),
        " 1": (0, 1.0, 1, 1.0),
        "1.5": (0, 1.5, None, 1.5),
        ".5": (0, 0.5, None, 0.5),
        "1e3": (0, 1000.0, None, 1000.0),
        "1.5f": (0, 1.5, None, 1.5),
        "abc": (0, 0.0, None, None),
        "NaN": (0, NAN, None, NAN),
        "nan": (0, 0.0, None, NAN),
        "inf": (0, 0.0, None, INF),
        "-Infinity": (0, -INF, None, -INF),
        "0x1p3": (0, 0.0, None, None),
        "٣": (0, 0.0, None, None),
        "2147483648": (0, 2147483648.0, 2147483648, 2147483648.0),
        "9223372036854775808": (0, 2.0**63, None, 2.0**63),
    }
    df = make_lines_df(
        spark, [make_event_line(nummentions=text, avgtone=text) for text in expected]
    )
    nested_df, flat_df = (
        parse(df).select("line_id", "nummentions", "avgtone")
        for parse in (parse_nested, parse_flat)
    )
    assert_rows_equal(
        nested_df,
        [(line_id, *values[:2]) for line_id, values in enumerate(expected.values())],
    )
    assert_rows_equal(
        flat_df,
        [(line_id, *values[2:]) for line_id, values in enumerate(expected.values())],
    )


def test_isrootevent_is_truncated_to_signed_byte(spark):
    expected = {
        1: 1,
        127: 127,
        128: -128,
        255: -1,
        256: 0,
        300: 44,
        -129: 127,
        2**31: 0,
    }
    nested_df = parse_nested(
        make_lines_df(spark, [make_event_line(isrootevent=value) for value in expected])
    )
    assert_rows_equal(
        nested_df.select("line_id", "isrootevent"), enumerate(expected.values())
    )


def test_nest_and_flatten_round_trip_fully_populated_event(spark):
    values = {
        field.name: (
            f"text {position}" if field.dataType.typeName() == "string" else position
        )
        for position, field in enumerate(FLAT_SCHEMA.fields[:57])
    }
    flat_df = parse_flat(
        make_lines_df(spark, [make_event_line(**values)]).select("line")
    )
    assert_rows_equal(flatten_events(nest_events(flat_df)), [(*values.values(), None)])


_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="\t\r\n"))
_RECORD = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    _TEXT,
    st.none() | st.floats(),
    _TEXT.filter(bool),
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(_RECORD, min_size=5, max_size=40))
def test_parse_delimited_round_trips_arbitrary_records(spark, records):
    lines = [
        "\t".join("" if value is None else str(value) for value in record)
        for record in records
    ]
    parsed_df = parse_delimited(
        make_lines_df(spark, lines), "id bigint, name string, score double, tag string"
    )
    assert_rows_equal(
        parsed_df, [(line_id, *record) for line_id, record in enumerate(records)]
    )


def test_numeric_fast_path_matches_regex_parsing(spark):
    tokens = [*"07-+./ exXpf\x00\x1f\x7f٣", "NaN", "inf", "9" * 19]
    inputs = [
        "".join(combination)
        for length in range(5)
        for combination in itertools.product(tokens, repeat=length)
    ]
    lines_df = make_lines_df(
        spark, [*inputs, "0x1p3", "-0X1P3", "0x.8p-1"]
    ).repartition(8)
    cast_rules = [
        (
            fields.value_or_null("line", LongType()),
            fields._FLAT_INTEGER,
            "bigint",
            "NULL",
        ),
        (
            fields.value_or_null("line", DoubleType()),
            fields._FLAT_DECIMAL,
            "double",
            "NULL",
        ),
        (fields.value_or_default("line", IntegerType()), fields._INTEGER, "int", "0"),
        (
            fields.value_or_default("line", FloatType()),
            fields._NESTED_DECIMAL,
            "float",
            "0F",
        ),
    ]
    equality_checks = [
        rf"{cast_expr} <=> coalesce(try_cast(if(line RLIKE r'\A{pattern}\z', line, NULL) AS {sql_type}), {default})"
        for cast_expr, pattern, sql_type, default in cast_rules
    ]
    assert lines_df.filter(f"NOT ({' AND '.join(equality_checks)})").collect() == []
