"""Test data builders. All data is synthetic, including the deliberately malformed lines and archives."""

import gzip
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidings.schema import EVENT_COLUMNS, FIELDS, FLAT_SCHEMA, as_schema
from tidings.sources.data_folder import SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2014, 1, 1, tzinfo=UTC)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = as_schema(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_events_df(spark, rows):
    return make_df(spark, rows, FLAT_SCHEMA)


def make_lines_df(spark, lines):
    return make_df(spark, list(enumerate(lines)), "line_id bigint, line string")


def make_event_line(**values):
    """Build a tab-separated line of 57 fields, or 58 with a source URL.

    Unspecified fields are empty, except ``dateadded``, which has a default.
    """
    values = {"dateadded": "20130203", **values}
    num_fields = 58 if values.get("sourceurl") else 57
    return "\t".join(
        "" if values.get(name) is None else str(values[name])
        for name in EVENT_COLUMNS[:num_fields]
    )


def write_files(folder, files):
    """Write lists of lines as plain or gzip files, by extension. Return the folder path in the form loaders expect."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        data = "".join(line + "\n" for line in lines).encode()
        Path(folder, name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return f"{folder}/"


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_table(path, table, rows):
    """Write dict rows to a single Parquet file using the schema of the named data folder table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(as_schema(SCHEMAS[table]))), path
    )


def write_data_folder(folder, **tables):
    """Write a data folder and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


# Low-cardinality value pools, so that keys collide. The first value of each is the hot key.
_COUNTRIES = ["AAA", "BBB", "CCC", "DDD", "EEE", "aaa", "AAA ", "ÅÅÅ", ""]
_NAMES = [
    "HUB",
    "hub",
    " HUB",
    'SAY "NO"',
    "BACK\\SLASH",
    "ÉTAT",
    "\U0001f3f3",
    "￮",
    "A,B",
    "Z",
    "",
]
_EDGE_CASE_DATES = [
    0,
    -20050101,
    19790230,
    20051301,
    20050100,
    19000229,
    20000229,
    15821010,
    9991231,
    200501011,
]
_TONES = [1.5, -1.5, 0.0, -0.0, 27.0, -31.0, 0.1, NAN, INF, -INF]
_POINTS = [
    (10.2, 179.9),
    (10.2, -179.9),
    (90, 180),
    (-90, -180),
    (89.7, 3),
    (0, 0),
    (-0.5, -0.5),
    (91, 0),
    (0, 181),
    (NAN, 0),
]
_ADDRESSES = [
    "http://www.a.example/1",
    "HTTPS://WWW.A.Example:8/2",
    "http://www.www.b.example?x",
    "http://É.example#",
    "http://www./",
    "ftp://a.example",
    "not an address",
    "",
]
_BAD_NUMBERS = [
    "n/a",
    "4.5",
    " 7",
    "7 ",
    "+3",
    "-0",
    "1e3",
    "2.5f",
    "1D",
    "KV",
    "2147483648",
    "9" * 20,
    "0x1p3",
    "nan",
    "NaN",
    "-NaN",
    "-Infinity",
    "+inf",
    ".",
    "1.",
    "\x0b1",
    "٣",
    "300",
    " ",
]
_FILE_NAMES = [
    "2005.csv.gz",
    "2005.csv",
    "1979.csv.gz",
    "200601.csv.gz",
    "20051.csv",
    "1978.csv",
    "_o d:100%=[1].gz",
]
_OUTLET_LINES = [
    "1\ta.example\tBBB\t1.5\t",
    "2\ta.example\tAAA",
    "3\ta.example\t\t1\tnote",
    "x\twww.b.example\t\t",
    "\t\t",
    "",
]
_RUN_ROWS = [
    ("a", 1, 1.0),
    ("a", 2, NAN),
    ("a", 3, 2.5),
    ("A", 1, None),
    ("a ", 2, INF),
    ("", 1, 3.0),
    ("", 2, 0.0),
]
_COUNTRY_COLUMNS = [
    "actor_country",
    "geo_country",
    "region_name",
    "capital_lat",
    "capital_long",
]


def make_edge_case_events(count, seed):
    """Generate events with skewed keys, duplicates, nulls in any column, and edge-case field values."""
    rng = random.Random(seed)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.33 else rng.choice(values)

    rows = []
    while len(rows) < count:
        year = rng.choice([2004, 2005, 2005, 2007, 2010, 2012, 2013])
        day = datetime(year, 1, 1) + timedelta(rng.randrange(75))
        root_code = pick_skewed(["19", "04", "4", "01", ""])
        row = {field.name: 1 if field.is_number else "" for field in FIELDS}
        row |= {
            "eventid": pick_skewed([7, 2**40, *range(count // 2)]),
            "eventday": (
                int(f"{day:%Y%m%d}")
                if rng.random() < 0.9
                else rng.choice(_EDGE_CASE_DATES)
            ),
            "monthyear": int(f"{day:%Y%m}") + (rng.random() < 0.1),
            "eventyear": (
                day.year if rng.random() < 0.95 else rng.choice([0, -1, 2**33])
            ),
            "isrootevent": pick_skewed([1, 0, 300, -129, 2**31]),
            "eventrootcode": root_code,
            "eventbasecode": root_code + rng.choice("01"),
            "eventcode": root_code + pick_skewed(["0", "1", "11"]),
            "quadclass": pick_skewed([4, 3, 2, 1, 1, 9]),
            "goldsteinscale": pick_skewed([-10.0, 3.4, 0.0, NAN]),
            "nummentions": pick_skewed([10, 0, -1, 3, 2**35]),
            "avgtone": (
                pick_skewed(_TONES) if rng.random() < 0.5 else round(rng.gauss(0, 5), 3)
            ),
            "dateadded": pick_skewed(
                ["20140102", "20050115", " 20140102", "2014010", "20140230", "٢٠١٤٠١٠٢"]
            ),
            "sourceurl": pick_skewed(_ADDRESSES),
        }
        for actor in ("actor1", "actor2"):
            row |= {
                f"{actor}code": pick_skewed(_NAMES),
                f"{actor}name": pick_skewed(_NAMES),
                f"{actor}countrycode": pick_skewed(_COUNTRIES),
            }
            row |= {
                f"{actor}type{number}code": pick_skewed(["GOV", "MIL", "", ""])
                for number in (1, 2, 3)
            }
        for geo in ("actor1geo", "actor2geo", "actiongeo"):
            lat, lon = pick_skewed(_POINTS)
            row |= {
                f"{geo}_lat": float(lat),
                f"{geo}_long": float(lon),
                f"{geo}_type": pick_skewed([1, 0]),
            }
            row |= {
                f"{geo}_countrycode": pick_skewed(["AA", "BB", "aa", ""]),
                f"{geo}_fullname": pick_skewed(_NAMES),
            }
        row = {
            name: None if rng.random() < 0.05 else value for name, value in row.items()
        }
        rows += [row if rng.random() < 0.98 else {}] * rng.choice([1, 1, 1, 2])
    return rows


def make_edge_case_lines(count, seed):
    """Generate event lines, about a third of them truncated, too wide, shifted, blank or with malformed numbers."""
    rng = random.Random(seed)
    numeric_positions = [field.position for field in FIELDS if field.is_number]
    lines = []
    for row in make_edge_case_events(count, seed):
        fields = make_event_line(**row).split("\t")
        corruption_type = rng.randrange(18)
        if corruption_type < 3:
            fields[rng.choice(numeric_positions)] = rng.choice(_BAD_NUMBERS)
        elif corruption_type == 3:
            fields = fields[: rng.randrange(57)]
        elif corruption_type == 4:
            fields += rng.choice([["", ""], ["x", "y", "z"]])
        elif corruption_type == 5:
            fields = rng.choice(
                [[""], [""] * 57, [field.key for field in FIELDS], ["", *fields]]
            )
        lines += ["\t".join(fields)] * rng.choice([1, 1, 1, 2])
    return lines


def make_edge_case_json_lines():
    return [
        '{"EventId":1,"Actor1Name":"a \\"b\\" \\\\ \\u00e9","AvgTone":2,"Mood":true}',
        ' {"EventId":9223372036854775807,"Actor1Name":null,"AvgTone":-1.5e3} ',
        '{"EventId":"first","EventId":2,"Only":null}',
        '{"EventId":3,"EventId":null,"eventid":"other key"}',
        '{"Day":1.0}',
        '{"Day":1e3}',
        '{"Year":"1979"}',
        '{"Actor1Code":5}',
        '{"Actor2Code":"","Mixed":""}',
        '{"Mixed":1,"a.b":2,"`":false,"":1,"_corrupt_record":"x"}',
        '{"GoldsteinScale":"NaN"}',
        "{}",
        "{}",
        "",
        " ",
        "null",
        "7",
        '[{"EventId":4}]',
        '{"EventId":5} trailing',
        '{"EventId":5},0] trailing',
        '{"EventId":5}{"EventId":6}',
        '{"EventId":040}',
        '{"EventId":+4}',
        '{"AvgTone":NaN}',
        "{'EventId':5}",
        '{"Actor1Name":"raw "quote""}',
        '{"Actor1Name":"raw\\qbackslash"}',
        '{"Actor1Name":"raw\ttab"}',
        '{"EventId":5,',
        '{"EventId":5,}',
    ]


def write_edge_case_data_folder(folder):
    """Write a data folder of small tables that cover the edge cases each table can contain."""
    rng = random.Random(0)
    lines = make_edge_case_lines(500, 1)
    feed_lines = make_edge_case_lines(400, 2)

    def make_timestamp(days, hours):
        return BASE_TIMESTAMP + timedelta(days=days, hours=hours)

    def to_nested_row(row):
        nested_row = {}
        for field in FIELDS[:-1]:
            value = row.get(field.name)
            value = value if value is not None else 0 if field.is_number else ""
            if isinstance(value, int) and field.name != "eventid":
                value %= 100
            (nested_row.setdefault(field.struct, {}) if field.struct else nested_row)[
                field.member or field.name
            ] = value
        return nested_row

    return write_data_folder(
        folder,
        world_events=make_edge_case_events(900, 3),
        nested_events=[to_nested_row(row) for row in make_edge_case_events(200, 4)],
        event_updates=[
            {
                **row,
                "update_id": i * 7919 % 1000,
                "received_at": make_timestamp(0, 6 * rng.randrange(5)),
            }
            for i, row in enumerate(make_edge_case_events(300, 5))
        ],
        event_lines=[
            {"line_id": -i, "file_name": rng.choice(_FILE_NAMES), "line": line}
            for i, line in enumerate(lines)
        ],
        daily_lines=[
            {
                "line_id": i,
                "file_name": rng.choice(
                    ["20140101.csv", "20140214.csv", "20140215.csv", "late file.csv.gz"]
                ),
                "arrived_at": make_timestamp(
                    rng.choice([-1, 0, 6, 7, 30, 31]), 3 * rng.randrange(8)
                ),
                "line": line,
            }
            for i, line in enumerate(feed_lines)
        ],
        event_json=[
            {"line_id": i, "line": line}
            for i, line in enumerate(make_edge_case_json_lines())
        ],
        event_archives=[
            {
                "archive_id": 1,
                "archive_name": "2005_1.zip",
                "content": make_zip_bytes({"a.csv": "\n".join(lines[:50])}),
            },
            {
                "archive_id": 2,
                "archive_name": "2005_1.zip",
                "content": make_zip_bytes({"a.csv": "\r\n".join(lines[40:90])}),
            },
            {"archive_id": 3, "archive_name": "200601_1.zip", "content": b""},
            {
                "archive_id": 4,
                "archive_name": "_no period/1?.zip",
                "content": make_zip_bytes({"a.csv": lines[0] + "\n\n"}),
            },
            {
                "archive_id": 5,
                "archive_name": "2013",
                "content": make_zip_bytes({"a.csv": lines[1]}),
            },
        ],
        outlet_lines=[
            {"line_id": i, "line": line} for i, line in enumerate(_OUTLET_LINES)
        ],
        query_runs=[
            dict(
                run_id=i,
                query_text=text,
                iteration=iteration,
                started_at=BASE_TIMESTAMP,
                elapsed_secs=seconds,
            )
            for i, (text, iteration, seconds) in enumerate(_RUN_ROWS)
        ],
        event_codes=[
            {"eventcode": code, "code_label": json.dumps(code)}
            for code in ("19", "190", "04", "0411", "")
        ],
        country_codes=[
            dict(zip(_COUNTRY_COLUMNS, row), country_name="Name")
            for row in [
                ("AAA", "AA", "West", 10.0, -179.8),
                ("BBB", "AA", "West", 89.6, -170.0),
                ("CCC", None, "East", None, 3.0),
                ("DDD", "DD", "East", 0.0, 0.0),
                ("ÅÅÅ", "", "", -89.5, 0.0),
            ]
        ],
    )
