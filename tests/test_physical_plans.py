"""Physical plan tests: column and partition pruning, predicate pushdown, minimal shuffles and no Python UDFs."""

import inspect
import re

import pytest

from tests.builders import make_lines_df
from tests.compare import get_physical_plan
from tidings import parse_flat, parse_nested
from tidings.plans import loading, reports, shapes, upkeep
from tidings.plans.registry import PLANS
from tidings.session import session_settings

REPORTS = [
    name for name, plan in PLANS.items() if inspect.getmodule(plan) in (reports, shapes)
]


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with session_settings(spark, settings):
        yield


def get_scan_schema(df):
    return re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, awkward_dir, name):
    plan = get_physical_plan(PLANS[name](spark, awkward_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("parse", [parse_flat, parse_nested])
def test_line_is_split_once_despite_downstream_filters(spark, parse):
    df = parse(make_lines_df(spark, ["1"]).repartition(2)).where(
        "eventyear > 2000 AND quadclass = 4 AND avgtone < 0"
    )
    assert get_physical_plan(df).count("split(") == 1


def test_only_selected_columns_are_cast(spark):
    df = parse_flat(make_lines_df(spark, ["1"]).repartition(2)).select(
        "avgtone", "actor2name"
    )
    assert get_physical_plan(df).count("try_cast") == 1


def test_top_tone_uses_single_pruned_scan_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(reports.top_tone(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [5]


def test_group_events_uses_partial_aggregation_and_single_shuffle(spark, data_dir):
    df = reports.group_events(spark, data_dir)
    assert get_physical_plan(df).count(
        "Exchange"
    ) == 1 and "partial_count" in get_physical_plan(df)
    assert (
        get_scan_schema(df)
        == "eventyear:bigint,eventrootcode:string,nummentions:bigint,avgtone:double"
    )


def test_tone_extremes_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(reports.tone_extremes_per_country(spark, data_dir)),
    )


def test_nested_projection_prunes_schema_to_leaf_field(spark, data_dir):
    assert (
        get_scan_schema(shapes.project_nested(spark, data_dir, ["Actor2.Name"]))
        == "actor2:struct<name:string>"
    )


def test_parquet_scan_uses_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_physical_plan(upkeep.scan_parquet(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^]]*eventyear#\d+L >= 2010", plan)
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(quadclass,4\), GreaterThanOrEqual\(nummentions,10\)",
        plan,
    )
    assert "sourceurl" not in plan


def test_convert_to_jsonl_result_does_not_reparse_raw_lines(spark, awkward_dir):
    assert "split(" not in get_physical_plan(
        loading.convert_to_jsonl(spark, awkward_dir)
    )
