"""Compare each plan's output with its reference SQL query, where one exists."""

import pytest

from tests.builders import write_data_folder
from tests.compare import assert_matches_sql
from tidings.plans.expected import load_expected_sql, has_expected_sql
from tidings.plans.registry import PLANS
from tidings.session import session_settings

# Plans without reference SQL that return rows even for empty input, e.g. one per chunk, format, query or field.
EMPTY_INPUT_ROW_COUNTS = {
    "rebalance_load": 32,
    "format_size_report": 4,
    "benchmark_sql_queries": 3,
    "describe_schema": 57,
    "approx_distinct_actors": 1,
}


@pytest.mark.parametrize("name", [name for name in PLANS if has_expected_sql(name)])
def test_plan_matches_expected_sql(spark, any_dir, name):
    assert_matches_sql(PLANS[name](spark, any_dir), any_dir, load_expected_sql(name))


@pytest.mark.parametrize(
    "name", ["daily_feed_health", "stream_sliding_tone", "stream_conflict_alerts"]
)
def test_results_are_independent_of_session_time_zone(spark, awkward_dir, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            PLANS[name](spark, awkward_dir), awkward_dir, load_expected_sql(name)
        )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, tmp_path, name):
    empty_dir = write_data_folder(tmp_path)
    result_df = PLANS[name](spark, empty_dir)
    if has_expected_sql(name):
        assert_matches_sql(result_df, empty_dir, load_expected_sql(name))
    else:
        assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
