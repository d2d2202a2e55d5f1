"""Plans for projecting, reshaping, profiling and sampling events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import profile, reshape
from tidings.operators.sampling import stratified_sample
from tidings.plans.common import resolve_output_folder, world_events
from tidings.sinks.parquet import save_parquet
from tidings.sources.data_folder import read_table

TONE_COLUMNS = ("Actor2Code", "Actor2Name", "Actor2CountryCode", "AvgTone")
NESTED_PATHS = (
    "EventId",
    "Actor1.Name",
    "Actor2.Name",
    "Actor2.CountryCode",
    "ActionGeo.Lat",
    "ActionGeo.Long",
)


def project_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TONE_COLUMNS
) -> DataFrame:
    """Select columns from the flat table by case-insensitive name."""
    return reshape.select_fields(world_events(spark, data_dir), columns)


def project_nested(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = NESTED_PATHS
) -> DataFrame:
    """Select actor and location fields from the nested table by dotted path, pruning all other struct fields."""
    return reshape.select_fields(read_table(spark, data_dir, "nested_events"), paths)


def nest_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the flat table's actor and location columns into structs."""
    return reshape.nest_events(world_events(spark, data_dir))


def flatten_nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the nested table to the flat schema, without placeholder (0, 0) coordinates."""
    return reshape.flatten_events(read_table(spark, data_dir, "nested_events"))


def typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date-typed columns for each event, and flag inconsistent calendar fields."""
    events_with_dates = reshape.with_dates(world_events(spark, data_dir))
    return events_with_dates.select(
        "eventid", "event_date", "added_date", "calendar_agrees"
    )


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build geospatial points for each event's Actor1, Actor2 and action locations."""
    events_with_points = reshape.with_points(world_events(spark, data_dir))
    return events_with_points.select(
        "eventid", "actor1_point", "actor2_point", "action_point"
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of the nested table, with its type and how often it holds the default value."""
    return profile.describe_fields(read_table(spark, data_dir, "nested_events"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, empty strings and distinct values of all 58 columns."""
    return profile.profile_columns(world_events(spark, data_dir))


def stratified_event_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Write a weighted, stratified sample of full event records, with the same sample size per year and class."""
    strata = ["eventyear", "quadclass"]
    sample = stratified_sample(world_events(spark, data_dir), strata, size, seed)
    return save_parquet(sample, resolve_output_folder(spark, output, "sample")).select(
        *strata,
        "draw_number",
        "stratum_size",
        "sample_weight",
        "eventid",
        "actor1code",
        "actor2code",
        "avgtone",
    )
