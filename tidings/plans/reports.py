"""Reports on actions, tone, countries, conflict, actors, locations and news coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.analytics import actors, conflict, countries, news, overview, places, tone
from tidings.plans.common import resolve_output_folder, world_events
from tidings.sinks.parquet import save_parquet
from tidings.sources.data_folder import read_table
from tidings.sources.delimited import parse_delimited
from tidings.sources.events import parse_flat


def group_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, mentions and mean tone by year and action type."""
    return overview.totals_by(
        world_events(spark, data_dir), ["eventyear", "eventrootcode"]
    )


def event_code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals along the action code hierarchy, with labels from the lookup table."""
    return overview.code_rollup(
        world_events(spark, data_dir), read_table(spark, data_dir, "event_codes")
    )


def region_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four action classes by the acting country's region and year."""
    return overview.classes_by_region(
        world_events(spark, data_dir), read_table(spark, data_dir, "country_codes")
    )


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find action and country codes that appear in events but are missing from the lookup tables."""
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("event_codes", "country_codes")
    )
    return overview.find_unmatched_codes(world_events(spark, data_dir), *lookup_tables)


def top_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Actor2 for each of the ten events with the highest tone."""
    return tone.highest_tones(world_events(spark, data_dir), probe_rows=4096)


def tone_extremes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three events by tone for each country."""
    return tone.extremes_per_country(world_events(spark, data_dir))


def tone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tone percentiles for each action type."""
    return tone.percentiles_per_action(world_events(spark, data_dir))


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of tone for each country."""
    return tone.quantiles_per_country(world_events(spark, data_dir))


def tone_impact_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between event tone and impact score."""
    return tone.impact_correlation(world_events(spark, data_dir))


def country_month_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a gap-filled country-month panel for time-series analysis."""
    return save_parquet(
        countries.month_panel(world_events(spark, data_dir)),
        resolve_output_folder(spark, output, "panel"),
    )


def country_attention_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of all events over a trailing 30-day window."""
    return countries.rolling_event_share(world_events(spark, data_dir))


def country_pair_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yearly interactions for each directed country pair, with the year-over-year change."""
    return countries.pair_trends(world_events(spark, data_dir))


def country_triad_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize friendly and hostile country triads per year."""
    return countries.triad_balance(world_events(spark, data_dir))


def conflict_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which conflict in a country spiked far above its trailing one-year baseline."""
    return conflict.detect_spikes(world_events(spark, data_dir))


def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each country's days of material conflict into episodes with a start, an end and a peak."""
    return conflict.sessionize_episodes(world_events(spark, data_dir))


def conflict_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly a country retaliates after another's hostile action."""
    return conflict.summarize_responses(world_events(spark, data_dir))


def top_actors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently involved actors for each year."""
    return actors.top_actors_by_year(world_events(spark, data_dir))


def actor_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of actors, with each code's most common name and active period."""
    return save_parquet(
        actors.build_actor_directory(world_events(spark, data_dir)),
        resolve_output_folder(spark, output, "actors"),
    )


def actor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and churned actors for each year."""
    return actors.yearly_turnover(world_events(spark, data_dir))


def actor_role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interactions and hostility by source and target role, using the nested table."""
    return actors.role_matrix(read_table(spark, data_dir, "nested_events"))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actor and location counts per year and for the whole archive."""
    return actors.estimate_distinct_counts(world_events(spark, data_dir))


def heavy_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor pairs that account for at least 0.1% of all events."""
    return actors.find_frequent_pairs(world_events(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per year and one-degree grid cell, for heat maps."""
    return places.grid_density(world_events(spark, data_dir))


def events_near_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events within 100 km of each capital."""
    return places.count_events_near_capitals(
        world_events(spark, data_dir), read_table(spark, data_dir, "country_codes")
    )


def actor_reach_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distance from the initiating actor's location to the action location, by action type."""
    return places.distance_per_action(world_events(spark, data_dir))


def conflict_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster half-degree grid cells with a high density of material conflict into hotspots of arbitrary shape."""
    return places.conflict_hotspots(world_events(spark, data_dir))


def source_host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events by the news site that reported them, with the site's home country."""
    outlets = parse_delimited(
        read_table(spark, data_dir, "outlet_lines"), news.OUTLET_SCHEMA
    )
    return news.host_summary(world_events(spark, data_dir), outlets)


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-reported events and measure their lag for each collection date in the daily files."""
    return news.reporting_lag(parse_flat(read_table(spark, data_dir, "daily_lines")))


def rolling_distinct_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily article sketches per country, and estimate distinct articles over a trailing 30-day window."""
    sketches = news.daily_article_sketches(world_events(spark, data_dir))
    return news.estimate_rolling_articles(
        save_parquet(sketches, resolve_output_folder(spark, output, "article_sketches"))
    )


def action_cooccurrence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, with confidence and lift, for action types that co-occur in an article."""
    return news.mine_association_rules(world_events(spark, data_dir))
