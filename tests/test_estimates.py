"""Tests for sketch estimates, stratified samples and association rules, checked against exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count_if

from tests.builders import make_events_df, make_df
from tests.compare import assert_rows_equal, connect_duckdb, read_records, collect_rows
from tidings.analytics import actors, news
from tidings.operators.percentiles import approx_quantiles
from tidings.operators.sampling import stratified_sample
from tidings.plans import reports, shapes
from tidings.plans.expected import substitute_fragments
from tidings.schema import EVENT_COLUMNS
from tidings.sinks.parquet import save_parquet


def assert_close_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 3) if exact_count else 0
    )


def assert_close_rank(estimate, fraction, sorted_values):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= fraction * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_distinct_actors_and_places(spark, any_dir):
    events = read_records(any_dir, "world_events")
    estimates = collect_rows(reports.approx_distinct_actors(spark, any_dir))
    assert Counter(row[0] for row in estimates) == Counter(
        {None, *(row["eventyear"] for row in events)}
    )
    for year, event_count, actor_estimate, place_estimate in estimates:
        year_events = [row for row in events if year in (None, row["eventyear"])]
        assert event_count == len(year_events)
        assert_close_count(
            actor_estimate,
            len(
                {row[f"actor{n}name"] for row in year_events for n in "12"} - {None, ""}
            ),
        )
        assert_close_count(
            place_estimate,
            len({row["actiongeo_fullname"] for row in year_events} - {None, ""}),
        )


def test_distinct_estimates_at_high_cardinality(spark):
    events_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id % 2 AS eventyear",
        "string(id) AS actor1name",
        "string(id + 100000) AS actor2name",
        "'' AS actiongeo_fullname",
    )
    estimates = {
        year: row
        for year, *row in collect_rows(actors.estimate_distinct_counts(events_df))
    }
    for year, exact_count in {0: 200_000, 1: 200_000, None: 400_000}.items():
        assert_close_count(estimates[year][1], exact_count)
        assert estimates[year][2] == 0


def test_approx_tone_quantiles(spark, any_dir):
    tones = defaultdict(list)
    for row in read_records(any_dir, "world_events"):
        if (
            row["actiongeo_countrycode"]
            and row["avgtone"] is not None
            and math.isfinite(row["avgtone"])
        ):
            tones[row["actiongeo_countrycode"]].append(row["avgtone"])
    estimates = collect_rows(reports.approx_tone_quantiles(spark, any_dir))
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(country, len(values)) for country, values in tones.items()],
    )
    for country, _, *quantiles in estimates:
        for fraction, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert_close_rank(estimate, fraction, sorted(tones[country]))


def test_approx_quantiles_when_group_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, 1, 8).selectExpr("'hot' AS key", "double(id) AS value")
    [(_, count, low, high)] = collect_rows(
        approx_quantiles(df, "key", "value", {"low": 0.01, "high": 0.99})
    )
    assert count == 400_000
    assert_close_rank(low, 0.01, range(count))
    assert_close_rank(high, 0.99, range(count))


def assert_heavy_pairs(actual, exact_counts):
    total = exact_counts.total()
    estimates = {(actor1, actor2): estimate for actor1, actor2, estimate, _ in actual}
    assert len(estimates) == len(actual) and {row[3] for row in actual} <= {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= total / 1000
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= total / 2000
            and abs(estimate - exact_counts[pair]) <= total / 2000
        )


def test_heavy_pairs(spark, any_dir):
    pairs = (
        (row["actor1code"], row["actor2code"])
        for row in read_records(any_dir, "world_events")
    )
    assert_heavy_pairs(
        collect_rows(reports.heavy_actor_pairs(spark, any_dir)),
        Counter(filter(all, pairs)),
    )


def test_heavy_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    pairs = [("1:A", "B")] * 50_000 + [("1", ":AB")] * 152 + [("near", "miss")] * 70
    pairs += [(str(i), "rare") for i in range(100_000)]
    random.Random(0).shuffle(pairs)
    actual = collect_rows(
        actors.find_frequent_pairs(
            make_df(spark, pairs, "actor1code string, actor2code string").repartition(8)
        )
    )
    assert_heavy_pairs(actual, Counter(pairs))


def test_rolling_article_counts_and_date_range_estimates_from_saved_sketches(
    spark, any_dir, tmp_path
):
    query = """
        SELECT * FROM (SELECT actiongeo_countrycode AS country, $event_date AS day, sourceurl FROM world_events)
        WHERE country != '' AND sourceurl != '' AND day IS NOT NULL
    """
    by_country = defaultdict(list)
    for country, day, source_url in (
        connect_duckdb(any_dir).sql(substitute_fragments(query)).fetchall()
    ):
        by_country[country].append((day, source_url))

    estimates = collect_rows(
        reports.rolling_distinct_articles(spark, any_dir, str(tmp_path / "sketches"))
    )
    daily_counts = Counter(
        (country, day) for country, rows in by_country.items() for day, _ in rows
    )
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, count) for key, count in daily_counts.items()],
    )
    for country, window_end, _, estimate in estimates:
        assert_close_count(
            estimate,
            len(
                {
                    url
                    for day, url in by_country[country]
                    if 0 <= (window_end - day).days < 30
                }
            ),
        )

    start_date = date(2013, 1, 10)
    end_date = date(2013, 6, 1)
    range_estimates = collect_rows(
        news.estimate_articles_between(
            spark.read.parquet(str(tmp_path / "sketches")), start_date, end_date
        )
    )
    assert range_estimates
    for country, estimate in range_estimates:
        assert_close_count(
            estimate,
            len(
                {
                    url
                    for day, url in by_country[country]
                    if start_date <= day <= end_date
                }
            ),
        )


def reference_association_rules(events):
    articles = defaultdict(set)
    for row in events:
        if row["sourceurl"] and row["eventrootcode"]:
            articles[row["sourceurl"]].add(row["eventrootcode"])
    itemset_counts = Counter(
        itemset
        for codes in articles.values()
        for size in range(len(codes))
        for itemset in combinations(sorted(codes), size + 1)
    )
    for codes, count in itemset_counts.items():
        if len(codes) > 1 and count >= max(2, len(articles) / 1000):
            for consequent in codes:
                antecedent = tuple(code for code in codes if code != consequent)
                confidence = count / itemset_counts[antecedent]
                yield ",".join(
                    antecedent
                ), consequent, count, confidence, confidence * len(
                    articles
                ) / itemset_counts[
                    (consequent,)
                ]


def test_association_rules_match_reference(spark, any_dir):
    assert_rows_equal(
        reports.action_cooccurrence_rules(spark, any_dir),
        reference_association_rules(read_records(any_dir, "world_events")),
    )


def test_itemset_at_exactly_min_support_is_frequent(spark):
    articles = [["01", "02", "03"]] * 3 + [["04", "05"]] * 2 + [["01"]] * 2995
    events = [
        {"sourceurl": str(n), "eventrootcode": code}
        for n, codes in enumerate(articles)
        for code in codes
    ]
    expected = list(reference_association_rules(events))
    assert len(expected) == 9
    assert_rows_equal(
        news.mine_association_rules(make_events_df(spark, events)), expected
    )


def test_sample_contains_complete_rows_from_every_stratum(spark, any_dir, tmp_path):
    events = read_records(any_dir, "world_events")
    stratum_sizes = Counter((row["eventyear"], row["quadclass"]) for row in events)
    sample_df = shapes.stratified_event_sample(spark, any_dir, str(tmp_path / "sample"))

    expected = [
        (*stratum, row_number, size, size / min(size, 50))
        for stratum, size in stratum_sizes.items()
        for row_number in range(1, min(size, 50) + 1)
    ]
    assert_rows_equal([row[:5] for row in collect_rows(sample_df)], expected)
    saved_df = spark.read.parquet(str(tmp_path / "sample")).select(EVENT_COLUMNS)
    assert Counter(map(repr, collect_rows(saved_df))) <= Counter(
        repr(tuple(row.values())) for row in events
    )
    assert_rows_equal(
        shapes.stratified_event_sample(spark, any_dir), collect_rows(sample_df)
    )


def test_sample_is_not_biased_by_row_order_or_duplicates(spark, tmp_path):
    # In each of the 200 strata, the first half of the rows are duplicates of one row.
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id DIV 100 AS stratum", "greatest(id % 100, 49) AS value"
    )
    saved_df = save_parquet(df, str(tmp_path / "rows"))
    first_df, second_df = (
        stratified_sample(saved_df, ["stratum"], 10, seed) for seed in (1, 2)
    )
    duplicate_count, tail_count = first_df.agg(
        count_if(col("value") == 49), count_if(col("value") >= 75)
    ).first()
    assert (duplicate_count, tail_count) == (
        pytest.approx(1000, abs=90),
        pytest.approx(500, abs=80),
    )
    assert sorted(collect_rows(first_df)) != sorted(collect_rows(second_df))


def test_sample_ignores_partitioning_and_draws_duplicates_independently(
    spark, tmp_path
):
    df = spark.range(0, 4000, 1, 3).selectExpr(
        "id % 2 AS stratum", "if(id < 2000, NULL, id) AS value"
    )
    df.repartition(5).write.parquet(str(tmp_path / "saved"))
    sample = collect_rows(stratified_sample(df, ["stratum"], 100, 3))
    assert_rows_equal(
        stratified_sample(
            spark.read.parquet(str(tmp_path / "saved")).cache(), ["stratum"], 100, 3
        ),
        sample,
    )
    assert len(sample) == 200 and 70 < sum(row[1] is None for row in sample) < 130
