"""Tests for model accuracy on held-out years and for data leakage from those years into training."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from tests.builders import make_events_df, make_df
from tests.compare import assert_rows_equal, connect_duckdb, read_records, collect_rows
from tidings.models import partners
from tidings.models.clusters import ROOT_CODES, cluster_countries
from tidings.models.common import compute_roc_auc
from tidings.models.conflict import backtest_conflict_classifier
from tidings.models.forecast import backtest_conflict_forecast
from tidings.models.partners import suggest_partners
from tidings.models.tone import backtest_tone_model
from tidings.operators import skew
from tidings.plans import models
from tidings.plans.common import world_events
from tidings.plans.expected import substitute_fragments


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def is_finite(value):
    return value is not None and math.isfinite(value)


def split_by_year(events):
    dated_events = [row for row in events if row["eventyear"] is not None]
    return [row for row in dated_events if row["eventyear"] <= 2011], [
        row for row in dated_events if row["eventyear"] > 2011
    ]


def fit_group_means(pairs):
    """Return a function that maps a key to its group mean, or to the global mean for a null or unseen key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    global_mean = fmean(value for values in groups.values() for value in values)
    means = {key: fmean(values) for key, values in groups.items() if key is not None}
    return lambda key: means.get(key, global_mean)


def rmse(pairs):
    return math.sqrt(
        fmean(
            (actual - predicted) ** 2
            for actual, predicted in pairs
            if is_finite(actual)
        )
    )


def auc(pairs):
    pairs = list(pairs)
    negatives = sorted(score for is_positive, score in pairs if not is_positive)
    positives = [score for is_positive, score in pairs if is_positive]
    doubled_ranks = (
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return fmean(doubled_ranks) / 2 / len(negatives)


def read_quality_metrics(spark, output_dir):
    return {
        name: value
        for name, _, value in collect_rows(
            spark.read.parquet(str(output_dir / "quality"))
        )
    }


def test_tone_model_beats_class_mean_baseline(spark, large_dir, tmp_path):
    train_rows, test_rows = split_by_year(read_records(large_dir, "world_events"))
    baseline = fit_group_means(
        (row["quadclass"], row["avgtone"])
        for row in train_rows
        if is_finite(row["avgtone"])
    )
    baseline_rmse = rmse(
        (row["avgtone"], baseline(row["quadclass"])) for row in test_rows
    )

    predictions = collect_rows(models.tone_model(spark, large_dir, str(tmp_path)))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(row["eventid"], row["avgtone"]) for row in test_rows],
    )
    model_rmse = rmse(row[1:] for row in predictions)
    assert model_rmse < baseline_rmse
    assert read_quality_metrics(spark, tmp_path) == pytest.approx(
        {"model": model_rmse, "mean_of_class": baseline_rmse}
    )


def test_conflict_classifier_beats_role_rate_baseline(spark, large_dir, tmp_path):
    events = read_records(large_dir, "world_events")
    train_rows, test_rows = split_by_year(
        row for row in events if row["quadclass"] in (1, 2, 3, 4)
    )
    baseline = fit_group_means(
        (row["actor1type1code"], row["quadclass"] > 2) for row in train_rows
    )
    baseline_auc = auc(
        (row["quadclass"] > 2, baseline(row["actor1type1code"])) for row in test_rows
    )

    predictions = collect_rows(
        models.conflict_classifier(spark, large_dir, str(tmp_path))
    )
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(row["eventid"], row["quadclass"] > 2) for row in test_rows],
    )
    model_auc = auc(row[1:] for row in predictions)
    assert model_auc > baseline_auc + 0.05
    assert read_quality_metrics(spark, tmp_path) == pytest.approx(
        {"model": model_auc, "rate_of_role": baseline_auc}, abs=1e-3
    )


def test_held_out_labels_do_not_leak_into_tone_model(spark, awkward_dir, tmp_path):
    events_df = world_events(spark, awkward_dir)
    relabelled_df = events_df.withColumn(
        "avgtone", expr("CASE WHEN eventyear > 2011 THEN 99 ELSE avgtone END")
    )
    original_predictions, relabelled_predictions = (
        collect_rows(
            backtest_tone_model(df, str(tmp_path / name)).predictions.select(
                "eventid", "predicted_tone"
            )
        )
        for name, df in {"first": events_df, "second": relabelled_df}.items()
    )
    assert original_predictions and all(
        is_finite(tone) for _, tone in original_predictions
    )
    assert_rows_equal(original_predictions, relabelled_predictions)


def test_held_out_labels_do_not_leak_into_conflict_classifier(
    spark, awkward_dir, tmp_path
):
    events_df = world_events(spark, awkward_dir)
    relabelled_df = events_df.withColumn(
        "quadclass",
        expr("CASE WHEN eventyear > 2011 THEN 5 - quadclass ELSE quadclass END"),
    )
    original_predictions, relabelled_predictions = (
        collect_rows(
            backtest_conflict_classifier(df, str(tmp_path / name)).predictions[
                "eventid", "conflict_probability"
            ]
        )
        for name, df in {"first": events_df, "second": relabelled_df}.items()
    )
    assert original_predictions and all(
        0 <= probability <= 1 for _, probability in original_predictions
    )
    assert_rows_equal(original_predictions, relabelled_predictions)


@pytest.mark.parametrize(
    "training, tone, probability", [([], 0.0, 0.5), ([2000, 2001], 3.0, 1.0)]
)
def test_models_handle_empty_or_constant_training_data(
    spark, tmp_path, training, tone, probability
):
    events_df = make_events_df(
        spark,
        [
            {"eventyear": year, "quadclass": 4, "avgtone": 3.0}
            for year in [*training, 2012]
        ],
    )
    tone_df = backtest_tone_model(events_df, str(tmp_path / "tone")).predictions
    conflict_df = backtest_conflict_classifier(
        events_df, str(tmp_path / "conflict")
    ).predictions
    assert_rows_equal(tone_df.select("predicted_tone"), [(tone,)])
    assert_rows_equal(conflict_df.select("conflict_probability"), [(probability,)])


def monthly_counts(data_dir):
    query = """
        SELECT actiongeo_countrycode, year($event_date) * 12 + month($event_date) - 1, count(*) FROM world_events
        WHERE quadclass IN (3, 4) AND actiongeo_countrycode != '' AND $event_date IS NOT NULL GROUP BY ALL
    """
    rows = connect_duckdb(data_dir).sql(substitute_fragments(query)).fetchall()
    return Counter({(country, month): count for country, month, count in rows})


def test_forecast_covers_every_month_for_each_known_country(spark, any_dir):
    counts = monthly_counts(any_dir)
    known_countries = {country for country, month in counts if month < 2013 * 12}
    forecasts = collect_rows(models.conflict_forecast(spark, any_dir))
    expected = [
        (country, date(2013, n + 1, 1), counts[country, 2013 * 12 + n])
        for country in known_countries
        for n in range(12)
    ]
    assert_rows_equal([row[:3] for row in forecasts], expected)
    assert all(is_finite(row[3]) and row[3] >= 0 for row in forecasts)


def test_forecast_beats_both_baselines(spark, large_dir, tmp_path):
    counts = monthly_counts(large_dir)
    forecasts = collect_rows(models.conflict_forecast(spark, large_dir, str(tmp_path)))

    def moving_average_rmse(window_months):
        return rmse(
            (
                actual,
                fmean(
                    counts[country, 2013 * 12 + start.month - 1 - lag]
                    for lag in range(1, window_months + 1)
                ),
            )
            for country, start, actual, _ in forecasts
        )

    baseline_rmses = {
        "previous_month": moving_average_rmse(1),
        "previous_year_mean": moving_average_rmse(12),
    }
    model_rmse = rmse(row[2:] for row in forecasts)
    assert model_rmse < min(baseline_rmses.values())
    assert read_quality_metrics(spark, tmp_path) == pytest.approx(
        {"model": model_rmse, **baseline_rmses}
    )


def test_forecast_uses_only_earlier_months(spark, data_dir):
    events_df = world_events(spark, data_dir)
    full_forecast_df, truncated_forecast_df = (
        backtest_conflict_forecast(df)
        .predictions.filter("month_start <= '2013-07-01'")
        .drop("actual_count")
        for df in (events_df, events_df.filter("eventday < 20130701"))
    )
    assert_rows_equal(truncated_forecast_df, collect_rows(full_forecast_df))


def test_each_country_is_assigned_to_nearest_centroid(spark, any_dir, tmp_path):
    counts = defaultdict(Counter)
    for row in read_records(any_dir, "world_events"):
        if row["actor1countrycode"] and row["eventrootcode"] in ROOT_CODES:
            counts[row["actor1countrycode"]][row["eventrootcode"]] += 1
    profiles = {
        country: [code_counts[code] / code_counts.total() for code in ROOT_CODES]
        for country, code_counts in counts.items()
        if code_counts.total() >= 20
    }
    members = collect_rows(
        models.country_profile_clusters(spark, any_dir, str(tmp_path / "centres"))
    )
    assert_rows_equal(
        [row[:2] for row in members],
        [(country, counts[country].total()) for country in profiles],
    )

    clusters = defaultdict(list)
    for country, _, name, _ in members:
        clusters[name].append(country)
    centroids = {
        name: tuple(map(fmean, zip(*map(profiles.get, countries))))
        for name, countries in clusters.items()
    }
    assert len(clusters) == 5 and all(
        name == min(countries) for name, countries in clusters.items()
    )
    saved_centroids = collect_rows(spark.read.parquet(str(tmp_path / "centres")))
    assert_rows_equal(
        [(name, tuple(centroid)) for name, centroid in saved_centroids],
        centroids.items(),
    )
    for country, _, name, distance in members:
        assert distance == pytest.approx(math.dist(profiles[country], centroids[name]))
        assert (
            distance
            <= min(
                math.dist(profiles[country], centroid)
                for centroid in centroids.values()
            )
            + 1e-9
        )
    assert_rows_equal(models.country_profile_clusters(spark, any_dir), members)


def test_equal_profiles_share_a_cluster(spark):
    codes_by_country = {
        "A": ["01"] * 20,
        "B": ["01"] * 40,
        "C": ["02"] * 20,
        "few": ["03"] * 19,
    }
    events = [
        {"actor1countrycode": country, "eventrootcode": code}
        for country, codes in codes_by_country.items()
        for code in codes
    ]
    members_df = cluster_countries(make_events_df(spark, events)).members
    assert_rows_equal(
        members_df, [("A", 20, "A", 0.0), ("B", 40, "A", 0.0), ("C", 20, "C", 0.0)]
    )


def reference_pair_scores(events):
    """Return each actor's expected event count with every actor it has no link to, omitting zero scores."""
    country_counts, links = defaultdict(Counter), []
    for row in events:
        actor1 = row["actor1name"]
        actor2 = row["actor2name"]
        if actor1 and actor2 and actor1 != actor2:
            country_counts[actor1][row["actor1countrycode"] or ""] += 1
            country_counts[actor2][row["actor2countrycode"] or ""] += 1
            links += [(actor1, actor2), (actor2, actor1)]
    linked_pairs = set(links)
    home_country = {
        actor: min(counts, key=lambda code: (-counts[code], code))
        for actor, counts in country_counts.items()
    }
    country_pair_counts = Counter((home_country[a], home_country[b]) for a, b in links)
    totals = Counter(home_country[a] for a, _ in links)

    def expected_count(a, b):
        return (
            country_counts[a].total()
            * country_counts[b].total()
            * country_pair_counts[home_country[a], home_country[b]]
            / (totals[home_country[a]] * totals[home_country[b]])
        )

    return {
        a: {
            b: expected_count(a, b)
            for b in country_counts
            if b != a and (a, b) not in linked_pairs and expected_count(a, b)
        }
        for a in country_counts
    }


@pytest.mark.parametrize("rows_per_key", [skew.ROWS_PER_KEY, 10])
def test_suggested_partners_match_brute_force_top_k(spark, monkeypatch, rows_per_key):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", rows_per_key)
    monkeypatch.setattr(partners, "_POSITIONS_PER_RUN", rows_per_key)
    rng = random.Random(3)

    def make_actor(role):
        actor_id = int(rng.paretovariate(0.4)) % 150
        name = str(actor_id) if rng.random() < 0.95 else rng.choice(["", None])
        return {
            f"{role}name": name,
            f"{role}countrycode": f"C{actor_id % 14}" if rng.random() < 0.9 else None,
        }

    events = [make_actor("actor1") | make_actor("actor2") for _ in range(900)]
    scores = reference_pair_scores(events)
    suggestions = collect_rows(suggest_partners(make_events_df(spark, events)))

    expected = [
        (name, rank, score)
        for name, candidate_scores in scores.items()
        for rank, score in enumerate(
            sorted(candidate_scores.values(), reverse=True)[:5], 1
        )
    ]
    assert_rows_equal(
        [(name, rank, score) for name, rank, _, score in suggestions], expected
    )
    assert all(
        score == pytest.approx(scores[name][partner])
        for name, _, partner, score in suggestions
    )
    assert len({(name, partner) for name, _, partner, _ in suggestions}) == len(
        suggestions
    )


def test_partner_hit_rate_beats_most_active_baseline(spark, large_dir):
    hit_rates = {
        row[0]: row[3]
        for row in collect_rows(models.partner_prediction_backtest(spark, large_dir))
    }
    assert hit_rates["model"] > hit_rates["most_active"] > 0


def test_roc_auc_distinguishes_scores_at_sixth_decimal_place(spark):
    rng = random.Random(0)
    rows = [(rng.random() < i / 300, 0.5 + i // 2 / 1e6) for i in range(300)]
    positives, negatives = (
        [score for actual, score in rows if actual == label] for label in (True, False)
    )
    exact_auc = fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    auc_df = compute_roc_auc(
        make_df(spark, rows, "actual boolean, score double"),
        "actual",
        {"model": "score"},
    )
    assert_rows_equal(auc_df, [("model", 300, exact_auc)])


def test_forecast_training_includes_earliest_months(spark):
    def run_forecast(early_months):
        days = [19800101 + 100 * month for month in early_months] + [
            20120101 + 100 * month for month in range(12)
        ]
        events = [
            {"eventday": day, "quadclass": 4, "actiongeo_countrycode": "AA"}
            for day in days
        ]
        return sorted(
            collect_rows(
                backtest_conflict_forecast(make_events_df(spark, events)).predictions
            )
        )

    assert run_forecast([0] * 30) != run_forecast([])
