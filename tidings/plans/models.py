"""Model plans. Those with a baseline write model and baseline metrics to ``<output>/quality`` and log both."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidings.models.clusters import cluster_countries
from tidings.models.common import BacktestResult
from tidings.models.conflict import backtest_conflict_classifier
from tidings.models.forecast import backtest_conflict_forecast
from tidings.models.partners import backtest_partners, suggest_partners
from tidings.models.tone import backtest_tone_model
from tidings.plans.common import resolve_output_folder, world_events
from tidings.sinks.parquet import save_parquet

log = logging.getLogger(__name__)


def tone_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a tone model on events through 2011 and predict the tone of every later event."""
    folder = resolve_output_folder(spark, output, "tone_model")
    backtest = backtest_tone_model(world_events(spark, data_dir), f"{folder}/model")
    return _report_backtest(backtest, folder).select(
        "eventid", "avgtone", "predicted_tone"
    )


def conflict_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a conflict vs. cooperation classifier on events through 2011 and score every later event."""
    folder = resolve_output_folder(spark, output, "conflict_classifier")
    backtest = backtest_conflict_classifier(
        world_events(spark, data_dir), f"{folder}/model"
    )
    return _report_backtest(backtest, folder).select(
        "eventid", "is_conflict", "conflict_probability"
    )


def conflict_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each country's conflict count for every month of 2013, one month ahead."""
    backtest = backtest_conflict_forecast(world_events(spark, data_dir))
    return _report_backtest(
        backtest, resolve_output_folder(spark, output, "conflict_forecast")
    )


def country_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group countries into five clusters by their distribution of action types, and write the centroids."""
    clusters = cluster_countries(world_events(spark, data_dir))
    save_parquet(
        clusters.centres, resolve_output_folder(spark, output, "cluster_centres")
    )
    return clusters.members


def actor_partner_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each actor's five most likely partners among the actors it has never interacted with."""
    return suggest_partners(world_events(spark, data_dir))


def partner_prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate partners predicted from events through 2011 on later interactions, against a popularity baseline."""
    return backtest_partners(world_events(spark, data_dir))


def _report_backtest(backtest: BacktestResult, folder: str) -> DataFrame:
    # Safe to collect: there is only one row per predictor.
    for row in save_parquet(backtest.quality, f"{folder}/quality").collect():
        log.info("%s", row.asDict())
    return backtest.predictions
