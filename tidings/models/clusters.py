"""Countries grouped by the mix of actions that they take."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

from tidings.functions.values import is_non_empty
from tidings.storage.scratch import materialize

ROOT_CODES = [f"{number:02d}" for number in range(1, 21)]
_MAX_ATTEMPTS = 20
# K-means seeds each partition separately, so the same seed needs the same partitions on any cluster.
_FIT_PARTITIONS = 2


@dataclass(frozen=True)
class Clusters:
    members: DataFrame
    centres: DataFrame


def cluster_countries(
    events: DataFrame, cluster_count: int = 5, seed: int = 0, min_events: int = 20
) -> Clusters:
    """Group the countries with at least ``min_events`` events by their shares of the 20 root codes.

    K-means runs until nothing moves, so each country is nearest to its own cluster's mean. A cluster
    is named by its smallest country code. With too few different profiles, each is a cluster.
    """
    counts = (
        events.filter(
            is_non_empty("actor1countrycode") & col("eventrootcode").isin(ROOT_CODES)
        )
        .groupBy(col("actor1countrycode").alias("country"))
        .pivot("eventrootcode", ROOT_CODES)
        .count()
    )
    by_code = ", ".join(f"coalesce(`{code}`, 0)" for code in ROOT_CODES)
    totals = counts.selectExpr("country", f"array({by_code}) AS counts").withColumn(
        "event_count", expr("aggregate(counts, 0L, (so_far, count) -> so_far + count)")
    )
    profiles = materialize(
        totals.filter(col("event_count") >= min_events).selectExpr(
            "country",
            "event_count",
            "transform(counts, count -> count / event_count) AS profile",
        )
    )
    if profiles.select("profile").distinct().count() <= cluster_count:
        assigned = profiles.withColumn("cluster", col("profile"))
    else:
        assigned = _assign_clusters(profiles, cluster_count, seed)

    # The windows see one row per country.
    cluster = Window.partitionBy("cluster")
    centre = array(
        *(avg(col("profile")[index]).over(cluster) for index in range(len(ROOT_CODES)))
    )
    placed = assigned.withColumns(
        {"cluster_name": F.min("country").over(cluster), "centre": centre}
    )
    distance = expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x))"
    )
    return Clusters(
        placed.select(
            "country", "event_count", "cluster_name", distance.alias("centre_distance")
        ),
        placed.filter(col("country") == col("cluster_name")).select(
            "cluster_name", "centre"
        ),
    )


def _assign_clusters(profiles: DataFrame, cluster_count: int, seed: int) -> DataFrame:
    """Run k-means, from further seeds in the rare case that it leaves a cluster empty."""
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    points = profiles.repartition(_FIT_PARTITIONS, "country").sortWithinPartitions(
        "country"
    )
    for attempt in range(_MAX_ATTEMPTS):
        k_means = KMeans(
            predictionCol="cluster",
            k=cluster_count,
            maxIter=1000,
            tol=1e-12,
            seed=seed + attempt,
        )
        model = k_means.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_ATTEMPTS} different starts"
    )
