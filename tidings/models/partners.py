"""Link prediction for actors that have not yet interacted.

The model is a degree-corrected block model (Karrer and Newman, 2011) with countries as blocks: the
expected event count for two actors is proportional to the activity of each, at a rate that depends on
their countries. Every pair has a score, but the exact top k per actor can be found without scoring all
pairs. Within a country, more active actors always score higher, so in a country where an actor has no
neighbours, the best candidate is the most active actor. It is therefore enough to search the top few
countries, and the top few actors in each, beyond those that the actor is already linked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tidings.analytics.network import actor_links, weighted_links
from tidings.functions.values import are_non_empty_and_different, total
from tidings.graph.adjacency import symmetrize_links
from tidings.operators.partitions import estimate_partition_count
from tidings.operators.ranking import number_per_group, top_per_group
from tidings.operators.skew import skew_join
from tidings.storage.scratch import materialize, materialize_and_measure

_POSITIONS_PER_RUN = 100_000


def suggest_partners(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each actor's top ``count`` new partners, ranked by expected event count.

    ``expected_events`` is the predicted count for a period as long as that covered by ``events``. Ties are
    broken by name, ascending. Country pairs with no past interactions produce no suggestions.
    """
    actors, metrics = materialize_and_measure(_summarize_actors(events), label="actors")
    actor_count = metrics["rows"]
    # Add self-loops so that an actor is never suggested as its own partner.
    self_loops = actors.selectExpr("actor AS source", "actor AS target", "0L AS weight")
    links = (
        symmetrize_links(weighted_links(events))
        .unionByName(self_loops)
        .groupBy("source", "target")
    )
    links, metrics = materialize_and_measure(
        links.agg(F.sum("weight").alias("weight")), label="links"
    )

    home_countries = actors.selectExpr("actor AS target", "home AS country")
    neighbour_counts = materialize(
        skew_join(links, home_countries, ["target"], max_key_rows=actor_count)
        .groupBy(col("source").alias("actor"), "country")
        .agg(F.count("*").alias("known"), F.sum("weight").alias("events"))
        .join(actors, "actor"),
        "known",
    )
    ranked_actors = number_per_group(
        actors, ["home"], [desc("activity"), "actor"], "position"
    ).selectExpr(
        "home AS country",
        "position",
        "actor AS partner_name",
        "activity AS partner_activity",
    )
    ranked_countries = materialize(
        _rank_partner_countries(neighbour_counts, actors), "countries"
    )

    candidate_countries = (
        neighbour_counts.groupBy("actor", "home", "activity")
        .agg(F.count("*").alias("known_countries"))
        .withColumn(
            "country_rank", explode(sequence(lit(1), col("known_countries") + count))
        )
        .join(ranked_countries, ["home", "country_rank"])
        .join(
            neighbour_counts.select("actor", "country", "known"),
            ["actor", "country"],
            "left",
        )
    )
    # Each higher-ranked country where the actor has no neighbours already fills one top-k slot.
    remaining_slots = count - greatest(
        col("country_rank") - 1 - col("known_countries"), lit(0)
    )
    depth = least(coalesce("known", lit(0)) + remaining_slots, col("country_size"))
    candidate_positions = _explode_positions(
        candidate_countries.select(
            "actor", "activity", "country", "rate", depth.alias("depth")
        ),
        metrics["rows"],
    )

    existing_pairs = links.selectExpr("source AS actor", "target AS partner_name")
    candidates = (
        skew_join(
            candidate_positions,
            ranked_actors,
            ["country", "position"],
            max_key_rows=actor_count,
        )
        .join(existing_pairs, ["actor", "partner_name"], "left_anti")
        .withColumn("appeal", col("rate") * col("partner_activity"))
    )
    return top_per_group(
        candidates, ["actor"], [desc("appeal"), "partner_name"], count, "partner_rank"
    ).selectExpr(
        "actor AS actor_name",
        "partner_rank",
        "partner_name",
        "appeal * activity AS expected_events",
    )


def backtest_partners(
    events: DataFrame, last_training_year: int = 2011, count: int = 5
) -> DataFrame:
    """Compute the hit rate of suggestions from the training years against links observed in later years.

    The baseline suggests the most active actors overall, using the same model with a single country.
    """
    train_events = events.filter(col("eventyear") <= last_training_year)
    one_country = train_events.withColumns(
        {"actor1countrycode": lit(""), "actor2countrycode": lit("")}
    )
    suggestions = suggest_partners(train_events, count).withColumn(
        "predictor", lit("model")
    )
    suggestions = suggestions.union(
        suggest_partners(one_country, count).withColumn("predictor", lit("most_active"))
    )

    test_links = symmetrize_links(
        actor_links(events.filter(col("eventyear") > last_training_year))
    ).distinct()
    observed_pairs = test_links.selectExpr(
        "source AS actor_name", "target AS partner_name", "1 AS hit"
    )
    return (
        suggestions.join(observed_pairs, ["actor_name", "partner_name"], "left")
        .groupBy("predictor")
        .agg(F.count("*").alias("suggestion_count"), total("hit").alias("hit_count"))
        .withColumn("hit_rate", col("hit_count") / col("suggestion_count"))
    )


def _summarize_actors(events: DataFrame) -> DataFrame:
    """Return each linked actor's event count and ``home``: its most frequent country code, which may be ''."""
    appearances = events.filter(
        are_non_empty_and_different("actor1name", "actor2name")
    ).selectExpr(
        "stack(2, actor1name, actor1countrycode, actor2name, actor2countrycode) AS (actor, code)"
    )
    return (
        appearances.groupBy("actor", coalesce("code", lit("")).alias("code"))
        .count()
        .groupBy("actor")
        .agg(
            F.min(struct(-col("count"), "code"))["code"].alias("home"),
            F.sum("count").alias("activity"),
        )
    )


def _explode_positions(df: DataFrame, link_count: int) -> DataFrame:
    """Explode each row into positions 1 to ``depth``, chunking long ranges across tasks to avoid skew from hubs."""
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(_POSITIONS_PER_RUN)))
    )
    repartitioned = chunks.repartition(
        estimate_partition_count(df.sparkSession, link_count),
        "actor",
        "country",
        "first",
    )
    positions = sequence("first", least(col("first") + _POSITIONS_PER_RUN - 1, "depth"))
    return repartitioned.withColumn("position", explode(positions)).drop(
        "first", "depth"
    )


def _rank_partner_countries(known: DataFrame, actors: DataFrame) -> DataFrame:
    """Rank the countries linked to each home country by the score of their most active actor."""
    country_totals = actors.groupBy(col("home").alias("country")).agg(
        F.sum("activity").cast("double").alias("country_activity"),
        F.count("*").alias("country_size"),
        F.min(struct((-col("activity")).alias("minus_activity"), "actor")).alias(
            "leader"
        ),
    )
    country_pairs = (
        known.groupBy("home", "country")
        .agg(F.sum("events").alias("events"))
        .filter(col("events") > 0)
    )
    home_activity = F.sum("events").over(Window.partitionBy("home"))
    rate = col("events") / (home_activity * col("country_activity"))
    pair_rates = country_pairs.join(country_totals, "country").withColumn("rate", rate)
    rank_window = Window.partitionBy("home").orderBy(
        col("rate") * col("leader.minus_activity"), "leader.actor"
    )
    country_rank = row_number().over(rank_window).alias("country_rank")
    return pair_rates.select("home", country_rank, "country", "rate", "country_size")
