"""Geospatial event analytics. Points with a missing or out-of-range coordinate are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
)

from tidings.functions import geo
from tidings.functions.values import (
    conflict_count,
    event_count,
    is_material_conflict,
    mean_tone,
)
from tidings.graph.components import connected_components
from tidings.storage.scratch import materialize_and_measure

_ACTION_COORDS = ("actiongeo_lat", "actiongeo_long")
_ACTOR_COORDS = ("actor1geo_lat", "actor1geo_long")
_CAPITAL_COORDS = ("capital_lat", "capital_long")


def grid_density(events: DataFrame) -> DataFrame:
    """Aggregate events, conflict and tone per year and one-degree grid cell."""
    cells = _with_grid_cell(events).groupBy("eventyear", "cell_lat", "cell_lon")
    return cells.agg(event_count(), conflict_count(), mean_tone())


def count_events_near_capitals(
    events: DataFrame, country_codes: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Count the events within ``radius_km`` of each country's capital, regardless of their country code.

    Each capital is exploded into the grid cells its radius can overlap, including across the antimeridian and
    the poles. The cell is the join key, so distances are computed only for capitals that cover the event's cell.
    """
    capital_cells = (
        country_codes.filter(geo.is_valid_point(*_CAPITAL_COORDS))
        .select(
            "actor_country",
            *_CAPITAL_COORDS,
            explode(geo.cell_rows_in_radius("capital_lat", radius_km)).alias(
                "cell_lat"
            ),
        )
        .withColumn(
            "cell_lon", explode(geo.cell_columns_in_radius(*_CAPITAL_COORDS, radius_km))
        )
    )
    nearby_stats = (
        _with_grid_cell(events)
        .join(capital_cells, ["cell_lat", "cell_lon"])
        .withColumn("km", geo.distance_km(*_ACTION_COORDS, *_CAPITAL_COORDS))
        .filter(col("km") <= radius_km)
        .groupBy("actor_country")
        .agg(event_count(), conflict_count(), avg("km").alias("mean_km"))
    )
    countries = country_codes.select("actor_country")
    return countries.join(nearby_stats, "actor_country", "left").fillna(
        0, ["event_count", "conflict_count"]
    )


def distance_per_action(events: DataFrame, far_km: float = 1000.0) -> DataFrame:
    """Summarize the distance between the first actor's location and the action location, per root code."""
    return (
        events.filter(
            geo.is_valid_point(*_ACTOR_COORDS) & geo.is_valid_point(*_ACTION_COORDS)
        )
        .withColumn("km", geo.distance_km(*_ACTOR_COORDS, *_ACTION_COORDS))
        .groupBy("eventrootcode")
        .agg(
            event_count(),
            count_if(col("km") > far_km).alias("far_count"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def conflict_hotspots(events: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean material conflict count into hotspots.

    Cells are adjacent if they share a side or a corner, including across the antimeridian. A hotspot is identified
    by its southernmost cell (westernmost on a tie). All work after the first aggregation is bounded by the grid size.
    """
    grouped = _with_grid_cell(
        events.filter(is_material_conflict()), cells_per_degree
    ).groupBy("cell_lat", "cell_lon")
    cells, metrics = materialize_and_measure(
        grouped.agg(event_count()), F.sum("event_count").alias("events")
    )
    min_count = -(-(metrics["events"] or 0) // max(metrics["rows"], 1))
    dense_cells = cells.filter(col("event_count") >= min_count).select(
        struct(col("cell_lat").alias("y"), col("cell_lon").alias("x")).alias("node"),
        "event_count",
    )

    def offset_cell(dy: int, dx: int):
        x = geo.wrap_column(col("node.x") + dx, cells_per_degree)
        return struct((col("node.y") + dy).alias("y"), x.alias("x"))

    # Links are undirected, so four of the eight directions are enough.
    neighbours = array(
        offset_cell(0, 1), offset_cell(1, -1), offset_cell(1, 0), offset_cell(1, 1)
    )
    links = dense_cells.select(
        col("node").alias("source"), explode(neighbours).alias("target")
    ).join(dense_cells.select(col("node").alias("target")), "target", "left_semi")
    with_component = dense_cells.join(connected_components(links), "node", "left")
    with_hotspot = with_component.withColumn("spot", coalesce("component", "node"))
    hotspot_totals = with_hotspot.groupBy("spot").agg(
        count("*").alias("hotspot_cells"), F.sum("event_count").alias("hotspot_events")
    )
    return with_hotspot.join(hotspot_totals, "spot").selectExpr(
        "node.y AS cell_y",
        "node.x AS cell_x",
        "event_count",
        "spot.y AS hotspot_y",
        "spot.x AS hotspot_x",
        "hotspot_cells",
        "hotspot_events",
    )


def _with_grid_cell(events: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    lat, lon = _ACTION_COORDS
    cell_cols = {
        "cell_lat": geo.cell_row(lat, cells_per_degree),
        "cell_lon": geo.cell_column(lon, cells_per_degree),
    }
    return events.filter(geo.is_valid_point(lat, lon)).withColumns(cell_cols)
