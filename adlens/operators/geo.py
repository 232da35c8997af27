"""Location enrichment: the China bounding box, geohash cells and the business-area cache.

The cache maps a 6-character geohash cell to the business areas around it. Cells that
located events need but the cache lacks are listed once each, resolved (from stored
geocoder responses or by a caller-supplied function), and added to the cache; existing
cells never change.
"""

from __future__ import annotations

import math
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, geohash, geohash_centre
from adlens.functions.numbers import parse_double
from adlens.operators.geocode import with_areas
from adlens.operators.joins import bounded_broadcast

# The bounding box taken as China: longitude 22..136, latitude 3..53, bounds included.
CHINA_BBOX = (22.0, 136.0, 3.0, 53.0)
GEOHASH_PRECISION = 6


def located_events(log: DataFrame, keep: list[str] | None = None, bbox=CHINA_BBOX) -> DataFrame:
    """Events whose (long1, lat), read leniently as doubles (bad text is 0.0), lie in the box."""
    keep = ["sessionid", "uuid"] if keep is None else keep
    lon_min, lon_max, lat_min, lat_max = bbox
    pts = log.select(*keep, parse_double(F.col("long1")).alias("lon"), parse_double(F.col("lat")).alias("lat"))
    return pts.where(F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max))


def with_geohash(points: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    return points.withColumn("geohash", geohash(F.col("lat"), F.col("lon"), precision))


def cached_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach the cached areas of each point's cell (null when the cell is not cached)."""
    c = bounded_broadcast(cache.select(F.col("geohash").alias("_cell"), "areas"))
    return cells.join(c, cells["geohash"] == c["_cell"], "left").drop("_cell")


def cache_misses(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct uncached cells, each with its smallest (lon, lat) as the point to ask about.

    The per-cell minimum is combined in each task before the shuffle, so a cell holding a
    large share of all events costs one row per task.
    """
    per_cell = cells.groupBy("geohash").agg(F.min(F.struct("lon", "lat")).alias("_p"))
    known = cache.select(F.col("geohash").alias("_cell"))
    missing = per_cell.join(known, per_cell["geohash"] == known["_cell"], "left_anti")
    return missing.select("geohash", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One stored response per cell: the latest fetched_at, ties to the greatest resp_id."""
    return responses.groupBy("geohash").agg(
        F.max_by(F.struct("resp_id", "body"), F.struct("fetched_at", "resp_id")).alias("_r")
    ).select("geohash", F.col("_r.resp_id").alias("resp_id"), F.col("_r.body").alias("body"))


def resolve_from_responses(misses: DataFrame, responses: DataFrame) -> DataFrame:
    """(geohash, resp_id, body) for each missing cell with a stored response."""
    return latest_responses(responses.join(misses.select("geohash"), "geohash", "left_semi"))


def resolve_with_function(misses: DataFrame, resolver: Callable[[str, float, float], str | None],
                          parallelism: int = 8) -> DataFrame:
    """Ask ``resolver(geohash, lon, lat) -> body`` once per missing cell, ``parallelism`` calls at a time.

    The output must be materialized (written) before it is reused, since Spark may evaluate a
    stage more than once and each evaluation would call the resolver again.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bodies = [resolver(g, lo, la) for g, lo, la in zip(b["geohash"], b["lon"], b["lat"])]
            yield pd.DataFrame({"geohash": b["geohash"], "resp_id": pd.Series([None] * len(b), dtype="Int64"),
                                "body": bodies})

    return misses.repartition(parallelism, "geohash").mapInPandas(call, "geohash string, resp_id long, body string")


def refreshed_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache plus every newly resolved cell whose area list is not empty."""
    new = with_areas(resolved).select("geohash", "areas").where(F.size("areas") > 0)
    known = cache.select(F.col("geohash").alias("_cell"))
    new = new.join(known, new["geohash"] == known["_cell"], "left_anti")
    return cache.select("geohash", "areas").unionByName(new)


def business_area_tags(cells: DataFrame, cache: DataFrame, key_col: str = "user_id") -> DataFrame:
    """One unprefixed tag per non-null area of each located event's cell."""
    joined = cached_areas(cells, cache)
    return joined.select(F.col(key_col).alias("user_id"), F.explode("areas").alias("tag")).where(
        F.col("tag").isNotNull()).select("user_id", "tag", F.lit(1).alias("weight"))


def cache_hit_rate(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Per province: located events, those whose cell the cache holds (any value), and the rate."""
    known = bounded_broadcast(cache.select(F.col("geohash").alias("_cell")).distinct())
    flagged = cells.join(known, cells["geohash"] == known["_cell"], "left")
    agg = flagged.groupBy("provincename").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_cell").alias("hits"),
    )
    return agg.withColumn("hit_rate", F.col("hits") / F.col("events"))


EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_M / 360


def nearest_known_cells(cells: DataFrame, cache: DataFrame, within_m: float, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nearest cached cell with an area name for each other cell: geohash, near_geohash, distance_m, areas.

    Distances are those of the cells' centres on a sphere, in whole metres; ties go to the smaller cell name. Nothing within
    ``within_m`` metres leaves the last three columns null.

    The map is cut into rectangles at least that wide and high, so the nearest cell stands in a cell's own rectangle or one of
    the eight around it. A rectangle holds a fixed number of cells, so the work grows with the number of cells alone.
    ``store`` keeps the cells' centres, which are used many times over.
    """
    height = within_m / METRES_PER_DEGREE
    width = height / math.cos(math.radians(CHINA_BBOX[3] + 1))  # located events lie no further north

    def placed(df: DataFrame) -> DataFrame:
        lat, lon = geohash_centre(F.col("geohash"), GEOHASH_PRECISION)
        return store(df.withColumns({"lat": lat, "lon": lon})).withColumns({"row": F.floor(F.col("lat") / height), "column": F.floor(F.col("lon") / width)})

    valid = f"^[{GEOHASH_ALPHABET}]{{{GEOHASH_PRECISION}}}\\z"
    known = cache.where(F.col("geohash").rlike(valid)).select("geohash", F.filter("areas", lambda a: a.isNotNull()).alias("areas")) \
        .where(F.size("areas") > 0)
    unknown = cells.select("geohash").distinct().join(known, "geohash", "left_anti")
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
    near = placed(known).withColumnsRenamed({"geohash": "near_geohash", "lat": "near_lat", "lon": "near_lon"}) \
        .withColumn("row", around("row")).withColumn("column", around("column"))
    half = lambda c: F.pow(F.sin(F.radians(F.col(c) - F.col(f"near_{c}")) / 2), 2)
    angle = 2 * F.asin(F.sqrt(half("lat") + F.cos(F.radians("lat")) * F.cos(F.radians("near_lat")) * half("lon")))
    found = placed(unknown).join(near, ["row", "column"]).withColumn("metres", angle * EARTH_RADIUS_M).where(F.col("metres") <= within_m)
    best = found.groupBy("geohash").agg(F.min(F.struct(F.round("metres").cast("long").alias("distance_m"), "near_geohash", "areas")).alias("b"))
    return unknown.join(best, "geohash", "left").select("geohash", "b.near_geohash", "b.distance_m", "b.areas")
