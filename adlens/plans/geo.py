"""Geo jobs: located events, geohash cells, the business-area cache and geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.operators import geo, geocode
from adlens.session import work_path
from adlens.sinks.writers import materialize
from adlens.sources.tables import read_log, read_table


def located_events(spark: SparkSession, base: str) -> DataFrame:
    return geo.located_events(read_log(spark, base))


def event_geohash_cells(spark: SparkSession, base: str) -> DataFrame:
    return geo.with_geohash(geo.located_events(read_log(spark, base)))


def event_cached_areas(spark: SparkSession, base: str) -> DataFrame:
    cells = geo.with_geohash(geo.located_events(read_log(spark, base))).select("sessionid", "uuid", "geohash")
    return geo.cached_areas(cells, read_table(spark, base, "geo_cache"))


def geo_cache_misses(spark: SparkSession, base: str) -> DataFrame:
    cells = geo.with_geohash(geo.located_events(read_log(spark, base)))
    return geo.cache_misses(cells, read_table(spark, base, "geo_cache"))


def geocode_resolve_misses(spark: SparkSession, base: str) -> DataFrame:
    misses = geo_cache_misses(spark, base)
    return geo.resolve_from_responses(misses, read_table(spark, base, "geocode_responses"))


def refresh_cache(spark: SparkSession, cells: DataFrame, cache: DataFrame, responses: DataFrame,
                  out_path: str) -> DataFrame:
    """Resolve the cells the cache lacks (each once), write the refreshed cache to ``out_path``
    and return it read back, so later steps never resolve again."""
    resolved = geo.resolve_from_responses(geo.cache_misses(cells, cache), responses)
    return materialize(geo.refreshed_cache(cache, resolved), out_path)


def geo_cache_refresh(spark: SparkSession, base: str) -> DataFrame:
    cells = geo.with_geohash(geo.located_events(read_log(spark, base)))
    return refresh_cache(spark, cells, read_table(spark, base, "geo_cache"),
                         read_table(spark, base, "geocode_responses"), work_path(spark, "geo_cache"))


def business_area_tags_of(spark: SparkSession, log: DataFrame, cache: DataFrame, responses: DataFrame,
                          key=None) -> DataFrame:
    """Refresh the cache from the geocoder responses first (written), then tag every located event."""
    keyed = log.withColumn("user_id", primary_user_id() if key is None else key)
    cells = geo.with_geohash(geo.located_events(keyed, keep=["user_id"]))
    refreshed = refresh_cache(spark, cells, cache, responses, work_path(spark, "geo_cache"))
    return geo.business_area_tags(cells, refreshed)


def business_area_tags(spark: SparkSession, base: str) -> DataFrame:
    return business_area_tags_of(spark, read_log(spark, base), read_table(spark, base, "geo_cache"),
                                 read_table(spark, base, "geocode_responses"))


def geo_cache_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    cells = geo.with_geohash(geo.located_events(read_log(spark, base), keep=["provincename"]))
    return geo.cache_hit_rate(cells, read_table(spark, base, "geo_cache"))


def response_business_areas(spark: SparkSession, base: str) -> DataFrame:
    return geocode.response_business_areas(read_table(spark, base, "geocode_responses"))


def geocode_pois(spark: SparkSession, base: str) -> DataFrame:
    return geocode.geocode_pois(read_table(spark, base, "geocode_responses"))


def poi_business_area_counts(spark: SparkSession, base: str) -> DataFrame:
    return geocode.poi_business_area_counts(geocode_pois(spark, base))


def poi_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return geocode.poi_type_counts(geocode_pois(spark, base))


def geocode_regeocode_projection(spark: SparkSession, base: str) -> DataFrame:
    """Status and regeocode member of each response, read with the schema inferred from all of them."""
    responses = read_table(spark, base, "geocode_responses")
    schema = geocode.inferred_schema(responses.select("body"), work_path(spark, "geocode_text"))
    return geocode.regeocode_projection(responses, schema)


def geocode_bad_responses(spark: SparkSession, base: str) -> DataFrame:
    """Bad responses, written to a quarantine table."""
    bad = geocode.bad_responses(read_table(spark, base, "geocode_responses"))
    return materialize(bad, work_path(spark, "geocode_quarantine"))


def geocode_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every field path in the stored geocoder documents with its JSON types and how often they occur."""
    return geocode.schema_profile(read_table(spark, base, "geocode_responses"), lambda df: materialize(df, work_path(spark, "json_level")))


def nearest_business_areas(spark: SparkSession, base: str, within_m: float = 5000) -> DataFrame:
    """For each event cell that the cache can't name, the nearest cell that it can, up to ``within_m`` metres away."""
    return geo.nearest_known_cells(event_geohash_cells(spark, base).select("geohash"), read_table(spark, base, "geo_cache"), within_m,
                                   lambda df: materialize(df, work_path(spark, "cell_centres")))
