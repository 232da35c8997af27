"""Streaming jobs over a folder of named tables: the log (or the geocoder responses) is read
as a stream of its files, and results, state and checkpoints go to the folder ``work``,
or to a new one in the session's work folder. A second call with the same ``work`` reads only files that are new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.lookups import stop_words
from adlens.plans.reporting import app_dictionary
from adlens.plans.tagging import PROFILE_DAY
from adlens.session import work_path
from adlens.sources.tables import read_table, table_path
from adlens.streaming import pipelines

FILES_PER_BATCH = 256
WAIT_DAYS = 36_500


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The files of table ``name`` under ``base`` as a stream; the table is one file or a folder of files."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return pipelines.file_stream(spark, path, schema, files_per_batch)
    return pipelines.file_stream(spark, base, schema, files_per_batch, glob=f"{name}.parquet")


def place(spark: SparkSession, work: str | None, name: str) -> str:
    """Where a job keeps an output or checkpoint: under ``work``, from which a later call resumes, or in a new folder."""
    return f"{work.rstrip('/')}/{name}" if work else work_path(spark, name)


def streaming_region_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return pipelines.region_counts_stream(table_stream(spark, base, "adlog"), place(spark, work, "region_counts"),
                                          place(spark, work, "region_counts-ckpt"))


def streaming_kpi_by_app(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return pipelines.kpi_by_app_stream(table_stream(spark, base, "adlog"), app_dictionary(spark, base),
                                       place(spark, work, "kpi_by_app"), place(spark, work, "kpi_by_app-ckpt"))


def streaming_poi_type_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return pipelines.poi_type_counts_stream(table_stream(spark, base, "geocode_responses"),
                                            place(spark, work, "poi_types"), place(spark, work, "poi_types-ckpt"))


def streaming_geo_cache_refresh(spark: SparkSession, base: str, cache_path: str | None = None, work: str | None = None) -> DataFrame:
    return pipelines.geo_cache_refresh_stream(
        table_stream(spark, base, "adlog"), read_table(spark, base, "geocode_responses"),
        read_table(spark, base, "geo_cache"), cache_path or place(spark, work, "geo_cache"),
        place(spark, work, "geo_cache-ckpt"))


def streaming_identity_components(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    return pipelines.identity_components_stream(table_stream(spark, base, "adlog"),
                                                place(spark, work, "identity_labels"),
                                                place(spark, work, "identity_labels-ckpt"))


def streaming_user_profiles(spark: SparkSession, base: str, day: int = PROFILE_DAY, work: str | None = None) -> DataFrame:
    """Refresh the geo cache from the stream first, then keep the profile store up to date."""
    cache = streaming_geo_cache_refresh(spark, base, work=work)
    return pipelines.user_profiles_stream(
        table_stream(spark, base, "adlog"), app_dictionary(spark, base),
        stop_words(read_table(spark, base, "stop_words")), cache,
        place(spark, work, "profile_rows"), place(spark, work, "profile_store"), place(spark, work, "profiles-ckpt"),
        day, initial_store=read_table(spark, base, "profile_store"))


def streaming_hourly_funnel(spark: SparkSession, base: str, lateness: str = "2 hours", work: str | None = None) -> DataFrame:
    return pipelines.hourly_funnel_stream(table_stream(spark, base, "adlog"), app_dictionary(spark, base),
                                          place(spark, work, "hourly_funnel"), place(spark, work, "hourly_funnel-ckpt"),
                                          lateness)


def streaming_click_attribution(spark: SparkSession, base: str, wait_days: int = WAIT_DAYS, work: str | None = None) -> DataFrame:
    """Credit clicks to the impressions they followed while the log streams in; both wait ``wait_days`` days of event time for each other."""
    return pipelines.click_attribution_stream(table_stream(spark, base, "adlog"), place(spark, work, "click_events"),
                                              place(spark, work, "click_credits"), place(spark, work, "click_credits-ckpt"), wait_days)
