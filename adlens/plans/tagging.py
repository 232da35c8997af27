"""Tagging and profile jobs: per-event tags, per-user profiles and the profile store."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids as all_user_ids_col
from adlens.functions.ids import primary_user_id
from adlens.operators import profiles, tags
from adlens.operators.lookups import stop_words
from adlens.plans.geo import business_area_tags_of
from adlens.plans.reporting import app_dictionary
from adlens.session import work_path
from adlens.sinks.profile_store import create_store, upsert_cells
from adlens.sources.tables import read_log, read_table

PROFILE_DAY = 20261007


def primary_user_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base).select("sessionid", "uuid", primary_user_id().alias("user_id"))


def all_user_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base).select("sessionid", "uuid", all_user_ids_col().alias("user_ids"))


def ad_space_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.row_local_tags(read_log(spark, base), tags.ad_space_tags)


def channel_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.row_local_tags(read_log(spark, base), tags.channel_tags)


def device_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.row_local_tags(read_log(spark, base), tags.device_tags)


def area_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.row_local_tags(read_log(spark, base), tags.area_tags)


def keyword_list_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.row_local_tags(read_log(spark, base), tags.keyword_list_tags)


def app_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.app_name_tags(read_log(spark, base), app_dictionary(spark, base))


def keyword_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.keyword_tags(read_log(spark, base), stop_words(read_table(spark, base, "stop_words")))


def event_tags_of(spark: SparkSession, base: str, log: DataFrame | None = None, key: Column | None = None,
                  extra_taggers: list | None = None, builtin: bool = True, app_dict: DataFrame | None = None,
                  stops: DataFrame | None = None) -> DataFrame:
    """Tags of every event. The log, the app dictionary and the stop words are the tables under ``base`` unless given."""
    log = read_log(spark, base) if log is None else log
    app_dict = app_dictionary(spark, base) if app_dict is None else app_dict
    stops = stop_words(read_table(spark, base, "stop_words")) if stops is None else stops
    area = None
    if builtin:
        area = business_area_tags_of(spark, log, read_table(spark, base, "geo_cache"),
                                     read_table(spark, base, "geocode_responses"), key=key)
    return tags.event_tags(log, app_dict, stops, area, key=key, extra_taggers=extra_taggers, builtin=builtin)


def event_tags(spark: SparkSession, base: str) -> DataFrame:
    return event_tags_of(spark, base)


def user_tag_profiles(spark: SparkSession, base: str) -> DataFrame:
    return profiles.sum_tags(event_tags_of(spark, base))


def user_profile_maps(spark: SparkSession, base: str) -> DataFrame:
    return profiles.profile_maps(user_tag_profiles(spark, base))


def profile_cells(spark: SparkSession, base: str, day: int = PROFILE_DAY) -> DataFrame:
    return profiles.profile_cells(user_tag_profiles(spark, base), day)


def user_profile_store_job(spark: SparkSession, base: str, day: int = PROFILE_DAY,
                           store_path: str | None = None) -> DataFrame:
    """Tag all events, sum tags per user and upsert one cell per user for ``day`` into the store.

    Without ``store_path`` a new store is created in the work folder, starting from the
    ``profile_store`` table of ``base``.
    """
    cells = profile_cells(spark, base, day)
    initial = None
    if store_path is None:
        store_path = work_path(spark, "profile_store")
        initial = read_table(spark, base, "profile_store")
    return upsert_cells(spark, cells, store_path, initial)


def profile_store_rerun(spark: SparkSession, base: str, day: int = PROFILE_DAY) -> DataFrame:
    """Run the profile store job twice for one day on one store, which the second run leaves unchanged."""
    store_path = work_path(spark, "profile_store")
    create_store(spark, read_table(spark, base, "profile_store"), store_path)
    user_profile_store_job(spark, base, day, store_path)
    return user_profile_store_job(spark, base, day, store_path)


def profile_store_decode(spark: SparkSession, base: str) -> DataFrame:
    return profiles.decode_profile_store(read_table(spark, base, "profile_store"))


def profile_store_latest(spark: SparkSession, base: str) -> DataFrame:
    return profiles.latest_cells(read_table(spark, base, "profile_store"))


def custom_tagger_profiles(spark: SparkSession, base: str,
                           tagger: Callable[[], Column] | None = None, with_builtin: bool = True) -> DataFrame:
    """Profiles from a caller-supplied tagger, alone or together with the built-in taggers.

    The default tagger tags an event by its hour of day (``H00``..``H23``) and its device
    model, an example of a tagger that lives outside the library's defaults.
    """
    tagger = tagger or hour_and_model_tagger
    return profiles.sum_tags(event_tags_of(spark, base, extra_taggers=[tagger], builtin=with_builtin))


def hour_and_model_tagger() -> Column:
    hour = F.regexp_extract(F.col("requestdate"), "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}):", 1)
    return F.filter(F.array(
        tags.tag(F.when(hour != "", F.concat(F.lit("H"), hour))),
        tags.tag(F.when(F.col("device").isNotNull() & (F.trim(F.col("device")) != ""),
                        F.concat(F.lit("DM"), F.col("device")))),
    ), lambda x: x["tag"].isNotNull())
