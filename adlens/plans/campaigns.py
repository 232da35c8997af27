"""Campaign jobs: attributed clicks, click bursts, audiences, reach, and active users per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import activity, audience, clicks, segments
from adlens.plans.identity import components_of_log
from adlens.plans.tagging import user_tag_profiles
from adlens.session import work_path
from adlens.sinks.writers import materialize
from adlens.sources.tables import read_log


def click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every ad click with the impression it followed in its session, and the delay between them."""
    return clicks.click_attribution(read_log(spark, base))


def user_click_peaks(spark: SparkSession, base: str, span_s: int = clicks.DAY) -> DataFrame:
    """The most clicks that each user made within any 24 hours, a sign of click fraud."""
    return clicks.click_peaks(read_log(spark, base), span_s)


def stored_profiles(spark: SparkSession, base: str) -> DataFrame:
    return materialize(user_tag_profiles(spark, base), work_path(spark, "profiles"))


def audience_lookalikes(spark: SparkSession, base: str, advertiser: int | None = None) -> DataFrame:
    """Score every user by how much their profile resembles that of the users who clicked an advertiser's ads.

    Without an ``advertiser`` it is the one that most users clicked.
    """
    clicked = materialize(audience.clickers(read_log(spark, base)), work_path(spark, "clickers"))
    chosen = audience.most_clicked_advertiser(clicked) if advertiser is None else advertiser
    scored = audience.lookalikes(user_tag_profiles(spark, base), clicked.where(F.col("advertisersid") == F.lit(chosen)).select("user_id"))
    rows = scored.select(F.lit(chosen).cast("int").alias("advertisersid"), "user_id", "score")
    return rows.where(F.lit(chosen is not None))


def person_reach_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How many people, their devices merged, saw an advertiser's ads once, twice and so on."""
    log = read_log(spark, base)
    return audience.reach_frequency(log, components_of_log(spark, log))


def tag_associations(spark: SparkSession, base: str, least_share: float = 0.01) -> DataFrame:
    """Which profile tags go together, to widen a campaign's target tags."""
    return audience.tag_associations(stored_profiles(spark, base), least_share)


def app_active_users(spark: SparkSession, base: str, summaries_path: str | None = None) -> DataFrame:
    """Daily and weekly active users of every app, from stored daily summaries of the log."""
    path = summaries_path or work_path(spark, "app_days")
    activity.daily_summaries(read_log(spark, base)).write.parquet(path)
    return activity.active_users(spark.read.parquet(path))


def user_segments(spark: SparkSession, base: str, count: int = 6) -> DataFrame:
    """Group users into ``count`` audience segments by their tag profiles, for campaign planning.

    Columns: user_id, segment, segment_users, and segment_tags, the tags that set the segment apart.
    """
    assigned = materialize(segments.assign_segments(stored_profiles(spark, base), count), work_path(spark, "segments"))
    # One row a segment.
    return assigned.select("user_id", "segment").join(F.broadcast(segments.describe_segments(assigned)), "segment").select(
        "user_id", "segment", "segment_users", "segment_tags")
