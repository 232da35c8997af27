"""Active users per app from small stored summaries that can be merged over any days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_USER, primary_user_id
from adlens.functions.times import event_day

# 2^14 registers: a standard error of 0.8 % at most, in 16 KB or less.
SKETCH_BITS = 14


def daily_summaries(log: DataFrame) -> DataFrame:
    """One mergeable summary of its users per app and day: appid, day, users (a HyperLogLog sketch)."""
    seen = log.select("appid", event_day().alias("day"), primary_user_id().alias("user_id")).where(
        F.col("day").isNotNull() & (F.col("user_id") != NO_ID_USER))
    return seen.groupBy("appid", "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct users per app and day, and over the ``days`` that end with it: appid, day, daily_users, weekly_users.

    Each summary is counted on its own day and merged into those that follow. Days without events get no row.
    """
    ends = summaries.select("appid", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end"), "day", "users")
    own = F.max(F.when(F.col("end") == F.col("day"), F.hll_sketch_estimate("users")))
    merged = ends.groupBy("appid", F.col("end").alias("day")).agg(own.alias("daily"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly"))
    return merged.where("daily IS NOT NULL").select("appid", "day", F.col("daily").cast("double").alias("daily_users"), F.col("weekly").cast("double").alias("weekly_users"))
