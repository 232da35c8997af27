"""Audience segments: groups of users with similar tag profiles, and the tags that tell each group apart."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_USER

HASH_FEATURES = 1 << 12


def assign_segments(profiles: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Group users by the tags they hold, with k-means: user_id, tags, segment (from 0).

    ``profiles`` holds (user_id, tag, weight). All tags count alike, so that a segment forms around tags that many users share, not
    around rare ones. Tags are hashed, so the size of the model doesn't grow with the data. Users without a device id are left out. No users, no rows.
    """
    users = profiles.where(F.col("user_id") != NO_ID_USER).groupBy("user_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    steps = [HashingTF(inputCol="tags", outputCol="held", numFeatures=HASH_FEATURES, binary=True),
             Normalizer(inputCol="held", outputCol="features"), KMeans(k=segments, seed=seed, predictionCol="segment")]
    return Pipeline(stages=steps).fit(users).transform(users).select("user_id", "tags", "segment")


def describe_segments(assigned: DataFrame, tags: int = 5) -> DataFrame:
    """One row per segment: segment, segment_users, segment_tags.

    The tags are those whose share of the segment's users is furthest above their share of all users, ties by name.
    """
    sizes = assigned.groupBy("segment").agg(F.count("*").alias("segment_users"))
    sizes = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("segment_users").alias("users"))))  # one row
    held = assigned.select("segment", F.explode("tags").alias("tag")).groupBy("segment", "tag").agg(F.count("*").alias("n"))
    above = F.col("n") / F.col("segment_users") - F.sum("n").over(Window.partitionBy("tag")) / F.col("users")
    ranked = held.join(F.broadcast(sizes), "segment").withColumn("above", above).withColumn(
        "rank", F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("above"), "tag"))).where((F.col("rank") <= tags) & (F.col("above") > 0))
    named = ranked.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("rank", "tag"))).alias("t")).select("segment", F.col("t.tag").alias("segment_tags"))
    return sizes.drop("users").join(named, "segment", "left")
