"""Audiences: users like those who clicked, and how often people saw an advertiser's ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_USER, primary_user_id
from adlens.operators.clicks import CLICKS, IMPRESSIONS
from adlens.operators.identity import first_id
from adlens.operators.joins import bounded_broadcast
from adlens.session import work_path
from adlens.sinks.writers import materialize


def clickers(log: DataFrame) -> DataFrame:
    """Users with a device id who clicked an advertiser's ads: advertisersid, user_id."""
    return log.where(CLICKS).select("advertisersid", primary_user_id().alias("user_id")).where(F.col("user_id") != NO_ID_USER).distinct()


def most_clicked_advertiser(clicked: DataFrame) -> int | None:
    """The advertiser with the most clicking users, ties to the smallest id; None without clicks."""
    first = clicked.groupBy("advertisersid").count().orderBy(F.desc("count"), "advertisersid").first()
    return first and first["advertisersid"]


def lookalikes(profiles: DataFrame, audience: DataFrame) -> DataFrame:
    """Every user outside the audience with the cosine of the user's profile and the audience's summed one: user_id, score.

    ``profiles`` holds (user_id, tag, weight), ``audience`` user_ids. A user without a tag in common scores 0.
    """
    spark = profiles.sparkSession
    members = materialize(audience.select("user_id").distinct().withColumn("member", F.lit(True)), work_path(spark, "audience"))
    # Profiles meet the audience once, on their way to storage, and are not shuffled for it unless it is large.
    marked = materialize(profiles.where(F.col("user_id") != NO_ID_USER).join(bounded_broadcast(members), "user_id", "left"),
                         work_path(spark, "profiles"))
    model = materialize(marked.where("member").groupBy("tag").agg(F.sum("weight").alias("wanted")), work_path(spark, "wanted"))
    square = lambda c: F.sum(F.col(c).cast("double") * F.col(c))
    length = F.sqrt(F.lit(model.agg(square("wanted")).first()[0] or 0.0))
    # One row a tag: small enough to send to every task as a rule, joined by a shuffle otherwise.
    scored = marked.where("member IS NULL").join(bounded_broadcast(model), "tag", "left").groupBy("user_id").agg(
        F.sum(F.col("weight").cast("double") * F.coalesce("wanted", F.lit(0))).alias("dot"), F.sqrt(square("weight")).alias("own"))
    return scored.select("user_id", F.when(F.col("dot") > 0, F.col("dot") / F.col("own") / length).otherwise(0.0).alias("score"))


def reach_frequency(log: DataFrame, components: DataFrame) -> DataFrame:
    """How many people saw an advertiser's ads once, twice and so on: advertisersid, times, people.

    ``components`` maps device ids to people (id, component). Impressions without a device id are left out. Impressions are
    counted per device before devices are joined with people, so a busy device costs one row a task.
    """
    per_device = log.where(IMPRESSIONS).select("advertisersid", first_id().alias("id")).where("id IS NOT NULL") \
        .groupBy("id", "advertisersid").agg(F.count("*").alias("n"))
    per_person = per_device.join(components, "id").groupBy("component", "advertisersid").agg(F.sum("n").alias("times"))
    return per_person.groupBy("advertisersid", "times").agg(F.count("*").alias("people"))


def tag_associations(profiles: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Ordered pairs of tags that at least ``least_share`` of all users hold together: tag, other, users, confidence, lift.

    Confidence is the share of the tag's users who hold the other one too; lift compares that with the other one's share of
    all users. Only tags held by that many users can be part of such a pair, so all others go before pairs are formed, and
    at most 1 / least_share times the mean number of tags per user are left.
    """
    held = profiles.where(F.col("user_id") != NO_ID_USER).select("user_id", "tag").distinct()
    users = held.select("user_id").distinct().count()
    least = least_share * users
    frequent = held.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = bounded_broadcast(frequent)
    rows = held.join(frequent, "tag").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("tag", "n"))).alias("tags"))
    a = rows.select(F.posexplode("tags").alias("at", "a"), "tags")
    pairs = a.select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b")).groupBy("a", "b").agg(
        F.count("*").alias("users")).where(F.col("users") >= least)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "users")
    confidence = F.col("users") / F.col("p.a.n")
    return both.select(F.col("p.a.tag").alias("tag"), F.col("p.b.tag").alias("other"), "users", confidence.alias("confidence"),
                       (confidence / (F.col("p.b.n") / F.lit(users))).alias("lift"))
