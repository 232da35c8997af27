"""Identity resolution: device ids seen on one event belong to one user.

The identity graph has a vertex per device id and, for each event, a star from its first id
to all of its ids. Its connected components are the merged users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import ID_FAMILIES, ID_FORMS, all_user_ids


def with_user_ids(log: DataFrame) -> DataFrame:
    return log.withColumn("user_ids", all_user_ids())


def first_id() -> F.Column:
    return F.get(all_user_ids(), 0)


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct (first id, id) pairs of every event with ids, self pairs included."""
    ids = log.select(all_user_ids().alias("ids")).where(F.size("ids") > 0)
    return ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_ids(log: DataFrame) -> DataFrame:
    return log.select(F.explode(all_user_ids()).alias("id")).distinct()


def identity_vertices(event_tags_by_first_id: DataFrame, log: DataFrame) -> DataFrame:
    """Each event's tags on its first id, plus every id as a tag of itself with weight 0."""
    tagged = event_tags_by_first_id.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id"), "tag", F.col("weight").cast("int"))
    members = identity_ids(log).select("id", F.col("id").alias("tag"), F.lit(0).alias("weight"))
    return tagged.unionByName(members)


def component_sizes(components: DataFrame, log: DataFrame) -> DataFrame:
    """Member ids and events (by first id) per component.

    Events are counted per first id before the join, so a hot id costs one row per task.
    """
    per_id = log.select(first_id().alias("id")).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"))
    joined = components.join(per_id, "id", "left")
    return joined.groupBy("component").agg(
        F.count(F.lit(1)).alias("ids"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("events"),
    )


def unified_profiles(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Summed tag weights per component (tags are first summed per id, then per component)."""
    per_id = vertices.groupBy("id", "tag").agg(F.sum("weight").alias("w"))
    joined = per_id.join(components, "id", "inner")
    return joined.groupBy("component", "tag").agg(F.sum("w").cast("long").alias("weight"))


def family_id(user_id: str) -> F.Column:
    """A primary user id in the form that ``all_user_ids`` gives it: without the md5 or sha1 in its prefix."""
    hashed = "|".join(prefix for _, prefix in ID_FAMILIES)
    return F.regexp_replace(user_id, f"^({hashed})({'|'.join(form for form in ID_FORMS if form)})", "$1")


def profile_history(stored: DataFrame, components: DataFrame) -> DataFrame:
    """One long-term profile per person: owner, tag, weight (over all days and devices), first_day, last_day.

    ``stored`` holds decoded profile cells. An id without a component, such as that of events without a device, owns itself.
    Weights are summed per id before ids are joined with people.
    """
    per_id = stored.groupBy(family_id("row_key").alias("id"), "tag").agg(
        F.sum("weight").alias("weight"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per_id.join(components, "id", "left").groupBy(F.coalesce("component", "id").alias("owner"), "tag").agg(
        F.sum("weight").alias("weight"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def link_support(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """How many other ids confirm each link: id_a, id_b (the greater), support, links_a, links_b.

    A link is confirmed by every id linked to both of its ends. Triangles are found from their end with the fewest links, so
    an id with a million links opens no pairs of its own; no id opens more than the square root of twice the number of links.
    ``edges`` holds src and dst, direction ignored. ``store`` keeps a table that is read several times.
    """
    pairs = store(edges.where("src != dst").select(F.least("src", "dst").alias("id_a"), F.greatest("src", "dst").alias("id_b")).distinct())
    links = store(pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).groupBy("id").agg(F.count("*").alias("n")))
    of = lambda end: links.select(F.col("id").alias(f"id_{end}"), F.col("n").alias(f"links_{end}"))
    rated = store(pairs.join(of("a"), "id_a").join(of("b"), "id_b"))
    ends = [F.struct(F.col(f"links_{e}").alias("n"), F.col(f"id_{e}").alias("id")) for e in "ab"]
    upward = store(rated.select(F.least(*ends)["id"].alias("low"), F.greatest(*ends).alias("high")))
    other = upward.withColumnRenamed("high", "higher")
    corners = upward.join(other, "low").where("high < higher").select("low", F.col("high.id").alias("mid"), F.col("higher.id").alias("top"))
    sides = lambda a, b: F.struct(F.least(a, b).alias("id_a"), F.greatest(a, b).alias("id_b"))
    closed = corners.withColumn("p", sides("mid", "top")).join(pairs.select(F.struct("id_a", "id_b").alias("p")), "p")
    support = closed.select(F.explode(F.array("p", sides("low", "mid"), sides("low", "top"))).alias("p")).groupBy("p.id_a", "p.id_b").agg(
        F.count("*").alias("support"))
    return rated.join(support, ["id_a", "id_b"], "left").select("id_a", "id_b", F.coalesce("support", F.lit(0)).cast("long").alias("support"), "links_a", "links_b")
