"""User tag profiles and their wide-column store cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FAMILY = "tags"
# An item of a stored profile cell is "(" tag "," weight ")"; items are joined with commas.
CELL_ITEM_SPLIT = "(?<=,[0-9]{1,19}\\)),(?=\\()"
CELL_ITEM_PATTERN = "(?s)^\\((.*),([0-9]+)\\)\\z"


def sum_tags(tags: DataFrame, key: str = "user_id") -> DataFrame:
    """Summed weight per (key, tag); partial sums are combined in each task before the shuffle."""
    return tags.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profile_maps(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One map from tag to weight per user (tags are unique per user after ``sum_tags``)."""
    return profiles.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def profile_cells(profiles: DataFrame, day: int, key: str = "user_id", family: str = PROFILE_FAMILY) -> DataFrame:
    """One store cell per user: value is "(tag,weight),..." with items sorted by tag."""
    items = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(items, lambda x: F.concat(F.lit("("), x["tag"], F.lit(","),
                                                              x["weight"].cast("string"), F.lit(")"))), ",")
    return profiles.groupBy(key).agg(text.alias("value")).select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"), F.lit(day).cast("int").alias("day"), "value")


def decode_profile_store(store: DataFrame) -> DataFrame:
    """One row per (row_key, family, day, tag) of the stored cells, with the summed weight.

    Repeated copies of one cell count once; a tag repeated inside a cell is summed.
    """
    cells = store.dropDuplicates(["row_key", "family", "day"])
    items = cells.select("row_key", "family", "day",
                         F.explode(F.split(F.col("value"), CELL_ITEM_SPLIT, -1)).alias("item"))
    parsed = items.where(F.col("item") != "").select(
        "row_key", "family", "day",
        F.regexp_extract("item", CELL_ITEM_PATTERN, 1).alias("tag"),
        F.regexp_extract("item", CELL_ITEM_PATTERN, 2).alias("n"),
        F.col("item").rlike(CELL_ITEM_PATTERN).alias("_ok"),
    ).where("_ok")
    return parsed.groupBy("row_key", "family", "day", "tag").agg(F.sum(F.col("n").cast("long")).alias("weight"))


def latest_cells(store: DataFrame) -> DataFrame:
    """Each (row_key, family)'s cell with the greatest day, unchanged."""
    best = store.groupBy("row_key", "family").agg(F.max_by(F.struct("day", "value"), "day").alias("_c"))
    return best.select("row_key", "family", F.col("_c.day").alias("day"), F.col("_c.value").alias("value"))
