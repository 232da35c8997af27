"""Connected components over DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest
vertex in O(log^2 n) rounds, where label propagation needs as many rounds as the diameter.

Text ids are replaced by numbers in the same order first, so rounds shuffle numbers only. Each
round takes two grouped minima, combined in each task before the shuffle, and joins them back to the
links. The minima are stored before their join: both sides of it are then plain shuffles, so adaptive execution can
split the partition that holds a hub (a placeholder id shared by many devices). Every step is written as a table in the
shared work folder, so a round costs the same whether it is the first or the last, and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlens.session import work_path
from adlens.sinks.writers import materialize


def stored(df: DataFrame) -> DataFrame:
    return materialize(df, work_path(df.sparkSession, "graph"))


def with_minimum(links: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``m``, the smallest ``value`` among the links with the same ``key``."""
    mins = stored(links.groupBy(F.col(key).alias("_key")).agg(F.min(value).alias("m")))
    return links.join(mins, links[key] == mins["_key"]).drop("_key")


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's closed neighbourhood."""
    both = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    return with_minimum(both, "u", "v").where("v > u").select(F.col("v").alias("src"), F.least("u", "m").alias("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and every neighbour smaller than u to the smallest of them (edges are (larger, smaller))."""
    ends = F.explode(F.array("src", "dst")).alias("src")
    return with_minimum(e, "src", "dst").select(ends, F.col("m").alias("dst")).where("src != dst").distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Number of edges and the sum of their 64-bit hashes: equal for equal edge sets."""
    return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def star_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) with dst the smallest vertex of src's component, for every other vertex.

    ``edges`` holds distinct (larger, smaller) pairs. The rounds end when one changes nothing.
    """
    before, now = None, _fingerprint(edges)
    while before != now:
        edges = stored(_small_star(stored(_large_star(edges))))
        before, now = now, _fingerprint(edges)
    return edges


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(id, component): the smallest vertex connected to each vertex, edge direction ignored.

    ``vertices`` may omit edge endpoints; every endpoint is a vertex too. A vertex with no
    edge labels itself.
    """
    # With a null at one end, both functions give the other end: a vertex linked to itself.
    pairs = stored(edges.select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
                   .where("src IS NOT NULL").distinct())
    ids = vertices.select(F.col(id_col).alias("id")).unionByName(
        pairs.select(F.explode(F.array("src", "dst")).alias("id"))).where("id IS NOT NULL").distinct()
    links = pairs.where("src != dst")
    if not isinstance(ids.schema["id"].dataType, StringType):
        stars = star_edges(links)
        return ids.join(stars, ids["id"] == stars["src"], "left").select("id", F.coalesce("dst", "id").alias("component"))

    numbered = stored(ids.sort("id").withColumn("n", F.monotonically_increasing_id()))
    number_of = lambda end, n: numbered.select(F.col("id").alias(end), F.col("n").alias(n))
    stars = star_edges(stored(links.join(number_of("src", "a"), "src").join(number_of("dst", "b"), "dst")
                              .select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    labels = numbered.join(stars, numbered["n"] == stars["src"], "left").select("id", F.coalesce("dst", "n").alias("label"))
    return labels.join(number_of("component", "label"), "label").select("id", "component")


def component_members(components: DataFrame, attrs: DataFrame, id_col: str = "id") -> DataFrame:
    """Re-key vertex attributes by component (inner join: vertices without attributes drop out)."""
    return attrs.join(components, id_col, "inner")
