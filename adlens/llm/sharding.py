"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a number for each record key from a hash of both, and the record goes to the highest
draw. A new shard only takes the records it wins, so nothing moves between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import work_path
from adlens.sources.tables import read_table


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard of a key, from 0; a shard's share of the keys follows its weight. A null key is a key of its own."""
    draws = []
    for shard, weight in enumerate(weights):
        # 52 bits of the hash make a number between 0 and 1; -weight / ln(it) is the weighted draw.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key.isNull(), key), 12)
        draws.append(F.struct((-F.lit(float(weight)) / F.ln((bits + 0.5) / float(2**52))).alias("draw"),
                              F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a new column ``slot``.

    Rows are numbered within blocks of the stored table, and each block starts where the ones before it
    end. So no shard and no key has to fit into one task, however many rows it has.
    """
    path = work_path(rows.sparkSession, "shards")
    rows = rows.drop("slot")
    # Numbered names, so that a caller's columns may be called anything.
    plain = rows.toDF(*["shard" if c == shard else f"column_{i}" for i, c in enumerate(rows.columns)])
    plain.withColumn("seq", F.monotonically_increasing_id()).withColumn("block", F.shiftright("seq", 16)).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    blocks = stored.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = blocks.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n"))
                           .alias("before"))
    in_block = F.row_number().over(Window.partitionBy("shard", "block").orderBy("seq")) - 1
    return stored.withColumn("slot", in_block.cast("long")).join(starts, ["shard", "block"]).withColumn(
        "slot", F.col("slot") + F.col("before")).select(*plain.columns, "slot").toDF(*rows.columns, "slot")


def sharded_documents(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Put every document into one of 24 equal shards by its doc_id.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``key``: only doc_id and the
    number of shards decide), shard, slot (place in the shard) and grown_shard (the shard with one more).
    A null text has no bytes and the checksum of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
