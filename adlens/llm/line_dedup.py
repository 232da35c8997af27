"""Remove blocks of lines that repeat across or within documents, with SQL functions alone.

Every line with text and the next one form a pair, together with the blank lines between them. A repeated block of
lines is a run of repeated pairs, so it is found whole, wherever it stands and however short it is. A single line that
repeats is no block, nor are two very short ones, such as closing brackets. Pairs with equal hashes are compared byte by
byte before any is removed, and a pair goes only if the place that is to keep it loses none of its lines itself. So whatever
is taken out of a text still stands together elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.documents import document_key, keeps_columns, with_text
from adlens.session import work_path
from adlens.sources.tables import read_table

LEAST_CHARS = 20


def line_pairs(docs: DataFrame) -> DataFrame:
    """Pairs of successive lines with text, LEAST_CHARS or more in both: key, first line (from 1), lines, digest. ``docs`` has key and text."""
    lines = docs.where("text IS NOT NULL").select("key", F.split("text", "\n").alias("l"))
    filled = lines.select("key", "l", F.filter(F.sequence(F.lit(1), F.size("l")), lambda i: F.get("l", i - 1).rlike(r"\S")).alias("at"))
    count = F.greatest(F.size("at") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("at", 1, count), F.slice("at", 2, count), lambda a, b: F.struct(
        a.alias("first"), (b - a + 1).alias("lines"), F.when(F.length(F.get("l", a - 1)) + F.length(F.get("l", b - 1)) >= LEAST_CHARS, F.xxhash64(F.slice("l", a, b - a + 1))).alias("digest")))
    # A plain explode would work out all pairs twice, first to see whether there are any.
    return filled.select("key", F.explode_outer(pairs).alias("p")).where("p.digest IS NOT NULL").select("key", "p.*")


@keeps_columns
def remove_repeated_blocks(docs: DataFrame) -> DataFrame:
    """The documents without repeated blocks of lines: same rows and columns, ``text`` and ``n_chars`` up to date.

    Of equal pairs of lines the one with the smallest document key stays. Repeated rows count as one document and keep the same
    text. Null texts and texts of one line stay as they are.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_key", document_key())
    texts = keyed.select(F.col("_key").alias("key"), F.col("text").cast("string"))
    path = work_path(spark, "line-pairs")
    line_pairs(texts).write.parquet(path)
    pairs = spark.read.parquet(path)
    place = F.struct("key", "first")
    seen = pairs.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").drop("last")
    marks = pairs.join(seen, "digest").groupBy("key").agg(F.collect_set(F.struct("first", "lines", "digest", "kept")).alias("marks"))
    # Only pairs with repeated hashes get their text.
    with_body = F.transform("marks", lambda m: F.struct(m["first"].alias("first"), m["lines"].alias("lines"), m["digest"].alias("digest"),
                                                        m["kept"].alias("kept"), F.array_join(F.slice("l", m["first"], m["lines"]), "\n").alias("body")))
    path = work_path(spark, "repeated-pairs")
    texts.join(marks, "key").select("key", "marks", F.split("text", "\n").alias("l")).select("key", F.explode_outer(with_body).alias("p")) \
        .select("key", "p.*").write.parquet(path)
    repeated = spark.read.parquet(path)
    kept = repeated.where(place == F.col("kept"))
    # Equal bytes, not just equal hashes, decide; both sides are joined by hash.
    path = work_path(spark, "removable-pairs")
    repeated.where(place != F.col("kept")).join(kept.select("digest", F.col("body").alias("kept_body")).distinct(), "digest") \
        .where("body = kept_body").select("key", "first", "lines", "digest").write.parquet(path)
    removable = spark.read.parquet(path)
    line = F.explode(F.sequence("first", F.col("first") + F.col("lines") - 1)).alias("line")
    broken = kept.select("key", "digest", line).join(removable.select("key", line).distinct(), ["key", "line"], "left_semi").select("digest").distinct()
    lines = removable.join(broken, "digest", "left_anti").select(F.col("key").alias("_key"), line).groupBy("_key").agg(F.collect_set("line").alias("_gone"))
    text = F.split("text", "\n")
    rest = F.array_join(F.transform(F.array_except(F.sequence(F.lit(1), F.size(text)), "_gone"), lambda i: F.get("_lines", i - 1)), "\n")
    joined = keyed.join(lines, "_key", "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), text))
    return with_text(joined, F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns)


def documents_without_repeated_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The documents table with each repeated block of lines kept in one place only."""
    return remove_repeated_blocks(read_table(spark, base, "documents"))
