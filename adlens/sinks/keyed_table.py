"""Parquet tables updated by key.

Every upsert is one partition, ``batch=<n>``, that Spark swaps in as a whole once all its files are written. Readers take, for each
key, the rows of the latest batch that holds it. So an upsert writes only its own rows, one that is broken off
changes nothing, and repeating it leaves the same table. One writer at a time; keys compare null-safely.

A table with very many batches is shortened by writing what ``read_keyed`` gives to a new path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_batches(spark: SparkSession, path: str, schema: str = "") -> DataFrame | None:
    """All rows at ``path`` with their ``batch``; None if there is no such folder."""
    try:
        return spark.read.schema(f"{schema}, batch long".lstrip(", ")).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_batch(spark: SparkSession, path: str) -> int | None:
    """Number of the latest upsert; None before the first one with rows."""
    rows = read_batches(spark, path)
    return None if rows is None else rows.agg(F.max("batch")).first()[0]


def read_keyed(spark: SparkSession, path: str, keys: list[str], schema: str, matching: DataFrame | None = None) -> DataFrame:
    """The table as it is now; later upserts do not change the result. A table without upserts is empty.

    With ``matching``, whose columns are key columns, only keys that it lists are read on and merged.
    """
    rows = read_batches(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    if matching is not None:
        rows = rows.join(matching, matching.columns, "left_semi")
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_age", F.rank().over(latest_first)).where("_age = 1").drop("batch", "_age")


def put_batch(rows: DataFrame, path: str, batch: int, by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as the given batch, split further by the columns ``by``; the same batch written again replaces itself."""
    rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").parquet(path)


def upsert_keyed(rows: DataFrame, path: str) -> None:
    """Replace the rows of ``path`` whose key appears in ``rows`` and add the new keys."""
    last = last_batch(rows.sparkSession, path)
    put_batch(rows, path, 0 if last is None else last + 1)
