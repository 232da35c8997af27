"""Report text layouts and table writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.measures import MEASURES


def _text(c: Column) -> Column:
    """Text of a value as the JVM prints it ("null" for null, doubles like 3.0 or 1.0E7)."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def _measures_as_doubles() -> list[Column]:
    return [_text(F.col(m).cast("double")) for m in MEASURES]


def report_lines(df: DataFrame, layout: str, key_cols: list[str]) -> DataFrame:
    """Format report rows as text lines.

    csv         key,m1,...,m9
    tuple_key   (k1,k2),m1,...,m9
    tuple_list  (key,List(m1, m2, ..., m9))
    arrow       key...tag->n (the key columns are concatenated, then "->" and the count)
    """
    keys = [_text(F.col(k)) for k in key_cols]
    if layout == "csv":
        line = F.concat_ws(",", *keys, *_measures_as_doubles())
    elif layout == "tuple_key":
        line = F.concat_ws(",", F.concat(F.lit("("), F.concat_ws(",", *keys), F.lit(")")), *_measures_as_doubles())
    elif layout == "tuple_list":
        line = F.concat(F.lit("("), F.concat_ws(",", *keys), F.lit(",List("),
                        F.concat_ws(", ", *_measures_as_doubles()), F.lit("))"))
    elif layout == "arrow":
        line = F.concat(*keys, F.lit("->"), _text(F.col("n")))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return df.select(line.alias("value"))


def write_report_text(df: DataFrame, path: str, layout: str, key_cols: list[str], mode: str = "errorifexists") -> None:
    report_lines(df, layout, key_cols).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Snappy Parquet; by default fails when the path exists. Partitioned output is first
    rebalanced on the partition columns, so each folder gets few files."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).option("compression", "snappy") \
            .partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).option("compression", "snappy").parquet(path)


PARTITION_PREFIX = "part_"


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """JSON lines, optionally one directory per value of the ``partition_by`` columns.

    The directories use copies of the columns (``part_<col>``), so the data files keep the
    values themselves: an empty-string directory value would otherwise read back as null.
    """
    if partition_by:
        df = df.select("*", *[F.col(c).alias(PARTITION_PREFIX + c) for c in partition_by])
        parts = [PARTITION_PREFIX + c for c in partition_by]
        df.hint("rebalance", *parts).write.mode(mode).partitionBy(*parts).json(path)
    else:
        df.write.mode(mode).json(path)


def read_partitioned_json(spark: SparkSession, path: str, partition_by: list[str], schema=None) -> DataFrame:
    """Read ``write_json(..., partition_by=...)`` output with the values as written."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.json(path)
    return df.drop(*[PARTITION_PREFIX + c for c in partition_by])


def write_single_json_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A small report as exactly one JSON-lines file (all rows go through one task)."""
    df.coalesce(1).write.mode(mode).json(path)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a relational table; running it again appends the rows again."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, cutting the lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)
