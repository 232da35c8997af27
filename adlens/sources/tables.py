"""Named Parquet tables under one folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed ad log (see ``adlens.schema``)."""
    return read_table(spark, base, "adlog")
