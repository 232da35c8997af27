"""Keyed tables: the latest rows of each key, unaffected by writes that were broken off."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.sinks.keyed_table import read_keyed, upsert_keyed

SCHEMA = "a string, b int, n long"
KEYS = ["a", "b"]


def rows_at(spark, path, **options):
    return sorted((tuple(r) for r in read_keyed(spark, path, KEYS, SCHEMA, **options).collect()), key=str)


def upsert(spark, path, rows):
    upsert_keyed(spark.createDataFrame(rows, SCHEMA), path)


def test_latest_rows_of_each_key(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert rows_at(spark, path) == []
    upsert(spark, path, [])
    assert rows_at(spark, path) == []
    upsert(spark, path, [("x", 1, 1), ("x", None, 2), (None, None, 3), ("y", 1, 4)])
    before = read_keyed(spark, path, KEYS, SCHEMA)
    upsert(spark, path, [("x", None, 20), (None, None, 30), ("z", 1, 5)])
    want = sorted([("x", 1, 1), ("x", None, 20), (None, None, 30), ("y", 1, 4), ("z", 1, 5)], key=str)
    assert rows_at(spark, path) == want
    assert before.count() == 4
    upsert(spark, path, [])
    upsert(spark, path, [("z", 1, 5)])
    assert rows_at(spark, path) == want
    assert rows_at(spark, path, matching=spark.createDataFrame([("x",), ("q",)], "a string")) == [("x", 1, 1), ("x", None, 20)]


def test_an_upsert_leaves_existing_files_alone(spark, tmp_path):
    path = f"{tmp_path}/table"
    files = lambda: {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(path) for f in names if f.endswith("parquet")}
    upsert(spark, path, [("x", i, i) for i in range(100)])
    first = files()
    upsert(spark, path, [("x", 1, 0)])
    assert first and first.items() < files().items()


def test_a_write_broken_off_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/table"
    upsert(spark, path, [("x", i, i) for i in range(50)])
    before = rows_at(spark, path)
    fails = spark.range(0, 50, 1, 5).select(F.lit("x").alias("a"), F.col("id").cast("int").alias("b"),
                                            F.when(F.col("id") == 49, F.raise_error(F.lit("stop")).cast("long")).otherwise(-1).alias("n"))
    with pytest.raises(Exception, match="stop"):
        upsert_keyed(fails, path)
    assert rows_at(spark, path) == before
    upsert(spark, path, [("x", 3, -1)])
    assert ("x", 3, -1) in rows_at(spark, path) and len(rows_at(spark, path)) == 50
