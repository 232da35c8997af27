"""Exact round trips through the writers: report text lines, partitioned JSON and ingest files."""

import os
import tempfile

from pyspark.sql import functions as F

from adlens.operators import reports
from adlens.operators.measures import MEASURES
from adlens.plans import reporting
from adlens.sinks.writers import read_partitioned_json, report_lines, write_json
from adlens.sources.tables import read_log
from tests.compare import spark_rows
from tests.conftest import data_root

SCHEMA = "k1 string, k2 string, " + ", ".join(f"{m} double" for m in MEASURES) + ", n long"


def _rows(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 19589.009, 1.0e7]
    return spark.createDataFrame([("广东", "广州", *values, 12), (None, "", *values, 0)], SCHEMA)


def test_report_line_layouts(spark):
    df = _rows(spark)
    ms = "1.0,2.0,3.0,4.0,5.0,6.0,7.0,19589.009,1.0E7"
    assert [r.value for r in report_lines(df, "csv", ["k1"]).collect()] == [f"广东,{ms}", f"null,{ms}"]
    assert [r.value for r in report_lines(df, "tuple_key", ["k1", "k2"]).collect()] == [
        f"(广东,广州),{ms}", f"(null,),{ms}"]
    assert report_lines(df, "tuple_list", ["k1"]).first().value == f"(广东,List({ms.replace(',', ', ')}))"
    assert [r.value for r in report_lines(df, "arrow", ["k1", "k2"]).collect()] == ["广东广州->12", "null->0"]


def test_city_report_text_round_trip(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = reports.kpi_by_region(read_log(spark, tables))
    path = os.path.join(tempfile.mkdtemp(prefix="adlens-text-"), "kpi_city")
    report_lines(rows, "tuple_key", ["provincename", "cityname"]).write.text(path)
    back = {}
    for line in spark.read.text(path).collect():
        key, rest = line.value[1:].split("),", 1)
        back[tuple(key.split(",", 1))] = tuple(float(x) for x in rest.split(","))
    def printed(v):
        return "null" if v is None else v

    want = {(printed(r.provincename), printed(r.cityname)): tuple(float(r[m]) for m in MEASURES)
            for r in rows.collect()}
    assert not any("," in p for p, _ in want)
    assert back == want


def test_partitioned_json_keeps_empty_and_null_values(spark):
    df = spark.createDataFrame([("a", "", 1), ("a", None, 2), ("", "x", 3), (None, None, 4)],
                               "p string, c string, n long")
    path = os.path.join(tempfile.mkdtemp(prefix="adlens-json-"), "out")
    write_json(df, path, partition_by=["p", "c"])
    back = read_partitioned_json(spark, path, ["p", "c"], "p string, c string, n long, part_p string, part_c string")
    assert spark_rows(back.select("p", "c", "n")) == spark_rows(df)


def test_partitioned_region_counts_equal_counts(spark):
    tables = os.path.join(data_root(), "odd")
    got = reporting.region_counts_partitioned_json(spark, tables)
    assert spark_rows(got.select("provincename", "cityname", "cn")) == spark_rows(
        reports.region_counts(read_log(spark, tables)))


def test_profile_cells_decode_to_the_profiles(spark):
    from adlens.operators import profiles
    from adlens.plans import tagging
    tables = os.path.join(data_root(), "odd")
    prof = tagging.user_tag_profiles(spark, tables).cache()
    cells = profiles.profile_cells(prof, 20261007)
    decoded = profiles.decode_profile_store(cells)
    assert spark_rows(decoded.select("row_key", "tag", "weight")) == spark_rows(prof)
    maps = profiles.profile_maps(prof)
    flat = maps.select("user_id", F.explode("tags").alias("tag", "weight"))
    assert spark_rows(flat) == spark_rows(prof)


def test_profile_store_job_rerun_leaves_store_unchanged(spark):
    from adlens.plans import tagging
    from adlens.sinks.profile_store import read_store
    tables = os.path.join(data_root(), "odd")
    path = os.path.join(tempfile.mkdtemp(prefix="adlens-store-"), "store")
    first = spark_rows(tagging.user_profile_store_job(spark, tables, store_path=path))
    second = spark_rows(tagging.user_profile_store_job(spark, tables, store_path=path))
    assert first == second == spark_rows(read_store(spark, path))
    assert sum(first.values()) > 0
