"""Hand-written rows for number, keyword, profile and geocoder text, impressions, and folder streams."""

import pytest
from pyspark.sql import functions as F

from adlens.functions.numbers import parse_int
from adlens.operators import geocode, profiles, propensity, tags
from adlens.sources.tables import read_table
from adlens.streaming import jobs


def test_int_with_a_line_break_is_no_int(spark):
    df = spark.createDataFrame([("1\r",), ("1\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(parse_int(F.col("t"))).collect()] == [0, 0, 12]


def test_keyword_list_keeps_separators_before_a_line_break(spark):
    df = spark.createDataFrame([("a|b||\n",)], "keywords string")
    assert len(df.select(tags.keyword_list_tags()).first()[0]) == 4


def test_profile_items_may_hold_line_breaks_and_brackets(spark):
    df = spark.createDataFrame([("u", "tags", 1, "(Ka\nb,2)"), ("v", "tags", 1, "(LN(a1),(b,3)")],
                               "row_key string, family string, day int, value string")
    assert {(r.tag, r.weight) for r in profiles.decode_profile_store(df).collect()} == {("Ka\nb", 2), ("LN(a1),(b", 3)}


@pytest.mark.parametrize("body, whole", [('\t{"status":1}\r\n', True), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
                                         ('{"a":1}}', False), ('{"a":1,"a":2}', True), ("[]", False)])
def test_a_body_is_one_json_object(spark, body, whole):
    df = spark.createDataFrame([(body,)], "b string")
    assert geocode.with_document(df, "b").select(F.col("doc").isNotNull()).first()[0] is whole


def test_every_impression_is_labelled(spark, sf0001):
    log = read_table(spark, sf0001, "adlog")
    one = log.where("requestmode = 2").limit(1)
    twice = log.unionByName(one).unionByName(one)
    assert propensity.impressions_with_labels(twice).count() == twice.where("requestmode = 2").count()


def test_stream_over_a_folder_resumes(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "adlog")
    folder = f"file://{tmp_path}/tables/adlog.parquet"
    total = lambda df: df.agg(F.sum(df.columns[-1])).first()[0]
    log.repartition(3).write.parquet(folder)
    run = lambda: jobs.streaming_region_counts(spark, f"file://{tmp_path}/tables", work=f"file://{tmp_path}/work")
    assert total(run()) == log.count()
    log.limit(50).write.mode("append").parquet(folder)
    assert total(run()) == log.count() + 50
