"""Geocoder JSON handling, the cache refresh, and the profile store upsert."""

import datetime
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from adlens.operators import geo, geocode
from adlens.sinks.profile_store import read_store, upsert_cells
from tests.logrows import log_df

# Made-up geocoder answers covering success, failure, odd element kinds and broken JSON.
BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},{"name":"Dock"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":[],"type":"food;bar|shop;mall"}]}}',
    '{"status":"0","regeocode":{"pois":[{"businessarea":"Skipped","type":"skipped"}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},'
    '"pois":[[],{"businessarea":"North,Dock","type":"food"}]}}',
    '{"status":"1"}',
    '{not json',
    '{"response":{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Wrapped"}]}}}}',
    '{"status":"1","regeocode":[]} trailing',
]


def responses(spark):
    return spark.createDataFrame([(i, f"cell{i}", datetime.datetime(2026, 10, 1), b) for i, b in enumerate(BODIES)],
                                 "resp_id long, geohash string, fetched_at timestamp, body string")


def test_business_areas(spark):
    got = {r.resp_id: r.areas for r in geocode.response_business_areas(responses(spark)).collect()}
    assert got == {0: ["North", "Dock"], 1: [], 2: [], 3: [], 4: [], 5: ["Wrapped"], 6: []}


def test_pois_and_counts(spark):
    pois = geocode.geocode_pois(responses(spark))
    assert sorted((r.resp_id, r.businessarea, r.type) for r in pois.collect()) == [
        (0, "North", "food;cafe"), (0, "[]", "food;bar|shop;mall"), (2, "North,Dock", "food")]
    areas = {r.businessarea: r.n for r in geocode.poi_business_area_counts(pois).collect()}
    assert areas == {"North": 2, "Dock": 1}
    types = {r.type: r.n for r in geocode.poi_type_counts(pois).collect()}
    assert types == {"food": 3, "cafe": 1, "bar|shop": 1, "mall": 1}


def test_bad_response_reasons(spark):
    got = {r.resp_id: r.reason for r in geocode.bad_responses(responses(spark)).collect()}
    assert got == {1: "failed", 3: "incomplete", 4: "malformed", 6: "malformed"}


def test_refresh_then_tag_every_event(spark):
    # Two events share one uncached cell; both get its areas after the refresh.
    log = log_df(spark, [{"long1": "116.310003", "lat": "39.991957", "imei": "a"},
                         {"long1": "116.310003", "lat": "39.991957", "imei": "b"}])
    cells = geo.with_geohash(geo.located_events(log.withColumn("user_id", F.col("imei")), keep=["user_id"]))
    cache = spark.createDataFrame([("zzzzzz", ["Old"])], "geohash string, areas array<string>")
    answers = spark.createDataFrame(
        [(1, "wx4ew8", datetime.datetime(2026, 10, 1), BODIES[1]),
         (2, "wx4ew8", datetime.datetime(2026, 10, 2), BODIES[0])],
        "resp_id long, geohash string, fetched_at timestamp, body string")
    misses = geo.cache_misses(cells, cache)
    assert [r.geohash for r in misses.collect()] == ["wx4ew8"]
    resolved = geo.resolve_from_responses(misses, answers)
    assert [r.resp_id for r in resolved.collect()] == [2]
    refreshed = geo.refreshed_cache(cache, resolved)
    assert sorted(r.geohash for r in refreshed.collect()) == ["wx4ew8", "zzzzzz"]
    again = geo.refreshed_cache(refreshed, geo.resolve_from_responses(geo.cache_misses(cells, refreshed), answers))
    assert again.count() == refreshed.count()
    got = Counter((r.user_id, r.tag) for r in geo.business_area_tags(cells, refreshed).collect())
    assert got == Counter({("a", "North"): 1, ("a", "Dock"): 1, ("b", "North"): 1, ("b", "Dock"): 1})


def test_function_resolver_called_once_per_cell(spark):
    misses = spark.createDataFrame([("c1", 1.0, 2.0), ("c2", 3.0, 4.0)], "geohash string, lon double, lat double")

    def answer(cell, lon, lat):
        return '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"' + cell + '"}]}}}'

    resolved = geo.resolve_with_function(misses, answer, parallelism=2)
    got = {r.geohash: r.body for r in resolved.collect()}
    assert set(got) == {"c1", "c2"} and '"c1"' in got["c1"]


def test_store_upsert_keeps_other_cells(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    cell = "row_key string, family string, day int, value string"
    upsert_cells(spark, spark.createDataFrame([("a", "tags", 1, "(x,1)"), ("b", "tags", 1, "(y,1)")], cell), path)
    upsert_cells(spark, spark.createDataFrame([("a", "tags", 1, "(x,2)")], cell), path)
    upsert_cells(spark, spark.createDataFrame([("a", "tags", 2, "(z,1)")], cell), path)
    after = sorted(tuple(r) for r in read_store(spark, path).collect())
    assert after == [("a", "tags", 1, "(x,2)"), ("a", "tags", 2, "(z,1)"), ("b", "tags", 1, "(y,1)")]
    upsert_cells(spark, spark.createDataFrame([("a", "tags", 2, "(z,1)")], cell), path)
    assert sorted(tuple(r) for r in read_store(spark, path).collect()) == after


def test_a_body_is_parsed_once(spark):
    for job in (geocode.response_business_areas, geocode.geocode_pois):
        plan = job(responses(spark))._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("parsejson") + plan.count("parse_json") == 1


def test_nested_members_survive_an_inferred_schema(spark, tmp_path):
    docs = responses(spark).where("resp_id IN (0, 1, 3)")  # with elements of several kinds, an array would hold text
    schema = geocode.inferred_schema(docs.select("body"), f"file://{tmp_path}/text")
    got = {r.resp_id: r for r in geocode.regeocode_projection(docs, schema).collect()}
    assert got[1].status == "0" and '"businessarea":"Skipped"' in got[1].regeocode and got[3].regeocode is None
