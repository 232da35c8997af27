"""Streaming jobs equal their batch counterparts after files land in two phases, with a stop
and restart from the checkpoint in between (no row lost or counted twice)."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.operators import clicks, geo, geocode, graph, identity, reports
from adlens.operators.lookups import stop_words
from adlens.plans import geo as geo_jobs
from adlens.plans import tagging
from adlens.plans.reporting import app_dictionary
from adlens.sources.tables import read_log, read_table
from adlens.streaming import pipelines
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.logrows import log_df

PARTS = 3


def tables():
    return os.path.join(data_root(), "sf0.001")


def land(df, folder, part):
    keyed = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    keyed.where(F.col("_p") == part).drop("_p").coalesce(1).write.mode("append").parquet(folder)


class TwoPhase:
    """Land parts 0-1, run the job, land part 2, run the job again on the same checkpoint."""

    def __init__(self, spark, df):
        self.spark, self.df = spark, df
        self.root = tempfile.mkdtemp(prefix="stream-")
        self.landing = os.path.join(self.root, "landing")

    def path(self, name):
        return os.path.join(self.root, name)

    def run(self, job):
        for p in range(PARTS - 1):
            land(self.df, self.landing, p)
        job(pipelines.file_stream(self.spark, self.landing, self.df.schema, 1))
        land(self.df, self.landing, PARTS - 1)
        return job(pipelines.file_stream(self.spark, self.landing, self.df.schema, 1))


def test_region_counts(spark):
    log = read_log(spark, tables())
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.region_counts_stream(s, tp.path("out"), tp.path("ckpt")))
    assert spark_rows(got.select("provincename", "cityname", "cn")) == spark_rows(reports.region_counts(log))


def test_kpi_by_app(spark):
    log = read_log(spark, tables())
    d = app_dictionary(spark, tables())
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.kpi_by_app_stream(s, d, tp.path("out"), tp.path("ckpt")))
    want = reports.kpi_by_app(log, d)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_poi_type_counts(spark):
    resp = read_table(spark, tables(), "geocode_responses")
    tp = TwoPhase(spark, resp)
    got = tp.run(lambda s: pipelines.poi_type_counts_stream(s, tp.path("out"), tp.path("ckpt")))
    assert spark_rows(got.select("type", "n")) == spark_rows(geocode.poi_type_counts(geocode.geocode_pois(resp)))


def test_geo_cache_refresh(spark):
    log = read_log(spark, tables())
    resp = read_table(spark, tables(), "geocode_responses")
    cache = read_table(spark, tables(), "geo_cache")
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.geo_cache_refresh_stream(s, resp, cache, tp.path("cache"), tp.path("ckpt")))
    want = geo_jobs.geo_cache_refresh(spark, tables())
    assert spark_rows(got) == spark_rows(want)


def test_identity_components(spark):
    log = read_log(spark, tables())
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.identity_components_stream(s, tp.path("labels"), tp.path("ckpt")))
    want = graph.connected_components(identity.identity_ids(log), identity.identity_edges(log))
    assert spark_rows(got.select("id", "component")) == spark_rows(want)


def test_user_profiles(spark):
    base = tables()
    log = read_log(spark, base)
    cache = geo_jobs.geo_cache_refresh(spark, base)
    initial = read_table(spark, base, "profile_store")
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.user_profiles_stream(
        s, app_dictionary(spark, base), stop_words(read_table(spark, base, "stop_words")), cache,
        tp.path("rows"), tp.path("store"), tp.path("ckpt"), tagging.PROFILE_DAY, initial_store=initial))
    want = tagging.user_profile_store_job(spark, base)
    assert spark_rows(got) == spark_rows(want)


def test_hourly_funnel_closes_hours_after_lateness(spark):
    def ev(t, mode=1, node=1):
        return {"requestdate": t, "requestmode": mode, "processnode": node, "appname": "A"}

    root = tempfile.mkdtemp(prefix="hourly-")
    landing = os.path.join(root, "landing")
    phases = [[ev("2026-10-01 10:05:00"), ev("2026-10-01 11:10:00")],
              [ev("2026-10-01 14:30:00")],
              [ev("2026-10-01 10:40:00"), ev("2026-10-01 15:00:00")],
              [ev("2026-10-01 18:00:00")]]
    seen = set()
    for i, rows in enumerate(phases):
        log_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        for name in sorted(os.listdir(landing)):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                stamp = 1_700_000_000 + 10 * i
                os.utime(os.path.join(landing, name), (stamp, stamp))
    d = spark.createDataFrame([], "appid string, appname string")
    schema = log_df(spark, phases[0]).schema
    got = pipelines.hourly_funnel_stream(pipelines.file_stream(spark, landing, schema, 1), d,
                                         os.path.join(root, "out"), os.path.join(root, "ckpt"), "2 hours")
    hours = {r.hour_start.hour: r.org_request for r in got.collect()}
    # Hours close once the watermark (latest event time minus 2 hours, 16:00 at the end) passes
    # their end; the 18:00 hour is still open. A row later than the watermark may or may not
    # count (Spark only guarantees to keep rows within the limit).
    assert set(hours) == {10, 11, 14, 15}
    assert hours[11] == 1 and hours[14] == 1 and hours[15] == 1 and hours[10] in (1, 2)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_streamed_click_attribution_equals_the_batch_job_after_a_restart(spark, table):
    log = read_log(spark, os.path.join(data_root(), table))
    tp = TwoPhase(spark, log)
    got = tp.run(lambda s: pipelines.click_attribution_stream(s, tp.path("events"), tp.path("out"), tp.path("ckpt"), 36_500))
    want = clicks.click_attribution(log)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_streamed_clicks_wait_for_late_impressions_but_not_for_ever(spark):
    event = lambda session, mode, at, advertiser=0: {"sessionid": session, "requestmode": mode, "iseffective": 1, "requestdate": at, "advertisersid": advertiser}
    batches = [[event("a", 3, "2024-01-10 10:00:00"), event("a", 3, "2024-01-10 10:00:00"), event("b", 3, "2024-01-01 10:00:00"), event("c", 3, "soon")],
               [event("a", 2, "2024-01-09 10:00:00", 7), event("b", 2, "2024-01-01 09:00:00", 8)],
               [event("a", 2, "2024-01-10 09:59:00", 9)]]
    root = tempfile.mkdtemp(prefix="stream-")
    for rows in batches:
        log = log_df(spark, rows)
        log.coalesce(1).write.mode("append").parquet(f"{root}/in")
        got = pipelines.click_attribution_stream(pipelines.file_stream(spark, f"{root}/in", log.schema), f"{root}/events", f"{root}/out", f"{root}/ckpt", 3)
    assert sorted((r.sessionid, r.advertisersid, r.delay_s) for r in got.collect()) == [("a", 9, 60), ("a", 9, 60), ("b", None, None), ("c", None, None)]
