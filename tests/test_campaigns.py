"""Campaign, schema and identity jobs compared with plain Python over the same tables."""

import datetime
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash_centre
from adlens.operators import audience, clicks, geocode, identity, segments
from adlens.plans import campaigns, geo, nightly, tagging
from adlens.plans.identity import components_of_log, identity_edges
from adlens.sources.tables import read_log, read_table
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.logrows import log_df


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def seconds(text):
    try:
        at = datetime.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        return int(at.replace(tzinfo=datetime.timezone.utc).timestamp()) if len(text) == 19 else None
    except ValueError:
        return None


def attributed(rows):
    shown = defaultdict(list)
    for r in rows:
        if r.requestmode == 2 and r.iseffective == 1 and seconds(r.requestdate) is not None:
            shown[r.sessionid].append((seconds(r.requestdate), -r.advertisersid, r.requestdate))
    out = Counter()
    for r in rows:
        if r.requestmode == 3 and r.iseffective == 1:
            at, known = seconds(r.requestdate), (r.sessionid or "").strip(" \t　")
            at, minus, text = max((s for s in shown[r.sessionid] if known and at is not None and s[0] <= at), default=(None, None, None))
            out[r.sessionid, r.uuid, r.requestdate, text, None if at is None else -minus, None if at is None else seconds(r.requestdate) - at] += 1
    return out


def test_click_attribution(spark, tables):
    rows = read_log(spark, tables).select("sessionid", "uuid", "requestdate", "requestmode", "iseffective", "advertisersid").collect()
    assert Counter(map(tuple, campaigns.click_attribution(spark, tables).collect())) == attributed(rows)


def test_click_attribution_across_hours_ties_and_blanks(spark):
    def event(session, time, mode, advertiser=0):
        return {"sessionid": session, "requestdate": f"2026-10-{time}", "requestmode": mode, "iseffective": 1, "advertisersid": advertiser, "uuid": time}

    rows = [event("a", "01 10:00:00", 2, 7), event("a", "01 10:00:00", 2, 5), event("a", "01 10:00:00", 3), event("a", "01 10:59:59", 3),
            event("a", "03 11:00:00", 3), event("a", "03 11:00:00", 3), event("a", "01 09:59:59", 3), event("a", "03 12:00:00", 2, 1),
            event("　", "01 10:00:00", 2, 1), event("　", "01 10:00:00", 3), event("b", "41 10:00:00", 2, 1), event("b", "41 10:00:00", 3)]
    log = log_df(spark, rows)
    got = Counter(map(tuple, clicks.click_attribution(log).collect()))
    assert got == attributed(log.collect()) and sum(got.values()) == 7
    assert got["a", "03 11:00:00", "2026-10-03 11:00:00", "2026-10-01 10:00:00", 5, 176400] == 2


def test_click_peaks(spark, tables):
    log = read_log(spark, tables)
    events = defaultdict(list)
    for r in log.withColumn("user_id", tagging.primary_user_id()).distinct().collect():
        if r.requestmode == 3 and r.iseffective == 1 and seconds(r.requestdate) is not None and r.user_id != "其他":
            events[r.user_id].append((seconds(r.requestdate), r.requestdate))
    want = set()
    for user, own in events.items():
        peak, minus, start = max((sum(a <= b < a + 86400 for b, _ in own), -a, text) for a, text in own)
        want.add((user, len(own), peak, start))
    assert {tuple(r) for r in campaigns.user_click_peaks(spark, tables).collect()} == want


def test_schema_profile_of_every_document(spark, tables):
    n, bodies = Counter(), defaultdict(set)

    def walk(value, path, row):
        kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str)
                else "number" if isinstance(value, (int, float)) else "array" if isinstance(value, list) else "object")
        if path:
            n[path, kind] += 1
            bodies[path, kind].add(row)
        if kind == "object":
            for k, v in value.items():
                walk(v, f"{path}.{k}" if path else k, row)
        elif kind == "array":
            for v in value:
                walk(v, f"{path}[]", row)

    for r in read_table(spark, tables, "geocode_responses").collect():
        try:
            document = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(document, dict):
            walk(document, "", r.resp_id)
    got = {(r.path, r.type): (r.n, r.bodies) for r in geo.geocode_schema_profile(spark, tables).collect()}
    assert got == {k: (n[k], len(bodies[k])) for k in n}


def test_schema_profile_of_odd_documents(spark):
    documents = ['{"a":[1,"x",[]]}', '{"A":null,"a":true,"a":1.5}', ' {"b":{"c.d":{"e":[{"f":1e99},{"f":-3}]}}} ', "[1]", '{"a":1} x', "3", "{}", None]
    df = spark.createDataFrame(list(enumerate(documents)), "resp_id long, body string")
    got = {(r.path, r.type): (r.n, r.bodies) for r in geocode.schema_profile(df, lambda level: level.checkpoint()).collect()}
    assert got == {("a", "array"): (1, 1), ("a[]", "number"): (1, 1), ("a[]", "string"): (1, 1), ("a[]", "array"): (1, 1), ("A", "null"): (1, 1),
                   ("a", "number"): (1, 1), ("b", "object"): (1, 1), ("b.c.d", "object"): (1, 1), ("b.c.d.e", "array"): (1, 1),
                   ("b.c.d.e[]", "object"): (2, 1), ("b.c.d.e[].f", "number"): (2, 1)}


def test_lookalikes_and_associations(spark, tables):
    profiles = defaultdict(dict)
    for r in tagging.user_tag_profiles(spark, tables).collect():
        if r.user_id != "其他":
            profiles[r.user_id][r.tag] = r.weight
    clicked = defaultdict(set)
    for r in read_log(spark, tables).withColumn("user_id", tagging.primary_user_id()).where("requestmode = 3 AND iseffective = 1").collect():
        if r.user_id != "其他":
            clicked[r.advertisersid].add(r.user_id)
    chosen = min(clicked, key=lambda a: (-len(clicked[a]), a))
    model = sum((Counter(profiles[u]) for u in clicked[chosen]), Counter())
    length = lambda v: math.sqrt(sum(w * w for w in v.values()))
    want = {u: sum(w * model[t] for t, w in p.items()) / length(p) / length(model) for u, p in profiles.items() if u not in clicked[chosen]}
    rows = campaigns.audience_lookalikes(spark, tables).collect()
    assert {r.user_id: r.score for r in rows} == pytest.approx(want) and len(rows) == len(want) and {r.advertisersid for r in rows} == {chosen}

    held, both = Counter(t for p in profiles.values() for t in p), Counter((a, b) for p in profiles.values() for a in p for b in p if a != b)
    least = 0.05 * len(profiles)
    want = {k: (n, n / held[k[0]], n / held[k[0]] / (held[k[1]] / len(profiles))) for k, n in both.items() if n >= least}
    got = {(r.tag, r.other): (r.users, r.confidence, r.lift) for r in campaigns.tag_associations(spark, tables, 0.05).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_reach_frequency_counts_every_impression_once(spark, tables):
    log = read_log(spark, tables)
    person = {r["id"]: r["component"] for r in components_of_log(spark, log).collect()}
    shown = Counter((r.advertisersid, person[r.id]) for r in log.select("advertisersid", identity.first_id().alias("id"), "requestmode", "iseffective").collect()
                    if r.requestmode == 2 and r.iseffective == 1 and r.id)
    want = Counter((advertiser, n) for (advertiser, _), n in shown.items())
    assert {(r.advertisersid, r.times): r.people for r in campaigns.person_reach_frequency(spark, tables).collect()} == want


def test_active_users_are_near_the_exact_counts(spark, tables):
    days = defaultdict(set)
    for r in read_log(spark, tables).select("appid", "requestdate", tagging.primary_user_id().alias("u")).collect():
        if seconds(r.requestdate) is not None and r.u != "其他":
            days[r.appid, seconds(r.requestdate) // 86400].add(r.u)
    rows = campaigns.app_active_users(spark, tables).collect()
    assert len(rows) == len(days)
    for r in rows:
        day = (r.day - datetime.date(1970, 1, 1)).days
        assert r.daily_users == pytest.approx(len(days[r.appid, day]), rel=0.05)
        assert r.weekly_users == pytest.approx(len(set().union(*[days.get((r.appid, day - i), set()) for i in range(7)])), rel=0.05)


def test_nearest_business_areas(spark, tables):
    def metres(a, b):
        (y, x), (v, u) = (map(math.radians, p) for p in (a, b))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2))

    cells = lambda df: {r[0]: (r[1], r[2]) for r in df.select("geohash", *geohash_centre(F.col("geohash"))).collect()}
    cache = read_table(spark, tables, "geo_cache").where("geohash IS NOT NULL")
    areas = {r.geohash: [a for a in r.areas or [] if a is not None] for r in cache.collect()}
    known = {c: p for c, p in cells(cache).items() if areas[c]}
    want = {}
    for cell, place in cells(geo.event_geohash_cells(spark, tables)).items():
        if cell not in known:
            near = min(((round(metres(place, p)), c) for c, p in known.items() if metres(place, p) <= 20_000), default=(None, None))
            want[cell] = (near[1], near[0], areas.get(near[1]))
    got = {r.geohash: (r.near_geohash, r.distance_m, r.areas) for r in geo.nearest_business_areas(spark, tables, 20_000).collect()}
    assert got == want and any(v[0] for v in want.values())


def test_link_support(spark, tables):
    linked = defaultdict(set)
    for a, b in identity_edges(spark, tables).collect():
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    want = {(a, b, len(linked[a] & linked[b]), len(linked[a]), len(linked[b])) for a in linked for b in linked[a] if a < b}
    from adlens.plans.identity import identity_link_support
    assert {tuple(r) for r in identity_link_support(spark, tables).collect()} == want


def test_profile_history(spark):
    stored = spark.createDataFrame([("IMmd5x", 1, "t", 2), ("IMx", 3, "t", 5), ("MACy", 2, "t", 1), ("其他", 2, "u", 4), ("IMmd", 2, "u", 1)],
                                   "row_key string, day int, tag string, weight long")
    people = spark.createDataFrame([("IMx", "IMx"), ("MACy", "IMx")], "id string, component string")
    assert {tuple(r) for r in identity.profile_history(stored, people).collect()} == {
        ("IMx", "t", 8, 1, 3), ("其他", "u", 4, 2, 2), ("IMmd", "u", 1, 2, 2)}


def test_nightly_runs_from_text_files_equal_those_from_tables(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    text = {}
    for name, order in (("adlog_lines", "line_id"), ("app_dict_lines", "line_no"), ("stop_words", "word")):
        df = read_table(spark, tables, name)
        value = "word" if name == "stop_words" else "value"
        df.where(~F.col(value).rlike("[\r\n]")).orderBy(order).select(value).coalesce(1).write.text(f"{tmp_path}/{name}")
        text[name] = f"{tmp_path}/{name}"
    want = nightly.raw_log_profile_job(spark, tables)
    store = f"{tmp_path}/store"
    run = lambda: nightly.raw_log_profile_job(spark, tables, store_path=store, log_text=text["adlog_lines"], app_dict_text=text["app_dict_lines"],
                                              stop_words_text=text["stop_words"])
    first = spark_rows(run())
    assert first == spark_rows(want.join(read_table(spark, tables, "profile_store"), ["row_key", "family", "day"], "left_anti")
                               .unionByName(want.join(run(), ["row_key", "family", "day", "value"], "left_semi")).distinct())
    assert spark_rows(nightly.raw_log_report_job(spark, tables)) == spark_rows(
        nightly.raw_log_report_job(spark, tables, text["adlog_lines"], text["app_dict_lines"]))


def test_segments_part_users_with_unlike_tags(spark):
    rows = [(f"u{i}", tag, 1) for i in range(60) for tag in ("all", *(("golf", f"club{i % 4}") if i % 3 else ("chess", f"board{i % 4}")))]
    assigned = segments.assign_segments(spark.createDataFrame(rows, "user_id string, tag string, weight long"), 2)
    found = {(r.user_id, r.segment) for r in assigned.collect()}
    assert len(found) == 60 and len({(int(u[1:]) % 3 > 0, s) for u, s in found}) == 2
    described = {r.segment_users: r.segment_tags[0] for r in segments.describe_segments(assigned).collect()}
    assert described == {40: "golf", 20: "chess"}
    assert segments.assign_segments(spark.createDataFrame([], "user_id string, tag string, weight long"), 2).count() == 0


def test_profiles_are_not_shuffled_to_meet_a_small_audience(spark):
    profiles = spark.createDataFrame([("a", "x", 3), ("b", "x", 2), ("b", "y", 1), ("c", "z", 5)], "user_id string, tag string, weight long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the log were too large for a guess at the audience's size
    try:
        scored = audience.lookalikes(profiles, spark.createDataFrame([("a",), ("a",)], "user_id string"))
        assert {r.user_id: r.score for r in scored.collect()} == pytest.approx({"b": 2 / math.sqrt(5), "c": 0.0})
        assert "SortMergeJoin" not in scored._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
