"""Hand-written cases for the exact semantics of parsing, measures, tags, ids and geohash."""

from collections import Counter

from pyspark.sql import functions as F

from adlens.functions.geohash import geohash
from adlens.functions.numbers import parse_double, parse_int
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.operators import reports, tags
from adlens.operators.geo import located_events
from adlens.operators.lookups import app_dict_from_lines
from adlens.sources import log_text
from tests.logrows import log_df


def test_lenient_ints(spark):
    df = spark.createDataFrame([(s,) for s in ["+5", "", " 1", "1.5", "1e3", "2147483648", "-2147483648", "007", None]],
                               "s string")
    got = [r[0] for r in df.select(parse_int(F.col("s"))).collect()]
    assert got == [5, 0, 0, 0, 0, 0, -2147483648, 7, 0]


def test_lenient_doubles(spark):
    texts = [" 1.5 ", "1.5d", "1e3", "", "nan", "inf", "NaN", "-Infinity", "x", "1.", ".5", "+2F", "\t3\n", "1_0"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_double(F.col("s"))).collect()]
    assert got[:6] == [1.5, 1.5, 1000.0, 0.0, 0.0, 0.0]
    assert got[6] != got[6]
    assert got[7:] == [float("-inf"), 0.0, 1.0, 0.5, 2.0, 3.0, 0.0]


def test_raw_line_width_rules(spark):
    line85 = ",".join(["1"] * 85)
    lines = spark.createDataFrame([
        (1, ",".join(["1"] * 84)), (2, line85), (3, line85 + ",x,y"), (4, "," * 84), (5, "a\"b,\"c" + "," * 84), (6, ""),
    ], "line_id long, value string")
    kept = {r["line_id"] for r in log_text.ingest_lines(lines, keep=["line_id"]).collect()}
    assert kept == {2, 3, 4, 5}
    rejected = {r["line_id"]: r["n_fields"] for r in log_text.rejected_lines(lines).collect()}
    assert rejected == {1: 84, 6: 1}


def test_core_and_sql_rules_differ(spark):
    log = log_df(spark, [
        {"provincename": "P", "cityname": "A", "requestmode": 1, "processnode": 4},
        {"provincename": "P", "cityname": "A", "requestmode": 3, "iseffective": 1},
        {"provincename": "P", "cityname": "B", "iseffective": 1, "isbilling": 1, "iswin": 1, "adorderid": 0,
         "winprice": 2000.0, "ispid": 2},
    ])
    core = reports.kpi_by_region(log).where("cityname = 'A'").first()
    assert (core.org_request, core.effe_request, core.ad_request, core.show_sum) == (0, 0, 0, 1)
    sub = {(r.provincename, r.cityname, r.level): r for r in reports.kpi_region_with_subtotals(log).collect()}
    a = sub[("P", "A", "city")]
    assert (a.org_request, a.effe_request, a.ad_request, a.show_sum, a.click_sum) == (1, 1, 1, 0, 1)
    b = sub[("P", "B", "city")]
    assert b.ad_consumer == 2.0 and b.bid_sum == 0 and b.win_rate == 0.0
    assert core.ad_consumer == 0.0
    p = sub[("P", None, "province")]
    assert p.org_request == 1 and p.ad_consumer == 2.0
    legacy = {(r.provincename, r.cityname) for r in reports.kpi_region_with_subtotals_legacy(log).collect()}
    assert ("B", "P") in legacy and ("P", "A") in legacy


def test_win_rate_can_exceed_one(spark):
    paid = {"iseffective": 1, "isbilling": 1, "iswin": 1, "adorderid": 5}
    log = log_df(spark, [dict(paid, ispid=1), dict(paid, ispid=2)])
    row = reports.kpi_region_with_subtotals(log).where("level = 'city'").first()
    assert (row.bid_sum, row.bid_success_sum, row.win_rate) == (1, 2, 2.0)


def test_ad_space_codes(spark):
    log = log_df(spark, [{"adspacetype": t} for t in [-1, 0, 9, 10, 120]])
    got = sorted(r.tag for r in tags.row_local_tags(log, tags.ad_space_tags).collect())
    assert got == ["LC09", "LC10", "LC120"]
    report = sorted(r.tag for r in reports.user_adspace_counts(log).collect())
    assert report == sorted(["LC0-1", "LC00", "LC09", "LC10", "LC120"])


def test_bbox_bounds(spark):
    rows = [{"long1": lo, "lat": la} for lo, la in
            [("22", "3"), ("136", "53"), ("21.9", "3"), ("136", "53.1"), ("", ""), ("abc", "30"), ("NaN", "30")]]
    got = [(r.lon, r.lat) for r in located_events(log_df(spark, rows)).collect()]
    assert got == [(22.0, 3.0), (136.0, 53.0)]


def test_user_ids_blank_rules(spark):
    log = log_df(spark, [
        {"imei": "\t", "macmd5": "x"},
        {"imei": "　", "mac": " "},
        {"imei": "Aa", "imeimd5": "Aa"},
    ])
    rows = log.select(primary_user_id().alias("u"), all_user_ids().alias("ids")).collect()
    assert (rows[0].u, rows[0].ids) == ("MACmd5x", ["MACx"])
    assert (rows[1].u, rows[1].ids) == ("其他", [])
    assert (rows[2].u, rows[2].ids) == ("IMAa", ["IMAa", "IMAa"])


def test_device_tags_null_and_case(spark):
    log = log_df(spark, [{"networkmannername": n, "ispname": None, "client": 7} for n in ["WIFI", "", None]])
    got = Counter(r.tag for r in tags.row_local_tags(log, tags.device_tags).collect())
    assert got == Counter({"其他D00020005": 3, "其他D0030004": 3, "其他D00010004": 3})


def test_keyword_rules(spark):
    stops = spark.createDataFrame([("电视剧",)], "word string")
    log = log_df(spark, [{"keywords": "ab|abc|abcdefgh|abcdefghi|电视剧|abc", "imei": "u1"}])
    got = Counter(r.tag for r in tags.keyword_tags(log, stops).collect())
    assert got == Counter({"Kabc": 2, "Kabcdefgh": 1})
    emoji = log_df(spark, [{"keywords": "a\U0001F600|ab\U0001F600|\U0001F600\U0001F600\U0001F600\U0001F600x"}])
    got = sorted(r.tag for r in tags.keyword_tags(emoji, stops).collect())
    assert got == sorted(["Ka\U0001F600", "Kab\U0001F600"])


def test_keyword_list_rules(spark):
    log = log_df(spark, [{"keywords": "a|b||"}, {"keywords": "a||b"}, {"keywords": "1|2|3|4|5|6|7|8"},
                         {"keywords": None}])
    got = sorted(r.tag for r in tags.row_local_tags(log, tags.keyword_list_tags).collect())
    assert got == ["K", "Ka", "Kb"]


def test_area_tags_whitespace_city(spark):
    log = log_df(spark, [{"provincename": " ", "cityname": " "}])
    assert [r.tag for r in tags.row_local_tags(log, tags.area_tags).collect()] == ["ZC "]


def test_geohash_examples(spark):
    pts = spark.createDataFrame([(39.991957, 116.310003), (57.64911, 10.40744), (3.0, 22.0), (53.0, 136.0)],
                                "lat double, lon double")
    got = [r[0] for r in pts.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["wx4ew8", "u4pruy", "s2x9hd", "z12twb"]


def test_app_dictionary_layouts(spark):
    lines = [(n, f"{n}\tapp{n}\tx\ty\tdict{n}") for n in range(18)]
    lines += [(100, "1\tapp0\tx\ty"), (101, "9\tapp0\tx\ty\tdict0b"), (102, ""), (103, "1 appS x y  \t")]
    df = spark.createDataFrame(lines, "line_no long, value string")
    d = {r.appid: r.appname for r in app_dict_from_lines(df).collect()}
    assert d["app0"] == "dict0b" and d["app17"] == "dict17" and "app18" not in d and "appS" not in d
    rev = {r.appid: r.appname for r in app_dict_from_lines(df, id_pos=4, name_pos=1, keep_trailing=True).collect()}
    assert rev["dict3"] == "app3" and rev[""] == "appS"


def test_event_tags_without_taggers_is_empty(spark):
    log = log_df(spark, [{"imei": "u1"}])
    empty_dict = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    out = tags.event_tags(log, empty_dict, stops, None, builtin=False)
    assert out.columns == ["user_id", "tag", "weight"] and out.count() == 0
    custom = tags.event_tags(log, empty_dict, stops, None, builtin=False,
                             extra_taggers=[lambda: F.array(tags.tag(F.lit("X")))])
    assert [(r.tag, r.weight) for r in custom.collect()] == [("X", 1)]


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from adlens.operators.joins import bounded_broadcast, lookup_size
    small = spark.createDataFrame([("a", "xyz"), ("b", None)], "k string, v string")
    n, size = lookup_size(small)
    assert n == 2 and size == len('{"k":"a","v":"xyz"}') + len('{"k":"b"}')
    assert bounded_broadcast(small) is not small
    assert bounded_broadcast(small, max_rows=1) is small
    assert bounded_broadcast(small, max_bytes=size - 1) is small
