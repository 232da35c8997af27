"""Event taggers and their bag union.

A tagger maps one log event to zero or more (tag, weight) pairs; the family of a tag is
encoded in its prefix. Row-local taggers are column expressions producing
``array<struct<tag string, weight int>>``; taggers that need a lookup (app names, stop
words, the business-area cache) are joins. ``event_tags`` runs every default tagger over
one scan of the log plus one scan of the located events.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.text import not_blank, utf16_length
from adlens.operators.joins import bounded_broadcast
from adlens.operators.lookups import app_name_backfill

TagArray = Callable[[], Column]

# Name filled in for an app with a blank name and no dictionary entry ("unknown").
APP_TAG_DEFAULT = "未知"

# Device tags, matched case-sensitively; spacing and codes are exactly as the profile consumers expect.
CLIENT_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhoneD00010003"}
CLIENT_OTHER = "其他D00010004"
NETWORK_TAGS = {"Wifi": "Wifi D00020001", "4G": "4G D00020002", "3G": "3G D00020003", "2G": "2G D00020004"}
NETWORK_OTHER = "其他D00020005"
CARRIER_TAGS = {"移动": "移动 D00030001", "联通": "联通 D00030002", "电信": "电信 D00030003"}
CARRIER_OTHER = "其他D0030004"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8
KEYWORD_LIST_MIN, KEYWORD_LIST_MAX = 3, 7

TAG_FIELDS = ["tag", "weight"]


def tag(expr: Column, weight: int = 1) -> Column:
    return F.struct(expr.alias("tag"), F.lit(weight).cast("int").alias("weight"))


def _compact(arr: Column) -> Column:
    return F.filter(arr, lambda x: x["tag"].isNotNull())


def _lookup(c: Column, table: dict, other: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(other))


def ad_space_tags() -> Column:
    """LC0+type for types 1-9, LC+type from 10 up, none for 0 or less; LN+name when not blank."""
    t = F.col("adspacetype")
    code = F.when(t.between(1, 9), F.concat(F.lit("LC0"), t.cast("string"))).when(
        t >= 10, F.concat(F.lit("LC"), t.cast("string")))
    name = F.when(not_blank(F.col("adspacetypename")), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return _compact(F.array(tag(code), tag(name)))


def channel_tags() -> Column:
    """CN + ad platform provider id, always (CN0 included)."""
    return _compact(F.array(tag(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))))


def device_tags() -> Column:
    """Operating system, network type and carrier as fixed device codes; null counts as other."""
    return F.array(
        tag(_lookup(F.col("client"), CLIENT_TAGS, CLIENT_OTHER)),
        tag(_lookup(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER)),
        tag(_lookup(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER)),
    )


def area_tags() -> Column:
    """ZP + province when not blank; ZC + city when not null and not empty (spaces are tagged)."""
    p, c = F.col("provincename"), F.col("cityname")
    return _compact(F.array(
        tag(F.when(not_blank(p), F.concat(F.lit("ZP"), p))),
        tag(F.when(c.isNotNull() & (c != ""), F.concat(F.lit("ZC"), c))),
    ))


def app_tags(name_col: str = "appname") -> Column:
    """APP + app name; the name must already be filled (see ``app_name_backfill``)."""
    return F.array(tag(F.concat(F.lit("APP"), F.col(name_col))))


def keyword_list_tags() -> Column:
    """K + every keyword, only when the event has 3 to 7 keywords (trailing separators ignored)."""
    parts = F.split(F.regexp_replace(F.col("keywords"), "\\|+\\z", ""), "\\|", -1)
    ok = F.col("keywords").isNotNull() & F.size(parts).between(KEYWORD_LIST_MIN, KEYWORD_LIST_MAX)
    return F.when(ok, F.transform(parts, lambda w: tag(F.concat(F.lit("K"), w)))).otherwise(
        F.array().cast("array<struct<tag:string,weight:int>>"))


def keyword_candidates() -> Column:
    """Keywords of 3 to 8 UTF-16 units as (tag, weight, word); stop words are removed by a join."""
    words = F.split(F.col("keywords"), "\\|", -1)
    kept = F.filter(words, lambda w: utf16_length(w).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN))
    return F.coalesce(
        F.transform(kept, lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), F.lit(1).alias("weight"),
                                             w.alias("stop_key"))),
        F.array().cast("array<struct<tag:string,weight:int,stop_key:string>>"),
    )


def _with_stop_key(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.struct(x["tag"].alias("tag"), x["weight"].cast("int").alias("weight"),
                                               F.lit(None).cast("string").alias("stop_key")))


def explode_tags(df: DataFrame, key: Column, tags: Column) -> DataFrame:
    """(user_id, tag, weight) rows from a per-event tag array."""
    return df.select(key.alias("user_id"), F.inline(tags)).select("user_id", "tag", F.col("weight").cast("int"))


def keyed(log: DataFrame, key: Column | None = None) -> DataFrame:
    return log.withColumn("_key", primary_user_id() if key is None else key)


def row_local_tags(log: DataFrame, tagger: TagArray, key: Column | None = None) -> DataFrame:
    k = keyed(log, key)
    return explode_tags(k, F.col("_key"), tagger())


def app_name_tags(log: DataFrame, app_dict: DataFrame, key: Column | None = None) -> DataFrame:
    named = app_name_backfill(keyed(log, key), app_dict, APP_TAG_DEFAULT, out_col="_tag_appname")
    return explode_tags(named, F.col("_key"), app_tags("_tag_appname"))


def keyword_tags(log: DataFrame, stops: DataFrame, key: Column | None = None) -> DataFrame:
    k = keyed(log, key)
    rows = k.select(F.col("_key").alias("user_id"), F.inline(keyword_candidates()))
    s = bounded_broadcast(stops.select(F.col("word").alias("_stop")))
    return rows.join(s, rows["stop_key"] == s["_stop"], "left_anti").select("user_id", "tag", F.col("weight").cast("int"))


def custom_tags(log: DataFrame, tagger: TagArray, key: Column | None = None) -> DataFrame:
    """Run a caller-supplied tagger: a function returning an ``array<struct<tag, weight>>`` Column."""
    return row_local_tags(log, tagger, key)


DEFAULT_ROW_TAGGERS: list[TagArray] = [ad_space_tags, channel_tags, device_tags, area_tags]


def event_tags(log: DataFrame, app_dict: DataFrame, stops: DataFrame, area_tags_df: DataFrame | None,
               key: Column | None = None, extra_taggers: list[TagArray] | None = None,
               builtin: bool = True) -> DataFrame:
    """Bag union of the taggers' output, keyed by ``key`` (default: the primary user id).

    All row-local taggers, the app tagger and the keyword tagger run in one pass: the tags of
    an event are built as one array, exploded once, and keyword tags that equal a stop word
    are dropped by a broadcast anti join (other tags carry a null stop key and never match).
    ``area_tags_df`` is the already computed business-area tagging of the located events.
    """
    k = keyed(log, key)
    taggers = (DEFAULT_ROW_TAGGERS if builtin else []) + list(extra_taggers or [])
    arrays = [_with_stop_key(t()) for t in taggers]
    if builtin:
        k = app_name_backfill(k, app_dict, APP_TAG_DEFAULT, out_col="_tag_appname")
        arrays.append(_with_stop_key(app_tags("_tag_appname")))
        arrays.append(keyword_candidates())
    if not arrays:
        arrays = [F.array().cast("array<struct<tag:string,weight:int,stop_key:string>>")]
    rows = k.select(F.col("_key").alias("user_id"), F.inline(F.concat(*arrays)))
    if builtin:
        s = bounded_broadcast(stops.select(F.col("word").alias("_stop")))
        rows = rows.join(s, rows["stop_key"] == s["_stop"], "left_anti")
    out = rows.select("user_id", "tag", F.col("weight").cast("int").alias("weight"))
    if builtin and area_tags_df is not None:
        out = out.unionByName(area_tags_df.select("user_id", "tag", F.col("weight").cast("int")))
    return out
