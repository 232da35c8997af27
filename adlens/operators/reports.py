"""Funnel and count reports: one grouped aggregation per report, map-side combined.

Every report is a single ``groupBy`` (or grouping sets) over pruned log columns, so Spark
scans once, aggregates partially in each task and shuffles only one row per group per task.
Group values compare exactly, and null is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.functions.times import event_day
from adlens.operators.lookups import app_name_backfill
from adlens.operators.measures import MEASURES, measure_sums, win_rate

SQL_REPORT_ORDER = ["org_request", "effe_request", "ad_request", "bid_sum", "bid_success_sum", "win_rate",
                    "show_sum", "click_sum", "ad_consumer", "ad_cost"]


def kpi_report(log: DataFrame, dims: list, rules: str = "core", sql_bid_column: str = "ispid") -> DataFrame:
    """Sum the nine measures per group of ``dims`` (names or aliased Columns)."""
    return log.groupBy(*dims).agg(*measure_sums(rules, sql_bid_column))


def kpi_region_with_subtotals(log: DataFrame, sql_bid_column: str = "ispid") -> DataFrame:
    """City rows plus one subtotal row per province (``level`` tells them apart), sql rules.

    One grouping-sets aggregation: a single scan and a single shuffle, no grand total.
    """
    agg = (
        log.groupingSets([["provincename", "cityname"], ["provincename"]], "provincename", "cityname")
        .agg(*measure_sums("sql", sql_bid_column), F.grouping("cityname").alias("_sub"))
    )
    return agg.select(
        "provincename",
        "cityname",
        F.when(F.col("_sub") == 1, F.lit("province")).otherwise(F.lit("city")).alias("level"),
        *[win_rate().alias("win_rate") if m == "win_rate" else F.col(m) for m in SQL_REPORT_ORDER],
    )


def kpi_region_with_subtotals_legacy(log: DataFrame, sql_bid_column: str = "ispid") -> DataFrame:
    """The legacy twelve-column form: a subtotal row carries the province's greatest city name
    under ``provincename`` and the province under ``cityname``."""
    agg = (
        log.groupingSets([["provincename", "cityname"], ["provincename"]], "provincename", "cityname")
        .agg(*measure_sums("sql", sql_bid_column), F.max("cityname").alias("_max_city"),
             F.grouping("cityname").alias("_sub"))
    )
    sub = F.col("_sub") == 1
    return agg.select(
        F.when(sub, F.col("_max_city")).otherwise(F.col("provincename")).alias("provincename"),
        F.when(sub, F.col("provincename")).otherwise(F.col("cityname")).alias("cityname"),
        *[win_rate().alias("win_rate") if m == "win_rate" else F.col(m) for m in SQL_REPORT_ORDER],
    )


def kpi_by_region(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], "core")


def kpi_by_carrier(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["ispname"], "core")


# Decoded device types: 1 phone, 2 tablet, anything else other.
DEVICE_TYPE_NAMES = {1: "手机", 2: "平板"}
DEVICE_TYPE_OTHER = "其他"


def device_type_name(c: Column) -> Column:
    expr = None
    for code, name in DEVICE_TYPE_NAMES.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr.otherwise(F.lit(DEVICE_TYPE_OTHER))


def kpi_by_device_type(log: DataFrame) -> DataFrame:
    return kpi_report(log, [device_type_name(F.col("devicetype")).alias("device_type")], "core")


def kpi_by_network(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["networkmannername"], "core")


def kpi_by_app(log: DataFrame, app_dict: DataFrame, default: str = "unknown") -> DataFrame:
    named = app_name_backfill(log, app_dict, default)
    return kpi_report(named, ["appname"], "core")


def kpi_daily_by_province(log: DataFrame, sql_bid_column: str = "ispid") -> DataFrame:
    """Daily report per province under the sql rules; the day comes from the event-time text."""
    agg = kpi_report(log, [event_day().alias("day"), "provincename"], "sql", sql_bid_column)
    return agg.select("day", "provincename", *MEASURES, win_rate().alias("win_rate"))


def region_counts(log: DataFrame) -> DataFrame:
    """Events per (province, city)."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("cn"))


def adspace_code(c: Column) -> Column:
    """The ad-space code of the per-user report: LC0 + type below 10 (so LC00, LC0-1), else LC + type."""
    return F.when(c < 10, F.concat(F.lit("LC0"), c.cast("string"))).otherwise(F.concat(F.lit("LC"), c.cast("string")))


def user_adspace_counts(log: DataFrame) -> DataFrame:
    """Events per raw publisher user id and ad-space code."""
    return log.groupBy("userid", adspace_code(F.col("adspacetype")).alias("tag")).agg(F.count(F.lit(1)).alias("n"))


def app_tag_counts(log: DataFrame, app_dict: DataFrame, default: str = "known") -> DataFrame:
    """Events per 'APP' + app name, blank names filled from the dictionary."""
    named = app_name_backfill(log, app_dict, default)
    return named.groupBy(F.concat(F.lit("APP"), F.col("appname")).alias("tag")).agg(F.count(F.lit(1)).alias("n"))


def top_apps_by_spend(log: DataFrame, app_dict: DataFrame, k: int = 20, default: str = "unknown") -> DataFrame:
    """The k app names with the greatest core spend, ties broken by name.

    The spend per name is a map-side combined aggregate; only one row per app name reaches
    the final ranking, which is a global top-k over that small table.
    """
    named = app_name_backfill(log, app_dict, default)
    cond = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1) & (F.col("adorderid") != 0)
    spend = named.groupBy("appname").agg(F.coalesce(F.sum(F.when(cond, F.col("winprice"))), F.lit(0.0)).alias("_total"))
    ranked = spend.orderBy(F.col("_total").desc(), F.col("appname").asc()).limit(k)
    w = Window.orderBy(F.col("_total").desc(), F.col("appname").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "appname", (F.col("_total") / 1000.0).alias("ad_consumer"))


