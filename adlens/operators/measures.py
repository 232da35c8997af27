"""The nine funnel measures and the two rule sets that define them.

Two definitions of the measures are in use and they disagree, so both are kept: ``core``
(used by the carrier, device, network and app reports) and ``sql`` (used by the city
subtotal and daily reports). ``sql`` tests the
carrier id column for bids; that column is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_MEASURES = ["org_request", "effe_request", "ad_request", "show_sum", "click_sum", "bid_sum", "bid_success_sum"]
AMOUNT_MEASURES = ["ad_consumer", "ad_cost"]
MEASURES = COUNT_MEASURES + AMOUNT_MEASURES
# Column of each amount measure; the stored prices are in thousandths.
AMOUNT_SOURCE = {"ad_consumer": "winprice", "ad_cost": "adpayment"}
RULE_SETS = ("core", "sql")


def measure_conditions(rules: str = "core", sql_bid_column: str = "ispid") -> dict[str, Column]:
    """Condition of each measure under a rule set."""
    rm, pn = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    paid = effective & (F.col("isbilling") == 1)
    won = paid & (F.col("iswin") == 1)
    won_order = won & (F.col("adorderid") != 0)
    if rules == "core":
        return {
            "org_request": (rm == 1) & pn.isin(1, 2, 3),
            "effe_request": (rm == 1) & pn.isin(2, 3),
            "ad_request": (rm == 1) & (pn == 3),
            "show_sum": rm.isin(2, 3) & effective,
            "click_sum": (rm == 3) & effective,
            "bid_sum": won,
            "bid_success_sum": won_order,
            "ad_consumer": won_order,
            "ad_cost": won_order,
        }
    if rules == "sql":
        return {
            "org_request": (rm == 1) & (pn >= 1),
            "effe_request": (rm == 1) & (pn >= 2),
            "ad_request": (rm == 1) & (pn >= 3),
            "show_sum": (rm == 2) & effective,
            "click_sum": (rm == 3) & effective,
            "bid_sum": paid & (F.col(sql_bid_column) == 1),
            "bid_success_sum": won_order,
            "ad_consumer": won,
            "ad_cost": won,
        }
    raise ValueError(f"unknown rule set {rules!r}; expected one of {RULE_SETS}")


def measure_flags(rules: str = "core", sql_bid_column: str = "ispid") -> list[Column]:
    """Per-event measure columns: 0/1 ints for counts, price/1000 (else 0.0) for amounts."""
    cond = measure_conditions(rules, sql_bid_column)
    cols = [F.when(cond[m], F.lit(1)).otherwise(F.lit(0)).alias(m) for m in COUNT_MEASURES]
    cols += [
        F.when(cond[m], F.col(AMOUNT_SOURCE[m]) / 1000.0).otherwise(F.lit(0.0)).alias(m) for m in AMOUNT_MEASURES
    ]
    return cols


def measure_sums(rules: str = "core", sql_bid_column: str = "ispid") -> list[Column]:
    """Aggregate expressions summing the measures of a group.

    Amounts are summed in thousandths and divided once, which keeps whole-number prices exact.
    """
    cond = measure_conditions(rules, sql_bid_column)
    aggs = [F.sum(F.when(cond[m], F.lit(1)).otherwise(F.lit(0))).cast("long").alias(m) for m in COUNT_MEASURES]
    aggs += [
        (F.coalesce(F.sum(F.when(cond[m], F.col(AMOUNT_SOURCE[m]))), F.lit(0.0)) / 1000.0).alias(m)
        for m in AMOUNT_MEASURES
    ]
    return aggs


def win_rate(wins: Column | str = "bid_success_sum", bids: Column | str = "bid_sum") -> Column:
    """Wins per bid, 0.0 with no bids (can exceed 1 under the sql rules)."""
    wins = F.col(wins) if isinstance(wins, str) else wins
    bids = F.col(bids) if isinstance(bids, str) else bids
    return F.coalesce(F.try_divide(wins.cast("double"), bids.cast("double")), F.lit(0.0))


def event_measure_flags(log: DataFrame, sql_bid_column: str = "ispid") -> DataFrame:
    """Two rows per event, one per rule set, with the nine measure flags."""
    keep = ["sessionid", "uuid"]
    per_rules = []
    for rules in RULE_SETS:
        flags = measure_flags(rules, sql_bid_column)
        per_rules.append(F.struct(F.lit(rules).alias("rules"), *flags))
    return log.select(*keep, F.inline(F.array(*per_rules)))
