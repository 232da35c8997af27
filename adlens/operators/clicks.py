"""What is behind the clicks: the impression each one followed, and users who click in bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_USER, primary_user_id
from adlens.functions.text import not_blank
from adlens.functions.times import event_seconds

CLICKS, IMPRESSIONS = "requestmode = 3 AND iseffective = 1", "requestmode = 2 AND iseffective = 1"
HOUR, DAY = 3600, 86400


def click_attribution(log: DataFrame) -> DataFrame:
    """Credit each click to the latest impression of its session at or before it: one row per click.

    Columns: sessionid, uuid, clicked_at, shown_at, advertisersid, delay_s; the last three are null without an impression.
    Of impressions at the same time the one with the smallest advertisersid counts. A blank session or an invalid time
    matches nothing.

    Impressions and clicks of a session are read once, in order of time, by the hour; what the hours before showed last comes
    from one row an hour. So no pairs are formed, and a session of any size is spread over tasks.
    """
    events = log.select("sessionid", "uuid", "requestdate", "advertisersid", event_seconds().alias("at"), F.expr(CLICKS).alias("click"),
                        F.expr(IMPRESSIONS).alias("shown")).withColumn("known", not_blank(F.col("sessionid")) & F.col("at").isNotNull())
    # The greatest is the latest, and of those the one with the smallest advertiser.
    impression = F.struct("at", (-F.col("advertisersid").cast("long")).alias("minus_id"), F.col("requestdate").alias("shown_at"), "advertisersid")
    hour = F.floor(F.col("at") / HOUR).alias("hour")
    shown = events.where("shown AND known").select("sessionid", hour, impression.alias("i")).distinct()
    clicks = events.where("click AND known").select("sessionid", hour, "at", "uuid", F.col("requestdate").alias("clicked_at"))

    hours = shown.groupBy("sessionid", "hour").agg(F.max("i").alias("i")).unionByName(
        clicks.select("sessionid", "hour").distinct(), allowMissingColumns=True).groupBy("sessionid", "hour").agg(F.max("i").alias("i"))
    earlier = Window.partitionBy("sessionid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("i", F.max("i").over(earlier)).where("i IS NOT NULL")

    within = Window.partitionBy("sessionid", "hour").orderBy("at", F.col("uuid_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = shown.unionByName(carried).withColumn("at", F.col("i.at"))
    ordered = seen.unionByName(clicks.select("sessionid", "hour", "at", F.struct("uuid", "clicked_at").alias("uuid_row")), allowMissingColumns=True)
    credited = ordered.withColumn("i", F.max("i").over(within)).where("uuid_row IS NOT NULL").select(
        "sessionid", "uuid_row.uuid", "uuid_row.clicked_at", "i.shown_at", "i.advertisersid", (F.col("at") - F.col("i.at")).alias("delay_s"))
    unknown = events.where("click AND NOT known").select("sessionid", "uuid", F.col("requestdate").alias("clicked_at"))
    return credited.unionByName(unknown, allowMissingColumns=True)


def click_peaks(log: DataFrame, span: int = DAY) -> DataFrame:
    """The most clicks that each user made within ``span`` seconds: user_id, clicks, peak_clicks, peak_start.

    Rows equal in all columns are one event sent twice. A click exactly ``span`` after the first is outside. peak_start is the
    earliest click that begins such a span. Clicks without a valid time or a device id don't count.
    """
    every = F.struct(*[F.col(c) for c in log.columns])
    clicks = log.where(CLICKS).select(primary_user_id().alias("user_id"), "requestdate", event_seconds().alias("at"), F.sha2(F.to_json(every, {"ignoreNullFields": "false"}), 256).alias("event")) \
        .where((F.col("user_id") != NO_ID_USER) & F.col("at").isNotNull()).distinct()
    per_second = clicks.groupBy("user_id", "at").agg(F.count("*").alias("n"), F.min("requestdate").alias("requestdate"))
    following = Window.partitionBy("user_id").orderBy("at").rangeBetween(0, span - 1)
    spans = per_second.withColumn("peak", F.sum("n").over(following))
    best = F.max(F.struct("peak", (-F.col("at")).alias("minus_at"), "requestdate"))
    return spans.groupBy("user_id").agg(F.sum("n").alias("clicks"), best.alias("b")).select(
        "user_id", "clicks", F.col("b.peak").alias("peak_clicks"), F.col("b.requestdate").alias("peak_start"))
