"""Streaming pipelines. Each function starts a query, runs it over the files present
(``availableNow``), waits for it to finish and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import clicks, geo, geocode, graph, identity, profiles, tags
from adlens.operators.lookups import app_name_backfill
from adlens.operators.measures import MEASURES, measure_sums
from adlens.functions.ids import primary_user_id
from adlens.functions.text import not_blank
from adlens.functions.times import event_seconds
from adlens.session import ensure_checkpoint_dir
from adlens.sinks.keyed_table import last_batch, put_batch, read_batches, read_keyed, upsert_keyed
from adlens.sinks.profile_store import create_store, read_store, upsert_cells


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1,
                glob: str | None = None) -> DataFrame:
    """New Parquet files of ``folder`` in arrival order, ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def running_counts(stream: DataFrame, keys: list[str], out_path: str, checkpoint: str, aggs: list, schema: str) -> DataFrame:
    """Running aggregates per key kept in the state store; changed rows upserted after each batch."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, out_path)

    _run(stream.groupBy(*keys).agg(*aggs).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_keyed(stream.sparkSession, out_path, keys, schema)


def region_counts_stream(log_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    return running_counts(log_stream, ["provincename", "cityname"], out_path, checkpoint,
                          [F.count(F.lit(1)).alias("cn")],
                          "provincename string, cityname string, cn long")


def kpi_by_app_stream(log_stream: DataFrame, app_dict: DataFrame, out_path: str, checkpoint: str,
                      default: str = "unknown") -> DataFrame:
    named = app_name_backfill(log_stream, app_dict, default)
    schema = "appname string, " + ", ".join(
        f"{m} {'double' if m in ('ad_consumer', 'ad_cost') else 'long'}" for m in MEASURES)
    return running_counts(named, ["appname"], out_path, checkpoint, measure_sums("core"), schema)


def poi_type_counts_stream(response_stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    pois = geocode.geocode_pois(response_stream)
    tokens = pois.select(F.explode(F.split(F.col("type"), "[,;]", -1)).alias("type")).where(F.col("type") != "")
    return running_counts(tokens, ["type"], out_path, checkpoint, [F.count(F.lit(1)).alias("n")],
                          "type string, n long")


def geo_cache_refresh_stream(log_stream: DataFrame, responses: DataFrame, initial_cache: DataFrame,
                             cache_path: str, checkpoint: str) -> DataFrame:
    """Add newly resolved cells to the cache after each micro-batch.

    Cells whose answer names no area go to a table of their own, ``<cache_path>-empty``. Misses are taken against both
    as they are when the batch runs, so a cell resolved in an earlier batch (or by a replay of this one) is never
    resolved or added again.
    """
    empty_path = cache_path.rstrip("/") + "-empty"
    spark = log_stream.sparkSession
    ensure_checkpoint_dir(spark)
    keys, schema = ["geohash"], "geohash string, areas array<string>"
    if last_batch(spark, cache_path) is None:
        upsert_keyed(initial_cache.select("geohash", "areas"), cache_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        known = read_keyed(spark, cache_path, keys, schema).unionByName(read_keyed(spark, empty_path, keys, schema))
        cells = geo.with_geohash(geo.located_events(batch))
        resolved = geo.resolve_from_responses(geo.cache_misses(cells, known), responses)
        # Two writes use it: resolve once.
        new = geocode.with_areas(resolved).select("geohash", "areas").checkpoint()
        upsert_keyed(new.where(F.size("areas") > 0), cache_path)
        upsert_keyed(new.where(F.size("areas") == 0), empty_path)

    _run(log_stream.writeStream.foreachBatch(refresh), checkpoint)
    return read_keyed(spark, cache_path, keys, schema)


def identity_components_stream(log_stream: DataFrame, labels_path: str, checkpoint: str) -> DataFrame:
    """Keep (id, component) across micro-batches; a batch's links merge components.

    Each batch solves only a small graph: its own links plus a link from each of its known ids
    to that id's current component. Old components that the batch merges are relabelled with
    the new smallest id; labels only ever move to smaller ids.
    """
    spark = log_stream.sparkSession
    keys, schema = ["id"], "id string, component string"

    def merge(batch: DataFrame, batch_id: int) -> None:
        labels = read_keyed(spark, labels_path, keys, schema)
        ids_b = identity.identity_ids(batch)
        prior = read_keyed(spark, labels_path, keys, schema, matching=ids_b)
        links = identity.identity_edges(batch).unionByName(
            prior.select(F.col("id").alias("src"), F.col("component").alias("dst")))
        comp_b = graph.connected_components(ids_b, links).checkpoint(eager=True)
        remap = comp_b.select(F.col("id").alias("_old"), F.col("component").alias("_new"))
        moved = labels.join(remap, labels["component"] == remap["_old"]).where(
            F.col("_new") != F.col("component")).select("id", F.col("_new").alias("component"))
        fresh = comp_b.join(labels, "id", "left_anti")
        upsert_keyed(moved.unionByName(fresh).distinct(), labels_path)

    _run(log_stream.writeStream.foreachBatch(merge), checkpoint)
    return read_keyed(spark, labels_path, keys, schema)


def user_profiles_stream(log_stream: DataFrame, app_dict: DataFrame, stops: DataFrame, cache: DataFrame,
                         rows_path: str, store_path: str, checkpoint: str, day: int,
                         initial_store: DataFrame | None = None) -> DataFrame:
    """Running tag sums per (user, tag) in the state store; after each batch the changed users'
    cells for ``day`` are rebuilt from their full running profile and upserted into the store.

    ``cache`` is the business-area cache, refreshed ahead of this stream.
    """
    spark = log_stream.sparkSession
    keyed = log_stream.withColumn("user_id", primary_user_id())
    cells = geo.with_geohash(geo.located_events(keyed, keep=["user_id"]))
    area = geo.business_area_tags(cells, cache)
    tagged = tags.event_tags(log_stream, app_dict, stops, area)
    sums = tagged.groupBy("user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))
    keys, rows_schema = ["user_id", "tag"], "user_id string, tag string, weight long"
    if initial_store is not None:
        create_store(spark, initial_store, store_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; keep it rather than run the batch's plan twice.
        batch.persist()
        try:
            upsert_keyed(batch, rows_path)
            users = batch.select("user_id").distinct()
            current = read_keyed(spark, rows_path, keys, rows_schema, matching=users)
            upsert_cells(spark, profiles.profile_cells(current, day), store_path)
        finally:
            batch.unpersist()

    _run(sums.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return read_store(spark, store_path)


def hourly_funnel_stream(log_stream: DataFrame, app_dict: DataFrame, out_path: str, checkpoint: str,
                         lateness: str = "2 hours", default: str = "unknown") -> DataFrame:
    """Core funnel measures per app name and event-time hour, emitted once an hour is closed:
    when the watermark (latest event time seen minus ``lateness``) passes its end. Rows within
    the lateness limit always count; later rows may be dropped, and the hour's state is
    released once it closes. Rows without a valid event time are not counted."""
    ts = F.try_to_timestamp(F.col("requestdate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    named = app_name_backfill(log_stream.withColumn("event_time", ts), app_dict, default)
    agg = (named.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 hour").alias("hour"), "appname").agg(*measure_sums("core")))
    out = agg.select("appname", F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                     *MEASURES)
    _run(out.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)
    return log_stream.sparkSession.read.parquet(out_path)


def click_attribution_stream(log_stream: DataFrame, events_path: str, out_path: str, checkpoint: str, wait_days: int) -> DataFrame:
    """Credit clicks to impressions as both arrive, in any order: the rows of ``clicks.click_attribution``, one per click.

    Clicks and impressions wait for each other in a table split by event day. Each batch adds its rows and credits the clicks
    of its sessions anew; of all credits a click ever got the best one holds, so neither order nor batches matter. Days more
    than ``wait_days`` before the latest one are released: no batch reads them again, and their files may be removed. A
    click that comes later than that is returned without an impression. A batch that is repeated replaces what it wrote.
    """
    spark, key = log_stream.sparkSession, ["sessionid", "uuid", "clicked_at"]
    fields = "sessionid string, uuid string, requestdate string, advertisersid int, requestmode int, iseffective int"
    credit_fields = "sessionid string, uuid string, clicked_at string, shown_at string, advertisersid int, delay_s long, copies long"
    day = F.floor(event_seconds() / clicks.DAY).cast("int")
    events = log_stream.where(f"({clicks.CLICKS}) OR ({clicks.IMPRESSIONS})").select(*[f.split()[0] for f in fields.split(", ")])

    def credit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = batch.withColumn("day", day).where(not_blank(F.col("sessionid")) & F.col("day").isNotNull())
            put_batch(known, events_path, batch_id, by=("day",))
            arrived = batch.where(clicks.CLICKS).groupBy("sessionid", "uuid", F.col("requestdate").alias("clicked_at")).agg(F.count("*").alias("copies"))
            waiting = read_batches(spark, events_path, f"{fields}, day int")
            latest = waiting.agg(F.max("day")).first()[0] if waiting is not None else None
            if latest is not None:
                live = waiting.where(F.col("day") >= latest - wait_days).join(known.select("sessionid").distinct(), "sessionid", "left_semi")
                credited = clicks.click_attribution(live).where("shown_at IS NOT NULL").distinct().withColumn("copies", F.lit(0).cast("long"))
                arrived = arrived.unionByName(credited, allowMissingColumns=True)
            put_batch(arrived, out_path, batch_id)
        finally:
            batch.unpersist()

    _run(events.writeStream.foreachBatch(credit), checkpoint)
    credits = read_batches(spark, out_path, credit_fields)
    if credits is None:
        return spark.createDataFrame([], credit_fields).drop("copies")
    best = F.when(F.col("delay_s").isNotNull(), F.struct((-F.col("delay_s")).alias("minus_delay"), (-F.col("advertisersid").cast("long")).alias("minus_id"),
                                                         "shown_at", "advertisersid", "delay_s"))
    return credits.groupBy(*key).agg(F.max(best).alias("i"), F.sum("copies").cast("int").alias("copies")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*key, "i.shown_at", "i.advertisersid", "i.delay_s")
