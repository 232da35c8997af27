"""Whole nightly runs from raw text: to the profile store, and to the funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import profiles, reports
from adlens.operators.lookups import app_dict_from_text, stop_words_from_text
from adlens.operators.measures import MEASURES
from adlens.plans.ingest import ingest_job
from adlens.plans.reporting import app_dictionary, report_with_text
from adlens.plans.tagging import PROFILE_DAY, event_tags_of
from adlens.session import work_path
from adlens.sinks.profile_store import upsert_cells
from adlens.sinks.writers import write_parquet
from adlens.sources.log_text import read_log_text, rejected_lines
from adlens.sources.tables import read_table


def ingested_log(spark: SparkSession, base: str, log_text: str | None = None) -> DataFrame:
    """The typed log, written as Parquet, of the text files at ``log_text`` or else the ``adlog_lines`` table.

    Lines with too few fields go to a quarantine table.
    """
    lines = read_log_text(spark, log_text).withColumn("line_id", F.monotonically_increasing_id()) if log_text else read_table(spark, base, "adlog_lines")
    write_parquet(rejected_lines(lines), work_path(spark, "rejected_lines"))
    return ingest_job(spark, lines, work_path(spark, "log"))


def raw_log_profile_job(spark: SparkSession, base: str, day: int = PROFILE_DAY, store_path: str | None = None, log_text: str | None = None,
                        app_dict_text: str | None = None, stop_words_text: str | None = None) -> DataFrame:
    """Ingest the raw log, tag its events, sum the tags per user and upsert the day's cells; returns the store.

    Text files stand in for the tables of raw lines, dictionary lines and stop words where given. Without ``store_path`` a new
    store starts from the ``profile_store`` table. A rerun leaves the store unchanged.
    """
    log = ingested_log(spark, base, log_text)
    tagged = event_tags_of(spark, base, log=log, app_dict=app_dict_text and app_dict_from_text(spark, app_dict_text),
                           stops=stop_words_text and stop_words_from_text(spark, stop_words_text))
    initial = None if store_path else read_table(spark, base, "profile_store")
    return upsert_cells(spark, profiles.profile_cells(profiles.sum_tags(tagged), day), store_path or work_path(spark, "profile_store"), initial)


def raw_log_report_job(spark: SparkSession, base: str, log_text: str | None = None, app_dict_text: str | None = None) -> DataFrame:
    """Ingest the raw log and report its funnel by region, carrier, device type, network and app, in one table.

    Columns: report, key1, key2 (the city of city rows), and the nine measures. All but the region report are also written
    as text lines.
    """
    log = ingested_log(spark, base, log_text)
    app_dict = app_dict_from_text(spark, app_dict_text) if app_dict_text else app_dictionary(spark, base)
    regions = reports.kpi_region_with_subtotals(log)
    parts = [regions.select(F.col("level").alias("report"), F.col("provincename").alias("key1"),
                            F.when(F.col("level") == "city", F.col("cityname")).alias("key2"), *MEASURES)]
    for name, report, layout in (("carrier", reports.kpi_by_carrier(log), "tuple_list"), ("device", reports.kpi_by_device_type(log), "csv"),
                                 ("network", reports.kpi_by_network(log), "csv"), ("app", reports.kpi_by_app(log, app_dict), "csv")):
        key = report.columns[0]
        parts.append(report_with_text(report, f"kpi_{name}", layout, [key]).select(
            F.lit(name).alias("report"), F.col(key).alias("key1"), F.lit(None).cast("string").alias("key2"), *MEASURES))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionAll(part)
    return union
