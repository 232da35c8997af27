"""Report jobs: funnel reports, counts and their text / JSON outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import measures, reports
from adlens.operators.lookups import app_dict_from_lines
from adlens.session import work_path
from adlens.sinks.writers import (jdbc_append, materialize, read_partitioned_json, write_json, write_report_text,
                                  write_single_json_file)
from adlens.sources.tables import read_log, read_table

LOG_VIEW = "log"


def app_dictionary(spark: SparkSession, base: str, reversed_layout: bool = False) -> DataFrame:
    lines = read_table(spark, base, "app_dict_lines")
    if reversed_layout:
        return app_dict_from_lines(lines, id_pos=4, name_pos=1, keep_trailing=True)
    return app_dict_from_lines(lines)


def report_with_text(df: DataFrame, name: str, layout: str, keys: list[str]) -> DataFrame:
    """Materialize a report once, write its text lines from the stored rows, return the rows."""
    spark = df.sparkSession
    stored = materialize(df, work_path(spark, name))
    write_report_text(stored, work_path(spark, name + "-text"), layout, keys)
    return stored


def event_measure_flags(spark: SparkSession, base: str) -> DataFrame:
    return measures.event_measure_flags(read_log(spark, base))


def kpi_region_subtotals(spark: SparkSession, base: str) -> DataFrame:
    return reports.kpi_region_with_subtotals(read_log(spark, base))


def kpi_region_subtotals_legacy(spark: SparkSession, base: str) -> DataFrame:
    return reports.kpi_region_with_subtotals_legacy(read_log(spark, base))


def kpi_city_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel report per province and city under the core rules, written as
    ``(province,city),m1,...,m9`` text lines."""
    return report_with_text(reports.kpi_by_region(read_log(spark, base)), "kpi_city", "tuple_key",
                             ["provincename", "cityname"])


def kpi_carrier_report(spark: SparkSession, base: str) -> DataFrame:
    return report_with_text(reports.kpi_by_carrier(read_log(spark, base)), "kpi_carrier", "tuple_list", ["ispname"])


def kpi_device_type_report(spark: SparkSession, base: str) -> DataFrame:
    return report_with_text(reports.kpi_by_device_type(read_log(spark, base)), "kpi_device_type", "csv",
                             ["device_type"])


def kpi_network_report(spark: SparkSession, base: str) -> DataFrame:
    return report_with_text(reports.kpi_by_network(read_log(spark, base)), "kpi_network", "csv",
                             ["networkmannername"])


def kpi_app_report(spark: SparkSession, base: str) -> DataFrame:
    df = reports.kpi_by_app(read_log(spark, base), app_dictionary(spark, base))
    return report_with_text(df, "kpi_app", "csv", ["appname"])


def kpi_daily_by_province(spark: SparkSession, base: str) -> DataFrame:
    return reports.kpi_daily_by_province(read_log(spark, base))


def top_apps_by_spend(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_apps_by_spend(read_log(spark, base), app_dictionary(spark, base))


def user_adspace_report(spark: SparkSession, base: str) -> DataFrame:
    df = reports.user_adspace_counts(read_log(spark, base))
    return report_with_text(df, "user_adspace", "arrow", ["userid", "tag"])


def app_tag_report(spark: SparkSession, base: str) -> DataFrame:
    df = reports.app_tag_counts(read_log(spark, base), app_dictionary(spark, base, reversed_layout=True))
    return report_with_text(df, "app_tag", "arrow", ["tag"])


REGION_COUNTS_SQL = f"SELECT provincename, cityname, count(1) AS cn FROM {LOG_VIEW} GROUP BY provincename, cityname"


def region_event_counts(spark: SparkSession, base: str, jdbc_url: str | None = None,
                        jdbc_table: str = "region_counts", jdbc_properties: dict | None = None) -> DataFrame:
    """Counts per province and city through SQL over the view ``log``; appended to a JDBC table
    when a database URL is given (a rerun appends the rows again)."""
    read_log(spark, base).createOrReplaceTempView(LOG_VIEW)
    counts = spark.sql(REGION_COUNTS_SQL)
    if jdbc_url:
        jdbc_append(counts, jdbc_url, jdbc_table, jdbc_properties)
    return counts


def region_counts_json_file(spark: SparkSession, base: str) -> DataFrame:
    """The per-province-and-city counts written as exactly one JSON-lines file."""
    counts = reports.region_counts(read_log(spark, base))
    path = work_path(spark, "region_counts_json")
    write_single_json_file(counts, path)
    return spark.read.schema("provincename string, cityname string, cn long").json(path)


def region_counts_partitioned_json(spark: SparkSession, base: str) -> DataFrame:
    """The per-province-and-city counts written as JSON lines, one directory per province and
    city, and read back with the values exactly as written (empty strings and nulls kept apart)."""
    counts = reports.region_counts(read_log(spark, base))
    path = work_path(spark, "region_counts_by_region")
    keys = ["provincename", "cityname"]
    write_json(counts, path, partition_by=keys)
    return read_partitioned_json(spark, path, keys, "provincename string, cityname string, cn long, "
                                                   "part_provincename string, part_cityname string")


def log_coordinate_preview(spark: SparkSession, base: str, rows: int = 100) -> DataFrame:
    """SQL over the view ``log``: the coordinate text columns, previewing ``rows`` rows."""
    read_log(spark, base).createOrReplaceTempView(LOG_VIEW)
    return spark.sql(f"SELECT long1, lat FROM {LOG_VIEW} LIMIT {int(rows)}")
