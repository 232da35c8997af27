"""The raw log: comma-separated lines of 85 fields, no header and no quoting.

Ingest splits every line at every comma (empty fields kept, trailing ones included), drops
lines with fewer than 85 fields, and types fields 0-84 by the log schema; extra fields are
ignored and a field that is not a valid number becomes 0. Dropped lines and unparsable
numeric fields can be reported separately so that nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import double_is_valid, int_is_valid, parse_double, parse_int
from adlens.schema import LOG_FIELD_COUNT, LOG_FIELDS

FIELD_SEPARATOR = ","


def split_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    return lines.withColumn("fields", F.split(F.col(value_col), FIELD_SEPARATOR, -1))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as (value)."""
    return spark.read.text(path)


def kept_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with at least 85 fields, with their split ``fields``."""
    return split_fields(lines, value_col).where(F.size("fields") >= LOG_FIELD_COUNT)


def typed_log(fields_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Name and type fields 0-84 of ``fields``; strings stay as written."""
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.col("fields")[i]
        if kind == "int":
            cols.append(parse_int(raw).alias(name))
        elif kind == "double":
            cols.append(parse_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return fields_df.select(*(keep or []), *cols)


def ingest_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Raw lines to the typed log."""
    return typed_log(kept_lines(lines, value_col), keep)


def rejected_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Lines ingest drops (fewer than 85 fields), with their field count."""
    df = split_fields(lines, value_col)
    return df.where(F.size("fields") < LOG_FIELD_COUNT).select(
        id_col, value_col, F.size("fields").alias("n_fields"))


def field_parse_errors(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Every numeric field 0-84 of a kept line whose text is not a valid number (stored as 0)."""
    kept = kept_lines(lines, value_col)
    checks = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind not in ("int", "double"):
            continue
        raw = F.col("fields")[i]
        valid = int_is_valid(raw) if kind == "int" else double_is_valid(raw)
        checks.append(F.struct(F.lit(i).alias("field_index"), F.lit(name).alias("column_name"),
                               raw.alias("raw"), valid.alias("_valid")))
    return (kept.select(id_col, F.inline(F.array(*checks)))
            .where(~F.col("_valid"))
            .select(F.col(id_col).cast("long").alias("line_id"), "field_index", "column_name", "raw"))
