"""Lookup tables: the app dictionary and the keyword stop list, and the joins that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, split_drop_trailing, split_keep_all
from adlens.operators.joins import bounded_broadcast

# A dictionary line splits at every single whitespace character.
DICT_SEPARATOR = "[ \\t\\n\\x0B\\f\\r]"
DICT_MIN_FIELDS = 5


def app_dict_from_lines(lines: DataFrame, id_pos: int = 1, name_pos: int = 4, keep_trailing: bool = False,
                        order_col: str = "line_no", value_col: str = "value") -> DataFrame:
    """(appid, appname) from dictionary text lines; the last line (greatest ``order_col``) wins.

    Two layouts exist: ids in field 1 and names in field 4 with trailing empty fields dropped
    (the default), and the reverse (id 4, name 1) with trailing empty fields counted.
    """
    split = split_keep_all if keep_trailing else split_drop_trailing
    fields = split(F.col(value_col), DICT_SEPARATOR)
    parsed = (
        lines.select(fields.alias("f"), F.col(order_col).alias("_order"))
        .where(F.size("f") >= DICT_MIN_FIELDS)
        .select(F.col("f")[id_pos].alias("appid"), F.col("f")[name_pos].alias("appname"), "_order")
    )
    return parsed.groupBy("appid").agg(F.max_by("appname", "_order").alias("appname"))


def app_dict_from_text(spark, path: str, **kwargs) -> DataFrame:
    """Load a dictionary text file; the line order is (file, offset within file)."""
    raw = spark.read.text(path).select(
        "value",
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                 F.monotonically_increasing_id()).alias("line_no"),
    )
    return app_dict_from_lines(raw, **kwargs)


def stop_words(words: DataFrame, col: str = "word") -> DataFrame:
    """The distinct stop words exactly as written (case, spaces and Unicode form kept)."""
    return words.select(F.col(col).alias("word")).where(F.col("word").isNotNull()).distinct()


def stop_words_from_text(spark, path: str) -> DataFrame:
    return stop_words(spark.read.text(path).withColumnRenamed("value", "word"))


def app_name_backfill(log: DataFrame, app_dict: DataFrame, default: str, out_col: str = "appname") -> DataFrame:
    """Keep a non-blank ``appname``; else the dictionary name of ``appid``; else ``default``.

    The dictionary is broadcast when its size is checked to be small, so the log is never
    shuffled for the lookup.
    """
    d = bounded_broadcast(app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname")))
    joined = log.join(d, log["appid"] == d["_dict_appid"], "left")
    name = F.when(not_blank(F.col("appname")), F.col("appname")).otherwise(F.coalesce(F.col("_dict_appname"), F.lit(default)))
    return joined.withColumn(out_col, name).drop("_dict_appid", "_dict_appname")


def stopword_anti_join(tokens: DataFrame, stops: DataFrame, token_col: str = "word") -> DataFrame:
    """Remove tokens equal to a stop word (exact, case-sensitive)."""
    s = bounded_broadcast(stops.select(F.col("word").alias("_stop")))
    return tokens.join(s, tokens[token_col] == s["_stop"], "left_anti")
