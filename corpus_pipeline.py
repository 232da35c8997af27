"""Turn the documents table into packed training sequences, stage by stage.

1. Keep documents in a language that can be recognised.
2. Remove repeated blocks of lines.
3. Keep one document of each group of near-duplicates.
4. Remove passages that still repeat.
5. Pack the token ids into sequences of 2,048.

Each stage gets what the one before wrote as Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import jaccard_join, language_id, line_dedup, packing, substring_dedup
from adlens.session import work_path
from adlens.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_known_languages(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.remove_repeated_blocks(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return substring_dedup.remove_repeated_passages(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_documents(docs)


STAGES = [
    ("language identification", language_stage),
    ("line deduplication", line_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("passage deduplication", passage_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
