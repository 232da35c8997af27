"""The profile store: one cell per (row_key, family, day), kept as a keyed Parquet table.

An upsert replaces the cells it writes and keeps every other cell, like a put into a
wide-column store: users absent from the new batch and other days stay unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sinks.keyed_table import last_batch, read_keyed, upsert_keyed

STORE_SCHEMA = "row_key string, family string, day int, value string"
STORE_COLUMNS = ["row_key", "family", "day", "value"]
CELL_KEY = ["row_key", "family", "day"]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All cells of the store; none if it does not exist."""
    return read_keyed(spark, path, CELL_KEY, STORE_SCHEMA)


def create_store(spark: SparkSession, initial: DataFrame, path: str) -> None:
    """Start the store at ``path`` with the cells of ``initial``, unless it exists."""
    if last_batch(spark, path) is None:
        upsert_keyed(initial.select(*STORE_COLUMNS), path)


def upsert_cells(spark: SparkSession, cells: DataFrame, path: str, initial: DataFrame | None = None) -> DataFrame:
    """Write ``cells`` into the store at ``path`` and return the store after the write.

    A store that does not exist starts with the cells of ``initial``, if given. Running the same upsert again
    leaves the store unchanged.
    """
    if initial is not None:
        create_store(spark, initial, path)
    upsert_keyed(cells.select(*STORE_COLUMNS), path)
    return read_store(spark, path)
