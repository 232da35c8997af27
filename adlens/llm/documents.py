"""What the document operators share: a key for each document, and its text after parts were taken out."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def document_key() -> Column:
    """A 64-bit key of doc_id and text. Rows that agree in both count as one document; nulls are values of their own."""
    return F.xxhash64(F.col("doc_id"), F.col("text").isNull(), F.col("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text``, and ``n_chars`` to match where that column exists and the text has changed."""
    out = docs.withColumn("_new", text)
    if "n_chars" in docs.columns:
        changed = ~F.col("_new").eqNullSafe(F.col("text"))
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("_new").cast(kind)).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col("_new")).drop("_new")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return the columns they get: a caller's further columns may have any name, also one used inside."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = [c if c.lower() in DOCUMENT_COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)]
        return operator(docs.toDF(*names), *args, **options).toDF(*docs.columns)

    return run
