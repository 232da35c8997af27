"""Join helpers: broadcast a lookup only when its size is checked to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is shipped to every task only when it has at most this many rows and its rows,
# written as JSON, take at most this many bytes; a larger one takes a shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_size(small: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``small``, bytes measured as JSON text; each task sends one row of sums."""
    probe = small.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*small.columns)))), F.lit(0)).alias("b"),
    ).first()
    return int(probe["n"]), int(probe["b"])


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast when both its row count and its byte size are within bounds.

    A larger lookup is joined by a shuffle.
    """
    n, size = lookup_size(small)
    return F.broadcast(small) if n <= max_rows and size <= max_bytes else small
