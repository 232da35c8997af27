"""Pack documents into fixed-length training sequences with the sum-of-squares rule.

Each piece of a document goes into the open sequence, or a new one, that makes the sum over all gaps g
of (number of open sequences with g free tokens) squared smallest. That keeps gaps of every size on offer,
so few sequences stay part-filled. Only counts and the open sequences are held, never the pieces placed.

Documents longer than a sequence are cut into full sequences and a rest; no other document is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.tokens import LibraryWords, slices, tokenizer_text, vocabulary
from adlens.session import work_path
from adlens.sources.tables import read_table

PIECES_PER_GROUP = 200_000


class SumOfSquares:
    """Open sequences of one capacity, kept by their free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence a piece goes to and its offset there."""
        count, capacity = self.count, self.capacity
        # The sum of squares grows by 2 (count[gap - length] - count[gap]) + 2; a full or a new sequence has no count.
        before = count[length: capacity]
        after = count[: capacity - length]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if len(change):
            if before[0]:
                change[0] = 1 - 2 * before[0]
            gap = int(change.argmin()) + length
        fresh = 2 * count[capacity - length] + 1 if length < capacity else 0
        if not len(change) or change[gap - length] > fresh:
            gap, number = capacity, self.made
            self.made += 1
        else:
            number = self.open[gap].pop()
            count[gap] -= 1
        if gap > length:
            self.open[gap - length].append(number)
            count[gap - length] += 1
        return number, capacity - gap


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids. Each document ends with ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches):
        v = vocabulary(LibraryWords, shared.value)
        for part in slices(batches):
            rows = [(d, n, ids[i: i + width]) for d, ids in
                    zip(part.column("doc_id").to_pylist(), v.encode([t or "" for t in part.column("text").to_pylist()]))
                    for ids in [ids + end] for n, i in enumerate(range(0, len(ids), width))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([r[1] * capacity for r in rows], pa.int64()), pa.array([len(r[2]) // 4 for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``; other columns stay.

    Pieces are packed in groups of about ``pieces_per_group``, one task each, so only the last open sequences
    of each group stay part-filled. ``pieces`` must be a stored table: it is counted first, then read again.
    """
    kept = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // pieces_per_group))

    def run(batches):
        first, bins = TaskContext.get().partitionId() << 40, SumOfSquares(capacity)
        for part in batches:
            placed = [bins.place(n) for n in part.column("length").to_pylist()]
            yield part.append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64())) \
                      .append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    # Long pieces first, longest to shortest; the short ones then fill the gaps in any order.
    order = F.when(F.col("length") > capacity // 5, -F.col("length")).otherwise(0)
    return kept.repartition(groups).sortWithinPartitions(order).mapInArrow(
        run, f"{kept._jdf.schema().toDDL()}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null text is an empty document
    of one end id; repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    path = work_path(spark, "pieces")
    token_pieces(docs, tokenizer_text("word_bpe_49k.json", tokenizer_dir), capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def packed_document_table(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, base, "documents"), tokenizer_dir=tokenizer_dir)
