"""Token-id files with direct access: any token can be read without decoding those before it.

An id is split into bytes, lowest first. Level 0 holds the lowest byte of every token, and a bitmap that
says which tokens go on; level 1 holds the next byte of those, and so on. The place of a token in the next
level is the number of set bits before it, which a directory of counts per 512 bits gives at once.

A file is one segment of whole documents:
``DACT``, numbers of documents, tokens and levels, partition and segment (int64 each), then doc_id, null flag
and first token of each document, then each level: number of entries, bytes, bitmap, directory.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.tokens import LibraryWords, slices, tokenizer_text, vocabulary
from adlens.session import work_path
from adlens.sources.tables import read_table

MAGIC = b"DACT"
DIRECTORY_BITS = 512
SEGMENT_TOKENS = 1 << 21


def write_segment(documents: list[tuple[int | None, np.ndarray]], partition: int, segment: int) -> bytes:
    """One file's bytes from the documents' ids (any unsigned 32-bit integers)."""
    rest = np.concatenate([np.empty(0, np.uint32), *(ids for _, ids in documents)]).astype(np.uint32)
    tokens, levels = len(rest), []
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.int64) if len(more) else []
        levels.append(np.int64(len(rest)).tobytes() + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes()
                      + np.concatenate([[0], np.cumsum(ones)])[:-1].astype("<i8").tobytes())
        rest = rest[more] >> 8
    starts = np.cumsum([0, *(len(ids) for _, ids in documents)])[:-1]
    head = np.array([len(documents), tokens, len(levels), partition, segment], "<i8").tobytes()
    return b"".join([MAGIC, head, np.array([d or 0 for d, _ in documents], "<i8").tobytes(),
                     np.array([d is None for d, _ in documents], np.uint8).tobytes(), starts.astype("<i8").tobytes(), *levels])


class Segment:
    """A file's bytes, read in place."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token-id file")
        documents, self.tokens, levels, self.partition, self.number = np.frombuffer(data, "<i8", 5, 4).tolist()
        at = 44
        ids = np.frombuffer(data, "<i8", documents, at)
        null = np.frombuffer(data, np.uint8, documents, at + 8 * documents)
        self.doc_ids = [None if n else d for d, n in zip(ids.tolist(), null.tolist())]
        self.starts = np.frombuffer(data, "<i8", documents, at + 9 * documents)
        at, self.levels = at + 17 * documents, []
        for _ in range(levels):
            n = int(np.frombuffer(data, "<i8", 1, at)[0])
            size, counts = -(-n // 8), -(-n // DIRECTORY_BITS)
            self.levels.append((np.frombuffer(data, np.uint8, n, at + 8), np.frombuffer(data, np.uint8, size, at + 8 + n),
                                np.frombuffer(data, "<i8", counts, at + 8 + n + size)))
            at += 8 + n + size + 8 * counts

    def _rank(self, level: int, i: int) -> int:
        """Set bits before entry i of a level."""
        _, bits, before = self.levels[level]
        if i // DIRECTORY_BITS >= len(before):
            last = (len(before) - 1) * DIRECTORY_BITS
            return int(before[-1]) + int(np.bitwise_count(bits[last // 8:]).sum()) if len(before) else 0
        block = i // DIRECTORY_BITS * DIRECTORY_BITS
        part = np.unpackbits(bits[block // 8: -(-i // 8)], count=i - block, bitorder="little")
        return int(before[i // DIRECTORY_BITS]) + int(part.sum())

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from start up to stop."""
        if start >= stop:
            return np.empty(0, np.uint32)
        low, bits, _ = self.levels[level]
        more = np.unpackbits(bits[start // 8: -(-stop // 8)], bitorder="little")[start % 8:][: stop - start].astype(bool)
        ids = low[start:stop].astype(np.uint32)
        if more.any():
            first = self._rank(level, start)
            ids[more] |= self.read(first, first + int(more.sum()), level + 1) << 8
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the ids of all documents in ascending doc_id order, each document closed by ``end_id``.

    Null ids come first; repeated ids stand together, ordered by text. Partition and segment numbers give the order of files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        v, partition, number, held, tokens = vocabulary(LibraryWords, shared.value), TaskContext.get().partitionId(), 0, [], 0
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([write_segment(held, partition, number)], pa.binary())], ["file"])
        for part in slices(batches):
            texts = v.encode([t or "" for t in part.column("text").to_pylist()])
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                held.append((doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))))
                tokens += len(held[-1][1])
                if tokens >= segment_tokens:
                    yield whole()
                    number, held, tokens = number + 1, [], 0
        if held:
            yield whole()

    # Spark's text writer stores a value's bytes as they are, one value a file, on any file system it can reach.
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").mapInArrow(run, "file binary") \
        .select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start (tokens of all documents before it), n_tokens, ids (binary)."""
    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                s = Segment(data.as_py())
                ends = [*s.starts[1:].tolist(), s.tokens]
                step = max(1, len(ends) // max(1, s.tokens >> 19))
                for i in range(0, len(ends), step):
                    starts, stops = s.starts[i: i + step].tolist(), ends[i: i + step]
                    yield pa.RecordBatch.from_pydict({
                        "partition": pa.array([s.partition] * len(stops), pa.int64()), "segment": pa.array([s.number] * len(stops), pa.int64()),
                        "doc_id": pa.array(s.doc_ids[i: i + step], pa.int64()), "at": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(np.subtract(stops, starts), pa.int64()),
                        "ids": pa.array([s.read(a, b).astype("<u4").tobytes() for a, b in zip(starts, stops)], pa.binary())})

    files = spark.read.format("binaryFile").load(path)

    def heads(batches):
        for batch in batches:
            found = [np.frombuffer(d.as_buffer(), "<i8", 5, 4).tolist() for d in batch.column("content")]
            yield pa.RecordBatch.from_pydict({n: pa.array([f[i] for f in found], pa.int64())
                                              for n, i in (("partition", 3), ("segment", 4), ("tokens", 1))})

    sizes = files.select("content").mapInArrow(heads, "partition long, segment long, tokens long")
    parts = sizes.groupBy("partition").agg(F.sum("tokens").alias("tokens"))
    before = lambda w: F.sum("tokens").over(w) - F.col("tokens")
    parts = parts.select("partition", before(Window.orderBy("partition")).alias("part_start"))
    starts = sizes.select("partition", "segment", before(Window.partitionBy("partition").orderBy("segment")).alias("first")) \
        .join(parts, "partition").select("partition", "segment", (F.col("first") + F.col("part_start")).alias("first"))
    return files.select("content").mapInArrow(
        run, "partition long, segment long, doc_id long, at long, n_tokens long, ids binary").join(
        starts, ["partition", "segment"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_file_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to token-id files and read them back.

    Columns: doc_id, start, n_tokens (with the end id 2) and ids_crc32. A null text is an empty document.
    """
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_text("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
