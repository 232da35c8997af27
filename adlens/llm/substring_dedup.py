"""Remove passages that repeat, by content-defined chunking with a gear rolling hash.

Each text is cut where a rolling hash of its last 16 bytes has three zero bits, at the start of a word or of a
character of three bytes or more. A passage is therefore cut alike wherever it stands, and text put in before it
moves no cut but the nearest. Chunks with the same digest are repeats. One occurrence of each stays; of the others,
runs of at least ``min_bytes`` in a row are taken out, so chance repeats of a few words do no harm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.documents import document_key, keeps_columns, with_text
from adlens.llm.tokens import slices
from adlens.session import work_path
from adlens.sources.tables import read_table

MIN_BYTES = 100
# A random 16-bit number for each byte value; any fixed numbers will do.
GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text's UTF-8 bytes end."""
    rolling = GEAR[data]
    for step in (1, 2, 4, 8):  # after each step the hash covers twice as many bytes
        rolling[step:] += rolling[:-step].copy() << step if len(rolling) > step else 0
    after_space, wide = data[:-1] <= 32, data[1:] >= 0xE0
    return np.append(np.flatnonzero((rolling[:-1] < 1 << 13) & (after_space | wide)) + 1, len(data))


def chunks(docs: DataFrame) -> DataFrame:
    """Chunks of all texts: key, start and size in bytes, digest. Null and empty texts have none."""
    def run(batches):
        for part in slices(batches):
            keys, starts, sizes, digests = [], [], [], []
            for key, text in zip(part.column("key").to_pylist(), part.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                if raw:
                    ends = chunk_ends(np.frombuffer(raw, np.uint8))
                    begins = np.append(0, ends[:-1])
                    digests.extend([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())])
                    keys.append(np.full(len(ends), key))
                    starts.append(begins)
                    sizes.append(ends - begins)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(np.array(digests, np.uint64).view(np.int64))],
                    ["key", "start", "size", "digest"])

    return docs.select("key", F.col("text").cast("string")).mapInArrow(run, "key long, start int, size int, digest long")


def cut_runs(text: str, spans: list[tuple[int, int]], min_bytes: int) -> str:
    """The text without the runs of adjoining (start, size) spans that are long enough."""
    raw, kept, at, run = text.encode(), [], 0, None
    for start, size in [*sorted(set(spans)), (-1, 0)]:
        if run and start == run[1]:
            run = (run[0], start + size)
            continue
        if run and run[1] - run[0] >= min_bytes:
            kept.append(raw[at: run[0]])
            at = run[1]
        run = (start, start + size)
    return b"".join([*kept, raw[at:]]).decode()


@keeps_columns
def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents without repeated passages: same rows and columns, with ``text`` and ``n_chars`` brought up to date.

    Of a repeated passage the occurrence with the smallest document key stays. Repeated rows count as one
    document and keep the same text. Null and empty texts stay as they are; a text may become empty.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_key", document_key())
    path = work_path(spark, "chunks")
    chunks(keyed.select(F.col("_key").alias("key"), "text")).write.parquet(path)
    found = spark.read.parquet(path)
    first = found.groupBy("digest").agg(F.min(F.struct("key", "start")).alias("first"), F.max(F.struct("key", "start")).alias("last")) \
        .where("first != last").drop("last")
    repeats = found.join(first, "digest").where(F.struct("key", "start") != F.col("first")) \
        .groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "size")).alias("_spans"))

    def run(batches):
        for part in slices(batches):
            rows = zip(part.column("text").to_pylist(), part.column("_spans").to_pylist())
            yield part.append_column("_cut", pa.array(
                [cut_runs(t, [(s["start"], s["size"]) for s in spans], min_bytes) if spans and t else t for t, spans in rows],
                pa.string()))

    joined = keyed.withColumn("text", F.col("text").cast("string")).join(repeats, "_key", "left")
    cut = joined.mapInArrow(run, f"{joined._jdf.schema().toDDL()}, _cut string")
    return with_text(cut, F.col("_cut")).select(*docs.columns)


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The documents table with each long passage kept in one place only."""
    return remove_repeated_passages(read_table(spark, base, "documents"))
