"""Exact top-k search by inner product: tiles of queries times blocks of vectors.

The vectors stay where Spark read them. Queries come as tiles of a fixed number of rows, so what is
broadcast has a known size, whatever the number of queries. Each product is cut down to the best k of
every query at once, and the short lists that remain are merged level by level.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import work_path
from adlens.sources.tables import read_table

TILE_ROWS = 512
BLOCK_ROWS = 16384
BROADCAST_BYTES = 32 << 20
FAN_IN = 16


def usable_vectors(vectors: DataFrame, *others: Column) -> DataFrame:
    """Rows as (vec_id, v array<double>, others), without null vectors and those with null or non-finite components."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), *others).where(
        F.col("v").isNotNull() & F.col("vec_id").isNotNull() & ~F.coalesce(bad, F.lit(True)))


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """The k highest products of each query with a block, as (rows, ids, scores); ties go to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * block.shape[1]
    if queries.dtype.kind == "i" and largest < 2**53:  # exact in doubles, which have the faster product
        score = (queries.astype(np.float64) @ block.astype(np.float64).T).astype(np.int64)
    else:
        score = queries @ block.T
    rows, found = [], []
    for i, own in enumerate(score):
        allowed = np.flatnonzero(ids != query_ids[i])
        if len(allowed) > k:  # all that reach the k-th score stay until ties are settled by id
            s = own[allowed]
            allowed = allowed[s >= np.partition(s, len(s) - k)[len(s) - k]]
        best = allowed[np.lexsort((ids[allowed], -own[allowed]))[:k]]
        rows.append(np.full(len(best), i))
        found.append(best)
    r, c = np.concatenate(rows), np.concatenate(found)
    return r, ids[c], score[r, c]


def matrices(vectors: DataFrame, rows: int, dtype: type, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Vectors as matrices of up to ``rows`` rows of one width: width, ids, data, and the whole numbers in other columns."""
    def run(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for width, same in frame.groupby(frame["v"].map(len)):
                for i in range(0, len(same), rows):
                    some = same.iloc[i: i + rows]
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()),
                        "ids": pa.array([some["vec_id"].to_numpy(np.int64).tobytes()], pa.binary()),
                        **{c: pa.array([some[c].to_numpy(np.int64).tobytes()], pa.binary()) for c in numbers},
                        "data": pa.array([np.concatenate([*some["v"], []]).astype(dtype).tobytes()], pa.binary())})

    schema = ", ".join(["width int, ids binary", *(f"{c} binary" for c in numbers), "data binary"])
    return vectors.select("vec_id", "v", *numbers).mapInArrow(run, schema)


def every_meeting(blocks: DataFrame, tiles: DataFrame, tile_bytes: int, vectors: int) -> DataFrame:
    """Join every block with every tile of the same width. The plan has one size, however many there are.

    Tiles of a few MB in all go to every task. More are dealt into groups of that size and the blocks into parts, and
    each part meets each group in a key of its own.
    """
    groups = max(1, -(-tile_bytes // BROADCAST_BYTES))
    if groups == 1:
        return blocks.join(F.broadcast(tiles), "width")
    parts = max(1, vectors // (16 * BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda ids, n: F.pmod(F.xxhash64(ids), F.lit(n)).cast("int")
    return blocks.withColumn("part", one_of("ids", parts)).withColumn("group", every(groups)).join(
        tiles.withColumn("group", one_of("query_ids", groups)).withColumn("part", every(parts)), ["width", "group", "part"]).drop("group", "part")


def merge_lists(lists: DataFrame, k: int, levels: int) -> DataFrame:
    """Merge the lists (query_id, part, top) of each query into one, about FAN_IN at a time."""
    for level in reversed(range(levels)):
        lists = lists.groupBy("query_id", (F.col("part") % FAN_IN**level).alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return lists


def top_k(queries: DataFrame, vectors: DataFrame, k: int, integers: bool = False) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold (vec_id, v) with finite components, as ``usable_vectors`` gives them. A query never
    finds its own id. With ``integers``, components are whole numbers and scores are exact. A vector of
    another width than a query's is no candidate for it. Vectors that repeat an id are candidates of their own, but
    an id is one query, with the smallest of its vectors.
    """
    spark, dtype = queries.sparkSession, np.int64 if integers else np.float64
    path = work_path(spark, "query-tiles")
    matrices(queries.groupBy("vec_id").agg(F.min("v").alias("v")), TILE_ROWS, dtype).withColumnsRenamed({"ids": "query_ids", "data": "query_data"}).write.parquet(path)
    tiles = spark.read.parquet(path)
    size = tiles.agg(F.sum(F.length("query_data") + F.length("query_ids"))).first()[0] or 0
    count = vectors.count()
    levels = max(1, math.ceil(math.log(count / BLOCK_ROWS + 2, FAN_IN)))
    blocks = matrices(vectors, BLOCK_ROWS, dtype)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                r, found, score = best_of_tile(np.frombuffer(row["query_data"], dtype).reshape(len(q_ids), -1), q_ids,
                                               np.frombuffer(row["data"], dtype).reshape(len(ids), -1), ids, k)
                ends = np.concatenate([[0], np.cumsum(np.bincount(r, minlength=len(q_ids)))]).astype(np.int32)
                top = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(-score), pa.array(found)], ["minus", "vec_id"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids), pa.array(np.full(len(q_ids), zlib.crc32(row["ids"]))), top], ["query_id", "part", "top"])

    kind = "long" if integers else "double"
    lists = every_meeting(blocks, tiles, size, count).mapInArrow(
        run, f"query_id long, part long, top array<struct<minus:{kind},vec_id:long>>")
    return merge_lists(lists, k, levels).select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def highest_integer_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every embedding whose vec_id is divisible by 100, the 10 others with the highest integer product.

    Each component x counts as floor(1024 x). Columns: query_id, rank (from 1), vec_id, score.
    """
    vectors = usable_vectors(read_table(spark, base, "embeddings")).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * 1024)))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k, integers=True)
