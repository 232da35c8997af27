"""Approximate nearest neighbours by inner product, on a neighbour graph built by NN-descent.

Each vector starts with the nearest it finds in a few random cells. Then, round by round, the neighbours of each
vector, in both directions, are brought together and compared with each other: a neighbour's neighbour is likely
a neighbour too. A search walks the graph greedily from the query's own place and expands the nearest vectors it has seen.

The graph compares the vectors as they are, with products in double precision: shortened ones can't be told apart where
many lie close together. Components travel as 32-bit numbers if that changes none of them.
Equal vectors are one node, so thousands of copies cost no more than one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.exact_search import usable_vectors
from adlens.session import work_path
from adlens.sources.tables import read_table

NEIGHBOURS = 30
REVERSE = 20
CELL = 2048
CELL_RUNS = 18
# Descent ends when a round replaces less than this share of all neighbours.
LEAST_NEW = 0.02
SEARCH_ROUNDS = 7
EXPANDED = 16
BEAM = 128
PAIR = "struct<minus:double,node:long>"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so a lost executor costs no earlier round."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lists(rows: np.ndarray, minus: np.ndarray, node: np.ndarray, count: int) -> pa.Array:
    """An array column from entries sorted by row."""
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=count))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
        [pa.array(minus.astype(np.float64)), pa.array(node.astype(np.int64))], ["minus", "node"]))


def matrix(packed: pa.Array, kind: str) -> np.ndarray:
    """Packed vectors as the rows of a matrix in double precision."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(len(packed), -1).astype(np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row. A pair has the same one everywhere, to the last digit, which a matrix product can't promise."""
    return (a * b).sum(1)


def merged(column: str, size: int):
    """The best ``size`` of the lists gathered in a group, each node once."""
    return F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))), 1, size)


def compare_members(groups: DataFrame, most: int, kind: str) -> DataFrame:
    """Compare all members of each group; each gets its ``most`` best that beat what it has: node, found."""
    def run(batches):
        for batch in batches:
            members = batch.column("members")
            ends, values = members.offsets.to_numpy(), members.values
            node, floor, v = values.field("node").to_numpy(), values.field("floor").to_numpy(), matrix(values.field("v"), kind)
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                if b - a < 2:
                    continue
                score = v[a:b] @ v[a:b].T
                np.fill_diagonal(score, -np.inf)
                k = min(most, b - a - 1)
                best = np.argpartition(-score, k - 1, axis=1)[:, :k]
                value = np.take_along_axis(score, best, 1)
                row, at = np.nonzero(value > floor[a:b, None])
                some, row = np.unique(row, return_inverse=True)
                if len(some):
                    other = a + best[some[row], at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[a:b][some]), lists(row, -products(v[a + some[row]], v[other]), node[other], len(some))],
                        ["node", "found"])

    def joined(batches):  # few large batches instead of one for each group
        held, rows = [], 0
        for part in run(batches):
            held.append(part)
            rows += len(part)
            if rows > 20_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return groups.select("members").mapInArrow(joined, f"node long, found array<{PAIR}>")


def packed(nodes: DataFrame, largest: float, kind: str, bits: int) -> DataFrame:
    """Each node's vector as one binary value of numbers of one ``kind``, and its random cells, one for each run."""
    # A power of two changes no digit; without it, products of very large or small doubles would leave their range.
    unit = 1.0 if kind == "f4" else 2.0 ** min(1000, math.frexp(largest)[1])

    def run(batches):
        for batch in batches:
            v = batch.column("v").values.to_numpy().reshape(len(batch), -1)
            planes = np.random.default_rng(5).normal(size=(v.shape[1], CELL_RUNS * bits))
            side = (v / np.abs(v).max(1, keepdims=True) @ planes > 0).reshape(len(v), CELL_RUNS, bits) @ (1 << np.arange(bits))
            cells = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * CELL_RUNS, pa.array(side.reshape(-1).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([x.tobytes() for x in (v / unit).astype(kind)], pa.binary()), cells],
                                             ["node", "v", "cells"])

    return nodes.select("node", "v").mapInArrow(run, "node long, v binary, cells array<long>")


def pools(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """For each node: itself, its neighbours, and the nearest nodes that have it as a neighbour (center, members)."""
    edges = graph.select("node", F.explode("near").alias("n")).select("node", "n.minus", F.col("n.node").alias("other"))
    rank = F.row_number().over(Window.partitionBy("other").orderBy("minus", "node"))
    back = edges.withColumn("rank", rank).where(F.col("rank") <= REVERSE).select(F.col("other").alias("center"), "node")
    both = edges.select(F.col("node").alias("center"), F.col("other").alias("node")).unionByName(back).distinct() \
        .unionByName(graph.select(F.col("node").alias("center"), "node"))
    floor = graph.select("node", F.when(F.size("near") < NEIGHBOURS, float("-inf")).otherwise(
        -F.element_at("near", -1)["minus"]).alias("floor"))
    return both.join(vectors.select("node", "v").join(floor, "node"), "node").groupBy("center").agg(
        F.collect_list(F.struct("node", "v", "floor")).alias("members"))


def build_graph(vectors: DataFrame, kind: str, least_new: float = LEAST_NEW) -> DataFrame:
    """Each node's nearest nodes found by NN-descent: node, near. ``vectors`` is a stored table of node, v, cells."""
    placed = vectors.select("node", "v", F.posexplode("cells").alias("run", "cell"))
    sizes = placed.groupBy("run", "cell").agg(F.count("*").alias("size"))
    # A crowded cell is dealt out at random; the rounds that follow bring together what this parts.
    part = F.pmod(F.xxhash64("node", "run"), F.ceil(F.col("size") / CELL))
    cells = placed.join(sizes, ["run", "cell"]).groupBy("run", "cell", part.alias("part")).agg(
        F.collect_list(F.struct("node", "v", F.lit(float("-inf")).alias("floor"))).alias("members"))
    found = compare_members(cells, NEIGHBOURS // 3, kind)
    empty = vectors.select("node", F.array().cast(f"array<{PAIR}>").alias("found"))
    graph = stored(found.unionByName(empty).groupBy("node").agg(merged("found", NEIGHBOURS).alias("near")), "graph")
    # New neighbours are counted on a sample of about 16,000 nodes, or on all if there are fewer.
    counted = F.pmod("node", F.lit(max(1, vectors.count() >> 14))) == 0
    ids, new = F.transform("near", lambda x: x["node"]), 1.0
    while new > least_new:
        better = compare_members(pools(graph, vectors), NEIGHBOURS // 3, kind).withColumn("old", F.lit(None).cast("array<long>"))
        before = graph.select("node", F.col("near").alias("found"), F.when(counted, ids).alias("old"))
        graph = stored(better.unionByName(before).groupBy("node").agg(merged("found", NEIGHBOURS).alias("near"), F.max("old").alias("old")), "graph")
        new = graph.where("old IS NOT NULL").agg(F.sum(F.size(F.array_except(ids, "old"))) / F.sum(F.size("near"))).first()[0] or 0
    return graph


def walk(starts: DataFrame, graph_pools: DataFrame, kind: str, rounds: int = SEARCH_ROUNDS) -> DataFrame:
    """Greedy search from the nodes in ``starts`` (query, q): query, beam (the best nodes seen, nearest first)."""
    def run(batches):
        for batch in batches:
            members = batch.column("members")
            ends, values = members.offsets.to_numpy(), members.values
            row = np.repeat(np.arange(len(batch)), np.diff(ends))
            score = products(matrix(values.field("v"), kind), matrix(batch.column("q"), kind)[row])
            yield pa.RecordBatch.from_arrays([batch.column("query"), lists(row, -score, values.field("node").to_numpy(), len(batch))],
                                             ["query", "found"])

    state = starts.select("query", "q", F.array().cast(f"array<{PAIR}>").alias("beam"), F.array().cast("array<long>").alias("done"),
                          F.array("query").alias("next"))
    for _ in range(rounds + 1):
        seen = state.select("query", "q", F.explode("next").alias("center")).join(graph_pools, "center").select(
            "query", "q", "members").mapInArrow(run, f"query long, found array<{PAIR}>")
        beams = seen.unionByName(state.select("query", F.col("beam").alias("found"))).groupBy("query").agg(merged("found", BEAM).alias("beam"))
        done = state.select("query", "q", F.concat("done", "next").alias("done"))
        state = stored(beams.join(done, "query").withColumn("next", F.slice(F.array_except(
            F.transform("beam", lambda x: x["node"]), "done"), 1, EXPANDED)), "search")
    return state.select("query", "beam")


def nearest(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, v) that is a query: query_id, rank, vec_id, score.

    Vectors of norm zero take no part. Shorter vectors count as filled up with zeros. A repeated vec_id counts
    once, with its smallest vector. Fewer than ``k`` others: all of them.
    """
    spark = vectors.sparkSession
    width, largest, long = vectors.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs))), F.max(
        F.exists("v", lambda x: x.cast("float").cast("double") != x))).first()
    if not largest:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(vectors.where(F.exists("v", lambda x: x != 0)).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn(
        "v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))).withColumn("node", F.xxhash64("v")), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be in a result.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    nodes = stored(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("node").agg(
        F.min("v").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    count = nodes.count()
    kind = "f8" if long else "f4"
    whole = stored(packed(nodes, largest, kind, max(0, math.ceil(math.log2(max(1, count / CELL))))), "packed")
    graph_pools = stored(pools(build_graph(whole, kind), whole), "pools")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "node", F.col("v").alias("q"))
    beams = walk(queries.select("node").distinct().join(whole, "node").select(F.col("node").alias("query"), F.col("v").alias("q")), graph_pools, kind)

    def run(batches):
        for batch in batches:
            q, v = (batch.column(c).values.to_numpy().reshape(len(batch), width) for c in ("q", "v"))
            yield batch.select(["query_id", "ids"]).append_column("score", pa.array(np.einsum("ij,ij->i", q, v)))

    candidates = beams.select(F.col("query").alias("node"), F.explode("beam.node").alias("other")).join(queries, "node") \
        .join(nodes.select(F.col("node").alias("other"), "v", "ids"), "other").select("query_id", "ids", "q", "v")
    scored = candidates.mapInArrow(run, "query_id long, ids array<long>, score double").select(
        "query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """For every embedding whose vec_id is divisible by 20, the 20 others with the largest inner product found."""
    return nearest(usable_vectors(read_table(spark, base, "embeddings")), F.col("vec_id") % 20 == 0, k)
