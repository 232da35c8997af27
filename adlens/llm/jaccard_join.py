"""Find near-duplicate documents: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join. Each distinct set is given 64 minhash tokens; similar sets share most of them. From a root,
a set follows every path whose next token a hash of path and token picks, about 1.25 a level, so two sets
with a picked token in common stay together and others part. Sets that end on the same path form a small
bucket and are compared with each other. Several runs with other roots make the chance to miss a pair as small
as asked for.

The buckets compare short sketches. What they link is then compared once more by the shingles themselves, so
every link returned is exact. Large buckets and groups are compared in blocks, each pair of blocks in a row of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.documents import document_key, keeps_columns
from adlens.llm.tokens import slices
from adlens.operators.graph import connected_components
from adlens.session import work_path
from adlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
BRANCHES = 1.25
TOKENS = 64
BLOCK = 256
MEMO_WORDS = 400_000
# Sketches that agree in fewer tokens than this are not compared further: four standard deviations under the threshold.
SKETCH_MARGIN = 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers that changes every bit (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


class Shingles:
    """Sets of shingle hashes, with a bounded memo of word hashes."""

    def __init__(self):
        self.memo: dict[str, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of all runs of five words; a shorter text is one shingle, one without words none."""
        words = (text or "").split()
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        self.memo.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words) if w not in self.memo)
        hashes = np.fromiter(map(self.memo.__getitem__, words), np.uint64, len(words))
        n = max(len(hashes) - SHINGLE_WORDS + 1, min(len(hashes), 1))
        out = np.zeros(n, np.uint64)
        for i in range(min(SHINGLE_WORDS, len(hashes))):
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i: i + n]
        return np.unique(mixed(out))


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """64 minhash tokens of each sorted set of hashes, by one permutation.

    The range of hashes is cut into 64 parts, and each token is the smallest hash in its part. A part without any
    takes the token of another one, tried in an order that is the same for all sets.
    """
    bounds = np.arange(TOKENS, dtype=np.uint64) << np.uint64(58)
    tokens, empty = np.zeros((len(sets), TOKENS), np.uint64), np.zeros((len(sets), TOKENS), bool)
    for i, s in enumerate(sets):
        if len(s):
            at = np.searchsorted(s, bounds)
            tokens[i] = s[np.minimum(at, len(s) - 1)]
            empty[i] = at == np.append(at[1:], len(s))
    row, part = np.nonzero(empty)
    turn = np.uint64(0)
    while len(row):
        turn += np.uint64(1)
        other = (mixed(part.astype(np.uint64) + turn * np.uint64(TOKENS)) >> np.uint64(58)).astype(int)
        found = ~empty[row, other]
        tokens[row[found], part[found]] = tokens[row[found], other[found]]
        row, part = row[~found], part[~found]
    return tokens


def runs_needed(recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    together = 1.0
    for _ in range(DEPTH):
        together = 1 - math.exp(-BRANCHES * SIMILARITY * together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def chosen_paths(tokens: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, path) for every path that each row of minhash tokens follows to its end."""
    roots = mixed(np.arange(1, runs + 1, dtype=np.uint64))
    row, path = np.repeat(np.arange(len(tokens)), runs), np.tile(roots, len(tokens))
    picked = np.uint64(int(BRANCHES / TOKENS * 2**64))
    salted = mixed(tokens + SEEDS)
    for _ in range(DEPTH):
        nexts = mixed(path[:, None] ^ salted[row])
        at, token = np.nonzero(nexts < picked)
        row, path = row[at], mixed(nexts[at, token] + path[at])
    return row, path


def groups_of(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, or of several, the smallest row it is connected to."""
    n = linked.shape[-1]
    label = np.broadcast_to(np.arange(n), linked.shape[:-1]).copy()
    linked = linked | np.eye(n, dtype=bool)
    while True:
        new = np.where(linked, label[..., None, :], n).min(axis=-1)
        if (new == label).all():
            return label
        label = new


def in_blocks(rows: DataFrame, group: str, size: Column, block: int = BLOCK) -> DataFrame:
    """Gather ``rows`` (group, node, ...) by group, each value of ``members`` holding at most about two blocks.

    A larger group is dealt into blocks by hash, and every pair of blocks is gathered once: columns group, blocks,
    a, b, members. Each member has its block in ``side``.
    """
    fields = [c for c in rows.columns if c != group]
    dealt = rows.withColumn("blocks", F.ceil(size / block).cast("int")).withColumn("side", F.pmod(F.xxhash64("node", F.lit(7)), "blocks").cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
        group, "blocks", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b")).agg(
        F.collect_list(F.struct("side", *[f for f in fields if f != "size"])).alias("members"))


def sketch_links(buckets: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all sets of a bucket whose sketches agree well enough."""
    least = round((SIMILARITY - SKETCH_MARGIN) * TOKENS)

    def run(batches):
        for batch in batches:
            lists = batch.column("members")
            ends = lists.offsets.to_numpy()
            node = lists.values.field("node").to_numpy()
            sketch = np.frombuffer(b"".join(lists.values.field("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            sizes, found = np.diff(ends), []
            for n in np.unique(sizes[sizes > 1]):
                starts = ends[:-1][sizes == n]
                step = max(1, (1 << 22) // int(n * n * 8))
                for i in range(0, len(starts), step):
                    rows = starts[i: i + step, None] + np.arange(n)
                    s = sketch[rows]
                    agree = sum((s[:, :, None, j] == s[:, None, :, j]).astype(np.uint8) for j in range(TOKENS))
                    ids = node[rows]
                    found.append(np.stack([ids, np.take_along_axis(ids, groups_of(agree >= least), 1)], -1).reshape(-1, 2))
            pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return buckets.select("members").mapInArrow(run, "src long, dst long").distinct()


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of hashes are that similar, as a boolean matrix with a false diagonal."""
    sizes = np.array([len(s) for s in sets])
    _, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[where] > 1
    column = (np.cumsum(count > 1) - 1)[where[shared]]
    owner, both = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has @ has.T
    out = both >= similarity * (sizes[:, None] + sizes - both) - 1e-3
    np.fill_diagonal(out, False)
    return out


def exact_links(groups: DataFrame, similarity: float) -> DataFrame:
    """For each member of a pair of blocks: the documents it is linked to there, and a set it is connected to."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                m = row["members"]
                linked = similar_sets([np.frombuffer(x["shingles"], np.uint64) for x in m], similarity)
                side = np.array([x["side"] for x in m])
                if row["a"] != row["b"]:  # links within a block are counted with the block itself
                    linked &= side[:, None] != side
                node, copies = np.array([x["node"] for x in m]), np.array([x["copies"] for x in m])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(linked.astype(np.int64) @ copies), pa.array(node[groups_of(linked)]),
                     pa.array(np.full(len(m), row["blocks"] > 1))], ["node", "links", "near", "open"])

    return groups.mapInArrow(run, "node long, links long, near long, open boolean")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each document its near-duplicate class: doc_id, key, class_id, class_key, n_links.

    ``class_id`` is the smallest doc_id (``class_key`` the key of that document) among all documents connected
    by links; ``n_links`` counts the other documents at least ``similarity`` similar, copies included.
    Documents without a word are similar to none. ``key`` is that of ``document_key``; rows equal in it are copies.
    """
    spark, runs = docs.sparkSession, runs_needed(recall)

    def sketches(batches):
        make = Shingles()
        for part in slices(batches):
            sets = [make.of(t) for t in part.column("text").to_pylist()]
            tokens = minhashes(sets)
            full = np.flatnonzero([len(s) > 0 for s in sets])
            row, path = chosen_paths(tokens[full], runs)
            order = np.argsort(row, kind="stable")
            counts = np.zeros(len(sets), np.int64)
            counts[full] = np.bincount(row, minlength=len(full))
            paths = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(path[order].view(np.int64)))
            node = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
            low = mixed(tokens).astype(np.uint8)
            yield part.select(["doc_id", "key"]).append_column("node", pa.array(node, pa.int64())).append_column(
                "sketch", pa.array([s.tobytes() for s in low], pa.binary())).append_column("paths", paths)

    def shingle_sets(batches):
        make = Shingles()
        for part in slices(batches):
            sets = pa.array([make.of(t).tobytes() for t in part.column("text").to_pylist()], pa.binary())
            yield part.drop_columns(["text"]).append_column("shingles", sets)

    texts = docs.select(F.col("doc_id").cast("long"), document_key().alias("key"), F.col("text").cast("string"))
    path = work_path(spark, "sketches")
    texts.mapInArrow(sketches, "doc_id long, key long, node long, sketch binary, paths array<long>").write.parquet(path)
    stored = spark.read.parquet(path)
    # Documents with equal sets are one node from here on.
    nodes = stored.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "key")).alias("first"))
    one = stored.where("node IS NOT NULL").dropDuplicates(["node"])
    steps = one.select("node", "sketch", F.explode("paths").alias("path"))
    sizes = steps.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    links = sketch_links(in_blocks(steps.join(sizes, "path"), "path", F.col("size")))
    link_path = work_path(spark, "links")
    links.write.parquet(link_path)
    links = spark.read.parquet(link_path)
    rough = connected_components(links.select(F.col("src").alias("id")), links)
    group_sizes = rough.groupBy("component").agg(F.count("*").alias("size"))
    members = rough.join(group_sizes, "component").join(nodes, F.col("id") == F.col("node")).select(
        F.col("first.key").alias("key"), "node", "component", "size", "copies")
    with_sets = texts.select("key", "text").join(members, "key").select("node", "component", "size", "copies", "text") \
        .mapInArrow(shingle_sets, "node long, component long, size long, copies long, shingles binary")
    exact_path = work_path(spark, "exact-links")
    exact_links(in_blocks(with_sets.dropDuplicates(["node"]), "component", F.col("size")), similarity).write.parquet(exact_path)
    exact = spark.read.parquet(exact_path)
    across = exact.where("open AND node != near").select(F.col("node").alias("src"), F.col("near").alias("dst"))
    joined = connected_components(across.select(F.col("src").alias("id")), across).withColumnsRenamed({"id": "node", "component": "class"})
    labels = exact.where("NOT open").select("node", F.col("near").alias("class")).unionByName(joined)
    counts = exact.groupBy("node").agg(F.sum("links").alias("links"))
    classes = nodes.join(labels, "node", "left").join(counts, "node", "left").select(
        "node", "first", "copies", F.coalesce("class", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    first = classes.groupBy("class").agg(F.min("first").alias("class_first"))
    result = classes.join(first, "class").select("node", "class_first", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return stored.select("doc_id", "key", "node").join(result, "node", "left").select(
        "doc_id", "key", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_first.doc_id")).alias("class_id"),
        F.coalesce("class_first.key", "key").alias("class_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


@keeps_columns
def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest doc_id, with all its columns.

    Documents without a word are kept, repeated rows of them once.
    """
    kept = near_duplicates(docs).where("key = class_key").select(F.col("key").alias("_key"))
    return docs.withColumn("_key", document_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: doc_id, class_id, n_links."""
    return near_duplicates(read_table(spark, base, "documents")).select("doc_id", "class_id", "n_links")
