"""Mine hard negatives: for an anchor and each of its positives, the nearest rows of other labels within a band of scores.

Anchors that point alike share a cluster. For each cluster the candidates of a block are sorted once, by an upper bound of their
inner product with any member (a candidate's length times the cosine of its angle to the cluster's centre, less the widest
angle of a member). Every member walks that one list and stops as soon as the bound certifies that nothing further down can
enter its result. So the answer is exact, and long tails of candidates are never multiplied. Spark then merges the short lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.exact_search import BLOCK_ROWS, TILE_ROWS, every_meeting, matrices, usable_vectors
from adlens.session import work_path

SAMPLE_ANCHORS = 16_384
ANCHORS_PER_CLUSTER = 128
MOST_CLUSTERS = 256
STEP = 512
ANY = np.iinfo(np.int64)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1, or 0 where there is no direction, and the lengths they had."""
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


def cluster_centres(sample: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Centres of a sample of directions, by k-means on the angle."""
    k = min(MOST_CLUSTERS, max(1, len(sample) // ANCHORS_PER_CLUSTER))
    centres = sample[np.random.default_rng(0).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where((np.bincount(nearest, minlength=k) > 0)[:, None], directions(sums)[0], centres)
    return centres


def with_cluster(anchors: DataFrame) -> DataFrame:
    """Add ``cluster``, of anchors that point alike. Centres come from at most SAMPLE_ANCHORS anchors; clusters only set the speed."""
    centres: dict[int, np.ndarray] = {}
    by_width: dict[int, list] = {}
    for row in anchors.select("v").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ANCHORS).collect():
        by_width.setdefault(len(row.v), []).append(row.v)
    for width, rows in by_width.items():
        centres[width] = cluster_centres(directions(np.array(rows, np.float64).reshape(-1, width))[0])

    def run(batches):
        for batch in batches:
            rows = batch.column("v").to_pylist()
            cluster = [int((centres[len(v)] @ np.array(v, np.float64)).argmax()) if len(v) in centres else 0 for v in rows]
            yield batch.append_column("cluster", pa.array(cluster, pa.int64()))

    return anchors.mapInArrow(run, f"{anchors._jdf.schema().toDDL()}, cluster long")


def walk(members: np.ndarray, member_ids: np.ndarray, member_labels: np.ndarray, slot_member: np.ndarray, low: np.ndarray, high: np.ndarray,
         block: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of a block for each slot, as (slot, score, id), best first, ties to the smaller id.

    A slot belongs to one member and takes scores from ``low`` to ``high`` of candidates with its label, or with another.
    """
    pointing, length = directions(members)
    centre = directions(pointing.sum(axis=0, keepdims=True))[0][0]
    widest = np.arccos(np.clip(pointing[length > 0] @ centre, -1, 1)).max(initial=0)
    candidates, size = directions(block)
    angle = np.arccos(np.clip(candidates @ centre, -1, 1))
    bound = size * (np.cos(np.maximum(angle - widest, 0)) + 1e-6)  # with room for rounding
    order = np.argsort(-bound, kind="stable")
    bound, block, ids, labels = bound[order], block[order], ids[order], labels[order]
    largest = float(np.abs(members).max(initial=0)) * float(np.abs(block).max(initial=0)) * block.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # exact either way; doubles have the faster product

    slots = len(slot_member)
    least = low.copy()  # what a score must reach to enter the slot's result
    best = np.zeros((3, 0), np.int64)
    active, at = np.flatnonzero(low <= high), 0
    while len(active) and at < len(ids):
        end = min(len(ids), at + max(STEP, at))
        used, row = np.unique(slot_member[active], return_inverse=True)
        score = (members[used].astype(kind) @ block[at:end].astype(kind).T).astype(np.int64)
        allowed = ((member_labels[used, None] == labels[at:end]) == same_label) & (member_ids[used, None] != ids[at:end])
        score = score[row]
        slot, found = np.nonzero(allowed[row] & (score >= least[active, None]) & (score <= high[active, None]))
        best = np.concatenate([best, np.stack([active[slot], score[slot, found], ids[at + found]])], axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        first = np.searchsorted(best[0], np.arange(slots))
        best = best[:, np.arange(best.shape[1]) - first[best[0]] < k]
        full = np.flatnonzero(np.bincount(best[0], minlength=slots) == k)
        least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
        at = end
        if at < len(ids):  # equal scores further down may still have smaller ids
            active = active[length[slot_member[active]] * bound[at] >= least[active]]
    return best[0], best[1], best[2]


def best_in_bands(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows for each band of each anchor: anchor_id, band, rank, vec_id, score.

    ``anchors`` holds vec_id, v, label, cluster and ``bands``, an array of (low, high), which are both taken in.
    """
    spark = anchors.sparkSession

    def tiles(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for (width, _), members in frame.groupby([frame["v"].map(len), "cluster"]):
                for i in range(0, len(members), TILE_ROWS):
                    some = members.iloc[i: i + TILE_ROWS]
                    bands = [(m, n, b["low"], b["high"]) for m, own in enumerate(some["bands"]) for n, b in enumerate(own)]
                    raw = lambda x: pa.array([np.asarray(x, np.int64).tobytes()], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), raw(some["vec_id"]), raw(some["label"]), raw(bands),
                                                      raw(np.concatenate([*some["v"], []]))], ["width", "query_ids", "query_labels", "bands", "query_data"])

    path = work_path(spark, "anchor-tiles")
    anchors.repartitionByRange("cluster", "vec_id").sortWithinPartitions("cluster").mapInArrow(
        tiles, "width int, query_ids binary, query_labels binary, bands binary, query_data binary").write.parquet(path)
    stored = spark.read.parquet(path)
    size = stored.agg(F.sum(F.length("query_data") + F.length("bands") + 2 * F.length("query_ids"))).first()[0] or 0

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                whole = {c: np.frombuffer(v, np.int64) for c, v in row.items() if c != "width"}
                bands, anchor = whole["bands"].reshape(-1, 4), whole["query_ids"]
                slot, score, found = walk(whole["query_data"].reshape(len(anchor), -1), anchor, whole["query_labels"], bands[:, 0], bands[:, 2], bands[:, 3],
                                          whole["data"].reshape(len(whole["ids"]), -1), whole["ids"], whole["label"], k, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[bands[slot, 0]]), pa.array(bands[slot, 1].astype(np.int32)), pa.array(found), pa.array(score)],
                                                 ["anchor_id", "band", "vec_id", "score"])

    found = every_meeting(matrices(vectors, BLOCK_ROWS, np.int64, ("label",)), stored, size, vectors.count()).mapInArrow(
        run, "anchor_id long, band int, vec_id long, score long")
    # Each task cuts its own lists to k before they are merged.
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("anchor_id", "band", "rank", "vec_id", "score")


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90) -> DataFrame:
    """For each anchor and positive the hardest negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables hold vec_id, v (whole numbers) and label, without nulls. Scores are inner products; higher ones come first, ties by
    smaller vec_id. An anchor's positives are its first other rows of its label. Negatives have another label and a score between
    the two percentages of the positive's, so that they are hard but no false negatives. A pair without any gives no row.
    Vectors that repeat an id are candidates of their own, and an anchor is never its own; an id is one anchor, with the smallest
    of its rows. Vectors of another width than the anchor's are no candidates.
    """
    spark = anchors.sparkSession
    path = work_path(spark, "anchors")
    with_cluster(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.label", "a.v")).write.parquet(path)
    stored = spark.read.parquet(path)
    anywhere = F.array(F.struct(F.lit(ANY.min).alias("low"), F.lit(ANY.max).alias("high")))
    path = work_path(spark, "positives")
    best_in_bands(stored.withColumn("bands", anywhere), vectors, positives, True).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")).write.parquet(path)
    chosen = spark.read.parquet(path)
    band = lambda p: F.struct(F.ceil(p["score"].cast("decimal(20,0)") * low_percent / 100).cast("long").alias("low"),
                              F.floor(p["score"].cast("decimal(20,0)") * high_percent / 100).cast("long").alias("high"))
    banded = stored.join(chosen, stored["vec_id"] == chosen["anchor_id"]).select("vec_id", "v", "label", "cluster", F.transform("positives", band).alias("bands"))
    return best_in_bands(banded, vectors, negatives, False).join(chosen, "anchor_id").withColumn("p", F.get("positives", F.col("band"))).select(
        "anchor_id", F.col("p.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every embedding whose vec_id is divisible by 100, among all others.

    ``embeddings`` holds vec_id, embedding and label. Each component x counts as floor(256 x). Rows with a null label or
    vector, or a null or non-finite component, take no part.
    """
    vectors = usable_vectors(embeddings.where("label IS NOT NULL"), F.col("label").cast("long")).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * 256)))
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
