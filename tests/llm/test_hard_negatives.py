"""Hard negatives compared with brute force."""

import numpy as np
import pytest

from adlens.llm import exact_search, hard_negatives


def brute_force(rows, anchors, scale=256):
    good = [(i, np.floor(np.array(v, float) * scale).astype(int), l) for i, v, l in rows
            if v is not None and l is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, va, la in good:
        if a % anchors:
            continue
        scored = sorted((-int(v @ va), i, l) for i, v, l in good if i != a)
        for p, positive, _ in [s for s in scored if s[2] == la][:5]:
            band = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_parts", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small_parts):
    if small_parts:  # many tiles and blocks, more than one broadcast
        monkeypatch.setattr(exact_search, "BROADCAST_BYTES", 1000)
        for module in (exact_search, hard_negatives):
            monkeypatch.setattr(module, "BLOCK_ROWS", 40)
            monkeypatch.setattr(module, "TILE_ROWS", 3)
    rng = np.random.default_rng(3)
    rows = [(i * 5, (rng.integers(-3, 9, 8) / 4).tolist(), int(rng.integers(0, 4))) for i in range(600)]  # many ties
    rows += [(3001 + i, [0.5] * 8, i % 2) for i in range(30)]  # repeated vectors
    rows += [(4000, None, 1), (4100, [1.0] * 8, None), (4200, [float("nan")] * 8, 1), (4300, [None] * 8, 1), (4400, [0.0] * 8, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hard_negatives.embedding_negatives(table).collect())) == brute_force(rows, 100)


def test_no_rows_without_anchors_and_repeated_anchors_count_once(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.embedding_negatives(empty).count() == 0
    rows = [(0, [1.0, 0.0], 1)] * 2 + [(1, [1.0, 0.0], 1), (2, [0.5, 1.0], 2), (3, [0.5], 2)]
    out = hard_negatives.embedding_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert [tuple(r) for r in out.collect()] == [(0, 1, 1, 2, 65536, 32768)]


def test_a_walk_ends_when_the_bound_certifies_it():
    rng = np.random.default_rng(5)
    block = np.concatenate([np.full((10, 4), 1000), rng.integers(-9, 9, (100_000, 4))]).astype(np.int64)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            out = super().__getitem__(key)
            if isinstance(key, slice):
                Counted.read += len(out)
            return out

    ids = np.arange(len(block)).view(Counted)
    any_score = hard_negatives.ANY
    slot, score, found = hard_negatives.walk(np.full((1, 4), 7), np.array([-1]), np.array([1]), np.array([0]), np.array([any_score.min]), np.array([any_score.max]),
                                             block, ids, np.ones(len(block), int), 5, True)
    assert found.tolist() == [0, 1, 2, 3, 4] and score.tolist() == [28_000] * 5 and Counted.read <= 2 * hard_negatives.STEP
