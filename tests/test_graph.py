"""Connected components against a union-find kept in the test."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components, with_minimum
from tests.conftest import data_root


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run(spark, vertices, edges, kind="long"):
    vdf = spark.createDataFrame([(v,) for v in vertices], f"id {kind}")
    edf = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r["id"]: r["component"] for r in connected_components(vdf, edf).collect()}


def test_demo_graph(spark):
    vertices = [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158]
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (21, 133), (6, 138), (16, 138), (44, 138), (5, 158), (7, 158)]
    got = run(spark, vertices, edges)
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rnd = random.Random(seed)
    vertices = list(range(200))
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)]
    edges += [(e[1], e[0]) for e in edges[:20]] + [(7, 7), (7, 7)]
    assert run(spark, vertices, edges) == union_find(vertices, edges)


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(300, 0, -1)]
    hub = [(1000, 1001 + i) for i in range(200)]
    edges = chain + hub
    assert run(spark, [], edges) == union_find([], edges)


def test_string_ids_compare_by_code_point(spark):
    edges = [("b", "a"), ("c", "b"), ("中", "z"), ("z", "é"), ("x", "x")]
    got = run(spark, ["lonely"], edges, kind="string")
    assert got == union_find(["lonely"], edges)
    assert got["中"] == "z" and got["lonely"] == "lonely" and got["x"] == "x"


def test_person_components_match_union_find(spark):
    from adlens.plans.identity import person_components
    tables = os.path.join(data_root(), "odd")
    nodes = pd.read_parquet(os.path.join(tables, "person_nodes.parquet"))
    links = pd.read_parquet(os.path.join(tables, "person_links.parquet"))
    want = union_find(list(nodes["id"]), list(zip(links["src"], links["dst"])))
    got = {r["id"]: r["component"] for r in person_components(spark, tables).collect()}
    assert got == want


def test_device_components_match_union_find(spark):
    from adlens.plans.identity import device_identity_components, identity_edges
    tables = os.path.join(data_root(), "sf0.01")
    edges = [(r["src"], r["dst"]) for r in identity_edges(spark, tables).collect()]
    want = union_find([], edges)
    got = {r["id"]: r["component"] for r in device_identity_components(spark, tables).collect()}
    assert got == want


def test_the_join_back_to_the_links_splits_at_a_hub(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        hub = F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id") + 2)
        links = spark.range(0, 200_000, 1, 16).select(hub.alias("src"), F.xxhash64("id").alias("dst"))
        joined = with_minimum(links, "src", "dst")
        joined = joined.groupBy("m").agg(F.count("*").alias("n"), F.max("dst"))
        assert sum(r.n for r in joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
