"""Connected components: long chains with shuffled ids, hubs and odd edges."""

import random

from pyspark.sql import functions as F

from idweave.operators.components import components, edge_components


def test_chain_with_shuffled_ids_settles(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {(r.node, r.component) for r in edge_components(edges).collect()} == {(i, 0) for i in range(1000)}


def test_edges_in_both_directions_loops_and_hubs(spark):
    rows = [(5, i) for i in range(10, 60)] + [(7, 7), (9, 8), (8, 9), (8, 9)]
    got = {r.node: r.component for r in edge_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {5: 5, **{i: 5 for i in range(10, 60)}, 8: 8, 9: 8}


def test_no_edges(spark):
    items = spark.createDataFrame([("x",), ("y",), ("x",)], "item string")
    links = spark.createDataFrame([("x", "k")], "item string, key string")
    assert sorted(map(tuple, components(items, links).collect())) == [("x", "x"), ("y", "y")]


def test_joins_keep_off_the_driver(spark, plans):
    items = spark.range(100).select(F.col("id").cast("string").alias("item"))
    links = items.select("item", F.floor(F.col("item").cast("int") / 3).cast("string").alias("key"))
    assert components(items, links).select("component").distinct().count() == 34
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
