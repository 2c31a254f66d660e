"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of a fixed set of pivots by their nearness
to it.  Each pivot has an inverted file: its place in every indexed vector's
order.  A query adds up, pivot by pivot, how far the places lie from its own
(the footrule distance), and the vectors of smallest distance are ranked again
by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from idweave.llm.texts import column

PIVOTS = 128
SHARD_ROWS = 20_000
BLOCK_QUERIES = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps extreme values in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def pivot_places(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each row, the place of every pivot in the row's order of nearness."""
    order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return places


class PermutationIndex:
    """The inverted files of some vectors: a row per pivot, a column per vector."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, pivots: np.ndarray) -> None:
        self.ids, self.units, self.pivots = ids, units, pivots
        self.files = np.ascontiguousarray(pivot_places(units, pivots).T)

    def nearest(self, own_id: int, query: np.ndarray, most: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors under other ids, found among the given share of the index."""
        footrule = np.zeros(len(self.ids), np.int32)
        for file, place in zip(self.files, pivot_places(query[None], self.pivots)[0], strict=True):
            footrule += np.abs(file - place)
        kept = min(len(self.ids), max(50 * most, int(share * len(self.ids))))
        near = np.argpartition(footrule, kept - 1)[:kept]
        near = near[self.ids[near] != own_id]
        cosine = (self.units[near] * query).sum(axis=1)
        best = np.lexsort((self.ids[near], -cosine))[:most]
        return self.ids[near][best], cosine[best]


def nearest_vectors(vectors: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding",
                    most: int = 5, share: float = 0.12) -> DataFrame:
    """The ``most`` nearest vectors by cosine for each row where ``queries`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows whose vector is null, zero or has a null or non-finite component take
    no part, nor do those whose length differs from the most common one.  A row
    never finds its own id; ties go to the smaller id.  Equal vectors are
    indexed as often as they can appear in one answer.

    All rows are indexed, dealt evenly over shards, and every query meets every
    shard, in blocks of bounded size; only the nearest of each meeting go on.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(column(vector))).select(
        column(vec_id).cast("long").alias("vec_id"), column(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["length"])
    pivots = unit_rows(np.array([r["vector"] for r in rows.select("vector").distinct()
                                 .orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()]))
    shared = spark.sparkContext.broadcast(pivots)
    shards, blocks = (1 + sizes["count"] // SHARD_ROWS, 1 + sizes["count"] // 50 // BLOCK_QUERIES)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = (rows.select("vec_id", "vector").distinct().withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= most + 1)
               .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (rows.where("asks").select("vec_id", "vector").distinct()
             .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = PermutationIndex(own["vec_id"].to_numpy(), unit_rows(np.stack(own["vector"])), shared.value)
        found = [(i, *index.nearest(i, q, most, share)) for i, q in
                 zip(queries["vec_id"], unit_rows(np.stack(queries["vector"])), strict=True)]
        return pd.DataFrame({"query_id": np.repeat([i for i, _, _ in found], [len(ids) for _, ids, _ in found]),
                             "vec_id": np.concatenate([ids for _, ids, _ in found]),
                             "score": np.concatenate([score for _, _, score in found])})

    found = (indexed.select("shard", "block", "vec_id", "vector").groupBy("shard", "block")
             .cogroup(asked.select("shard", "block", "vec_id", "vector").groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
