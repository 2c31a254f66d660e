"""Documents with nearly the same shingles: all links at a given Jaccard similarity, found through a token-group matrix.

Similar sets are gathered in groups, and a matrix holds each group's tokens (the
shingles of all its members).  Two groups can only hold similar sets if their
tokens overlap enough, so few pairs of groups are ever opened and compared set
by set.  Four things keep this small:

* Texts with equal sets are one set.
* Of each set the matrix holds the part that comes first in a common order, very
  frequent shingles last.  Similar sets share a known number of these.
* Groups start as single sets.  In each round a set is compared with the leading
  set among those it shares most with; where they are similar, their groups
  become one.  Sets of one group are linked already and need no comparison.
* When no round joins groups any more, those that still overlap enough are opened.

Every link is decided on whole sets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from idweave.llm.shingles import mixed, shingle_sets
from idweave.llm.texts import column, grouped
from idweave.operators.components import edge_components
from idweave.session import checkpoint_root

CELLS = 1 << 20  # counters for shingles; some share one, which changes the order but no result
HEAVY = 1 << 12  # fullest counters that a task reports, and 16 times as many that are used
MARKS = 512  # bits of a set's bitmap
SPARE = 20  # one in so many tokens that two similar sets share more than the least


def count_cells(total: np.ndarray, tokens: np.ndarray) -> None:
    total += np.bincount((tokens & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)


def matrix_part(tokens: np.ndarray, count: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and token of the part of each set that goes into the matrix; tokens as from ``shingle_sets``."""
    doc = np.repeat(np.arange(len(count)), count)
    order = np.argsort(doc * (len(weight) + 1) + weight[(tokens & np.uint64(CELLS - 1)).astype(np.int64)], kind="stable")
    part = count + (-percent * count // 100) + 1 + count // SPARE
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    taken = place < part[doc]
    return doc[taken], tokens[order][taken]


def set_keys(tokens: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of each whole set; zero for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens, 7))])
    ends = np.cumsum(count)
    return np.where(count > 0, mixed(sums[ends] - sums[ends - count], 11), np.uint64(0)).view(np.int64)


def bitmaps(tokens: np.ndarray, count: np.ndarray) -> np.ndarray:
    """MARKS bits per set, as longs: each token turns one over, so two bitmaps differ in no more bits than sets in tokens."""
    doc = np.repeat(np.arange(len(count)), count)
    place = doc * MARKS + ((tokens >> np.uint64(40)) & np.uint64(MARKS - 1)).astype(np.int64)
    odd = np.bincount(place, minlength=len(count) * MARKS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(count), -1)


def similar(a: bytes, b: bytes, percent: int) -> bool:
    one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(one) + len(other) - len(np.union1d(one, other))
    return 100 * both >= percent * (len(one) + len(other) - both)


class SetJoin:
    """One run over a table of documents; ``folder`` holds its intermediate tables."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> None:
        self.spark, self.size, self.percent = docs.sparkSession, size, percent
        self.folder = f"{checkpoint_root(self.spark)}/similar-sets-{uuid.uuid4().hex}"
        self.docs = docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("text_key"), column(text).alias("text"))
        self.kind = self.docs.schema["doc_id"].dataType.simpleString()

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def described(self) -> DataFrame:
        """Per document its set's hash and size; one more row per task with its fullest shingle counters."""
        size = self.size

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CELLS, np.int64)
            names = ["doc_id", "text_key", "set", "n", "bits", "cells", "counts"]
            no_id = None
            for batch in batches:
                no_id = pa.nulls(1, batch.column(0).type)
                done = 0
                for texts in grouped(batch.column(2).cast(pa.binary()).to_pylist()):
                    tokens, count = shingle_sets(texts, size)
                    count_cells(total, tokens)
                    none = pa.nulls(len(texts), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(done, len(texts)) for k in (0, 1)),
                                                      pa.array(set_keys(tokens, count)), pa.array(count),
                                                      pa.array(list(bitmaps(tokens, count)), none.type), none, none], names=names)
                    done += len(texts)
            if no_id is not None:
                fullest = np.argsort(-total, kind="stable")[:HEAVY]
                cells = [pa.array([v.tolist()], pa.list_(pa.int64())) for v in (fullest, total[fullest])]
                yield pa.RecordBatch.from_arrays([no_id, *[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, cells[0].type), *cells], names=names)

        return self.stored(self.docs.mapInArrow(
            describe, f"doc_id {self.kind}, text_key long, set long, n long, bits array<long>, cells array<long>, counts array<long>"), "documents")

    def weights(self, described: DataFrame) -> np.ndarray:
        """A place in the order for each counter: 0, or more the fuller it is.  At most 16 * HEAVY rows reach the driver."""
        cells = described.where("cells IS NOT NULL").select(F.inline(F.arrays_zip("cells", "counts")))
        fullest = (cells.groupBy("cells").agg(F.sum("counts").alias("n")).where("n > 1")
                   .orderBy(F.desc("n"), "cells").limit(16 * HEAVY).collect())
        weight = np.zeros(CELLS, np.int64)
        weight[[row["cells"] for row in fullest]] = np.arange(len(fullest), 0, -1)
        return weight

    def matrix(self, weight: np.ndarray) -> DataFrame:
        """``token`` and ``set`` for all tokens of the matrix that stand in two sets or more."""
        size, percent = self.size, self.percent
        shared = self.spark.sparkContext.broadcast(weight)  # CELLS numbers, whatever the corpus

        def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in grouped(batch.column(0).cast(pa.binary()).to_pylist()):
                    tokens, count = shingle_sets(texts, size)
                    doc, token = matrix_part(tokens, count, shared.value, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(set_keys(tokens, count)[doc])],
                                                     names=["token", "set"])

        rows = self.docs.select("text").mapInArrow(tokens_of, "token long, set long")
        again = rows.groupBy("token").count().where("count > 1").select("token")
        several = self.stored(rows.join(again, "token").distinct(), "tokens")
        between = several.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
        return several.join(between.select("token"), "token")

    def whole_sets(self, described: DataFrame, wanted: DataFrame) -> DataFrame:
        """All tokens of the wanted sets, each from one document that has it."""
        size = self.size

        def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for texts in grouped(batch.column(1).cast(pa.binary()).to_pylist()):
                    tokens, count = shingle_sets(texts, size)
                    parts = np.split(tokens, np.cumsum(count)[:-1])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array([p.tobytes() for p in parts])],
                                                     names=["set", "tokens"])
                    done += len(texts)

        place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
        one = (described.join(wanted, "set").groupBy("set").agg(F.min(place).alias("at"))
               .select("set", F.col("at.doc_id").alias("own_id"), F.col("at.text_key").alias("own_key")))
        found = self.docs.join(one, (F.col("text_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
        return self.stored(found.select("set", "text").dropDuplicates(["set"]).mapInArrow(tokens_of, "set long, tokens binary"), "sets")

    def links(self, pairs: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
        """Those of the pairs ``(a, b)`` that are similar.

        Most others are told by their bitmaps; only the rest is compared in full.
        """
        percent = self.percent
        both = (pairs.join(sizes.select(F.col("set").alias("a"), "n", "bits"), "a")
                .join(sizes.select(F.col("set").alias("b"), F.col("n").alias("other_n"), F.col("bits").alias("other_bits")), "b"))
        pairs = both.where(self.bitmaps_fit()).select("a", "b")

        @F.arrow_udf(returnType="boolean")
        def linked(one: pa.Array, other: pa.Array) -> pa.Array:
            return pa.array([similar(x, y, percent) for x, y in zip(one.to_pylist(), other.to_pylist(), strict=True)], pa.bool_())

        whole = (pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b"))
        return whole.where(linked("one", "other")).select("a", "b").checkpoint()

    def groups(self, described: DataFrame, matrix: DataFrame) -> DataFrame:
        """``(node, component)`` of all sets that are linked with others."""
        sizes = described.where("n > 0").groupBy("set").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("copies"),
                                                            F.first("bits").alias("bits"))
        held = matrix.groupBy("set").agg(F.count(F.lit(1)).alias("held")).join(sizes, "set")
        # The least that a set must share with some other, whose size is between ``percent`` and 100 / ``percent`` of its own.
        able = held.where(F.col("held") > self.spare(F.floor(F.col("n") * self.percent / 100))).drop("held").checkpoint()
        tokens = self.stored(matrix.join(able.drop("bits"), "set"), "matrix")
        sets = self.whole_sets(described, able.select("set"))
        links = self.spark.createDataFrame([], "a long, b long")
        tried = links
        labels = links.toDF("node", "component")
        while True:
            pairs = self.leading_pairs(self.labelled(tokens, labels)).join(tried, ["a", "b"], "left_anti").checkpoint()
            found = self.links(pairs, able, sets)
            if found.isEmpty():
                break
            tried, links = tried.unionByName(pairs), links.unionByName(found)
            labels = edge_components(links).checkpoint()
        opened = self.opened_pairs(self.labelled(tokens, labels), able).join(tried.unionByName(pairs), ["a", "b"], "left_anti")
        return edge_components(links.unionByName(self.links(opened, able, sets)))

    def bitmaps_fit(self) -> Column:
        """Whether the bitmaps of two sets leave room for them to be similar; never false for similar ones."""
        apart = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(MARKS // 64))
        return apart * (100 + self.percent) <= (F.col("n") + F.col("other_n")) * (100 - self.percent)

    def spare(self, n: Column) -> Column:
        return F.floor(n / SPARE)

    def labelled(self, tokens: DataFrame, labels: DataFrame) -> DataFrame:
        return (tokens.join(labels.withColumnRenamed("node", "set"), "set", "left")
                .withColumn("group", F.coalesce("component", "set")).drop("component"))

    def fitting(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes and shared matrix tokens allow them to be similar."""
        small, large = F.least("n", "other_n"), F.greatest("n", "other_n")
        return pairs.where((100 * small >= self.percent * large) & (F.col("shared") > self.spare(small)))

    def leading_pairs(self, tokens: DataFrame) -> DataFrame:
        """Each set with the one that it shares most tokens with among the leading sets of its tokens, if of another group."""
        place = F.struct("copies", F.xxhash64("set").alias("place"), "set", "n", "group")
        leading = tokens.groupBy("token").agg(F.max(place).alias("top"))
        met = (tokens.join(leading, "token").where("group <> top.group")
               .groupBy("set", F.col("top.set").alias("other")).agg(F.max("n").alias("n"), F.max("top.n").alias("other_n"),
                                                                   F.count(F.lit(1)).alias("shared")))
        best = self.fitting(met).groupBy("set").agg(F.max(F.struct("shared", "other")).alias("best"))
        return best.select(F.least("set", "best.other").alias("a"), F.greatest("set", "best.other").alias("b")).distinct()

    def opened_pairs(self, tokens: DataFrame, sizes: DataFrame) -> DataFrame:
        """All pairs of sets from different groups whose tokens overlap enough.

        Groups of one set each are told apart by their bitmaps and not opened.
        """
        united = tokens.groupBy("token", "group").agg(F.min("n").alias("n"))
        members = tokens.groupBy("group").agg(F.min("n").alias("n"), F.min("set").alias("set"), F.max("set").alias("last"))
        # A larger group has no bitmap.
        least = (members.join(sizes.select("set", "bits"), "set")
                 .select("group", "n", F.when(F.col("set") == F.col("last"), F.col("bits")).alias("bits")))
        other = united.select("token", F.col("group").alias("other"))
        near = united.select("token", "group").join(other, "token").where("group < other").groupBy("group", "other").agg(F.count(F.lit(1)).alias("shared"))
        near = (near.join(least, "group").join(least.toDF("other", "other_n", "other_bits"), "other")
                .where((F.col("shared") > self.spare(F.least("n", "other_n"))) & F.coalesce(self.bitmaps_fit(), F.lit(True)))
                .select("group", "other").checkpoint())
        own = tokens.select("token", "set", "n", "group")
        met = (own.join(near, "group").join(own.toDF("token", "b", "other_n", "other"), ["token", "other"])
               .groupBy(F.col("set").alias("a"), "b").agg(F.max("n").alias("n"), F.max("other_n").alias("other_n"),
                                                         F.count(F.lit(1)).alias("shared")))
        return self.fitting(met).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    A document's set holds its distinct runs of ``size`` words, A-Z in lower
    case; with fewer words it holds all of them as one.  Two documents link when
    their sets share ``percent`` of all tokens in either.  Null and blank texts
    have no shingles and link with nothing.  Null ids count last; a group of
    such rows only has none.
    """
    join = SetJoin(docs, doc_id, text, size, percent)
    described = join.described()
    groups = join.groups(described.where("cells IS NULL"), join.matrix(join.weights(described)))
    rows = described.where("cells IS NULL")
    firsts = (rows.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
              .join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("component", "set")))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "root").select("set", "component_id")
    return (rows.where("n > 0").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))
