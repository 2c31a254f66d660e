"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into seven blocks.  Two that differ in at most four bits
agree in at least three blocks, so each is sent to one shard for every choice of
three.  Those 27 shared bits keep a shard small, however large the corpus, unless
it holds many near copies.  Such a large shard is divided by Hamming distance from
a vantage point.  By the triangle inequality only fingerprints in a band around the
border can have partners on the other side, and those are searched on both.  Whole
fingerprints decide, and links connect groups instead of listing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from idweave.llm.texts import add_text_columns, column, free_name
from idweave.operators.components import edge_components
from idweave.session import checkpoint_root

AGREEING = 3  # blocks that two near fingerprints surely share
SMALL_SHARD = 64  # fingerprints that are compared all at once


def simhash(text: bytes | None, size: int = 4, seed: int = 42) -> int:
    """Each bit is set if it is set in over half of the hashed shingles (repeats count); 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[min(size, len(words)) - 1:].tolist(), strict=False)]
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        some = np.array(hashes[part:part + (1 << 14)], "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def spanning_links(prints: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``reach`` do: from the first of a group to each other member."""
    left = prints
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        todo = [np.uint64(first)]
        while todo and len(left):
            own = todo.pop()
            near = np.bitwise_count(left ^ own) <= reach
            if near.any():
                found = left[near]
                left = left[~near]
                todo += list(found)
                yield from ((first, int(other)) for other in found)


def vantage_links(prints: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """The same for a large shard, divided around vantage points as long as that saves comparisons."""
    todo = [prints]
    while todo:
        own = todo.pop()
        if len(own) > SMALL_SHARD:
            apart = np.bitwise_count(own ^ own[0]).astype(np.int64)
            within = np.cumsum(np.bincount(apart, minlength=65 + reach)).astype(float)
            # Per radius: both sides of the border, the inner one with the band that the outer one can reach.
            work = within[reach:] ** 2 + (len(own) - within[:65]) ** 2
            radius = int(work.argmin())
            if work[radius] < 0.8 * len(own) ** 2:
                todo += [own[apart <= radius + reach], own[apart > radius]]
                continue
        yield from spanning_links(own, reach)


def link_shards(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Links within each shard; rows come sorted by shard and may run on into the next batch."""
    def links(shard: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        # Small shards are compared all at once: each print with the next, the one after it, and so on.
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        sizes = np.diff(np.append(starts, len(shard)))
        many = np.repeat(sizes > SMALL_SHARD, sizes)
        few_shard, few = shard[~many], prints[~many]
        pairs = []
        for lag in range(1, int(sizes[sizes <= SMALL_SHARD].max(initial=0))):
            hit = np.flatnonzero((few_shard[lag:] == few_shard[:-lag]) & (np.bitwise_count(few[lag:] ^ few[:-lag]) <= reach))
            pairs.append(np.column_stack([few[hit], few[hit + lag]]))
        for start, size in zip(starts[sizes > SMALL_SHARD], sizes[sizes > SMALL_SHARD], strict=True):
            found = list(vantage_links(prints[start:start + size], reach))
            pairs.append(np.array(found, np.uint64).reshape(-1, 2))
        found = np.unique(np.concatenate([*pairs, np.zeros((0, 2), np.uint64)]), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shard, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        last = int(np.searchsorted(shard, shard[-1]))
        if last:
            held.append((shard[:last], prints[:last]))
            yield links(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        elif held and held[-1][0][-1] != shard[0]:
            yield links(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        held.append((shard[last:], prints[last:]))
    if held:
        yield links(*map(np.concatenate, zip(*held, strict=True)))


def shared_bits(reach: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of which one at least covers only equal bits of two fingerprints within ``reach``."""
    blocks = reach + AGREEING
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    unsigned = [sum(chosen) for chosen in combinations(masks, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in unsigned]


def linked_prints(prints: DataFrame, reach: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in column ``print`` that connect all pairs within ``reach`` bits."""
    # A shard's number is a hash: should two shards share one, they are only compared together.
    shards = [F.hash(F.lit(k), F.col("print").bitwiseAND(F.lit(mask))) for k, mask in enumerate(shared_bits(reach))]
    # Fingerprints are few bytes but much work.  They are dealt by a hash of their own, as Spark
    # would drop a repartition by the column that they are grouped by.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select("print").repartition(tasks, F.xxhash64("print"))
            .select(F.explode(F.array(*shards)).alias("shard"), "print")
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(lambda batches: link_shards(batches, reach), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, reach: int = 4) -> DataFrame:
    """Per document ``doc_id``, ``text_key``, ``fingerprint`` (16 hex digits), ``component_id`` and ``group_key``.

    Texts link when their fingerprints differ in at most ``reach`` bits (0 to 7);
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and link like any other.  A group whose ids are
    all null has a null component; ``group_key`` tells such groups apart, and
    ``text_key`` the texts under one id.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("text_key"), column(text).alias("text"))
    hashed = add_text_columns(slim, "print long", lambda: lambda texts: [
        np.array([simhash(t, size) for t in texts], np.uint64).view(np.int64)]).drop("text").checkpoint()
    groups = hashed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = edge_components(linked_prints(groups, reach)).withColumnRenamed("node", "print")
    rooted = groups.join(labels, "print", "left").withColumn("root", F.coalesce("component", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (hashed.join(rooted.join(smallest, "root").select("print", "root", "component_id"), "print")
            .select("doc_id", "text_key", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
                    F.col("root").alias("group_key")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, reach: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id (null ids come last)."""
    members = near_duplicates(docs, doc_id, text, size, reach)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    own_id, own_key = free_name(docs.columns, "kept_id"), free_name(docs.columns, "kept_key")
    kept = members.groupBy("group_key").agg(first).select(F.col("first.doc_id").alias(own_id), F.col("first.text_key").alias(own_key))
    same = column(doc_id).eqNullSafe(F.col(own_id)) & (F.xxhash64(column(text)) == F.col(own_key))
    return docs.join(kept, same).dropDuplicates([own_id, own_key]).select(*map(column, docs.columns))
