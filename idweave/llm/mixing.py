"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words in proportion to its weight.  A
document is expected in the mix a number of times that depends on its source's
share and falls slowly with its length, so that long texts are repeated less.
The whole part of that number is certain; for the rest, documents are ranked by
their random odds divided by their inclusion odds, and the first ones are taken
until the source has its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from idweave.llm.texts import column, free_name
from idweave.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
FINE = 1 << 20  # ranking bins, in two levels
COARSE = 1 << 10


def word_count(text: Column) -> Column:
    """Runs of characters that are no ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered_sources(docs: DataFrame) -> DataFrame:
    """Sources with their summed ``size`` and their place in code-point order, null last.

    Places come from a range-partitioned sort, without a task that sees all sources.
    """
    sums = docs.groupBy("source").agg(F.sum("size").alias("size"))
    placed = sums.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda row: (*row[0], row[1]))
    return docs.sparkSession.createDataFrame(placed, f"source {docs.schema['source'].dataType.simpleString()}, size long, place long")


def capped_shares(rows: DataFrame, total: float, most: float) -> DataFrame:
    """``rows`` (``weight``, ``size``) plus ``target``: ``total`` shared by weight, at most ``most`` times each size.

    What a capped row leaves over goes to the others by weight.  Each step caps
    every row above its limit at the present rate; the rate only rises, so no
    cap is taken back.
    """
    limit, rate = most * F.col("size"), 0.0
    while True:
        capped = F.col("weight") * rate >= limit
        left = rows.agg(F.sum(F.when(capped, limit).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")))).first()
        if not left[1]:
            break
        new = (total - (left[0] or 0.0)) / left[1]
        if new <= rate:
            break
        rate = new
    return rows.withColumn("target", F.least(F.col("weight") * rate, limit))


def mix_sources(docs: DataFrame, weight: Column, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                most_copies: int = 3, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``text_key``, ``size``, ``source``, ``source_size``, ``target`` and ``copies``.

    ``weight`` is an expression over ``place`` (of the source in code-point
    order, from 0, null last) and ``size`` (its words).  No document gets more
    than ``most_copies`` copies.  The taken words of a source miss its target by
    at most half of one document.  Draws depend on id and text alone, so
    reruns agree; equal rows are drawn together and told apart only by their
    count.  Documents without words are never taken.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(column(doc_id).alias("doc_id"), column(source).alias("source"),
                       F.xxhash64(column(text)).alias("text_key"), word_count(column(text)).alias("size")).checkpoint()
    sources = numbered_sources(rows).withColumn("weight", weight.cast("double")).checkpoint()
    total = sources.agg(F.sum("size")).first()[0] or 0
    targets = capped_shares(sources, float(total), float(most_copies)).select("source", F.col("size").alias("source_size"), "target")

    # Expected copies fall with the fourth root of the length class; per source, a few dozen classes are solved for.
    classed = rows.withColumn("length_class", F.floor(F.log2(F.greatest("size", F.lit(1)))))
    sizes = classed.groupBy("source", "length_class").agg(F.sum("size").alias("class_size"))
    copies = expected_copies(sizes, targets, most_copies)
    drawn = classed.join(copies, classed["source"].eqNullSafe(copies["of"]) & (classed["length_class"] == copies["class"]))
    whole = F.floor(F.col("expected") + 1e-9)
    part = F.greatest(F.col("expected") - whole, F.lit(0.0))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = (chance / (1 - chance)) / (part / (1 - part))
    ranked = (drawn.withColumn("whole", whole.cast("long"))
              .withColumn("rank", F.when((part > 0) & (F.col("size") > 0), odds / (1 + odds)))
              .withColumn("bin", F.least(F.floor(F.col("rank") * FINE), F.lit(FINE - 1)))
              .select("doc_id", "text_key", "size", classed["source"], "source_size", "target", "whole", "rank", "bin"))
    border = border_bins(ranked)
    joined = ranked.join(border, ranked["source"].eqNullSafe(border["of"]), "left")
    # Only the bin in which a source reaches its words is put in exact order.
    in_border = F.col("bin") == F.col("border")
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (joined.where(in_border)
            .withColumn("up_to", F.sum("size").over(order))
            .withColumn("extra", (F.col("up_to") - F.col("size") / 2 <= F.col("wanted")).cast("int")))
    rest = joined.where(~F.coalesce(in_border, F.lit(False))).withColumn("extra", F.coalesce(F.col("bin") < F.col("border"), F.lit(False)).cast("int"))
    names = ["doc_id", "text_key", "size", "source", "source_size", "target"]
    taken = (F.col("whole") + F.col("extra")).alias("copies")
    return rest.select(*names, taken).unionByName(last.select(*names, taken))


def expected_copies(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Expected copies per source and length class: together they give the source's target, none above ``most``."""
    lean = F.pow(2.0, -F.col("length_class") / 4)
    # Short classes reach the limit first: with the k shortest at the limit, the others share what is left.
    shorter = Window.partitionBy("source").orderBy("length_class")
    before = shorter.rowsBetween(Window.unboundedPreceding, -1)
    onward = shorter.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    own = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rate = ((F.col("target") - most * F.coalesce(F.sum("class_size").over(before), F.lit(0)))
            / F.sum(F.col("class_size") * lean).over(onward))
    solved = (own.withColumn("lean", lean).withColumn("rate", rate)
              .withColumn("free", F.col("rate") * F.col("lean") < most)
              .withColumn("rate", F.min(F.when(F.col("free"), F.struct("length_class", "rate"))).over(Window.partitionBy("source"))["rate"]))
    return solved.select("of", F.col("length_class").alias("class"), "source_size", "target",
                         F.coalesce(F.least(F.col("rate") * F.col("lean"), F.lit(float(most))), F.lit(float(most))).alias("expected"))


def border_bins(ranked: DataFrame) -> DataFrame:
    """Per source the ``border`` bin in which its remaining words are reached, and the words still ``wanted`` there.

    Words are summed per fine bin, the fine bins of a source per coarse bin, so
    no window holds more than a thousand rows.
    """
    certain = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("wanted"))
    fine = ranked.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"))
    fine = fine.withColumn("coarse", F.floor(F.col("bin") / (FINE // COARSE)))
    coarse = fine.groupBy("source", "coarse").agg(F.sum("words").alias("words"))

    def reached(bins: DataFrame, place: str, wanted: DataFrame) -> DataFrame:
        """The first bin whose running sum reaches the wanted words (the last one if none does)."""
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy(place))
        need = wanted.select(F.col("source").alias("of"), "wanted")
        rows = bins.withColumn("up_to", up_to).join(need, F.col("source").eqNullSafe(F.col("of")))
        hit = F.struct((F.col("up_to") < F.col("wanted")).alias("short"),
                       F.when(F.col("up_to") < F.col("wanted"), -F.col(place)).otherwise(F.col(place)).alias("order"),
                       F.col(place).alias("bin"), (F.col("wanted") - F.col("up_to") + F.col("words")).alias("wanted"))
        return rows.groupBy("source").agg(F.min(hit).alias("hit")).select("source", "hit.bin", "hit.wanted")

    rough = reached(coarse, "coarse", certain)
    inside = fine.join(rough.select(F.col("source").alias("of"), F.col("bin").alias("rough")),
                       F.col("source").eqNullSafe(F.col("of")) & (F.col("coarse") == F.col("rough"))).select("source", "bin", "words")
    exact = reached(inside, "bin", rough)
    return exact.select(F.col("source").alias("of"), F.col("bin").alias("border"), "wanted")


def repeat_documents(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, each as often as ``mix`` has copies of it; rows equal in id and text share their copies evenly."""
    own_id, own_key, times = (free_name(docs.columns, name) for name in ("mix_id", "mix_key", "mix_copies"))
    chosen = (mix.groupBy(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key))
              .agg(F.round(F.avg("copies")).cast("int").alias(times)).where(F.col(times) > 0))
    same = column(doc_id).eqNullSafe(F.col(own_id)) & (F.xxhash64(column(text)) == F.col(own_key))
    copies = free_name(docs.columns, "copy")
    return (docs.join(chosen, same).withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(times))))
            .select(*map(column, docs.columns)))
