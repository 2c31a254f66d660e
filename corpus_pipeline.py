"""The corpus pipeline: from raw documents to token ids.

Toxic documents go, repeated lines are taken out, one document of each group of
near-duplicates stays, sources are mixed, and the mix is encoded.  Every stage
is written as Parquet in the shared checkpoint folder before the next reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from idweave.llm import jobs, lines, mixing, simhash, tokens, toxicity
from idweave.llm.texts import column
from idweave.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't call toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    # Only id and text are scored, under names of their own, so that no other column is touched.
    scored = toxicity.score_toxicity(docs.select("text", F.struct(*map(column, docs.columns)).alias("document")), model)
    return scored.where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later repetitions of line runs; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*map(column, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in proportion to the square root of their size, so small ones gain and large ones lose."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, F.sqrt("size")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text in the mix, with count and digests of ids and decoded text."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.token_digests(docs.select("doc_id", "source", "text"), vocabulary, with_ids=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
