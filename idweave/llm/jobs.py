"""One job per operator: each takes a SparkSession and the folder of the corpus tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idweave.llm import alignment, jaccard, language, licenses, lines, mixing, quality, secrets, simhash, tokens, toxicity, vectors
from idweave.llm.texts import fold_of


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out() -> Column:
    """One document in four never takes part in training."""
    return fold_of(F.col("doc_id")) == 2


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3, repeating in source order."""
    mix = mixing.mix_sources(table(spark, root, "documents"), F.col("place") % 3 + 1)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language and language set of every document."""
    docs = table(spark, root, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counted faults, quality score and verdict of every document."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).drop("text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs.where(~held_out()), table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, later repetitions of line runs taken out."""
    return lines.drop_repeated_lines(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    ``tokenizer_dir`` holds the vocabulary file and defaults to TOKENIZER_DIR.
    """
    vocabulary = tokens.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.token_digests(table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vectors.nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(table(spark, root, "documents").select("doc_id", "text")).drop("text")


def tokenizer_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cover each other in every document.

    ``tokenizer_dir`` holds both vocabulary files and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_documents(table(spark, root, "documents"))
