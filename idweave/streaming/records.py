"""Datastore records as a stream: restartable ingest and continuously kept state.

Records arrive as files in a landing folder.  Each job is a Structured
Streaming query over that folder with its progress in a checkpoint, so a
stopped job resumes where it left off.  Output is written by ``foreachBatch``
into a folder per micro-batch id, replacing that folder on every attempt: a
batch replayed after a failure rewrites the same rows instead of adding them.
Readers take, per key, the row of the greatest batch id.

No watermark drops anything: records that land late (after records with
greater sequence numbers) still update the state, because every result is
decided by ``seq``, not by landing time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idweave.functions import vocab
from idweave.session import checkpoint_root, prepare
from idweave.sources.tables import DATASTORE_SCHEMA, SCHEMAS

BATCH_COLUMN = "batch_id"


def record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of datastore records landed as Parquet files below ``folder``."""
    reader = spark.readStream.schema(DATASTORE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, names: str = "[.]parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table below ``root`` as a stream, whether it is one file or a folder of part files.

    ``names`` is a pattern for what follows the table's name.  It is part of the
    path, since a filter on file names would leave out the part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{table}{names}")


def _batch_writer(target: str, dedup_key: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if dedup_key:
            batch = batch.dropDuplicates([dedup_key])
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
    return write


def _start(df: DataFrame, target: str, checkpoint: str, mode: str, dedup_key: str | None,
           available_now: bool, name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(_batch_writer(target, dedup_key))
              .option("checkpointLocation", checkpoint).queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_per_key(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    df = spark.read.parquet(target)
    others = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COLUMN)).alias("__r"))
    return picked.select(*keys, *[F.col("__r")[c].alias(c) for c in others])


# Restartable ingest ---------------------------------------------------------

def ingest_rows(stream: DataFrame) -> DataFrame:
    return stream.select("seq", F.coalesce("id", F.lit("")).alias("id"), F.coalesce("type", F.lit("")).alias("type"),
                         F.coalesce("tombstoned", F.lit(False)).alias("tombstoned"), "landed_at")


def start_ingest(stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's records (one row per seq within the batch) under ``target``."""
    return _start(ingest_rows(stream), target, checkpoint, "append", "seq", available_now, "ingest")


def ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table: one row per seq, whichever batches its copies landed in."""
    df = spark.read.parquet(target).drop(BATCH_COLUMN)
    return df.groupBy("seq").agg(F.max_by(F.struct("id", "type", "tombstoned", "landed_at"), "landed_at").alias("r")) \
        .select("seq", "r.id", "r.type", "r.tombstoned", "r.landed_at")


# Account state ---------------------------------------------------------------

def account_state_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per account id, the record with the greatest seq and the distinct seq count.

    Copies of one seq are dropped by a streaming de-duplication keyed by
    seq (state sharded by seq, never by account), then the per-id aggregate
    keeps one row of state per account.
    """
    recs = stream.where(F.col("type").startswith(vocab.ACCOUNT_RECORD_PREFIX) & (F.col("id") != ""))
    recs = recs.dropDuplicates(["seq"])
    last = F.struct("seq", "type", F.coalesce("dataSourceId", F.lit("")).alias("datasource_id"), "entity",
                    F.coalesce("tombstoned", F.lit(False)).alias("deleted"))
    return recs.groupBy("id").agg(F.max_by(last, "seq").alias("last"), F.count(F.lit(1)).alias("records"))


def start_account_state(stream: DataFrame, target: str, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    return _start(account_state_updates(stream), target, checkpoint, "update", None, available_now,
                  "account_state")


def account_state(spark: SparkSession, target: str) -> DataFrame:
    """Current state per account id from the newest update written for it."""
    df = _latest_per_key(spark, target, ["id"])
    return df.select("id", "last.type", "last.datasource_id", "last.entity", "last.deleted",
                     F.col("last.seq").alias("last_seq"), "records")


# Group membership ------------------------------------------------------------

def membership_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per (group, account) pair, its deciding record (greatest seq)."""
    edges = stream.where(F.col("type").startswith(vocab.MEMBERSHIP_EDGE_PREFIX)
                         & (F.col("from") != "") & (F.col("to") != ""))
    decide = F.struct("seq", F.coalesce("tombstoned", F.lit(False)).alias("tombstoned"))
    return edges.groupBy(F.col("from").alias("group_ref"), F.col("to").alias("account_ref")).agg(
        F.max_by(decide, "seq").alias("decider"))


def start_membership(stream: DataFrame, target: str, checkpoint: str, *,
                     available_now: bool = True) -> StreamingQuery:
    return _start(membership_updates(stream), target, checkpoint, "update", None, available_now, "membership")


def present_pairs(spark: SparkSession, target: str) -> DataFrame:
    df = _latest_per_key(spark, target, ["group_ref", "account_ref"])
    return df.where(~F.col("decider.tombstoned")).select("group_ref", "account_ref",
                                                         F.col("decider.seq").alias("seq"))


def group_membership(spark: SparkSession, target: str) -> DataFrame:
    """Per group with present pairs: member count and greatest deciding seq."""
    return present_pairs(spark, target).groupBy("group_ref").agg(
        F.count(F.lit(1)).alias("members"), F.max("seq").alias("last_seq"))


# Whole runs ------------------------------------------------------------------

def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/idweave/{job}/{uuid.uuid4().hex}"


def _run(spark: SparkSession, root: str, job: str, start) -> str:
    prepare(spark)
    folder = run_folder(spark, job)
    query = start(table_stream(spark, root, "datastore_records"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return f"{folder}/table"


def incremental_datastore_ingest(spark: SparkSession, root: str, target: str | None = None,
                                 file_glob: str | None = None) -> DataFrame:
    """Ingest the landed records below ``root`` that ``target`` lacks and return the whole table.

    ``target`` holds the table and the stream's progress, so a later call with
    the same folder reads only new files.  Without it the run starts afresh
    below the shared checkpoint folder.  With ``file_glob`` all files of such
    names are read instead of the table ``datastore_records``.
    """
    prepare(spark)
    target = target or run_folder(spark, "ingest")
    stream = record_stream(spark, root, file_glob) if file_glob else table_stream(spark, root, "datastore_records")
    start_ingest(stream, f"{target}/table", f"{target}/checkpoint").awaitTermination()
    return ingested(spark, f"{target}/table")


def streamed_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the account-state stream to the end of the landed records and return the state."""
    return account_state(spark, _run(spark, root, "account_state", start_account_state))


def streamed_group_membership(spark: SparkSession, root: str) -> DataFrame:
    """Run the membership stream to the end of the landed records and return the per-group state."""
    return group_membership(spark, _run(spark, root, "membership", start_membership))

