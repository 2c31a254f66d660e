"""Account attributes kept current while grid pages and datastore records stream in.

Both feeds are flattened to single writes of one attribute each, and a streaming
aggregate keeps the last write per account and name.  Writes are ordered by
where they stand in their feed, records after all grid elements, so a page or
record that lands late never replaces a later one.  State is one row per
account and attribute, dealt over all tasks even where one account has most of
the writes; each task first reduces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idweave.plans import attributes
from idweave.session import prepare
from idweave.sources.tables import Feeds
from idweave.streaming import records


def feed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files and folders ``<table>*`` that land in ``folder``, as a stream."""
    return records.table_stream(spark, folder, table, "[.-]*", max_files_per_trigger)


def last_writes(feeds: Feeds) -> DataFrame:
    """Per account and attribute name the last write; equal places keep the greater value."""
    writes = attributes.write_rows(feeds, attributes.ACCOUNT)
    return writes.groupBy(F.col("ref").alias("account_ref"), F.col("name").alias("attribute_ref")).agg(
        F.max(F.struct("o", "value")).alias("last"))


def start_extensions(feeds: Feeds, target: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed attributes below ``target``; ``feeds`` holds the two streams."""
    return records._start(last_writes(feeds), target, checkpoint, "update", None, available_now, "extensions")


def current_extensions(spark: SparkSession, target: str) -> DataFrame:
    """The attributes as of the newest micro-batch that changed each."""
    latest = records._latest_per_key(spark, target, ["account_ref", "attribute_ref"])
    return latest.select("account_ref", "attribute_ref", F.col("last.value").alias("value"))


def streamed_account_extensions(spark: SparkSession, root: str, target: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has landed below ``root`` since the last call with this ``target`` and return all attributes."""
    prepare(spark)
    target = target or records.run_folder(spark, "extensions")
    feeds = Feeds(spark, account_grid=feed_stream(spark, root, "account_grid", max_files_per_trigger),
                  datastore_records=feed_stream(spark, root, "datastore_records", max_files_per_trigger))
    start_extensions(feeds, f"{target}/table", f"{target}/checkpoint").awaitTermination()
    return current_extensions(spark, f"{target}/table")
