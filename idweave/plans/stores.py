"""Stored tables that later runs read in small parts: daily activity, current entities and accounts in buckets."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from idweave.functions import cells, vocab
from idweave.plans import accounts as acct
from idweave.sources import datastore, grid
from idweave.sources.tables import Feeds

SKETCH_BITS = 13  # log2 of a sketch's counters; estimates are off by about 1 %
ROW_GROUP_BYTES = 4 << 20  # small, so that a lookup reads little
BUCKETS = 64


def utc_day(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


# Daily activity --------------------------------------------------------------

def daily_activity(feeds: Feeds) -> DataFrame:
    """One summary per datasource and landing day: a mergeable sketch of the account ids seen, and the records."""
    records = datastore.records(feeds.datastore_records, type_prefix=vocab.ACCOUNT_RECORD_PREFIX, live_only=True,
                                columns=("seq", "id", "datasource_id", "landed_at")).where("id <> ''")
    return (records.groupBy("datasource_id", utc_day("landed_at").alias("day"))
            .agg(F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("accounts"), F.count(F.lit(1)).alias("records")))


def add_daily_activity(feeds: Feeds, path: str) -> DataFrame:
    """Append the days that the stored summaries lack; days already there stay as they are.  Returns the whole store."""
    new = daily_activity(feeds)
    try:
        new = new.join(feeds.spark.read.parquet(path).select("datasource_id", "day"), ["datasource_id", "day"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new.write.mode("append").parquet(path)
    return feeds.spark.read.parquet(path)


def active_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Distinct accounts and records per datasource from ``first`` to ``last``, from the summaries alone."""
    return merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("datasource_id"))


def merged(groups) -> DataFrame:
    return groups.agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"), F.sum("records").alias("records"))


def trailing_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every day between a datasource's first and last: its accounts and records in the ``days`` up to it."""
    last = summaries.groupBy("datasource_id").agg(F.max("day").alias("last"))
    until = F.least("last", F.date_add("day", days - 1))
    spread = summaries.join(last, "datasource_id").select("datasource_id", F.explode(F.sequence("day", until)).alias("day"), "accounts", "records")
    # Days whose whole span is empty lie in gaps longer than the span.
    every = (summaries.groupBy("datasource_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
             .select("datasource_id", F.explode(F.sequence("first", "last")).alias("day")))
    return (every.join(merged(spread.groupBy("datasource_id", "day")), ["datasource_id", "day"], "left")
            .select("datasource_id", "day", F.coalesce("accounts", F.lit(0)).alias("accounts"), F.coalesce("records", F.lit(0)).alias("records")))


# Current entities ------------------------------------------------------------

def write_entity_store(feeds: Feeds, path: str) -> DataFrame:
    """Store the current record of every entity so that a lookup touches a few small row groups.

    Rows are ranged and sorted by key, so a file's statistics rule out most row
    groups, and a bloom filter on the id most of the rest.
    """
    current = feeds.datastore_records.where("id <> ''").groupBy(F.coalesce("dataSourceId", F.lit("")).alias("datasource_id"), "id").agg(
        F.max_by(F.struct("seq", "type", "entity", F.coalesce("tombstoned", F.lit(False)).alias("tombstoned")), "seq").alias("last"))
    (current.select("datasource_id", "id", "last.*").repartitionByRange("datasource_id", "id").sortWithinPartitions("datasource_id", "id")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.bloom.filter.enabled#id", "true").parquet(path))
    return feeds.spark.read.parquet(path)


def stored_entity(spark: SparkSession, path: str, datasource_id: str, entity_id: str) -> DataFrame:
    return spark.read.parquet(path).where((F.col("datasource_id") == datasource_id) & (F.col("id") == entity_id))


# Accounts in buckets ---------------------------------------------------------

STORED = "account_ref string, name string, application_ref string, enabled boolean, added date, changed date, page_num bigint, pos bigint"


class AccountStore:
    """The accounts table in hash buckets, each a folder of its own; a batch rewrites only buckets that it changes.

    ``parts`` under the table's path lists, newest last, which folder holds a
    bucket.  A batch writes new folders first and then one list entry with all
    of them, so a reader sees all of a batch or nothing.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def parts(self) -> dict[int, str]:
        """Bucket to current folder; the list has one row per bucket and batch."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/parts").groupBy("bucket").agg(F.max_by("folder", "number").alias("folder")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {row["bucket"]: row["folder"] for row in rows}

    def read(self, only: set[int] | None = None) -> DataFrame:
        folders = [f"{self.path}/{folder}/bucket={bucket}" for bucket, folder in self.parts().items() if only is None or bucket in only]
        return self.spark.read.schema(STORED).parquet(*folders) if folders else self.spark.createDataFrame([], STORED)

    def apply(self, batch: DataFrame, month: date) -> set[int]:
        """Bring the newest elements of ``batch`` into the table; returns the buckets rewritten."""
        bucket = F.pmod(F.xxhash64("account_ref"), F.lit(self.buckets)).cast("int")
        newest = grid.latest(batch, "account_ref").withColumn("bucket", bucket).checkpoint()
        touched = {row["bucket"] for row in newest.select("bucket").distinct().collect()}
        fields = ["name", "application_ref", "enabled"]
        old = F.struct("page_num", "pos", *fields, "added", "changed").alias("old")
        new = F.struct("page_num", "pos", *fields).alias("new")
        both = self.read(touched).select("account_ref", old).join(newest.select("account_ref", new), "account_ref", "full_outer")
        later = F.col("new").isNotNull() & (F.col("old").isNull() | (F.struct("new.page_num", "new.pos") > F.struct("old.page_num", "old.pos")))
        altered = F.col("old").isNull() | (F.struct(*[f"new.{f}" for f in fields]) != F.struct(*[f"old.{f}" for f in fields]))
        rows = both.select("account_ref", *[F.when(later, F.col(f"new.{f}")).otherwise(F.col(f"old.{f}")).alias(f) for f in (*fields, "page_num", "pos")],
                           F.coalesce("old.added", F.lit(month)).alias("added"),
                           F.when(later & altered, F.lit(month)).otherwise(F.col("old.changed")).alias("changed"),
                           later.alias("later"), bucket.alias("bucket")).checkpoint()
        changed = {row["bucket"] for row in rows.where("later").select("bucket").distinct().collect()}
        if changed:
            folder = f"part-{uuid.uuid4().hex}"
            (rows.where(F.col("bucket").isin(*changed)).drop("later").repartition("bucket").write.partitionBy("bucket")
             .parquet(f"{self.path}/{folder}"))
            number = self.batches()
            entry = self.spark.createDataFrame([(b, folder, number) for b in sorted(changed)], "bucket int, folder string, number bigint")
            entry.coalesce(1).write.mode("append").parquet(f"{self.path}/parts")
        return changed

    def batches(self) -> int:
        if not self.parts():
            return 0
        return self.spark.read.parquet(f"{self.path}/parts").agg(F.max("number") + 1).first()[0]


def account_batches(feeds: Feeds) -> DataFrame:
    """Identified account elements with the stored fields and the first day of their landing month."""
    columns = {"account_ref": grid.first_cell(vocab.ACCOUNT_REF_KEYS), "month": F.trunc(utc_day("landed_at"), "month").cast("date"),
               "application_ref": grid.cell("Data Source Id"), "enabled": cells.account_enabled(grid.cell("Status")),
               "Account Name": grid.cell("Account Name"), "Display Name": grid.cell("Display Name")}
    rows = grid.elements(feeds.account_grid, columns, dedup=False).where("account_ref <> ''")
    return rows.withColumn("name", acct.name_of(F.col("account_ref"))).drop("Account Name", "Display Name")


def upsert_accounts(feeds: Feeds, path: str) -> DataFrame:
    """Apply each month's landed pages to the stored accounts, in order, and return the table."""
    store = AccountStore(feeds.spark, path)
    rows = account_batches(feeds).checkpoint()
    for row in rows.select("month").distinct().orderBy("month").collect():
        store.apply(rows.where(F.col("month") == F.lit(row["month"])).drop("month"), row["month"])
    return store.read().drop("page_num", "pos")
