"""Datastore record jobs: landing, per-type summaries, late arrivals and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import vocab
from idweave.plans import accounts as acct
from idweave.sources import datastore
from idweave.sources.tables import Feeds

LANDING_COLUMNS = ("seq", "id", "from_ref", "to_ref", "datasource_id", "type", "type_root", "entity",
                   "tombstoned", "landed_at")


def landed_records(feeds: Feeds) -> DataFrame:
    """One normalised row per arrival sequence number, with the type's root for partitioning."""
    df = datastore.records(feeds.datastore_records)
    return df.withColumn("type_root", datastore.type_root(F.col("type"))).select(*LANDING_COLUMNS)


def write_landed_records(feeds: Feeds, path: str) -> DataFrame:
    """Land the records below ``path``, partitioned by type root, and return them as stored; ``path`` must not exist yet."""
    df = landed_records(feeds)
    df.write.mode("errorifexists").partitionBy("type_root").parquet(path)
    # An empty partition value is stored as null.
    stored = feeds.spark.read.schema(df.schema).parquet(path)
    return stored.withColumn("type_root", F.coalesce("type_root", F.lit(""))).select(*df.columns)


def tombstone_summary(feeds: Feeds) -> DataFrame:
    """Per exact record type: records, tombstoned ones, distinct ids (with '') and records with id ''."""
    df = datastore.records(feeds.datastore_records, columns=("seq", "id", "type", "tombstoned"))
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("tombstoned").alias("tombstoned"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("id") == "").alias("empty_ids"))


def late_arrivals(feeds: Feeds, width: int = 1_000_000) -> DataFrame:
    """Records that landed more than a day after the earliest landing of any greater sequence number.

    The "earliest landing among greater seq" is a suffix minimum.  Sequence
    numbers are distinct, so a bucket of ``width`` of them holds at most that
    many records: a window works inside each bucket, another over the buckets
    of each thousand, and the last over one row per thousand buckets.
    """
    df = datastore.records(feeds.datastore_records, columns=("seq", "id", "type", "landed_at"))
    df = df.withColumn("bucket", F.floor(F.col("seq") / width)).withColumn("shelf", F.floor(F.col("bucket") / 1000))
    buckets = df.groupBy("shelf", "bucket").agg(F.min("landed_at").alias("bucket_min"))
    shelves = buckets.groupBy("shelf").agg(F.min("bucket_min").alias("shelf_min"))

    def greater(window: Window, place: str) -> Window:
        return window.orderBy(F.col(place).desc()).rowsBetween(Window.unboundedPreceding, -1)

    shelves = shelves.select("shelf", F.min("shelf_min").over(greater(Window, "shelf")).alias("later_shelves"))
    later = (buckets.withColumn("later_buckets", F.min("bucket_min").over(greater(Window.partitionBy("shelf"), "bucket")))
             .join(shelves, "shelf").select("bucket", F.least("later_buckets", "later_shelves").alias("later_min")))
    inside = F.min("landed_at").over(greater(Window.partitionBy("bucket"), "seq"))
    m = df.withColumn("inside_min", inside).join(later, "bucket").withColumn("m", F.least("inside_min", "later_min"))
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("m")) / F.lit(1_000_000)).cast("bigint")
    return (m.where(F.col("m").isNotNull() & (F.col("landed_at") > F.col("m") + F.expr("INTERVAL 24 HOURS")))
            .select("seq", "id", "type", "landed_at", lag.alias("lag_seconds")))


def datastore_only_accounts(feeds: Feeds) -> DataFrame:
    """Live datastore accounts absent from the account grid, with record count and last record."""
    df = datastore.records(feeds.datastore_records, type_prefix=vocab.ACCOUNT_RECORD_PREFIX, live_only=True,
                           columns=("seq", "id", "datasource_id")).where(F.col("id") != "")
    per_id = df.groupBy(F.col("id").alias("account_ref")).agg(
        F.count(F.lit(1)).alias("records"), F.max("seq").alias("last_seq"),
        F.max_by("datasource_id", "seq").alias("datasource_id"))
    grid_refs = acct.account_elements(feeds.account_grid, dedup=False).select("account_ref").distinct()
    return per_id.join(grid_refs, "account_ref", "left_anti")


def distinct_accounts_approx(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct live account ids per datasource (HyperLogLog++), with exact record counts."""
    df = datastore.records(feeds.datastore_records, type_prefix=vocab.ACCOUNT_RECORD_PREFIX, live_only=True,
                           columns=("seq", "id", "datasource_id")).where(F.col("id") != "")
    return df.groupBy("datasource_id").agg(F.approx_count_distinct("id", rsd).alias("accounts"),
                                           F.count(F.lit(1)).alias("records"))


def busiest_entity(feeds: Feeds) -> tuple[str, str]:
    """(datasource id, external id) of the entity with the most records; ties by the ids."""
    df = feeds.datastore_records.where(F.col("dataSourceId").isNotNull() & F.col("id").isNotNull())
    row = (df.groupBy("dataSourceId", "id").agg(F.count_distinct("seq").alias("n"))
           .orderBy(F.col("n").desc(), "dataSourceId", "id").first())
    return (row["dataSourceId"], row["id"]) if row else ("", "")


def datastore_entity_lookup(feeds: Feeds, datasource_id: str | None = None,
                            external_id: str | None = None) -> DataFrame:
    """The current (greatest seq) record of one entity, tombstoned or not; none when nothing matches.

    Both ids are given or neither; without them the busiest entity of the table is looked up.
    """
    if (datasource_id is None) != (external_id is None):
        raise ValueError("give both the datasource id and the external id, or neither")
    if datasource_id is None:
        datasource_id, external_id = busiest_entity(feeds)
    raw = feeds.datastore_records.where((F.col("dataSourceId") == datasource_id) & (F.col("id") == external_id))
    df = datastore.normalised(raw)
    best = df.groupBy("id", "datasource_id").agg(
        F.max_by(F.struct("seq", "type", "entity", "tombstoned"), "seq").alias("r"))
    return best.select("r.seq", "id", "datasource_id", "r.type", "r.entity", "r.tombstoned")


def busiest_datasource(feeds: Feeds) -> str:
    """The non-empty datasource id with the most records; ties go to the smaller id."""
    row = (feeds.datastore_records.where(F.col("dataSourceId") != "")
           .groupBy("dataSourceId").agg(F.count_distinct("seq").alias("n")).orderBy(F.desc("n"), "dataSourceId").first())
    return row["dataSourceId"] if row else ""


def datasource_entities(feeds: Feeds, type_prefix: str = vocab.ACCOUNT_RECORD_PREFIX,
                        datasource_id: str | None = None) -> DataFrame:
    """Live records of one entity type from one datasource, one row per seq.

    An empty ``datasource_id`` means all datasources; None means the busiest one.
    """
    if datasource_id is None:
        datasource_id = busiest_datasource(feeds)
    raw = feeds.datastore_records
    if datasource_id:
        raw = raw.where(F.col("dataSourceId") == datasource_id)
    return datastore.records(raw, type_prefix=type_prefix, live_only=True,
                             columns=("seq", "id", "datasource_id", "type", "entity"))
