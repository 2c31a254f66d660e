"""Grid landing and feed health: typed page elements, completeness, read-stop point, repeated landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import vocab
from idweave.sources import grid
from idweave.sources.tables import Feeds


def all_grid_rows(feeds: Feeds) -> DataFrame:
    """The six grid feeds as one DataFrame with a ``feed`` column."""
    frames = [feeds.table(table).withColumn("feed", F.lit(feed)) for feed, table in vocab.GRID_FEEDS]
    return reduce(DataFrame.unionByName, frames)


def landed_elements(feeds: Feeds) -> DataFrame:
    """One row per distinct (feed, page_num, pos) with whether the element is a JSON object."""
    df = grid.parsed(all_grid_rows(feeds)).select("feed", "page_num", "pos", "is_object", "row_json", "landed_at")
    return df.dropDuplicates(["feed", "page_num", "pos"])


def write_landed_elements(feeds: Feeds, elements_path: str, quarantine_path: str) -> DataFrame:
    """Write object elements partitioned by feed and the rest to a quarantine table; returns both as stored.

    Both paths must not exist yet: a landing never replaces earlier data.
    """
    df = landed_elements(feeds)
    df.where("is_object").write.mode("errorifexists").partitionBy("feed").parquet(elements_path)
    df.where("NOT is_object").write.mode("errorifexists").parquet(quarantine_path)
    read = feeds.spark.read.schema(df.schema)
    return read.parquet(elements_path).unionByName(read.parquet(quarantine_path)).select(*df.columns)


def page_stats(feeds: Feeds) -> DataFrame:
    """Per feed and page: distinct elements, object elements and the greatest reported total."""
    df = grid.parsed(all_grid_rows(feeds)).select("feed", "page_num", "pos", "is_object", "total_count")
    per_element = df.groupBy("feed", "page_num", "pos").agg(F.max("is_object").alias("is_object"),
                                                            F.max("total_count").alias("total_count"))
    return per_element.groupBy("feed", "page_num").agg(
        F.count(F.lit(1)).alias("elements"), F.count_if("is_object").alias("objects"),
        F.max("total_count").alias("page_total"))


def feed_completeness(feeds: Feeds) -> DataFrame:
    """Per feed: rows landed versus the reported total, flagging feeds with fewer valid rows."""
    pages = page_stats(feeds)
    out = pages.groupBy("feed").agg(
        F.sum("elements").cast("bigint").alias("raw_rows"), F.sum("objects").cast("bigint").alias("valid_rows"),
        F.count(F.lit(1)).alias("pages"), F.max("page_num").alias("last_page"),
        F.max("page_total").alias("reported_total"))
    return out.withColumn("incomplete", F.col("valid_rows") < F.col("reported_total"))


def grid_read_stop(feeds: Feeds, page_size: int = vocab.PAGE_SIZE, pages_per_bucket: int = 100_000) -> DataFrame:
    """Where a sequential page reader stops on each feed, and how many landed pages lie beyond.

    The reader stops after the first page shorter than ``page_size``, or after
    the first page at which the running count of object elements reaches that
    page's reported total (when above 0).  Running counts are taken over one
    row per page, in buckets of ``pages_per_bucket`` page numbers: a window
    inside each (feed, bucket) plus the totals of the feed's earlier buckets,
    from a table with one row per bucket.  No task orders more than one
    bucket's pages, however many pages a feed has.
    """
    pages = page_stats(feeds).withColumn("bucket", F.floor(F.col("page_num") / F.lit(pages_per_bucket)))
    earlier = Window.partitionBy("feed").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pages.groupBy("feed", "bucket")
               .agg(F.sum("objects").alias("bucket_objects"), F.sum("elements").alias("bucket_elements"))
               .select("feed", "bucket",
                       F.coalesce(F.sum("bucket_objects").over(earlier), F.lit(0)).alias("objects_before"),
                       F.coalesce(F.sum("bucket_elements").over(earlier), F.lit(0)).alias("elements_before")))
    w = Window.partitionBy("feed", "bucket").orderBy("page_num").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    pages = (pages.withColumn("objects_in", F.sum("objects").over(w))
             .withColumn("rows_in", F.sum("elements").over(w))
             .join(offsets, ["feed", "bucket"])
             .withColumn("objects_so_far", F.col("objects_before") + F.col("objects_in"))
             .withColumn("rows_so_far", F.col("elements_before") + F.col("rows_in")))
    stops = (F.col("elements") < page_size) | ((F.col("page_total") > 0)
                                                & (F.col("objects_so_far") >= F.col("page_total")))
    marked = pages.withColumn("stops", stops)
    per_feed = marked.groupBy("feed").agg(
        F.min(F.when(F.col("stops"), F.col("page_num"))).alias("first_stop"),
        F.max("page_num").alias("last_page"))
    stop = per_feed.select("feed", F.coalesce("first_stop", "last_page").alias("stop_page"))
    joined = marked.join(stop, "feed")
    return joined.groupBy("feed", "stop_page").agg(
        F.max(F.when(F.col("page_num") == F.col("stop_page"), F.col("rows_so_far"))).cast("bigint").alias("rows_read"),
        F.count_if(F.col("page_num") > F.col("stop_page")).alias("pages_beyond")).select(
        "feed", "stop_page", "rows_read", "pages_beyond")


def duplicate_landings(feeds: Feeds) -> DataFrame:
    """Arrival keys carried by more than one landed row, per table."""
    frames = []
    for _, table in vocab.GRID_FEEDS:
        frames.append(feeds.table(table).groupBy("page_num", "pos").agg(F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").select(F.lit(table).alias("table_name"), "page_num", "pos", "copies"))
    frames.append(feeds.datastore_records.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
                  .where("copies > 1").select(F.lit("datastore_records").alias("table_name"),
                                              F.lit(None).cast("bigint").alias("page_num"),
                                              F.col("seq").alias("pos"), "copies"))
    return reduce(DataFrame.unionByName, frames)
