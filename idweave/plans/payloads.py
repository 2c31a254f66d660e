"""Raw payloads: page files as the source delivers them, and what schema-less payloads contain."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.sources.tables import Feeds

PAGE_FEEDS = ("account", "group", "owner", "role", "membership", "owner_account")

# JSON types in alphabetical order; a payload's types at a path are one bit each.
JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every page file ``feed=<feed>/page_num=<n>/<file>`` below ``folder``.

    A file holds ``{"rows": [...], "totalCount": n}``.  Items of any JSON type
    are kept and told apart by ``is_object``; a missing total is 0, missing or
    empty rows give nothing.  A file that is no JSON object fails the job; files
    without a single byte are passed over, as Spark's readers do.
    """
    pages = spark.read.schema("value STRING, feed STRING, page_num BIGINT").text(folder, wholetext=True)
    # The parsed page leaves a generator, so nothing below parses it again.
    parsed = pages.select("feed", "page_num", F.col("_metadata.file_path").alias("path"), F.explode(F.array(F.try_parse_json("value"))).alias("page"))
    is_page = F.coalesce(F.schema_of_variant("page").startswith("OBJECT"), F.lit(False))
    parsed = parsed.where(F.assert_true(is_page, F.concat(F.lit("not a page of a grid feed: "), F.col("path"))).isNull())
    parsed.createOrReplaceTempView("raw_pages")
    items = spark.sql("SELECT feed, page_num, page, item.pos, item.value AS item FROM raw_pages, "
                      "LATERAL variant_explode(try_variant_get(page, '$.rows', 'variant')) AS item")
    return items.select("feed", "page_num", F.col("pos").cast("bigint").alias("pos"),
                        F.coalesce(F.try_variant_get("page", "$.totalCount", "bigint"), F.lit(0)).alias("total_count"),
                        F.schema_of_variant("item").startswith("OBJECT").alias("is_object"), F.to_json("item").alias("row_json"))


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def paths_of(text: str | None) -> dict[str, int] | None:
    """Every path of a JSON text with the types found there as bits; None for other texts."""
    try:
        todo = [("$", json.loads(text or "", parse_constant=refuse))]
    except (ValueError, RecursionError):
        return None
    found: dict[str, int] = {}
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            kind = 4
            todo += [(f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            kind = 0
            todo += [(f"{path}[]", item) for item in value]
        else:
            kind = 1 if isinstance(value, bool) else 2 if value is None else 5 if isinstance(value, str) else 3
        found[path] = found.get(path, 0) | 1 << kind
    return found


def payload_schema(feeds: Feeds) -> DataFrame:
    """Every path per feed and record type, with its JSON types and the share of payloads that have it.

    Types and counts merge like sums, so each task first adds up its own
    payloads and only distinct paths are shuffled.
    """
    @F.arrow_udf(returnType="map<string,int>")
    def payload_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [paths_of(text) for text in batch.to_pylist()]
            yield pa.array([None if r is None else list(r.items()) for r in rows], pa.map_(pa.string(), pa.int32()))

    grids = [feeds.table(f"{name}_grid").dropDuplicates(["page_num", "pos"]).select(
        F.lit(f"{name}_grid").alias("source"), F.lit("").alias("record_type"), F.col("row_json").alias("payload")) for name in PAGE_FEEDS]
    records = feeds.datastore_records.dropDuplicates(["seq"]).select(
        F.lit("datastore_records").alias("source"), F.col("type").alias("record_type"), F.col("entity").alias("payload"))
    payloads = reduce(DataFrame.unionByName, [*grids, records]).where("payload IS NOT NULL")
    paths = payloads.select("source", "record_type", F.explode(payload_paths("payload")).alias("path", "types"))
    counted = paths.groupBy("source", "record_type", "path").agg(F.bit_or("types").alias("types"), F.count(F.lit(1)).alias("records"))
    # Every payload has the path '$'.
    total = counted.where("path = '$'").select("source", "record_type", F.col("records").alias("total"))
    names = F.filter(F.array(*[F.when(F.col("types").bitwiseAND(1 << k) != 0, name) for k, name in enumerate(JSON_TYPES)]), lambda t: t.isNotNull())
    return counted.join(total, ["source", "record_type"]).select(
        "source", "record_type", "path", names.alias("types"), "records", (F.col("records") / F.col("total")).alias("share"))
