"""Attributes and extensions: grid leftovers and datastore records merged per entity.

Two sources write attributes of an entity: its grid elements (the columns no
typed field consumes, empty values dropped) and its live datastore records
(the whole record, empty values kept).  Per (ref, name) the last write wins,
grid elements in (page_num, pos) order first, then records in seq order; an
entry keeps the position of its first write, and entries written together are
ordered by name.

The merge is two aggregations: per (ref, name) (``min`` of the write order
and ``max_by`` of the value), then per ref (``collect_list`` + ``array_sort``).
The first one has a map-side partial step, so an entity with a huge share of
all records (a busy service account) is reduced to one row per attribute name
and task before it is shuffled; the second sees one row per attribute.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.functions import vocab
from idweave.operators import flatten, signals
from idweave.plans import accounts as acct
from idweave.sources import datastore, grid
from idweave.sources.tables import DICTIONARY_SCHEMA, Feeds

ATTRIBUTE_ENTRY = "struct<ref:string,name:string,value:string>"


def _grid_order() -> Column:
    return F.struct(F.lit(1).alias("p"), F.col("page_num").alias("a"), F.col("pos").alias("b"))


def _record_order() -> Column:
    return F.struct(F.lit(2).alias("p"), F.col("seq").alias("a"), F.lit(0).cast("bigint").alias("b"))


class EntityKind:
    """Where one entity kind's attributes come from."""

    def __init__(self, name: str, table: str, ref_keys: tuple[str, ...], skip: tuple[str, ...],
                 record_prefix: str, writer: str):
        self.name, self.table, self.ref_keys, self.skip = name, table, ref_keys, skip
        self.record_prefix, self.writer = record_prefix, writer


ACCOUNT = EntityKind("account", "account_grid", vocab.ACCOUNT_REF_KEYS, vocab.ACCOUNT_ATTRIBUTE_SKIP,
                     vocab.ACCOUNT_RECORD_PREFIX, "accounts")
GROUP = EntityKind("group", "group_grid", vocab.GROUP_REF_KEYS, vocab.GROUP_ATTRIBUTE_SKIP,
                   vocab.GROUP_RECORD_PREFIX, "groups")
PERSON = EntityKind("person", "owner_grid", vocab.PERSON_REF_KEYS, vocab.PERSON_ATTRIBUTE_SKIP,
                    vocab.PERSON_RECORD_PREFIX, "persons")


def grid_elements(feeds: Feeds, kind: EntityKind, *, dedup: bool = False,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Identified elements of the kind's grid with the parsed element kept as ``v``."""
    cols = {"v": grid.v()}
    cols.update(extra or {})
    return grid.keyed_elements(feeds.table(kind.table), kind.ref_keys, ref="ref", dedup=dedup, extra=cols)


def grid_attribute_rows(elements: DataFrame, kind: EntityKind, keys=("ref", "page_num", "pos"), *,
                        touch: bool = False) -> DataFrame:
    """Leftover columns of grid elements flattened to non-empty ``(keys..., name, value)`` rows.

    ``touch`` adds one row per element with ``name`` and ``value`` NULL.
    """
    return flatten.flatten_object(elements, list(keys), F.col("v"), skip=kind.skip, drop_empty=True, touch=touch)


def live_records(feeds: Feeds, prefix: str) -> DataFrame:
    """Live records of a type prefix with a non-empty id (copies of one seq kept; callers decide)."""
    return datastore.records(feeds.datastore_records, dedup=False, type_prefix=prefix,
                             live_only=True).where(F.col("id") != "")


def record_attribute_rows(records: DataFrame, keys=("id", "seq"), *, touch: bool = False) -> DataFrame:
    """Whole records flattened to ``(keys..., name, value)`` rows, '' values kept.

    ``touch`` adds one row per record with ``name`` and ``value`` NULL.
    """
    return flatten.flatten_records(records, list(keys), touch=touch)


def write_rows(feeds: Feeds, kind: EntityKind, *, touch: bool = False) -> DataFrame:
    """All attribute writes of a kind: ``(ref, o, name, value)`` with the write order ``o``.

    With ``touch`` every grid element and live record also gives one row with
    ``name`` and ``value`` NULL, from the same pass over its table, so every
    ref gets an extension even without attributes.
    """
    g = grid_attribute_rows(grid_elements(feeds, kind), kind, touch=touch).select(
        "ref", _grid_order().alias("o"), "name", "value")
    r = record_attribute_rows(live_records(feeds, kind.record_prefix), touch=touch).select(
        F.col("id").alias("ref"), _record_order().alias("o"), "name", "value")
    return g.unionByName(r)


def merge_per_name(writes: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Per (ref, name): first write position and last written value (ties: greatest value)."""
    return writes.groupBy("ref", "name").agg(
        F.min("o").alias("first_at"),
        F.max_by("value", F.struct(F.col("o"), F.col("value"))).alias("value"),
        *(extra_aggs or []))


def attributes_long(feeds: Feeds, kind: EntityKind) -> DataFrame:
    """One row per (ref, attribute name) with the last written value."""
    return merge_per_name(write_rows(feeds, kind)).select("ref", F.col("name").alias("attribute_ref"), "value")


def _entries(name: Column, first_at: Column, value: Column) -> Column:
    collected = F.collect_list(F.when(name.isNotNull(), F.struct(first_at.alias("first_at"), name.alias("name"),
                                                                 value.alias("value"))))
    return F.transform(F.array_sort(collected), lambda e: F.struct(
        e["name"].alias("ref"), e["name"].alias("name"), e["value"].alias("value")))


def extensions(feeds: Feeds, kind: EntityKind) -> DataFrame:
    """One extension per ref: its merged attributes in first-write order (ties by name)."""
    per_name = merge_per_name(write_rows(feeds, kind, touch=True))
    return per_name.groupBy("ref").agg(_entries(F.col("name"), F.col("first_at"), F.col("value")).alias("attributes"))


def account_extensions(feeds: Feeds) -> DataFrame:
    """Account extensions with classifications and risk factors of the last grid element having any.

    Each element's classification and risk arrays ride along its flatten as
    key columns and are kept only on its touch row (name NULL), so the grid
    is read and parsed once.
    """
    signal_cells = {k: grid.cell(k) for k in ("Classifications",) + vocab.CLASSIFICATION_COLUMNS[1:]
                    + vocab.RISK_COLUMNS}
    cls = signals.classification_entries(F.col("Classifications"), lambda k: F.col(k))
    risk = signals.risk_entries(lambda k: F.col(k))
    elements = grid_elements(feeds, ACCOUNT, extra=signal_cells).select(
        "ref", "page_num", "pos", "v", F.when(F.size(cls) > 0, cls).alias("cls"),
        F.when(F.size(risk) > 0, risk).alias("risk"))
    touched = F.col("name").isNull()
    g = grid_attribute_rows(elements, ACCOUNT, keys=("ref", "page_num", "pos", "cls", "risk"), touch=True).select(
        "ref", _grid_order().alias("o"), "name", "value",
        F.when(touched, F.col("cls")).alias("cls"), F.when(touched, F.col("risk")).alias("risk"))
    r = record_attribute_rows(live_records(feeds, ACCOUNT.record_prefix), touch=True).select(
        F.col("id").alias("ref"), _record_order().alias("o"), "name", "value",
        F.lit(None).cast(g.schema["cls"].dataType).alias("cls"),
        F.lit(None).cast(g.schema["risk"].dataType).alias("risk"))
    per_name = merge_per_name(g.unionByName(r), [
        F.max_by("cls", F.when(F.col("cls").isNotNull(), F.col("o"))).alias("cls"),
        F.max_by("risk", F.when(F.col("risk").isNotNull(), F.col("o"))).alias("risk")])
    out = per_name.groupBy("ref").agg(
        _entries(F.col("name"), F.col("first_at"), F.col("value")).alias("attributes"),
        F.first(F.when(F.col("name").isNull(), F.col("cls")), ignorenulls=True).alias("classifications"),
        F.first(F.when(F.col("name").isNull(), F.col("risk")), ignorenulls=True).alias("risk_factors"))
    return out.select(F.col("ref").alias("account_ref"), "attributes", "classifications", "risk_factors")


def group_extensions(feeds: Feeds) -> DataFrame:
    return extensions(feeds, GROUP).withColumnRenamed("ref", "group_ref")


def people_extensions(feeds: Feeds) -> DataFrame:
    return extensions(feeds, PERSON).withColumnRenamed("ref", "person_ref")


def account_attributes_long(feeds: Feeds) -> DataFrame:
    return attributes_long(feeds, ACCOUNT).withColumnRenamed("ref", "account_ref")


def group_attributes_long(feeds: Feeds) -> DataFrame:
    return attributes_long(feeds, GROUP).withColumnRenamed("ref", "group_ref")


def person_attributes_long(feeds: Feeds) -> DataFrame:
    return attributes_long(feeds, PERSON).withColumnRenamed("ref", "person_ref")


def grid_account_attributes(feeds: Feeds) -> DataFrame:
    """Leftover account-grid columns per element; a dotted key colliding with a nested path keeps the greater value.

    Elements are de-duplicated on their arrival key first, which leaves the rows
    hash-partitioned by (page_num, pos); the per-name collapse groups on a
    superset of that key and so needs no second shuffle.
    """
    elements = grid_elements(feeds, ACCOUNT, dedup=True)
    rows = grid_attribute_rows(elements, ACCOUNT, keys=("page_num", "pos", "ref"))
    out = flatten.distinct_names(rows, ["page_num", "pos", "ref"])
    return out.select("page_num", "pos", F.col("ref").alias("account_ref"), "name", "value")


def datastore_record_attributes(feeds: Feeds) -> DataFrame:
    """Each live record (non-empty id) flattened whole, one row per (seq, name)."""
    recs = datastore.records(feeds.datastore_records, live_only=True).where(F.col("id") != "")
    rows = record_attribute_rows(recs, keys=("seq", "id"))
    return flatten.distinct_names(rows, ["seq", "id"]).select("seq", "id", "name", "value")


def attribute_history(feeds: Feeds, kind: EntityKind) -> DataFrame:
    """Every attribute value a kind's feeds wrote, one row per (write, name), with where it came from.

    A write is a grid element (``source`` 'grid', its ``page_num`` and
    ``pos``) or a live record (``source`` 'record', its ``seq``).  Reading the
    rows of one (ref, name) in the order grid (page_num, pos), then records
    (seq), replays the last-write-wins merge of the extensions: the last row
    holds the merged value.  Copies of an arrival key are collapsed before
    flattening; both collapses then share one shuffle per source, and no
    step orders or gathers the writes of one ref.
    """
    elements = grid_elements(feeds, kind, dedup=True)
    g = flatten.distinct_names(grid_attribute_rows(elements, kind, keys=("page_num", "pos", "ref")),
                               ["page_num", "pos", "ref"])
    recs = datastore.records(feeds.datastore_records, type_prefix=kind.record_prefix,
                             live_only=True).where(F.col("id") != "")
    r = flatten.distinct_names(record_attribute_rows(recs, keys=("seq", "id")), ["seq", "id"])
    return g.select("ref", F.col("name").alias("attribute_ref"), "value", F.lit("grid").alias("source"),
                    "page_num", "pos", F.lit(None).cast("bigint").alias("seq")).unionByName(
        r.select(F.col("id").alias("ref"), F.col("name").alias("attribute_ref"), "value",
                 F.lit("record").alias("source"), F.lit(None).cast("bigint").alias("page_num"),
                 F.lit(None).cast("bigint").alias("pos"), "seq"))


def account_extension_history(feeds: Feeds) -> DataFrame:
    return attribute_history(feeds, ACCOUNT).withColumnRenamed("ref", "account_ref")


def attribute_names(feeds: Feeds) -> DataFrame:
    """(name, writer) for every attribute name the three extension pipelines produce.

    Each grid is flattened once; the datastore is read and flattened once for
    all three kinds, each record tagged with the pipeline its type prefix
    belongs to (the prefixes do not overlap).
    """
    kinds = (ACCOUNT, GROUP, PERSON)
    frames = [grid_attribute_rows(grid_elements(feeds, kind), kind, keys=("ref",))
              .select("name", F.lit(kind.writer).alias("writer")) for kind in kinds]
    writer = F.lit(None).cast("string")
    for kind in reversed(kinds):
        writer = F.when(F.col("type").startswith(kind.record_prefix), F.lit(kind.writer)).otherwise(writer)
    recs = (datastore.records(feeds.datastore_records, dedup=False,
                              type_prefix=tuple(k.record_prefix for k in kinds), live_only=True)
            .where(F.col("id") != "").withColumn("writer", writer))
    frames.append(record_attribute_rows(recs, keys=("writer",)).select("name", "writer"))
    names = frames[0]
    for df in frames[1:]:
        names = names.unionByName(df)
    return names.where(F.col("name") != "").distinct()


def attribute_definitions(feeds: Feeds) -> DataFrame:
    """Distinct attribute names with the sorted list of pipelines that write them."""
    return attribute_names(feeds).groupBy(F.col("name").alias("attribute_ref")).agg(
        F.array_sort(F.collect_set("writer")).alias("writers"))


def append_to_dictionary(feeds: Feeds, path: str, writer: str = "idweave") -> DataFrame:
    """Append the names the dictionary at ``path`` lacks; existing entries are never rewritten.

    The names are compared with the dictionary as it stands at ``path``, so
    a repeated run appends nothing.  The appended rows share one
    ``first_seen_at``; the returned frame reads back exactly those rows.
    """
    spark = feeds.spark
    try:
        existing = spark.read.schema(DICTIONARY_SCHEMA).parquet(path).select("attribute_ref")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = spark.createDataFrame([], "attribute_ref string")
    seen = attribute_names(feeds).select(F.col("name").alias("attribute_ref")).distinct()
    stamp = datetime.now(timezone.utc)
    rows = seen.join(existing, "attribute_ref", "left_anti").select(
        "attribute_ref", F.col("attribute_ref").alias("name"), F.lit(writer).alias("first_written_by"),
        F.lit(stamp).alias("first_seen_at"))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path).where(
        (F.col("first_seen_at") == F.lit(stamp)) & (F.col("first_written_by") == writer))


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary with one row per name: the first, where runs at the same time both appended one."""
    rows = spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
    return grid.latest(rows, "attribute_ref", F.struct(-F.unix_micros("first_seen_at"), "first_written_by", "name")).select(*rows.columns)


def attribute_dictionary_merge(feeds: Feeds, path: str) -> DataFrame:
    """Append new attribute names to the dictionary at ``path`` and return all of it, new entries marked."""
    new = append_to_dictionary(feeds, path).select("attribute_ref", F.lit(True).alias("is_new"))
    return (read_dictionary(feeds.spark, path).join(new, "attribute_ref", "left")
            .select("attribute_ref", "name", F.coalesce("is_new", F.lit(False)).alias("is_new")))


def latest_account_attributes(feeds: Feeds) -> DataFrame:
    """Grid attributes of each account's last-arriving element: ``(account_ref, application_ref, name, value)``."""
    elements = grid_elements(feeds, ACCOUNT, extra={"application_ref": grid.cell("Data Source Id")})
    latest = grid.latest(elements, "ref")
    rows = grid_attribute_rows(latest, ACCOUNT, keys=("ref", "application_ref"))
    return flatten.distinct_names(rows, ["ref", "application_ref"]).withColumnRenamed("ref", "account_ref")


def top_attribute_values(feeds: Feeds, k: int = 5) -> DataFrame:
    """The ``k`` most common values of each account grid attribute (ties by value).

    ``row_number() <= k`` lets Spark keep only the top rows of each name per
    task before the shuffle, so an attribute whose values are all distinct
    (free-text notes) never sends all of them to one task.
    """
    counts = latest_account_attributes(feeds).groupBy("name", "value").agg(F.count(F.lit(1)).alias("accounts"))
    w = Window.partitionBy("name").orderBy(F.col("accounts").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("name", "rank", "value", "accounts")


def attribute_fill_rates(feeds: Feeds) -> DataFrame:
    """Share of each application's accounts that carry each grid attribute."""
    latest = grid.latest(acct.account_elements(feeds.account_grid, ("Data Source Id",), dedup=False), "account_ref")
    per_app = latest.groupBy(F.col("Data Source Id").alias("application_ref")).agg(
        F.count(F.lit(1)).alias("accounts"))
    filled = latest_account_attributes(feeds).groupBy("application_ref", "name").agg(
        F.count_distinct("account_ref").alias("filled"))
    return (filled.join(per_app, "application_ref")
            .select("application_ref", "name", "filled", "accounts",
                    (F.col("filled") / F.col("accounts")).alias("rate")))


def extension_order(feeds: Feeds, pages: int = 1000, records: int = 1_000_000) -> DataFrame:
    """The place of every account, group and person extension in the order of first appearance.

    Grid elements come first, then refs that only records have.  Refs are
    numbered within buckets of ``pages`` pages or ``records`` sequence numbers,
    which bounds every window, and the counts of earlier buckets are added.
    """
    firsts = []
    for kind in (ACCOUNT, GROUP, PERSON):
        listed = grid.keyed_elements(feeds.table(kind.table), kind.ref_keys, ref="ref", dedup=False).select(
            "ref", F.struct(F.lit(1).alias("p"), F.floor(F.col("page_num") / pages).alias("bucket"),
                            F.col("page_num").alias("a"), F.col("pos").alias("b")).alias("first_at"))
        stored = live_records(feeds, kind.record_prefix).select(
            F.col("id").alias("ref"), F.struct(F.lit(2).alias("p"), F.floor(F.col("seq") / records).alias("bucket"),
                                               F.col("seq").alias("a"), F.lit(0).cast("bigint").alias("b")).alias("first_at"))
        firsts.append(listed.unionByName(stored).groupBy("ref").agg(F.min("first_at").alias("first_at"))
                      .select(F.lit(kind.name).alias("kind"), "ref", "first_at.*"))
    refs = firsts[0].unionByName(firsts[1]).unionByName(firsts[2])
    earlier = Window.partitionBy("kind").orderBy("p", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = refs.groupBy("kind", "p", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "kind", "p", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("kind", "p", "bucket").orderBy("a", "b"))
    return refs.withColumn("inside", inside).join(before, ["kind", "p", "bucket"]).select(
        "kind", "ref", (F.col("before") + F.col("inside")).alias("position"),
        F.when(F.col("p") == 1, F.lit("grid")).otherwise(F.lit("datastore")).alias("source"))
