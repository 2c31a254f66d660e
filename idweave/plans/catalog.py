"""Catalog writes: the five pipelines, the tables each owns, reconciliation and extension sharding.

Each pipeline declares the tables it owns.  An owned table is replaced as a
whole on every run, so refs that disappeared from the feeds disappear from
the table.  Tables are written as versions below the table folder and a small
pointer names the current one; readers of an older version are never broken
by a run in progress, and a failed run leaves the previous version current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from idweave.functions import vocab
from idweave.plans import accounts, applications, attributes, classifications, edges, entities
from idweave.session import checkpoint_root
from idweave.sources import grid
from idweave.sources.tables import Feeds

# Pipeline -> owned tables and their builders, in declaration order.
PIPELINES = {
    "applications": {
        "applications": applications.applications,
    },
    "accounts": {
        "accounts": accounts.accounts,
        "application_accounts": accounts.application_accounts,
        "account_extensions": attributes.account_extensions,
    },
    "groups": {
        "groups": entities.groups,
        "group_members": edges.group_members,
        "application_groups": applications.application_groups,
        "group_extensions": attributes.group_extensions,
    },
    "roles": {
        "roles": entities.roles,
        "account_roles": edges.account_roles,
        "application_roles": applications.application_roles,
    },
    "owners": {
        "persons": entities.persons,
        "people_extensions": attributes.people_extensions,
    },
}

# Tables of definitions found in the account feed; no pipeline owns them.
DEFINITIONS = {
    "classifications": classifications.classification_catalog,
    "risk_factors": classifications.risk_factor_catalog,
}

# Every catalog table and its builder.
TABLES = {table: build for tables in (*PIPELINES.values(), DEFINITIONS) for table, build in tables.items()}

# The grid feed whose elements each pipeline maps.
PIPELINE_FEEDS = {"applications": "account_grid", "accounts": "account_grid", "groups": "group_grid",
                  "roles": "role_grid", "owners": "owner_grid"}

DEFINITION_COLUMNS = {
    "classifications": ["classification_ref", "name", "accounts"],
    "risk_factors": ["risk_ref", "category", "weight", "accounts"],
}

# Declared columns of every owned table.
DECLARED_COLUMNS = {
    "applications": ["application_ref", "name", "description", "first_page", "first_pos"],
    "accounts": ["account_ref", "account_type", "name", "display_name", "upn", "enabled", "status", "created_at",
                 "last_login_at", "disabled_at", "primary_email"],
    "application_accounts": ["application_ref", "account_ref"],
    "account_extensions": ["account_ref", "attributes", "classifications", "risk_factors"],
    "groups": ["group_ref", "name", "description"],
    "group_members": ["group_ref", "account_ref"],
    "application_groups": ["application_ref", "group_ref"],
    "group_extensions": ["group_ref", "attributes"],
    "roles": ["role_ref", "name", "description"],
    "account_roles": ["account_ref", "role_ref"],
    "application_roles": ["application_ref", "role_ref"],
    "persons": ["person_ref", "name", "display_name", "primary_email", "alternate_emails", "primary_phone"],
    "people_extensions": ["person_ref", "attributes"],
}

POINTER = "_current"


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The version folder named by the table's newest pointer entry, or None for a table never written."""
    try:
        entries = spark.read.parquet(f"{table_path}/{POINTER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = entries.orderBy(F.col("written_at").desc(), F.col("version").desc()).first()
    return row["version"] if row else None


def read_owned(spark: SparkSession, table_path: str) -> DataFrame | None:
    version = current_version(spark, table_path)
    return spark.read.parquet(f"{table_path}/{version}") if version else None


def replace_owned(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version of the table and make it current; returns the version.

    The pointer is append-only: each replacement adds one (version,
    written_at) entry and the newest entry names the current version, so no
    earlier version or pointer entry is ever removed.
    """
    version = write_version(df, table_path)
    make_current(df.sparkSession, table_path, version)
    return version


def write_version(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a version of the table that no reader sees yet."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_path}/{version}")
    return version


def make_current(spark: SparkSession, table_path: str, version: str) -> None:
    entry = spark.createDataFrame([(version, datetime.now(timezone.utc))], "version string, written_at timestamp")
    entry.coalesce(1).write.mode("append").parquet(f"{table_path}/{POINTER}")


def expired_versions(spark: SparkSession, table_path: str, keep: int = 2) -> DataFrame:
    """Stored versions of earlier runs beyond the newest ``keep``, oldest first, for whoever cleans up the storage."""
    entries = spark.read.parquet(f"{table_path}/{POINTER}")
    newest = entries.orderBy(F.col("written_at").desc(), F.col("version").desc()).limit(keep)
    return entries.join(newest.select("version"), "version", "left_anti").orderBy("written_at").select("version", "written_at")


def table_rows(spark: SparkSession, catalog: str, tables: list[str]) -> DataFrame:
    """Rows of the current version of each written table: (table_name, rows)."""
    out = spark.createDataFrame([], "table_name string, rows bigint")
    for table in tables:
        df = read_owned(spark, f"{catalog}/{table}")
        if df is not None:
            out = out.unionByName(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return out


def write_table(feeds: Feeds, table: str, catalog: str) -> DataFrame:
    """Build one catalog table, replace it and return it as stored."""
    replace_owned(TABLES[table](feeds), f"{catalog}/{table}")
    return read_owned(feeds.spark, f"{catalog}/{table}")


def quarantine(feeds: Feeds, name: str, catalog: str) -> None:
    """Keep the elements of a grid feed that are no JSON objects in ``_quarantine``; no pipeline maps them."""
    odd = grid.parsed(feeds.table(name)).where("NOT is_object").dropDuplicates(["page_num", "pos"])
    replace_owned(odd.select("page_num", "pos", "landed_at", "row_json"), f"{catalog}/_quarantine/{name}")


@contextmanager
def parsed_once(feeds: Feeds, names: Iterable[str], catalog: str) -> Iterator[Feeds]:
    """The same feeds with these grids parsed: each is written in parsed form below ``_refresh`` and removed at the end.

    Elements that are no JSON objects go to the quarantine on the way.
    """
    scratch = f"{catalog.rstrip('/')}/_refresh/{uuid.uuid4().hex}"
    landed = {}
    try:
        for name in sorted(set(names)):
            grid.parsed_landing(feeds.table(name)).write.parquet(f"{scratch}/{name}")
            landed[name] = feeds.spark.read.parquet(f"{scratch}/{name}")
        shared = feeds.with_tables(**landed)
        for name in landed:
            quarantine(shared, name, catalog)
        yield shared
    finally:
        _remove(feeds.spark, scratch)


def write_pipeline(feeds: Feeds, pipeline: str, catalog: str) -> DataFrame:
    """Replace each table that a pipeline owns; returns (pipeline, table_name, rows)."""
    for table, build in PIPELINES[pipeline].items():
        replace_owned(build(feeds), f"{catalog}/{table}")
    return table_rows(feeds.spark, catalog, list(PIPELINES[pipeline])).select(
        F.lit(pipeline).alias("pipeline"), "table_name", "rows")


def run_pipeline(feeds: Feeds, pipeline: str, catalog: str) -> DataFrame:
    """Run one pipeline and replace each table it owns; its grid feed is parsed once."""
    with parsed_once(feeds, [PIPELINE_FEEDS[pipeline]], catalog) as shared:
        return write_pipeline(shared, pipeline, catalog)


def full_catalog_refresh(feeds: Feeds, catalog: str) -> DataFrame:
    """Run all five pipelines over feeds parsed once and replace every owned table; returns rows written per table."""
    with parsed_once(feeds, PIPELINE_FEEDS.values(), catalog) as shared:
        return reduce(DataFrame.unionByName, [write_pipeline(shared, p, catalog) for p in PIPELINES])


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module wrote during the current run."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def table_folders(spark: SparkSession, catalog: str) -> list[str]:
    """Names of the tables that have a folder in the catalog; names with a leading underscore are not tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(catalog)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(path)
                  if f.isDirectory() and not f.getPath().getName().startswith(("_", ".")))


def catalog_contract_check(feeds: Feeds, catalog: str) -> DataFrame:
    """Per declared or found table: whether a pipeline declares it and wrote it with exactly the declared columns.

    An empty table is as good as any other; a table that no pipeline declares is not ok.
    """
    spark = feeds.spark
    owner = {table: pipeline for pipeline, tables in PIPELINES.items() for table in tables}
    owner |= {table: "definitions" for table in table_folders(spark, catalog) if table in DEFINITIONS}
    rows = []
    for table in [*owner, *(t for t in table_folders(spark, catalog) if t not in owner)]:
        df = read_owned(spark, f"{catalog}/{table}")
        written = df.columns if df is not None else []
        declared = (DECLARED_COLUMNS | DEFINITION_COLUMNS).get(table, [])
        rows.append((owner.get(table), table, declared, written, table in owner and written == declared))
    checked = spark.createDataFrame(
        rows, "pipeline string, table_name string, declared_columns array<string>, "
              "written_columns array<string>, columns_match boolean")
    counts = table_rows(spark, catalog, [row[1] for row in rows])
    return checked.join(counts, "table_name", "left").select(
        "pipeline", "table_name", "declared_columns", "written_columns", "columns_match",
        F.coalesce("rows", F.lit(0)).alias("rows"), F.col("columns_match").alias("ok"))


def reconcile_owned(new: DataFrame, table_path: str, key: str) -> DataFrame:
    """Replace an owned table with ``new`` and report, per key, whether it was added, removed, updated or kept.

    The new version is written first and compared with the current one by a
    full outer join on the key; the pointer moves when the report is complete.
    """
    spark = new.sparkSession
    old = read_owned(spark, table_path)
    version = write_version(new, table_path)
    written = spark.read.parquet(f"{table_path}/{version}")
    values = [c for c in new.columns if c != key]

    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col(key), F.struct(*values).alias(side))

    if old is None:
        changes = written.select(key, F.lit("added").alias("change"))
    else:
        both = packed(old, "old").join(packed(written, "new"), key, "full_outer")
        changes = both.select(key, F.when(F.col("old").isNull(), F.lit("added"))
                              .when(F.col("new").isNull(), F.lit("removed"))
                              .when(F.col("old").eqNullSafe(F.col("new")), F.lit("kept"))
                              .otherwise(F.lit("updated")).alias("change"))
    report_path = f"{table_path}/_changes/{uuid.uuid4().hex}"
    changes.write.parquet(report_path)
    make_current(spark, table_path, version)
    return spark.read.parquet(report_path)


def owned_table_reconcile(feeds: Feeds, catalog: str) -> DataFrame:
    """Reconcile the owned accounts table of ``catalog`` with a new run over the account feed."""
    return reconcile_owned(accounts.accounts(feeds), f"{catalog}/accounts", "account_ref")


def entry_bytes(entry: Column) -> Column:
    """UTF-8 bytes of one attribute entry."""
    return sum((F.coalesce(F.octet_length(entry[name]), F.lit(0)) for name in ("ref", "name", "value")), F.lit(0)).cast("bigint")


def shard_extensions(ext: DataFrame, key: str, max_bytes: int = 256 * 1024) -> DataFrame:
    """Split each extension's attributes into shards of at most ``max_bytes``; entries keep their order.

    Entries of up to half a shard are dealt out by their running byte sum, half
    a shard at a time, so the last one still fits; a larger entry gets a shard
    of its own.  The work is linear in the entries.  Classifications and risk
    factors (when present) ride on shard 0.
    """
    half = max_bytes // 2
    order = Window.partitionBy(key).orderBy("at")
    entries = ext.select(key, F.posexplode_outer("attributes").alias("at", "entry"))
    size = entry_bytes(F.col("entry"))
    small = F.when(size <= half, size).otherwise(0)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = (entries.withColumn("part", F.floor((F.sum(small).over(so_far) - small) / half))
             .withColumn("alone", size > half).withColumn("after", F.count_if(size > half).over(so_far)))
    packed = dealt.groupBy(key, "part", "alone", "after").agg(
        F.min("at").alias("at"), F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "entry")))).alias("own"))
    shards = packed.select(
        key, (F.row_number().over(order) - 1).cast("int").alias("shard"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int").alias("shards"),
        F.transform("own", lambda e: e["entry"]).alias("attributes"))
    extra = [c for c in ext.columns if c not in (key, "attributes")]
    first = ext.select(key, F.lit(0).alias("shard"), *extra)
    return shards.join(first, [key, "shard"], "left")


def extension_payload_sharding(feeds: Feeds, max_bytes: int = 4096) -> DataFrame:
    """Account extensions split into shards whose attribute payload stays under ``max_bytes``."""
    out = shard_extensions(attributes.account_extensions(feeds), "account_ref", max_bytes)
    return out.withColumn("payload_bytes", F.aggregate(
        out["attributes"], F.lit(0).cast("bigint"), lambda total, entry: total + entry_bytes(entry)))


def monthly_account_versions(feeds: Feeds, table_path: str, keep: int = 2) -> DataFrame:
    """Write the accounts table as it stood at the end of each UTC month with landed elements; keep the newest versions.

    The feed is parsed once into a checkpoint, from which every version is
    built.  After each write, versions of this run beyond the newest ``keep``
    are deleted, never the current one.  Returns the remaining ones: the first
    day of the month, stored rows and whether it is current.
    """
    if keep < 1:
        raise ValueError("keep at least the current version")
    spark = feeds.spark
    checkpoint_root(spark)
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    columns = {"account_ref": grid.first_cell(vocab.ACCOUNT_REF_KEYS), "month": F.trunc(day, "month")}
    columns |= {key: grid.cell(key) for key in accounts.TYPED_KEYS}
    listed = grid.elements(feeds.account_grid, columns, dedup=False).checkpoint()
    months = [row["month"] for row in listed.select("month").distinct().orderBy("month").collect()]
    kept: list[tuple] = []
    for month in months:
        known = listed.where((F.col("account_ref") != "") & (F.col("month") <= F.lit(month))).drop("month")
        kept.append((month, replace_owned(accounts.typed_accounts(grid.latest(known, "account_ref")), table_path)))
        while len(kept) > keep:
            _remove(spark, f"{table_path}/{kept.pop(0)[1]}")
    out = spark.createDataFrame([], "version date, accounts bigint, is_current boolean")
    current = current_version(spark, table_path)
    for month, version in kept:
        out = out.unionByName(spark.read.parquet(f"{table_path}/{version}").agg(
            F.lit(month).alias("version"), F.count(F.lit(1)).alias("accounts"), F.lit(version == current).alias("is_current")))
    return out
