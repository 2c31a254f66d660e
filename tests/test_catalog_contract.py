"""Catalog checks, change reports, sharding, resumed ingest and time cells on small hand-written rows."""

import time

import pytest
from pyspark.sql import functions as F

from idweave import jobs
from idweave.functions import cells
from idweave.plans import attributes, catalog
from idweave.sources.tables import ACCOUNT_ROLE_SCHEMA, DATASTORE_SCHEMA, GRID_SCHEMA, Feeds

ATTRIBUTES = "account_ref string, attributes array<struct<ref: string, name: string, value: string>>, risk_factors string"


def test_empty_tables_are_ok_and_undeclared_ones_are_not(spark, tmp_path):
    grids = {n: spark.createDataFrame([], GRID_SCHEMA) for n in ("account_grid", "group_grid", "owner_grid", "role_grid", "membership_grid")}
    feeds = Feeds(spark, account_role_grid=spark.createDataFrame([], ACCOUNT_ROLE_SCHEMA),
                  datastore_records=spark.createDataFrame([], DATASTORE_SCHEMA), **grids)
    written = catalog.full_catalog_refresh(feeds, str(tmp_path)).collect()
    assert len(written) == 13 and {r["rows"] for r in written} == {0}
    catalog.replace_owned(spark.range(1), f"{tmp_path}/stray")
    checked = {r.table_name: r.ok for r in catalog.catalog_contract_check(feeds, str(tmp_path)).collect()}
    assert checked.pop("stray") is False and len(checked) == 13 and all(checked.values())


def test_a_value_that_moves_next_to_null_is_an_update(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, a string, b string")
    path = f"{tmp_path}/t"
    assert {r.change for r in catalog.reconcile_owned(rows(("1", "x", None), ("2", None, None), ("3", "z", "z")), path, "k").collect()} == {"added"}
    report = catalog.reconcile_owned(rows(("1", None, "x"), ("2", None, None), ("4", "n", "n")), path, "k").collect()
    assert {r.k: r.change for r in report} == {"1": "updated", "2": "kept", "3": "removed", "4": "added"}
    assert {r.k for r in catalog.read_owned(spark, path).collect()} == {"1", "2", "4"}


def test_shards_are_bounded_in_bytes(spark):
    wide = [("é" * 20, "é" * 20, "€" * (i % 60)) for i in range(50)]
    ext = spark.createDataFrame([("x", wide, "r"), ("none", [], None), ("null", None, "q")], ATTRIBUTES)
    shards = catalog.shard_extensions(ext, "account_ref", 210).orderBy("account_ref", "shard").collect()
    own = [s for s in shards if s.account_ref == "x"]
    sizes = [sum(len((e.ref + e.name + e.value).encode()) for e in s.attributes) for s in own]
    assert all(size <= 210 or len(s.attributes) == 1 for size, s in zip(sizes, own))
    assert sorted(tuple(e) for s in own for e in s.attributes) == sorted(wide)
    assert [s.shard for s in own] == list(range(len(own))) and {s.shards for s in own} == {len(own)}
    assert [s.risk_factors for s in own] == ["r"] + [None] * (len(own) - 1)
    assert [(s.account_ref, s.attributes, s.risk_factors) for s in shards if s.account_ref != "x"] == [("none", [], None), ("null", [], "q")]


def test_sharding_a_very_long_extension_is_quick(spark):
    entry = F.struct(F.col("id").cast("string").alias("ref"), F.lit("name").alias("name"), F.lit("value").alias("value"))
    ext = spark.range(100_000).agg(F.collect_list(entry).alias("attributes")).select(F.lit("x").alias("account_ref"), "attributes")
    start = time.perf_counter()
    assert catalog.shard_extensions(ext, "account_ref", 4096).agg(F.sum(F.size("attributes"))).first()[0] == 100_000
    assert time.perf_counter() - start < 30


def test_epoch_text_with_a_newline_is_no_time(spark):
    df = spark.createDataFrame([("1700000000000",), ("1700000000000\n",)], "t string")
    assert [r.v is None for r in df.select(cells.epoch_millis_value(F.col("t")).alias("v")).collect()] == [False, True]


def test_ingest_resumes_where_it_stopped(spark, tmp_path):
    def land(number, seqs):
        rows = [(s, f"id{s}", None, None, "ds", "group.x", None, None, None) for s in seqs]
        spark.createDataFrame(rows, DATASTORE_SCHEMA).write.parquet(f"{tmp_path}/in/batch={number}/datastore_records.parquet")
    target = f"{tmp_path}/out"
    from idweave.streaming.records import incremental_datastore_ingest
    land(1, [1, 2, 2])
    assert sorted(r.seq for r in incremental_datastore_ingest(spark, f"{tmp_path}/in/*/*", target, "*.parquet").collect()) == [1, 2]
    batches = sorted(p.name for p in (tmp_path / "out/table").iterdir())
    land(2, [2, 3])
    assert sorted(r.seq for r in incremental_datastore_ingest(spark, f"{tmp_path}/in/*/*", target, "*.parquet").collect()) == [1, 2, 3]
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 2 and set(batches) <= {p.name for p in (tmp_path / "out/table").iterdir()}


def test_lookup_needs_both_ids_or_none(spark, small_root):
    with pytest.raises(ValueError):
        jobs.datastore_entity_lookup(spark, small_root, datasource_id="ds2")


def test_jobs_leave_their_tables_behind(spark, small_root, tmp_path):
    folder = str(tmp_path)
    for job, tables in (("accounts_job", ["accounts", "application_accounts", "account_extensions"]), ("roles_job", ["roles", "account_roles", "application_roles"]),
                        ("classification_catalog", ["classifications"]), ("risk_factor_catalog", ["risk_factors"])):
        shown = getattr(jobs, job)(spark, small_root, folder)
        stored = {table: catalog.read_owned(spark, f"{folder}/{table}") for table in tables}
        declared = catalog.DECLARED_COLUMNS | catalog.DEFINITION_COLUMNS
        assert all(df.columns == declared[table] and df.count() > 0 for table, df in stored.items())
        assert sorted(map(repr, shown.collect())) == sorted(map(repr, stored[tables[0]].collect()))
    odd = catalog.read_owned(spark, f"{folder}/_quarantine/account_grid").collect()
    landed = jobs.grid_landing(spark, small_root, f"{folder}/landing").where("NOT is_object")
    assert {r.row_json for r in odd} == {r.row_json for r in landed.where("feed = 'account'").collect()} and odd
    assert spark.read.parquet(f"{folder}/landing/quarantine").count() == landed.count()


def test_dictionary_grows_once(spark, small_root, tmp_path):
    path = f"{tmp_path}/dictionary"
    first = jobs.attribute_dictionary_merge(spark, small_root, path)
    names = first.count()
    assert names > 0 and first.where("NOT is_new").count() == 0
    assert jobs.attribute_dictionary_merge(spark, small_root, path).where("is_new").count() == 0
    assert spark.read.parquet(path).count() == names


def test_dictionary_readers_see_one_row_per_name(spark, small_root, tmp_path):
    path = str(tmp_path / "dictionary")
    for _ in range(2):  # as two runs at the same time do: neither sees the other's rows
        attributes.append_to_dictionary(jobs.feeds(spark, small_root), str(tmp_path / "other"))
        spark.read.parquet(str(tmp_path / "other")).write.mode("append").parquet(path)
    names = [r.attribute_ref for r in attributes.read_dictionary(spark, path).collect()]
    assert len(names) == len(set(names)) > 10 and spark.read.parquet(path).count() == 2 * len(names)


def test_expired_versions_are_listed(spark, tmp_path):
    written = [catalog.replace_owned(spark.range(n), str(tmp_path)) for n in range(4)]
    assert [r.version for r in catalog.expired_versions(spark, str(tmp_path), keep=2).collect()] == written[:2]
