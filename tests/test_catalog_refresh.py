"""Catalog refresh against the builders, dictionary appends and extension sharding."""

import os
import tempfile

from paths import data_dir
from idweave.plans import catalog
from idweave.sources.tables import Feeds


def _rows(df):
    return sorted(repr(r) for r in df.collect())


def test_full_refresh_matches_builders(spark):
    root = data_dir("0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r.table_name: r.rows for r in catalog.full_catalog_refresh(Feeds(spark, root), folder).collect()}
    assert set(written) == set(catalog.DECLARED_COLUMNS)
    for tables in catalog.PIPELINES.values():
        for table, build in tables.items():
            want = build(Feeds(spark, root))
            got = catalog.read_owned(spark, f"{folder}/{table}")
            assert got.columns == want.columns == catalog.DECLARED_COLUMNS[table]
            assert _rows(got) == _rows(want), table
            assert written[table] == len(_rows(want))
    leftovers = os.path.join(folder, "_refresh")
    assert not os.path.isdir(leftovers) or os.listdir(leftovers) == []


def test_append_to_dictionary_adds_each_name_once(spark):
    from idweave.plans import attributes
    root = data_dir("0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "attribute_dictionary")
    feeds = Feeds(spark, root)
    feeds.attribute_dictionary.write.parquet(path)
    before = _rows(spark.read.parquet(path))
    added = attributes.append_to_dictionary(feeds, path)
    names = {r.name for r in attributes.attribute_names(feeds).collect()}
    known = {r.attribute_ref for r in feeds.attribute_dictionary.collect()}
    assert {r.attribute_ref for r in added.collect()} == names - known
    after = spark.read.parquet(path)
    assert after.count() == len(before) + len(names - known)
    assert _rows(after.where(after.attribute_ref.isin(list(known)))) == before
    assert attributes.append_to_dictionary(feeds, path).count() == 0
    assert spark.read.parquet(path).count() == after.count()


def test_shard_extensions_repacks_in_order(spark):
    from idweave import jobs
    root = data_dir("0.001")
    ext = jobs.account_extensions(spark, root)
    limit = 300
    original = {r.account_ref: r for r in ext.collect()}
    shards = {}
    for r in catalog.shard_extensions(ext, "account_ref", max_bytes=limit).collect():
        shards.setdefault(r.account_ref, []).append(r)
    assert set(shards) == set(original)
    for ref, parts in shards.items():
        parts.sort(key=lambda p: p.shard)
        assert [p.shard for p in parts] == list(range(parts[0].shards))
        entries = [e for p in parts for e in p.attributes]
        assert entries == list(original[ref].attributes or [])
        for p in parts:
            assert len(p.attributes) == 1 or sum(len((e.ref + e.name + e.value).encode()) for e in p.attributes) <= limit
        assert parts[0].classifications == original[ref].classifications
        assert all(p.classifications is None for p in parts[1:])
