"""Stream restarts, connected components and late arrivals against whole-table versions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from paths import data_dir
from idweave import jobs
from idweave.operators import components
from idweave.plans import records
from idweave.session import prepare
from idweave.streaming import records as streams


def _land_in_batches(spark, root, folder, parts=4):
    """Split the landed records into files by landing time, as a landing process would write them."""
    raw = spark.read.parquet(f"{root}/datastore_records.parquet")
    bounds = raw.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = raw
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.write.parquet(f"{folder}/landing/part={i}")
    return raw


def test_ingest_survives_stop_and_restart(spark):
    prepare(spark)
    root = data_dir("0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _land_in_batches(spark, root, folder)
    target, checkpoint = f"{folder}/table", f"{folder}/checkpoint"
    # First run stops after two files; the restart resumes from the checkpoint.
    stream = streams.record_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
    q = streams.start_ingest(stream, target, checkpoint, available_now=False)
    while len(q.recentProgress) < 2:
        q.awaitTermination(1)
    q.stop()
    for _ in range(2):
        stream = streams.record_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
        streams.start_ingest(stream, target, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in streams.ingested(spark, target).collect())
    want = {}
    for r in raw.collect():
        want[r.seq] = (r.seq, r.id or "", r.type or "", bool(r.tombstoned), r.landed_at)
    assert got == sorted(want.values())


def test_streamed_state_equals_batch(spark):
    root = data_dir("0.001")
    state = {r.id: (r.last_seq, r.deleted, r.records) for r in jobs.streamed_account_state(spark, root).collect()}
    recs = {}
    for r in bf.rows(spark, root, "datastore_records"):
        if (r["type"] or "").startswith("principal.account") and r["id"]:
            recs.setdefault(r["id"], {})[r["seq"]] = bool(r["tombstoned"])
    want = {i: (max(s), s[max(s)], len(s)) for i, s in recs.items()}
    assert state == want
    groups = {r.group_ref: (r.members, r.last_seq) for r in jobs.streamed_group_membership(spark, root).collect()}
    pair_state = {}
    for r in bf.rows(spark, root, "datastore_records"):
        if (r["type"] or "").startswith("edge.membership") and r["from"] and r["to"]:
            key = (r["from"], r["to"])
            if key not in pair_state or r["seq"] > pair_state[key][0]:
                pair_state[key] = (r["seq"], bool(r["tombstoned"]))
    want = {}
    for (g, _), (seq, tomb) in pair_state.items():
        if not tomb:
            n, last = want.get(g, (0, -1))
            want[g] = (n + 1, max(last, seq))
    assert groups == want


def test_components_against_union_find(spark):
    # Made-up graph: a chain, a star on one key, and isolated items.
    items = [f"a{i:02d}" for i in range(30)]
    links = [(f"a{i:02d}", f"k{i}") for i in range(10)] + [(f"a{i + 1:02d}", f"k{i}") for i in range(10)]
    links += [(f"a{i:02d}", "hub") for i in range(15, 25)]
    df_items = spark.createDataFrame([(i,) for i in items], "item string")
    df_links = spark.createDataFrame(links, "item string, key string")
    got = {r.item: r.component for r in components.components(df_items, df_links).collect()}
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for item, key in links:
        by_key.setdefault(key, []).append(item)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for i in items:
        comp.setdefault(find(i), []).append(i)
    want = {i: min(members) for members in comp.values() for i in members}
    assert got == want


@pytest.mark.parametrize("sf,width", [("0.01", 1_000_000), ("0.01", 300), ("odd", 50)])
def test_late_arrivals(spark, sf, width):
    root = data_dir(sf) if sf != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r.seq: r.lag_seconds
           for r in records.late_arrivals(jobs.feeds(spark, root), width=width).collect()}
    recs = {}
    for r in bf.rows(spark, root, "datastore_records"):
        recs[r["seq"]] = r["landed_at"]
    seqs = sorted(recs)
    want, suffix_min = {}, None
    for s in reversed(seqs):
        if suffix_min is not None and (recs[s] - suffix_min).total_seconds() > 86400:
            want[s] = int((recs[s] - suffix_min).total_seconds() // 1)
        suffix_min = recs[s] if suffix_min is None else min(suffix_min, recs[s])
    assert got == want


def test_ingest_reads_a_table_stored_as_part_files(spark, part_files):
    assert jobs.incremental_datastore_ingest(spark, part_files).count() == spark.read.parquet(
        f"{part_files}/datastore_records.parquet").select("seq").distinct().count()


def test_account_state_reads_a_table_stored_as_part_files(spark, part_files, small_root):
    state = {tuple(r) for r in jobs.streamed_account_state(spark, part_files).collect()}
    assert state and state == {tuple(r) for r in jobs.streamed_account_state(spark, small_root).collect()}


def test_group_membership_reads_a_table_stored_as_part_files(spark, part_files, small_root):
    groups = {tuple(r) for r in jobs.streamed_group_membership(spark, part_files).collect()}
    assert groups and groups == {tuple(r) for r in jobs.streamed_group_membership(spark, small_root).collect()}
