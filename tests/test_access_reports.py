"""Access, ownership and version reports against plain-Python versions over the landed tables."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from paths import data_dir
from idweave import jobs
from idweave.functions import vocab
from idweave.plans import attributes, ownership
from idweave.sources.tables import GRID_SCHEMA, Feeds


def roots():
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return [data_dir("0.001")] + ([odd] if os.path.isdir(odd) else [])


@pytest.fixture(params=roots(), ids=os.path.basename)
def root(request):
    return request.param


def got(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def held(spark, root):
    return ({("group", e, a) for e, a in bf.pairs(spark, root, vocab.MEMBERSHIP_EDGE_PREFIX)}
            | {("role", e, a) for e, a in bf.pairs(spark, root, vocab.ROLE_EDGE_PREFIX)})


def plain_redundant(pairs):
    members = defaultdict(set)
    for g, a in pairs:
        members[g].add(a)
    out = set()
    for g, own in members.items():
        covering = [b for b in members if b != g and own <= members[b]]
        if covering:
            best = min(covering, key=lambda b: (len(members[b]), b.encode()))
            out.add((g, len(own), len(covering), best, len(members[best]) - len(own)))
    return out


def test_redundant_groups(spark, root):
    assert got(jobs.redundant_groups(spark, root)) == plain_redundant(bf.pairs(spark, root, vocab.MEMBERSHIP_EDGE_PREFIX))


def one_edit(a, b):
    """0 for equal names, 1 for names one edit apart, else 2."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return 2
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return 1 if short[at + (len(short) == len(long)):] == long[at + 1:] else 2


def plain_exposure(breached, own):
    accounts_of = defaultdict(set)
    for a, people in own.items():
        for p in people:
            accounts_of[p].add(a)
    out, reached, hops = {}, {a: a for a in breached}, 0
    while reached:
        out |= {a: (hops, near) for a, near in reached.items()}
        hops, after = hops + 1, {}
        for a, near in reached.items():
            for other in {o for p in own.get(a, ()) for o in accounts_of[p]} - out.keys():
                after[other] = min(near, after.get(other, near), key=str.encode)
        reached = after
    return {(a, *rest) for a, rest in out.items()}


def test_breach_exposure_along_a_chain(spark):
    def grid(*rows):
        return spark.createDataFrame([(1, i, 9, None, row) for i, row in enumerate(rows)], GRID_SCHEMA).withColumn("landed_at", F.current_timestamp())
    people = [f'{{"Account Id": "a{i + k}", "Identity Id": "p{i}"}}' for i in range(7) for k in (0, 1)]
    feeds = Feeds(spark, account_grid=grid(*[f'{{"Id": "a{i}", "{vocab.BREACH_COLUMN}": "{"1" if i in (0, 6) else ""}"}}' for i in range(8)]),
                  owner_account_grid=grid(*people))
    want = {(f"a{i}", min(i, abs(6 - i)), "a0" if i <= 3 else "a6") for i in range(8)}
    assert got(ownership.breach_exposure(feeds)) == want


def test_distinct_accounts_are_near_the_exact_count(spark, root):
    ids = defaultdict(list)
    for r in bf.live_records(spark, root, vocab.ACCOUNT_RECORD_PREFIX):
        ids[r["dataSourceId"] or ""].append(r["id"])
    found = {r.datasource_id or "": r for r in jobs.distinct_accounts_approx(spark, root).collect()}
    assert {d: r.records for d, r in found.items()} == {d: len(own) for d, own in ids.items()}
    assert all(abs(found[d].accounts - len(set(own))) <= 0.05 * len(set(own)) for d, own in ids.items())


def test_datasource_entities(spark, root):
    records = {r["seq"]: r for r in bf.rows(spark, root, "datastore_records")}.values()
    count = Counter(r["dataSourceId"] for r in records if r["dataSourceId"])
    busiest = min(count, key=lambda d: (-count[d], d.encode()))
    for given, prefix, wanted in ((None, "principal.account", busiest), ("", "group", None), (busiest, "group", busiest)):
        want = {(r["seq"], r["id"], r["dataSourceId"] or "", r["type"], r["entity"]) for r in records
                if r["type"].startswith(prefix) and not r["tombstoned"] and (wanted is None or r["dataSourceId"] == wanted)}
        assert got(jobs.datasource_entities(spark, root, prefix, given)) == want


def test_breach_joins_keep_off_the_driver(spark, small_root, plans):
    jobs.breach_exposure(spark, small_root)
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
