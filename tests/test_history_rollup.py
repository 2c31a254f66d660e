"""Attribute write history, the per-person account rollup and membership changes against plain-Python versions."""

import datetime as dt
import os

import pytest

import bruteforce as bf
from paths import data_dir
from idweave import jobs
from idweave.functions import vocab
from idweave.plans import edges


def roots():
    out = [data_dir("0.01")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(params=roots(), ids=lambda p: os.path.basename(p))
def root(request):
    return request.param


def test_history_replays_to_merged_attributes(spark, root):
    last = {}
    for r in jobs.account_extension_history(spark, root).collect():
        order = (0, r.page_num, r.pos) if r.source == "grid" else (1, r.seq, 0)
        key = (r.account_ref, r.attribute_ref)
        if key not in last or order > last[key][0]:
            last[key] = (order, r.value)
    merged = {(r.account_ref, r.attribute_ref): r.value for r in jobs.account_attributes_long(spark, root).collect()}
    assert {k: v for k, (_, v) in last.items()} == merged


def _membership_state(recs, until):
    deciding = {}
    for r in recs:
        if until is None or r["landed_at"] <= until:
            key = (r["from"], r["to"])
            if key not in deciding or r["seq"] > deciding[key]["seq"]:
                deciding[key] = r
    return deciding


def _changes(spark, root, since):
    recs = {}
    for r in bf.rows(spark, root, "datastore_records"):
        if (r["type"] or "").startswith(vocab.MEMBERSHIP_EDGE_PREFIX) and r["from"] and r["to"]:
            recs[r["seq"]] = r
    recs = list(recs.values())
    end, before = _membership_state(recs, None), _membership_state(recs, since)
    out = set()
    for key, r in end.items():
        now = not r["tombstoned"]
        then = key in before and not before[key]["tombstoned"]
        if now != then:
            out.add((*key, "added" if now else "removed", r["seq"], r["landed_at"]))
    return out, sorted(r["landed_at"] for r in recs)


def test_membership_changes(spark, root):
    _, times = _changes(spark, root, None)
    for since in (times[0] - dt.timedelta(seconds=1), times[len(times) // 2], times[-1]):
        want, _ = _changes(spark, root, since)
        got = {tuple(r) for r in edges.membership_changes(jobs.feeds(spark, root), since).collect()}
        assert got == want
    assert not _changes(spark, root, times[-1])[0]
