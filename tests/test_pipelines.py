"""Typed tables, links and extensions against plain-Python versions of the same rules."""

import os

import pytest

import bruteforce as bf
from paths import data_dir
from idweave import jobs


def roots():
    out = [data_dir("0.001")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(params=roots(), ids=lambda p: os.path.basename(p))
def root(request):
    return request.param


def test_edges(spark, root):
    got = {(r.group_ref, r.account_ref) for r in jobs.group_members(spark, root).collect()}
    assert got == bf.pairs(spark, root, "edge.membership")
    got = {(r.role_ref, r.account_ref) for r in jobs.account_roles(spark, root).collect()}
    assert got == bf.pairs(spark, root, "edge.role")


def _ext(rows, with_signals):
    out = {}
    for r in rows:
        attrs = [(a.name, a.value) for a in r.attributes]
        assert all(a.ref == a.name for a in r.attributes)
        if with_signals:
            cls = [(c.ref, c.name) for c in r.classifications] if r.classifications is not None else None
            risk = ([(k.ref, k.weight) for k in r.risk_factors] if r.risk_factors is not None else None)
            out[r[0]] = (attrs, cls, risk)
        else:
            out[r[0]] = (attrs, None, None)
    return out


def test_account_attributes_long_matches_extensions(spark, root):
    ext = {r.account_ref: {a.name: a.value for a in r.attributes}
           for r in jobs.account_extensions(spark, root).collect()}
    long = {}
    for r in jobs.account_attributes_long(spark, root).collect():
        long.setdefault(r.account_ref, {})[r.attribute_ref] = r.value
    assert long == {k: v for k, v in ext.items() if v}
