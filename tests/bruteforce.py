"""Whole-job statements of the rules in plain Python, for comparison with the Spark jobs."""

from __future__ import annotations

import datetime as dt


def rows(spark, root, table):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{table}.parquet").collect()]


def latest(elements, ref_of):
    out = {}
    for p, q, obj in elements:
        ref = ref_of(obj)
        if ref:
            out[ref] = (p, q, obj)
    return out


def ts(ms):
    if ms is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def live_records(spark, root, prefix):
    seen = {}
    for r in rows(spark, root, "datastore_records"):
        if (r["type"] or "").startswith(prefix) and not r["tombstoned"] and r["id"]:
            seen[r["seq"]] = r
    return [seen[s] for s in sorted(seen)]


def pairs(spark, root, prefix):
    out = set()
    for r in rows(spark, root, "datastore_records"):
        if (r["type"] or "").startswith(prefix) and not r["tombstoned"] and r["from"] and r["to"]:
            out.add((r["from"], r["to"]))
    return out
