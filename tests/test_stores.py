"""Stored tables and raw payloads against plain versions."""

import datetime as dt
import json
from collections import defaultdict

import pytest

import bruteforce as bf
from idweave import jobs
from idweave.functions import vocab
from idweave.plans import payloads, stores
from test_access_reports import root  # noqa: F401


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    store = stores.AccountStore(spark, str(tmp_path), buckets=8)
    kind = "account_ref string, name string, application_ref string, enabled boolean, page_num bigint, pos bigint"
    assert len(store.apply(spark.createDataFrame([(f"a{i}", "n", "d", True, 1, i) for i in range(100)], kind), dt.date(2025, 1, 1))) == 8
    changed = store.apply(spark.createDataFrame([("a5", "new", "d", True, 2, 0), ("a6", "old", "d", True, 0, 0)], kind), dt.date(2025, 2, 1))
    rows = {r.account_ref: r for r in store.read().collect()}
    assert len(changed) == 1 and len(rows) == 100
    assert (rows["a5"].name, rows["a5"].added, rows["a5"].changed) == ("new", dt.date(2025, 1, 1), dt.date(2025, 2, 1)) and rows["a6"].name == "n"


def activity(spark, root):
    seen = defaultdict(lambda: defaultdict(list))
    for r in bf.live_records(spark, root, vocab.ACCOUNT_RECORD_PREFIX):
        seen[r["dataSourceId"] or ""][r["landed_at"].date()].append(r["id"])
    return seen


def test_trailing_active_accounts(spark, root, tmp_path):
    expected = {}
    for source, days in activity(spark, root).items():
        day = min(days)
        while day <= max(days):
            ids = [i for k in range(30) for i in days.get(day - dt.timedelta(days=k), [])]
            expected[source, day] = (len(set(ids)), len(ids))
            day += dt.timedelta(days=1)
    got = {(r.datasource_id, r.day): (r.accounts, r.records) for r in jobs.trailing_active_accounts(spark, root, str(tmp_path / "days")).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][1] == expected[k][1] for k in expected)
    assert sum(abs(got[k][0] - expected[k][0]) <= 0.05 * expected[k][0] for k in expected) >= 0.99 * len(expected)
    before = files(tmp_path)
    jobs.trailing_active_accounts(spark, root, str(tmp_path / "days"))
    assert all(files(tmp_path)[p] == at for p, at in before.items())
    whole = {r.datasource_id: r.records for r in stores.active_between(spark.read.parquet(str(tmp_path / "days")), dt.date(2000, 1, 1), dt.date(2100, 1, 1)).collect()}
    assert whole == {source: sum(map(len, days.values())) for source, days in activity(spark, root).items()}


def test_entity_lookup_store(spark, root, tmp_path, capsys):
    current = {}
    for r in sorted(bf.rows(spark, root, "datastore_records"), key=lambda r: r["seq"]):
        if r["id"]:
            current[r["dataSourceId"] or "", r["id"]] = (r["seq"], r["type"], r["entity"], bool(r["tombstoned"]))
    path = str(tmp_path / "entities")
    assert {tuple(r) for r in jobs.entity_lookup_store(spark, root, path).collect()} == {(*k, *v) for k, v in current.items()}
    key = sorted(current)[len(current) // 2]
    found = jobs.stored_entity(spark, path, *key)
    assert [tuple(r) for r in found.collect()] == [(*key, *current[key])] and jobs.stored_entity(spark, path, "none", "x").count() == 0
    found.explain("formatted")
    assert f"EqualTo(id,{key[1]})" in capsys.readouterr().out


def plain_paths(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for key, item in value.items() if isinstance(value, dict) else []:
        yield from plain_paths(item, f"{path}.{key}")
    for item in value if isinstance(value, list) else []:
        yield from plain_paths(item, f"{path}[]")


def test_payload_schema(spark, root):
    seen = {}
    for feed in payloads.PAGE_FEEDS:
        seen |= {(f"{feed}_grid", "", r["page_num"], r["pos"]): r["row_json"] for r in bf.rows(spark, root, f"{feed}_grid")}
    seen |= {("datastore_records", r["type"], r["seq"], 0): r["entity"] for r in bf.rows(spark, root, "datastore_records")}
    types, records, total = defaultdict(set), defaultdict(int), defaultdict(int)
    for (source, kind, *_), text in seen.items():
        try:
            found = set(plain_paths(json.loads(text)))
        except (TypeError, ValueError):
            continue
        total[source, kind] += 1
        for path, json_type in found:
            types[source, kind, path].add(json_type)
        for path in {p for p, _ in found}:
            records[source, kind, path] += 1
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.payload_schema(spark, root).collect()}
    assert got == {k: (sorted(types[k]), n, pytest.approx(n / total[k[:2]])) for k, n in records.items()}


def page(folder, feed, number, text):
    path = folder / f"feed={feed}" / f"page_num={number}"
    path.mkdir(parents=True)
    (path / "page.json").write_text(text)


def test_page_files(spark, tmp_path):
    page(tmp_path, "account", 1, '{"rows": [{"a": 1, "a": {"b": 2.50}}, null, "x", [1],\n 5], "totalCount": 7}')
    page(tmp_path, "group", 12, '{"rows": [{}]}')
    page(tmp_path, "role", 1, '{"totalCount": 3}')
    page(tmp_path, "role", 2, '{"rows": [], "totalCount": 3}')
    rows = {tuple(r)[:5]: json.loads(r.row_json) for r in jobs.page_file_landing(spark, str(tmp_path)).collect()}
    assert rows == {("account", 1, 0, 7, True): {"a": {"b": 2.5}}, ("account", 1, 1, 7, False): None, ("account", 1, 2, 7, False): "x",
                    ("account", 1, 3, 7, False): [1], ("account", 1, 4, 7, False): 5, ("group", 12, 0, 0, True): {}}


@pytest.mark.parametrize("text", ["[1, 2]", '{"rows": [', " ", '"text"'])
def test_malformed_page_files_fail_the_job(spark, tmp_path, text):
    page(tmp_path, "account", 1, text)
    with pytest.raises(Exception, match="not a page of a grid feed"):
        jobs.page_file_landing(spark, str(tmp_path)).collect()
