"""Access history, role mining, matched persons and shared risk against plain versions."""

import datetime as dt
import itertools
import json
import random
from collections import defaultdict

import numpy as np
import pytest

import bruteforce as bf
from idweave import jobs
from idweave.functions import vocab
from idweave.plans import history, person_matching, role_mining
from idweave.sources.tables import DATASTORE_SCHEMA, GRID_SCHEMA, Feeds
from test_access_reports import held, root  # noqa: F401


def edge_rows(spark, root):
    for r in {r["seq"]: r for r in bf.rows(spark, root, "datastore_records")}.values():
        for kind, prefix in (("group", vocab.MEMBERSHIP_EDGE_PREFIX), ("role", vocab.ROLE_EDGE_PREFIX)):
            if (r["type"] or "").startswith(prefix) and r["from"] and r["to"]:
                yield (kind, r["from"], r["to"]), r["landed_at"], r["seq"], not r["tombstoned"]


def plain_spans(edges):
    """Replay the records of each holding in landing order."""
    by_key, out = defaultdict(lambda: defaultdict(list)), set()
    for key, at, seq, live in edges:
        by_key[key][at].append((seq, live))
    for key, moments in by_key.items():
        best, since = (-1, False), None
        for at in sorted(moments):
            best = max([best, *moments[at]])
            if best[1] and since is None:
                since = at
            elif not best[1] and since is not None:
                out.add((*key, since, at))
                since = None
        if since is not None:
            out.add((*key, since, None))
    return out


def test_access_history(spark, root, tmp_path):
    expected = plain_spans(edge_rows(spark, root))
    got = [tuple(r) for r in jobs.access_history(spark, root, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    times = sorted({at for *_, since, until in expected for at in (since, until) if at})
    for at in (times[0], times[len(times) // 2], times[-1] + dt.timedelta(days=1)):
        now = {tuple(r)[:3] for r in jobs.access_as_of(spark, str(tmp_path), at).collect()}
        assert now == {row[:3] for row in expected if row[3] <= at and (row[4] is None or row[4] > at)}


def edges_table(spark, edges):
    start = dt.datetime(2025, 1, 1)
    rows = [(seq, "", e, a, "", "edge.membership", None, dead, start + dt.timedelta(hours=hour)) for seq, e, a, dead, hour in edges]
    return Feeds(spark, datastore_records=spark.createDataFrame(rows, DATASTORE_SCHEMA))


def test_history_of_changing_and_late_records(spark):
    draw = random.Random(4)
    edges = [(seq, "g", draw.choice(["a", "a", "b"]), draw.choice([True, False, None]), draw.randint(0, 300)) for seq in draw.sample(range(10**6), 400)]
    start = dt.datetime(2025, 1, 1)
    plain = plain_spans((("group", e, a), start + dt.timedelta(hours=hour), seq, not dead) for seq, e, a, dead, hour in edges)
    assert {tuple(r) for r in history.access_history(edges_table(spark, edges + edges[:50])).collect()} == plain
    assert history.access_history(edges_table(spark, [])).count() == 0


def plain_bundles(pairs, least):
    """Closed sets as intersections of what accounts hold, taken until nothing new comes."""
    items = defaultdict(set)
    for item, account in pairs:
        items[account].add(item)
    closed = {frozenset(v) for v in items.values()}
    while True:
        more = {a & b for a, b in itertools.combinations(closed, 2)} - closed
        if not more:
            break
        closed |= more
    counted = {tuple(sorted(c)): sum(c <= v for v in items.values()) for c in closed if len(c) > 1}
    return {(c, n, n * len(c)) for c, n in counted.items() if n >= least}


def test_role_mining_on_the_landed_tables(spark, root):
    pairs = {(f"{kind}:{e}", a) for kind, e, a in held(spark, root)}
    got = [(tuple(r.entitlements), r.accounts, r.assignments) for r in jobs.role_mining(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_bundles(pairs, 2)


@pytest.mark.parametrize("everyone", [0, 2])
def test_role_mining_of_dense_holdings(spark, everyone):
    draw = random.Random(everyone)
    pairs = {(f"e{item}", f"a{account}") for account in range(25) for item in range(9) if item < everyone or draw.random() < 0.45}
    found = role_mining.closed_sets(spark.createDataFrame(sorted(pairs), "item string, account string"), 3)
    got = [(tuple(r["items"]), r.accounts, r.accounts * len(r["items"])) for r in found.where("size(items) > 1").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_bundles(pairs, 3) and len(got) > 20


def owner_feed(spark, people):
    now = dt.datetime(2025, 1, 1)
    return Feeds(spark, owner_grid=spark.createDataFrame([(1, i, 0, now, json.dumps(p)) for i, p in enumerate(people)], GRID_SCHEMA))


def with_error(draw, name):
    at = draw.randrange(1, len(name) - 1)
    if name[at] == " " or name[at + 1] == " ":
        at = 1
    return draw.choice([name[:at] + name[at + 1:], name[:at] + "x" + name[at:], name[:at] + "x" + name[at + 1:],
                        name[:at] + name[at + 1] + name[at] + name[at + 2:]])


def test_copied_persons_are_matched(spark):
    """Names and addresses are made up for the test."""
    draw = random.Random(8)
    parts = ["mor", "zu", "sel", "dar", "mi", "ren", "nor", "ve", "lo", "el", "to", "fen", "qu", "ar"]

    def word():
        return "".join(draw.choice(parts) for _ in range(draw.randint(2, 3))).capitalize()

    people = []
    for i in range(1500):
        name = f"{word()} {word()}"
        people.append({"Identity Id": f"p{i}", "Identity Name": name, "Phone": f"+1-{draw.randint(1000, 9000)}", "Department": draw.choice(["HR", "Legal", "IT", "R&D"])})
        if draw.random() < 0.8:
            people[-1]["Identity Email"] = draw.choice([name.lower().replace(" ", ".") + "@example.org"] * 9 + ["desk@example.org"])
    copied = draw.sample([p for p in people if "Identity Email" in p], 75)
    copies = [{**p, "Identity Id": f"copy-{p['Identity Id']}", "Identity Name": with_error(draw, p["Identity Name"])} for p in copied]
    for copy in copies:
        del copy["Phone"]
    equal = [{"Id": "same-1", "Identity Name": " Anna  Lind", "Email": "a@example.org"}, {"Id": "same-2", "Identity Name": "anna lind", "Alt Email": "A@example.org "},
             {"Id": "lone", "Identity Name": None}]
    found = {(r.person_a, r.person_b): r.probability for r in person_matching.person_matches(owner_feed(spark, people + copies + equal)).collect()}
    assert all(a < b and 0.5 <= p <= 1 for (a, b), p in found.items()) and ("same-1", "same-2") in found
    assert sum((f"copy-{p['Identity Id']}", p["Identity Id"]) in found for p in copied) >= 0.9 * len(copied)
    by_id = {p.get("Identity Id"): p for p in people + copies}
    touching = [pair for pair in found if any(ref.startswith("copy-") for ref in pair)]
    right = [pair for pair in touching if len({by_id[ref].get("Identity Email") for ref in pair}) == 1]
    assert len(right) >= 0.9 * len(touching)
    assert person_matching.person_matches(owner_feed(spark, equal[:0])).count() == 0
