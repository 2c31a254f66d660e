"""Periodic runs against a plain search of every period."""

import hashlib
import random

from idweave.llm import periodic


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def loops(draw):
    words = []
    while len(words) < draw.choice([0, 5, 30, 80]):
        unit = [str(draw.randint(0, draw.choice([1, 2, 5]))) for _ in range(draw.randint(1, 6))]
        words += unit * draw.choice([1, 1, 2, 4, 5, 7])
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(400):
        texts = [loops(draw) for _ in range(draw.randint(1, 5))]
        assert periodic.find_runs([[w.encode() for w in words] for words in texts]) == [plain_runs(words) for words in texts]


def test_very_long_runs():
    words = [b"first", *[b"a", b"b", b"c"] * 40_000, b"last"]
    assert periodic.find_runs([words, words[1:4]]) == [[(1, 120_000, 3)], []]


def test_summary_and_collapsed_text(docs_of):
    docs = docs_of([("so  a b\ta b a b a b end", "en", "s"), (None, None, None), ("", "en", "s"), ("x x x x x", "en", "s")])
    found = {r.doc_id: r for r in periodic.find_periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0].runs] == [(1, 8, 2)] and found[0].collapsed == "so a b end"
    assert [(found[i].n_words, found[i].runs, found[i].collapsed) for i in (1, 2, 3)] == [(0, [], ""), (0, [], ""), (5, [], "x x x x x")]
    summary = {r.doc_id: r for r in periodic.summarise_runs(docs).collect()}
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "1,8,2\n", "so a b end")}
    assert tuple(summary[0]) == (0, 1, 1, 8, 2, 4000, digest["1,8,2\n"], digest["so a b end"])
    assert tuple(summary[1]) == (1, 0, None, None, None, None, digest[""], digest[""])


def test_odd_rows_and_bytes_that_are_no_text(odd_docs, spark):
    found = periodic.find_periodic_runs(odd_docs)
    assert found.count() == 9 and set(odd_docs.columns) <= set(found.columns)
    assert periodic.find_periodic_runs(odd_docs.limit(0)).count() == 0
    broken = spark.sql("SELECT 1L AS doc_id, cast(X'61FF20' AS string) AS text")
    assert periodic.find_periodic_runs(broken).selectExpr("hex(collapsed) AS h").first().h == "61FF"
