"""Operators over the whole corpus, against brute-force versions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from idweave.llm import lines, mixing, simhash, vectors


def plain_targets(sizes: dict, weights: dict, most: float) -> dict:
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in sizes if s not in capped and weights[s] * left / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else weights[s] * left / free for s in sizes}
        capped |= over


def test_mix_reaches_its_targets(docs_of):
    draw = random.Random(1)
    rows = [("w " * draw.choice([1, 5, 40, 300]), "en", draw.choice(["a", "b", "c", "d"] + ["hot"] * 8 + [None])) for _ in range(1500)]
    docs = docs_of(rows)
    mix = mixing.mix_sources(docs, F.col("place") % 3 + 1).toPandas()
    again = mixing.mix_sources(docs.repartition(5), F.col("place") % 3 + 1).toPandas()
    assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies))
    sizes = Counter()
    for text, _, source in rows:
        sizes[source] += len(text.split())
    order = sorted((s for s in sizes if s), key=str) + [None]
    targets = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    assert len(mix) == len(rows) and mix.copies.between(0, 3).all()
    for source, part in mix.groupby(mix.source.fillna("null")):
        target = targets[None if source == "null" else source]
        assert part.target.iloc[0] == pytest.approx(target)
        assert abs((part.copies * part["size"]).sum() - target) <= 151
    repeated = mixing.repeat_documents(docs, mixing.mix_sources(docs, F.col("place") % 3 + 1))
    assert repeated.count() == mix.copies.sum() and repeated.columns == docs.columns


def plain_simhash(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs_of):
    draw = random.Random(2)
    base = [[f"w{draw.randint(0, 999)}" for _ in range(150)] for _ in range(12)]
    texts = [""]
    for words in base:
        for _ in range(draw.choice([1, 3, 30])):
            own = list(words)
            own[draw.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    docs = docs_of([(t, "en", "s") for t in texts] + [("w1", "en", "s"), (None, None, None)])
    prints = [plain_simhash(t) for t in texts + ["w1", ""]]
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(root)


def test_links_of_shards_connect_like_all_pairs():
    draw = np.random.default_rng(3)
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 63, 50).astype(np.uint64),
                                       np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 30, 80).astype(np.uint64)) ^ np.uint64(1 << 40)]))
    links = list(simhash.spanning_links(prints, 4))
    near = {int(p) for p in prints if (int(p) ^ int(prints[prints < 1 << 45][0])).bit_count() <= 4}
    assert len(links) == len(near) - 1 and {x for link in links for x in link} == near


def test_near_fingerprints_share_a_shard():
    draw = random.Random(8)
    for reach in range(8):
        masks = simhash.shared_bits(reach)
        for _ in range(300):
            apart = sum(1 << bit for bit in draw.sample(range(64), reach))
            assert any(apart & mask == 0 for mask in masks)


def test_vantage_points_lose_no_link():
    """Clusters of different spread around far and near centres, against all pairs."""
    draw = np.random.default_rng(11)
    centres = draw.integers(0, 1 << 63, 12).astype(np.uint64)
    def flipped(n, bits):
        return np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 63, (n, bits)).astype(np.uint64), axis=1)
    prints = np.unique(np.concatenate([c ^ flipped(70, bits) for c, bits in zip(centres, [1, 2, 3, 4, 5, 6] * 2, strict=True)]))
    def groups(links):
        root = {int(p): int(p) for p in prints}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            a, b = sorted((top(int(a)), top(int(b))))
            root[b] = a
        return {x: top(x) for x in root}
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    links = list(simhash.vantage_links(prints, 4))
    assert groups(links) == groups(prints[near])


def test_repeated_passages_go_and_the_rest_stays(docs_of):
    draw = random.Random(4)
    def sentence():
        return " ".join(f"v{draw.randint(0, 99999)}" for _ in range(8)) + "."
    passage = " ".join(sentence() for _ in range(9))
    own = [[sentence() for _ in range(6)] for _ in range(8)]
    texts = ["\n".join(s[:3]) + "\n" + passage + " " + "\n".join(s[3:]) for s in own] + ["\n".join(own[0][:2]) + "\nshort line.\nshort line.", "", None]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of([(t, "en", "s") for t in texts])).collect()}
    assert kept[0] == texts[0] and kept[9] == "" and kept[10] is None
    for i in range(1, 8):
        assert kept[i] == "\n".join(own[i][:3]) + "\n" + "\n".join(own[i][3:])


def test_single_repeated_sentence_goes_whatever_stands_around_it(docs_of):
    shared = " ".join(f"s{k}" for k in range(60)) + "."
    around = [[" ".join(f"d{i}x{side}y{k}" for k in range(20)) + "." for side in range(2)] for i in range(12)]
    docs = docs_of([(f"{before}\n{shared}\n{after}", "en", "s") for before, after in around])
    kept = [r.text for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert kept == [f"{around[0][0]}\n{shared}\n{around[0][1]}", *(f"{before}\n{after}" for before, after in around[1:])]


def test_passages_go_exactly_as_far_as_texts_agree(docs_of):
    """Against a comparison of all passages of 16 words, on texts that share pieces cut anywhere."""
    draw = random.Random(9)
    pool = [f"p{k}" for k in range(400)]
    texts = [["na"] * 50, [f"q{k % 5}" for k in range(70)]]
    for i in range(40):
        words = []
        for part in range(4):
            low = draw.randint(0, 380)
            words += pool[low:low + draw.randint(5, 60)] + [f"own{i}x{part}y{k}" for k in range(draw.randint(0, 9))]
        texts.append(words)
    texts += [texts[5], pool[:9], pool[:9], texts[5], texts[0]]
    first, expected = {}, []
    for i, words in enumerate(texts):
        gone = set()
        for at in range(len(words) - 15):
            text, place = first.setdefault(tuple(words[at:at + 16]), (i, at))
            if text != i or at >= place + 16:
                gone.update(range(at, at + 16))
        expected.append([w for at, w in enumerate(words) if at not in gone])
    docs = docs_of([("".join(w + " \n\t"[len(w) % 3] for w in words), "en", "s") for words in texts])
    assert [r.text.split() for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == expected


def test_tables_and_text_without_spaces_are_measured_in_full(docs_of):
    """The rows and characters are made up for the test."""
    draw = random.Random(10)
    table = "\n".join("\t".join(f"c{row}x{k}" for k in range(6)) for row in range(10))
    signs = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(60))
    own = ["".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(20)) for _ in range(4)]
    packed = ",".join(f'"k{k}":{k * k}' for k in range(40))
    rows = ";".join(f"{k}={k * 7919}" for k in range(60))
    address = "https://example.org/" + "a-long-path/" * 5
    pairs = [(f"one\n{table}\ntwo", f"three\n{table}\nfour", "three\nfour"),
             (own[0] + signs + own[1], own[2] + signs + own[3], own[2] + own[3]),
             (f"first {packed} last", f"other {packed} end", "other end"),
             (f"a {rows} " + "last words " * 9, f"b {rows} " + "ending here " * 9, "b " + "ending here " * 9),
             (f"see {address} now", f"read {address} then", f"read {address} then")]
    kept = [r.text for r in lines.drop_repeated_lines(docs_of([(t, "en", "s") for a, b, _ in pairs for t in (a, b)])).orderBy("doc_id").collect()]
    assert kept == [t for first, _, rest in pairs for t in (first, rest)]


def test_addresses_stay_whole(docs_of):
    """The shop and its addresses are made up for the test."""
    shop = "https://shop.example.org/" + "catalogue/garden-and-outdoor/" * 5
    texts = [f"buy {shop}item-1001 today", f"buy {shop}item-2002 now", f"see {shop}item-2002 now"]
    kept = lines.drop_repeated_lines(docs_of([(t, "en", "s") for t in texts])).orderBy("doc_id").collect()
    assert [r.text for r in kept] == texts


def test_short_repeated_lines_go_on_request(docs_of):
    texts = ["first text here\nAll rights reserved by the owner\nend", "second one\nAll rights reserved by the owner\nmore"]
    docs = docs_of([(t, "en", "s") for t in texts])
    assert [r.text for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == texts
    kept = lines.drop_repeated_lines(docs, words=6).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [texts[0], "second one\nmore"]


def test_texts_are_searched_once_and_compared_once(docs_of, spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [f"start{i} {passage} end{i}" for i in range(10)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        reads.add(1)
        return text

    docs = docs_of([(t, "en", "s") for t in texts]).withColumn("text", noted.asNondeterministic()("text"))
    lines.repeated_passages(docs)
    # Twice to tell whole copies, once each for first ids, to search and to compare.
    assert reads.value == 5 * len(texts)


def test_run_hashes_tell_runs_apart():
    words = [" ".join(f"u{i * 20 + k}" for k in range(20)) for i in range(3000)]
    _, run, *_ = lines.run_fingerprints(["\n".join(words).encode()])
    assert len(set(run.tolist())) == len(run) > 1000


def test_nearest_vectors_recall(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(9000, None), (9050, [0.0] * 24), (9100, [float("nan")] * 24), (9150, [1.0]), (9200, rows[7][1]), (9250, [None] * 24)]
    got = defaultdict(list)
    for r in vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                     F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    ids = np.array([*range(1500), 9200])
    unit = np.concatenate([data, data[7:8]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    assert set(got) == set(range(0, 1500, 50)) | {9200}
    for query, found in got.items():
        cosine = unit @ unit[np.flatnonzero(ids == query)[0]]
        best = [int(i) for i in ids[np.lexsort((ids, -cosine))] if i != query][:5]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 5 and [s for _, s in found] == sorted((s for _, s in found), reverse=True)
    assert hits / (5 * len(got)) >= 0.9 and got[9200][0] == (7, pytest.approx(1.0))


def test_odd_rows_and_empty_tables(odd_docs, spark):
    assert lines.drop_repeated_lines(odd_docs).count() == 9
    assert mixing.mix_sources(odd_docs, F.lit(1)).count() == 9
    assert simhash.near_duplicates(odd_docs).count() == 9
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    nothing = odd_docs.limit(0)
    assert lines.drop_repeated_lines(nothing).count() == mixing.mix_sources(nothing, F.lit(1)).count() == 0
    assert simhash.near_duplicates(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vectors.nearest_vectors(empty, F.lit(True)).count() == 0
