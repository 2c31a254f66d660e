"""Documents with similar shingles against a comparison of all pairs."""

import random

from idweave.llm import jaccard


def plain_components(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_components_equal_all_pairs(docs_of):
    """Chains and clusters of edited texts around the threshold, with a passage that many others share."""
    draw = random.Random(13)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c D e", "a b c d e f"]
    for base in range(25):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([6, 12, 40, 120, 300]))]
        if base % 3 == 0:
            words[3:3] = passage
        for _ in range(draw.choice([1, 2, 5, 12])):
            texts.append(" ".join(words))
            own = list(words)
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                own[draw.randrange(len(own))] = f"n{draw.randint(0, 10**6)}"
            texts.append(" ".join(own))
            words = own if draw.random() < 0.5 else words
    draw.shuffle(texts)
    got = jaccard.similar_documents(docs_of([(t, "en", "s") for t in texts]).repartition(3)).orderBy("doc_id").collect()
    expected = plain_components(texts)
    assert len({c for *_, c in expected}) < len(texts) - 50
    assert [tuple(r) for r in got] == expected


def test_odd_rows(odd_docs):
    found = jaccard.similar_documents(odd_docs)
    assert found.count() == 9
    assert {(r.doc_id, r.component_id) for r in found.collect() if r.doc_id in (3, 4)} == {(3, 3), (4, 3)}
    assert jaccard.similar_documents(odd_docs.limit(0)).count() == 0
