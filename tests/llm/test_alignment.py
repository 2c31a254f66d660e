"""Alignment of two tokenizers against a plain version over the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from idweave.llm import alignment
from idweave.llm.tokens import printable_bytes

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def plain_groups(text, first, second):
    """Groups as two lists of ids each; none if a side spells something else."""
    if not text:
        return []
    letters = printable_bytes()
    names = {i: t for t, i in first.get_vocab().items()}
    a = [(i, bytes(letters[c] for c in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    groups, own, ends = [], ([], []), [0, 0]
    rest = [list(reversed(a)), list(reversed(b))]
    while rest[0] or rest[1]:
        side = 0 if ends[0] <= ends[1] and rest[0] else 1
        i, token = rest[side].pop()
        own[side].append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def expected(texts, paths):
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    groups = [plain_groups(t, first, second) for t in texts]
    links = [[(i, j) for a, b in own for i in a for j in b] for own in groups]
    docs = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    for k, own in enumerate(groups):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        yield (k, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[k]),
               sum(docs[p] == most[p[0]] for p in links[k]), sum(docs[p] for p in links[k]),
               hashlib.sha256(written.encode()).hexdigest() if own else "", written)


def test_alignment_equals_a_plain_version(docs_of, paths):
    """The texts are random mixtures made up for the test."""
    draw = random.Random(12)
    parts = [" ", " ", " ", "\n", "\t", "the", " and", "tokenization", "Straße", "漢字", "🙂", "1234", "'s", "<s>", "<|endoftext|>",
             "\r\n", "  ", ".", "--", "　", "\x1c", "é"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "   ", "a▁b", "=" * 5000, "".join(draw.choice("abcdefgh") for _ in range(9000)), "same text", "same text"]
    docs = docs_of([(t, "en", "s") for t in texts]).repartition(3)
    got = alignment.align_tokenizers(docs, *paths, with_groups=True).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == list(expected(texts, paths))


def test_links_in_small_blocks_are_the_same():
    import numpy as np
    draw = np.random.default_rng(3)
    a, b = draw.integers(0, 9, 200), draw.integers(0, 9, 150)
    a_group, b_group = np.sort(draw.integers(0, 12, 200)), np.sort(draw.integers(0, 12, 150))
    whole, blocks = Counter(), Counter()
    for most, found in ((1 << 22, whole), (7, blocks)):
        for group, pair, count in alignment.links_of(a, a_group, b, b_group, most):
            for g, p, n in zip(group.tolist(), pair.tolist(), count.tolist(), strict=True):
                found[g, p] += n
    plain = Counter((g, (i << alignment.ID_BITS) + j) for i, g in zip(a.tolist(), a_group.tolist()) for j, h in zip(b.tolist(), b_group.tolist()) if g == h)
    assert whole == blocks == plain


def test_odd_rows(odd_docs, spark, paths):
    assert alignment.align_tokenizers(odd_docs, *paths).count() == 9
    assert alignment.align_tokenizers(odd_docs.limit(0), *paths).count() == 0
    broken = spark.sql("SELECT 1L AS doc_id, cast(X'61FF20' AS string) AS text")
    assert alignment.align_tokenizers(broken, *paths).first().n_a == 0
