"""Operators that add columns to each text, against plain versions of their rules."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from idweave.llm import language, licenses, quality, secrets, texts, tokens, toxicity
from idweave.llm.automaton import compile_patterns

SPACE = r"[^\x20\x09-\x0D]+"


def test_quality_faults_match_plain_counts():
    draw = random.Random(3)
    parts = ["a", "b", "É", "x#", "\n", " ", "\t", "\x1f", " ", "|", "word"]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 60)))
        words = re.findall(SPACE, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        filled = [line for line in text.split("\n") if re.search(SPACE, line)]
        assert quality.text_faults(text.encode()) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated))


def test_quality_learns_held_out_labels(docs_of, spark):
    draw = random.Random(1)
    good, bad = [f"g{i}" for i in range(40)], [f"b{i}%%" for i in range(40)]
    rows = [(" ".join(draw.choice(good if i % 2 else bad) + str(draw.randint(0, 9)) for _ in range(80)), "en", "s") for i in range(300)]
    docs = docs_of(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in judged]) > 0.95


def test_toxicity_learns_held_out_labels(docs_of, spark):
    """The insults are made up for the test."""
    draw = random.Random(2)
    words, insults = [f"word{i}" for i in range(300)], ["blorp", "snarg"]
    def text(toxic):
        own = [draw.choice(words) for _ in range(60)]
        return " ".join(own[:30] + [draw.choice(insults)] * toxic + own[30:])
    docs = docs_of([(text(i % 2), "en", "s") for i in range(600)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 and (r.score >= 0.3) == r.predicted for r in scored)


def test_toxicity_trains_on_long_texts_in_several_units(docs_of, spark, monkeypatch):
    """Every labelled text has over 5000 words; the insult is made up for the test."""
    monkeypatch.setattr(toxicity, "UNIT", 100)
    draw = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    docs = docs_of([(" ".join(draw.choices(words, k=5100 if i < 300 else 60) + ["blorp"] * (i % 2)), "en", "s") for i in range(360)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored]) > 0.95


def test_toxicity_training_joins_words_instead_of_texts(docs_of, spark, monkeypatch):
    """The insult is made up for the test."""
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (written.append((self._df, path)), write(self, path)))
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    toxicity.fit_toxicity(docs_of([("some words" + " blorp" * (i % 2), "en", "s") for i in range(120)]), labels, epochs=1)
    (rows, path), = written
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("SortMergeJoin") < plan.index("ArrowEvalPython")  # the plan lists later steps first
    assert sum(len(r.label) for r in spark.read.parquet(path).collect()) == 100


def test_toxicity_reads_long_texts_in_pieces(monkeypatch):
    draw = np.random.default_rng(1)
    embed, ids = draw.normal(size=(50, toxicity.SIZE)), draw.integers(0, 50, 100)
    filters = [draw.normal(size=(width, toxicity.SIZE, toxicity.FILTERS)) for width in toxicity.WIDTHS]
    whole = toxicity.respond(embed, filters, ids)
    for piece in (1, 7, 99):
        monkeypatch.setattr(toxicity, "PIECE", piece)
        assert all(map(np.allclose, toxicity.respond(embed, filters, ids), whole))


def test_language_sets_of_mixed_texts(docs_of):
    draw = random.Random(4)
    words = {"aa": ["lorma", "temki", "sorlu", "vakti"], "bb": ["xizq", "qoxz", "zzix", "quxi"]}
    def text(*languages):
        return " ".join(draw.choice(words[lang]) for lang in languages for _ in range(40))
    docs = docs_of([(text(lang), lang, "s") for lang in ("aa", "bb") for _ in range(20)])
    model = language.fit_languages(docs)
    found = language.identify_languages(docs_of([(text("aa"), None, "s"), (text("bb"), None, "s"), (text("aa", "bb"), None, "s"),
                                                 ("12 + 3", None, "s"), (None, None, "s")]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:2]] == ["aa", "bb"]
    assert {m.lang for m in found[2].languages} == {"aa", "bb"} and found[2].score == pytest.approx(0.5, abs=0.1)
    assert [(r.lang_pred, r.score, r.languages) for r in found[3:]] == [("und", 0.0, [])] * 2


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = tokens.Encoder(tokens.read_vocabulary(path)), Tokenizer.from_file(path)
    draw = random.Random(5)
    letters = "abcdehinrst é'ß\t\n 　中٣²𝒳🙂́#'ll<|endoftext|>01\x1c\x85"
    texts = ["", " ", "a" * 500, "the " * 100] + [
        "".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) + draw.choice(["", "<|endoftext|> x"]) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = own.encode(text)
        assert list(memoryview(coded).cast("I")) == ids
        assert own.decode(coded) == library.decode(ids, skip_special_tokens=False) == text


def test_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 2500, 1, 1).selectExpr("cast(id as string) as text")
    together = texts.add_text_columns(docs, "together int", lambda: lambda group: [[len(group)] * len(group)])
    assert sorted({r.together for r in together.collect()}) == [500, texts.BATCH_TEXTS]


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 20)
    own = tokens.Encoder(tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    met, encode_words = Counter(), own.vocabulary.encode_words

    def counted(words):
        met.update(words)
        return encode_words(words)

    monkeypatch.setattr(own.vocabulary, "encode_words", counted)
    long_word = "x" * 100
    for i in range(50):
        text = f"often {chr(97 + i % 26) * (2 + i // 26)} {long_word} {i} often"
        assert own.decode(own.encode(text)) == text
    assert met[b"often"] == met[b" often"] == 1
    assert len(own.known) + len(own.older) < 60 and f" {long_word}" not in own.known


def test_notices_found_equal_a_full_comparison():
    draw = random.Random(6)
    notices = [licenses.Notice("x", "alpha beta gamma delta epsilon"), licenses.Notice("y", "beta gamma zeta"),
               licenses.Notice("z", "the of and to in alpha")]
    vocabulary = sorted({w for n in notices for w in n.wording.split()} | {"other", "words"})
    index = licenses.NoticeIndex(notices, {b"the": 90, b"of": 80, b"beta": 5}, 0.8)
    for _ in range(2000):
        words = [draw.choice(vocabulary).encode() for _ in range(draw.randint(0, 90))]
        starts = range(-2 * licenses.LEAST_STEP, len(words), licenses.LEAST_STEP)
        blocks = [set(words[max(0, start):start + licenses.BLOCK_STEPS * licenses.LEAST_STEP]) for start in starts]
        full = {(n.label, len(block & set(n.wording.encode().split())) / len(set(n.wording.split()))) for n in notices for block in blocks}
        assert set(index.match(words)) == {(label, share) for label, share in full if share >= 0.8}


def test_licence_phrases(docs_of):
    docs = docs_of([("The MIT License, or the (Apache)\nLicense. gnu General Public License", None, None), ("mit licenses", None, None)])
    first, second = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels, first.score) == (11, 3, 1, 8, "apache,gpl,mit", 1.0)
    assert (second.n_words, second.n_base, second.first_word, second.labels) == (2, 0, None, "")


def test_wrapped_notices_are_found(docs_of):
    cases = [(notice, width, mark) for notice in licenses.NOTICES for width in (12, 30, 60, 75) for mark in ("", "# ", " * ")]
    docs = docs_of([("\n".join(mark + line for line in textwrap.wrap(notice.wording, width, break_long_words=False)), None, None) for notice, width, mark in cases])
    found = [r.labels.split(",") for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert all(notice.label in labels for (notice, *_), labels in zip(cases, found, strict=True))


def test_related_licences_are_told_apart(docs_of):
    cases = {
        "This work is licensed under CC BY 4.0.": "cc-by-4.0",
        "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa-4.0",
        "This work is licensed under the GPL version 2": "gpl-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "licensed under LGPL 2.1": "lgpl-2.1",
        "licensed under the GNU Lesser General Public License version 2.1": "gpl,lgpl-2.1",
        "Licensed under the MIT License, version 2.0": "mit",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "either version 3 of the License, or any later version; general terms of the public software": "",
    }
    found = licenses.scan_licenses(docs_of([(text, None, None) for text in cases])).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(cases.values())


def test_secret_spans_match_plain_patterns():
    """All credentials here are made up for the test."""
    plain = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    draw = random.Random(7)
    parts = ["password", "Token", "API_KEY", "secret", '"', " ", ":", "=", "'", "abcdef12", "0123456789abcdef", "AKIA", "ABCD1234", "\n", "é"]
    scanner = secrets.Scanner(secrets.BASE_RULES)
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        want = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(plain)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert scanner.spans(text.encode()) == want


def test_automaton_finds_what_the_patterns_find():
    patterns = ["ab*c", "(ab|ba)+c{2}", "[^a]x?a\\x62", "a{3}"]
    moves, found = compile_patterns(patterns)
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choice("abcx") for _ in range(draw.randint(1, 12)))
        state, seen = 0, 0
        for byte in text.encode():
            state = moves[state][byte]
            seen |= int(found[state])
        assert seen == sum(1 << k for k, p in enumerate(patterns) if re.search(p, text))


def test_odd_rows_keep_their_columns(odd_docs, spark):
    labels = spark.createDataFrame([(None, 1, 1), (3, None, None), (4, 1, 0)], "doc_id long, quality int, toxic int")
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    results = [
        language.identify_languages(odd_docs, language.fit_languages(odd_docs)),
        quality.judge_quality(odd_docs, quality.fit_quality(odd_docs, labels)),
        toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels)),
        tokens.token_digests(odd_docs, vocabulary), tokens.encode_texts(odd_docs, vocabulary),
        licenses.scan_licenses(odd_docs), secrets.scan_secrets(odd_docs)]
    for result in results:
        rows = result.collect()
        assert len(rows) == 9 and all(r["a.b"] == 1 and r["derived"] == 2 for r in rows)
    both = tokens.token_digests(odd_docs, vocabulary, with_ids=True).collect()
    assert sorted(r.token_ids for r in both) == sorted(r.token_ids for r in results[4].collect())
    assert all(r.n_tokens == len(r.token_ids) for r in both)
    empty = hashlib.sha256(b"").hexdigest()
    assert {r.ids_sha256 for r in results[3].where("coalesce(text, '') = ''").collect()} == {empty}
    nothing = odd_docs.limit(0)
    assert licenses.scan_licenses(nothing).count() == secrets.scan_secrets(nothing).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0
    assert quality.judge_quality(nothing, quality.fit_quality(nothing, labels)).count() == 0
    assert language.identify_languages(odd_docs, language.fit_languages(nothing)).where("lang_pred = 'und'").count() == 9
