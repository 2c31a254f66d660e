"""Language identification by mixture inference.

A text may hold several languages.  Each word is taken as drawn from one of
the learned languages, with a likelihood given by its byte trigrams.
Expectation maximisation estimates the languages' shares of the document, and
a language enters the document's set only if it raises the log-likelihood by
more than a penalty that grows with the logarithm of the word count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from idweave.llm.texts import GroupWork, add_text_columns, column, grouped

BUCKETS = 1 << 16
UNDETERMINED = "und"
_LETTERS = np.zeros(256, bool)
_LETTERS[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = True


@dataclass
class LanguageModel:
    """Languages in ascending order and, per trigram bucket, the log-probability under each."""
    languages: list[str]
    log_probs: np.ndarray  # BUCKETS x languages, float32


def _trigram_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the lower-cased texts, each closed by a space; a bucket per byte; where texts start (plus the end)."""
    joined = b"".join([(text or b"").lower() + b" " for text in texts]) + b"  "
    data = np.frombuffer(joined, np.uint8)
    wide = data.astype(np.uint32)
    code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    buckets = (code * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.concatenate([[0], np.cumsum([len(text or b"") + 1 for text in texts])])
    return data[:-2], buckets, starts


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Trigram statistics of every labelled text, counted in the tasks and summed by Spark.

    What reaches the driver is one count per language and bucket, whatever the
    size of the corpus.  Rows with a null language or text are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            done = 0
            for group in grouped(batch.column(1).cast(pa.binary()).to_pylist()):
                _, buckets, starts = _trigram_buckets(group)
                for i, name in enumerate(names[done:done + len(group)]):
                    if name not in totals:
                        totals[name] = np.zeros(BUCKETS, np.int64)
                    part = buckets[starts[i]:starts[i + 1]]
                    if len(part) > BUCKETS // 8:
                        totals[name] += np.bincount(part, minlength=BUCKETS)
                    else:
                        np.add.at(totals[name], part, 1)
                done += len(group)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                names=["lang", "bucket", "n"])

    rows = (docs.where(column(lang).isNotNull() & column(text).isNotNull())
            .select(column(lang).cast("string").alias("lang"), column(text).alias("text")))
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    table = np.full((BUCKETS, len(languages)), 0.5)
    column_of = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[counts["bucket"].to_numpy(), column_of] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _shares(likelihood: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray,
            rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per document after some rounds, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    words = np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(rounds):
        joint = likelihood * shares[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / words
    reached = np.add.reduceat(np.log((likelihood * shares[doc]).sum(axis=1)), starts)
    return shares, reached


def mixture_languages(model: LanguageModel, penalty: float = 2.0, rounds: int = 6) -> GroupWork:
    """Per text: the main language, its share, and all languages of the selected set with their shares."""
    names = np.array(model.languages, object)

    def work(texts: list[bytes | None]) -> tuple[list, list, list]:
        main, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        mix: list[list] = [[] for _ in texts]
        data, buckets, text_starts = _trigram_buckets(texts)
        letters = np.add.reduceat(_LETTERS[data], text_starts[:-1], dtype=np.int64)
        known = np.array([text is not None and (n > 0 or any(map(str.isalpha, text.decode("utf-8", "replace"))))
                          for text, n in zip(texts, letters, strict=True)], bool)
        if not known.any() or not len(names):
            return main, score, mix
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        word_starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        doc = np.searchsorted(text_starts, word_starts, side="right") - 1
        # Neighbouring trigrams share bytes, so each counts for a third.
        logs = np.add.reduceat(model.log_probs[buckets], word_starts, axis=0)[known[doc]] / 3
        doc = doc[known[doc]]
        ids, starts, doc = np.unique(doc, return_index=True, return_inverse=True)
        best = logs.max(axis=1, keepdims=True)
        likelihood = np.exp(np.maximum(logs - best, -30))
        price = penalty * np.log(np.diff(np.append(starts, len(doc))) + 1)
        every = np.ones((len(ids), len(names)))
        shares, _ = _shares(likelihood, doc, starts, every, rounds)
        order = np.argsort(-shares, axis=1, kind="stable")
        alone = np.add.reduceat(np.log(likelihood), starts, axis=0)
        first = alone.argmax(axis=1)
        chosen = np.zeros_like(every)
        chosen[np.arange(len(ids)), first] = 1
        final, reached = chosen.copy(), alone[np.arange(len(ids)), first]
        open_docs = np.arange(len(ids))
        for _ in range(len(names) - 1):
            # Offer each document its largest language not yet in the set; keep it if it earns its price.
            offer = np.array([next(k for k in order[d] if not chosen[d, k]) for d in open_docs], int)
            rows = np.isin(doc, open_docs)
            trial = chosen[open_docs].copy()
            trial[np.arange(len(open_docs)), offer] = 1
            part = np.searchsorted(open_docs, doc[rows])
            part_starts = np.searchsorted(part, np.arange(len(open_docs)))
            new, gained = _shares(likelihood[rows], part, part_starts, trial, rounds)
            better = gained - reached[open_docs] > price[open_docs]
            open_docs, new, trial, gained = open_docs[better], new[better], trial[better], gained[better]
            chosen[open_docs], final[open_docs], reached[open_docs] = trial, new, gained
            if not len(open_docs):
                break
        for at, row in zip(ids, final, strict=True):
            ranked = [k for k in np.argsort(-row, kind="stable") if row[k] > 0]
            main[at], score[at] = names[ranked[0]], float(min(row[ranked[0]], 1.0))
            mix[at] = [{"lang": names[k], "share": float(row[k])} for k in ranked]
        return main, score, mix

    return work


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 2.0) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (the main language's share) and ``languages`` (the whole set).

    A null text, one without any letter, and every text under a model without
    languages gets ``und``, score 0 and an empty set.  Equal shares go to the
    language first in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, "lang_pred string, score double, languages array<struct<lang: string, share: double>>",
                            lambda: mixture_languages(shared.value, penalty), text)
