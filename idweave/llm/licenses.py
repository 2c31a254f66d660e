"""Licence scan: an exact set-similarity join between blocks of text and licence notices.

A notice is found in a block when the block holds at least a given share of
the notice's distinct words, and the phrases that tell it from its relatives.
All words of the notices have one order, from rare to frequent in the corpus.
Only blocks with one of a notice's few rarest words can reach the share (prefix
filter).  Blocks with too few words of any notice (length filter), or with too
few from the first common word on (positional filter), are passed over; the
rest are counted in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from idweave.llm.notices import NOTICES, Notice
from idweave.llm.texts import GroupWork, add_text_columns, column

# Phrases that name a licence, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Words are runs of letters, digits and non-ASCII characters, in lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
LEAST_STEP = 16  # words between the starts of blocks; longer notices take larger steps
BLOCK_STEPS = 3  # a block is this many steps long, so a passage of two steps stands whole in one


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def notice_word_counts(docs: DataFrame, notices: Iterable[Notice], text: str = "text") -> dict[bytes, int]:
    """In how many texts of the corpus each word of the notices occurs."""
    wanted = {word for notice in notices for word in notice.wording.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(wanted, 0)
        for batch in batches:
            for one in batch.column(0).cast(pa.binary()).to_pylist():
                for word in wanted.intersection(words_of(one)):
                    totals[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in totals], pa.string()),
                                          pa.array(totals.values(), pa.int64())], names=["word", "n"])

    rows = docs.select(column(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    found = {row["word"].encode(): row["n"] for row in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return dict.fromkeys(wanted, 0) | found


def holds(spaced: bytes, phrase: str) -> bool:
    """Whether the phrase's words stand one after another in words that are joined and enclosed by spaces."""
    return b" " + phrase.encode() + b" " in spaced


class NoticeIndex:
    """The rarest words of each notice, by which blocks are found; words are numbered from rare to frequent."""

    def __init__(self, notices: Iterable[Notice], counts: Mapping[bytes, int], share: float) -> None:
        self.notices = list(notices)
        words = [notice.wording.encode().split() for notice in self.notices]
        self.rank = {word: n for n, word in enumerate(sorted({w for own in words for w in own}, key=lambda w: (counts.get(w, 0), w)))}
        self.ranks = [frozenset(self.rank[w] for w in own) for own in words]
        self.needed = [max(1, math.ceil(share * len(own) - 1e-9)) for own in self.ranks]
        # Notices of similar length share their blocks: per step, the notices that each rare word can lead to.
        self.rare: dict[int, dict[int, list[int]]] = {}
        for k, own in enumerate(self.ranks):
            step = max(LEAST_STEP, 1 << (len(words[k]) - 1).bit_length())
            for rank in sorted(own)[:len(own) - self.needed[k] + 1]:
                self.rare.setdefault(step, {}).setdefault(rank, []).append(k)
        rare = {rank for found in self.rare.values() for rank in found}
        self.rare_words = {word for word, rank in self.rank.items() if rank in rare}

    def similar(self, block: Sequence[int], rare: Mapping[int, list[int]]) -> Iterator[tuple[int, float]]:
        """Number and containment of every notice that a block, given as ascending word numbers, holds to the needed share."""
        first: dict[int, int] = {}
        for place, rank in enumerate(block):
            for k in rare.get(rank, ()):
                first.setdefault(k, place)
        for k, place in first.items():
            if len(block) - place >= self.needed[k]:
                common = len(self.ranks[k].intersection(block))
                if common >= self.needed[k]:
                    yield k, common / len(self.ranks[k])

    def match(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and containment of every notice in a text.  Blocks cross line breaks, as wrapped notices do."""
        known = [(place, self.rank[word]) for place, word in enumerate(words) if word in self.rank]
        for step, rare in self.rare.items():
            numbers = {place // step - back for place, rank in known if rank in rare for back in range(BLOCK_STEPS)}
            for start in (step * number for number in sorted(numbers)):
                end = start + BLOCK_STEPS * step
                block = sorted({rank for _, rank in known[bisect_left(known, (start,)):bisect_left(known, (end,))]})
                spaced = None
                for k, share in self.similar(block, rare):
                    spaced = spaced or b" %b " % b" ".join(words[max(start, 0):end])
                    notice = self.notices[k]
                    if (all(any(holds(spaced, phrase) for phrase in group) for group in notice.telling)
                            and not any(holds(spaced, phrase) for phrase in notice.barred)):
                        yield notice.label, share


def phrase_places(words: list[bytes], phrases: Mapping[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Start and label of each place where a phrase's words stand one after another."""
    lasts = {phrase[-1] for phrase in phrases}
    return sorted((end + 1 - len(phrase), label) for end, word in enumerate(words) if word in lasts
                  for phrase, label in phrases.items()
                  if end + 1 >= len(phrase) and tuple(words[end + 1 - len(phrase):end + 1]) == phrase)


def license_work(index: NoticeIndex, phrases: Mapping[str, str]) -> GroupWork:
    split = {tuple(phrase.encode().split()): label for phrase, label in phrases.items()}
    lasts = {phrase[-1] for phrase in split}

    def one(text: bytes | None) -> tuple:
        words = words_of(text)
        held = set(words)
        places = phrase_places(words, split) if not held.isdisjoint(lasts) else []
        base = {label for _, label in places}
        found = [] if held.isdisjoint(index.rare_words) else list(index.match(words))
        return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | {label for label, _ in found})),
                1.0 if base else max((share for _, share in found), default=0.0))

    return lambda texts: list(zip(*map(one, texts), strict=True))


def scan_licenses(docs: DataFrame, text: str = "text", share: float = 0.8, notices: Iterable[Notice] = NOTICES,
                  phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``docs`` plus the word count, the places of licence phrases, the labels found and a score.

    ``score`` is 1 where a phrase names a licence, else the largest share of a
    notice found in a block, else 0.  A null text counts as empty.  A label that
    several notices give appears once.
    """
    index = NoticeIndex(notices, notice_word_counts(docs, notices, text), share)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return add_text_columns(
        docs, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
        lambda: license_work(shared.value, phrases), text)
