"""Periodic runs: stretches of words that repeat with a fixed period, such as loops in generated text.

A run of period q and length L starts at two places at once: the words from its
first word on agree with those q words later for exactly L - q words, and the
words to the left of both places differ.  Such a pair is called maximal.  The
suffixes of a text, sorted, form a tree of intervals by the length of their
common beginnings.  Going up this tree, each interval keeps its places in
lists, one per word to their left, and pairs places of different lists that
are near enough to each other.  These pairs are the runs; none has to be
extended or checked against the text again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, functions as F

from idweave.llm.texts import add_text_columns, column

MIN_WORDS = 6  # words that a run has at least
MIN_PERIODS = 4  # times that its period fits into it at least

# Places of one interval, in order, by the number of the word to their left.
Classes = dict[int, list[int]]


class Suffixes:
    """Order of the suffixes of a row of numbers by prefix doubling.

    The row must end with a number of its own.  ``ranks[k]`` numbers the
    stretches of 2**k items: equal ones are equal, and their order is kept.
    """

    def __init__(self, row: np.ndarray) -> None:
        order = np.argsort(row, kind="stable")
        rank = np.empty(len(row), np.int64)
        rank[order] = first_of_equal(row[order])
        self.ranks = [rank]
        left = order[repeated(rank[order])]  # places whose stretch occurs again, in order
        self.repeating = [left]
        while len(left):
            reach = 1 << (len(self.ranks) - 1)
            key = rank[left] * len(row) + rank[left + reach]
            order = np.argsort(key, kind="stable")
            left, key = left[order], key[order]
            # A group's first rank plus the place in the group, where the finer group begins.
            finer = rank[left] + first_of_equal(key) - first_of_equal(rank[left])
            rank = rank.copy()
            rank[left] = finer
            left = left[repeated(finer)]
            self.ranks.append(rank)
            self.repeating.append(left)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from two places on agree."""
        a, b, agree = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            same = (self.ranks[level][a] == self.ranks[level][b]) * (1 << level)
            agree += same
            a += same
            b += same
        return agree


def first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """For each item of an ordered row, the place of the first one equal to it."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def repeated(ordered: np.ndarray) -> np.ndarray:
    """Which items of an ordered row occur more than once."""
    same = np.zeros(len(ordered) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    return same[1:] | same[:-1]


def maximal_pairs(row: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First place, distance and common length of the maximal pairs that are runs; ``row`` as for :class:`Suffixes`."""
    suffixes = Suffixes(row)
    if len(suffixes.ranks) <= 2:
        return
    # A run's first four words occur again one period later; other suffixes can't begin one.
    last = suffixes.ranks[-1]
    places = suffixes.repeating[2]
    places = places[np.argsort(last[places])]
    shared = np.append(suffixes.common(places[:-1], places[1:]), 0)  # with the next suffix
    # Distance to the nearest place with the same four words: a bound on the period from below.
    fours = suffixes.ranks[2][places]
    by_place = np.lexsort((places, fours))
    apart = np.diff(places[by_place]).astype(float)
    apart[fours[by_place][1:] != fours[by_place][:-1]] = np.inf
    nearest = np.empty(len(places))
    nearest[by_place] = np.minimum(np.append(apart, np.inf), np.insert(apart, 0, np.inf))
    longest = np.maximum(shared, np.insert(shared[:-1], 0, 0))
    able = np.flatnonzero((MIN_PERIODS - 1) * nearest <= longest)
    if len(able) < 2:
        return
    # Between two of these, what all suffixes in between share.
    shared = np.append(np.minimum.reduceat(shared, able)[:-1], 0)
    near = dict(zip(places[able].tolist(), nearest[able].tolist(), strict=True))
    left_word = row[places[able] - 1].tolist()

    waiting: list[tuple[int, Classes]] = []  # intervals to the left, with what they share with the next one
    for place, word, ahead in zip(places[able].tolist(), left_word, shared.tolist(), strict=True):
        own: Classes = {word: [place]}
        while waiting and waiting[-1][0] >= ahead:
            length, before = waiting.pop()
            own = yield from join(before, own, length, near)
        waiting.append((ahead, own))


def join(one: Classes, other: Classes, length: int, near: dict[int, float]) -> Iterator[tuple[int, int, int]]:
    """Join two intervals whose places share ``length`` words; yields the runs between them, returns the interval."""
    small, large = (one, other) if sum(map(len, one.values())) <= sum(map(len, other.values())) else (other, one)
    reach = length // (MIN_PERIODS - 1)
    added = [(word, place) for word, places in small.items() for place in places if near[place] <= reach]
    for word, place in added:
        for left, far in large.items():
            if left != word:
                at = bisect_left(far, place - reach)
                while at < len(far) and far[at] <= place + reach:
                    yield min(place, far[at]), abs(place - far[at]), length
                    at += 1
    for word, place in added:
        insort(large.setdefault(word, []), place)
    return large


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, in order."""
    numbers: list[int] = [0]
    starts, following = [], count(1)
    for words in texts:
        # Numbers are given anew in each text, so that no two texts share any.
        starts.append(len(numbers))
        known: dict[bytes, int] = {}
        numbers += [known[w] if w in known else known.setdefault(w, next(following)) for w in words]
        numbers.append(next(following))
    smallest: dict[tuple[int, int], int] = {}
    for start, period, length in maximal_pairs(np.array(numbers)):
        if length + period >= MIN_WORDS:
            key = start, length + period
            smallest[key] = min(period, smallest.get(key, period))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(starts, [start for start, _ in smallest], side="right") - 1
    for text, ((start, length), period) in zip(owner.tolist(), smallest.items(), strict=True):
        found[text].append((start - starts[text], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist() if runs else range(len(words))
    return b" ".join([words[k] for k in kept])


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start, length and smallest period, counted in words from 0,
    of every stretch of at least 6 words that holds its period 4 times or more
    and can't be extended.  ``collapsed`` is the text, words joined by single
    spaces, with only the first period of each run.  Words are split at ASCII
    white space; a null or blank text has none, no runs and an empty result.
    """
    def work(texts: list[bytes | None]) -> list:
        words = [(t or b"").split() for t in texts]
        runs = find_runs(words)
        return [[len(w) for w in words],
                [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs],
                [without_repeats(w, r) for w, r in zip(words, runs, strict=True)]]

    return add_text_columns(docs, "n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                  "collapsed string", lambda: work, text)


def summarise_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period.  ``exponent_milli`` is how often the period fits into the run, in
    thousandths.  Documents without runs have nulls there.
    """
    found = find_periodic_runs(docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
