"""Deduplication of repeated lines and passages, wherever they start and end.

A passage of some words (16 by default) that also stands in an earlier place is
deleted there, word by word, so a longer repetition goes exactly as far as both
texts agree.  Hashing every such passage of a corpus would take more room than
the corpus, so it is done in two steps.  Winnowing comes first: of the short
word runs in each passage the one with the smallest hash is its probe, which
neighbouring passages mostly share.  Equal passages have equal probes, so only
passages whose probe occurs again are then compared in full.  Whole copies of an
earlier text are known from the text's hash and take no part in either step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from idweave.llm.texts import GROUP_BYTES, arrow_values, column, free_name, grouped, limit_batches

PASSAGE_WORDS = 16  # words that a repetition needs to be deleted, unless told otherwise
WORD_BYTES = 6  # bytes that count as one word in scripts written without spaces
LONG_WORD = 3  # how much less a byte counts in other long words, such as addresses, which are never cut
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_CODES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BORDER = np.uint64(0xD6E8FEB86659FD93)  # added where a word starts, so "a bc" and "ab c" differ


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def powers_of(base: int, most: int) -> np.ndarray:
    """The powers 0 to ``most`` of a number, modulo 2**64.

    Those for a usual group of texts are kept for the next one.
    """
    return (_powers if most < 2 * GROUP_BYTES else _powers.__wrapped__)(base, max(most + 1, 2 * GROUP_BYTES))[:most + 1]


def unspaced(size: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Which stretches without white space are text in a script without spaces, by their bytes and characters.

    Such scripts have three bytes or more a character.  Elsewhere a stretch is
    one word however long it is: addresses are kept or deleted whole.
    """
    return (size > 5 * WORD_BYTES) & (size > 2.5 * letters)


class Words:
    """The words of some texts, numbered through, with the hash of any run of them.

    In text written without spaces each character stands as a word of its own,
    but counts by its bytes.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        self.text = text = np.frombuffer(b"\n".join(t or b"" for t in texts), np.uint8)
        self.filled = filled = ~_BLANK[text]
        edges = np.flatnonzero(np.diff(filled, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        weight = np.maximum(WORD_BYTES, (self.end - self.start) // LONG_WORD)
        self.border = np.full(len(self.start), _BORDER)
        if (self.end - self.start > 5 * WORD_BYTES).any():
            weight = self._split_unspaced(text)
        self.total = np.concatenate([[0], np.cumsum(weight)])
        bounds = np.searchsorted(self.start, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))
        self.doc_start, count = bounds[:-1], np.diff(bounds)
        self.doc, self.doc_end = np.repeat(np.arange(len(texts)), count), np.repeat(bounds[1:], count)

    @cached_property
    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial sums up to each word, which give the hash of any run as a difference, and the factors that move it to 0."""
        place = np.concatenate([[0], np.cumsum(self.end - self.start)])
        codes = _CODES[self.text[self.filled]]
        codes[place[:-1]] += self.border
        codes *= powers_of(_STEP, len(codes))[:-1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
        return sums[place], powers_of(pow(_STEP, -1, 1 << 64), len(codes))[place]

    def _split_unspaced(self, text: np.ndarray) -> np.ndarray:
        """Split text written without spaces into characters; returns what each word counts, in bytes."""
        start, end = self.start, self.end
        size, split = end - start, np.zeros(len(start), bool)
        long = np.flatnonzero(size > 5 * WORD_BYTES)
        before = np.cumsum(size[long]) - size[long]
        inside = np.arange(size[long].sum()) + np.repeat(start[long] - before, size[long])
        split[long] = unspaced(size[long], np.add.reduceat((text[inside] & 0xC0) != 0x80, before, dtype=np.int64))
        if not split.any():
            return np.maximum(size // LONG_WORD, WORD_BYTES)
        letter = (text & 0xC0) != 0x80
        change = np.zeros(len(text) + 1, np.int8)
        change[start[split]], change[end[split]] = 1, -1
        begins = letter & (np.cumsum(change[:-1], dtype=np.int8) > 0)
        begins[start] = True
        self.start = np.flatnonzero(begins)
        stretch = np.searchsorted(start, self.start, side="right") - 1
        self.end = np.minimum(np.append(self.start[1:], len(text)), end[stretch])
        self.border = np.where(self.start == start[stretch], _BORDER, np.uint64(0))
        size = self.end - self.start
        return np.where(split[stretch], np.minimum(size, WORD_BYTES), np.maximum(size // LONG_WORD, WORD_BYTES))

    def runs(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the shortest run from each word on that has so many words and stays in its text."""
        end = np.searchsorted(self.total, self.total[:-1] + words * WORD_BYTES)
        first = np.flatnonzero(end <= self.doc_end)
        return first, end[first]

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums, inverse = self.sums
        run = (sums[end] - sums[first]) * inverse[first] - self.border[first]
        run = (run ^ (run >> np.uint64(32))) * np.uint64(_STEP)
        return run ^ (run >> np.uint64(29))

    def probes(self, passages: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
        """The smallest hash among the short runs of each passage of so many words, given by its first word and end."""
        first, end = self.runs(words // 2)
        short, until = np.full(len(self.start), np.iinfo(np.uint64).max), np.full(len(self.start), np.iinfo(np.int64).max)
        short[first], until[first] = self.hashes(first, end), end
        window = window_of(words)
        padded = np.concatenate([short, np.full(window, np.iinfo(np.uint64).max)])
        slid = short.copy()
        for more in range(1, window):
            np.minimum(slid, padded[more:more + len(short)], out=slid)
        smallest = slid[passages]
        # Long words count for more, so some passages hold fewer runs.
        fewer = np.flatnonzero(until[np.minimum(passages + window - 1, len(short) - 1)] > ends)
        some, most = passages[fewer], ends[fewer]
        least = short[some]
        for more in range(1, window):
            place = np.minimum(some + more, len(short) - 1)
            np.minimum(least, short[place], out=least, where=until[place] <= most)
        smallest[fewer] = least
        return smallest


def window_of(words: int) -> int:
    """Short runs, half a passage long, in a passage of so many words."""
    return words - words // 2 + 1


def run_fingerprints(texts: list[bytes | None], words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the probes of some texts, one for each place that a probe stands at."""
    row, window = Words(texts), window_of(words)
    first, end = row.runs(words)
    probe, doc, at = row.probes(first, end, words), row.doc[first], np.arange(len(first))
    new = np.ones(len(first), bool)
    new[1:] = (probe[1:] != probe[:-1]) | (doc[1:] != doc[:-1])
    # One place serves at most a window of passages in a row; more of them mean that the run itself occurs again.
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % window == 0
    return doc[new], probe[new].view(np.int64)


def repeated_candidates(texts: list[bytes | None], probes: np.ndarray, words: int = PASSAGE_WORDS) -> tuple[np.ndarray, ...]:
    """Text number, hash, first word and end of all passages with one of the probes; words count from 0 in each text."""
    row = Words(texts)
    first, end = row.runs(words)
    found = np.isin(row.probes(first, end, words).view(np.int64), probes)
    first, end = first[found], end[found]
    doc = row.doc[first]
    return (doc, row.hashes(first, end).view(np.int64),
            (first - row.doc_start[doc]).astype(np.int32), (end - row.doc_start[doc]).astype(np.int32))


def distinct_passages(number: np.ndarray, passage: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray | pa.Array, ...]:
    """One entry for each different passage of a text: where it first stands, and the first words of its other places (or null)."""
    order = np.lexsort((first, passage, number))
    number, passage, first, end = number[order], passage[order], first[order], end[order]
    new = np.ones(len(number), bool)
    new[1:] = (number[1:] != number[:-1]) | (passage[1:] != passage[:-1])
    count = np.diff(np.append(np.flatnonzero(new), len(new))) - 1
    places = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(places), pa.array(first[~new]), mask=pa.array(count == 0))
    return number[new], passage[new], first[new], end[new], others


def later_copies(ids: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text_key``) whose whole text also has a smaller id."""
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    # Kept apart from the join, so that Spark can split a very frequent text.
    first = (ids.groupBy("text_key").agg(F.min(own).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("text_key", "origin").checkpoint())
    return (ids.join(first, "text_key").where(~F.col("doc_id").eqNullSafe(F.col("origin.doc_id")))
            .select("doc_id", "text_key").distinct().checkpoint())


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS) -> DataFrame:
    """Per document (``doc_id``, ``text_key``) the ``firsts``: first words of all passages that repeat an earlier one.

    Earlier means a smaller id (null last), then a smaller place in the text.
    A passage that overlaps its own first occurrence is no repetition.  Whole
    copies of an earlier text have no ``firsts``, as all their passages repeat.
    """
    limit_batches(docs)
    rows = docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("text_key"), column(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in grouped(batch.column(1).cast(pa.binary()).to_pylist()):
                number, probe = run_fingerprints(group, words)
                order = np.lexsort((probe, number))
                number, probe = number[order], probe[order]
                # A probe that a text repeats counts like one of a second text.
                again = np.append(False, (number[1:] == number[:-1]) & (probe[1:] == probe[:-1]))[:len(probe)]
                key = batch.column(0).to_numpy()[number + done] + again
                needed = ~again | ~np.append(False, again[:-1])[:len(again)]
                yield pa.RecordBatch.from_arrays([pa.array(key[needed]), pa.array(probe[needed])], names=["text_key", "probe"])
                done += len(group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in grouped(batch.column(2).cast(pa.binary()).to_pylist()):
                probes = batch.column(3).slice(done, len(group)).flatten().to_numpy(zero_copy_only=False)
                number, *values = distinct_passages(*repeated_candidates(group, probes, words))
                taken = batch.select([0, 1]).take(pa.array(number + done))
                yield pa.RecordBatch.from_arrays([*taken.columns, *map(pa.array, values)],
                                                 names=["doc_id", "text_key", "passage", "first", "end", "others"])
                done += len(group)

    copies = later_copies(rows.select("doc_id", "text_key"))
    # Whole copies share their key and so find nothing in each other.
    same_probe = Window.partitionBy("probe")
    again = (rows.select("text_key", "text").mapInArrow(find, "text_key long, probe long")
             .select("*", F.min("text_key").over(same_probe).alias("low"), F.max("text_key").over(same_probe).alias("high")).where("low < high"))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    first = rows.groupBy("text_key").agg(F.min(own).alias("own")).select("text_key", F.col("own.doc_id").alias("first_id"))
    # Both steps are stored when done, so that Spark can drop what they shuffled before the next one starts.
    wanted = (again.groupBy("text_key").agg(F.collect_set("probe").alias("probes")).join(first, "text_key")
              .withColumnRenamed("text_key", "wanted_key").checkpoint())
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = (rows.join(wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("doc_id", "text_key", "text", "probes")
             .mapInArrow(compare, f"doc_id {kind}, text_key long, passage long, first int, end int, others array<int>"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    here = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_key") == F.col("origin.text_key"))
    later = (found.withColumn("origin", F.min(place).over(Window.partitionBy("passage"))).where(~here | F.col("others").isNotNull())
             .select("doc_id", "text_key", F.when(here, F.filter("others", lambda other: other >= F.col("end")))
                     .otherwise(F.concat(F.array("first"), F.coalesce("others", F.array().cast("array<int>")))).alias("firsts"))
             .where(F.size("firsts") > 0))
    return (later.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("firsts")).alias("firsts")).checkpoint()
            .unionByName(copies.withColumn("firsts", F.array().cast("array<int>"))))


def without_passages(text: bytes, firsts: list[int], words: int = PASSAGE_WORDS) -> bytes:
    """The text without the passages that start at the given words, or without any if none are given.

    One gap stays in place of each, with a line break if either gap beside it had one.
    """
    row = Words([text])
    first, end = row.runs(words)
    taken = np.isin(first, firsts) if firsts else np.ones(len(first), bool)
    change = np.zeros(len(row.start) + 1, np.int64)
    np.add.at(change, first[taken], 1)
    np.add.at(change, end[taken], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    start, stop = [*row.start.tolist(), len(text)], row.end.tolist()
    kept, done = [], 0
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if low == 0 and high == len(stop):
            return b""
        broken = low > 0 and b"\n" in text[stop[high - 1]:start[high]] and b"\n" not in text[stop[low - 1]:start[low]]
        kept.append(text[done:stop[low - 1] if broken else start[low]])
        done = stop[high - 1] if broken else start[high]
    return b"".join([*kept, text[done:]])


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every later repetition of a line or passage taken out of the texts.

    Repetitions of fewer than ``words`` words (2 or more) stay, as do first
    occurrences.  Scripts written without spaces count a word for every 6 bytes,
    other words of over 18 bytes one for every 18; these are never cut.  A text
    that repeats earlier ones throughout becomes empty; null texts stay null.
    Rows equal in id and text are one document: what one loses, all lose.
    """
    names = free_name(docs.columns, "range_id"), free_name(docs.columns, "range_key"), free_name(docs.columns, "firsts")
    passages = repeated_passages(docs, doc_id, text, words).toDF(*names)

    @F.arrow_udf(returnType="string")
    def cleaned(texts: pa.Array, firsts: pa.Array) -> pa.Array:
        kept = [t if f is None or t is None else without_passages(t, f, words)
                for t, f in zip(texts.cast(pa.binary()).to_pylist(), firsts.to_pylist(), strict=True)]
        return arrow_values(kept, pa.string())

    same = column(doc_id).eqNullSafe(F.col(names[0])) & (F.xxhash64(column(text)) == F.col(names[1]))
    return (docs.join(passages, same, "left").withColumn(text, cleaned(column(text), F.col(names[2])))
            .select(*map(column, docs.columns)))
