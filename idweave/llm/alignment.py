"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut a text into tokens at their own places.  Within a batch each
token's start is looked up among the other side's starts of the same document,
which gives the token that covers it; both directions together give all
overlaps.  Where two overlapping tokens end at the same byte, a group ends: the
tokens of a group on either side spell the same bytes.  Every pair of tokens in
a group is a link.  How many documents of the corpus link two ids tells how
well one stands for the other.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from idweave.llm.texts import column, grouped
from idweave.llm.tokens import WORDS, printable_bytes
from idweave.session import checkpoint_root

# White space, then a word; a blank after a word begins the next stretch.  No
# token of either kind runs over such a border, so stretches are encoded alone.
STRETCH = re.compile(r"\s*+\S*+(?:[^\S ]\s*+\S*+)*+")
KEPT_STRETCHES = 500_000  # encoded stretches that a task remembers
ID_BITS = 20  # bits of a token id; a pair of ids is one number


class Side:
    """One tokenizer: the bytes of its tokens, and the ids of all stretches seen so far."""

    def __init__(self, spelled: list[bytes]) -> None:
        self.spelled = spelled
        self.size = np.array([len(b) for b in spelled])
        self.ids, self.begin = array("i"), array("q", [0])

    def add(self, encoded: list[list[int]], stretches: list[bytes]) -> set[int]:
        """Keep the ids of new stretches; returns which of these the tokens spell differently."""
        before = len(self.begin) - 1
        ids = list(chain.from_iterable(encoded))
        self.begin.extend((np.cumsum([len(e) for e in encoded]) + len(self.ids)).tolist())
        self.ids.extend(ids)
        if b"".join([self.spelled[i] for i in ids]) == b"".join(stretches) and (
                np.add.reduceat(self.size[ids], [0, *np.cumsum([len(e) for e in encoded])[:-1]]).tolist() == [len(s) for s in stretches]):
            return set()
        return {before + k for k, (own, stretch) in enumerate(zip(encoded, stretches, strict=True))
                if b"".join([self.spelled[i] for i in own]) != stretch}

    def tokens(self, stretches: np.ndarray) -> np.ndarray:
        """The ids of some stretches, one after the other."""
        begin = np.frombuffer(self.begin, np.int64)
        first, count = begin[stretches], begin[stretches + 1] - begin[stretches]
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.frombuffer(self.ids, np.int32)[place].astype(np.int64)


class Encoders:
    """A byte-level tokenizer (JSON text) and a sentencepiece model, used side by side."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        file, letters = json.loads(byte_level), printable_bytes()
        special = {token["content"] for token in file["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        # Tokens are numbered in the order of their merges, so ids serve as ranks.
        self.first = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.first_bytes[i] = token
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)]
        self.blank = names.index("▁")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.a, self.b = Side(self.first_bytes), Side(self.second_bytes)
        self.odd: set[int] = set()  # stretches that some side spells differently

    def stretches(self, texts: list[bytes | None]) -> list[list[int]]:
        """Numbers of the stretches of each text with a blank before it; none if it has no tokens to align."""
        whole = [" " + t if t else "" for t in map(as_text, texts)]
        parts = [STRETCH.findall(w)[:-1] for w in whole]
        self.learn(list(set().union(*parts) - self.known.keys()))
        numbers = [[self.known[p] for p in own] for own in parts]
        return [[] if self.odd and not self.odd.isdisjoint(own) and not self.spells(own, w.encode()) else own
                for own, w in zip(numbers, whole, strict=True)]

    def learn(self, stretches: list[str]) -> None:
        if stretches:
            self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches)), strict=True))
            spelled = [s.encode() for s in stretches]
            self.odd |= self.a.add(list(map(self.first.encode_ordinary, stretches)), spelled)
            # The model puts a blank before what it encodes, but not before nothing.
            pieces = self.second.encode([s[1:] for s in stretches], num_threads=1)
            self.odd |= self.b.add([own or [self.blank] for own in pieces], spelled)

    def spells(self, stretches: list[int], text: bytes) -> bool:
        """Whether the tokens of both sides, joined, are the text."""
        own = np.array(stretches)
        return all(b"".join([side.spelled[i] for i in side.tokens(own).tolist()]) == text for side in (self.a, self.b))


def as_text(text: bytes | None) -> str:
    """The text, or nothing where it is null or not valid UTF-8."""
    try:
        return (text or b"").decode()
    except UnicodeDecodeError:
        return ""


def covering(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """For each token the one of the other side, in the same document, that covers its first byte.

    Starts count on through the documents of a batch.  Both sides have a token at
    the first byte of each document, so none is matched with another document's.
    """
    return pd.merge_asof(own, other, on="start")


def group_ends(a: pd.DataFrame, b: pd.DataFrame, a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end a group: those that end where an overlapping token does."""
    overlaps = pd.concat([covering(a, b), covering(b, a)])
    first, second = overlaps["a"].to_numpy(), overlaps["b"].to_numpy()
    equal = a_end[first] == b_end[second]
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[first[equal]] = b_last[second[equal]] = True
    return a_last, b_last


def by_id(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups and numbers of tokens, each id of a group once."""
    keys, count = np.unique((group << ID_BITS) + ids, return_counts=True)
    return keys & ((1 << ID_BITS) - 1), keys >> ID_BITS, count


def links_of(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, most: int = 1 << 22,
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group, pair of ids and number of all links, about ``most`` at a time."""
    a, a_group, a_count = by_id(a, a_group)
    b, b_group, b_count = by_id(b, b_group)
    first = np.searchsorted(b_group, a_group)
    partners = np.searchsorted(b_group, a_group, side="right") - first
    total = np.cumsum(partners)
    done = 0
    while done < len(a):
        until = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + most, side="right")))
        count = partners[done:until]
        own = np.repeat(np.arange(done, until), count)
        other = np.repeat(first[done:until] - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield a_group[own], (a[own] << ID_BITS) + b[other], a_count[own] * b_count[other]
        done = until


class Aligner:
    """Aligns texts group by group; one per task."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.encoders = Encoders(byte_level, pieces)
        self.base = max(len(self.encoders.first_bytes), len(self.encoders.second_bytes))
        # Decimal ids with what may follow them: another token, the other side, the next group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.base)]

    def align(self, texts: list[bytes | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text; document, pair and number of its links, each pair of a document once."""
        encoders = self.encoders
        if len(encoders.known) > KEPT_STRETCHES:
            encoders.forget()
        numbers = encoders.stretches(texts)
        owner = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        stretches = np.array(list(chain.from_iterable(numbers)), np.int64)
        sides = []
        for name, side in (("a", encoders.a), ("b", encoders.b)):
            ids = side.tokens(stretches) if len(stretches) else stretches
            begin = np.frombuffer(side.begin, np.int64)
            doc = np.repeat(owner, begin[stretches + 1] - begin[stretches])
            end = np.cumsum(side.size[ids])
            sides.append((ids, doc, end, pd.DataFrame({"start": end - side.size[ids], name: np.arange(len(ids))})))
        (a, a_doc, a_end, a_frame), (b, b_doc, b_end, b_frame) = sides
        a_last, b_last = group_ends(a_frame, b_frame, a_end, b_end)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        group_doc = a_doc[a_last]
        a_size, b_size = np.bincount(a_group, minlength=len(group_doc)), np.bincount(b_group, minlength=len(group_doc))

        def per_text(doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(doc, weights, minlength=len(texts)).astype(np.int64)

        counts = {"n_a": per_text(a_doc), "n_b": per_text(b_doc), "n_groups": per_text(group_doc),
                  "n_links": per_text(group_doc, a_size * b_size)}
        # Both sides in one row: of each group first the tokens of one side, then those of the other.
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]] = a + self.base * a_last
        marks[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = b + 2 * self.base * b_last
        written = [self.written[m] for m in marks.tolist()]
        ends = np.cumsum(counts["n_a"] + counts["n_b"]).tolist()
        groups = ["".join(written[start:end])[:-1] for start, end in zip([0, *ends], ends, strict=False)]

        merged = [(np.zeros(0, np.int64),) * 2]
        for group, pair, count in links_of(a, a_group, b, b_group):
            keys, place = np.unique((group_doc[group] << 2 * ID_BITS) + pair, return_inverse=True)
            merged.append((keys, np.bincount(place, count).astype(np.int64)))
        keys, place = np.unique(np.concatenate([k for k, _ in merged]), return_inverse=True)
        links = np.bincount(place, np.concatenate([n for _, n in merged]), minlength=len(keys)).astype(np.int64)
        return counts, groups, keys >> 2 * ID_BITS, keys & ((1 << 2 * ID_BITS) - 1), links


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text",
                     with_groups: bool = False) -> DataFrame:
    """Per document how its tokens in two vocabularies cover each other.

    ``byte_level_path`` names a byte-level vocabulary (JSON), ``pieces_path`` a
    sentencepiece model; a blank is put before each text, and the names of
    special tokens are plain text.  Returns ``doc_id``, the tokens of either
    side ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair of ids is in as many documents as any of the first id's pairs),
    ``count_sum`` (documents with the pair, summed over the links) and
    ``groups_sha256``, a digest of the groups; ``with_groups`` adds them as text:
    ids of the first side, a bar, those of the second; groups end with semicolons.

    Null and empty texts, and those that a side can't spell in full or that are
    not valid UTF-8, have no tokens: all counts are 0, groups and digest empty.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = json.dumps(json.load(file))
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    shared = spark.sparkContext.broadcast((byte_level, pieces))  # two vocabulary files, whatever the corpus
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in grouped(batch.column(1).cast(pa.binary()).to_pylist()):
                numbers, groups, doc, pair, links = aligner.align(texts)
                pairs, place, spread = np.unique(pair, return_inverse=True, return_counts=True)
                cuts = np.searchsorted(doc, np.arange(1, len(texts)))
                # The pairs of the chunk are kept once, with its first document; documents point to them.
                once = [True] + [False] * (len(texts) - 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(done, len(texts)), "chunk": np.full(len(texts), chunk),
                    **{name: numbers[name] for name in counts},
                    "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                    "groups": groups if with_groups else pa.nulls(len(texts), pa.string()),
                    "places": [p.tobytes() for p in np.split(place.astype(np.int32), cuts)],
                    "links": [n.tobytes() for n in np.split(links.astype(np.int32), cuts)],
                    "pairs": pa.array([pairs if o else None for o in once], pa.list_(pa.int64())),
                    "spread": pa.array([spread if o else None for o in once], pa.list_(pa.int64()))})
                done += len(texts)
                chunk += 1

    slim = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    results = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long"
    (slim.mapInArrow(align, f"doc_id {kind}, chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                            "groups string, places binary, links binary, pairs array<long>, spread array<long>")
     .write.parquet(folder))
    aligned = spark.read.parquet(folder)

    # Documents per pair of ids over the whole corpus, and whether no other pair of the first id is in more.
    spread = aligned.where("pairs IS NOT NULL").select("chunk", F.inline(F.arrays_zip("pairs", "spread"))).toDF("chunk", "pair", "docs")
    total = spread.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", F.shiftright("pair", ID_BITS))
    most = total.groupBy("first").agg(F.max("docs").alias("most"))
    rated = total.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))

    def weigh(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        docs, best = (pairs[name].cast(pa.int64()).to_numpy() for name in ("docs", "best"))
        places, links = (np.frombuffer(b"".join(documents[name].to_pylist()), np.int32) for name in ("places", "links"))
        ends = np.cumsum([len(p) // 4 for p in documents["places"].to_pylist()])

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values * links)])[ends], prepend=0)

        return (documents.select(["doc_id", *counts]).append_column("n_best", pa.array(per_document(best[places])))
                .append_column("count_sum", pa.array(per_document(docs[places])))
                .append_column("groups_sha256", documents["groups_sha256"]).append_column("groups", documents["groups"]))

    result = (aligned.drop("pairs", "spread").groupBy("chunk").cogroup(spread.select("chunk", "pair").join(rated, "pair").groupBy("chunk"))
              .applyInArrow(weigh, f"{results}, n_best long, count_sum long, groups_sha256 string, groups string"))
    return result if with_groups else result.drop("groups")
