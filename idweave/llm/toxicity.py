"""Toxicity: a convolutional classifier over hashed word embeddings.

Filters of several widths slide over a text's word embeddings, the largest
response of each filter feeds a logistic output.  The network is trained in
numpy, by all tasks at once on texts of their own.  Its cut-off is calibrated per language, and the language is itself
read from the words, so a text's score depends on the text alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idweave.llm.texts import GroupWork, add_text_columns, column, word_numbers
from idweave.session import checkpoint_root

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
SIZE = 16  # of an embedding
THRESHOLD = 0.3
UNIT = 6000  # texts trained on between two exchanges of the network
PIECE = 1 << 16  # words of a text in memory at once while training
FIXED = 1 << 32  # weights are summed as whole multiples of 1 / FIXED, so that any order gives the same sum
STEPS = 1 << 10  # of a margin
VALUES = [f"v{i}" for i in range(2 * SIZE)]
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class ToxicityModel:
    """``taps[k][j]``: responses of the filters of the k-th width to a word at their j-th place, a row per bucket."""
    taps: list[np.ndarray]
    output: np.ndarray
    offset: float
    language_words: np.ndarray  # BUCKETS x languages, log-probabilities
    cuts: np.ndarray  # one margin per language


def word_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of the text's lower-cased words without punctuation; a text without words has one empty word."""
    return (word_numbers((text or b"").translate(_WORD_BYTES).split() or [b""]) % BUCKETS).astype(np.int32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
                 lang: str = "lang", epochs: int = 4) -> ToxicityModel:
    """Train on every labelled document with a text.

    Documents are dealt by hashed id into units of about ``UNIT``, which are
    stored once in the shared checkpoint folder.  In each epoch every unit
    trains its own copy of the network, and the mean of the copies is the next
    epoch's start.  One text in five only helps to calibrate the cuts.
    """
    spark = docs.sparkSession
    known = labels.where(column(label).isin(0, 1)).select(column(doc_id).alias("id"), column(label).cast("int").alias("label"))
    units = max(1, -(-known.count() // UNIT))
    rows = docs.where(column(text).isNotNull()).select(
        column(doc_id).alias("id"), column(text).alias("text"), column(lang).cast("string").alias("lang"))
    found = add_text_columns(rows, "words binary", lambda: lambda texts: [[word_buckets(t).astype("<u2").tobytes() for t in texts]])
    folder = f"{checkpoint_root(spark)}/toxicity-{uuid.uuid4().hex}"
    # Words are a third of the text's size, so texts are never moved.  The merge join keeps labels out of the executors' memory.
    (found.drop("text").join(known.hint("merge"), "id")
     .withColumn("unit", F.pmod(F.xxhash64("id"), F.lit(units)).cast("int")).repartition(units, "unit")
     .groupBy("unit").agg(F.sort_array(F.collect_list(F.struct("id", "label", "lang", "words"))).alias("texts"))
     .select("unit", "texts.label", "texts.lang", "texts.words").write.parquet(folder))
    stored = spark.read.schema("unit int, label array<int>, lang array<string>, words array<binary>").parquet(folder)

    counts = totals(stored, count_words, "lang string, bucket int", ["clean", "toxic", "words"])
    names = sorted({name for name in counts["lang"] if name is not None}) or [""]
    clean_texts, toxic_texts = (np.bincount(counts["bucket"], counts[kind], BUCKETS) for kind in ("clean", "toxic"))
    spoken = np.full((BUCKETS, len(names)), 0.1)
    told = counts[counts["lang"].notna()]
    spoken[told["bucket"], np.searchsorted(names, told["lang"].to_numpy(str))] += told["words"]
    texts = totals(stored, count_texts, "label int", ["texts"]).set_index("label")["texts"]
    network, common = first_network(clean_texts, toxic_texts, int(texts.get(0, 0)), int(texts.get(1, 0)))
    for epoch in range(epochs):
        shared = spark.sparkContext.broadcast((network, common))
        trained = totals(stored, lambda unit, *rows: train_unit(*shared.value, epoch, unit, *rows), "place int", ["copies", *VALUES])
        place, copies = trained["place"].to_numpy(int), trained["copies"].to_numpy(float)
        network = network.copy()
        network[place] = trained[VALUES].to_numpy(float) / FIXED / copies[:, None]
        shared.unpersist()

    embed, _, filters, output, offset, _ = parts(network)
    taps = [np.stack([embed @ tap for tap in own]).astype(np.float32) for own in filters]
    model = ToxicityModel(taps, output.astype(np.float32), float(offset[0]),
                          np.log(spoken / spoken.sum(axis=0)).astype(np.float32), np.zeros(len(names)))
    shared = spark.sparkContext.broadcast((network, model.language_words))
    margins = totals(stored, lambda unit, *rows: held_margins(*shared.value, *rows), "spoken int, label int, margin int", ["texts"])
    cut = best_cut(margins, 0.0)
    model.cuts = np.array([best_cut(margins[margins["spoken"] == k], cut) for k in range(len(names))])
    return model


def totals(stored: DataFrame, work: Callable[..., pd.DataFrame], keys: str, values: list[str]) -> pd.DataFrame:
    """Sums of whole numbers by key over what ``work`` returns for each unit; the order of the units doesn't matter."""
    schema = f"{keys}, {', '.join(f'{name} long' for name in values)}"
    types, names = to_arrow_schema(StructType.fromDDL(schema)), [part.split()[0] for part in keys.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            for k in range(batch.num_rows):
                unit, label, lang, words = (batch.column(name)[k] for name in ("unit", "label", "lang", "words"))
                ids = [np.frombuffer(one.as_buffer(), "<u2").astype(np.int32) for one in words.values]
                found = work(unit.as_py(), label.values.to_numpy(), lang.as_py(), ids)
                so_far = found if so_far is None else pd.concat([so_far, found]).groupby(names, dropna=False, as_index=False).sum()
        if so_far is not None:
            yield pa.RecordBatch.from_pandas(so_far, types, preserve_index=False)

    return stored.mapInArrow(each, schema).groupBy(*names).agg(*[F.sum(name).alias(name) for name in values]).toArrow().to_pandas()


def count_texts(unit: int, label: np.ndarray, lang: list[str | None], words: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"label": [0, 1], "texts": np.bincount(label, minlength=2)})


def count_words(unit: int, label: np.ndarray, lang: list[str | None], words: list[np.ndarray]) -> pd.DataFrame:
    """By language and bucket: clean texts and toxic texts that hold it, and how often it occurs."""
    counts: dict[str | None, np.ndarray] = {}
    for kind, name, ids in zip(label, lang, words, strict=True):
        own = counts.setdefault(name, np.zeros((3, BUCKETS), np.int64))
        own[kind, np.unique(ids)] += 1
        np.add.at(own[2], ids, 1)
    return pd.concat([pd.DataFrame({"lang": pd.Series([name] * len(at), dtype=object), "bucket": at, "clean": own[0, at],
                                    "toxic": own[1, at], "words": own[2, at]})
                      for name, own in counts.items() for at in [np.flatnonzero(own[2])]])


def parts(network: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Views of a network: embeddings and their pace, filters by width, output, offset, and the pace of these three.

    A network is one array, a row per bucket and some more for the rest.  The
    pace is the sum of a weight's squared gradients, which slows it down.
    """
    rest = network[BUCKETS:].reshape(-1)
    ends = np.cumsum([0, *(width * SIZE * FILTERS for width in WIDTHS)])
    filters = [rest[a:b].reshape(-1, SIZE, FILTERS) for a, b in zip(ends, ends[1:])]
    weights = ends[-1] + len(WIDTHS) * FILTERS + 1
    return network[:BUCKETS, :SIZE], network[:BUCKETS, SIZE:], filters, rest[ends[-1]:weights - 1], rest[weights - 1:weights], rest[weights:2 * weights]


def first_network(clean_texts: np.ndarray, toxic_texts: np.ndarray, clean: int, toxic: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The untrained network, and which buckets are common.

    Buckets seen in few texts keep an empty embedding: they could only teach the
    network single texts by heart.
    """
    draw = np.random.default_rng(seed)
    common = toxic_texts + clean_texts >= 8 + (clean + toxic) // 400
    weights = sum(WIDTHS) * SIZE * FILTERS + len(WIDTHS) * FILTERS + 1
    network = np.zeros((BUCKETS + -(-2 * weights // (2 * SIZE)), 2 * SIZE))
    embed, embed_pace, filters, output, _, pace = parts(network)
    embed[:] = draw.normal(0, 0.1, embed.shape)
    # The first dimension starts as the word's evidence: how much likelier toxic texts are to hold it, shrunk for rare words.
    share = (toxic + 1) / (clean + toxic + 2)
    embed[:, 0] = np.log((toxic_texts + 10 * share) / (toxic_texts + clean_texts + 10) / share)
    embed *= common[:, None]
    for own in filters:
        own[:] = draw.normal(0, 0.3, own.shape)
        own[:, 0] = np.abs(own[:, 0])
    output[:] = np.abs(draw.normal(0, 0.3, output.shape))
    embed_pace[:] = pace[:] = 1e-3
    return network, common


def respond(embed: np.ndarray, filters: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter to a text, and where it lies; the text is followed by empty embeddings.

    Long texts are read in pieces, each with the words that its last windows reach.
    """
    top, at = np.full(len(WIDTHS) * FILTERS, -np.inf), np.zeros(len(WIDTHS) * FILTERS, int)
    for start in range(0, len(ids), PIECE):
        embedded = embed[ids[start:start + PIECE + max(WIDTHS) - 1]]
        for k, own in enumerate(filters):
            total = embedded @ own[0]
            for j in range(1, len(own)):
                total[:-j] += (embedded @ own[j])[j:]
            total = total[:PIECE]
            best = total.argmax(axis=0)
            value, here = total[best, np.arange(FILTERS)], slice(k * FILTERS, (k + 1) * FILTERS)
            at[here] = np.where(value > top[here], best + start, at[here])
            top[here] = np.maximum(value, top[here])
    return top, at


def train_unit(network: np.ndarray, common: np.ndarray, epoch: int, unit: int, label: np.ndarray, lang: list[str | None],
               words: list[np.ndarray], batch: int = 32, seed: int = 7) -> pd.DataFrame:
    """One epoch over the unit's texts on a copy of the network: its changed rows, as whole multiples of 1 / FIXED."""
    before, network = network, network.copy()
    embed, embed_pace, filters, output, offset, pace = parts(network)
    rest = network[BUCKETS:].reshape(-1)[:len(pace)]
    rate = 0.1 / (1 + epoch / 2)
    train = np.flatnonzero(np.arange(len(words)) % 5 != 4)
    for some in np.array_split(np.random.default_rng([seed, epoch, unit]).permutation(train), max(1, len(train) // batch)):
        grads = [np.zeros(own.shape) for own in filters]
        grad_output, grad_offset, touched, changes = np.zeros(output.shape), 0.0, [], []
        for i in some:
            top, at = respond(embed, filters, words[i])
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ output + offset[0], -30, 30))) - label[i]) / len(some)
            grad_output += error * active
            grad_offset += error
            back = error * output * (top > 0)
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    place = at[own] + j
                    inside = place < len(words[i])
                    ids = words[i][place[inside]]
                    grads[k][j][:, inside] += embed[ids].T * back[own][inside]
                    touched.append(ids)
                    changes.append(filters[k][j].T[inside] * back[own][inside, None])
        if touched:
            ids, where = np.unique(np.concatenate(touched), return_inverse=True)
            change = np.zeros((len(ids), SIZE))
            np.add.at(change, where, np.concatenate(changes))
            change *= common[ids, None]
            embed_pace[ids] += change ** 2
            embed[ids] -= rate * change / np.sqrt(embed_pace[ids])
        grad = np.concatenate([*(own.ravel() for own in grads), grad_output, [grad_offset]])
        pace += grad ** 2
        rest -= rate * grad / np.sqrt(pace)
    changed = np.flatnonzero((network != before).any(axis=1))
    values = np.rint(network[changed] * FIXED).astype(np.int64)
    return pd.DataFrame(values, columns=VALUES).assign(place=changed, copies=1)[["place", "copies", *VALUES]]


def held_margins(network: np.ndarray, language_words: np.ndarray, label: np.ndarray, lang: list[str | None],
                 words: list[np.ndarray]) -> pd.DataFrame:
    """Texts that took no part in training, counted by spoken language, label and margin in steps of 1 / STEPS."""
    embed, _, filters, output, offset, _ = parts(network)
    held = range(4, len(words), 5)
    margins = [round(float(np.maximum(respond(embed, filters, words[i])[0], 0) @ output + offset[0]) * STEPS) for i in held]
    spoken = [int(language_words[words[i]].sum(axis=0).argmax()) for i in held]
    found = pd.DataFrame({"spoken": spoken, "label": label[4::5], "margin": margins, "texts": 1})
    return found.groupby(["spoken", "label", "margin"], as_index=False).sum()


def best_cut(margins: pd.DataFrame, otherwise: float) -> float:
    """The margin above which calling a text toxic makes the fewest errors, from counted margins (label, margin, texts).

    Among equally good cuts it takes the one with the widest gap around it.  A
    cut must find at least ten toxic texts and twice as many as it calls toxic
    wrongly; if none does, the answer is ``otherwise``.
    """
    toxic = margins["texts"] * margins["label"]
    each = pd.DataFrame({"toxic": toxic, "clean": margins["texts"] - toxic}).groupby(margins["margin"]).sum().sort_index()
    m = each.index.to_numpy(float) / STEPS
    right, wrong = (np.cumsum(each[kind].to_numpy()[::-1])[::-1][1:] for kind in ("toxic", "clean"))
    gap = np.diff(m)
    fit = np.flatnonzero((right >= 10) & (right >= 2 * wrong))
    if not len(fit):
        return otherwise
    best = fit[np.lexsort((-gap[fit], (wrong - right)[fit]))[0]]
    return float((m[best] + m[best + 1]) / 2)


def toxicity_work(model: ToxicityModel) -> GroupWork:
    def work(texts: list[bytes | None]) -> tuple[list, list]:
        each = [word_buckets(text) for text in texts]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        ids, starts = np.concatenate(each), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        left = np.repeat(starts + sizes, sizes) - np.arange(len(ids))  # words from here to the text's end
        margins = np.full(len(texts), model.offset)
        for k, taps in enumerate(model.taps):
            total = taps[0][ids]
            for j in range(1, len(taps)):
                total[:-j] += np.where((left > j)[:-j, None], taps[j][ids[j:]], 0)
            top = np.maximum(np.maximum.reduceat(total, starts, axis=0), 0)
            margins += top @ model.output[k * FILTERS:(k + 1) * FILTERS]
        spoken = np.add.reduceat(model.language_words[ids], starts, axis=0).argmax(axis=1)
        score = 1 / (1 + np.exp(-np.clip(margins - model.cuts[spoken] + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))
        return score, (score >= THRESHOLD).astype(np.int32)

    return work


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Null and empty texts are scored like a text of one empty word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, "score double, predicted int", lambda: toxicity_work(shared.value), text)
