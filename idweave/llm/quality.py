"""Quality rules: countable faults of a text, and a classifier over hashed words and character n-grams.

The classifier is a logistic regression whose features are the relative
frequencies of hashed words and of hashed byte trigrams.  It is trained on
labelled rows, its output is calibrated on rows left out of the training, and
texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from idweave.llm.texts import GroupWork, add_text_columns, column, even_sample, fold_of, word_numbers

BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"


@dataclass
class QualityModel:
    """A weight per word bucket, then per trigram bucket; slope and offset turn the sum into a probability."""
    weights: np.ndarray
    slope: float
    offset: float


def _features(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of the byte trigrams of a text."""
    data = np.frombuffer(text + b"  ", np.uint8).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return word_numbers(words) % BUCKETS, ((code * np.uint32(2654435761)) >> np.uint32(16)) + BUCKETS


def _frequencies(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Used buckets of a text with their relative frequencies, words and trigrams each summing to one."""
    text = text or b""
    used, values = [], []
    for part in _features(text, text.split()):
        ids, counts = np.unique(part, return_counts=True)
        used.append(ids.astype(np.int32))
        values.append((counts / max(len(part), 1)).astype(np.float32))
    return np.concatenate(used), np.concatenate(values)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                text: str = "text", most_rows: int = 1000) -> QualityModel:
    """Train on at most ``most_rows`` labelled documents of either class, those of smallest hashed id.

    Rows with a null label or text are left out.  With one class only, every
    text gets that class's share as its probability.
    """
    known = labels.where(column(label).isin(0, 1)).select(column(doc_id).alias("id"), column(label).cast("int").alias("label"))
    picked = even_sample(known, "label", (0, 1), "id", most_rows)
    rows = (docs.select(column(doc_id).alias("id"), column(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(picked), "id").withColumn("fold", fold_of(F.col("id"), 5)))

    found = add_text_columns(rows, "used array<int>, freq array<float>",
                             lambda: lambda texts: tuple(zip(*map(_frequencies, texts), strict=True)))
    return train_quality(found.select("id", "label", "fold", "used", "freq").toArrow().sort_by("id"))


def train_quality(sample: pa.Table, rounds: int = 150) -> QualityModel:
    """Fit the weights by gradient descent on four folds and the calibration on the fifth."""
    weights = np.zeros(2 * BUCKETS)
    label = sample["label"].to_numpy().astype(float)
    share = (label.sum() + 1) / (len(label) + 2)
    if label.min(initial=1) == label.max(initial=0) or not len(label):
        return QualityModel(weights, 1.0, float(np.log(share / (1 - share))))
    row = np.repeat(np.arange(len(sample)), pc.list_value_length(sample["used"]).to_numpy())
    used, freq = (pc.list_flatten(sample[name]).to_numpy() for name in ("used", "freq"))
    inside = sample["fold"].to_numpy() != 0
    inside |= not (0 < label[inside].mean() < 1) if inside.any() else True
    freq = freq * 30.0  # frequencies are small; larger features need fewer rounds
    moment, spread, offset = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for step in range(1, rounds + 1):
        margin = np.bincount(row, freq * weights[used], len(sample)) + offset
        error = np.where(inside, 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label, 0) / inside.sum()
        gradient = np.bincount(used, freq * error[row], len(weights)) + 1e-6 * weights
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        offset -= 0.5 * error.sum()
    margin = np.bincount(row, freq * weights[used], len(sample))
    outside = ~inside if (~inside).any() and 0 < label[~inside].mean() < 1 else inside
    slope, offset = calibrate(margin[outside], label[outside])
    return QualityModel((weights * 30).astype(np.float32), slope, offset)


def calibrate(margin: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins (Newton's method, slightly damped)."""
    scale = margin.std() or 1.0
    x = np.column_stack([margin / scale, np.ones(len(margin))])
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2) * 1e-2, x.T @ (p - label) + 1e-2 * beta)
        beta -= np.clip(step, -2, 2)
    return float(beta[0] / scale), float(beta[1])


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1)
    for i in range(size):
        covered[at + i] = True
    return int(covered.sum())


def text_faults(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows of one text."""
    text = text or b""
    words = text.split()
    points = len(text) - sum(map(text.count, (bytes([b]) for b in BLANKS))) if text.isascii() else len(b"".join(words).decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), points, sum(map(text.count, (bytes([b]) for b in SYMBOLS))),
            len(lines) - len(set(lines)), repeated_window_words(words))


def quality_work(model: QualityModel, threshold: float) -> GroupWork:
    def work(texts: list[bytes | None]) -> list[list]:
        rows = []
        for text in texts:
            faults = text_faults(text)
            n_words, repeats = faults[0], faults[4]
            failed = n_words < 50 or 100 * repeats > 50 * n_words
            margin = sum(float(model.weights[part].mean()) if len(part) else 0.0
                         for part in _features(text or b"", (text or b"").split()))
            score = float(1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30))))
            rows.append((*faults, failed, score, not failed and score >= threshold))
        return list(zip(*rows, strict=True))

    return work


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.4) -> DataFrame:
    """``docs`` plus the counted faults, ``base_failed``, the probability ``score`` and the verdict ``kept``.

    A text fails the base rules with under 50 words or with more than half of
    its words in repeated three-word windows.  Null texts count as empty and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, score double, kept boolean", lambda: quality_work(shared.value, threshold), text)
