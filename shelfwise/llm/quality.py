"""A text quality classifier learned from good examples and unlabelled text.

Only good texts are trusted as examples; bad ones are too varied to collect.
The model therefore learns from positives and from unlabelled web text, of which
an estimated share is good.  It minimises the non-negative unbiased risk: the
loss on positives, plus the loss of calling unlabelled text bad less the part
of that loss that good texts in it account for, never counted below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import blocks, word_hashes

#: Shares of the 256 byte values, shares of adjacent byte classes, and what is said of words.
CLASSES = 8
FEATURES = 256 + CLASSES * CLASSES + 5
#: How fast the score moves from 0 to 1 with the model's output, which aims at -1 for bad texts and 1 for good ones.
STEEPNESS = 4


def byte_classes() -> np.ndarray:
    """0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 sentence mark, 7 part of a letter beyond ASCII."""
    classes = np.zeros(256, np.int64)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?'\"", range(128, 256)), 1):
        classes[list(members)] = number
    return classes


def text_features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES numbers between 0 and 1 for each text; an empty text has zeros."""
    classes, out = byte_classes(), [np.zeros((0, FEATURES), np.float32)]
    for _, _, data, bounds in blocks(column):
        words, first = word_hashes(data, bounds)
        kinds = classes[data]
        pairs = kinds[:-1] * CLASSES + kinds[1:]
        rows = np.zeros((len(bounds) - 1, FEATURES), np.float32)
        for row, a, b, u, v in zip(rows, bounds, bounds[1:], first, first[1:]):
            if a == b:
                continue
            row[:256] = np.sqrt(np.bincount(data[a:b], minlength=256) / (b - a))
            row[256:-5] = np.sqrt(np.bincount(pairs[a : b - 1], minlength=CLASSES * CLASSES) / (b - a))
            n, own = v - u, words[u:v]
            if n:
                row[-5:] = (
                    len(np.unique(own)) / n,
                    (own[1:] == own[:-1]).mean() if n > 1 else 0,
                    min(1.0, (b - a) / n / 20),
                    min(1.0, np.log10(n) / 5),
                    1,
                )
        out.append(rows)
    return np.concatenate(out)


@dataclass(frozen=True)
class QualityModel:
    """Weights over scaled features; the score is the estimated probability that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Moments:
    """Sums over the texts of one kind of all products of two features; the last feature is 1."""

    products: np.ndarray

    @property
    def count(self) -> float:
        return float(self.products[-1, -1])

    def scaled(self, change: np.ndarray) -> np.ndarray:
        """Mean products of the features after the linear map ``change``."""
        return change @ (self.products / self.count) @ change.T


def fit_nonnegative_risk(positive: Moments, unlabelled: Moments, prior: float, decay: float = 0.1) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model under squared loss.

    That risk depends on the texts through their moments alone, so it is exact
    for any number of them.  With ``a`` the loss on positives and ``b`` the loss of
    calling unlabelled text bad (less what good texts account for), the minimum
    of ``a + max(0, b)`` also minimises ``a + share * b``, with a share of 1 if ``b``
    isn't negative there, else with the share that brings ``b`` to zero.
    """
    mean = unlabelled.products[-1, :-1] / unlabelled.count
    spread = np.diag(unlabelled.products)[:-1] / unlabelled.count - mean**2
    scale = np.sqrt(np.maximum(spread, 0)) + 1e-2
    change = np.diag(np.append(1 / scale, 1.0))
    change[:-1, -1] = -mean / scale
    good, mixed = positive.scaled(change), unlabelled.scaled(change)
    penalty = decay * np.eye(len(good))

    def best(share: float) -> np.ndarray:
        return np.linalg.solve(prior * (1 - share) * good + share * mixed + penalty, prior * (1 + share) * good[-1] - share * mixed[-1])

    def called_bad(weights: np.ndarray) -> float:
        """The mean of (output + 1) squared over bad texts, times their share."""
        loss = lambda products: weights @ products @ weights + 2 * weights @ products[-1] + 1
        return loss(mixed) - prior * loss(good)

    low, high = 0.0, 1.0
    if called_bad(best(high)) < 0:
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if called_bad(best(middle)) >= 0 else (low, middle)
        high = low
    weights = STEEPNESS * best(high)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]), prior)


def text_moments(texts: DataFrame) -> tuple[Moments, Moments]:
    """Moments of the rows of ``texts`` (text, trusted) that are trusted, and of all rows.

    A task adds up what it reads and hands on one matrix per kind, line by line;
    there are a few tasks per core, however many files the texts lie in.
    """
    size = FEATURES + 1

    def lines(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([sums[line].tobytes() for line in at], pa.binary())], ["line", "sums"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            rows = np.c_[text_features(batch["text"]), np.ones(batch.num_rows)]
            trusted = rows[np.asarray(batch["trusted"].to_numpy(zero_copy_only=False), bool)]
            sums += trusted.T @ trusted, rows.T @ rows
        yield from lines(sums.reshape(2 * size, size))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * size, size))
        for batch in batches:
            for line, part in zip(batch["line"].to_pylist(), batch["sums"].to_pylist()):
                sums[line] += np.frombuffer(part)
        yield from lines(sums)

    schema, tasks = "line bigint, sums binary", 4 * texts.sparkSession.sparkContext.defaultParallelism
    # Each line is finished by one task, so the driver gets two matrices.
    found = texts.coalesce(tasks).mapInArrow(measure, schema).repartition(16, "line").mapInArrow(add, schema).toArrow()
    sums = np.zeros((2 * size, size))
    for line, total in zip(found["line"].to_pylist(), found["sums"].to_pylist()):
        sums[line] = np.frombuffer(total)
    return Moments(sums[:size]), Moments(sums[size:])


def train_quality_model(docs: DataFrame, labels: DataFrame, most_examples: int = 10_000) -> QualityModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Trusted positives are texts with quality 1: all of them, or about
    ``most_examples`` chosen by a hash of doc_id.  All rows of ``docs`` are the
    unlabelled text, those without an id too.  The class prior is the share of
    quality 1 among the labels.  Returns None if there is no positive or no text.
    """
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("example")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    known = docs.select("doc_id").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = known.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    if not counts["good"]:
        return None
    good = known.where("quality = 1").where(draw < most_examples / counts["good"]).select("doc_id").distinct()
    # About most_examples ids are sent to all tasks.
    texts = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("trusted", F.lit(True))), "doc_id", "left")
    positive, unlabelled = text_moments(texts.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    if not positive.count:
        return None
    return fit_nonnegative_risk(positive, unlabelled, min(0.99, max(0.01, counts["good"] / counts["n"])))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability that a text is good, to the rows of ``docs``.

    The score depends on the whole ``text`` alone; a null text counts as empty.
    Without a model (nothing to learn from) every score is 1, so that nothing
    is rejected.  A column named score in ``docs`` is replaced.
    """
    kept = [name for name in docs.columns if name.lower() != "score"]
    if model is None:
        return docs.select(*kept).withColumn("score", F.lit(1.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(text_features(batch["text"])).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), scores], [*kept, "score"])

    schema = docs.select(*kept).withColumn("score", F.lit(1.0)).schema
    return docs.select(*kept).mapInArrow(score, schema)
