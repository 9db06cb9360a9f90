"""Scoring texts by the probability of all their segmentations into subwords.

The vocabulary is a public tokenizer's.  Its order gives each piece a first
score; what the pieces are worth in this corpus is then learned from the words
of all training documents.  A word's probability is the sum over every way to
cut it into pieces, found by a forward recursion in log space; a word that the
corpus has counts as one more piece, as long as itself.  A text's probability is the product
over its words and one end mark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved
from shelfwise.llm.secret_scan import read_ranks, vocabulary_file
from shelfwise.llm.text_arrays import HashIndex, blocks, span_hashes, text_bytes, word_bounds

#: Longer words are cut step by step instead of many at a time.
LONG_WORD = 2048
#: About how many pairs of a place and a piece length are looked at together.
CELLS = 1 << 21
#: Words whose figures every task holds; all other words are joined.
COMMON_WORDS = 1 << 17


class PieceModel:
    """Log probabilities (base e) of the vocabulary's pieces."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.pieces, self.log_p = pieces, log_p
        self.longest = max(map(len, pieces), default=0)
        data, bounds = _joined(pieces)
        self.index = HashIndex(span_hashes(data, bounds[:-1], bounds[1:], fold_case=False))

    @classmethod
    def from_vocabulary(cls, ranks: dict[bytes, int]) -> PieceModel:
        """A piece may begin with the space before a word; the earlier a piece was merged, the likelier it is at first."""
        in_word = re.compile(rb" ?[^A-Z\x09-\x0D\x20]*")
        usable = [piece for piece in sorted(ranks, key=ranks.get) if in_word.fullmatch(piece)]
        share = 1 / np.arange(10, len(usable) + 10)
        return cls(usable, np.log(share / share.sum()))

    def _edges(self, data: np.ndarray, room: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each length up to ``depth`` and each place the piece that begins there, or -1, and its log probability.

        ``room`` is the number of bytes from each place to the end of its word.
        """
        edges = np.full((depth + 1, len(data)), -1, np.int32)
        at = np.arange(len(data))
        for length in range(1, depth + 1):
            at = at[room[at] >= length]
            edges[length, at] = self.index.find(span_hashes(data, at, at + length, fold_case=False))
        return edges, np.where(edges >= 0, self.log_p[edges], -np.inf)

    def _sums(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backward: bool) -> np.ndarray:
        """Log probability of what lies before (or after) each position of each word, over all segmentations."""
        sums = np.full(scores.shape[1] + len(starts) + 1, -np.inf)  # a word of n bytes has n + 1 positions
        base = starts + np.arange(len(starts))
        order = np.argsort(-lengths, kind="stable")
        base, starts, lengths = base[order], starts[order], lengths[order]
        sums[base + lengths if backward else base] = 0
        for step in range(1, int(lengths.max(initial=0)) + 1):
            n = int(np.searchsorted(-lengths, -step, side="right"))
            reach = np.arange(1, min(step, len(scores) - 1) + 1)[:, None]
            if backward:
                here = lengths[:n] - step
                terms = sums[base[:n] + here + reach] + scores[reach, starts[:n] + here]
            else:
                here = np.full(n, step)
                terms = sums[base[:n] + step - reach] + scores[reach, starts[:n] + step - reach]
            top = terms.max(0)
            top[np.isneginf(top)] = 0
            with np.errstate(divide="ignore"):
                sums[base[:n] + here] = np.log(np.exp(terms - top).sum(0)) + top
        return sums

    def _words(self, data: np.ndarray, bounds: np.ndarray, weigh: Callable[[np.ndarray], np.ndarray] | None, expected: np.ndarray) -> np.ndarray:
        """Log probability of words of about the same length; adds the uses of their pieces to ``expected``."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        room = np.repeat(bounds[1:], lengths) - np.arange(len(data))
        edges, scores = self._edges(data, room, min(self.longest, int(lengths.max())))
        forward = self._sums(scores, starts, lengths, backward=False)
        total = forward[starts + np.arange(len(starts)) + lengths]
        if weigh is not None:
            weights, after = weigh(total), self._sums(scores, starts, lengths, backward=True)
            word = np.repeat(np.arange(len(starts)), lengths)
            for length in range(1, len(edges)):
                ok = np.flatnonzero(edges[length] >= 0)
                share = np.exp(forward[ok + word[ok]] + scores[length, ok] + after[ok + word[ok] + length] - total[word[ok]])
                expected += np.bincount(edges[length, ok], share * weights[word[ok]], len(self.pieces))
        return total

    def _long_word(self, data: np.ndarray, weigh: Callable[[np.ndarray], np.ndarray] | None, expected: np.ndarray) -> np.ndarray:
        """The same for one long word, whose pieces are looked up stretch by stretch; only two sums per byte are kept."""
        n, depth = len(data), self.longest
        stretches = range(0, n, max(1, CELLS // (depth + 1)))
        before = np.full(n + depth + 1, -np.inf)
        before[0] = 0

        def edges_from(first: int) -> tuple[np.ndarray, np.ndarray]:
            part = data[first : first + stretches.step + depth]
            return self._edges(part, len(part) - np.arange(len(part)), depth)

        for first in stretches:
            scores = edges_from(first)[1].T[:, 1:]
            for at in range(first, min(first + stretches.step, n)):
                reached = before[at + 1 : at + depth + 1]
                np.logaddexp(reached, before[at] + scores[at - first], out=reached)
        total = before[n : n + 1].copy()
        if weigh is not None:
            weight, after = weigh(total)[0], np.full(n + depth + 1, -np.inf)
            after[n] = 0
            for first in reversed(stretches):
                edges, scores = edges_from(first)
                end = min(first + stretches.step, n)
                by_place = scores.T[:, 1:]
                for at in range(end - 1, first - 1, -1):
                    after[at] = np.logaddexp.reduce(by_place[at - first] + after[at + 1 : at + depth + 1])
                for length in range(1, depth + 1):
                    ok = np.flatnonzero(edges[length, : end - first] >= 0)
                    share = np.exp(before[first + ok] + scores[length, ok] + after[first + ok + length] - total)
                    expected += np.bincount(edges[length, ok], share * weight, len(self.pieces))
        return total

    def word_scores(
        self, data: np.ndarray, bounds: np.ndarray, weigh: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word (with the space before it) over all segmentations.

        ``weigh`` turns these, and the numbers of their words, into weights of the
        words; then the expected number of uses of each piece is returned too.
        Words of about the same length are handled together, in lots of bounded size.
        """
        total, expected = np.zeros(len(bounds) - 1), np.zeros(len(self.pieces))
        lengths = np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        size = lengths[order]
        lot = np.cumsum(size * np.minimum(size, self.longest)) // CELLS
        doubled = np.ceil(np.log2(np.maximum(size, 1)))
        new = (np.diff(lot) > 0) | (np.diff(doubled) > 0) | (size[1:] > LONG_WORD)
        for chosen in np.split(order, np.flatnonzero(new) + 1) if len(order) else ():
            own = np.append(0, np.cumsum(lengths[chosen]))
            part = data[np.repeat(bounds[chosen] - own[:-1], lengths[chosen]) + np.arange(own[-1])]
            weights = weigh and (lambda log_p, chosen=chosen: weigh(log_p, chosen))
            if len(part) > LONG_WORD and len(chosen) == 1:
                total[chosen] = self._long_word(part, weights, expected)
            else:
                total[chosen] = self._words(part, own, weights, expected)
        return total, expected

    def learned(self, expected: np.ndarray) -> PieceModel:
        """The model with the expected piece counts, half a count more for each so that none is impossible."""
        return PieceModel(self.pieces, np.log((expected + 0.5) / (expected + 0.5).sum()))


@dataclass(frozen=True)
class CorpusCounts:
    """What the training documents hold: word tokens, words seen once, and texts."""

    tokens: int
    once: int
    texts: int

    @property
    def new_word(self) -> float:
        """The share of words that the corpus doesn't have yet, by how many it has only once."""
        return (self.once + 1) / (self.tokens + 2)

    def word(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word as a piece of its own, seen ``n`` times."""
        return (1 - self.new_word) * np.maximum(n, 0) / max(self.tokens, 1)

    def score(self, n: np.ndarray, log_pieces: np.ndarray) -> np.ndarray:
        """log10 probability that the next token is this word."""
        with np.errstate(divide="ignore"):
            whole, cut = np.log(self.word(n)), np.log(self.new_word) + log_pieces
        return (np.logaddexp(whole, cut) + np.log((self.tokens + 1) / (self.tokens + self.texts + 2))) / np.log(10)

    @property
    def end(self) -> float:
        """log10 probability that the text ends here."""
        return float(np.log10((self.texts + 1) / (self.tokens + self.texts + 2)))


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(piece) for piece in pieces], dtype=np.int64))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (text, learn) in lower case with its count in the rows to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = np.asarray(batch["learn"].to_numpy(zero_copy_only=False), np.float64)
            for low, high, data, bounds in blocks(batch["text"], 8 << 20):
                starts, ends, first = word_bounds(data, bounds)
                hashes, at, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                counts = np.bincount(word, np.repeat(learn[low:high], np.diff(first)), len(hashes)).astype(np.int64)
                whole = data.tobytes()
                words = [whole[a:b].lower() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()), pa.array(counts)], ["hash", "word", "n"])

    rows = docs.select("text", "learn").mapInArrow(count, "hash bigint, word binary, n bigint")
    return rows.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each after one space."""
    data, bounds = text_bytes(column)
    return np.insert(data, bounds[:-1], 32), bounds + np.arange(len(bounds))


def word_blocks(batch: pa.RecordBatch, words: int = 20_000) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, words):
        yield batch.slice(first, words)


def learn_pieces(words: DataFrame, model: PieceModel, corpus: CorpusCounts, rounds: int) -> PieceModel:
    """Re-estimate the piece probabilities from all word counts, ``rounds`` times (expectation maximisation).

    An occurrence teaches the pieces as much as it would surprise a corpus
    that has the other occurrences of the word only.
    """
    seen = words.where("n > 0").select("word", "n")
    for _ in range(rounds):
        current = words.sparkSession.sparkContext.broadcast((model.pieces, model.log_p))

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            pieces = PieceModel(*current.value)
            total = np.zeros(len(pieces.pieces))
            for batch in batches:
                for part in word_blocks(batch):
                    n = np.asarray(part["n"], np.float64)
                    surprise = lambda log_p, at, n=n: n[at] / (1 + corpus.word(n[at] - 1) / np.exp(log_p + np.log(corpus.new_word)).clip(1e-300))
                    total += pieces.word_scores(*spaced(part["word"]), surprise)[1]
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "expected"])

        # One row per piece of the vocabulary at most.
        sums = seen.mapInArrow(expect, "piece bigint, expected double").groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        expected = np.zeros(len(model.pieces))
        expected[sums["piece"].to_numpy()] = sums["expected"].to_numpy()
        model = model.learned(expected)
        current.unpersist()
    return model


def scored_words(words: DataFrame, model: PieceModel, corpus: CorpusCounts) -> DataFrame:
    """hash, n and ``score``: the log10 probability of each word under the model."""
    shared = words.sparkSession.sparkContext.broadcast((model.pieces, model.log_p))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(*shared.value)
        for batch in batches:
            for part in word_blocks(batch):
                scores = corpus.score(np.asarray(part["n"], np.float64), pieces.word_scores(*spaced(part["word"]))[0])
                yield pa.RecordBatch.from_arrays([part["hash"], part["n"], pa.array(scores)], ["hash", "n", "score"])

    return words.select("hash", "word", "n").mapInArrow(score, "hash bigint, n bigint, score double")


PARTS = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, hash bigint, times bigint"


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None, rounds: int = 2) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text); learn from the rows where ``held_out`` is false.

    Returns per row: doc_id, held_out, n_tokens (words and one end mark),
    n_known (tokens seen in learning), train_tokens, base_score (log10
    probability under smoothed token counts) and score (under the subword
    model).  A null text is empty and has the end mark alone.  Repeated rows
    are scored each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = saved(spark, word_counts(rows.select("text", (~F.col("held_out")).alias("learn"))), "words")
    texts = rows.where("not held_out").count()
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct"), F.count(F.when(F.col("n") == 1, 1)).alias("once")).first()
    corpus = CorpusCounts(sizes["tokens"], sizes["once"], texts)
    tokens, distinct = sizes["tokens"] + texts, sizes["distinct"] + (texts > 0)
    model = PieceModel.from_vocabulary(read_ranks(vocabulary_file(tokenizer_dir)))
    model = learn_pieces(words, model, corpus, rounds)
    scored = saved(spark, scored_words(words, model, corpus), "scored_words")

    scale = tokens + 0.5 * (distinct + 1)
    base_of = lambda n: np.log10((n + 0.5) / scale)
    common = scored.orderBy(F.desc("n"), "hash").limit(COMMON_WORDS).toArrow()
    shared = spark.sparkContext.broadcast(tuple(common[name].to_numpy() for name in ("hash", "n", "score")))
    end = (float(base_of(texts)), corpus.end, int(texts > 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, scores = shared.value
        index = HashIndex(hashes.view(np.uint64))
        known, base, scores = np.append(n > 0, False), np.append(base_of(n), 0.0), np.append(scores, 0.0)
        for batch in batches:
            for low, high, data, bounds in blocks(batch["text"]):
                starts, ends, first = word_bounds(data, bounds)
                own = span_hashes(data, starts, ends)
                at = index.find(own)
                text_of = np.repeat(np.arange(high - low), np.diff(first))
                sums = [np.bincount(text_of, values[at], high - low) for values in (known, base, scores)]
                rare = np.flatnonzero(at < 0)
                order = rare[np.lexsort((own[rare], text_of[rare]))]
                rare_text, rare_hash = text_of[order], own[order]
                new = np.flatnonzero(np.append(True, (rare_text[1:] != rare_text[:-1]) | (rare_hash[1:] != rare_hash[:-1]))[: len(order)])
                times = np.diff(np.append(new, len(order)))
                rare_text, rare_hash = rare_text[new], rare_hash[new]
                # What is known of a text already goes with its first rare word, or with a row of its own.
                alone = np.setdiff1d(np.arange(high - low), rare_text)
                rows = np.append(rare_text, alone)
                lead = np.ones(len(rows), bool)
                lead[1 : len(rare_text)] = rare_text[1:] != rare_text[:-1]
                with_end = [np.diff(first) + 1, sums[0].astype(np.int64) + end[2], sums[1] + end[0], sums[2] + end[1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[name].slice(low, high - low).take(pa.array(rows)) for name in ("row", "doc_id", "held_out")),
                        *(pa.array(np.where(lead, values[rows], 0)) for values in with_end),
                        pa.array(np.append(rare_hash.view(np.int64), np.zeros(len(alone), np.int64)), mask=np.arange(len(rows)) >= len(rare_text)),
                        pa.array(np.append(times, np.zeros(len(alone), np.int64))),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "hash", "times"],
                )

    parts = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "held_out", "text").mapInArrow(score, PARTS)
    rare = scored.select("hash", F.col("n").alias("seen"), F.col("score").alias("word_score"))
    times, seen = F.col("times"), F.coalesce("seen", F.lit(0))
    return (
        parts.join(rare, "hash", "left")
        .groupBy("row", "doc_id", "held_out")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, times).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("bigint").alias("train_tokens"),
            F.sum(F.col("base") + times * F.log10((seen + 0.5) / F.lit(float(scale)))).alias("base_score"),
            F.sum(F.col("score") + times * F.coalesce("word_score", F.lit(0.0))).alias("score"),
        )
        .drop("row")
    )
