"""SimHash fingerprints of texts, all pairs within a Hamming radius, and near copies of given texts.

Every pair of neighbouring words casts a weighted vote on each bit of the
fingerprint, for or against as the pair's hash says; the sign of the sum is the
bit.  Texts that share many word pairs get fingerprints that differ in few bits,
while unrelated texts, which share common words but few pairs, differ in half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved
from shelfwise.llm.text_arrays import blocks, mix, word_hashes

BITS = 256
#: Terms share this many vote patterns, each of them used with either sign.
PATTERNS = 2048
#: Queries (32 bytes each) that every task holds at once; more are answered in several passes.
QUERIES_PER_PASS = 1 << 20


def vote_patterns() -> np.ndarray:
    """One row of +1 and -1 votes for each pattern."""
    words = mix(np.arange(1, PATTERNS * BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(words.view(np.uint8)).reshape(PATTERNS, BITS).astype(np.float32) * 2 - 1


def fingerprints_of(column: pa.Array, patterns: np.ndarray) -> np.ndarray:
    """The fingerprint of each text as a row of BITS / 8 bytes.

    A term's weight is the square root of its count, so that a phrase repeated
    a thousand times doesn't outvote the rest.  The last word of a text has no
    neighbour and votes alone.
    """
    out = [np.zeros((0, BITS // 8), np.uint8)]
    for _, _, data, bounds in blocks(column):
        words, first = word_hashes(data, bounds)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        neighbour = np.append(words[1:], np.uint64(0))[: len(words)]
        neighbour[first[1:][first[1:] > first[:-1]] - 1] = 0
        words = mix(words + mix(neighbour))
        order = np.lexsort((words, text_of))
        words, text_of = words[order], text_of[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(words)))
        words, text_of = words[at], text_of[at]
        sign = np.where((words >> np.uint64(63)).astype(bool), 1.0, -1.0)
        slot = text_of * PATTERNS + (words % np.uint64(PATTERNS)).astype(np.int64)
        for low in range(0, len(first) - 1, 1024):  # 8 MB of votes at once
            high = min(low + 1024, len(first) - 1)
            a, b = np.searchsorted(text_of, [low, high])
            votes = np.bincount(slot[a:b] - low * PATTERNS, np.sqrt(counts[a:b]) * sign[a:b], (high - low) * PATTERNS)
            sums = votes.astype(np.float32).reshape(-1, PATTERNS) @ patterns
            out.append(np.packbits(sums > 0, axis=1))
    return np.concatenate(out)


def fingerprint_texts(docs: DataFrame, **texts: str) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``texts`` maps each new column to the text column it is made from; all
    other columns of ``docs`` pass through.  A fingerprint is a binary of 32
    bytes.  Equal texts have equal fingerprints; a null or empty text has the
    fingerprint of all zeros.
    """
    kept = [name for name in docs.columns if name not in texts.values()]
    schema = ", ".join([f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept] + [f"`{name}` binary" for name in texts])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = vote_patterns()
        for batch in batches:
            made = [pa.array([row.tobytes() for row in fingerprints_of(batch[text], patterns)], pa.binary()) for text in texts.values()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *made], [*kept, *texts])

    return docs.mapInArrow(fingerprint, schema)


def bits_of(fingerprint: Column | str, first: int, count: int = 8) -> Column:
    """``count`` bytes of a fingerprint from byte ``first`` on, as a number."""
    text = F.hex(F.substring(fingerprint, first + 1, count))
    high, low = F.conv(F.substring(text, 1, count), 16, 10), F.conv(F.substring(text, count + 1, count), 16, 10)
    return F.shiftleft(high.cast("bigint"), 4 * count).bitwiseOR(low.cast("bigint"))


def distance(a: Column | str, b: Column | str) -> Column:
    """The number of bits in which two fingerprints differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(bits_of(a, k).bitwiseXOR(bits_of(b, k))) for k in range(0, BITS // 8, 8)])


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of bits that two fingerprints have in common, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def close_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs (query, fingerprint) of distinct fingerprints at most ``radius`` bits apart, with ``bits_apart``.

    ``queries`` and ``table`` have a column ``fingerprint``.  The bits are cut
    into radius + 1 blocks.  Two fingerprints within the radius agree in one
    block at least, so one table keyed by each block finds every pair.
    Repeated fingerprints are looked up once.  Null fingerprints match none.
    This suits small radii; edited texts are further apart, see ``near_copies``.
    """
    blocks_wanted = radius + 1
    if BITS // 8 % blocks_wanted:
        raise ValueError(f"radius + 1 must divide {BITS // 8}")
    width = BITS // 8 // blocks_wanted

    def keyed(df: DataFrame, name: str) -> DataFrame:
        block = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.substring("fingerprint", k * width + 1, width).alias("bits")) for k in range(blocks_wanted)]))
        return df.select("fingerprint").where("fingerprint is not null").distinct().select(F.col("fingerprint").alias(name), block.alias("block"))

    pairs = keyed(queries, "query").join(keyed(table, "fingerprint"), "block")
    apart = distance("query", "fingerprint")
    return pairs.select("query", "fingerprint", apart.alias("bits_apart")).where(F.col("bits_apart") <= radius).distinct()


def radius_of(similarity: float) -> int:
    """How many bits apart texts may be whose sets of word pairs have this Jaccard similarity.

    Each bit differs with the probability angle / pi of their vectors.  Two
    standard deviations above the mean take in 97 % of the pairs that are just so similar, and more of closer ones.
    """
    differs = acos(2 * similarity / (1 + similarity)) / pi
    return round(BITS * differs + 2 * sqrt(BITS * differs * (1 - differs)))


def rows_within(queries: np.ndarray, table: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query that has any, the rows of ``table`` at most ``radius`` bits away; both have four 64-bit words a row."""
    first, second = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
    for k, query in enumerate(queries):
        # Half of the bits rule out nearly all rows.
        at = np.flatnonzero(np.bitwise_count(first ^ query[0]) + np.bitwise_count(second ^ query[1]) <= radius)
        at = at[np.bitwise_count(table[at] ^ query).sum(axis=1, dtype=np.int64) <= radius]
        if len(at):
            yield k, at


def near_copies(queries: DataFrame, table: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents of ``table`` (doc_id, fingerprint) close to each distinct fingerprint of ``queries``.

    Returns ``fingerprint`` and ``close_ids``, the sorted doc_ids of all rows within
    ``radius_of(similarity)`` bits, those with the same fingerprint included.  At
    such a radius blocks of bits hardly narrow the search, so every query
    is compared with every row.  Null fingerprints and fingerprints without a close row are left out.
    """
    spark, radius = table.sparkSession, radius_of(similarity)
    wanted = saved(spark, queries.select("fingerprint").where("fingerprint is not null").distinct(), "wanted_fingerprints")
    rows = table.selectExpr("cast(doc_id as bigint) doc_id", "fingerprint").where("doc_id is not null and fingerprint is not null")
    words = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)

    def one_pass(some: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(words(some.toArrow()["fingerprint"]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                found = [(shared.value[k].tobytes(), ids[at]) for k, at in rows_within(shared.value, words(batch["fingerprint"]), radius)]
                columns = [pa.array([query for query, _ in found], pa.binary()), pa.array([close for _, close in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["fingerprint", "close_ids"])

        # Each pass is written before the next begins, so only one set of queries is held at a time.
        found = saved(spark, rows.mapInArrow(search, "fingerprint binary, close_ids array<bigint>"), "near_copies")
        shared.destroy()
        return found

    passes = max(1, -(-wanted.count() // QUERIES_PER_PASS))
    of_pass = F.pmod(F.xxhash64("fingerprint"), F.lit(passes))
    found = reduce(DataFrame.unionAll, [one_pass(wanted.where(of_pass == k)) for k in range(passes)])
    return found.groupBy("fingerprint").agg(F.array_sort(F.flatten(F.collect_list("close_ids"))).alias("close_ids"))
