"""Removing passages that occurred before, wherever they start and end.

Every window of the wanted length is keyed by the smallest hash of the short
strings in it.  Neighbouring windows that take their key from the same place form
a fragment, so equal windows lie in fragments with equal keys, and no window
occurs twice in one fragment.  Fragments whose key occurs once can't repeat.
Of equal fragments all but the earliest repeat as a whole.  Fragments that share
a key but differ are dealt into lots of bounded size; each task sorts the
suffixes of a lot by the difference-cover method and compares the beginnings of
neighbours in that order.  A key with too many fragments for one lot is spread over
several, and the first of each window in every lot are then compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved
from shelfwise.llm.suffix_order import MOST_SYMBOLS, suffix_order
from shelfwise.llm.text_arrays import blocks, span_hashes

#: Length of the short strings that windows are keyed by.
KEY_BYTES = 24
#: Bytes keyed at once; a place within them takes PLACE_BITS of a key's order.
SEGMENT_BYTES = 8 << 20
PLACE_BITS = 24
#: About how many bytes of fragments are sorted together.
LOT_BYTES = 1 << 19
#: Stands for a null doc_id, which sorts first.
NO_ID = -(1 << 63)
POSITION = ("doc", "tag", "start")


def key_places(short: np.ndarray, windows: int, strings: int) -> np.ndarray:
    """For each window the place of the smallest of its ``strings`` short strings, the leftmost of equal ones."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, done = short & ~low | np.arange(len(short), dtype=np.uint64), 1
    while done < strings:
        step = min(done, strings - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least[:windows] & low).astype(np.int64)


def cut_fragments(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of key, text number, first byte within the block, number of windows and digest of all fragments."""
    for begin in range(0, len(data) - length + 1, SEGMENT_BYTES):
        part = data[begin : begin + SEGMENT_BYTES + length - 1]
        at = np.arange(len(part) - KEY_BYTES + 1)
        short = span_hashes(part, at, at + KEY_BYTES, fold_case=False)
        places = key_places(short, len(part) - length + 1, length - KEY_BYTES + 1)
        here = np.arange(begin, begin + len(places))
        text_of = np.searchsorted(bounds, here, side="right") - 1
        fits = here + length <= bounds[text_of + 1]
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1]) | (text_of[1:] != text_of[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(places))
        first, end = first[fits[first]], end[fits[first]]
        digests = span_hashes(part, first, end + length - 1, fold_case=False)
        yield short[places[first]], text_of[first], first + begin, end - first, digests


def fragments(texts: DataFrame, length: int) -> DataFrame:
    """Key, position (doc, tag, start), number of windows and digest of every fragment of ``texts`` (doc, tag, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, bounds in blocks(batch["text"]):
                for key, text_of, first, windows, digest in cut_fragments(data, bounds, length):
                    whose = pa.array(text_of + low)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key.view(np.int64)), batch["doc"].take(whose), batch["tag"].take(whose),
                            pa.array(first - bounds[text_of]), pa.array(windows.astype(np.int32)), pa.array(digest.view(np.int64)),
                        ],
                        ["key", *POSITION, "windows", "digest"],
                    )

    return texts.mapInArrow(cut, "key bigint, doc bigint, tag bigint, start bigint, windows int, digest bigint")


def with_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The ``wanted`` fragments (position, windows, key, lot, spread) with their bytes, read from the texts again."""
    lists = wanted.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "windows", "key", "lot", "spread")).alias("parts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                whole = (batch["text"][row].as_py() or "").encode()
                parts = pa.RecordBatch.from_struct_array(batch["parts"][row].values)
                cut = [whole[a : a + n + length - 1] for a, n in zip(parts["start"].to_pylist(), parts["windows"].to_pylist())]
                own = [pa.repeat(batch[name][row], parts.num_rows) for name in ("doc", "tag")]
                yield pa.RecordBatch.from_arrays([*own, *parts.columns, pa.array(cut, pa.binary())], ["doc", "tag", *parts.schema.names, "bytes"])

    schema = "doc bigint, tag bigint, start bigint, windows int, key bigint, lot bigint, spread boolean, bytes binary"
    return texts.join(lists, ["doc", "tag"]).select("doc", "tag", "text", "parts").mapInArrow(read, schema)


def equal_beginnings(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings of ``length`` bytes at ``a`` and ``b`` are equal, compared eight bytes at a time."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(eight).view(np.uint64).ravel()
    same = np.ones(len(a), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        same &= words[a + k] == words[b + k]
    return same


def repeats_in(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``data`` whether the window there is valid and equals an earlier valid one."""
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[valid[order]]
    new = np.append(True, ~equal_beginnings(data, order[:-1], order[1:], length))
    earliest = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = np.zeros(len(data), bool)
    repeated[order] = order != earliest
    return repeated


FOUND = "doc bigint, tag bigint, start bigint, windows int, key bigint, hash bigint"


def compare_lot(lot: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated runs of windows; and with their hashes the windows that are the first of their kind here, for spread keys."""
    lot = lot.sort_by([(name, "ascending") for name in ("key", *POSITION)])
    columns = [np.asarray(lot[name]) for name in ("key", *POSITION)]
    new = np.append(True, np.any([column[1:] != column[:-1] for column in columns], axis=0))
    lot = lot.filter(pa.array(new))  # rows that repeat doc_id and text bring their fragments again
    sizes, keys = np.asarray(lot["windows"], np.int64) + length - 1, np.asarray(lot["key"])
    first = 0
    while first < len(sizes):
        end = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), MOST_SYMBOLS, side="right")))
        if end < len(sizes) and keys[end] != keys[first]:
            end = int(np.searchsorted(keys, keys[end]))  # keys stay whole
        part, own = lot.slice(first, end - first), sizes[first:end]
        first = end
        data = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
        of = np.repeat(np.arange(len(own)), own)
        within = np.arange(len(data)) - np.repeat(np.cumsum(own) - own, own)
        valid = within < own[of] - length + 1
        repeated = repeats_in(data, valid, length)
        edge = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
        at, stop = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
        alone = np.flatnonzero(valid & ~repeated & np.asarray(part["spread"])[of])
        hashes = span_hashes(data, alone, alone + length, fold_case=False)
        for places, windows, hashed in ((at, stop - at, None), (alone, np.ones(len(alone)), hashes)):
            rows = part.take(pa.array(of[places]))
            start = np.asarray(rows["start"], np.int64) + within[places]
            marks = pa.nulls(len(places), pa.int64()) if hashed is None else pa.array(hashed.view(np.int64))
            columns = [rows["doc"], rows["tag"], pa.array(start), pa.array(np.asarray(windows, np.int32)), rows["key"], marks]
            yield from pa.table(columns, [*POSITION, "windows", "key", "hash"]).to_batches()


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows (doc, tag, start, windows) that equal an earlier window of ``texts`` (doc, tag, text)."""
    spark = texts.sparkSession
    position = F.struct(*POSITION)
    every = saved(spark, fragments(texts, length), "fragments")
    keys = every.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where("n > 1")
    shared = saved(spark, every.join(keys.select("key", (F.col("low") != F.col("high")).alias("differ")), "key"), "shared_fragments")
    firsts = saved(spark, shared.groupBy("key", "digest", "windows", "differ").agg(F.min(position).alias("first")), "first_fragments")
    copies = shared.join(firsts.select("key", "digest", "windows", "first"), ["key", "digest", "windows"]).where(position != F.col("first"))

    differing = firsts.where("differ").select("key", "first.*", "windows")
    size = F.sum(F.col("windows") + F.lit(length))
    sizes = saved(spark, differing.groupBy("key").agg(size.alias("bytes")), "key_sizes")
    lots = int((sizes.agg(F.sum("bytes")).first()[0] or 0) // LOT_BYTES + 1)
    slices = F.ceil(F.col("bytes") / F.lit(LOT_BYTES / 4))
    dealt = differing.join(sizes, "key").withColumn("spread", slices > 1)
    dealt = dealt.withColumn("lot", F.pmod(F.xxhash64("key", F.pmod(F.xxhash64(*POSITION), slices)), F.lit(lots)))
    pieces = with_bytes(texts, dealt.select(*POSITION, "windows", "key", "lot", "spread"), length)

    def compare(lot: pa.Table) -> pa.Table:
        batches = list(compare_lot(lot, length))
        return pa.Table.from_batches(batches, batches[0].schema) if batches else pa.table({name: pa.array([], kind) for name, kind in OUT})

    OUT = [*((name, pa.int64()) for name in POSITION), ("windows", pa.int32()), ("key", pa.int64()), ("hash", pa.int64())]
    found = saved(spark, pieces.groupBy("lot").applyInArrow(compare, FOUND), "repeats_in_lots")
    open_windows = found.where("hash is not null")
    earliest = open_windows.groupBy("key", "hash").agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1")
    across = open_windows.join(earliest, ["key", "hash"]).where(position != F.col("first"))
    spans = [part.select(*POSITION, "windows") for part in (copies, found.where("hash is null"), across)]
    return spans[0].unionAll(spans[1]).unionAll(spans[2])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts earlier.

    ``docs`` has doc_id and text; earlier means in a document with a smaller doc_id, or
    further ahead in the same one.  Returns per row doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and ``kept``, the remaining UTF-8 bytes.

    A null text is empty, a null doc_id sorts first.  Rows that share a doc_id
    are ordered by a hash of their text; rows that repeat the text too count as one
    and are each returned.  Other columns are ignored.
    """
    if length < KEY_BYTES:
        raise ValueError(f"length must be {KEY_BYTES} or more")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("tag"), text.alias("text"))
    # Of equal texts only the first is searched; the others repeat it from end to end.
    spark, same = docs.sparkSession, ["tag", "size", "check"]
    named = texts.where(F.octet_length("text") >= length).select("doc", "tag", F.octet_length("text").alias("size"), F.crc32("text").alias("check"))
    firsts = named.groupBy(*same).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = saved(spark, named.join(firsts, same).where("doc > first").select("doc", "tag").distinct(), "copied_texts")
    searched = texts.join(copies, ["doc", "tag"], "left_anti")
    spans = repeated_windows(searched, length).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    marked = texts.join(copies.withColumn("copy", F.lit(True)), ["doc", "tag"], "left").join(spans, ["doc", "tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch["text"][row].as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if batch["copy"][row].as_py():
                    change[0] = 1
                elif batch["spans"][row].is_valid:
                    start, windows = (np.asarray(column, np.int64) for column in batch["spans"][row].values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                values = [[batch["doc"][row].as_py()], [len(data)], [int(gone.sum())], [runs], [data[~gone].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, [pa.int64()] * 4 + [pa.binary()])], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = marked.select("doc", "text", "spans", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(cut, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cleaned.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
