"""Finding benchmark items inside long documents.

Items are short and documents long, so their similarity says nothing; what
counts is how much of an item a document contains.  Items are grouped by size.
Within a group the smallest shingle hashes of each item are its MinHash sketch, just so many
that a document holding the required share of the item must hold one of
them.  Documents that hold none are passed over; the rest are checked against all
shingles of the item, word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

WORDS = 5
#: Sketch hashes (16 bytes each) up to this many are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000
MARKS = ".,;:!?\"'()[]{}«»„“”…"


def words_of(text: Column | str) -> Column:
    """Words in lower case, without punctuation marks and white space."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r" + MARKS, " " * 5)
    return F.filter(F.split(plain, " "), lambda word: word != "")


def split_words(texts: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns and the words of each text, split once for all that follows."""
    return texts.select(*kept, words_of("text").alias("words"))


def shingle_hashes(words: Column, size: int = WORDS) -> Column:
    """A hash for each run of ``size`` words; none for fewer words."""
    hashed = F.transform(words, lambda word, at: F.xxhash64(word, *[F.get(words, at + k) for k in range(1, size)]))
    return F.slice(hashed, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))


def shingle_texts(words: Column, size: int = WORDS) -> Column:
    """Each run of ``size`` words as one string."""
    runs = F.transform(words, lambda word, at: F.array_join(F.slice(words, at + 1, size), " "))
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))


def of_sizes(shingles: Callable[[Column, int], Column], words: Column, sizes: Sequence[int]) -> Column:
    """The shingles of all ``sizes`` in one array."""
    return F.concat(*[shingles(words, size) for size in sizes])


def of_item(shingles: Callable[[Column, int], Column], words: Column) -> Column:
    """The distinct shingles of an item; one of fewer than WORDS words is a single shingle of its own length."""
    short = reduce(lambda other, size: F.when(F.size(words) == size, shingles(words, size)).otherwise(other), range(1, WORDS), shingles(words, WORDS))
    return F.array_distinct(short)


def item_sketches(items: DataFrame, contained: float) -> DataFrame:
    """The sketch of each item: (hash, item_id), from items with item_id and ``hashes``, its distinct shingles.

    Items are grouped by size, doubling from group to group.  A document that
    lacks at most (1 - contained) of the largest size in the group must hold one of the
    sketch's hashes.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes").cast("double"))))
    length = F.floor(largest * F.lit(1 - contained) + F.lit(1e-9)).cast("int") + 1
    return items.select(F.explode(F.slice(F.array_sort("hashes"), F.lit(1), length)).alias("hash"), "item_id")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number of its own for each, ``_row``, which stays the same from here on."""
    return saved(rows.sparkSession, rows.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")


def find_contained_items(docs: DataFrame, items: DataFrame, contained: float = 0.8) -> DataFrame:
    """All pairs of a document and a benchmark item of whose five-word shingles it holds ``contained`` or more.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Returns
    doc_id, item_id, n_shingles (of the item) and containment, each pair once.
    Null texts are empty.  An item of fewer than five words is one shingle of its own
    length; items without words or without an id are left out.
    Rows that share an id are searched each, and the fullest match is returned.
    Rows without an id are documents of their own, returned with a null doc_id.
    """
    spark = docs.sparkSession
    known = saved(
        spark,
        split_words(items.where("item_id is not null"), "item_id")
        .select("item_id", of_item(shingle_hashes, F.col("words")).alias("hashes"), of_item(shingle_texts, F.col("words")).alias("shingles"), F.least(F.size("words"), F.lit(WORDS)).alias("size"))
        .where(F.size("hashes") > 0),
        "benchmark_shingles",
    )
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect()) or [WORDS]  # WORDS at most
    sketches = saved(spark, item_sketches(known, contained), "benchmark_sketches")
    if sketches.count() <= MOST_BROADCAST:
        sketches = F.broadcast(sketches)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    hashes = split_words(texts, "doc_id").select("doc_id", F.explode(of_sizes(shingle_hashes, F.col("words"), sizes)).alias("hash"))
    candidates = saved(spark, hashes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "benchmark_candidates")
    pairs = candidates.join(known.select("item_id", "shingles"), "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    checked = split_words(texts.join(pairs, "doc_id"), "doc_id", "items").select("doc_id", "items", of_sizes(shingle_texts, F.col("words"), sizes).alias("held"))
    shared = F.transform("items", lambda item: F.struct(item["item_id"].alias("item_id"), F.size(item["shingles"]).alias("n_shingles"), F.size(F.array_intersect(item["shingles"], F.col("held"))).alias("found")))
    found = checked.select("doc_id", F.inline(shared)).withColumn("containment", F.col("found") / F.col("n_shingles"))
    found = found.where(F.col("containment") >= contained - 1e-9).groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))
    unnamed = docs.where("doc_id is null")
    if unnamed.isEmpty():
        return found
    of_rows = find_contained_items(numbered(unnamed).select(F.col("_row").alias("doc_id"), "text"), items, contained)
    return found.unionByName(of_rows.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))


def without_items(docs: DataFrame, items: DataFrame, contained: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose document holds none of the items; rows without a doc_id are judged each."""
    leaks = find_contained_items(docs.where("doc_id is not null"), items, contained)
    kept = docs.where("doc_id is not null").join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    unnamed = docs.where("doc_id is null")
    if unnamed.isEmpty():
        return kept
    rows = numbered(unnamed)
    held = find_contained_items(rows.select(F.col("_row").alias("doc_id"), "text"), items, contained).select(F.col("doc_id").alias("_row")).distinct()
    return kept.unionByName(rows.join(held, "_row", "left_anti").select(*docs.columns))
