"""Finding all groups of similar documents by an exact set similarity join.

A document is the set of its word shingles.  Two sets that are similar enough
must share a shingle among the rarest few of each, their prefixes.  Documents
with the same prefix and size form a group, and only groups are joined.
Edited versions of a text share many shingles, so the shingles that the same groups
have are one list, and a pair counts only from its first shared shingle on.
Group pairs pass filters on size, on that shingle's place and, for groups
of one, on a bitmap of the set.  The pairs that are left are expanded to their members and
verified on the whole sets.

Only who is linked with whom through others matters here, so most of the pairs
within a group of near copies need no check: first all documents are compared with one
document per list, then only pairs that this has not connected yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.saved import broadcast_if_small, saved
from shelfwise.llm.text_arrays import blocks, run_hashes, shingle_sets, word_hashes

#: Shingles are ordered by how often their bucket occurs.
BUCKETS = 1 << 18
#: Edited versions of texts of up to about 2,000 shingles are told apart by so many.
BITMAP_BITS = 1024
#: Bits of the larger sketches that pairs are compared by before their whole sets are.
SKETCH_BITS = 4096
#: Ids of texts to verify (8 bytes each) up to this many are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 4_000_000


def bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts fall into each bucket of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, bounds in blocks(batch["text"]):
                runs = run_hashes(word_hashes(data, bounds)[0], words)
                total += np.bincount((runs % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def long_lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    joined = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(joined.view(np.int64)))


def prefix_length(size: int, percent: int) -> int:
    """So many of its rarest shingles that any set with the wanted similarity shares one of them."""
    return size + (-percent * size // 100) + 1


def with_prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n (size of the set), digest, prefix and bitmap of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(bucket_counts(docs, words), (1 << 24) - 1).astype(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            sizes, digests, prefixes, bitmaps = [], [], [], []
            for _, _, data, bounds in blocks(batch["text"]):
                for own in shingle_sets(*word_hashes(data, bounds), words):
                    order = np.argsort(counts[(own % np.uint64(BUCKETS)).astype(np.int64)] << np.uint64(40) | own >> np.uint64(24), kind="stable")
                    bits = np.bincount((own >> np.uint64(20)).astype(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS) % 2
                    sizes.append(len(own))
                    digests.append(set_digest(own))
                    prefixes.append(own[order[: prefix_length(len(own), percent)]] if len(own) else own)
                    bitmaps.append(np.packbits(bits.astype(np.uint8)).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), long_lists(prefixes), long_lists(bitmaps)],
                ["doc_id", "n", "digest", "prefix", "bitmap"],
            )

    return docs.mapInArrow(describe, "doc_id bigint, n int, digest binary, prefix array<bigint>, bitmap array<bigint>")


def set_digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def made_again(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, show: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """id, n and what ``show`` makes of the whole set, for the members in ``pairs`` (a, b) only, from their texts."""
    spark = texts.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = saved(spark, members.join(ids, "id", "left_semi").select("id", "digest", "first_doc"), "sets_to_verify")
    wanted = broadcast_if_small(wanted, MOST_BROADCAST)
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_doc"])).select("id", "digest", "text")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in blocks(batch["text"]):
                sets = list(shingle_sets(*word_hashes(data, bounds), words))
                # Other texts with the same doc_id have other digests.
                right = [k for k, own in enumerate(sets) if set_digest(own) == batch["digest"][low + k].as_py()]
                ids = batch["id"].slice(low, high - low).take(pa.array(right, pa.int64()))
                sizes = pa.array([len(sets[k]) for k in right], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, sizes, long_lists([show(sets[k]) for k in right])], ["id", "n", "shown"])

    return saved(spark, found.mapInArrow(make, "id bigint, n bigint, shown array<bigint>"), "sets_made_again")


def parities(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles fell on each of SKETCH_BITS bits."""
    odd = np.bincount((own >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def places_allow(n_a: Column, at_a: Column, n_b: Column, at_b: Column, percent: int) -> Column:
    """Whether two sets can still be similar if they share the shingles at these places of their orders."""
    most_shared = F.least(at_a, at_b) + 1 + F.least(n_a - at_a, n_b - at_b) - 1
    return most_shared * (100 + percent) >= (n_a + n_b) * percent


def first_places_allow(n_a: Column, at_a: Column, n_b: Column, at_b: Column, percent: int) -> Column:
    """Whether two sets can be similar if the shingles at these places are the first that they share, so nothing before them is."""
    return F.least(n_a - at_a, n_b - at_b) * (100 + percent) >= (n_a + n_b) * percent


def bitmaps_allow(n_a: Column, a: Column, n_b: Column, b: Column, percent: int) -> Column:
    """Each bit tells whether an odd number of shingles fell on it, so differing bits count differing shingles at least."""
    differing = reduce(lambda x, y: x + y, [F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(BITMAP_BITS // 64)])
    return F.coalesce(differing * (100 + percent) <= (n_a + n_b) * (100 - percent), F.lit(True))


def shared_lists(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Which groups share prefix shingles: a row per list and group with the place of its first such shingle, and the list's hub.

    A list stands for all shingles that exactly the same groups have.  Should two lists
    get the same name, their groups are compared with each other too, and none is lost.
    Most shingles are in one group only.  They are found by half of their hash
    first, so that few of them are shuffled with all that belongs to them.
    """
    spark, half = rows.sparkSession, F.shiftright("shingle", 32).cast("int")
    leaders = broadcast_if_small(groups.select("n", "group", "leader"), MOST_BROADCAST)
    places = rows.join(leaders, rows["row"] == leaders["leader"]).select(leaders["n"], leaders["group"], "leader", F.posexplode("prefix").alias("at", "shingle"))
    again = saved(spark, places.groupBy(half.alias("half")).count().where("count > 1").select("half"), "repeated_shingles")
    places = places.join(broadcast_if_small(again, MOST_BROADCAST), half == F.col("half"), "left_semi").repartition("shingle")
    shared = places.groupBy("shingle").agg(F.count("*").alias("groups"), F.bit_xor(F.xxhash64("leader")).alias("list")).where("groups > 1")
    lists = places.join(shared.select("shingle", "list"), "shingle").groupBy("list", "n", "group", "leader").agg(F.min("at").alias("at"))
    lists = saved(spark, lists, "shared_shingles")
    # The hub of a list has the fewest rarer shingles, so of near copies the one with the fewest edits of its own.
    return lists.join(lists.groupBy("list").agg(F.min(F.struct("at", "group", "n", "leader")).alias("hub")), "list")


def verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Sketches rule out most of the others, so that few whole sets of long texts have to be moved.
    """

    def both(pairs: DataFrame, shown: DataFrame) -> DataFrame:
        side = lambda name: shown.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shown").alias(f"of_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    sizes = F.col("n_a") + F.col("n_b")
    differing = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    sketched = both(pairs, made_again(pairs, members, texts, words, parities))
    near = saved(texts.sparkSession, sketched.where(differing * (100 + percent) <= sizes * (100 - percent)).select("a", "b"), "near_pairs")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both(near, made_again(near, members, texts, words, lambda own: own)).where(shared * (100 + percent) >= sizes * percent).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each row of ``docs`` (doc_id, text) belongs to.

    Two documents are linked if ``percent`` or more of the distinct shingles of
    both together are in both.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to, itself included.

    Texts without words (null ones too) have no shingles and are linked with
    nothing.  A text of fewer words than a shingle is one shingle.  Equal texts are one
    member with several rows.  A null doc_id is linked like others but never
    names a group; repeated rows are all returned.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = with_prefixes(texts, words, percent).withColumn("row", F.monotonically_increasing_id()).withColumn("group", F.xxhash64("prefix"))
    rows = saved(spark, described, "shingle_prefixes")
    # Equal sets are one member.  Together with n, group names the members with equal prefixes.
    members = rows.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("id"), F.first("n").alias("n"), F.first("group").alias("group"), F.first("bitmap").alias("bitmap"), F.min("doc_id").alias("first_doc")
    )
    members = saved(spark, members, "shingle_sets")

    groups = saved(spark, members.groupBy("n", "group").agg(F.min("id").alias("leader"), F.count("*").alias("members")), "prefix_groups")
    lists = saved(spark, shared_lists(rows, groups), "shared_lists")
    crowded = groups.where("members > 1").select("n", "group", "leader")

    # Compare every member with the leader of its group and with one leader per list.
    narrow = members.select("id", "n", "group", "bitmap")
    n, at, hub = F.col("n"), F.col("at"), F.col("hub")
    near_hub = lists.where("leader <> hub.leader").where(sizes_allow(n, hub["n"], percent) & places_allow(n, at, hub["n"], hub["at"], percent))
    with_leader = near_hub.select("n", "group", hub["leader"].alias("a")).unionAll(crowded.select("n", "group", F.col("leader").alias("a"))).distinct()
    leaders = narrow.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("bitmap").alias("bitmap_a"))
    first_pairs = with_leader.join(narrow, ["n", "group"]).where("a <> id").join(leaders, "a").where(bitmaps_allow(n, F.col("bitmap"), F.col("n_a"), F.col("bitmap_a"), percent))
    first_pairs = saved(spark, first_pairs.select("a", F.col("id").alias("b")), "hub_pairs")
    links = saved(spark, verified(first_pairs, members, texts, words, percent), "first_links")
    connected = connected_components(links)

    # Compare what may be similar and isn't connected yet.
    listed = lists.select("n", "group").unionAll(crowded.select("n", "group")).distinct()
    known = narrow.join(listed, ["n", "group"], "left_semi").join(connected, "id", "left")
    known = saved(spark, known.withColumn("component", F.coalesce("component", "id")), "members_so_far")
    same = F.min("component") == F.max("component")
    state = known.groupBy("n", "group").agg(F.when(same, F.min("component")).alias("component"), F.when(F.count("*") == 1, F.first("bitmap")).alias("bitmap"))
    open_lists = lists.join(state, ["n", "group"])
    hub_state = known.select(F.col("id").alias("hub_id"), F.col("component").alias("hub_component"))
    marked = saved(spark, open_lists.withColumn("hub_id", F.col("hub.leader")).join(hub_state, "hub_id").select("list", "n", "group", "at", "component", "bitmap", "hub_component"), "open_lists")
    apart = lambda x, y: F.coalesce(x != y, F.lit(True))
    a, b = marked.where(apart(F.col("component"), F.col("hub_component"))).alias("a"), marked.alias("b")
    of = lambda side: [F.col(f"{side}.{name}") for name in ("n", "at", "bitmap", "component", "group")]
    (n_a, at_a, bits_a, in_a, group_a), (n_b, at_b, bits_b, in_b, group_b) = of("a"), of("b")
    group_pairs = a.join(
        b,
        (F.col("a.list") == F.col("b.list"))
        & apart(in_a, in_b)
        & ((n_a != n_b) | (group_a != group_b))
        & sizes_allow(n_a, n_b, percent)
        & first_places_allow(n_a, at_a, n_b, at_b, percent)
        & bitmaps_allow(n_a, bits_a, n_b, bits_b, percent),
    ).select(n_a.alias("n_a"), group_a.alias("group_a"), n_b.alias("n_b"), group_b.alias("group_b"))
    within = state.where("component is null").select(F.col("n").alias("n_a"), F.col("group").alias("group_a"), F.col("n").alias("n_b"), F.col("group").alias("group_b"))
    side = lambda name: known.select(*[F.col(c).alias(f"{c}_{name}") for c in known.columns])
    expanded = group_pairs.unionAll(within).distinct().join(side("a"), ["n_a", "group_a"]).join(side("b"), ["n_b", "group_b"])
    expanded = expanded.where("component_a <> component_b").where(bitmaps_allow(F.col("n_a"), F.col("bitmap_a"), F.col("n_b"), F.col("bitmap_b"), percent))
    more_pairs = saved(spark, expanded.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "open_pairs")
    more_links = saved(spark, verified(more_pairs, members, texts, words, percent), "more_links")

    final = saved(spark, connected_components(links.unionAll(more_links)), "similar_components")
    named = members.select("id", "digest", "first_doc").join(final, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(names, "component").select("digest", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n", "digest").join(named, "digest", "left").select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), component.alias("component_id"))
