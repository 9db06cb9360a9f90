"""The tree of all beginnings that conversations share, with totals for every branch.

Turns that many conversations start with need to be stored and computed once.
Each node of the tree is one such beginning; what a node saves is the text of its last turn
for every further conversation with that beginning.

Totals over whole branches come from bands of levels.  Within a band every
node adds its own values to each of its ancestors there, at most one band's height
of rows.  Then the finished totals of the nodes at the top of a band are added to
their ancestors in the band above, from the deepest band up.  With bands as high
as the square root of the depth, both the rows per node and the number of steps stay small.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

#: Conversation ids joined into one string at a time.
IDS_PER_PIECE = 4096
NO_IDS = hashlib.sha256().hexdigest()


def ordered_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row at depth 0 for every conversation, then its turns in order with a digest in place of their text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(1).alias("kind"), "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"))
    starts = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().withColumn("kind", F.lit(0))
    rows = starts.unionByName(said, allowMissingColumns=True).where("conv_id is not null").repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "digest")
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("depth"), F.lead("kind").over(order).isNull().alias("last"), "digest", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def name_beginnings(band: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give every turn a key for all turns up to it, and the keys of its ancestors in its band (itself last).

    Rows come by conversation and depth, and only the current band's keys are kept
    between rows.  Turns at the top of a band also get the keys of the band above.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[bytes] = []
        for batch in batches:
            keys, paths, above = [], [], []
            for depth, digest in zip(batch["depth"].to_pylist(), batch["digest"].to_pylist()):
                key = hashlib.sha256(path[-1] + digest).digest()[:16] if depth else b"\0" * 16
                top = depth % band == 0
                above.append(path if top and depth else None)
                path = [key] if top else [*path, key]
                keys.append(key)
                paths.append(path)
            columns = [*(batch[name] for name in ("conv_id", "depth", "last", "bytes")), pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.binary())), pa.array(above, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "last", "bytes", "key", "path", "above"])

    return name


def hash_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each key; equal keys follow each other."""
    last, state = None, hashlib.sha256()
    for batch in batches:
        keys, sums = [], []
        for key, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
            if key == last:
                state.update(b",")
            else:
                if last is not None:
                    keys.append(last)
                    sums.append(state.hexdigest())
                last, state = key, hashlib.sha256()
            state.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sums, pa.string())], ["key", "ends_sha256"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def conversations_ending(rows: DataFrame) -> DataFrame:
    """key and ends_sha256, the hash of the ascending ids of the conversations that end at each node.

    Ids are joined in pieces of bounded size first, so a node where very many
    conversations end sends few rows to the task that hashes them.
    """
    piece = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = rows.where("last").groupBy("key", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("at")).agg(piece.alias("piece"))
    return pieces.repartition("key").sortWithinPartitions("key", "at").select("key", "piece").mapInArrow(hash_joined, "key binary, ends_sha256 string")


def branch_totals(nodes: DataFrame, band: int, deepest: int) -> DataFrame:
    """key, n_children, n_leaves and saved_tokens of every node, the last two over its whole branch."""
    spark = nodes.sparkSession
    leaf, saves = (F.col("ended") == F.col("n_convs")).cast("bigint"), (F.col("n_convs") - 1) * F.col("bytes")
    sums = [F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]

    def added(values: DataFrame, ancestors: str, parent: int) -> DataFrame:
        """Each row's totals for all its ``ancestors``; the one ``parent`` places from the end has it as a child."""
        up = values.select("n_leaves", "saved_tokens", F.posexplode(F.reverse(ancestors)).alias("up", "key"))
        return up.select("key", (F.col("up") == parent).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens").groupBy("key").agg(*sums)

    within = saved(spark, added(nodes.select("path", leaf.alias("n_leaves"), saves.alias("saved_tokens")), "path", 1), "band_totals")
    parts = [within]
    for depth in range(deepest // band * band, 0, -band):
        tops = nodes.where(F.col("depth") == depth).select("key", "above")
        known = within.unionAll(parts[-1]) if len(parts) > 1 else within
        finished = tops.join(known, "key").groupBy("key").agg(F.first("above").alias("above"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        parts.append(saved(spark, added(finished, "above", 0), "carried_totals"))
    return reduce(DataFrame.unionAll, parts).groupBy("key").agg(*sums)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) also names those without turns.  Returns conv_id
    (the smallest with that beginning), depth (its number of turns), parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (in bytes of text) and ends_sha256 (the
    hash of the comma-joined ids, in ascending order, of conversations with no more turns).
    n_leaves and saved_tokens are those of the whole branch.  Depth 0 is the empty beginning
    of all conversations.

    Turns are ordered by turn, null first; ties by role, then by a digest of role and text, and equal rows are turns of
    their own.  A null role or text is empty.  Rows without a conv_id belong to
    no conversation and are left out.  Other columns are ignored.  No conversations give no rows.
    ``band`` is the height of the bands; by default it is chosen from the longest conversation.
    """
    spark = turns.sparkSession
    conversations = turns if conversations is None else conversations
    deepest = turns.where("conv_id is not null").groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    band = band or max(4, math.isqrt(deepest) + 1)
    ordered = ordered_turns(turns, conversations).sortWithinPartitions("conv_id", "depth")
    schema = "conv_id bigint, depth int, last boolean, bytes bigint, key binary, path array<binary>, above array<binary>"
    rows = saved(spark, ordered.mapInArrow(name_beginnings(band), schema), "conversation_beginnings")
    nodes = rows.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("last").cast("bigint")).alias("ended"),
        F.max("bytes").alias("bytes"),
        F.first("path").alias("path"),
        F.first("above").alias("above"),
    )
    nodes = saved(spark, nodes, "conversation_nodes")
    whole = nodes.join(branch_totals(nodes, band, deepest), "key").join(conversations_ending(rows), "key", "left")
    # The node before the last of the path, or the last of the band above.
    parent = F.when(F.size("path") > 1, F.get("path", F.size("path") - 2)).otherwise(F.get("above", F.size("above") - 1))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.withColumn("parent", parent).join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")
    )
