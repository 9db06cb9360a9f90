"""Comparing documents with an edited version, with the document that follows, and with all near copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.fingerprints import fingerprint_texts, likeness, near_copies
from shelfwise.llm.saved import broadcast_if_small, saved
from shelfwise.operators.ranking import global_row_number

#: Ids per range, within which the next document is looked up in place.
RANGE = 500
#: First documents of ranges (an id and a range each) that are sent to all tasks at most.
MOST_SENT = 1 << 20
#: Lengths (an id and a number each) that are sent to all tasks at most.
MOST_LENGTHS = 1 << 22


def with_next_document(docs: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``next``, all columns of the document with the next higher doc_id; after the last comes the first.

    ``docs`` has ``doc_id``, no value of it twice.  Rows without an id have
    no place in the order and are left out.  Rows are shuffled once, by ranges of
    ids; only the first row of each range is also needed in the range before.
    ``prepare`` is applied to rows before they are shuffled, to move less of them; it keeps ``doc_id``.
    """
    spark, range_of = docs.sparkSession, F.floor(F.col("doc_id") / RANGE).alias("range")
    docs = docs.where("doc_id is not null")
    ranges = docs.groupBy(range_of).agg(F.min("doc_id").alias("doc_id"))
    placed = saved(spark, global_row_number(ranges, [F.asc("range")], "place"), "id_ranges")
    before = F.when(F.col("place") == 1, F.lit(placed.count())).otherwise(F.col("place") - 1)
    wanted = placed.select(before.alias("place"), "doc_id").join(placed.select("place", "range"), "place").select("doc_id", "range")
    wanted = broadcast_if_small(wanted, MOST_SENT)
    rows, firsts = prepare(docs), prepare(docs.join(wanted, "doc_id", "left_semi"))
    whole = F.struct(*rows.columns)
    firsts = firsts.select("doc_id", whole.alias("first_after")).join(wanted, "doc_id").select("range", "first_after")
    following = F.lead(whole).over(Window.partitionBy("range").orderBy("doc_id"))
    return rows.select("*", range_of).withColumn("next", following).join(firsts, "range").select(*rows.columns, F.coalesce("next", "first_after").alias("next"))


def with_second_half_replaced(docs: DataFrame, most_sent: int = MOST_LENGTHS) -> DataFrame:
    """Replace the second half of each text by the start of the next document, as a new column ``edited``.

    ``docs`` has ``doc_id`` and ``text`` without nulls.  Returns doc_id, n_chars, edited, and the fingerprints
    of the document's whole text and of the next one's.  These are made before texts
    are shuffled, so only as much of a text is moved as its own edited copy or the one before it needs.
    The lengths for this are sent to all tasks; beyond ``most_sent`` of them, texts with less to cut off are moved whole.
    """
    spark, half = docs.sparkSession, F.floor(F.col("n_chars") / 2).cast("int")
    lengths = with_next_document(docs.select("doc_id", F.length("text").alias("n_chars")))
    spare = F.least(F.col("next.n_chars") - half, F.floor(F.col("next.n_chars") / 2))
    asked = lengths.groupBy(F.col("next.doc_id").alias("doc_id")).agg(F.max(half).alias("asked"), F.min(spare).alias("spare")).where("spare > 0")
    asked = saved(spark, asked, "asked_lengths")
    if (count := asked.count()) > most_sent:
        asked = asked.where(F.col("spare") > asked.approxQuantile("spare", [1 - most_sent / count], 0.001)[0])
    asked = F.broadcast(asked.select("doc_id", "asked"))

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.select("doc_id", "text", F.length("text").alias("n_chars")).join(asked, "doc_id", "left")
        needed = F.when(F.col("asked").isNull(), F.col("n_chars")).otherwise(F.greatest("asked", F.col("n_chars") - half))
        return fingerprint_texts(rows.select("doc_id", "n_chars", F.substring("text", F.lit(1), needed).alias("start"), "text"), fingerprint="text")

    edited = F.concat(F.substring("start", F.lit(1), F.col("n_chars") - half), F.substring("next.start", F.lit(1), half))
    return with_next_document(docs, prepare).select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"))


def compare_versions(texts: DataFrame, searched: str = "doc_id % 50 = 0") -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how like the text's is to that of ``edited`` and of ``next``.

    ``texts`` has ``doc_id`` and these three texts, or ``fingerprint`` and ``next_fingerprint`` instead of
    ``text`` and ``next``; other columns pass through.  Texts are fingerprinted where
    they are at hand, so no later look-up shuffles the rows again.
    Documents with equal fingerprints form a class, named ``class_id`` after
    its smallest doc_id, of ``class_size`` documents.  Those that ``searched`` holds for also get ``close_classes``,
    the other classes that are near copies of them; so thousands of equal texts add one id to a list, not thousands.
    """
    spark = texts.sparkSession
    made_from = {"fingerprint": "text", "edited_fingerprint": "edited", "next_fingerprint": "next"}
    prints = fingerprint_texts(texts, **{name: text for name, text in made_from.items() if name not in texts.columns})
    near = {"near_edited": likeness("fingerprint", "edited_fingerprint"), "near_next": likeness("fingerprint", "next_fingerprint")}
    made = saved(spark, prints.withColumns(near).drop("next_fingerprint"), "fingerprints")
    classes = saved(spark, made.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "fingerprint_classes")
    asked = F.coalesce(F.expr(searched), F.lit(False))
    close = near_copies(made.where(asked), classes.select(F.col("class_id").alias("doc_id"), "fingerprint"))
    classes = classes.join(close, "fingerprint", "left").withColumn("close_ids", F.array_remove("close_ids", F.col("class_id")))
    return made.join(classes, "fingerprint").withColumn("close_classes", F.when(asked, F.col("close_ids"))).drop("close_ids")
