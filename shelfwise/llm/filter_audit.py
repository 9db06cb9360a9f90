"""How the filters of a corpus overlap, and what each removes in every order of running them.

All that matters of a document is which filters it fails, so documents are
first counted by that pattern.  From the counts follows how many documents each
coalition of filters removes, and from these both the counts of every step in every
order and the Shapley value of each filter: its removals averaged over all orders.

The Shapley values solve a least squares problem: find one share per filter so
that the shares of a coalition's members add up to its removals as closely as
possible, weighted by the Shapley kernel, while all shares add up exactly to what
all filters remove.  It is solved once in rational numbers, which gives whole
factors that Spark applies to the counts of every part of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text: A too few words, B too repetitive, C too many capitals, D symbols of markup or code."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals.cast("bigint") * 100 > F.length(text).cast("bigint") * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def solve(matrix: list[list[Fraction]], wanted: list[list[Fraction]]) -> list[list[Fraction]]:
    """The exact solution X of ``matrix`` X = ``wanted``, by elimination."""
    n = len(matrix)
    rows = [list(left) + list(right) for left, right in zip(matrix, wanted)]
    for k in range(n):
        pivot = next(j for j in range(k, n) if rows[j][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for j in range(n):
            if j != k and rows[j][k]:
                rows[j] = [x - rows[j][k] * y for x, y in zip(rows[j], rows[k])]
    return [row[n:] for row in rows]


def shapley_factors(filters: int) -> list[list[int]]:
    """For each filter and coalition (a bit per filter) the factor of the coalition's removals in the
    filter's removals summed over all orders.

    The shares of the least squares problem are linear in the removals, so the
    normal equations with the constraint on the total are solved for every coalition at once.
    """
    everyone, inner = (1 << filters) - 1, range(1, (1 << filters) - 1)
    weight = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count())) for s in inner}
    holds = lambda s, k: s >> k & 1
    matrix = [[sum((w for s, w in weight.items() if holds(s, j) and holds(s, k)), Fraction(0)) for k in range(filters)] + [Fraction(1)] for j in range(filters)]
    matrix.append([Fraction(1)] * filters + [Fraction(0)])
    wanted = [[weight[s] * holds(s, k) if s in weight else Fraction(0) for s in range(everyone + 1)] for k in range(filters)]
    wanted.append([Fraction(int(s == everyone)) for s in range(everyone + 1)])
    return [[int(x * factorial(filters)) for x in row] for row in solve(matrix, wanted)[:filters]]


def failure_patterns(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part: Column) -> DataFrame:
    """How many documents of each part fail which filters: part, pattern (a bit per filter), n, good, toxic.

    The last bit is that of repeats: texts that a document with a smaller doc_id has too.
    """
    repeat = 1 << len(failures)
    pattern = reduce(add, [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())])
    facts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), part.alias("part"), pattern.alias("pattern"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Rows without an id have no label; a hash in its place spreads them over all tasks.
    facts = facts.withColumn("_at", F.coalesce("doc_id", F.xxhash64("digest")))
    facts = facts.join(known, (F.col("_at") == F.col("labelled")) & F.col("doc_id").isNotNull(), "left")
    same = ["digest", "part", "pattern", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    per_id = facts.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    # Copies shrink to a row per text, part and label before they are compared.
    copies = per_id.groupBy(F.col("doc_id").isNull().alias("nameless"), "digest", "part", "pattern", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")
    )
    copies = saved(docs.sparkSession, copies, "filter_failures")
    firsts = copies.where("not nameless").groupBy("digest").agg(F.min("first.doc_id").alias("least"))
    kept = F.when(F.col("nameless"), F.col("n")).when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("pattern"), kept.alias("n")), F.struct((F.col("pattern") + repeat).alias("pattern"), (F.col("n") - kept).alias("n"))))
    counted = copies.join(firsts, "digest", "left").select("part", "good", "toxic", split.alias("of")).where("of.n > 0")
    times = lambda name: F.sum(F.col(name) * F.col("of.n")).alias(name)
    return counted.groupBy("part", F.col("of.pattern").alias("pattern")).agg(F.sum("of.n").alias("n"), times("good"), times("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts for every part of ``docs`` (doc_id, text), order of the filters A to E and step.

    A to D are those of ``text_failures``; E removes texts that a document with
    a smaller doc_id has too, whether that one is removed or not.  ``labels`` has
    doc_id, quality and toxic.  Returns part, filter_order, step and of that
    step's filter: kept, removed, redundant (fails it but was removed before),
    unique_fails (fails it alone), good_lost, toxic_lost and shapley (removed, summed over all orders).

    A null text is empty and a null part the empty string.  Rows without a doc_id have no
    label and are nobody's repeat.  Equal rows all count, and with the same doc_id none is
    a repeat of the other.  Of several labels of one document the highest counts.
    Other columns are ignored.  No documents give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    failures = text_failures(F.col("text"))
    letters = "".join(failures) + "E"
    everyone = (1 << len(letters)) - 1

    patterns = failure_patterns(docs, labels, failures, F.col("part"))
    hit = F.col("pattern").bitwiseAND(F.col("coalition")) != 0
    total = lambda name: F.sum(F.when(hit, F.col(name)).otherwise(0)).alias(name)
    coalitions = (
        patterns.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
        .groupBy("part", "coalition")
        .agg(F.sum("n").alias("docs"), total("n"), total("good"), total("toxic"))
    )
    removals = F.map_from_entries(F.collect_list(F.struct("coalition", F.struct("n", "good", "toxic"))))
    parts = coalitions.groupBy("part").agg(F.max("docs").alias("docs"), removals.alias("by"))
    removed = lambda coalition, name="n": F.col("by")[coalition][name]
    shares = [reduce(add, [removed(F.lit(s)) * f for s, f in enumerate(row) if f]) for row in shapley_factors(len(letters))]

    orders = F.explode(F.lit(["".join(order) for order in permutations(letters)]))
    table = parts.select("part", "docs", "by", F.array(*shares).alias("shares"), orders.alias("filter_order"))
    table = table.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    bit = lambda letter: F.element_at(F.lit([1 << k for k in range(len(letters))]), F.instr(F.lit(letters), letter))
    before = reduce(add, [F.when(F.col("step") > k, bit(F.substring("filter_order", k, 1))).otherwise(0) for k in range(1, len(letters))])
    own = bit(F.substring(F.col("filter_order"), F.col("step"), F.lit(1)))
    table = table.select("*", before.alias("before"), own.alias("own"))
    own, before, after = F.col("own"), F.col("before"), F.col("before") + F.col("own")
    here = lambda name: removed(after, name) - removed(before, name)
    return table.select(
        "part",
        "filter_order",
        "step",
        (F.col("docs") - removed(after)).alias("kept"),
        here("n").alias("removed"),
        (removed(own) - here("n")).alias("redundant"),
        (removed(F.lit(everyone)) - removed(F.lit(everyone) - own)).alias("unique_fails"),
        here("good").alias("good_lost"),
        here("toxic").alias("toxic_lost"),
        F.element_at("shares", F.instr(F.lit(letters), F.substring(F.col("filter_order"), F.col("step"), F.lit(1)))).alias("shapley"),
    )
