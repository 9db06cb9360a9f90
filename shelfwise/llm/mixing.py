"""Mixing sources to target weights under a token budget.

Sources hang in a tree, such as domain, language and source.  Weights share the
budget out from the top down.  A node that has too few tokens gives the
shortage to its siblings; only what they can't take either reaches the level
above.  Each source then adds whole documents in a seeded random order until it is
as close to its budget as it gets, going through its documents again if it may repeat
them.  What whole documents leave over, or take too much, a sibling makes up for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

#: The order of documents is cut into this many ranges per million documents of a leaf, each sorted alone.
RANGES_PER_MILLION = 64


def token_count(text: Column | str) -> Column:
    """Tokens estimated by words: runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def weight_of(path: Column, weights: Mapping[str, float]) -> Column:
    """The weight listed for a node's path such as ``web/en/src1``, else 1."""
    listed = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
    return F.coalesce(F.create_map(*listed)[path], F.lit(1.0)) if listed else F.lit(1.0)


def share_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, none getting more than its ``room``.

    ``nodes`` has parent, node, weight, room and budget (the parent's).
    Children are taken in the order in which they fill up.  Those that fill get
    their room; the others share what is left by weight.  What one unit of weight gets
    grows as long as children fill and falls after that, so its highest value counts.
    """
    fills = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.partitionBy("parent").orderBy("fills", "node")
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    taken, weights = F.coalesce(F.sum("room").over(ahead), F.lit(0.0)), F.sum("weight").over(onward)
    level = F.when(weights > 0, F.greatest(F.col("budget") - taken, F.lit(0.0)) / weights).otherwise(F.lit(0.0))
    highest = F.max("level").over(Window.partitionBy("parent"))
    return nodes.withColumn("fills", fills).withColumn("level", level).withColumn("budget", F.least("room", F.col("weight") * highest)).drop("fills", "level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], total: float, most_epochs: float) -> DataFrame:
    """The token budget of each leaf.

    ``leaves`` has the columns of ``levels`` and ``tokens``.  Returns it with
    ``budget``.  A node can take ``most_epochs`` times its tokens.
    """
    path = lambda depth: F.concat_ws("/", *levels[:depth])
    budgets = leaves.sparkSession.range(1).select(F.lit("").alias("parent"), F.lit(float(total)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(path(depth - 1).alias("parent"), path(depth).alias("node")).agg((F.sum("tokens") * F.lit(float(most_epochs))).alias("room"))
        shared = share_budget(nodes.join(budgets, "parent").withColumn("weight", weight_of(F.col("node"), weights)))
        budgets = shared.select(F.col("node").alias("parent"), "budget")
    return leaves.withColumn("parent", path(len(levels))).join(budgets, "parent").drop("parent")


def nearest_ends(counts: DataFrame, goals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Where the seeded order of each leaf in ``goals`` is to end so that it comes closest to its ``budget``.

    ``counts`` has the leaf's ``names``, _draw and tokens of each document, ``goals`` names, tokens, texts and
    budget.  Returns names, ``whole`` epochs, ``_end`` (documents below it are used once more) and the tokens ``got``.
    """
    whole = F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9))
    rest = F.greatest(F.col("budget") - whole * F.col("tokens"), F.lit(0.0))
    ranges = F.ceil(F.col("texts") * F.lit(RANGES_PER_MILLION / 1e6))
    goals = saved(counts.sparkSession, goals.select(*names, F.col("tokens").alias("all"), whole.alias("whole"), rest.alias("rest"), ranges.alias("ranges")), "mix_goals")

    # First the range of the order in which the rest is reached, then the document within it.
    ranged = counts.join(goals, names).withColumn("range", F.floor(F.col("_draw") * F.col("ranges") / F.lit(1 << 40)))
    sizes = ranged.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("range")) - F.col("tokens")
    last = sizes.withColumn("before", before).where("before <= rest and before + tokens > rest").select(*names, "range", "before")
    within = ranged.join(last, [*names, "range"]).groupBy(*names, "range", "before", "rest", "_draw").agg(F.sum("tokens").alias("tokens"))
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "range").orderBy("_draw"))
    crossing = within.withColumn("used", used).where("used > rest and used - tokens <= rest")
    taken = F.col("used") - F.col("rest") < F.col("rest") - (F.col("used") - F.col("tokens"))
    ends = crossing.select(*names, (F.col("_draw") + taken.cast("int")).alias("_end"), F.when(taken, F.col("used")).otherwise(F.col("used") - F.col("tokens")).alias("part"))
    got = F.col("whole") * F.col("all") + F.coalesce("part", "all")
    return goals.join(ends, names, "left").select(*names, "whole", F.coalesce("_end", F.lit(1 << 40)).alias("_end"), got.alias("got"))


def hand_over(counts: DataFrame, plan: DataFrame, names: Sequence[str], depth: int) -> DataFrame:
    """Let one leaf below each node of this depth make up for what all its leaves together miss or exceed.

    That is the leaf with most room if tokens are missing, else the one with most tokens.
    """
    leaf = [*names, "tokens", "texts", "room", "got"]
    nodes = plan.groupBy(*[F.col(name).alias(f"{name}_node") for name in names[:depth]]).agg(
        (F.sum("budget") - F.sum("got")).alias("missing"),
        F.max(F.struct((F.col("room") - F.col("got")).alias("most"), *leaf)).alias("emptiest"),
        F.max(F.struct(F.col("got").cast("double").alias("most"), *leaf)).alias("fullest"),
    )
    chosen = nodes.where("abs(missing) >= 1").select("missing", F.when(F.col("missing") > 0, F.col("emptiest")).otherwise(F.col("fullest")).alias("leaf")).select("missing", "leaf.*")
    goals = chosen.withColumn("budget", F.least("room", F.greatest(F.col("got") + F.col("missing"), F.lit(0.0))))
    changed = nearest_ends(counts, goals, names).select(*names, F.struct("whole", "_end", "got").alias("new"))
    newest = {name: F.coalesce(F.col("new")[name], F.col(name)) for name in ("whole", "_end", "got")}
    return saved(counts.sparkSession, plan.join(changed, names, "left").withColumns(newest).drop("new"), "mix_plan")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[str, float],
    share: float = 0.5,
    most_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Choose documents from ``docs`` (doc_id, text, ...) so that sources have their target weights.

    ``levels`` are the columns of the tree from the top down; ``weights`` lists
    nodes by path, others weigh 1 among their siblings.  The budget is ``share`` of
    all tokens.  Returns the rows chosen with two more columns: ``tokens`` and
    ``epochs`` (how many times the document is to be used).

    A leaf takes documents in the order of a seeded hash of doc_id, the one that crosses its
    budget only if that comes closer to it; rows that share an id stand or fall together.  A null level is the
    node ``none``, a null text has no tokens and is never chosen.  Columns of
    ``docs`` named tokens or epochs are replaced.
    """
    spark = docs.sparkSession
    names = [f"_mix_level{k}" for k in range(len(levels))]
    tree = {name: F.coalesce(level.cast("string"), F.lit("none")) for name, level in zip(names, levels)}
    # 0 to 2^40, the same for equal ids.
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 40))
    kept = docs.select(*[name for name in docs.columns if name.lower() not in ("tokens", "epochs")])
    marked = kept.withColumns({**tree, "_mix_draw": draw, "tokens": token_count("text")})
    counts = saved(spark, marked.where("tokens > 0").select(*names, F.col("_mix_draw").alias("_draw"), "tokens"), "mix_tokens")
    leaves = saved(spark, counts.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("texts")), "mix_leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, names, weights, total * share, most_epochs)
    goals = saved(spark, budgets.withColumn("room", F.col("tokens") * F.lit(float(most_epochs))), "mix_budgets")
    plan = saved(spark, goals.join(nearest_ends(counts, goals, names), names), "mix_plan")
    for depth in reversed(range(len(names))):
        plan = hand_over(counts, plan, names, depth)
    plan = plan.select(*names, F.col("whole").alias("_mix_whole"), F.col("_end").alias("_mix_end"))
    epochs = F.col("_mix_whole") + F.when(F.col("_mix_draw") < F.col("_mix_end"), 1).otherwise(0)
    return marked.where("tokens > 0").join(plan, names).withColumn("epochs", epochs.cast("int")).where("epochs > 0").drop(*names, "_mix_draw", "_mix_whole", "_mix_end")
