"""URL verdicts from allow and block rules, and from the link graph where no rule fits.

Rules name a host, with all its subdomains, and the beginning of a path.  For
other pages trust is spread over the links between hosts: a personalised PageRank
starts at hosts with allowed pages and follows links forward; distrust starts at
hosts with blocked pages and follows links backward, since who links to bad
hosts is suspect.  A host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` is allow or block; the path begins with a slash."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_and_parents(host: Column) -> Column:
    """``a.b.c`` as a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, at: F.array_join(F.slice(labels, at + 1, F.size(labels)), "."))


def rules_table(spark, rules: Sequence[Rule]) -> DataFrame:
    structs = [F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("rule_host"), F.lit(r.path).alias("rule_path")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*structs)))


def rule_verdicts(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each (host, path), with its verdict; places that no rule fits are left out.

    ``rules`` has verdict, rule_host and rule_path.  Of two equally long rules the later in alphabetic order counts.
    """
    tried = places.select("host", "path", F.explode(host_and_parents(F.col("host"))).alias("rule_host"))
    fits = tried.join(rules, "rule_host").where(F.startswith("path", "rule_path"))
    name = F.concat("rule_host", "rule_path")
    return (
        fits.groupBy("host", "path")
        .agg(F.max(F.struct(F.length(name).alias("length"), name.alias("rule"), "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) hosts of all links in ``pages`` (url, html) that name a host, also those that start with ``//``."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), 1))
    full = F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return pages.select(host_of("url").alias("source"), targets.alias("link")).select("source", host_of(full).alias("target"))


def shares(seeds: DataFrame) -> DataFrame:
    """Seed weights that sum to one for each kind."""
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    return seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank"))  # two rows


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-6, damping: float = 0.85, rounds_per_save: int = 4) -> DataFrame:
    """Trust and distrust per host.

    ``links`` has source and target hosts, ``seeds`` has kind (trust or
    distrust), host and weight.  Links are counted, links within a host and
    nulls ignored.  Each round passes ``damping`` of a host's rank on along its
    links, by their share of all its links, and gives the rest to the seeds.
    Rounds go on until all ranks together (at most 1 for each kind) change by less than
    ``tolerance`` and no further host is reached.  Returns kind, host, rank for every host that anything reaches.
    """
    spark = links.sparkSession
    counted = links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))
    both = counted.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n").unionAll(
        counted.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n")
    )
    totals = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    edges = saved(spark, both.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("total")).alias("share")), "host_links")
    start = saved(spark, shares(seeds.groupBy("kind", "host").agg(F.sum("weight").alias("weight"))), "trust_seeds")
    restart = start.withColumn("rank", F.col("rank") * (1 - damping))
    # From here ranks only grow, so their sum shows how much they change.
    ranks, reached, total = restart, -1, 0.0
    while True:
        for _ in range(rounds_per_save):
            passed = ranks.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            ranks = passed.unionAll(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = saved(spark, ranks, "host_ranks")
        hosts, ranked = ranks.agg(F.count("*"), F.coalesce(F.sum("rank"), F.lit(0.0))).first()
        if hosts == reached and ranked - total < tolerance:
            return ranks
        reached, total = hosts, ranked


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, most_distrust: float = 1.0) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url).

    Returns page_id, host, path, ``rule`` (the longest that fits, written as
    host and path, else null) and ``verdict``: the rule's, else block if the
    host's distrust exceeds ``most_distrust`` times its trust, else allow.  Hosts that no link
    joins to a judged one are allowed, as are null urls and urls without ``://``,
    whose host and path are empty.  Repeated rows are judged each.
    """
    spark = pages.sparkSession
    located = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    places = saved(spark, located.groupBy("host", "path").agg(F.count("*").alias("pages")), "page_places")
    ruled = saved(spark, rule_verdicts(places, rules), "rule_verdicts")
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = ruled.join(places, ["host", "path"]).groupBy(kind.alias("kind"), "host").agg(F.sum("pages").alias("weight"))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("rank"))), F.lit(0.0))
    judged = spread_trust(links, seeds).groupBy("host").agg((of("distrust") > most_distrust * of("trust")).alias("distrusted"))
    verdict = F.coalesce("verdict", F.when(F.col("distrusted"), "block").otherwise("allow"))
    return located.join(ruled, ["host", "path"], "left").join(judged, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
