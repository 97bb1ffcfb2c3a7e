"""Judging urls by a rule list, and hosts without a rule by the web's link graph.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are
blocked seeds. Personalised PageRank carries trust along links, since good sites rarely
link to bad ones, and distrust against them, since sites that link to bad ones are
suspect. Both run over host edges as one iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.staging import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host of a link in a page that leads to a named host.
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
#: Steps planned together between two tests of convergence.
STEPS = 8


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as a struct (rule, verdict), else NULL. For short lists of rules."""
    choices = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for r in sorted(rules, key=lambda r: len(r.name), reverse=True):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        choices.append(F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*choices)


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts; ``pages`` has ``host`` and ``html``."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    named = links.select("source", F.translate("target", UPPER, LOWER).alias("target"))
    return named.filter((F.col("source") != F.col("target")) & (F.col("source") != "")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("links")
    )


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float = 1e-4, max_steps: int = 400) -> DataFrame:
    """Trust and distrust of each host: (kind, host, rank), with kind ``trust`` or ``distrust``.

    ``seeds`` has the same columns. A host's rank is its own seed plus ``DAMPING`` times
    what its neighbours pass on in proportion to links: trust from the hosts that link to
    it, distrust from those it links to. An error is raised if ``max_steps`` steps do not
    bring all changes under ``tolerance``.
    """
    both = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "links").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), "links")
    )
    given = both.groupBy("kind", "giver").agg(F.sum("links").alias("all_links"))
    shares = saved(both.join(given, ["kind", "giver"]).withColumn("share", DAMPING * F.col("links") / F.col("all_links")), "link-shares")
    rank = seeds
    for _ in range(0, max_steps, STEPS):
        start = rank
        for _ in range(STEPS):
            passed = shares.join(rank.withColumnRenamed("host", "giver"), ["kind", "giver"]).select(
                "kind", F.col("taker").alias("host"), (F.col("rank") * F.col("share")).alias("rank")
            )
            rank = seeds.unionByName(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        rank = saved(rank, "host-ranks")
        moved = rank.join(start.withColumnRenamed("rank", "old"), ["kind", "host"], "left").agg(
            F.max(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))))
        )
        if (moved.first()[0] or 0.0) < tolerance:
            return rank
    raise RuntimeError(f"ranks still change after {max_steps} steps")


def judge_pages(pages: DataFrame, rules: list[Rule], id_col: str = "page_id") -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of its host.

    ``pages`` has ``url`` and ``html``. The longest fitting rule decides. Without one, a
    host is blocked if its distrust exceeds its trust, however small both are, since a
    seed's weight is spread over all hosts around it. A host that no seed reaches has neither
    and is allowed. A host is a trusted
    seed if the rules allow more of its pages than they block, and a blocked seed if they
    block more than half of its pages; the seed's weight is the share of its pages.
    A url that is NULL or has no ``://`` has an empty host and path, and no links.
    Repeated rows are all returned. Other columns are not read.
    """
    known = saved(
        pages.select(F.col(id_col).alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
        .select("id", "host", "path", "match.rule", "match.verdict"),
        "judged-urls",
    )
    shares = (
        known.filter(F.col("host") != "")
        .groupBy("host")
        .agg(*(F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")))
    )
    trusted = shares.filter(F.col("allow") > F.col("block")).select(F.lit("trust").alias("kind"), "host", F.col("allow").alias("rank"))
    blocked = shares.filter(F.col("block") > 0.5).select(F.lit("distrust").alias("kind"), "host", F.col("block").alias("rank"))
    edges = host_edges(pages.select(url_host(F.col("url")).alias("host"), "html"))
    ranks = propagate(edges, saved(trusted.unionByName(blocked), "seed-hosts"))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    hosts = saved(ranks.groupBy("host").agg(of("trust"), of("distrust")), "host-verdicts")
    suspect = F.col("distrust") > F.col("trust")
    return (
        known.join(hosts, "host", "left")
        .withColumns({k: F.coalesce(k, F.lit(0.0)) for k in ("trust", "distrust")})
        .withColumn("verdict", F.coalesce("verdict", F.when(suspect, "block").otherwise("allow")))
        .select("id", "host", "path", "rule", "verdict", "trust", "distrust")
    )
