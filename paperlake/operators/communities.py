"""Communities of a weighted network, found by raising its modularity.

Nodes move to the neighbouring community that raises modularity most, many at a time;
then each community becomes one node of a smaller network, and the moves start again.
Every step is a handful of joins on the links, so no task or driver holds the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.graph import bridge_rows, class_graph
from paperlake.sources.tables import written

#: Moves end when fewer than this share of the nodes change in two rounds running, or after so many rounds.
SETTLED, MAX_ROUNDS = 0.01, 12
#: A smaller network is kept only if it raises modularity by this much.
LEAST_GAIN = 1e-4


def _move(state: DataFrame, links: DataFrame, total: float, turn: int) -> DataFrame:
    """One round of moves. Half of the nodes, drawn anew each round, may move, so neighbours rarely swap places."""
    sums = state.groupBy("community").agg(F.sum("degree").alias("community_degree"))
    state = state.select("node", "degree", "community").join(sums, "community")
    active = state.filter(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
    near = links.join(state.select(F.col("node").alias("to"), "community", "community_degree"), "to")
    own = active.select("node", "community", "community_degree", F.lit(0.0).alias("weight"))
    choices = (
        near.select("node", "community", "community_degree", "weight")
        .unionByName(own)
        .groupBy("node", "community")
        .agg(F.first("community_degree").alias("community_degree"), F.sum("weight").alias("weight"))
        .join(active.select("node", "degree", F.col("community").alias("now")), "node")
    )
    stays = F.col("community") == F.col("now")
    others = F.col("community_degree") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * others / total
    best = choices.groupBy("node").agg(F.max_by("community", F.struct(gain, stays, -F.col("community"))).alias("next"))
    return (
        state.join(best, "node", "left")
        .withColumn("moved", F.coalesce(F.col("next") != F.col("community"), F.lit(False)))
        .select("node", "degree", F.coalesce("next", "community").alias("community"), "moved")
    )


def _merged(nodes: DataFrame, links: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The network of communities: each community's inner weight, and the weights between them."""
    of = state.select("node", "community")
    ends = links.join(of, "node").select("to", F.col("community").alias("from"), "weight")
    to = of.select(F.col("node").alias("to"), "community")
    merged = ends.join(to, "to").groupBy(F.col("from").alias("node"), F.col("community").alias("to"))
    between = written(merged.agg(F.sum("weight").alias("weight")), "merged-links")
    within = between.filter("node = to").select("node", (F.col("weight") / 2).alias("inner"))
    inner = nodes.join(of, "node").select(F.col("community").alias("node"), "inner").unionByName(within)
    return written(inner.groupBy("node").agg(F.sum("inner").alias("inner")), "merged-nodes"), between.filter("node != to")


def _with_degree(nodes: DataFrame, links: DataFrame) -> DataFrame:
    ends = nodes.select("node", (2 * F.col("inner")).alias("weight")).unionByName(links.select("node", "weight"))
    return ends.groupBy("node").agg(F.sum("weight").alias("degree"))


def _modularity(nodes: DataFrame, links: DataFrame, total: float) -> float:
    """Modularity if every node is a community."""
    outer = _with_degree(nodes, links).join(nodes, "node")
    return outer.agg(F.sum(2 * F.col("inner") / total - F.pow(F.col("degree") / total, 2))).first()[0]


def modular_communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The ``community`` of each ``node``, named after one of its nodes.

    ``nodes`` has ``node`` and ``inner``, the weight of links within it (0 for a single
    thing); ``links`` has ``node``, ``to`` and ``weight``, each link in both directions.
    Nodes join only communities that they are linked with, so no community spans two
    components, and a node without links stays alone.
    """
    nodes = written(nodes.select("node", F.col("inner").cast("double").alias("inner")), "nodes")
    links = written(links.select("node", "to", F.col("weight").cast("double").alias("weight")), "links")
    found = nodes.select("node", F.col("node").alias("community"))
    total = _with_degree(nodes, links).agg(F.sum("degree")).first()[0]
    if not total:
        return found
    modularity = _modularity(nodes, links, total)
    while True:
        state = written(_with_degree(nodes, links).withColumn("community", F.col("node")), "communities")
        settled = 0
        for turn in range(MAX_ROUNDS):
            state = written(_move(state, links, total, turn), "communities")
            count, moved = state.agg(F.count(F.lit(1)), F.count_if("moved")).first()
            settled = settled + 1 if moved <= SETTLED * count else 0
            if settled == 2:
                break
        nodes, links = _merged(nodes, links, state)
        reached = _modularity(nodes, links, total)
        if reached < modularity + LEAST_GAIN:
            return found
        modularity = reached
        next_of = state.select(F.col("node").alias("community"), F.col("community").alias("next"))
        found = written(found.join(next_of, "community").select("node", F.col("next").alias("community")), "communities")


def coauthor_communities(bridge: DataFrame) -> DataFrame:
    """The research community of each author: its smallest author id, and its size.

    A link weighs as many papers as its two authors share. Authors with exactly the same
    papers are one node, so a paper with a thousand authors seen nowhere else adds one.
    """
    members, _, edges, papers = class_graph(bridge_rows(bridge))
    members = written(members, "author-classes")
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("m"))
    of_class = papers.groupBy("class_id").agg(F.count(F.lit(1)).alias("papers")).join(sizes, "class_id")
    nodes = of_class.select(F.col("class_id").alias("node"), (F.col("papers") * F.col("m") * (F.col("m") - 1) / 2).alias("inner"))
    low, high = (sizes.select(F.col("class_id").alias(end), F.col("m").alias(f"{end}_size")) for end in ("lo", "hi"))
    weight = (F.col("shared") * F.col("lo_size") * F.col("hi_size")).alias("weight")
    weighted = edges.join(low, "lo").join(high, "hi").select(F.col("lo").alias("node"), F.col("hi").alias("to"), weight)
    one_way = written(weighted, "class-links")
    links = one_way.unionByName(one_way.select(F.col("to").alias("node"), F.col("node").alias("to"), "weight"))
    found = members.join(modular_communities(nodes, links), members["class_id"] == F.col("node")).select("author_id", "community")
    named = found.groupBy("community").agg(F.min("author_id").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return found.join(named, "community").select("author_id", "community_id", "community_size")
