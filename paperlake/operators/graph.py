"""The co-authorship network as DataFrame operators.

Authors are linked when they share a paper of the paper-author bridge. Everything
starts from distinct (paper_id, author_id) bridge rows.

Scale notes:

- Edges are the only operator that materialises author pairs; the network is
  defined by every pair with its weight. A paper with a huge author list is paired
  block by block, so its pairs are spread over many tasks.
- Degrees, triangles and PageRank fold authors with identical paper sets into one
  weighted node and work over that class graph, so the many authors of a large
  collaboration who appear nowhere else cost one node.
- Components and distances never build pairs: they propagate over the bipartite
  paper-author graph, so a paper with n authors costs n rows, not n^2.
- Triangle counting on the class graph orients each link from the lower-ranked to the
  higher-ranked end (rank = degree, then id), which bounds the wedges any node emits.
- Iterative operators write each step to the session's shared folder, so a lost executor
  recomputes at most one step, plans stay small and no step stays in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paperlake.operators.pairing import pairs_within
from paperlake.sources.tables import written


def bridge_rows(bridge: DataFrame) -> DataFrame:
    """Distinct (paper_id, author_id) rows."""
    return bridge.select("paper_id", "author_id").distinct()


def coauthor_edges(bridge: DataFrame) -> DataFrame:
    """Every unordered author pair (author_a < author_b) with the number of papers they share."""
    return (
        pairs_within(bridge_rows(bridge), ["paper_id"], "author_id")
        .groupBy(F.col("first").alias("author_a"), F.col("second").alias("author_b"))
        .agg(F.count(F.lit(1)).alias("shared_papers"))
    )


COAUTHOR_EDGES_SQL = """
WITH b AS (SELECT DISTINCT paper_id, author_id FROM stored_paper_authors)
SELECT x.author_id AS author_a, y.author_id AS author_b, count(*) AS shared_papers
FROM b x JOIN b y ON x.paper_id = y.paper_id AND x.author_id < y.author_id GROUP BY ALL
"""


def coauthor_degree(bridge: DataFrame) -> DataFrame:
    """Per author: distinct co-authors, summed shared papers over them, and papers.

    No author pair is formed. The summed shared papers is the sum over the author's
    papers of (authors on the paper - 1), and distinct co-authors come from the twin
    class graph (see ``distinct_coauthors``).
    """
    rows = bridge_rows(bridge)
    sizes = rows.groupBy("paper_id").agg(F.count(F.lit(1)).alias("size"))
    per_author = (
        rows.join(sizes, "paper_id")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("papers"), F.sum(F.col("size") - 1).alias("weighted_degree"))
    )
    return per_author.join(distinct_coauthors(rows), "author_id").select(
        "author_id", "degree", F.col("weighted_degree").cast("bigint").alias("weighted_degree"), "papers"
    )


COAUTHOR_DEGREE_SQL = f"""
WITH e AS ({COAUTHOR_EDGES_SQL}),
d AS (SELECT author_a AS a, shared_papers AS w FROM e UNION ALL SELECT author_b, shared_papers FROM e),
p AS (SELECT author_id, count(DISTINCT paper_id) AS papers FROM stored_paper_authors GROUP BY author_id)
SELECT p.author_id, coalesce(count(d.a), 0) AS degree, CAST(coalesce(sum(d.w), 0) AS BIGINT) AS weighted_degree,
  p.papers
FROM p LEFT JOIN d ON d.a = p.author_id GROUP BY p.author_id, p.papers
"""


def twin_classes(rows: DataFrame, signature: list[F.Column] | None = None) -> DataFrame:
    """Group authors that have exactly the same set of papers: (author_id, class_id).

    Such authors are interchangeable in the network: each is linked to the others and
    to the same outside authors, so graph measures can be computed once per class.
    ``class_id`` is the smallest author id of the class.

    Candidates are grouped by a fixed-size signature of the paper set (by default two
    XOR-folded 64-bit hashes of the paper ids), aggregated map-side, so no list of
    papers is gathered for any author. Every candidate class is then verified: its
    members' papers must number exactly what each member has. Members of a class that
    fails, because different paper sets share a signature, become classes of their own,
    so a class never mixes paper sets whatever the signature; a collision only costs
    compression.
    """
    if signature is None:
        signature = [
            F.bit_xor(F.xxhash64(F.lit("set-hash-1"), "paper_id")),
            F.bit_xor(F.xxhash64(F.lit("set-hash-2"), "paper_id")),
        ]
    sig = [c.alias(f"sig{i}") for i, c in enumerate(signature)]
    keys = ["papers", *[f"sig{i}" for i in range(len(sig))]]
    per_author = rows.groupBy("author_id").agg(F.count(F.lit(1)).alias("papers"), *sig)
    candidates = per_author.groupBy(*keys).agg(F.min("author_id").alias("class_id"))
    member = per_author.join(candidates, keys).select("author_id", "class_id", "papers")
    mixed = (
        rows.join(member, "author_id")
        .select("class_id", "paper_id", "papers")
        .distinct()
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("class_papers"), F.max("papers").alias("papers"))
        .filter(F.col("class_papers") != F.col("papers"))
        .select("class_id", F.lit(True).alias("mixed"))
    )
    return member.join(mixed, "class_id", "left").select(
        "author_id",
        F.when(F.col("mixed"), F.col("author_id")).otherwise(F.col("class_id")).alias("class_id"),
    )


def closed_triangles(edges: DataFrame) -> DataFrame:
    """Every triangle (u, v, w) of an undirected graph given as (lo, hi) rows, each once.

    Each edge is oriented from the end of lower degree to the end of higher degree (ties
    by id), and wedges are formed only at their lowest-ranked corner, which bounds the
    wedges any one node emits; a semi-join against the edge list keeps the closed ones.
    """
    degree = (
        edges.select(F.col("lo").alias("node"))
        .unionByName(edges.select(F.col("hi").alias("node")))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    ranked = edges.join(
        degree.select(F.col("node").alias("lo"), F.col("degree").alias("deg_lo")), "lo"
    ).join(degree.select(F.col("node").alias("hi"), F.col("degree").alias("deg_hi")), "hi")
    lo_first = (F.col("deg_lo") < F.col("deg_hi")) | ((F.col("deg_lo") == F.col("deg_hi")) & (F.col("lo") < F.col("hi")))
    oriented = ranked.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("dst"),
    )
    o1 = oriented.alias("o1")
    o2 = oriented.alias("o2")
    wedges = o1.join(o2, (F.col("o1.src") == F.col("o2.src")) & (F.col("o1.dst") < F.col("o2.dst"))).select(
        F.col("o1.src").alias("u"), F.col("o1.dst").alias("v"), F.col("o2.dst").alias("w")
    )
    return wedges.join(
        edges, (F.least("v", "w") == F.col("lo")) & (F.greatest("v", "w") == F.col("hi")), "left_semi"
    )


def _pairs(count: str) -> F.Column:
    """n choose 2 in exact integer arithmetic."""
    return F.expr(f"({count} * ({count} - 1)) div 2")


def class_graph(rows: DataFrame, signature: list[F.Column] | None = None):
    """The network folded over twin classes.

    Returns ``(members, stats, class_edges, class_papers)``: each author's ``class_id``;
    per class its size ``m``, the summed size of its neighbouring classes ``nb_size`` and
    the summed pairs within them ``nb_pairs``; the class links as (lo, hi, shared) rows,
    ``shared`` being the papers with authors of both classes; and the distinct
    (class_id, paper_id) rows.
    """
    members = twin_classes(rows, signature)
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("m"))
    class_papers = rows.join(members, "author_id").select("class_id", "paper_id").distinct()
    class_edges = (
        pairs_within(class_papers, ["paper_id"], "class_id")
        .groupBy(F.col("first").alias("lo"), F.col("second").alias("hi"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    neighbour_size = sizes.select(F.col("class_id").alias("nb"), F.col("m").alias("m_nb"))
    around = (
        class_edges.select(F.col("lo").alias("class_id"), F.col("hi").alias("nb"))
        .unionByName(class_edges.select(F.col("hi").alias("class_id"), F.col("lo").alias("nb")))
        .join(neighbour_size, "nb")
        .groupBy("class_id")
        .agg(F.sum("m_nb").alias("nb_size"), F.sum(_pairs("m_nb")).alias("nb_pairs"))
    )
    stats = sizes.join(around, "class_id", "left").select(
        "class_id",
        "m",
        F.coalesce("nb_size", F.lit(0)).alias("nb_size"),
        F.coalesce("nb_pairs", F.lit(0)).alias("nb_pairs"),
    )
    return members, stats, class_edges, class_papers


def distinct_coauthors(rows: DataFrame) -> DataFrame:
    """Per author of the bridge rows, its number of distinct co-authors as ``degree``.

    An author of class A is linked to the other m - 1 members of A and to every member
    of A's neighbouring classes, so no author pair is formed.
    """
    members, stats, _, _ = class_graph(rows)
    return members.join(stats, "class_id").select(
        "author_id", (F.col("m") - 1 + F.col("nb_size")).cast("bigint").alias("degree")
    )


def coauthor_triangles(bridge: DataFrame, signature: list[F.Column] | None = None) -> DataFrame:
    """Per author: linked authors, closed triangles through it, and local clustering.

    Counted over twin classes (authors with the same paper set, see ``twin_classes``)
    rather than authors. For an author in class A of size m, with neighbouring classes
    B of sizes m_B summing to M:

    - degree = (m - 1) + M;
    - triangles = C(m - 1, 2) + (m - 1) * M + sum of C(m_B, 2) + sum of m_B * m_C over
      the triangles {A, B, C} of the class graph,

    since twins are linked to each other and to all of A's neighbours. A paper whose
    authors appear nowhere else is one class, so a paper with a thousand authors adds
    one node to the class graph instead of 1.7e8 triangles to enumerate. ``signature``
    is passed through to ``twin_classes``.
    """
    members, stats, class_edges, _ = class_graph(bridge_rows(bridge), signature)
    sizes = stats.select("class_id", "m")

    def size_of(node: str) -> DataFrame:
        return sizes.select(F.col("class_id").alias(node), F.col("m").alias(f"m_{node}"))

    weighted = (
        closed_triangles(class_edges.select("lo", "hi"))
        .join(size_of("u"), "u")
        .join(size_of("v"), "v")
        .join(size_of("w"), "w")
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("u").alias("class_id"), (F.col("m_v") * F.col("m_w")).alias("t")),
                    F.struct(F.col("v").alias("class_id"), (F.col("m_u") * F.col("m_w")).alias("t")),
                    F.struct(F.col("w").alias("class_id"), (F.col("m_u") * F.col("m_v")).alias("t")),
                )
            ).alias("c")
        )
        .groupBy(F.col("c.class_id").alias("class_id"))
        .agg(F.sum("c.t").alias("cross"))
    )
    per_class = stats.join(weighted, "class_id", "left").select(
        "class_id",
        (F.col("m") - 1).alias("twins"),
        "nb_size",
        "nb_pairs",
        F.coalesce("cross", F.lit(0)).alias("cross"),
    )
    deg = F.col("twins") + F.col("nb_size")
    tri = _pairs("twins") + F.col("twins") * F.col("nb_size") + F.col("nb_pairs") + F.col("cross")
    return (
        members.join(per_class, "class_id")
        .select("author_id", deg.cast("bigint").alias("degree"), tri.cast("bigint").alias("triangles"))
        .select(
            "author_id",
            "degree",
            "triangles",
            F.when(F.col("degree") >= 2, F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2)).alias(
                "clustering"
            ),
        )
    )


COAUTHOR_TRIANGLES_SQL = f"""
WITH e AS ({COAUTHOR_EDGES_SQL}),
u AS (SELECT author_a AS a, author_b AS b FROM e UNION ALL SELECT author_b, author_a FROM e),
d AS (SELECT a, count(*) AS degree FROM u GROUP BY a),
t AS (SELECT x.a, count(*) AS triangles FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN e z ON z.author_a = x.b AND z.author_b = y.b GROUP BY x.a),
n AS (SELECT DISTINCT author_id FROM stored_paper_authors)
SELECT n.author_id, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles,
  CASE WHEN degree >= 2 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM n LEFT JOIN d ON d.a = n.author_id LEFT JOIN t ON t.a = n.author_id
"""


def _cut(df: DataFrame) -> DataFrame:
    """A step's result as a table in the shared folder, so that steps hold no memory and plans stay small."""
    return written(df, "graph-step")


def bipartite_components(memberships: DataFrame, max_steps: int = 10_000) -> DataFrame:
    """Connected components of members linked through shared groups.

    ``memberships`` has columns ``group`` and ``member``; two members are linked when
    they share a group. Returns (member, component) where component is the smallest
    member reachable. Min-label propagation over the bipartite graph: a group takes the
    smallest label of its members, a member the smallest label of its groups; labels
    then jump to their own label's label, which roughly halves path lengths each step.
    Stops when no label changes, so the result does not depend on partitioning or row
    order. A group of n members costs n rows per step, never n^2.

    A member's label never grows from one step to the next, so for integer members an
    unchanged label sum means no label changed: the test is one aggregate over the cached
    step, not a join. Other member types compare each label with the previous step.
    """
    rows = _cut(memberships.select("group", "member").distinct())
    labels = _cut(rows.select("member").distinct().withColumn("label", F.col("member")))
    numeric = isinstance(labels.schema["label"].dataType, IntegralType)
    total = _label_sum(labels) if numeric else None
    for step in range(1, max_steps + 1):
        group_label = rows.join(labels, "member").groupBy("group").agg(F.min("label").alias("label"))
        hooked = rows.join(group_label, "group").groupBy("member").agg(F.min("label").alias("label"))
        via = hooked.select(F.col("member").alias("label"), F.col("label").alias("label_of_label"))
        jumped = hooked.join(via, "label", "left").select(
            "member", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        new = _cut(jumped)
        if numeric:
            new_total = _label_sum(new)
            done = new_total == total
            total = new_total
        else:
            done = new.join(labels.withColumnRenamed("label", "old"), "member").filter(
                F.col("label") != F.col("old")
            ).limit(1).count() == 0
        labels = new
        if done:
            return labels.select("member", F.col("label").alias("component"))
    raise RuntimeError(f"labels still change after {max_steps} steps")


def _label_sum(labels: DataFrame):
    """Exact sum of all labels (as a wide decimal, so it cannot overflow)."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def coauthor_components(bridge: DataFrame) -> DataFrame:
    """Label each author with the smallest author id reachable through shared papers, and the component size."""
    labels = bipartite_components(
        bridge_rows(bridge).select(F.col("paper_id").alias("group"), F.col("author_id").alias("member"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("member").alias("author_id"), F.col("component").alias("component_id"), "component_size"
    )


def collaboration_distance(bridge: DataFrame, source: int | None = None) -> DataFrame:
    """Fewest co-authorship links from ``source`` (default: smallest author id) to every reachable author.

    Breadth-first search over the bipartite graph: each step takes the frontier's
    unvisited papers, then their unvisited authors.
    """
    rows = _cut(bridge_rows(bridge))
    if source is None:
        source = rows.agg(F.min("author_id")).first()[0]
        if source is None:
            return rows.sparkSession.createDataFrame([], "author_id bigint, distance int")
    visited = rows.filter(F.col("author_id") == source).select("author_id").distinct().withColumn(
        "distance", F.lit(0)
    )
    visited = _cut(visited)
    frontier = visited.select("author_id")
    seen_papers = rows.limit(0).select("paper_id")
    step = 0
    while frontier.limit(1).count() > 0:
        step += 1
        papers = rows.join(frontier, "author_id", "left_semi").select("paper_id").distinct().join(
            seen_papers, "paper_id", "left_anti"
        )
        papers = _cut(papers)
        seen_papers = _cut(seen_papers.unionByName(papers))
        reached = (
            rows.join(papers, "paper_id", "left_semi")
            .select("author_id")
            .distinct()
            .join(visited, "author_id", "left_anti")
        )
        reached = _cut(reached)
        visited = _cut(visited.unionByName(reached.withColumn("distance", F.lit(step))))
        frontier = reached
    return visited.select("author_id", F.col("distance").cast("int").alias("distance"))


def author_pagerank(
    bridge: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 2000,
    steps_per_check: int = 10,
) -> DataFrame:
    """PageRank over the weighted, undirected co-authorship network.

    rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u) * w(u,v) / W(u) + dangling / N),
    where dangling is the rank held by authors without links.

    Each rank is kept as ``part(v) + level``: ``part`` is what v receives from its
    neighbours (zero for unlinked authors) and ``level`` is the share every author gets
    from teleporting and dangling mass. Because ranks always sum to one, the level and
    the total of the parts follow a scalar recursion tracked exactly in the Spark
    application, so a power-iteration step is a single join and aggregation with no
    global sum. Steps are chained ``steps_per_check`` at a time into one plan, then
    checkpointed and compared with the previous checkpoint; iteration stops when no
    rank moved by more than ``tolerance`` (relative) over those steps. Steps join by
    shuffles: a broadcast would pass all ranks through the driver in every step.

    Authors with identical paper sets (twin classes, see ``twin_classes``) have equal
    rank by symmetry, so the iteration runs over classes. With class sizes m, shared
    papers w(A, B) between members of two classes, a member's paper count |S| and total
    weight W = sum over its papers of (authors - 1), a member of A receives
    m_B * w(A, B) / W_B of each unit of a B member's rank, and (m_A - 1) * |S_A| / W_A
    from its own twins.
    """
    rows = bridge_rows(bridge)
    members, stats, class_edges, class_papers = class_graph(rows)
    n = rows.select("author_id").distinct().count()
    if n == 0:
        return rows.select("author_id", F.lit(0.0).alias("pagerank"))
    paper_size = rows.groupBy("paper_id").agg(F.count(F.lit(1)).alias("size"))
    per_class = (
        class_papers.join(paper_size, "paper_id")
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("papers"), F.sum(F.col("size") - 1).alias("total"))
        .join(stats.select("class_id", "m"), "class_id")
    )
    senders = per_class.select(F.col("class_id").alias("src"), F.col("m").alias("m_src"), F.col("total").alias("w_src"))
    across = (
        class_edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "shared")
        .unionByName(class_edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst"), "shared"))
        .join(senders, "src")
        .select("src", "dst", (F.col("m_src") * F.col("shared") / F.col("w_src")).alias("share"))
    )
    within = per_class.filter(F.col("m") >= 2).select(
        F.col("class_id").alias("src"),
        F.col("class_id").alias("dst"),
        ((F.col("m") - 1) * F.col("papers") / F.col("total")).alias("share"),
    )
    shares = _cut(across.unionByName(within))
    linked = _cut(per_class.filter(F.col("total") > 0).select("class_id", "m"))
    n_linked = linked.agg(F.sum("m")).first()[0] or 0
    part = _cut(linked.select("class_id", F.lit(0.0).alias("part")))
    level, part_total = 1.0 / n, 0.0
    steps = 0
    while steps < max_steps:
        start_part, start_level = part, level
        chained = part
        for _ in range(steps_per_check):
            chained = (
                shares.join(chained.select(F.col("class_id").alias("src"), "part").hint("merge"), "src")
                .groupBy(F.col("dst").alias("class_id"))
                .agg((F.sum((F.col("part") + F.lit(level)) * F.col("share")) * damping).alias("part"))
            )
            part_total = damping * (part_total + level * n_linked)
            level = (1.0 - part_total) / n
            steps += 1
        part = _cut(chained)
        moved = part.join(start_part.withColumnRenamed("part", "old").hint("merge"), "class_id").agg(
            F.max(
                F.abs((F.col("part") + F.lit(level)) - (F.col("old") + F.lit(start_level)))
                / (F.col("part") + F.lit(level))
            )
        ).first()[0]
        level_moved = abs(level - start_level) / level
        if max(moved or 0.0, level_moved) < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_steps} steps")
    return members.join(part, "class_id", "left").select(
        "author_id", (F.coalesce("part", F.lit(0.0)) + F.lit(level)).alias("pagerank")
    )
