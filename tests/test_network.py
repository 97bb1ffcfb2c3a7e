import random
from collections import defaultdict

import numpy as np
import pytest

from paperlake import jobs
from paperlake.operators import graph as G
from paperlake.plans import author_reports as A
from tests.compare import assert_same_rows

CASES = [
    ("coauthor_edges", jobs.coauthor_edges, G.COAUTHOR_EDGES_SQL),
    ("coauthor_degree", jobs.coauthor_degree, G.COAUTHOR_DEGREE_SQL),
    ("coauthor_triangles", jobs.coauthor_triangles, G.COAUTHOR_TRIANGLES_SQL),
    ("author_profile", jobs.author_profile, A.AUTHOR_PROFILE_SQL),
    ("new_authors_per_year", jobs.new_authors_per_year, A.NEW_AUTHORS_PER_YEAR_SQL),
    ("author_collaboration_timeline", jobs.author_collaboration_timeline, A.AUTHOR_COLLABORATION_TIMELINE_SQL),
    ("author_category_affinity", jobs.author_category_affinity, A.AUTHOR_CATEGORY_AFFINITY_SQL),
    ("top_active_authors", jobs.top_active_authors, A.TOP_ACTIVE_AUTHORS_SQL),
    ("top_coauthor_pairs", jobs.top_coauthor_pairs, A.TOP_COAUTHOR_PAIRS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _bridge(duck):
    rows = duck.sql("SELECT DISTINCT paper_id, author_id FROM stored_paper_authors").fetchall()
    by_paper = defaultdict(set)
    for p, a in rows:
        by_paper[p].add(a)
    adj = defaultdict(lambda: defaultdict(int))
    nodes = set()
    for authors in by_paper.values():
        nodes |= authors
        for a in authors:
            for b in authors:
                if a != b:
                    adj[a][b] += 1
    return nodes, adj


def test_components_match_brute_force(spark, sf_dir, duck):
    nodes, adj = _bridge(duck)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in adj:
        for b in adj[a]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r.author_id: (r.component_id, r.component_size) for r in jobs.coauthor_components(spark, sf_dir).collect()}
    assert got == want


def test_distance_matches_brute_force(spark, sf_dir, duck):
    nodes, adj = _bridge(duck)
    source = min(nodes)
    dist = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.author_id: r.distance for r in jobs.collaboration_distance(spark, sf_dir).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, sf_dir, duck):
    nodes, adj = _bridge(duck)
    order = sorted(nodes)
    index = {n: i for i, n in enumerate(order)}
    n = len(order)
    m = np.zeros((n, n))
    dangling = np.zeros(n, dtype=bool)
    for u in order:
        total = sum(adj[u].values())
        if total == 0:
            dangling[index[u]] = True
        for v, w in adj[u].items():
            m[index[v], index[u]] = w / total
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r_new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.max(np.abs(r_new - r) / r_new) < 1e-14:
            r = r_new
            break
        r = r_new
    got = {row.author_id: row.pagerank for row in jobs.author_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(order)
    for node in order:
        assert got[node] == pytest.approx(r[index[node]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_name_variants_match_python_folding(spark, sf_dir, duck):
    rows = duck.sql("SELECT author_id, author_name FROM stored_authors").fetchall()
    groups = defaultdict(lambda: (set(), set()))
    for i, name in rows:
        ids, names = groups[A.fold_name(name)]
        ids.add(i)
        names.add(name)
    want = {
        k: (sorted(ids), sorted(names, key=lambda s: s.encode()))
        for k, (ids, names) in groups.items()
        if len(ids) >= 2
    }
    got = {r.folded_name: (list(r.author_ids), list(r.names)) for r in jobs.author_name_variants(spark, sf_dir).collect()}
    assert got == want
    assert want, "the sample should hold at least one variant group"


def test_fold_name_rules():
    # Made-up names for the test.
    assert A.fold_name("  Zoë   ÉK ") == "zoe ek"
    assert A.fold_name("Ann\tLee") == "ann lee"
    assert A.fold_name(None) is None


def test_disambiguation_merges_only_same_folded_names_with_shared_coauthors(spark, sf_dir, duck):
    nodes, adj = _bridge(duck)
    names = dict(duck.sql("SELECT author_id, author_name FROM stored_authors").fetchall())
    rows = jobs.author_disambiguation(spark, sf_dir).collect()
    assert {r.author_id for r in rows} == set(names)
    by_person = defaultdict(set)
    for r in rows:
        by_person[r.person_id].add(r.author_id)
        assert r.folded_name == A.fold_name(names[r.author_id])
        assert r.person_id == min(r.merged_ids) and r.author_id in r.merged_ids
    for ids in by_person.values():
        assert len({A.fold_name(names[i]) for i in ids}) == 1
        if len(ids) > 1:
            # Every merged id shares a co-author with another id of its person.
            for i in ids:
                assert any(set(adj[i]) & set(adj[j]) for j in ids if j != i)


def _chains(keys):
    """Groups of members linked by common keys."""
    chains = []
    for linked in keys.values():
        apart = [c for c in chains if not c & linked]
        chains = [*apart, set(linked).union(*(c for c in chains if c & linked))]
    return chains


@pytest.mark.parametrize("leading", [1, 3])
def test_disambiguation_matches_brute_force(spark, monkeypatch, leading):
    """Made-up authors: few names, papers of one to five authors, and missing categories."""
    monkeypatch.setattr(A, "LEADING_AUTHORS", leading)
    rng = random.Random(5)
    names = {a: f"N{rng.randrange(25)}" for a in range(60)}
    by_paper = {f"p{i}": set(rng.sample(range(60), rng.choice([1, 2, 2, 3, 5]))) for i in range(90)}
    category = {p: rng.choice([1, 2, 3, None]) for p in by_paper}
    merge, split = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for paper, team in by_paper.items():
        for a in team:
            for b in team - {a}:
                merge[names[a], b].add(a)
                split[a][b].add(paper)
    persons = {a: sorted(c) for c in _chains(merge) for a in c}
    want = {}
    for a in names:
        chains = _chains(split[a])
        mains = set()
        for chain in chains:
            filed = [category[p] for p in chain if category[p]]
            mains |= {min(filed, key=lambda c: (-filed.count(c), c))} if filed else set()
        ids = persons.get(a, [a])
        want[a] = (ids[0], ids, len(chains), len(chains) >= 2 and len(mains) >= 2)
    got = A.author_disambiguation(
        spark.createDataFrame([*names.items()], "author_id bigint, author_name string"),
        spark.createDataFrame([(p, a) for p, team in by_paper.items() for a in team], "paper_id string, author_id bigint"),
        spark.createDataFrame([*category.items()], "paper_id string, category_id bigint"),
    )
    assert {r.author_id: (r.person_id, r.merged_ids, r.paper_clusters, r.split_suspect) for r in got.collect()} == want
    assert len({c for _, _, c, _ in want.values()}) > 2 and any(len(ids) > 1 for _, ids, _, _ in want.values())


def test_disambiguation_does_not_pair_the_authors_of_a_large_paper(spark, monkeypatch):
    """Made-up collaboration of 300 authors, of whom one wrote another paper."""
    sizes = []

    def counted(memberships):
        sizes.append(memberships.count())
        return G.bipartite_components(memberships)

    monkeypatch.setattr(A, "bipartite_components", counted)
    team = [("large", a) for a in range(300)] + [("small", 0), ("small", 300)]
    got = A.author_disambiguation(
        spark.createDataFrame([(a, f"N{a}") for a in range(301)], "author_id bigint, author_name string"),
        spark.createDataFrame(team, "paper_id string, author_id bigint"),
        spark.createDataFrame([("large", 1), ("small", 2)], "paper_id string, category_id bigint"),
    )
    assert {r.author_id: r.paper_clusters for r in got.collect()} == {0: 2} | dict.fromkeys(range(1, 301), 1)
    assert sum(sizes) <= 2 * len(team)


def _brute_triangles(bridge_rows):
    by_paper = defaultdict(set)
    for p, a in bridge_rows:
        by_paper[p].add(a)
    nbrs = defaultdict(set)
    nodes = set()
    for authors in by_paper.values():
        nodes |= authors
        for a in authors:
            nbrs[a] |= authors - {a}
    want = {}
    for v in nodes:
        ns = sorted(nbrs[v])
        tri = sum(1 for i, u in enumerate(ns) for w in ns[i + 1:] if w in nbrs[u])
        d = len(ns)
        want[v] = (d, tri, tri / (d * (d - 1) / 2) if d >= 2 else None)
    return want


# A bridge with twins (authors 1-4 only on paper "a"), twins spread over two papers
# (10 and 11 on "b" and "c"), a repeated row, a solo paper, and cross links that close
# triangles no single paper holds (5-6 on "d", 6-7 on "e", 5-7 on "f").
TRIANGLE_BRIDGE = [
    ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5),
    ("b", 10), ("b", 11), ("b", 5), ("c", 10), ("c", 11), ("c", 12),
    ("d", 5), ("d", 6), ("e", 6), ("e", 7), ("f", 5), ("f", 7), ("f", 7),
    ("g", 20),
    ("h", 30), ("h", 31), ("i", 30), ("i", 31), ("i", 32),
]


@pytest.mark.parametrize("weak_signature", [False, True], ids=["hashed", "paper-count-only"])
def test_triangles_match_brute_force_with_twins(spark, weak_signature):
    from pyspark.sql import functions as F

    bridge = spark.createDataFrame(TRIANGLE_BRIDGE, "paper_id string, author_id bigint")
    # Grouping by paper count alone puts authors with different papers in one candidate
    # class, which the verification step must split again.
    signature = [F.min(F.lit(0))] if weak_signature else None
    got = {
        r.author_id: (r.degree, r.triangles, r.clustering)
        for r in G.coauthor_triangles(bridge, signature).collect()
    }
    want = _brute_triangles(TRIANGLE_BRIDGE)
    assert set(got) == set(want)
    for a, (d, t, c) in want.items():
        assert got[a][:2] == (d, t), a
        assert got[a][2] == (None if c is None else pytest.approx(c)), a


def test_twin_classes_are_exact_paper_sets(spark):
    from pyspark.sql import functions as F

    bridge = spark.createDataFrame(TRIANGLE_BRIDGE, "paper_id string, author_id bigint")
    papers = defaultdict(set)
    for p, a in TRIANGLE_BRIDGE:
        papers[a].add(p)
    hashed = {r.author_id: r.class_id for r in G.twin_classes(G.bridge_rows(bridge)).collect()}
    assert hashed == {a: min(b for b in papers if papers[b] == papers[a]) for a in papers}
    # With a signature that collides, classes may split but never mix paper sets.
    weak = {r.author_id: r.class_id for r in G.twin_classes(G.bridge_rows(bridge), [F.min(F.lit(0))]).collect()}
    assert set(weak) == set(papers)
    for a, c in weak.items():
        assert papers[a] == papers[c]


def test_pagerank_with_twins_matches_power_iteration(spark):
    bridge = spark.createDataFrame(TRIANGLE_BRIDGE, "paper_id string, author_id bigint")
    by_paper = defaultdict(set)
    for p, a in TRIANGLE_BRIDGE:
        by_paper[p].add(a)
    order = sorted({a for _, a in TRIANGLE_BRIDGE})
    index = {a: i for i, a in enumerate(order)}
    n = len(order)
    w = np.zeros((n, n))
    for authors in by_paper.values():
        for a in authors:
            for b in authors:
                if a != b:
                    w[index[a], index[b]] += 1
    totals = w.sum(axis=1)
    dangling = totals == 0
    m = np.divide(w, totals[:, None], out=np.zeros_like(w), where=~dangling[:, None]).T
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row.author_id: row.pagerank for row in G.author_pagerank(bridge).collect()}
    assert set(got) == set(order)
    for a in order:
        assert got[a] == pytest.approx(r[index[a]], rel=1e-6), a


def test_collaboration_timeline_with_twins_matches_brute_force(spark):
    from pyspark.sql import functions as F

    # Papers of the built bridge get years; "h" and "i" share authors in different
    # years, and "c" has no stored date, so it does not count.
    year_of = {"a": 2019, "b": 2020, "d": 2020, "e": 2021, "f": 2021, "g": 2020, "h": 2018, "i": 2021}
    bridge = spark.createDataFrame(TRIANGLE_BRIDGE, "paper_id string, author_id bigint")
    facts = spark.createDataFrame(
        [(p, y * 10000 + 101) for p, y in year_of.items()], "paper_id string, publish_date_id int"
    ).withColumn("category_id", F.lit(None).cast("int"))
    got = {
        (r.author_id, r.year): (r.papers, r.coauthors, r.new_coauthors, r.repeat_coauthors, r.circle_size)
        for r in A.author_collaboration_timeline(bridge, facts).collect()
    }
    by_paper = defaultdict(set)
    for p, a in TRIANGLE_BRIDGE:
        if p in year_of:
            by_paper[p].add(a)
    want = {}
    authors = {a for members in by_paper.values() for a in members}
    for a in authors:
        papers = [p for p, members in by_paper.items() if a in members]
        first_with = {}
        for p in papers:
            for c in by_paper[p] - {a}:
                first_with[c] = min(first_with.get(c, 9999), year_of[p])
        seen = set()
        for y in sorted({year_of[p] for p in papers}):
            that_year = {c for p in papers if year_of[p] == y for c in by_paper[p] - {a}}
            new = {c for c in that_year if first_with[c] == y}
            seen |= that_year
            n_papers = sum(1 for p in papers if year_of[p] == y)
            want[(a, y)] = (n_papers, len(that_year), len(new), len(that_year) - len(new), len(seen))
    assert got == want


def test_components_converge_on_long_chains(spark):
    rng = random.Random(7)
    ids = list(range(1, 41))
    rng.shuffle(ids)
    # A chain of 40 members in scrambled id order: group g links ids[g] and ids[g + 1].
    rows = [(g, ids[g]) for g in range(39)] + [(g, ids[g + 1]) for g in range(39)]
    # One large group, a repeated membership and a member alone in its group.
    rows += [(1000, m) for m in range(400, 460)] + [(1000, 400), (2000, 999)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for g, m in rows:
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {m: min(x for x in parent if find(x) == find(m)) for m in parent}
    got = G.bipartite_components(spark.createDataFrame(rows, "group bigint, member bigint"))
    assert {r.member: r.component for r in got.collect()} == want


def test_rank_steps_broadcast_no_ranks(spark, monkeypatch):
    plans = []
    cut = G._cut

    def noted(df):
        if df.columns == ["class_id", "part"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(G, "_cut", noted)
    bridge = spark.createDataFrame([("p", 1), ("p", 2), ("q", 2), ("q", 3)], "paper_id string, author_id bigint")
    ranks = {r.author_id: r.pagerank for r in G.author_pagerank(bridge).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-6 and ranks[2] > ranks[1]
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
