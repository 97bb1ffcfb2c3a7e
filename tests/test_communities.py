import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from paperlake import jobs
from paperlake.operators.communities import coauthor_communities


def network(bridge):
    """Weights between authors, in both directions, from (paper, author) rows."""
    papers = defaultdict(set)
    for paper, author in bridge:
        papers[paper].add(author)
    links = {author: Counter() for _, author in bridge}
    for authors in papers.values():
        for a, b in combinations(authors, 2):
            links[a][b] += 1
            links[b][a] += 1
    return links


def modularity(links, community):
    total = sum(sum(near.values()) for near in links.values())
    inner, degree = Counter(), Counter()
    for a, near in links.items():
        degree[community[a]] += sum(near.values())
        inner[community[a]] += sum(w for b, w in near.items() if community[a] == community[b])
    return sum(inner[c] / total - (degree[c] / total) ** 2 for c in degree)


def louvain(links):
    """Communities by the Louvain method, one node at a time."""
    found = {a: a for a in links}
    while True:
        degree = {a: sum(near.values()) for a, near in links.items()}
        total, community, sums = sum(degree.values()), {a: a for a in links}, Counter(degree)
        order, moved = sorted(links), True
        random.Random(0).shuffle(order)
        while moved:
            moved = False
            for a in order:
                near = Counter({community[a]: 0})
                for b, w in links[a].items():
                    if b != a:
                        near[community[b]] += w
                sums[community[a]] -= degree[a]
                gain = {c: w - degree[a] * sums[c] / total for c, w in near.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[community[a]] + 1e-9:
                    community[a], moved = best, True
                sums[community[a]] += degree[a]
        if len(set(community.values())) == len(links):
            return found
        merged = defaultdict(Counter)
        for a, near in links.items():
            merged[community[a]].update()
            for b, w in near.items():
                merged[community[a]][community[b]] += w
        links, found = dict(merged), {a: community[c] for a, c in found.items()}


def reachable(links):
    component = {}
    for start in links:
        stack = [start]
        while stack:
            a = stack.pop()
            if a not in component:
                component[a] = start
                stack.extend(links[a])
    return component


def check(found, bridge):
    links = network(bridge)
    community = {r.author_id: r.community_id for r in found}
    assert len(found) == len(community) == len(links)
    sizes, smallest = Counter(community.values()), {}
    for a in sorted(community):
        smallest.setdefault(community[a], a)
    assert all(r.community_size == sizes[r.community_id] and smallest[r.community_id] == r.community_id for r in found)
    component = reachable(links)
    assert all(component[a] == component[c] for a, c in community.items())
    reached, best = modularity(links, community), modularity(links, louvain(links))
    assert reached >= 0.95 * best, (reached, best)


@pytest.mark.parametrize("groups,mixed", [(6, 0.05), (25, 0.2)])
def test_planted_groups_are_found(spark, groups, mixed):
    rng = random.Random(groups)
    bridge = []
    for paper in range(groups * 40):
        home = paper % groups
        bridge += [(f"p{paper}", (home if rng.random() > mixed else rng.randrange(groups)) * 100 + rng.randrange(12)) for _ in range(4)]
    bridge += [("alone", 9001), ("large", 1), *(("large", 10_000 + i) for i in range(300))]
    check(coauthor_communities(spark.createDataFrame(bridge, "paper_id string, author_id bigint")).collect(), bridge)


def test_stored_network_reaches_louvain(spark, sf_dir):
    bridge = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/stored_paper_authors.parquet").select("paper_id", "author_id").collect()]
    check(jobs.coauthor_communities(spark, sf_dir).collect(), bridge)


def test_no_links(spark):
    schema = "paper_id string, author_id bigint"
    assert coauthor_communities(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in coauthor_communities(spark.createDataFrame([("a", 1), ("a", 1)], schema)).collect()] == [(1, 1, 1)]
