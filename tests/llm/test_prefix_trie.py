import random
from collections import defaultdict
from hashlib import sha256

import pytest

from paperlake.llm import jobs
from paperlake.llm.prefix_trie import ZFastTrie, conversation_turns, prefix_trie, two_fattest

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, path string"


def by_hand(conversations):
    """The nodes from plain dictionaries; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def of_rows(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text in sorted((r[:4] for r in rows), key=lambda r: (r[1] is not None, r[1] or 0)):
        found[conv_id].append((role or "", text or ""))
    return dict(found)


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_exit_is_the_longest_shared_beginning():
    rng = random.Random(3)
    for _ in range(200):
        trie, seen = ZFastTrie(), []
        for _ in range(30):
            path = [b""]
            for c in rng.choices("ab", k=rng.randint(0, 20)) if rng.random() < 0.5 or not seen else rng.choice(seen)[-1][: rng.randint(0, 20)].decode():
                path.append(path[-1] + c.encode())
            _, shared = trie.exit_edge(path)
            assert shared == max((len(p) - 1 for s in seen for p in [[x for x in s if x in path]]), default=0)
            trie.insert(path, [0] * len(path), (1, 1, ""))
            seen.append(path)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_equals_plain_dictionaries(spark, partitions):
    rng = random.Random(9)
    # Made-up chats: many shared openings, copies, one being the start of another, NULL roles, texts and turns.
    rows = []
    for conv_id in range(300):
        length = rng.choice([1, 1, 2, 3, 5, 8, 13])
        rows += [(conv_id * 7, turn, rng.choice(["user", None]), rng.choice(["é", "é", "é", None, "b"]), 1, "p") for turn in range(length)]
    rows += [(5000 + i, turn, "user", "same", 0, None) for i in range(1500) for turn in (None, 3)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_trie(conversation_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == by_hand(of_rows(rows))


def test_turnless_conversations_and_empty_table(spark):
    turns = "conv_id bigint, turns array<struct<key:binary,size:bigint>>"
    found = prefix_trie(spark.createDataFrame([(3, []), (2, [(b"x", 4)]), (1, [])], turns)).collect()
    assert sorted(map(tuple, found), key=str) == by_hand({3: [], 1: [], 2: [("", "text")]})
    assert prefix_trie(spark.createDataFrame([], turns)).count() == 0


def test_job_equals_plain_dictionaries(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    found = jobs.conversation_trie(spark, sf_dir).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(of_rows(rows))
