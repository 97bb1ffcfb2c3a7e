import random
from hashlib import sha256
from itertools import combinations

import pytest

from paperlake import jobs
from paperlake.operators.silver import SILVER_BATCH_SQL
from paperlake.sources.tables import written


def first_abstracts(duck):
    rows = duck.sql(
        f"""WITH s AS ({SILVER_BATCH_SQL})
        SELECT sha256(Title_Cleaned), arg_min_null(Abstract_Cleaned, ingest_seq) FROM s GROUP BY 1"""
    ).fetchall()
    return dict(rows)


def shingle_set(text):
    words = [w for w in text.lower().split() if w]
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_match_brute_force(spark, sf_dir, duck):
    sets = {p: shingle_set(a) for p, a in first_abstracts(duck).items()}
    want = {}
    for (p, a), (q, b) in combinations(sorted(sets.items()), 2):
        if not a or not b:
            continue
        j = len(a & b) / len(a | b)
        if j >= 0.9:
            want[(p, q)] = j
    got = {(r.paper_a, r.paper_b): r.similarity for r in jobs.near_duplicate_abstracts(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def made_up_abstracts():
    """Invented abstracts by title: a passage in all of them, and edited, repeated and very short ones."""
    rng = random.Random(3)
    passage = [f"common{i}" for i in range(30)]
    abstracts = {}
    for i in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))] + passage
        abstracts[f"base {i}"] = " ".join(words)
        for edit in range(3):
            changed = list(words)
            for _ in range(edit):
                changed[rng.randrange(len(words))] = "Edited"
            abstracts[f"copy {i} {edit}"] = " ".join(changed[edit:])
    return abstracts | {"short a": "one two three four", "short b": "one two three four", "none a": "", "none b": ""}


def silver_of(spark, abstracts):
    rows = [(i, title, text) for i, (title, text) in enumerate(abstracts.items())]
    return spark.createDataFrame(rows, "ingest_seq bigint, Title_Cleaned string, Abstract_Cleaned string")
