import random
import re
from collections import Counter

import numpy as np
import pytest

from paperlake.llm import jobs, source_audit
from paperlake.llm.term_transducer import TermTransducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def by_hand(docs, min_documents, top_terms):
    """The same result from plain dictionaries."""
    docs = [tuple(v or "" for v in d) for d in docs]
    found = set()
    for lang in {d[0] for d in docs}:
        counts = {}
        documents = Counter()
        for _, source, text in (d for d in docs if d[0] == lang):
            terms = [t.translate(LOWER) for t in TERM.findall(text)]
            counts.setdefault(source, Counter()).update(terms)
            documents.update(set(terms))
        kept = sorted((t for t, n in documents.items() if n >= min_documents), key=str.encode)

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum(counts.values(), Counter()))
        p = {s: shares(c) for s, c in counts.items()}
        for s in p:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            above = [(usual[t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(above)[:top_terms])):
                found |= {(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(ranked, 1)}
    return found


def test_transducer_gives_places_in_the_vocabulary():
    rng = random.Random(5)
    for _ in range(200):
        terms = sorted({bytes(rng.choices(b"ab\xc3", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 40))})
        asked = [*terms, b"a", b"abab", b"zz"]
        text = b"".join(t + b" " for t in asked)
        starts = np.cumsum([0, *(len(t) + 1 for t in asked)])[:-1]
        places = TermTransducer.build(terms).places(np.frombuffer(text, np.uint8), starts)
        assert places.tolist() == [terms.index(t) if t in terms else -1 for t in asked]


def test_transducer_shares_endings():
    stems = [bytes([a, b]) for a in b"abcdefgh" for b in b"abcdefgh"]
    assert len(TermTransducer.build(sorted(s + b"ation" for s in stems)).keys) == 1 + 8 + 8 + len("ation") + 1


# Made-up rows: NULLs, ties, repeated rows, a source without terms, languages without kept terms, clashing names.
WORDS = "Apple apples éclair Été a b ab zebra Zebra x-ray o'neil 日本 naïve".split()
ROWS = [
    (lang, source, " ".join(random.Random(f"{lang}{source}{i}").choices(WORDS, k=i % 9)))
    for lang in ("en", "fr", "") for source in ("s1", "s2", "é", "") for i in range(12)
]
ROWS += [("en", None, None), (None, "s1", "apple"), ("en", "silent", "123 ..."), ("de", "s1", "rare"), ("de", "s2", None), ("xx", "alone", "b")]
ROWS += [("fr", "s1", "zebra " * 5000)] * 3


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, monkeypatch, small):
    if small:  # several transducers, passes over the texts, blocks and tiles
        for name, value in {"SHARD_TERMS": 4, "PASS_BYTES": 1500, "BLOCK_TERMS": 3, "TILE_SOURCES": 2}.items():
            monkeypatch.setattr(source_audit, name, value)
    docs = spark.createDataFrame([(*r, 1, "t") for r in ROWS], "lang string, source string, text string, ordinal int, term string")
    rows = [tuple(r) for r in source_audit.source_divergence(docs, 4, 3).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_hand(ROWS, 4, 3)


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_job_equals_plain_counting(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "source", "text").collect()
    assert {tuple(r) for r in jobs.source_audit(spark, odd_dir).collect()} == by_hand(docs, 30, 50)
