import re
from hashlib import sha256

from paperlake.llm import simhash
from paperlake.llm.components import link_components
from paperlake.llm.digest_index import DigestIndex
from paperlake.llm.simhash import connecting_links, near_duplicates, segment_count, text_fingerprint
from paperlake.sources.tables import fresh_dir

# Made-up rows: copies up to white space, NULL and empty texts, a repeated row, NULL ids, a long text, clashing names.
TEXTS = [
    (5, "a  b\tc", "x"), (3, "a b c", "y"), (3, "a b c", "y"), (9, None, "z"), (8, "", None), (None, "a b c", "n"),
    (None, "only here", "n"), (7, "long " * 50_000, "l"), (6, "a b c", "s"),
]


def docs(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string")


def test_index_keeps_smallest_id_then_the_stored_one(spark):
    index = DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    first = {(r.id, r.keep_id, r.group_size, r.kept) for r in index.admit(docs(spark)).collect()}
    assert first == {
        (5, 3, 4, False), (3, 3, 4, True), (None, 3, 4, False), (9, 8, 2, False), (8, 8, 2, True),
        (None, None, 1, True), (7, 7, 1, True), (6, 6, 1, True),
    }
    again = {(r.id, r.keep_id) for r in index.admit(docs(spark)).collect()}
    assert again == {(i, k) for i, k, _, _ in first}
    assert index.rows().count() == 5
    later = index.admit(docs(spark, [(1, "a b c", ""), (2, "new", "")])).collect()
    assert {(r.id, r.keep_id, r.kept) for r in later} == {(1, 3, False), (2, 2, True)}
    assert index.admit(docs(spark, [])).count() == 0


def test_digest_is_of_the_normalised_text(spark):
    index = DigestIndex(spark, fresh_dir(spark, "index"), buckets=2)
    for r in index.admit(docs(spark).filter("doc_id = 7")).collect():
        assert bytes(r.digest) == sha256(re.sub(r"[\x20\x09-\x0D]+", " ", "long " * 50_000).encode()).digest()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200 + i, 300) for i in range(40)]
    roots = {r.node: r.root for r in link_components(spark.createDataFrame(links, "low bigint, high bigint")).collect()}
    assert all(roots[n] == 0 for n in range(1, 61)) and all(roots[n] == 100 for n in range(101, 140))
    assert all(roots[n] == 200 for n in range(201, 240)) and roots[300] == 200


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i * 7 % 113}" for i in range(300)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1 :]), "") for i in range(0, 120, 3)]
    rows += [(1000 + i, f"short {i}", "") for i in range(40)] + TEXTS
    prints = [text_fingerprint(t, 4) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _, _) in enumerate(rows):
        if doc is not None:
            smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    want = sorted((doc or -1, smallest.get(root(i), -1)) for i, (doc, _, _) in enumerate(rows))
    found = near_duplicates(docs(spark, rows), 4, 4).collect()
    assert sorted((r.id or -1, -1 if r.component is None else r.component) for r in found) == want
    assert len({c for _, c in want}) < len(want) - 20
    assert near_duplicates(docs(spark, []), 4, 4).count() == 0


def test_dense_fingerprints_give_few_links(spark):
    # All values of ten neighbouring bits lie close together; the same bits elsewhere form a second group.
    prints = [n << shift for shift in (3, 40) for n in range(1, 1024)]
    links = connecting_links(spark.createDataFrame([(p,) for p in prints], "print bigint"), 4, 5).collect()
    assert len(links) <= 2 * len(prints)
    assert all((r.low in prints) and (r.high in prints) for r in links)
    roots = {r.root for r in link_components(spark.createDataFrame(links, "low bigint, high bigint")).collect()}
    assert roots == {1 << 3}  # single bits of both groups are two bits apart


def test_unrelated_texts_rarely_share_a_key(spark, monkeypatch):
    tables = {}

    def kept(df, label):
        tables[label] = write(df, label)
        return tables[label]

    write = simhash.saved
    monkeypatch.setattr(simhash, "saved", kept)
    found = near_duplicates(docs(spark, [(i, f"only{i}", "") for i in range(2000)]), 4, 4)
    assert found.select("component").distinct().count() == 2000
    assert tables["shared-keys"].count() < 200


def test_more_fingerprints_take_longer_keys():
    assert [segment_count(n, 4) for n in (100, 10**5, 10**7, 10**9)] == [5, 6, 7, 8]
