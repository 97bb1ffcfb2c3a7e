import datetime

import pytest

from paperlake import jobs, schemas
from paperlake.operators import dimensions as D
from paperlake.operators.silver import silver_batch
from paperlake.plans import star_load as L
from paperlake.sources.tables import fresh_dir
from paperlake.sources.warehouse import WAREHOUSE_TABLES, ParquetWarehouse, key_slices
from tests.compare import assert_same_rows

CASES = [
    ("new_categories", jobs.new_categories, D.NEW_CATEGORIES_SQL),
    ("new_authors", jobs.new_authors, D.NEW_AUTHORS_SQL),
    ("new_dates", jobs.new_dates, D.NEW_DATES_SQL),
    ("category_resolution", jobs.category_resolution, D.CATEGORY_RESOLUTION_SQL),
    ("fact_papers_reference", jobs.fact_papers_reference, D.FACT_PAPERS_REFERENCE_SQL),
    ("paper_author_bridge", jobs.paper_author_bridge, D.PAPER_AUTHOR_BRIDGE_SQL),
    ("star_schema_load", jobs.star_schema_load, L.STAR_SCHEMA_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


T0 = datetime.datetime(2024, 1, 1)

# Hand-made bronze rows covering the cleaning and loading edge cases.
ROWS = [
    (1, "Graph\n\tmodels", "one two three", "2023-03-31T23:59:59Z", "Ann Lee, Bo Wu", "cs.AI"),
    (2, "Graph\n\tmodels", "one two three", "2023-03-31T23:59:59Z", "Ann Lee, Bo Wu", "cs.LG"),
    (3, "Graph models", "other text", "2023-04-01T00:00:00Z", "Ann Lee", "cs.CV"),
    (4, 'Say "hi",  twice', "a\r\nb", "2024-02-29T12:00:00Z", "Cy Roe, Jr., Bo Wu", "cs.CL"),
    (5, "\t", "x", "2024-12-31T00:00:00Z", "Zoë Ek", "cs.SE"),
    (6, "No byline", "x", "2024-12-31T01:00:00Z", None, "cs.AI"),
    (7, "No field", "x", "2024-01-01T00:00:00Z", "Bo Wu ,,Ann Lee,", None),
    (8, None, "x", "2024-01-01T00:00:00Z", "Di Fox", "cs.AI"),
    (9, "No abstract", None, "2024-01-01T00:00:00Z", "Di Fox", "cs.AI"),
    (10, "No date", "x", None, "Di Fox", "cs.AI"),
    (11, "Bad day", "x", "2023-02-30T00:00:00Z", "Di Fox", "cs.AI"),
    (12, "Offset", "x", "2024-01-05T01:02:03+02:00", "Di Fox", "cs.AI"),
]


def bronze(spark, seqs):
    rows = [r + (None, "landing/2024-01-01/a.csv", T0) for r in ROWS if r[0] in seqs]
    return spark.createDataFrame(rows, schemas.RAW_PAPERS)


def snapshot(wh):
    out = {}
    for name in ["stored_categories", "stored_authors", "stored_dates", "stored_papers", "stored_paper_authors"]:
        out[name] = sorted(tuple(r) for r in wh.read(name).collect())
    return out


def test_first_overlapping_and_replayed_loads(spark):
    wh = ParquetWarehouse(spark, fresh_dir(spark, "wh-test"))
    first = L.load_star_schema(silver_batch(bronze(spark, {1, 2, 3, 4})), wh)
    s1 = snapshot(wh)
    assert len(s1["stored_categories"]) == 3
    assert len(s1["stored_authors"]) == 4
    assert len(s1["stored_dates"]) == 3
    assert first.count() == 2 and len(s1["stored_papers"]) == 2

    L.load_star_schema(silver_batch(bronze(spark, set(range(3, 13)))), wh)
    s2 = snapshot(wh)
    assert len(s2["stored_categories"]) == 4
    assert len(s2["stored_authors"]) == 5
    assert len(s2["stored_dates"]) == 5
    assert len(s2["stored_papers"]) == 5
    # Ids given by the first load never change.
    assert set(s1["stored_categories"]) <= set(s2["stored_categories"])
    assert set(s1["stored_authors"]) <= set(s2["stored_authors"])

    again = L.load_star_schema(silver_batch(bronze(spark, set(range(3, 13)))), wh)
    assert again.count() == 0
    assert snapshot(wh) == s2


def test_interrupted_load_replayed_equals_uninterrupted(spark):
    whole = ParquetWarehouse(spark, fresh_dir(spark, "wh-whole"))
    L.load_star_schema(silver_batch(bronze(spark, set(range(1, 13)))), whole)
    broken = ParquetWarehouse(spark, fresh_dir(spark, "wh-broken"))
    L.load_star_schema(silver_batch(bronze(spark, set(range(1, 13)))), broken, stop_after_dimensions=True)
    L.load_star_schema(silver_batch(bronze(spark, set(range(1, 13)))), broken)
    assert snapshot(broken) == snapshot(whole)


def test_unreadable_table_is_an_error(spark, tmp_path):
    root = tmp_path / "wh"
    (root / "stored_categories").mkdir(parents=True)
    # A deliberately corrupt Parquet file, made up for the test.
    (root / "stored_categories" / "part-0.parquet").write_bytes(b"not parquet at all")
    wh = ParquetWarehouse(spark, str(root))
    with pytest.raises(Exception):
        L.load_star_schema(silver_batch(bronze(spark, {1})), wh)


def test_surrogate_keys_are_dense_and_ordered(spark):
    names = spark.createDataFrame([(f"n{i:04d}",) for i in range(500)] + [("n0001",)], "k string")
    got = D.assign_surrogate_keys(names, "k", "id", 40).orderBy("id").collect()
    assert [r.id for r in got] == list(range(41, 541))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_repeated_load_changes_nothing(spark, odd_dir):
    root = fresh_dir(spark, "repeated-load")
    sizes = []
    for _ in range(2):
        jobs.star_schema_load(spark, odd_dir, root).count()
        sizes.append({name: spark.read.parquet(f"{root}/{name}").count() for name in WAREHOUSE_TABLES})
    assert sizes[0] == sizes[1]


def test_new_members_are_appended_once_beside_stored_ones(spark):
    stored = spark.createDataFrame([(7, "cs.AI")], schemas.STORED_CATEGORIES)
    wh = ParquetWarehouse(spark, fresh_dir(spark, "new-members"), {"stored_categories": stored})
    silver = silver_batch(bronze(spark, {1, 2, 3, 4}), ("Main_Category",))
    added = [sorted(tuple(r) for r in L.append_new_members(silver, wh, "stored_categories").collect()) for _ in range(2)]
    assert added == [[(8, "cs.CL"), (9, "cs.CV")], []]
    assert sorted(tuple(r) for r in wh.read("stored_categories").collect()) == [(7, "cs.AI"), *added[0]]


@pytest.mark.parametrize("limits", [[], [5], [-3, 0, 5]])
def test_key_slices_take_each_row_once(spark, limits):
    rows = spark.createDataFrame([(i,) for i in [None, *range(-10, 10)]], "k int")
    assert sum(rows.filter(condition).count() for condition in key_slices("k", limits)) == 21
