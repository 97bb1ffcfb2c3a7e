import datetime

import pytest
from pyspark.sql import functions as F

from paperlake import jobs, schemas
from paperlake.plans import warehouse_care as WC
from paperlake.sources.tables import fresh_dir
from paperlake.sources.warehouse import WAREHOUSE_TABLES, ParquetWarehouse
from tests import feed_rules
from tests.compare import _norm, assert_same_rows
from tests.conftest import duck_for


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf0.01" else odd_dir


def test_revision_matches_sql_and_ends(spark, folder):
    root = fresh_dir(spark, "wh")
    before = {name: rows_of(spark.read.parquet(f"{folder}/{name}.parquet")) for name in ("stored_authors", "stored_dates")}
    found = jobs.revise_stored_papers(spark, folder, root)
    assert_same_rows(found, duck_for(folder), WC.REVISE_STORED_PAPERS_SQL)
    revised = {r.paper_id: r for r in found.collect()}
    assert revised
    warehouse = jobs.stored_warehouse(spark, folder, root)
    for name, rows in before.items():
        assert set(rows) <= set(rows_of(warehouse.read(name)))
    old = spark.read.parquet(f"{folder}/stored_papers.parquet")
    papers = warehouse.read("stored_papers")
    assert rows_of(papers.select("paper_id", "title", "category_id")) == rows_of(old.select("paper_id", "title", "category_id"))
    for r in papers.filter(F.col("paper_id").isin(list(revised)[:200])).collect():
        assert (r.abstract, r.publish_date_id) == (revised[r.paper_id].abstract, revised[r.paper_id].publish_date_id)
        assert r.abstract_word_count == len(r.abstract.split()) or not r.abstract.isascii()
    assert jobs.revise_stored_papers(spark, folder, root).count() == 0


# Made-up landing: a late file with an older harvest day, an empty abstract, no authors, and a new name and date.
LANDED = [
    (1, "T", "old", "2020-01-01T00:00:00Z", "Ann", "landing/2024-01-01/a.csv", 5),
    (2, "T", "new text", "2020-01-02T00:00:00Z", "Bo,  Ann,Bo", "landing/2024-02-01/b.csv", 2),
    (3, "T", "\n", "2020-01-03T00:00:00Z", "Ann", "landing/2024-03-01/c.csv", 3),
    (4, "T", "none", "2020-01-03T00:00:00Z", " ,", "landing/2024-03-01/c.csv", 3),
    (5, "Other", "x", "2020-01-03T00:00:00Z", "Cy", "landing/2024-03-01/c.csv", 3),
]


def test_newest_harvest_wins_over_late_files(spark):
    day = lambda n: datetime.datetime(2024, 5, n)
    landed = [(i, t, a, d, names, "cs.AI", None, f, day(n)) for i, t, a, d, names, f, n in LANDED]
    bronze = spark.createDataFrame(landed, schemas.RAW_PAPERS)
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "wh"))
    key = spark.range(1).select(F.sha2(F.lit("T"), 256)).first()[0]
    stored = [(key, "T", "old", 20200101, 7, 1, 1, 1)]
    warehouse.append("stored_papers", spark.createDataFrame(stored * 2, schemas.STORED_PAPERS))
    warehouse.append("stored_authors", spark.createDataFrame([(4, "Ann")], schemas.STORED_AUTHORS))
    warehouse.append("stored_paper_authors", spark.createDataFrame([(key, 4), (key, 99)], schemas.STORED_PAPER_AUTHORS))
    found = WC.revise_stored_papers(bronze, warehouse)
    assert rows_of(found) == [(key, "new text", 20200102, ("Ann", "Bo"), ("abstract", "publish_date_id", "authors"))]
    assert rows_of(warehouse.read("stored_papers")) == [(key, "T", "new text", 20200102, 7, 1, 2, 3)] * 2
    assert rows_of(warehouse.read("stored_authors")) == [(4, "Ann"), (5, "Bo")]
    assert rows_of(warehouse.read("stored_paper_authors")) == [(key, 4), (key, 5)]
    assert [r.date_id for r in warehouse.read("stored_dates").collect()] == [20200102]


def test_repair_makes_keys_unique_and_is_final(spark, folder):
    root, quarantine = fresh_dir(spark, "wh"), fresh_dir(spark, "quarantine")
    found = jobs.warehouse_repair(spark, folder, root, quarantine)
    assert_same_rows(found.select("paper_id", "publish_date_id", "author_ids"), duck_for(folder), WC.REPAIRED_PAPERS_SQL)
    warehouse = jobs.stored_warehouse(spark, folder, root)
    assert WC.warehouse_faults(warehouse) == {}
    stored = set(rows_of(spark.read.parquet(f"{folder}/stored_papers.parquet").select(*schemas.FACT_COLUMNS).drop("category_id")))
    assert set(rows_of(found.drop("author_ids", "category_id"))) <= stored
    for name in WAREHOUSE_TABLES:
        before = spark.read.parquet(f"{folder}/{name}.parquet").count()
        gone = spark.read.parquet(f"{quarantine}/{name}").agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        kept = warehouse.read(name).count()
        assert kept == before - gone if name not in ("stored_dates", "stored_paper_authors") else kept >= before - gone
    tables = {name: rows_of(warehouse.read(name)) for name in WAREHOUSE_TABLES}
    again = jobs.warehouse_repair(spark, folder, root)
    assert rows_of(again) == rows_of(found)
    assert {name: rows_of(warehouse.read(name)) for name in WAREHOUSE_TABLES} == tables


def test_faulty_tables_are_not_published(spark):
    warehouse = ParquetWarehouse(spark, fresh_dir(spark, "wh"))
    staged = warehouse.stage({"stored_authors": spark.createDataFrame([(1, "a"), (1, "b")], schemas.STORED_AUTHORS)})
    with pytest.raises(ValueError, match="repeated keys in stored_authors"):
        WC.publish_checked(warehouse, staged)
    assert warehouse.read("stored_authors").count() == 0


def rebuilt_by_hand(pages, categories):
    """For each paper id's title: (category, publication text) of the entry that a rebuild takes."""
    newest = {}
    for p in pages:
        newest[p["run_id"]] = max(p["fetched_at"], newest.get(p["run_id"], p["fetched_at"]))
    best = {}
    status = feed_rules.admission([p for p in pages if p["category"] in categories])
    used = {r[0] for r in status if r[4] == "used"}
    for p in feed_rules.distinct_pages(pages):
        if p["fetch_id"] not in used:
            continue
        for pos, e in enumerate(feed_rules.entries_of(p["xml"])):
            title, summary, published, names, _ = feed_rules.fields(e)
            if not title or not summary or not published or None in names:
                continue
            title, summary = title.strip().replace("\n", " "), summary.strip().replace("\n", " ")
            if not title or not summary:
                continue
            title = title.replace("\t", " ").strip(" ")
            rank = (-newest[p["run_id"]].timestamp(), -p["run_id"], categories.index(p["category"]), p["request_seq"], p["fetch_id"], pos)
            row = (p["category"], int(published[:10].replace("-", "")), tuple(sorted({n.strip(" ") for n in ", ".join(names).replace(",", ", ").split(", ")} - {""}, key=str.encode)))
            best[title] = min(best.get(title, (rank, row)), (rank, row))
    return {title: row for title, (_, row) in best.items()}


def test_rebuild_takes_newest_entries(spark, folder):
    root = fresh_dir(spark, "wh")
    found = jobs.warehouse_rebuild(spark, folder, root)
    pages = [r.asDict() for r in spark.read.parquet(f"{folder}/feed_pages.parquet").collect()]
    want = rebuilt_by_hand(pages, jobs.REBUILT_CATEGORIES)
    got = {r.title: (r.category_name, r.publish_date_id, tuple(r.authors)) for r in found.collect()}
    assert got.keys() == want.keys()
    assert {t for t in got if got[t] != want[t]} == set()
    warehouse = ParquetWarehouse(spark, root)
    assert warehouse.read("stored_papers").count() == len(want) and WC.warehouse_faults(warehouse) == {}


def test_rebuild_without_papers_writes_no_warehouse(spark, sf_dir):
    root = fresh_dir(spark, "wh")
    assert jobs.warehouse_rebuild(spark, sf_dir, root, categories=["no.such"]).count() == 0
    assert ParquetWarehouse(spark, root).published() == {}
