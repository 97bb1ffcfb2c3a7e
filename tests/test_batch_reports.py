import pytest

from paperlake import jobs
from paperlake.operators import silver as S
from paperlake.plans import batch_reports as R
from tests.compare import assert_same_rows

CASES = [
    ("dedup_first_title", jobs.dedup_first_title, S.DEDUP_FIRST_TITLE_SQL),
    ("bronze_to_silver", jobs.bronze_to_silver, S.BRONZE_TO_SILVER_SQL),
    ("bronze_rejects", jobs.bronze_rejects, S.BRONZE_REJECTS_SQL),
    ("collaboration_index", jobs.collaboration_index, R.COLLABORATION_INDEX_SQL),
    ("collaboration_by_category", jobs.collaboration_by_category, R.COLLABORATION_BY_CATEGORY_SQL),
    ("author_count_histogram", jobs.author_count_histogram, R.AUTHOR_COUNT_HISTOGRAM_SQL),
    ("text_length_by_category_year", jobs.text_length_by_category_year, R.TEXT_LENGTH_BY_CATEGORY_YEAR_SQL),
    ("pdf_link_coverage", jobs.pdf_link_coverage, R.PDF_LINK_COVERAGE_SQL),
    ("mega_collaboration_papers", jobs.mega_collaboration_papers, R.MEGA_COLLABORATION_PAPERS_SQL),
    ("cross_listed_titles", jobs.cross_listed_titles, R.CROSS_LISTED_TITLES_SQL),
    ("category_overlap", jobs.category_overlap, R.CATEGORY_OVERLAP_SQL),
    ("category_cross_listing_trend", jobs.category_cross_listing_trend, R.CATEGORY_CROSS_LISTING_TREND_SQL),
    ("late_landed_files", jobs.late_landed_files, R.LATE_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_reports_on_counts_shuffle_no_abstracts(spark, sf_dir):
    report = jobs.collaboration_by_category(spark, sf_dir)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert len(aggregates) == 2
    assert not any("Abstract" in line or "Authors#" in line for line in aggregates)


def test_collaboration_index_is_sorted_by_year(spark, sf_dir):
    years = [r.Publish_Year for r in jobs.collaboration_index(spark, sf_dir).collect()]
    assert years == sorted(years)


def test_cross_listing_trend_by_hand(spark):
    # Made-up titles: a repeated row, a title whose rows carry two dates (the earliest
    # valid one sets the year), a title with no valid date, a NULL title, and empty or
    # NULL categories, which list nothing.
    rows = [
        ("T1", "cs.AI", "2020-05-01T00:00:00Z"),
        ("T1", "cs.LG", "2019-12-31T10:00:00Z"),
        ("T1", "cs.LG", "2019-12-31T10:00:00Z"),
        ("T2", "cs.AI", "not a date"),
        ("T2", "cs.CV", None),
        ("T3", "cs.AI", "2019-02-02T00:00:00Z"),
        ("T3", "cs.LG", "2019-02-02T00:00:00Z"),
        ("T3", "", "2019-02-02T00:00:00Z"),
        ("T3", None, "2019-02-02T00:00:00Z"),
        (None, "cs.AI", "2019-01-01T00:00:00Z"),
        (None, "cs.LG", "2019-01-01T00:00:00Z"),
        ("T4", "cs.AI", "2019-03-03T00:00:00Z"),
        ("T5", "cs.LG", "2021-01-01T00:00:00Z"),
        ("T5", "cs.CV", "2021-06-01T00:00:00Z"),
    ]
    bronze = spark.createDataFrame(rows, "Title string, Category string, Published_Date string")
    got = {(r.category_a, r.category_b, r.year): (r.papers, r.jaccard) for r in R.category_cross_listing_trend(bronze).collect()}
    assert got == {
        ("cs.AI", "cs.LG", 2019): (2, pytest.approx(2 / 3)),
        ("cs.CV", "cs.LG", 2021): (1, pytest.approx(1.0)),
    }


def test_rows_dropped_from_silver_are_quarantined(spark, odd_dir, tmp_path):
    silver = jobs.bronze_to_silver(spark, odd_dir, str(tmp_path / "dropped"))
    dropped = spark.read.parquet(str(tmp_path / "dropped"))
    assert dropped.filter("reason IS NULL").isEmpty() and not dropped.isEmpty()
    landed = jobs._raw(spark, odd_dir).select("ingest_seq").distinct()
    assert silver.count() + dropped.count() == landed.count()
