import pytest

from paperlake import jobs
from paperlake.plans import warehouse_reports as W
from tests.compare import assert_same_rows

CASES = [
    ("publication_timeline", jobs.publication_timeline, W.PUBLICATION_TIMELINE_SQL),
    ("publishing_velocity", jobs.publishing_velocity, W.PUBLISHING_VELOCITY_SQL),
    ("velocity_anomalies", jobs.velocity_anomalies, W.VELOCITY_ANOMALIES_SQL),
    ("category_growth", jobs.category_growth, W.CATEGORY_GROWTH_SQL),
    ("category_rank_by_year", jobs.category_rank_by_year, W.CATEGORY_RANK_BY_YEAR_SQL),
    ("category_share_by_year", jobs.category_share_by_year, W.CATEGORY_SHARE_BY_YEAR_SQL),
    ("rolling_year_papers", jobs.rolling_year_papers, W.ROLLING_YEAR_PAPERS_SQL),
    ("quarter_summary", jobs.quarter_summary, W.QUARTER_SUMMARY_SQL),
    ("warehouse_papers", jobs.warehouse_papers, W.WAREHOUSE_PAPERS_SQL),
    ("fact_key_conflicts", jobs.fact_key_conflicts, W.FACT_KEY_CONFLICTS_SQL),
    ("orphan_references", jobs.orphan_references, W.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("grain", ["day", "quarter", "year"])
def test_timeline_grains_sum_to_distinct_period_papers(spark, sf_dir, duck, grain):
    got = jobs.publication_timeline(spark, sf_dir, grain).collect()
    assert all(r.grain == grain for r in got)
    starts = [r.period_start for r in got]
    assert len(starts) == len(set(starts))
    ordered = sorted(got, key=lambda r: r.period_start)
    assert ordered[-1].running_total == sum(r.papers for r in got)
