import pytest

from paperlake import jobs, schemas
from paperlake.plans.author_reports import FIELD_MIGRATION_SQL, field_migration
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.field_migration(spark, data_dir), duck_for(data_dir), FIELD_MIGRATION_SQL)


def test_earlier_field_is_found_across_gaps(spark):
    # Made-up papers: (id, date, category); one has no stored category, one is stored under two.
    papers = [("a", 20100101, 1), ("b", 20130101, None), ("c", 20150101, 2), ("d", 20150102, 1), ("d", 20150102, 2), ("e", 20160101, 9)]
    rows = [(p, p, "", d, c, 1, 1, 1) for p, d, c in papers]
    bridge = [(p, 7) for p, *_ in papers] + [("c", 8), ("c", 8)]
    found = field_migration(
        spark.createDataFrame(bridge, schemas.STORED_PAPER_AUTHORS),
        spark.createDataFrame(rows, schemas.STORED_PAPERS),
        spark.createDataFrame([(1, "one"), (2, "two")], schemas.STORED_CATEGORIES),
    )
    assert {tuple(r) for r in found.collect()} == {(2010, None, "one", 1), (2015, "one", "two", 1), (2015, None, "two", 1)}
