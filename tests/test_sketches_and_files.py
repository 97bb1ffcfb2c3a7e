import math
from collections import Counter, defaultdict

import pytest

from paperlake import jobs
from paperlake.operators.silver import SILVER_BATCH_SQL
from paperlake.plans.archive import empty_as_null, read_silver_archive
from tests.compare import rows_of_spark


def silver_rows(duck):
    cur = duck.sql(SILVER_BATCH_SQL)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def names_of(row):
    return [n.strip(" ") for n in (row["Authors_Array"] or []) if n is not None and n.strip(" ") != ""]


def test_approx_distinct_within_bounds(spark, sf_dir, duck):
    exact = defaultdict(set)
    for r in silver_rows(duck):
        for n in names_of(r):
            exact[r["Publish_Year"]].add(n)
    got = {r.Publish_Year: r.approx_authors for r in jobs.approx_distinct_authors_by_year(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for year, names in exact.items():
        bound = 0.05 if len(names) >= 1000 else 0.10
        assert abs(got[year] - len(names)) <= bound * len(names)


def test_quantiles_within_rank_bounds(spark, sf_dir, duck):
    groups = defaultdict(list)
    for r in silver_rows(duck):
        groups[r["Main_Category"]].append(r["Abstract_Word_Count"])
    got = {r.Main_Category: r for r in jobs.approx_abstract_length_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].papers == n
        for q, v in [(0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)]:
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a value of the group"
            assert min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf_dir, duck):
    counts = Counter()
    for r in silver_rows(duck):
        counts.update(names_of(r))
    m = sum(counts.values())
    phi = 0.001
    got = {r.author_name: r.approx_slots for r in jobs.approx_heavy_authors(spark, sf_dir, phi).collect()}
    for name, c in counts.items():
        if c > phi * m:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= 0.5 * phi * m
        assert counts[name] <= est <= counts[name] + 0.5 * phi * m


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_bronze_roundtrip_keeps_values(spark, sf_dir, odd_dir, which, tmp_path):
    folder = sf_dir if which == "sf" else odd_dir
    cols = ["ingest_seq", "Title", "Abstract", "Published_Date", "Authors", "Category", "PDF_Link"]
    original = empty_as_null(jobs._raw(spark, folder).select(*cols))
    back = jobs.bronze_roundtrip(spark, folder, str(tmp_path / "csv"))
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(original))


def test_bronze_roundtrip_awkward_values(spark, tmp_path):
    from paperlake.plans.archive import bronze_roundtrip

    # Made-up rows with quotes, commas, line breaks, outer spaces and non-ASCII text.
    rows = [
        (1, ' "Quoted", title ', "line1\r\nline2\ttab", "2024-01-01T00:00:00Z", "A, B", "cs.AI", ""),
        (2, "Zoë \\\"e", None, "  ", ",,", " cs.CV", None),
        (2, "Zoë \\\"e", None, "  ", ",,", " cs.CV", None),
    ]
    df = spark.createDataFrame(
        rows,
        "ingest_seq bigint, Title string, Abstract string, Published_Date string, Authors string,"
        " Category string, PDF_Link string",
    )
    back = bronze_roundtrip(df, str(tmp_path / "csv"))
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(empty_as_null(df)))


def test_silver_archive_round_trip_and_pruning(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "archive")
    back = jobs.silver_archive(spark, sf_dir, path)
    silver = jobs._batch(spark, sf_dir).withColumn(
        "Main_Category", F.nullif(F.col("Main_Category"), F.lit(""))
    )
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(silver))
    plan = read_silver_archive(spark, path).filter(F.col("Publish_Year") == 1999)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Publish_Year" in plan.split("PartitionFilters")[1]
