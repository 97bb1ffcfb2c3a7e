"""Dashboard reports over the stored star schema.

A paper is a distinct ``paper_id`` of the fact table; when its rows disagree (a reload
under another category or date) it counts once in every group one of its rows falls
into. Period keys come from ``publish_date_id`` (yyyyMMdd) whether or not the time
dimension holds that date.

Plans first reduce facts to distinct (group key, paper) pairs, which Spark aggregates
map-side, then count. Calendar series (months, periods) are small, bounded by the
calendar rather than by the data, so windows over them run cheaply in one stage.
Dimension joins are left unhinted: adaptive execution measures the dimension at run
time and broadcasts it only when it is actually small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import columns as C


def _month_start(k: F.Column) -> F.Column:
    return F.try_to_date(F.format_string("%04d%02d01", C.key_year(k), C.key_month(k)), "yyyyMMdd")


def _period_start(k: F.Column, grain: str) -> F.Column:
    year = C.key_year(k)
    month = C.key_month(k)
    if grain == "day":
        return F.try_to_date(F.format_string("%08d", k), "yyyyMMdd")
    if grain == "month":
        return _month_start(k)
    if grain == "quarter":
        first_month = F.floor((month - 1) / 3) * 3 + 1
        return F.try_to_date(F.format_string("%04d%02d01", year, first_month.cast("int")), "yyyyMMdd")
    if grain == "year":
        return F.try_to_date(F.format_string("%04d0101", year), "yyyyMMdd")
    raise ValueError(f"unknown grain {grain!r}; use day, month, quarter or year")


def _distinct_papers(facts: DataFrame, *keys) -> DataFrame:
    """Distinct papers per group, as (keys..., papers)."""
    return (
        facts.select(*keys, "paper_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def publication_timeline(facts: DataFrame, grain: str = "month") -> DataFrame:
    """Papers per period with a running total, at day, month, quarter or year grain."""
    periods = facts.select(_period_start(F.col("publish_date_id"), grain).alias("period_start"), "paper_id")
    counts = _distinct_papers(periods, "period_start")
    running = Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        F.lit(grain).alias("grain"),
        "period_start",
        "papers",
        F.sum("papers").over(running).alias("running_total"),
    )


PUBLICATION_TIMELINE_SQL = """
WITH p AS (SELECT DISTINCT make_date(publish_date_id // 10000, publish_date_id // 100 % 100, 1) AS period_start,
                  paper_id FROM stored_papers),
c AS (SELECT period_start, count(*) AS papers FROM p GROUP BY period_start)
SELECT 'month' AS grain, period_start, papers,
  CAST(sum(papers) OVER (ORDER BY period_start) AS BIGINT) AS running_total FROM c
"""


def monthly_papers(facts: DataFrame) -> DataFrame:
    """Distinct papers per month, every month from the first to the last one present (0 if empty)."""
    counts = _distinct_papers(facts.select(_month_start(F.col("publish_date_id")).alias("month_start"), "paper_id"), "month_start")
    bounds = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.join(counts, "month_start", "left").select(
        "month_start", F.coalesce("papers", F.lit(0)).alias("papers")
    )


_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT make_date(publish_date_id // 10000, publish_date_id // 100 % 100, 1) AS m, paper_id
           FROM stored_papers),
c AS (SELECT m, count(*) AS papers FROM p GROUP BY m),
s AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c),
monthly AS (SELECT month_start, coalesce(papers, 0) AS papers FROM s LEFT JOIN c ON c.m = s.month_start)
"""


def publishing_velocity(facts: DataFrame) -> DataFrame:
    """Monthly papers and the change from the previous month, empty months counting as zero."""
    by_month = Window.orderBy("month_start")
    prev = F.lag("papers").over(by_month)
    return (
        monthly_papers(facts)
        .withColumn("prev", prev)
        .select(
            "month_start",
            "papers",
            (F.col("papers") - F.col("prev")).alias("change"),
            F.when(F.col("prev") > 0, (F.col("papers") - F.col("prev")) / F.col("prev") * 100).alias("change_pct"),
        )
    )


PUBLISHING_VELOCITY_SQL = (
    _MONTHLY_SQL
    + """
SELECT month_start, papers, papers - lag(papers) OVER w AS change,
  CASE WHEN lag(papers) OVER w > 0 THEN (papers - lag(papers) OVER w) / lag(papers) OVER w * 100 END AS change_pct
FROM monthly WINDOW w AS (ORDER BY month_start)
"""
)


def velocity_anomalies(facts: DataFrame, window_months: int = 12, z_threshold: float = 3.0) -> DataFrame:
    """Months whose paper count is at least ``z_threshold`` standard deviations from the trailing year."""
    trailing = Window.orderBy("month_start").rowsBetween(-window_months, -1)
    scored = monthly_papers(facts).select(
        "month_start",
        "papers",
        F.count(F.lit(1)).over(trailing).alias("n"),
        F.avg("papers").over(trailing).alias("trailing_mean"),
        F.stddev_pop("papers").over(trailing).alias("trailing_std"),
    )
    return (
        scored.filter((F.col("n") == window_months) & (F.col("trailing_std") > 0))
        .withColumn("z", (F.col("papers") - F.col("trailing_mean")) / F.col("trailing_std"))
        .filter(F.abs("z") >= z_threshold)
        .drop("n")
    )


VELOCITY_ANOMALIES_SQL = (
    _MONTHLY_SQL
    + """
SELECT month_start, papers, trailing_mean, trailing_std, (papers - trailing_mean) / trailing_std AS z
FROM (SELECT month_start, papers, count(*) OVER w AS n, avg(papers) OVER w AS trailing_mean,
        stddev_pop(papers) OVER w AS trailing_std
      FROM monthly WINDOW w AS (ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
WHERE n = 12 AND trailing_std > 0 AND abs((papers - trailing_mean) / trailing_std) >= 3
"""
)


def _category_years(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct papers per matched category and year."""
    keyed = facts.filter(F.col("category_id").isNotNull()).select(
        "category_id", C.key_year(F.col("publish_date_id")).alias("year"), "paper_id"
    )
    counts = _distinct_papers(keyed, "category_id", "year")
    return counts.join(categories.select("category_id", "category_name"), "category_id")


def category_growth(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Papers per category and year with growth over the previous calendar year."""
    cur = _category_years(facts, categories)
    prev = cur.select("category_id", (F.col("year") + 1).alias("year"), F.col("papers").alias("prev_papers"))
    return cur.join(prev, ["category_id", "year"], "left").select(
        "category_id",
        "category_name",
        "year",
        "papers",
        "prev_papers",
        ((F.col("papers") - F.col("prev_papers")) / F.col("prev_papers") * 100).alias("growth_pct"),
    )


_CATEGORY_YEARS_SQL = """
WITH p AS (SELECT DISTINCT f.category_id, CAST(publish_date_id // 10000 AS INTEGER) AS year, paper_id
           FROM stored_papers f JOIN stored_categories c ON c.category_id = f.category_id),
cy AS (SELECT p.category_id, c.category_name, year, count(*) AS papers
       FROM p JOIN stored_categories c ON c.category_id = p.category_id GROUP BY ALL)
"""

CATEGORY_GROWTH_SQL = (
    _CATEGORY_YEARS_SQL
    + """
SELECT a.category_id, a.category_name, a.year, a.papers, b.papers AS prev_papers,
  (a.papers - b.papers) / b.papers * 100 AS growth_pct
FROM cy a LEFT JOIN cy b ON b.category_id = a.category_id AND b.year = a.year - 1
"""
)


def category_rank_by_year(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Dense rank of categories by yearly papers, and the move since the previous year."""
    ranked = _category_years(facts, categories).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("papers").desc())).cast("int")
    )
    prev = ranked.select("category_id", (F.col("year") + 1).alias("year"), F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["category_id", "year"], "left").select(
        "year",
        "category_id",
        "category_name",
        "papers",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


CATEGORY_RANK_BY_YEAR_SQL = (
    _CATEGORY_YEARS_SQL
    + """,
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY papers DESC) AS INTEGER) AS rank FROM cy)
SELECT a.year, a.category_id, a.category_name, a.papers, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON b.category_id = a.category_id AND b.year = a.year - 1
"""
)


def category_share_by_year(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's share of a year's distinct papers; NULL category is its own group."""
    keyed = facts.select(C.key_year(F.col("publish_date_id")).alias("year"), "category_id", "paper_id")
    per_cat = _distinct_papers(keyed, "year", "category_id")
    per_year = _distinct_papers(keyed.select("year", "paper_id"), "year").withColumnRenamed("papers", "year_papers")
    return (
        per_cat.join(per_year, "year")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .select(
            "year",
            "category_id",
            "category_name",
            "papers",
            "year_papers",
            (F.col("papers") / F.col("year_papers") * 100).alias("share_pct"),
        )
    )


CATEGORY_SHARE_BY_YEAR_SQL = """
WITH k AS (SELECT DISTINCT CAST(publish_date_id // 10000 AS INTEGER) AS year, category_id, paper_id FROM stored_papers),
pc AS (SELECT year, category_id, count(*) AS papers FROM k GROUP BY ALL),
py AS (SELECT year, count(DISTINCT paper_id) AS year_papers FROM k GROUP BY year)
SELECT pc.year, pc.category_id, c.category_name, papers, year_papers, papers / year_papers * 100 AS share_pct
FROM pc JOIN py USING (year) LEFT JOIN stored_categories c ON c.category_id = pc.category_id
"""


def rolling_year_papers(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Trailing twelve-month distinct papers per matched category, month by month.

    A paper counts once in a trailing window even if its rows fall in several of its
    months, so each (category, month, paper) is spread over the twelve windows that
    contain it (a fixed 12-fold expansion) and counted distinctly per window.
    """
    keyed = (
        facts.join(categories.select("category_id"), "category_id", "left_semi")
        .select("category_id", _month_start(F.col("publish_date_id")).alias("month_start"), "paper_id")
        .distinct()
    )
    monthly = keyed.groupBy("category_id", "month_start").agg(F.count(F.lit(1)).alias("papers"))
    span = monthly.groupBy("category_id").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    series = span.select(
        "category_id", "hi", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    spread = (
        keyed.select("category_id", "paper_id", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("k"), "month_start")
        .select("category_id", "paper_id", F.add_months("month_start", F.col("k")).alias("month_start"))
        .distinct()
        .groupBy("category_id", "month_start")
        .agg(F.count(F.lit(1)).alias("trailing_12"))
    )
    return (
        series.join(monthly, ["category_id", "month_start"], "left")
        .join(spread, ["category_id", "month_start"], "left")
        .select(
            "category_id",
            "month_start",
            F.coalesce("papers", F.lit(0)).alias("papers"),
            F.coalesce("trailing_12", F.lit(0)).alias("trailing_12"),
            (F.coalesce("trailing_12", F.lit(0)) / 12.0).alias("trailing_avg"),
        )
    )


ROLLING_YEAR_PAPERS_SQL = """
WITH k AS (SELECT DISTINCT f.category_id, make_date(publish_date_id // 10000, publish_date_id // 100 % 100, 1) AS m,
                  paper_id
           FROM stored_papers f JOIN stored_categories c ON c.category_id = f.category_id),
span AS (SELECT category_id, min(m) AS lo, max(m) AS hi FROM k GROUP BY category_id),
s AS (SELECT category_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span)
SELECT s.category_id, s.month_start,
  (SELECT count(DISTINCT paper_id) FROM k WHERE k.category_id = s.category_id AND k.m = s.month_start) AS papers,
  (SELECT count(DISTINCT paper_id) FROM k WHERE k.category_id = s.category_id
     AND k.m > s.month_start - INTERVAL 12 MONTH AND k.m <= s.month_start) AS trailing_12,
  (SELECT count(DISTINCT paper_id) FROM k WHERE k.category_id = s.category_id
     AND k.m > s.month_start - INTERVAL 12 MONTH AND k.m <= s.month_start) / 12 AS trailing_avg
FROM s
"""


def quarter_summary(facts: DataFrame, dates: DataFrame, categories: DataFrame) -> DataFrame:
    """Papers and text metrics per calendar quarter and category, through the time dimension."""
    days = dates.dropDuplicates(["date_id"]).select(F.col("date_id").alias("publish_date_id"), "year", "quarter")
    return (
        facts.distinct()
        .join(days, "publish_date_id")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .groupBy("year", "quarter", "category_name")
        .agg(
            F.count_distinct("paper_id").alias("papers"),
            F.avg("abstract_word_count").alias("avg_abstract_words"),
            F.avg(F.when(F.col("author_count") >= 0, F.col("author_count"))).alias("avg_author_count"),
        )
    )


QUARTER_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_papers),
d AS (SELECT DISTINCT date_id, year, quarter FROM stored_dates)
SELECT d.year, d.quarter, c.category_name, count(DISTINCT paper_id) AS papers,
  avg(abstract_word_count) AS avg_abstract_words,
  avg(CASE WHEN author_count >= 0 THEN author_count END) AS avg_author_count
FROM f JOIN d ON d.date_id = f.publish_date_id LEFT JOIN stored_categories c ON c.category_id = f.category_id
GROUP BY ALL
"""


def warehouse_papers(facts: DataFrame, categories: DataFrame, dates: DataFrame, bridge: DataFrame) -> DataFrame:
    """One consolidated row per stored paper for dashboards."""
    base = facts.groupBy("paper_id").agg(
        F.min("title").alias("title"), F.min("publish_date_id").alias("publish_date_id")
    )
    cats = (
        facts.filter(F.col("category_id").isNotNull())
        .select("paper_id", "category_id")
        .distinct()
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .groupBy("paper_id")
        .agg(F.array_sort(F.collect_list(F.struct("category_id", "category_name"))).alias("cats"))
    )
    linked = bridge.select("paper_id", "author_id").distinct().groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("linked_authors")
    )
    known_days = dates.select(F.col("date_id").alias("publish_date_id")).distinct().withColumn("known", F.lit(True))
    return (
        base.join(cats, "paper_id", "left")
        .join(linked, "paper_id", "left")
        .join(known_days, "publish_date_id", "left")
        .select(
            "paper_id",
            "title",
            "publish_date_id",
            C.key_year(F.col("publish_date_id")).alias("year"),
            C.key_month(F.col("publish_date_id")).alias("month"),
            F.coalesce("known", F.lit(False)).alias("in_time_dimension"),
            F.coalesce(F.col("cats.category_id"), F.array().cast("array<bigint>")).alias("category_ids"),
            F.coalesce(F.col("cats.category_name"), F.array().cast("array<string>")).alias("category_names"),
            F.coalesce("linked_authors", F.lit(0)).alias("linked_authors"),
        )
    )


WAREHOUSE_PAPERS_SQL = """
WITH base AS (SELECT paper_id, min(title) AS title, min(publish_date_id) AS publish_date_id FROM stored_papers
              GROUP BY paper_id),
pc AS (SELECT DISTINCT paper_id, category_id FROM stored_papers WHERE category_id IS NOT NULL),
cats AS (SELECT paper_id, list(pc.category_id ORDER BY pc.category_id) AS ids,
                list(c.category_name ORDER BY pc.category_id) AS names
         FROM pc LEFT JOIN stored_categories c ON c.category_id = pc.category_id GROUP BY paper_id),
linked AS (SELECT paper_id, count(DISTINCT author_id) AS n FROM stored_paper_authors GROUP BY paper_id)
SELECT b.paper_id, title, publish_date_id, CAST(publish_date_id // 10000 AS INTEGER) AS year,
  CAST(publish_date_id // 100 % 100 AS INTEGER) AS month,
  EXISTS (SELECT 1 FROM stored_dates d WHERE d.date_id = b.publish_date_id) AS in_time_dimension,
  coalesce(ids, []) AS category_ids, coalesce(names, []) AS category_names, coalesce(n, 0) AS linked_authors
FROM base b LEFT JOIN cats USING (paper_id) LEFT JOIN linked USING (paper_id)
"""

_FACT_VALUE_COLUMNS = [
    "title",
    "abstract",
    "publish_date_id",
    "category_id",
    "title_word_count",
    "abstract_word_count",
    "author_count",
]


def fact_key_conflicts(facts: DataFrame) -> DataFrame:
    """Repeated fact keys: how many rows, how many distinct rows, and which columns disagree.

    Rows are first collapsed to distinct full rows with their multiplicity, so a key
    reloaded many times costs one row per distinct version in the second aggregation.
    """
    versions = facts.groupBy("paper_id", *_FACT_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy("paper_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_distinct(F.struct(c)).alias(f"n_{c}") for c in _FACT_VALUE_COLUMNS],
    )
    flagged = F.array(*[F.when(F.col(f"n_{c}") > 1, F.lit(c)) for c in _FACT_VALUE_COLUMNS])
    return per_key.filter(F.col("rows") > 1).select(
        "paper_id", "rows", "distinct_rows", F.filter(flagged, lambda x: x.isNotNull()).alias("conflicting_columns")
    )


FACT_KEY_CONFLICTS_SQL = """
WITH g AS (SELECT paper_id, count(*) AS rows, count(DISTINCT (title, abstract, publish_date_id, category_id,
              title_word_count, abstract_word_count, author_count)) AS distinct_rows,
            count(DISTINCT {'v': title}) AS n1, count(DISTINCT {'v': abstract}) AS n2,
            count(DISTINCT {'v': publish_date_id}) AS n3, count(DISTINCT {'v': category_id}) AS n4,
            count(DISTINCT {'v': title_word_count}) AS n5, count(DISTINCT {'v': abstract_word_count}) AS n6,
            count(DISTINCT {'v': author_count}) AS n7
           FROM stored_papers GROUP BY paper_id HAVING count(*) > 1)
SELECT paper_id, rows, distinct_rows,
  list_filter(['title', 'abstract', 'publish_date_id', 'category_id', 'title_word_count', 'abstract_word_count',
    'author_count'], lambda x, i: [n1, n2, n3, n4, n5, n6, n7][i] > 1) AS conflicting_columns
FROM g
"""


def orphan_references(
    facts: DataFrame, bridge: DataFrame, categories: DataFrame, dates: DataFrame, authors: DataFrame
) -> DataFrame:
    """Every foreign-key value with no matching row, per reference, with its referring row count."""

    def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: str) -> DataFrame:
        keys = parent.select(F.col(parent_column).alias(column)).distinct()
        return (
            child.filter(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(label).alias("reference"), F.col(column).cast("string").alias("value"), "rows")
        )

    return (
        orphans(facts, "category_id", categories, "category_id", "stored_papers.category_id")
        .unionByName(orphans(facts, "publish_date_id", dates, "date_id", "stored_papers.publish_date_id"))
        .unionByName(orphans(bridge, "author_id", authors, "author_id", "stored_paper_authors.author_id"))
        .unionByName(orphans(bridge, "paper_id", facts, "paper_id", "stored_paper_authors.paper_id"))
    )


ORPHAN_REFERENCES_SQL = """
SELECT 'stored_papers.category_id' AS reference, CAST(category_id AS VARCHAR) AS value, count(*) AS rows
FROM stored_papers WHERE category_id IS NOT NULL
  AND category_id NOT IN (SELECT category_id FROM stored_categories) GROUP BY category_id
UNION ALL
SELECT 'stored_papers.publish_date_id', CAST(publish_date_id AS VARCHAR), count(*)
FROM stored_papers WHERE publish_date_id IS NOT NULL
  AND publish_date_id NOT IN (SELECT date_id FROM stored_dates) GROUP BY publish_date_id
UNION ALL
SELECT 'stored_paper_authors.author_id', CAST(author_id AS VARCHAR), count(*)
FROM stored_paper_authors WHERE author_id NOT IN (SELECT author_id FROM stored_authors) GROUP BY author_id
UNION ALL
SELECT 'stored_paper_authors.paper_id', paper_id, count(*)
FROM stored_paper_authors WHERE paper_id NOT IN (SELECT paper_id FROM stored_papers) GROUP BY paper_id
"""
