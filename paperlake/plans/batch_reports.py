"""Reports over one batch of bronze or silver rows.

Every report is one or two aggregations. Group keys are low-cardinality (year,
category, bucket), so Spark combines partial aggregates on the map side and shuffles
only one row per key and task; a hot category costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import columns as C
from paperlake.operators.silver import SILVER_ALL_ROWS_SQL, distinct_rows, over_silver_batch


def collaboration_index(silver: DataFrame) -> DataFrame:
    """Per publication year: mean authors, solo papers, total papers and solo share.

    Reads silver rows, not facts, so a paper id repeated across rows counts each time.
    Rows with no byline have a NULL author count, which the mean skips.
    """
    return (
        silver.groupBy("Publish_Year")
        .agg(
            F.avg("Author_Count").alias("Avg_Authors_Per_Paper"),
            F.count_if(F.col("Author_Count") == 1).alias("Solo_Papers_Count"),
            F.count(F.lit(1)).alias("Total_Papers"),
        )
        .withColumn(
            "Solo_Papers_Percentage",
            F.col("Solo_Papers_Count") / F.col("Total_Papers") * 100,
        )
        .orderBy("Publish_Year")
    )


COLLABORATION_INDEX_SQL = over_silver_batch(
    """
SELECT Publish_Year, avg(Author_Count) AS Avg_Authors_Per_Paper,
  count(*) FILTER (WHERE Author_Count = 1) AS Solo_Papers_Count, count(*) AS Total_Papers,
  count(*) FILTER (WHERE Author_Count = 1) / count(*) * 100 AS Solo_Papers_Percentage
FROM silver GROUP BY Publish_Year ORDER BY Publish_Year
"""
)


def collaboration_by_category(silver: DataFrame) -> DataFrame:
    """The collaboration report per category and year; NULL and empty categories are groups."""
    return (
        silver.groupBy("Main_Category", "Publish_Year")
        .agg(
            F.avg("Author_Count").alias("Avg_Authors_Per_Paper"),
            F.count_if(F.col("Author_Count") == 1).alias("Solo_Papers_Count"),
            F.count(F.lit(1)).alias("Total_Papers"),
        )
        .withColumn(
            "Solo_Papers_Percentage",
            F.col("Solo_Papers_Count") / F.col("Total_Papers") * 100,
        )
    )


COLLABORATION_BY_CATEGORY_SQL = over_silver_batch(
    """
SELECT Main_Category, Publish_Year, avg(Author_Count) AS Avg_Authors_Per_Paper,
  count(*) FILTER (WHERE Author_Count = 1) AS Solo_Papers_Count, count(*) AS Total_Papers,
  count(*) FILTER (WHERE Author_Count = 1) / count(*) * 100 AS Solo_Papers_Percentage
FROM silver GROUP BY Main_Category, Publish_Year
"""
)


def author_count_bucket(c: F.Column) -> F.Column:
    """Histogram bucket of an author count: '1'..'9', '10-49', '50-199', '200+' or 'none'."""
    return (
        F.when(c.isNull(), "none")
        .when(c <= 9, c.cast("string"))
        .when(c <= 49, "10-49")
        .when(c <= 199, "50-199")
        .otherwise("200+")
    )


def author_count_histogram(silver: DataFrame) -> DataFrame:
    """Distribution of authors per paper by year, with each bucket's share of the year."""
    counts = silver.groupBy("Publish_Year", author_count_bucket(F.col("Author_Count")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("papers")
    )
    year_total = F.sum("papers").over(Window.partitionBy("Publish_Year"))
    return counts.withColumn("share_pct", F.col("papers") / year_total * 100)


AUTHOR_COUNT_HISTOGRAM_SQL = over_silver_batch(
    """
SELECT Publish_Year, bucket, papers, papers / sum(papers) OVER (PARTITION BY Publish_Year) * 100 AS share_pct
FROM (SELECT Publish_Year,
        CASE WHEN Author_Count IS NULL THEN 'none' WHEN Author_Count <= 9 THEN CAST(Author_Count AS VARCHAR)
             WHEN Author_Count <= 49 THEN '10-49' WHEN Author_Count <= 199 THEN '50-199' ELSE '200+' END AS bucket,
        count(*) AS papers
      FROM silver GROUP BY ALL)
"""
)


def text_length_by_category_year(silver: DataFrame) -> DataFrame:
    """Mean title and abstract lengths in words and the longest abstract, per category and year."""
    return silver.groupBy("Main_Category", "Publish_Year").agg(
        F.count(F.lit(1)).alias("papers"),
        F.avg("Title_Word_Count").alias("avg_title_words"),
        F.avg("Abstract_Word_Count").alias("avg_abstract_words"),
        F.max("Abstract_Word_Count").alias("max_abstract_words"),
    )


TEXT_LENGTH_BY_CATEGORY_YEAR_SQL = over_silver_batch(
    """
SELECT Main_Category, Publish_Year, count(*) AS papers, avg(Title_Word_Count) AS avg_title_words,
  avg(Abstract_Word_Count) AS avg_abstract_words, max(Abstract_Word_Count) AS max_abstract_words
FROM silver GROUP BY Main_Category, Publish_Year
"""
)


def pdf_link_coverage(silver: DataFrame) -> DataFrame:
    """Share of papers with a usable (non-blank) PDF link per category and year."""
    usable = F.col("PDF_Link").isNotNull() & (F.trim(F.col("PDF_Link")) != "")
    return (
        silver.groupBy("Main_Category", "Publish_Year")
        .agg(F.count(F.lit(1)).alias("papers"), F.count_if(usable).alias("with_link"))
        .withColumn("share", F.col("with_link") / F.col("papers"))
    )


PDF_LINK_COVERAGE_SQL = over_silver_batch(
    """
SELECT Main_Category, Publish_Year, count(*) AS papers,
  count(*) FILTER (WHERE PDF_Link IS NOT NULL AND trim(PDF_Link, ' ') <> '') AS with_link,
  count(*) FILTER (WHERE PDF_Link IS NOT NULL AND trim(PDF_Link, ' ') <> '') / count(*) AS share
FROM silver GROUP BY Main_Category, Publish_Year
"""
)


def mega_collaboration_papers(silver: DataFrame, min_authors: int = 100) -> DataFrame:
    """Silver rows with at least ``min_authors`` listed authors, with their distinct names."""
    return silver.filter(F.col("Author_Count") >= min_authors).select(
        "ingest_seq",
        C.paper_id(F.col("Title_Cleaned")).alias("paper_id"),
        "Publish_Year",
        "Main_Category",
        "Author_Count",
        F.array_size(F.array_distinct(C.trimmed_names(F.col("Authors_Array")))).alias("distinct_names"),
    )


MEGA_COLLABORATION_PAPERS_SQL = over_silver_batch(
    """
SELECT ingest_seq, sha256(Title_Cleaned) AS paper_id, Publish_Year, Main_Category, Author_Count,
  CAST(len(list_distinct(list_filter(list_transform(Authors_Array, lambda x: trim(x, ' ')), lambda x: x <> ''))) AS INTEGER)
    AS distinct_names
FROM silver WHERE Author_Count >= 100
"""
)


def stratified_paper_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of silver rows, independent per row.

    Each row's draw is a hash of its ``ingest_seq`` and the seed, so the same rows come
    back for the same seed whatever the partitioning, with no shuffle at all. Every
    category is sampled at the same rate, so each gets about ``fraction`` of its rows.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("ingest_seq")), F.lit(1 << 53)) / float(1 << 53)
    return silver.filter(unit < fraction).select("ingest_seq", "Main_Category", "Title_Cleaned", "Publish_Year")


def cross_listed_titles(bronze: DataFrame) -> DataFrame:
    """Exact titles listed under several categories, and the category deduplication keeps."""
    listed = F.col("Category").isNotNull() & (F.col("Category") != "")
    return (
        distinct_rows(bronze)
        .filter(F.col("Title").isNotNull())
        .groupBy("Title")
        .agg(
            F.array_sort(F.collect_set(F.when(listed, F.col("Category")))).alias("categories"),
            F.min(F.struct("ingest_seq", "Category"))["Category"].alias("kept_category"),
            F.count_if(listed).alias("rows"),
        )
        .filter(F.array_size("categories") >= 2)
    )


CROSS_LISTED_TITLES_SQL = """
WITH b AS (SELECT DISTINCT * FROM raw_papers WHERE Title IS NOT NULL)
SELECT Title,
  list_sort(list_distinct(list(Category) FILTER (WHERE Category IS NOT NULL AND Category <> ''))) AS categories,
  arg_min_null(Category, ingest_seq) AS kept_category,
  count(*) FILTER (WHERE Category IS NOT NULL AND Category <> '') AS rows
FROM b GROUP BY Title
HAVING count(DISTINCT Category) FILTER (WHERE Category IS NOT NULL AND Category <> '') >= 2
"""


def category_overlap(bronze: DataFrame) -> DataFrame:
    """For each category pair, titles listed under both, and their Jaccard overlap.

    Titles are first reduced to distinct (title, category) pairs, so a title repeated
    many times contributes at most one row per category to the pairing join.
    """
    listed = (
        bronze.filter(F.col("Title").isNotNull() & F.col("Category").isNotNull() & (F.col("Category") != ""))
        .select("Title", "Category")
        .distinct()
    )
    per_category = listed.groupBy("Category").agg(F.count(F.lit(1)).alias("n"))
    a = listed.alias("a")
    b = listed.alias("b")
    pairs = (
        a.join(b, (F.col("a.Title") == F.col("b.Title")) & (F.col("a.Category") < F.col("b.Category")))
        .groupBy(F.col("a.Category").alias("category_a"), F.col("b.Category").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    na = per_category.select(F.col("Category").alias("category_a"), F.col("n").alias("n_a"))
    nb = per_category.select(F.col("Category").alias("category_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(na, "category_a")
        .join(nb, "category_b")
        .select(
            "category_a",
            "category_b",
            "papers",
            (F.col("papers") / (F.col("n_a") + F.col("n_b") - F.col("papers"))).alias("jaccard"),
        )
    )


CATEGORY_OVERLAP_SQL = """
WITH l AS (SELECT DISTINCT Title, Category FROM raw_papers
           WHERE Title IS NOT NULL AND Category IS NOT NULL AND Category <> ''),
n AS (SELECT Category, count(*) AS n FROM l GROUP BY Category),
p AS (SELECT a.Category AS category_a, b.Category AS category_b, count(*) AS papers
      FROM l a JOIN l b ON a.Title = b.Title AND a.Category < b.Category GROUP BY ALL)
SELECT category_a, category_b, papers, papers / (na.n + nb.n - papers) AS jaccard
FROM p JOIN n na ON na.Category = category_a JOIN n nb ON nb.Category = category_b
"""


def category_cross_listing_trend(bronze: DataFrame) -> DataFrame:
    """Per category pair and publication year, titles listed under both, and their overlap.

    A paper is a distinct exact title; its year is that of the earliest publication date
    among its rows that passes the silver date rule, and titles without one are left out.
    ``jaccard`` divides the shared titles by the titles listed under either category in
    that year, so the trend shows fields converging or drifting apart. Titles are reduced
    to distinct (title, category) pairs first, so the pairing join sees at most one row
    per category for a title however often it repeats.
    """
    titled = bronze.filter(F.col("Title").isNotNull())
    years = (
        titled.groupBy("Title")
        .agg(F.min(C.parse_publish_date(F.col("Published_Date"))).alias("first_date"))
        .filter(F.col("first_date").isNotNull())
        .select("Title", F.year("first_date").alias("year"))
    )
    listed = (
        titled.filter(F.col("Category").isNotNull() & (F.col("Category") != ""))
        .select("Title", "Category")
        .distinct()
        .join(years, "Title")
    )
    per_category = listed.groupBy("Category", "year").agg(F.count(F.lit(1)).alias("n"))
    a = listed.alias("a")
    b = listed.alias("b")
    pairs = (
        a.join(b, (F.col("a.Title") == F.col("b.Title")) & (F.col("a.Category") < F.col("b.Category")))
        .groupBy(
            F.col("a.Category").alias("category_a"), F.col("b.Category").alias("category_b"), F.col("a.year").alias("year")
        )
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    na = per_category.select(F.col("Category").alias("category_a"), "year", F.col("n").alias("n_a"))
    nb = per_category.select(F.col("Category").alias("category_b"), "year", F.col("n").alias("n_b"))
    return (
        pairs.join(na, ["category_a", "year"])
        .join(nb, ["category_b", "year"])
        .select(
            "category_a",
            "category_b",
            "year",
            "papers",
            (F.col("papers") / (F.col("n_a") + F.col("n_b") - F.col("papers"))).alias("jaccard"),
        )
    )


CATEGORY_CROSS_LISTING_TREND_SQL = r"""
WITH t AS (
  SELECT Title, CAST(year(min(CAST(try_strptime(
      regexp_extract(Published_Date, '^\s*(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z', 1),
      '%Y-%m-%dT%H:%M:%S') AS DATE))) AS INTEGER) AS year
  FROM raw_papers WHERE Title IS NOT NULL GROUP BY Title),
l AS (SELECT DISTINCT Title, Category FROM raw_papers
      WHERE Title IS NOT NULL AND Category IS NOT NULL AND Category <> ''),
dl AS (SELECT l.Title, l.Category, t.year FROM l JOIN t USING (Title) WHERE t.year IS NOT NULL),
n AS (SELECT Category, year, count(*) AS n FROM dl GROUP BY ALL),
p AS (SELECT a.Category AS category_a, b.Category AS category_b, a.year, count(*) AS papers
      FROM dl a JOIN dl b ON a.Title = b.Title AND a.Category < b.Category GROUP BY ALL)
SELECT category_a, category_b, p.year, papers, papers / (na.n + nb.n - papers) AS jaccard
FROM p JOIN n na ON na.Category = category_a AND na.year = p.year
  JOIN n nb ON nb.Category = category_b AND nb.year = p.year
"""


def late_landed_files(bronze: DataFrame) -> DataFrame:
    """Landed files with their landing delay and whether they landed after later-harvested files.

    The out-of-order test compares each file with the earliest landing of every later
    harvest day. That is a running minimum over a per-day table, whose size is the
    number of harvest days, so no file is compared with every other file.
    """
    files = (
        distinct_rows(bronze)
        .groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.max(C.parse_publish_date(F.col("Published_Date"))).alias("newest_publication"),
        )
        .withColumn(
            "harvest_day",
            F.try_to_date(
                F.nullif(F.regexp_extract("source_file", r"landing/(\d{4}-\d{2}-\d{2})", 1), F.lit("")),
                "yyyy-MM-dd",
            ),
        )
    )
    days = files.groupBy("harvest_day").agg(F.min("landed_at").alias("day_first_landing"))
    later = Window.orderBy(F.col("harvest_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.filter(F.col("harvest_day").isNotNull()).withColumn(
        "later_first_landing", F.min("day_first_landing").over(later)
    )
    return (
        files.join(F.broadcast(days.select("harvest_day", "later_first_landing")), "harvest_day", "left")
        .select(
            "source_file",
            "harvest_day",
            "landed_at",
            F.datediff(F.to_date("landed_at"), F.col("harvest_day")).alias("delay_days"),
            "rows",
            F.coalesce(F.col("later_first_landing") < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
            "newest_publication",
        )
    )


LATE_LANDED_FILES_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM raw_papers),
f AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
        max(CAST(try_strptime(regexp_extract(Published_Date,
          '^\s*(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z', 1), '%Y-%m-%dT%H:%M:%S') AS DATE))
          AS newest_publication,
        CAST(try_strptime(regexp_extract(source_file, 'landing/(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE)
          AS harvest_day
      FROM b GROUP BY source_file)
SELECT source_file, harvest_day, landed_at,
  CAST(date_diff('day', harvest_day, CAST(landed_at AS DATE)) AS INTEGER) AS delay_days, rows,
  EXISTS (SELECT 1 FROM f g WHERE g.harvest_day > f.harvest_day AND g.landed_at < f.landed_at) AS out_of_order,
  newest_publication
FROM f
"""


def duplicate_title_forms(silver_all: DataFrame) -> DataFrame:
    """Cleaned titles reached from several raw titles, so one paper id covers several forms."""
    return (
        silver_all.groupBy("Title_Cleaned")
        .agg(
            F.count_distinct("Title").alias("raw_forms"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Abstract_Cleaned").alias("distinct_abstracts"),
        )
        .filter(F.col("raw_forms") >= 2)
        .select(
            C.paper_id(F.col("Title_Cleaned")).alias("paper_id"),
            "Title_Cleaned",
            "raw_forms",
            "rows",
            "distinct_abstracts",
        )
    )


DUPLICATE_TITLE_FORMS_SQL = """
WITH silver AS ({silver})
SELECT sha256(Title_Cleaned) AS paper_id, Title_Cleaned, count(DISTINCT Title) AS raw_forms, count(*) AS rows,
  count(DISTINCT Abstract_Cleaned) AS distinct_abstracts
FROM silver GROUP BY Title_Cleaned HAVING count(DISTINCT Title) >= 2
""".format(silver=SILVER_ALL_ROWS_SQL)
