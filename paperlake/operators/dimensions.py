"""Dimension and fact builders for the star schema.

New dimension members are found with anti-joins against what is stored and numbered
after the stored maximum id, in byte order of their natural key. Stored ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.functions import columns as C
from paperlake.operators.silver import over_silver_batch
from paperlake.sources.tables import shared_dir

# Range partitions used to number a large key set without funnelling it into one task.
KEY_RANGES = 64


def assign_surrogate_keys(keys: DataFrame, key: str, id_col: str, start_after: int) -> DataFrame:
    """Number distinct ``key`` values ``start_after + 1, + 2, ...`` in ascending byte order.

    The keys are range-partitioned and sorted, each range is numbered locally, and each
    range is offset by the sizes of the ranges before it, so no task ever holds more
    than one range. The numbered table is checkpointed so later appends cannot renumber it.
    """
    shared_dir(keys.sparkSession)
    ranged = (
        keys.select(key)
        .distinct()
        .repartitionByRange(KEY_RANGES, key)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return local.join(F.broadcast(offsets), "_range").select(
        (F.lit(start_after) + F.coalesce("_before", F.lit(0)) + F.col("_pos")).cast("bigint").alias(id_col),
        key,
    )


def max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id, or 0 for an empty dimension."""
    return stored.agg(F.max(id_col)).first()[0] or 0


def batch_categories(silver: DataFrame) -> DataFrame:
    """Non-empty category names of a batch, exact text."""
    return (
        silver.select(F.col("Main_Category").alias("category_name"))
        .filter(F.col("category_name").isNotNull() & (F.col("category_name") != ""))
        .distinct()
    )


def batch_author_names(silver: DataFrame) -> DataFrame:
    """Trimmed, non-empty author names of all silver rows of a batch."""
    return (
        silver.select(F.explode(C.trimmed_names(F.col("Authors_Array"))).alias("author_name"))
        .distinct()
    )


def new_categories(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch categories not stored yet, with ids after the stored maximum."""
    fresh = batch_categories(silver).join(stored.select("category_name"), "category_name", "left_anti")
    return assign_surrogate_keys(fresh, "category_name", "category_id", max_id(stored, "category_id"))


NEW_CATEGORIES_SQL = over_silver_batch(
    """
, n AS (SELECT DISTINCT Main_Category AS category_name FROM silver
        WHERE Main_Category IS NOT NULL AND Main_Category <> ''
          AND Main_Category NOT IN (SELECT category_name FROM stored_categories))
SELECT CAST((SELECT coalesce(max(category_id), 0) FROM stored_categories)
            + row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_id, category_name FROM n
"""
)


NEW_AUTHORS_SQL = over_silver_batch(
    """
, n AS (SELECT DISTINCT trim(unnest(Authors_Array), ' ') AS author_name FROM silver),
f AS (SELECT author_name FROM n WHERE author_name <> '' AND author_name NOT IN (SELECT author_name FROM stored_authors))
SELECT CAST((SELECT coalesce(max(author_id), 0) FROM stored_authors)
            + row_number() OVER (ORDER BY author_name) AS BIGINT) AS author_id, author_name FROM f
"""
)


def new_authors(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch author names not stored yet (exact match), with ids after the stored maximum."""
    fresh = batch_author_names(silver).join(stored.select("author_name"), "author_name", "left_anti")
    return assign_surrogate_keys(fresh, "author_name", "author_id", max_id(stored, "author_id"))


def new_dates(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Publication dates of a batch that the time dimension lacks, with calendar parts."""
    days = silver.select(F.col("Publish_Date_Parsed").alias("full_date")).distinct()
    return (
        days.withColumn("date_id", C.date_key(F.col("full_date")).cast("int"))
        .join(stored.select("date_id"), "date_id", "left_anti")
        .select(
            "date_id",
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
        )
    )


NEW_DATES_SQL = over_silver_batch(
    """
, d AS (SELECT DISTINCT Publish_Date_Parsed AS full_date FROM silver)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
  CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
  CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter
FROM d WHERE CAST(strftime(full_date, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_id FROM stored_dates)
"""
)


def category_resolution(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Each silver row with the id of the stored category of exactly its name, else NULL.

    Names are reduced to one id each first, so a row can never be multiplied.
    """
    ids = stored.groupBy("category_name").agg(F.min("category_id").alias("category_id"))
    return silver.join(ids, silver["Main_Category"] == ids["category_name"], "left").select(
        "ingest_seq", "Main_Category", "category_id"
    )


CATEGORY_RESOLUTION_SQL = over_silver_batch(
    """
SELECT ingest_seq, Main_Category,
  (SELECT min(category_id) FROM stored_categories c WHERE c.category_name = silver.Main_Category) AS category_id
FROM silver
"""
)


def fact_columns(silver: DataFrame) -> DataFrame:
    """Silver rows projected to fact columns, with the category name kept for resolution."""
    return silver.select(
        C.paper_id(F.col("Title_Cleaned")).alias("paper_id"),
        F.col("Title_Cleaned").alias("title"),
        F.col("Abstract_Cleaned").alias("abstract"),
        C.date_key(F.col("Publish_Date_Parsed")).cast("int").alias("publish_date_id"),
        F.col("Main_Category").alias("category_name"),
        F.col("Title_Word_Count").alias("title_word_count"),
        F.col("Abstract_Word_Count").alias("abstract_word_count"),
        F.col("Author_Count").alias("author_count"),
    )


def fact_papers_reference(silver: DataFrame, stored_categories: DataFrame) -> DataFrame:
    """Fact rows as a one-shot load builds them: distinct eight-column rows, ids may repeat."""
    facts = fact_columns(silver)
    return (
        facts.join(stored_categories, "category_name", "left")
        .select(*schemas.FACT_COLUMNS)
        .distinct()
    )


FACT_PAPERS_REFERENCE_SQL = over_silver_batch(
    """
SELECT DISTINCT sha256(Title_Cleaned) AS paper_id, Title_Cleaned AS title, Abstract_Cleaned AS abstract,
  CAST(strftime(Publish_Date_Parsed, '%Y%m%d') AS INTEGER) AS publish_date_id, c.category_id,
  Title_Word_Count AS title_word_count, Abstract_Word_Count AS abstract_word_count, Author_Count AS author_count
FROM silver LEFT JOIN stored_categories c ON c.category_name = silver.Main_Category
"""
)


def first_row_per_paper(
    silver: DataFrame, order: tuple[str, ...] = ("ingest_seq",), fields: tuple[str, ...] = ()
) -> DataFrame:
    """Each paper id's first silver row by ``order``, as fact columns plus author names.

    A struct minimum aggregated map-side, so a title repeated across much of the batch
    is reduced before the shuffle. ``fields`` keeps only some of the result's columns,
    and then only those are moved.
    """
    of_row = {
        "title": F.col("Title_Cleaned"),
        "abstract": F.col("Abstract_Cleaned"),
        "publish_date_id": C.date_key(F.col("Publish_Date_Parsed")).cast("int"),
        "category_name": F.col("Main_Category"),
        "title_word_count": F.col("Title_Word_Count"),
        "abstract_word_count": F.col("Abstract_Word_Count"),
        "author_count": F.col("Author_Count"),
        "names": C.trimmed_names(F.col("Authors_Array")),
    }
    fields = fields or tuple(of_row)
    row = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], *[of_row[f].alias(f) for f in fields]
    )
    keyed = silver.select(C.paper_id(F.col("Title_Cleaned")).alias("paper_id"), row.alias("row"))
    return keyed.groupBy("paper_id").agg(F.min("row").alias("row")).select(
        "paper_id", *[F.col(f"row.{f}").alias(f) for f in fields]
    )


def author_ids_by_name(authors: DataFrame) -> DataFrame:
    """One id per stored name: the smallest when a name is stored several times."""
    return authors.groupBy("author_name").agg(F.min("author_id").alias("author_id"))


def paper_author_bridge(silver: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (paper_id, author_id) for the names on each paper's first row, matched exactly."""
    names = first_row_per_paper(silver, fields=("names",)).select("paper_id", F.explode("names").alias("author_name"))
    return names.join(author_ids_by_name(authors), "author_name").select("paper_id", "author_id").distinct()


PAPER_AUTHOR_BRIDGE_SQL = over_silver_batch(
    """
, firsts AS (SELECT sha256(Title_Cleaned) AS paper_id, Authors_Array FROM silver
             QUALIFY row_number() OVER (PARTITION BY sha256(Title_Cleaned) ORDER BY ingest_seq) = 1),
names AS (SELECT DISTINCT paper_id, trim(unnest(Authors_Array), ' ') AS author_name FROM firsts),
ids AS (SELECT author_name, min(author_id) AS author_id FROM stored_authors GROUP BY author_name)
SELECT DISTINCT paper_id, author_id FROM names JOIN ids USING (author_name) WHERE author_name <> ''
"""
)
