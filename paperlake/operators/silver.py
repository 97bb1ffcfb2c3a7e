"""Bronze to silver: title deduplication, validation and cleaning.

Bronze rows are paper records as landed. A row repeated under one ``ingest_seq`` is a
re-delivered copy, so every operator counts it once. Silver keeps the valid rows and
adds cleaned text, the parsed date, the author array and word counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.functions import columns as C


def distinct_rows(bronze: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``; copies of a row carry the same values.

    A hash aggregate with map-side combining, so a heavily repeated row costs one
    shuffled record per task rather than one per copy.
    """
    return bronze.dropDuplicates(["ingest_seq"])


def dedup_first_title(bronze: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the row with the smallest ``ingest_seq`` for each exact raw title.

    ``within`` names extra grouping columns, such as ``source_file`` to deduplicate
    each landed file on its own.

    Titles compare byte for byte; NULL titles form one group of their own. The minimum
    of a struct led by ``ingest_seq`` is computed with partial aggregation before the
    shuffle, so a title repeated across a large share of the landing does not pile its
    rows onto one task. Copies of one ``ingest_seq`` collapse in the same pass.
    """
    cols = bronze.columns
    keys = ["Title", *within]
    others = [c for c in cols if c not in ("ingest_seq", *keys)]
    first = F.min(F.struct("ingest_seq", *others)).alias("first")
    return bronze.groupBy(*keys).agg(first).select(
        *[F.col(c) if c in keys else F.col(f"first.{c}").alias(c) for c in cols]
    )


def with_silver_columns(bronze: DataFrame) -> DataFrame:
    """Add the nine silver columns to bronze rows, without filtering."""
    parsed = C.parse_publish_date(F.col("Published_Date"))
    df = bronze.withColumns(
        {
            "Title_Cleaned": C.clean_text(F.col("Title")),
            "Abstract_Cleaned": C.clean_text(F.col("Abstract")),
            "Publish_Date_Parsed": parsed,
        }
    )
    df = df.withColumns(
        {
            "Publish_Year": F.year("Publish_Date_Parsed"),
            "Authors_Array": C.split_authors(F.col("Authors")),
        }
    )
    return df.withColumns(
        {
            "Author_Count": F.array_size("Authors_Array"),
            "Main_Category": F.col("Category"),
            "Title_Word_Count": C.word_count(F.col("Title_Cleaned")),
            "Abstract_Word_Count": C.word_count(F.col("Abstract_Cleaned")),
        }
    )


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Rows with title, abstract and date text present; checked before cleaning."""
    return bronze.filter(
        F.col("Title").isNotNull() & F.col("Abstract").isNotNull() & F.col("Published_Date").isNotNull()
    )


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Valid, cleaned rows with all input columns kept (landing metadata included)."""
    return with_silver_columns(valid_rows(bronze)).filter(F.col("Publish_Date_Parsed").isNotNull())


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows in the silver column order: one per valid distinct ``ingest_seq``."""
    return silver_rows(distinct_rows(bronze)).select(*schemas.SILVER_COLUMNS)


def silver_batch(bronze: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of a batch after first-title deduplication, the input of most reports.

    Callers that need only some silver columns name them. Those are computed before the
    rows are shuffled by title, so that a report on author counts moves one number for
    each row and leaves abstracts and author lists where they were read.
    """
    if not columns:
        return silver_rows(dedup_first_title(bronze)).select(*schemas.SILVER_COLUMNS)
    titled = with_silver_columns(bronze.filter(F.col("Title").isNotNull())).withColumn(
        "valid", F.col("Abstract").isNotNull() & F.col("Publish_Date_Parsed").isNotNull()
    )
    carried = [c for c in columns if c not in ("ingest_seq", "Title", "Title_Cleaned")]
    first = titled.groupBy("Title").agg(F.min(F.struct("ingest_seq", "valid", *carried)).alias("first"))
    return (
        first.filter("first.valid")
        .select("Title", "first.*")
        .withColumn("Title_Cleaned", C.clean_text(F.col("Title")))
        .select(*columns)
    )


def rejection_reason() -> F.Column:
    """The first silver rule a bronze row fails, or NULL when it passes."""
    return (
        F.when(F.col("Title").isNull(), "no_title")
        .when(F.col("Abstract").isNull(), "no_abstract")
        .when(F.col("Published_Date").isNull(), "no_date")
        .when(C.parse_publish_date(F.col("Published_Date")).isNull(), "bad_date")
    )


def bronze_rejects(bronze: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct ``ingest_seq`` silver drops, with its first failed rule."""
    return (
        distinct_rows(bronze)
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("ingest_seq", "reason", "Title", "Published_Date", "source_file")
    )


# DuckDB form of silver, used to test the Spark plans. It reads the view raw_papers;
# {dedup} is either empty (every distinct row) or the first-title filter.
_SILVER_SQL_TEMPLATE = r"""
WITH bronze AS (
  SELECT DISTINCT ingest_seq, Title, Abstract, Published_Date, Authors, Category, PDF_Link,
         source_file, landed_at
  FROM raw_papers),
first_title AS (
  SELECT * FROM bronze
  {dedup}),
cleaned AS (
  SELECT *,
    trim(regexp_replace(Title, '[\n\r\t]+', ' ', 'g'), ' ') AS Title_Cleaned,
    trim(regexp_replace(Abstract, '[\n\r\t]+', ' ', 'g'), ' ') AS Abstract_Cleaned,
    CAST(try_strptime(regexp_extract(Published_Date,
        '^\s*(\d{{4}}-\d{{1,2}}-\d{{1,2}}T\d{{1,2}}:\d{{1,2}}:\d{{1,2}})Z', 1), '%Y-%m-%dT%H:%M:%S') AS DATE)
      AS Publish_Date_Parsed,
    regexp_split_to_array(Authors, ',\s*') AS Authors_Array
  FROM first_title
  WHERE Title IS NOT NULL AND Abstract IS NOT NULL AND Published_Date IS NOT NULL)
SELECT ingest_seq, Title, Abstract, Published_Date, Authors, Category, PDF_Link,
  Title_Cleaned, Abstract_Cleaned, Publish_Date_Parsed,
  CAST(year(Publish_Date_Parsed) AS INTEGER) AS Publish_Year,
  Authors_Array,
  CAST(len(Authors_Array) AS INTEGER) AS Author_Count,
  Category AS Main_Category,
  CAST(len(regexp_split_to_array(Title_Cleaned, '\s+')) AS INTEGER) AS Title_Word_Count,
  CAST(len(regexp_split_to_array(Abstract_Cleaned, '\s+')) AS INTEGER) AS Abstract_Word_Count,
  source_file, landed_at
FROM cleaned
WHERE Publish_Date_Parsed IS NOT NULL
"""

SILVER_BATCH_SQL = _SILVER_SQL_TEMPLATE.format(
    dedup="QUALIFY row_number() OVER (PARTITION BY Title ORDER BY ingest_seq) = 1"
)
SILVER_ALL_ROWS_SQL = _SILVER_SQL_TEMPLATE.format(dedup="")

_SILVER_SELECT = ", ".join(schemas.SILVER_COLUMNS)


def over_silver_batch(select_sql: str) -> str:
    """DuckDB SQL that runs ``select_sql`` over a CTE named ``silver`` (the silver batch)."""
    return f"WITH silver AS ({SILVER_BATCH_SQL})\n{select_sql}"


DEDUP_FIRST_TITLE_SQL = """
SELECT ingest_seq, Title, Abstract, Published_Date, Authors, Category, PDF_Link, source_file, landed_at
FROM (SELECT DISTINCT * FROM raw_papers)
QUALIFY row_number() OVER (PARTITION BY Title ORDER BY ingest_seq) = 1
"""

BRONZE_TO_SILVER_SQL = f"SELECT {_SILVER_SELECT} FROM ({SILVER_ALL_ROWS_SQL})"

BRONZE_REJECTS_SQL = r"""
SELECT ingest_seq,
  CASE WHEN Title IS NULL THEN 'no_title' WHEN Abstract IS NULL THEN 'no_abstract'
       WHEN Published_Date IS NULL THEN 'no_date' ELSE 'bad_date' END AS reason,
  Title, Published_Date, source_file
FROM (SELECT DISTINCT * FROM raw_papers)
WHERE Title IS NULL OR Abstract IS NULL OR Published_Date IS NULL
   OR try_strptime(regexp_extract(Published_Date,
        '^\s*(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z', 1), '%Y-%m-%dT%H:%M:%S') IS NULL
"""
