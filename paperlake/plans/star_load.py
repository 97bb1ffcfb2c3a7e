"""Incremental load of a silver batch into the star schema.

Order of writes: categories, authors and dates, then the paper-author bridge, then the
facts. Every write is an anti-join against what is stored, so replaying a batch, or
replaying one whose load stopped part-way, adds exactly what is still missing. The
facts go last: a paper's fact row exists only once its bridge rows are written, so an
interrupted load never leaves a stored paper without its authors.

Each set of rows to append is checkpointed before it is written, so the lazy plan
cannot be re-evaluated against tables that the append itself has just changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.operators import dimensions as D
from paperlake.operators.silver import over_silver_batch
from paperlake.sources.tables import shared_dir


def _frozen(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


NEW_MEMBERS = {
    "stored_categories": D.new_categories,
    "stored_authors": D.new_authors,
    "stored_dates": D.new_dates,
}


def append_new_members(silver: DataFrame, warehouse, table: str) -> DataFrame:
    """Append the members that a batch adds to a dimension, and return them."""
    rows = _frozen(NEW_MEMBERS[table](silver, warehouse.read(table)))
    warehouse.append(table, rows)
    return rows


def load_star_schema(
    silver: DataFrame, warehouse, stop_after_dimensions: bool = False, order: tuple[str, ...] = ("ingest_seq",)
) -> DataFrame:
    """Append a batch's new dimension members, bridge rows and facts; return the appended facts.

    A fact is appended for each paper id not yet stored, from its first silver row by
    ``order`` (smallest ``ingest_seq`` by default). Its category id is that of the stored or newly added category with
    exactly its name. ``stop_after_dimensions`` ends the load after the dimensions, as an
    interrupted run would.

    The batch itself is cut from its lineage first: the dimensions and the facts all
    read it, and the cleaning and dedup behind it should run once, not once per table.
    """
    silver = _frozen(silver)
    for table in NEW_MEMBERS:
        append_new_members(silver, warehouse, table)
    if stop_after_dimensions:
        return silver.sparkSession.createDataFrame([], schemas.STORED_PAPERS)

    stored_ids = warehouse.read("stored_papers").select("paper_id").distinct()
    papers = _frozen(D.first_row_per_paper(silver, order).join(stored_ids, "paper_id", "left_anti"))

    bridge = (
        papers.select("paper_id", F.explode("names").alias("author_name"))
        .join(D.author_ids_by_name(warehouse.read("stored_authors")), "author_name")
        .select("paper_id", "author_id")
        .distinct()
        .join(warehouse.read("stored_paper_authors"), ["paper_id", "author_id"], "left_anti")
    )
    warehouse.append("stored_paper_authors", _frozen(bridge))

    category_ids = warehouse.read("stored_categories").groupBy("category_name").agg(
        F.min("category_id").alias("category_id")
    )
    facts = _frozen(
        papers.join(category_ids, "category_name", "left").select(*schemas.FACT_COLUMNS)
    )
    warehouse.append("stored_papers", facts)
    return facts


# DuckDB statement of the facts a load appends to the stored warehouse.
STAR_SCHEMA_LOAD_SQL = over_silver_batch(
    r"""
, newcat AS (SELECT DISTINCT Main_Category AS category_name FROM silver
             WHERE Main_Category IS NOT NULL AND Main_Category <> ''
               AND Main_Category NOT IN (SELECT category_name FROM stored_categories)),
cats AS (SELECT category_id, category_name FROM stored_categories
         UNION ALL
         SELECT (SELECT coalesce(max(category_id), 0) FROM stored_categories)
                + row_number() OVER (ORDER BY category_name), category_name FROM newcat),
firsts AS (SELECT * FROM silver
           QUALIFY row_number() OVER (PARTITION BY sha256(Title_Cleaned) ORDER BY ingest_seq) = 1)
SELECT sha256(Title_Cleaned) AS paper_id, Title_Cleaned AS title, Abstract_Cleaned AS abstract,
  CAST(strftime(Publish_Date_Parsed, '%Y%m%d') AS INTEGER) AS publish_date_id,
  CAST((SELECT min(category_id) FROM cats WHERE cats.category_name = firsts.Main_Category) AS BIGINT) AS category_id,
  Title_Word_Count AS title_word_count, Abstract_Word_Count AS abstract_word_count, Author_Count AS author_count
FROM firsts WHERE sha256(Title_Cleaned) NOT IN (SELECT paper_id FROM stored_papers)
"""
)
