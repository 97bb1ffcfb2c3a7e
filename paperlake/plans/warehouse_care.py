"""Revising, repairing and rebuilding a stored warehouse.

These jobs replace tables instead of adding to them. They write the new tables aside and
publish them together, so readers see the old warehouse or the new one, never a mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.functions import columns as C
from paperlake.operators import dimensions as D
from paperlake.operators.silver import SILVER_ALL_ROWS_SQL, rejection_reason, silver_rows
from paperlake.plans.star_load import append_new_members, load_star_schema
from paperlake.sources import feeds
from paperlake.sources.tables import fresh_dir, written
from paperlake.sources.warehouse import WAREHOUSE_TABLES, ParquetWarehouse

KEYS = {
    "stored_categories": ["category_id"],
    "stored_authors": ["author_id"],
    "stored_dates": ["date_id"],
    "stored_papers": ["paper_id"],
    "stored_paper_authors": ["paper_id", "author_id"],
}


def _names(authors: Column) -> Column:
    """Distinct author names of a silver row, in byte order."""
    return F.sort_array(F.array_distinct(C.trimmed_names(authors)))


# Revision


def landed_versions(bronze: DataFrame) -> DataFrame:
    """The newest landed version of each paper, by day of harvest, then landing, then row.

    Rows with an empty abstract or without any author name are passed over, since they would
    only take something away.
    """
    day = F.try_to_date(F.nullif(F.regexp_extract("source_file", r"landing/(\d{4}-\d{2}-\d{2})", 1), F.lit("")), "yyyy-MM-dd")
    silver = silver_rows(bronze).withColumn("authors", _names(F.col("Authors_Array")))
    usable = silver.filter((F.col("Abstract_Cleaned") != "") & (F.size("authors") > 0))
    order = (day.alias("day"), "landed_at", "ingest_seq")
    version = F.struct(
        *order,
        F.col("Abstract_Cleaned").alias("abstract"),
        C.date_key(F.col("Publish_Date_Parsed")).cast("int").alias("publish_date_id"),
        "authors",
        F.col("Abstract_Word_Count").alias("abstract_word_count"),
        F.col("Author_Count").alias("author_count"),
        "Publish_Date_Parsed",
    )
    newest = usable.groupBy(C.paper_id(F.col("Title_Cleaned")).alias("paper_id")).agg(F.max(version).alias("v"))
    return newest.select("paper_id", "v.*").drop("day", "landed_at", "ingest_seq")


def find_revisions(bronze: DataFrame, warehouse) -> DataFrame:
    """Landed versions of stored papers that differ from what is stored, with the ``changed`` fields."""
    stored = warehouse.read("stored_papers").groupBy("paper_id").agg(
        F.min("abstract").alias("least_abstract"),
        F.max("abstract").alias("greatest_abstract"),
        F.min("publish_date_id").alias("first_date"),
        F.max("publish_date_id").alias("last_date"),
    )
    versions = written(landed_versions(bronze).join(stored, "paper_id"), "versions")
    linked = (
        warehouse.read("stored_paper_authors")
        .join(versions.select("paper_id"), "paper_id", "left_semi")
        .join(warehouse.read("stored_authors"), "author_id")
        .groupBy("paper_id")
        .agg(F.sort_array(F.collect_set("author_name")).alias("linked"))
    )
    differs = {
        "abstract": (F.col("least_abstract") != F.col("abstract")) | (F.col("greatest_abstract") != F.col("abstract")),
        "publish_date_id": (F.col("first_date") != F.col("publish_date_id")) | (F.col("last_date") != F.col("publish_date_id")),
        "authors": ~F.col("authors").eqNullSafe(F.col("linked")),
    }
    changed = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in differs.items())))
    found = versions.join(linked, "paper_id", "left").withColumn("changed", changed)
    return found.filter(F.size("changed") > 0).drop("linked", "least_abstract", "greatest_abstract", "first_date", "last_date")


def revise_stored_papers(bronze: DataFrame, warehouse) -> DataFrame:
    """Replace stored abstracts, dates and authors by those of the newest landed version.

    Returns one row per revised paper, as it is now, with the fields that ``changed``. New
    authors and dates are added first; then all stored rows of a revised paper take its
    values, and it is linked to exactly its new authors. Ids, titles and categories stay. A
    second run finds nothing to revise.
    """
    revised = written(find_revisions(bronze, warehouse), "revisions")
    result = revised.select("paper_id", "abstract", "publish_date_id", "authors", "changed")
    if revised.isEmpty():
        return result
    members = revised.select(F.col("authors").alias("Authors_Array"), "Publish_Date_Parsed")
    for table in ("stored_authors", "stored_dates"):
        append_new_members(members, warehouse, table)

    new = revised.select("paper_id", *(F.col(c).alias(f"new_{c}") for c in REVISED_COLUMNS))
    papers = warehouse.read("stored_papers").join(new, "paper_id", "left").select(
        *(F.coalesce(f"new_{c}", c).alias(c) if c in REVISED_COLUMNS else F.col(c) for c in schemas.FACT_COLUMNS)
    )
    links = (
        revised.select("paper_id", F.explode("authors").alias("author_name"))
        .join(D.author_ids_by_name(warehouse.read("stored_authors")), "author_name")
        .select("paper_id", "author_id")
    )
    kept = warehouse.read("stored_paper_authors").join(revised.select("paper_id"), "paper_id", "left_anti")
    tables = {"stored_papers": papers, "stored_paper_authors": kept.unionByName(links)}
    warehouse.publish(warehouse.stage(tables), list(tables))
    return result


# DuckDB statement of the revised papers.
REVISE_STORED_PAPERS_SQL = rf"""
WITH silver AS (
  SELECT *, list_sort(list_distinct(list_filter(list_transform(Authors_Array, lambda x: trim(x, ' ')), lambda x: x <> ''))) AS names,
    CAST(try_strptime(regexp_extract(source_file, 'landing/(\d{{4}}-\d{{2}}-\d{{2}})', 1), '%Y-%m-%d') AS DATE) AS harvest_day
  FROM ({SILVER_ALL_ROWS_SQL})),
versions AS (
  SELECT sha256(Title_Cleaned) AS paper_id, Abstract_Cleaned AS abstract,
    CAST(strftime(Publish_Date_Parsed, '%Y%m%d') AS INTEGER) AS publish_date_id, names AS authors
  FROM silver WHERE Abstract_Cleaned <> '' AND len(names) > 0
  QUALIFY row_number() OVER (PARTITION BY Title_Cleaned ORDER BY harvest_day DESC NULLS LAST, landed_at DESC, ingest_seq DESC) = 1),
linked AS (
  SELECT paper_id, list_sort(list(DISTINCT author_name)) AS names
  FROM stored_paper_authors JOIN stored_authors USING (author_id) GROUP BY paper_id),
compared AS (
  SELECT v.paper_id, v.abstract, v.publish_date_id, v.authors, list_filter([
      CASE WHEN bool_or(p.abstract <> v.abstract) THEN 'abstract' END,
      CASE WHEN bool_or(p.publish_date_id <> v.publish_date_id) THEN 'publish_date_id' END,
      CASE WHEN any_value(l.names) IS DISTINCT FROM v.authors THEN 'authors' END], lambda x: x IS NOT NULL) AS changed
  FROM versions v JOIN stored_papers p USING (paper_id) LEFT JOIN linked l USING (paper_id)
  GROUP BY v.paper_id, v.abstract, v.publish_date_id, v.authors)
SELECT paper_id, abstract, publish_date_id, authors, changed FROM compared WHERE len(changed) > 0
"""

REVISED_COLUMNS = ("abstract", "publish_date_id", "abstract_word_count", "author_count")


# Checks


def warehouse_faults(warehouse) -> dict[str, int]:
    """How many keys repeat in each table and how many references lead nowhere; empty if all is well.

    A date id that is no real date has no row in the time dimension, and is no fault.
    """
    tables = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    papers, links = tables["stored_papers"], tables["stored_paper_authors"]
    found = {f"repeated keys in {name}": tables[name].groupBy(*key).count().filter("count > 1") for name, key in KEYS.items()}
    found |= {
        "repeated author names": tables["stored_authors"].groupBy("author_name").count().filter("count > 1"),
        "links without a paper": links.join(papers, "paper_id", "left_anti"),
        "links without an author": links.join(tables["stored_authors"], "author_id", "left_anti"),
        "papers with an unknown category": papers.filter("category_id is not null").join(tables["stored_categories"], "category_id", "left_anti"),
        "papers with an unknown date": _missing_dates(papers, tables["stored_dates"]),
    }
    counts = {name: rows.count() for name, rows in found.items()}
    return {name: n for name, n in counts.items() if n}


def _missing_dates(papers: DataFrame, dates: DataFrame) -> DataFrame:
    """Real dates that papers use and the time dimension lacks, as ``Publish_Date_Parsed``."""
    days = papers.select(F.col("publish_date_id").alias("date_id")).distinct().join(dates, "date_id", "left_anti")
    day = F.try_to_date(F.lpad(F.col("date_id").cast("string"), 8, "0"), "yyyyMMdd")
    return days.select(day.alias("Publish_Date_Parsed")).filter("Publish_Date_Parsed is not null")


def publish_checked(warehouse, staged) -> None:
    """Publish a staged warehouse if its keys are unique and its references resolve; else fail and change nothing."""
    if faults := warehouse_faults(staged):
        raise ValueError(f"the new warehouse was not published: {faults}")
    warehouse.publish(staged, list(WAREHOUSE_TABLES))


# Repair


def _removed(rows: DataFrame, kept: DataFrame, reason: Column | str) -> DataFrame:
    """Rows that are gone, each once with its number of ``copies`` and a ``reason``."""
    columns = rows.columns
    before = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    after = kept.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("left"))
    same = [before[c].eqNullSafe(after[c]) for c in columns]
    gone = before.join(after, same, "left").select(*(before[c] for c in columns), (F.col("copies") - F.coalesce("left", F.lit(0))).alias("copies"))
    return gone.filter("copies > 0").withColumn("reason", F.lit(reason) if isinstance(reason, str) else reason)


def repair_warehouse(warehouse, quarantine_dir: str) -> DataFrame:
    """Make all keys of the warehouse unique and all references resolve.

    Returns the repaired papers, each with its ``author_ids``. A paper keeps its earliest
    date and one row with it. Authors stored several times under exactly one name become the
    one with the smallest id. Links that lead nowhere and unknown categories go, and the time
    dimension gets the dates that papers use. Rows that are removed are written to
    ``quarantine_dir``, one folder for each table, with a reason. The new tables are checked
    before they replace the old ones. Repairing a repaired warehouse changes nothing.
    """
    old = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    categories = old["stored_categories"].groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    authors = written(D.author_ids_by_name(old["stored_authors"]).select("author_id", "author_name"), "authors")
    others = [c for c in schemas.FACT_COLUMNS if c not in ("paper_id", "publish_date_id")]
    first = old["stored_papers"].groupBy("paper_id").agg(F.min(F.struct("publish_date_id", *others)).alias("f"))
    chosen = written(first.select("paper_id", "f.*").select(*schemas.FACT_COLUMNS), "papers")
    known = categories.select(F.col("category_id").alias("known_id"))
    papers = chosen.join(known, F.col("category_id") == F.col("known_id"), "left").select(
        *(F.col("known_id").alias(c) if c == "category_id" else F.col(c) for c in schemas.FACT_COLUMNS)
    )
    same_name = old["stored_authors"].join(authors.withColumnRenamed("author_id", "kept_id"), "author_name")
    kept_ids = same_name.select("author_id", "kept_id").distinct()
    traced = written(
        old["stored_paper_authors"]
        .join(kept_ids, "author_id", "left")
        .join(chosen.select("paper_id", F.lit(True).alias("has_paper")), "paper_id", "left"),
        "links",
    )
    links = traced.filter("has_paper and kept_id is not null").select("paper_id", F.col("kept_id").alias("author_id")).distinct()
    days = [c for c in schemas.STORED_DATES.names if c != "date_id"]
    stored_days = old["stored_dates"].groupBy("date_id").agg(F.min(F.struct(*days)).alias("d")).select("date_id", "d.*")
    dates = stored_days.unionByName(D.new_dates(_missing_dates(papers, stored_days), stored_days))

    why = (
        F.when(F.col("has_paper").isNull(), "no such paper")
        .when(F.col("kept_id").isNull(), "no such author")
        .when(F.col("kept_id") != F.col("author_id"), "author stored under another id")
    )
    lost = traced.withColumn("reason", why)
    quarantined = {
        "stored_papers": _removed(old["stored_papers"], chosen, "paper stored more than once"),
        "stored_authors": _removed(old["stored_authors"], authors, "author stored under another id"),
        "stored_dates": _removed(old["stored_dates"], dates, "date stored more than once"),
        "stored_categories": _removed(old["stored_categories"], categories, "category stored more than once"),
        "stored_paper_authors": lost.groupBy("paper_id", "author_id", "reason")
        .agg((F.count(F.lit(1)) - F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("copies"))
        .filter("copies > 0")
        .select("paper_id", "author_id", "copies", F.coalesce("reason", F.lit("link stored more than once")).alias("reason")),
    }
    for name, rows in quarantined.items():
        rows.write.parquet(f"{quarantine_dir}/{name}")

    new = dict(zip(WAREHOUSE_TABLES, (categories, authors, dates, papers, links), strict=True))
    staged = warehouse.stage(new)
    publish_checked(warehouse, staged)
    of_paper = staged.read("stored_paper_authors").groupBy("paper_id").agg(F.sort_array(F.collect_list("author_id")).alias("author_ids"))
    return staged.read("stored_papers").join(of_paper, "paper_id", "left").select(
        *schemas.FACT_COLUMNS, F.coalesce("author_ids", F.array().cast("array<bigint>")).alias("author_ids")
    )


# DuckDB statement of the repaired papers, without the columns that may come from any one row.
REPAIRED_PAPERS_SQL = """
WITH ids AS (SELECT author_id, min(author_id) OVER (PARTITION BY author_name) AS kept_id FROM stored_authors),
links AS (SELECT paper_id, list_sort(list(DISTINCT kept_id)) AS author_ids
          FROM stored_paper_authors JOIN ids USING (author_id) GROUP BY paper_id)
SELECT paper_id, min(publish_date_id) AS publish_date_id, coalesce(any_value(author_ids), []) AS author_ids
FROM stored_papers LEFT JOIN links USING (paper_id) GROUP BY paper_id
"""


# Rebuild


def _null_if_empty(rows: DataFrame) -> DataFrame:
    """Bronze values as reading them from their CSV files gives them: empty ones are NULL."""
    return rows.select(*(F.nullif(c, F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in rows.dtypes))


def rebuild_warehouse(pages: DataFrame, warehouse, quarantine_dir: str, categories: list[str], target: int = 2000) -> DataFrame:
    """Fill a new warehouse from all landed feed pages of ``categories``, and return its papers with their authors.

    A paper's row comes from the newest run that returned it, then from the category that is
    listed first, then from the earliest place in the run. Rejected pages, entries and rows
    are written to ``quarantine_dir`` with a reason. The warehouse is built aside and
    published when it is complete and its keys and references hold. If no paper is left,
    nothing is published and no row returned.
    """
    spark = pages.sparkSession
    newest = pages.groupBy("run_id").agg(F.max("fetched_at").alias("run_at"))
    status = feeds.page_status(written(feeds.parse_pages(pages.filter(F.col("category").isin(categories))), "pages"), target)
    entries = written(feeds.used_entries_of(status), "entries")
    bronze = written(_null_if_empty(feeds.bronze_from_entries(entries)), "bronze")
    reason = rejection_reason()
    rejects = {
        "pages": feeds.rejected_pages(status),
        "entries": feeds.rejected_entries(entries),
        "rows": bronze.withColumn("reason", reason).filter("reason is not null").select("fetch_id", "entry_pos", "reason"),
    }
    for name, rows in rejects.items():
        rows.write.parquet(f"{quarantine_dir}/{name}")

    listed = F.array_position(F.array(*map(F.lit, categories)), F.col("Category"))
    silver = silver_rows(bronze).join(newest, "run_id")
    earliest = (-c for c in (listed, F.col("request_seq"), F.col("fetch_id"), F.col("entry_pos")))
    rank = F.struct("run_at", "run_id", *(c.alias(f"place{i}") for i, c in enumerate(earliest)))
    fields = [c for c in schemas.SILVER_COLUMNS if c not in ("ingest_seq", "Title_Cleaned")]
    best = silver.groupBy("Title_Cleaned").agg(F.max(F.struct(rank.alias("rank"), *fields)).alias("r"))
    chosen = written(best.select("Title_Cleaned", *(f"r.{c}" for c in fields)), "silver")
    staged = ParquetWarehouse(spark, fresh_dir(spark, "rebuilt-warehouse"))
    if chosen.isEmpty():
        return _with_names(staged)
    load_star_schema(chosen, staged, order=("Title",))  # each paper has one row by now
    publish_checked(warehouse, staged)
    return _with_names(staged)


def _with_names(warehouse) -> DataFrame:
    """The warehouse's papers with category and author names."""
    names = (
        warehouse.read("stored_paper_authors")
        .join(warehouse.read("stored_authors"), "author_id")
        .groupBy("paper_id")
        .agg(F.sort_array(F.collect_list("author_name")).alias("authors"))
    )
    papers = warehouse.read("stored_papers").join(warehouse.read("stored_categories"), "category_id", "left")
    return papers.join(names, "paper_id", "left").select(
        *(F.col("category_name") if c == "category_id" else F.col(c) for c in schemas.FACT_COLUMNS),
        F.coalesce("authors", F.array().cast("array<string>")).alias("authors"),
    )
