"""Job entry points: one function per named job, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed and warehouse tables as
``<table>.parquet`` data sets. Each function reads what it needs, runs the job and
returns its result as a DataFrame. Jobs that write (reports, archives, warehouse loads)
write to a fresh folder under the session's shared checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.operators import communities
from paperlake.operators import dimensions as D
from paperlake.operators import graph as G
from paperlake.operators import sketches as K
from paperlake.operators import text_mining as TM
from paperlake.operators import silver as S
from paperlake.plans import archive as AR
from paperlake.plans import author_reports as A
from paperlake.plans import batch_reports as R
from paperlake.plans import star_load as L
from paperlake.plans import warehouse_care as WC
from paperlake.plans import warehouse_reports as W
from paperlake.plans import feed_reports as FR
from paperlake.plans import models as MD
from paperlake.plans import reconciliation
from paperlake.plans import refresh as RF
from paperlake.sources import csv_files, feeds
from paperlake.sources.tables import fresh_dir, read_table
from paperlake.sources.warehouse import WAREHOUSE_TABLES, ParquetWarehouse


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_papers")


def _batch(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The silver batch, with all its columns unless some are named."""
    return S.silver_batch(_raw(spark, data_dir), columns)


# Bronze and silver


def dedup_first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dedup_first_title(_raw(spark, data_dir))


def bronze_to_silver(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Silver rows; the rows dropped are written to a quarantine folder with the rule they fail."""
    bronze = _raw(spark, data_dir)
    S.bronze_rejects(bronze).write.mode("overwrite").parquet(quarantine_dir or fresh_dir(spark, "bronze-quarantine"))
    return S.bronze_to_silver(bronze)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bronze_rejects(_raw(spark, data_dir))


# Batch reports


def collaboration_index(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Write the yearly collaboration report as one CSV file, and return it as read back."""
    report = R.collaboration_index(_batch(spark, data_dir, "Publish_Year", "Author_Count"))
    path = report_dir or fresh_dir(spark, "collaboration_index")
    csv_files.write_report_csv(report, path)
    return csv_files.read_report_csv(spark, path, report.schema)


def collaboration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.collaboration_by_category(_batch(spark, data_dir, "Main_Category", "Publish_Year", "Author_Count"))


def author_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_count_histogram(_batch(spark, data_dir, "Publish_Year", "Author_Count"))


def text_length_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.text_length_by_category_year(_batch(spark, data_dir, "Main_Category", "Publish_Year", "Title_Word_Count", "Abstract_Word_Count"))


def pdf_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pdf_link_coverage(_batch(spark, data_dir, "Main_Category", "Publish_Year", "PDF_Link"))


def mega_collaboration_papers(spark: SparkSession, data_dir: str, min_authors: int = 100) -> DataFrame:
    return R.mega_collaboration_papers(_batch(spark, data_dir, "ingest_seq", "Title_Cleaned", "Publish_Year", "Main_Category", "Author_Count", "Authors_Array"), min_authors)


def stratified_paper_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    return R.stratified_paper_sample(_batch(spark, data_dir, "ingest_seq", "Main_Category", "Title_Cleaned", "Publish_Year"), fraction, seed)


def cross_listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cross_listed_titles(_raw(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_overlap(_raw(spark, data_dir))


def category_cross_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_cross_listing_trend(_raw(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_landed_files(_raw(spark, data_dir))


def duplicate_title_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_title_forms(S.bronze_to_silver(_raw(spark, data_dir)))


# Warehouse reports


def _wh(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def publication_timeline(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    return W.publication_timeline(_wh(spark, data_dir, "stored_papers"), grain)


def publishing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.publishing_velocity(_wh(spark, data_dir, "stored_papers"))


def velocity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.velocity_anomalies(_wh(spark, data_dir, "stored_papers"))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.category_growth(_wh(spark, data_dir, "stored_papers"), _wh(spark, data_dir, "stored_categories"))


def category_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.category_rank_by_year(_wh(spark, data_dir, "stored_papers"), _wh(spark, data_dir, "stored_categories"))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.category_share_by_year(_wh(spark, data_dir, "stored_papers"), _wh(spark, data_dir, "stored_categories"))


def rolling_year_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rolling_year_papers(_wh(spark, data_dir, "stored_papers"), _wh(spark, data_dir, "stored_categories"))


def quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.quarter_summary(
        _wh(spark, data_dir, "stored_papers"),
        _wh(spark, data_dir, "stored_dates"),
        _wh(spark, data_dir, "stored_categories"),
    )


def warehouse_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.warehouse_papers(
        _wh(spark, data_dir, "stored_papers"),
        _wh(spark, data_dir, "stored_categories"),
        _wh(spark, data_dir, "stored_dates"),
        _wh(spark, data_dir, "stored_paper_authors"),
    )


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.fact_key_conflicts(_wh(spark, data_dir, "stored_papers"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.orphan_references(
        _wh(spark, data_dir, "stored_papers"),
        _wh(spark, data_dir, "stored_paper_authors"),
        _wh(spark, data_dir, "stored_categories"),
        _wh(spark, data_dir, "stored_dates"),
        _wh(spark, data_dir, "stored_authors"),
    )


# Co-authorship network and author analytics


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coauthor_edges(_wh(spark, data_dir, "stored_paper_authors"))


def coauthor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coauthor_degree(_wh(spark, data_dir, "stored_paper_authors"))


def coauthor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coauthor_triangles(_wh(spark, data_dir, "stored_paper_authors"))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coauthor_components(_wh(spark, data_dir, "stored_paper_authors"))


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of authors who mostly publish together."""
    return communities.coauthor_communities(_wh(spark, data_dir, "stored_paper_authors"))


def collaboration_distance(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    return G.collaboration_distance(_wh(spark, data_dir, "stored_paper_authors"), source)


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.author_pagerank(_wh(spark, data_dir, "stored_paper_authors"))


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_profile(
        _wh(spark, data_dir, "stored_authors"),
        _wh(spark, data_dir, "stored_paper_authors"),
        _wh(spark, data_dir, "stored_papers"),
    )


def author_collaboration_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_collaboration_timeline(
        _wh(spark, data_dir, "stored_paper_authors"), _wh(spark, data_dir, "stored_papers")
    )


def new_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_authors_per_year(_wh(spark, data_dir, "stored_paper_authors"), _wh(spark, data_dir, "stored_papers"))


def author_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_category_affinity(
        _wh(spark, data_dir, "stored_paper_authors"),
        _wh(spark, data_dir, "stored_papers"),
        _wh(spark, data_dir, "stored_categories"),
    )


def field_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.field_migration(
        _wh(spark, data_dir, "stored_paper_authors"),
        _wh(spark, data_dir, "stored_papers"),
        _wh(spark, data_dir, "stored_categories"),
    )


def top_active_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return A.top_active_authors(_wh(spark, data_dir, "stored_paper_authors"), _wh(spark, data_dir, "stored_authors"), k)


def top_coauthor_pairs(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return A.top_coauthor_pairs(_wh(spark, data_dir, "stored_paper_authors"), _wh(spark, data_dir, "stored_authors"), k)


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_name_variants(_wh(spark, data_dir, "stored_authors"))


# Star schema


def stored_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> ParquetWarehouse:
    """The stored tables of ``data_dir``, read in place, with what jobs have added under ``root``."""
    stored = {name: _wh(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return ParquetWarehouse(spark, root or fresh_dir(spark, "warehouse"), stored)


def new_categories(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append the batch's new categories to the warehouse; return them."""
    warehouse = stored_warehouse(spark, data_dir, warehouse_dir)
    return L.append_new_members(_batch(spark, data_dir, "Main_Category"), warehouse, "stored_categories")


def new_authors(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append the batch's new author names to the warehouse; return them."""
    warehouse = stored_warehouse(spark, data_dir, warehouse_dir)
    return L.append_new_members(_batch(spark, data_dir, "Authors_Array"), warehouse, "stored_authors")


def new_dates(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append the batch's new publication dates to the warehouse; return them."""
    warehouse = stored_warehouse(spark, data_dir, warehouse_dir)
    return L.append_new_members(_batch(spark, data_dir, "Publish_Date_Parsed"), warehouse, "stored_dates")


def revise_stored_papers(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bring stored papers up to date with the newest landed rows; return the revised ones."""
    return WC.revise_stored_papers(_raw(spark, data_dir), stored_warehouse(spark, data_dir, warehouse_dir))


def warehouse_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Make the warehouse's keys unique and its references resolve; return the repaired papers."""
    warehouse = stored_warehouse(spark, data_dir, warehouse_dir)
    return WC.repair_warehouse(warehouse, quarantine_dir or fresh_dir(spark, "repair-quarantine"))


#: The categories that a rebuild takes, in order of preference.
REBUILT_CATEGORIES = ["cs.AI", "cs.CV", "cs.CL", "cs.LG", "cs.SE"]


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    quarantine_dir: str | None = None,
    categories: list[str] | None = None,
    target: int = 2000,
) -> DataFrame:
    """Build a new warehouse from all landed feed pages; return its papers."""
    warehouse = ParquetWarehouse(spark, warehouse_dir or fresh_dir(spark, "warehouse"))
    quarantine = quarantine_dir or fresh_dir(spark, "rebuild-quarantine")
    return WC.rebuild_warehouse(_pages(spark, data_dir), warehouse, quarantine, categories or REBUILT_CATEGORIES, target)


def category_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.category_resolution(_batch(spark, data_dir, "ingest_seq", "Main_Category"), _wh(spark, data_dir, "stored_categories"))


def fact_papers_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.fact_papers_reference(_batch(spark, data_dir), _wh(spark, data_dir, "stored_categories"))


def paper_author_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.paper_author_bridge(_batch(spark, data_dir, "ingest_seq", "Title_Cleaned", "Authors_Array"), _wh(spark, data_dir, "stored_authors"))


def star_schema_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the landed batch into the warehouse; return the appended facts.

    New rows are written under ``warehouse_dir``; the stored tables of ``data_dir`` stay as they are.
    """
    warehouse = stored_warehouse(spark, data_dir, warehouse_dir)
    return L.load_star_schema(_batch(spark, data_dir), warehouse)


# Feed ingestion


def _pages(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    """Landed feed pages, of the named categories only if some are named."""
    pages = read_table(spark, data_dir, "feed_pages")
    return pages if categories is None else pages.filter(F.col("category").isin(categories))


def atom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.atom_entries(_pages(spark, data_dir))


def feed_page_admission(spark: SparkSession, data_dir: str, target: int = 2000) -> DataFrame:
    return feeds.feed_page_admission(_pages(spark, data_dir), target)


def rejected_feed_entries(spark: SparkSession, data_dir: str, policy: str = "entry") -> DataFrame:
    return feeds.rejected_entries(feeds.used_entries(_pages(spark, data_dir)), policy)


def feed_page_health(spark: SparkSession, data_dir: str, target: int = 2000) -> DataFrame:
    return FR.feed_page_health(_pages(spark, data_dir), target)


def layer_reconciliation(spark: SparkSession, data_dir: str, target: int = 2000) -> DataFrame:
    """Where papers get lost or multiplied between feed pages and warehouse."""
    return reconciliation.layer_reconciliation(
        _pages(spark, data_dir), _raw(spark, data_dir), _wh(spark, data_dir, "stored_papers"), target
    )


def ingest_summary(spark: SparkSession, data_dir: str, target: int = 2000) -> DataFrame:
    return FR.ingest_summary(_pages(spark, data_dir), target)


def feed_to_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: int = 2000,
    categories: list[str] | None = None,
) -> DataFrame:
    """Write bronze CSV per run, quarantine and counts; return the bronze rows."""
    return FR.harvest_to_bronze(_pages(spark, data_dir, categories), out_dir or fresh_dir(spark, "harvest"), target)


# Sketches, archive, round trip and term trends


def approx_distinct_authors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_authors_by_year(_batch(spark, data_dir, "Publish_Year", "Authors_Array"))


def approx_abstract_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_abstract_length_quantiles(_batch(spark, data_dir, "Main_Category", "Abstract_Word_Count"))


def approx_heavy_authors(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    return K.approx_heavy_authors(_batch(spark, data_dir, "Publish_Year", "Authors_Array"), phi)


def silver_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Replace the silver archive with the batch, then read it back."""
    path = archive_dir or fresh_dir(spark, "silver_archive")
    AR.write_silver_archive(_batch(spark, data_dir), path)
    return AR.read_silver_archive(spark, path)


def bronze_roundtrip(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Write the landed bronze rows as CSV and read them back."""
    bronze = _raw(spark, data_dir).select(*schemas.BRONZE_COLUMNS)
    return AR.bronze_roundtrip(bronze, csv_dir or fresh_dir(spark, "bronze_csv"))


def trending_title_terms(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 25) -> DataFrame:
    return TM.trending_title_terms(_batch(spark, data_dir, "Publish_Year", "Title_Cleaned"), year, k)


def paper_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return TM.paper_keywords(_batch(spark, data_dir, "ingest_seq", "Title_Cleaned", "Abstract_Cleaned"), k)


def near_duplicate_abstracts(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    return TM.near_duplicate_abstracts(_batch(spark, data_dir, "ingest_seq", "Title_Cleaned", "Abstract_Cleaned"), threshold)


# Models


def category_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the category classifier, save it with its held-out accuracy, return held-out labels."""
    predictions, _ = MD.train_category_classifier(_batch(spark, data_dir, "ingest_seq", "Main_Category", "Title_Cleaned", "Abstract_Cleaned"), model_dir or fresh_dir(spark, "category_model"))
    return predictions


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    mixtures, _ = MD.topic_clusters(_batch(spark, data_dir, "ingest_seq", "Title_Cleaned", "Abstract_Cleaned"), k)
    return mixtures


def paper_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    return MD.paper_volume_forecast(_wh(spark, data_dir, "stored_papers"), _wh(spark, data_dir, "stored_categories"), horizon)


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_disambiguation(
        _wh(spark, data_dir, "stored_authors"),
        _wh(spark, data_dir, "stored_paper_authors"),
        _wh(spark, data_dir, "stored_papers"),
    )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: int = 2000,
    categories: list[str] | None = None,
) -> DataFrame:
    """Run the harvests of the landed feed pages end to end, on top of the stored warehouse."""
    root = out_dir or fresh_dir(spark, "weekly_refresh")
    warehouse = stored_warehouse(spark, data_dir, f"{root}/warehouse")
    return RF.weekly_refresh(_pages(spark, data_dir, categories), warehouse, root, target)
