"""The weekly refresh: landed feed pages to bronze, silver, warehouse, report and archive.

One harvest is parsed once for all its runs. Each run's bronze rows are published as
CSV and read back from that CSV (the hand-over point between ingestion and loading).
All runs are made into silver and loaded into the warehouse in one pass, however many
there are; a paper found by several runs is stored as the earliest of them has it. A run
with no bronze rows adds nothing. The yearly collaboration report and the silver archive
describe the latest run that has rows, and stay as they were if none has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.functions import columns as C
from paperlake.operators.silver import dedup_first_title, silver_rows
from paperlake.plans.archive import write_silver_archive
from paperlake.plans.batch_reports import collaboration_index
from paperlake.plans.feed_reports import harvest_to_bronze
from paperlake.plans.star_load import load_star_schema
from paperlake.sources.csv_files import read_bronze_csv, write_report_csv
from paperlake.sources.tables import shared_dir


def weekly_refresh(pages: DataFrame, warehouse, out_dir: str, target: int = 2000) -> DataFrame:
    """Load every harvest run of ``pages``, earlier runs first; return one summary row per run."""
    spark = pages.sparkSession
    harvest_to_bronze(pages, f"{out_dir}/harvest", target)
    summary = spark.read.parquet(f"{out_dir}/harvest/counts").withColumnRenamed("rows", "bronze_rows")
    latest = summary.filter("bronze_rows > 0").agg(F.max("run_id")).first()[0]
    if latest is None:
        summary = summary.withColumns({"silver_rows": F.lit(0), "new_papers": F.lit(0)})
    else:
        bronze = read_bronze_csv(spark, f"{out_dir}/harvest/bronze").withColumns(
            {"run_id": F.col("run_id").cast("bigint"), "source_file": F.concat(F.lit("run_id="), "run_id")}
        )
        shared_dir(spark)
        silver = silver_rows(dedup_first_title(bronze, within=("run_id",))).checkpoint(eager=True)
        facts = load_star_schema(silver, warehouse, order=("run_id", "ingest_seq"))
        of_latest = silver.filter(F.col("run_id") == latest).select(*schemas.SILVER_COLUMNS)
        write_report_csv(collaboration_index(of_latest), f"{out_dir}/report/collaboration_index")
        write_silver_archive(of_latest, f"{out_dir}/archive")
        found_by = silver.groupBy(C.paper_id(F.col("Title_Cleaned")).alias("paper_id")).agg(F.min("run_id").alias("run_id"))
        new = facts.join(found_by, "paper_id").groupBy("run_id").agg(F.count(F.lit(1)).alias("new_papers"))
        rows = silver.groupBy("run_id").agg(F.count(F.lit(1)).alias("silver_rows"))
        summary = summary.join(rows, "run_id", "left").join(new, "run_id", "left")
    return summary.select(
        "run_id",
        "bronze_rows",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("new_papers", F.lit(0)).cast("bigint").alias("new_papers"),
        F.when(F.col("bronze_rows") > 0, "loaded").otherwise("empty").alias("status"),
    )
