"""Tracing papers through the layers, from landed feed pages to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import columns as C
from paperlake.sources import feeds

LAYERS = ("feed", "bronze", "silver", "warehouse")
COUNTS = ("feed_entries", "bronze_rows", "silver_rows", "warehouse_rows")


def layer_reconciliation(pages: DataFrame, bronze: DataFrame, papers: DataFrame, target: int = 2000) -> DataFrame:
    """How often each paper occurs in each layer, and the furthest layer that it reached.

    Papers are told apart by the id of their cleaned title; rows without a title belong to
    none. Feed entries count if they can become bronze rows, and bronze rows once for each
    ``ingest_seq``. So each count column adds up to the titled rows of its layer. Only ids and
    flags are shuffled, not texts.
    """
    title_id = C.paper_id(C.clean_text(F.col("Title"))).alias("paper_id")
    entries = feeds.bronze_from_entries(feeds.used_entries(pages, target)).filter("Title is not null")
    valid = F.col("Abstract").isNotNull() & C.parse_publish_date(F.col("Published_Date")).isNotNull()
    rows = bronze.filter("Title is not null").select("ingest_seq", title_id, F.coalesce(valid, F.lit(False)).cast("int").alias("valid"))
    rows = rows.dropDuplicates(["ingest_seq"])
    found = {
        "feed_entries": entries.select(title_id, F.lit(1).alias("feed_entries")),
        "bronze_rows": rows.select("paper_id", F.lit(1).alias("bronze_rows"), F.col("valid").alias("silver_rows")),
        "warehouse_rows": papers.select("paper_id", F.lit(1).alias("warehouse_rows")),
    }
    together, *others = found.values()
    for layer in others:
        together = together.unionByName(layer, allowMissingColumns=True)
    counts = together.groupBy("paper_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))
    last = F.coalesce(*(F.when(F.col(c) > 0, name) for c, name in reversed(list(zip(COUNTS, LAYERS, strict=True)))))
    return counts.withColumn("last_layer", last)
