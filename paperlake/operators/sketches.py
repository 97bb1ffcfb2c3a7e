"""Approximate and bounded-memory summaries of a silver batch.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate percentile
sketch; both merge partial sketches map-side, so memory per group is fixed whatever
the group size. Heavy hitters are exact counts from a spill-capable hash aggregation,
which satisfies the error bounds trivially and holds at most one counter per name per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import columns as C


def author_slots(silver: DataFrame) -> DataFrame:
    """One row per author slot: trimmed, non-empty names of every silver row."""
    return silver.select("Publish_Year", F.explode(C.trimmed_names(F.col("Authors_Array"))).alias("author_name"))


def approx_distinct_authors_by_year(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct author names per publication year (HyperLogLog++)."""
    return author_slots(silver).groupBy("Publish_Year").agg(
        F.approx_count_distinct("author_name", relative_error).alias("approx_authors")
    )


def approx_abstract_length_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of abstract words per category, within 1/accuracy in rank."""
    q = F.percentile_approx("Abstract_Word_Count", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("Main_Category")
        .agg(F.count(F.lit(1)).alias("papers"), q.alias("q"))
        .select(
            "Main_Category",
            "papers",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_authors(silver: DataFrame, phi: float = 0.001) -> DataFrame:
    """Author names holding more than ``phi`` of all author slots, with their slot counts."""
    slots = author_slots(silver)
    counts = slots.groupBy("author_name").agg(F.count(F.lit(1)).alias("approx_slots"))
    total = slots.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_slots") > F.lit(phi) * total)
