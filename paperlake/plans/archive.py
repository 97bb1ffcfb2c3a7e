"""The silver archive and the bronze CSV round trip.

The archive is a Parquet data set partitioned by publication year, then category, so
a reader asking for one year or one category opens only those folders. Rows are
rebalanced by the partition keys before writing: adaptive execution then splits a
crowded (year, category) into several similar-sized files instead of one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake import schemas
from paperlake.sources import csv_files

ARCHIVE_KEYS = ["Publish_Year", "Main_Category"]
MAX_RECORDS_PER_FILE = 1_000_000


def write_silver_archive(silver: DataFrame, path: str) -> None:
    """Replace the archive at ``path`` with the silver rows, partitioned by year, then category."""
    (
        silver.select(*schemas.SILVER_COLUMNS)
        .hint("rebalance", *ARCHIVE_KEYS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*ARCHIVE_KEYS)
        .parquet(path)
    )


def read_silver_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with the silver schema, in silver column order.

    NULL and empty categories share one partition folder and both read back as NULL.
    """
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)


def bronze_roundtrip(bronze: DataFrame, path: str) -> DataFrame:
    """Write bronze rows as CSV with a header to ``path`` and read them back with the bronze schema."""
    spark = bronze.sparkSession
    written = csv_files.write_bronze_csv(bronze, path)
    if not written:
        return spark.createDataFrame([], schemas.BRONZE_CSV)
    return csv_files.read_bronze_csv(spark, path)


def empty_as_null(df: DataFrame) -> DataFrame:
    """Strings equal to '' become NULL, as a CSV round trip makes them."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )
