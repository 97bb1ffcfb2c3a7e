"""Bronze CSV files and report CSV files.

Bronze CSV keeps every value of a bronze row: quotes are doubled, fields holding commas,
quotes or line breaks are quoted, and outer spaces are kept. NULL and the empty string
are both written as an empty field and read back as NULL. Reading uses an explicit
schema and multi-line records; a UTF-8 byte-order mark at the start of a file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlake import schemas

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_bronze_csv(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with the bronze columns of ``df`` as CSV part files.

    Writes nothing and returns False for an empty batch, so a stale earlier batch is
    never mistaken for a new one by an empty write.
    """
    bronze = df.select(*schemas.BRONZE_COLUMNS)
    if bronze.isEmpty():
        return False
    bronze.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return True


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze CSV files with the bronze schema; each file's header is checked."""
    return spark.read.schema(schemas.BRONZE_CSV).options(**_READ_OPTIONS).csv(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file and a header, keeping the frame's row order.

    Only for small aggregated reports: the rows are gathered into a single writer task.
    """
    df.coalesce(1).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
