"""Writing an intermediate result to the cluster's shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paperlake.sources.tables import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table of its own in the shared folder.

    This cuts the lineage, so costly steps run once and a lost executor costs only the
    reading task. It also turns both inputs of a later join into plain shuffles, which
    adaptive execution can split where one key holds many rows.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
