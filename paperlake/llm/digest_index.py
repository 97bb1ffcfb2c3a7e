"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest. A new batch is
reduced to one row per digest, anti-joined with the index by sort-merge (the index side
is read in place, without a shuffle) and its new digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.staging import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: F.Column) -> F.Column:
    """``text`` with every run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


class DigestIndex:
    """A digest index stored at ``path``, a folder that all executors share.

    ``id_type`` is the Spark type of the ids and ``buckets`` the number of buckets; both
    are fixed when the index is first made, and an existing index must be opened with the
    same values. Replaying a batch finds its own digests and changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        """Forget the session's name for the index; its files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")

    def admit(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and within itself, and append what is new.

        Returns one row per input row: ``id``, ``keep_id`` (the row that stays for this
        text: an earlier batch's, else the smallest id of this batch), ``group_size``
        (rows of this batch with this text), ``kept`` and ``digest``.

        Texts equal after white-space normalisation are equal; NULL counts as empty. Rows
        repeated under one id and text are all reported with the same decision. A NULL id
        never wins against another id; if all ids of a text are NULL, those rows are kept
        with a NULL ``keep_id``. Other columns of ``docs``, whatever their names, are not read.
        """
        rows = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
        groups = saved(
            rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size")),
            "digest-groups",
        )
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (
            new.select("digest", F.col("first_id").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .sortWithinPartitions("digest")
            .write.insertInto(self.table)
        )
        verdicts = saved(
            groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size"), "digest-verdicts"
        )
        return rows.join(verdicts, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )
