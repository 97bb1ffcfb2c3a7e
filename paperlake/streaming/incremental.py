"""Restartable Structured Streaming jobs over landed bronze files and feed pages.

Every job reads a landing folder as a file stream, keeps its progress and operator
state in a checkpoint folder, processes whatever has landed and stops
(``availableNow``). Running it again picks up only files that landed since.

Sinks are replay-safe: each micro-batch writes its output to a folder named after its
batch id, overwriting what an interrupted attempt of the same batch left behind, so a
replayed batch changes nothing. The current result of a job is its newest row per key.

No watermark is used: old publication dates and late landings are valid and must be
counted, so state is kept for every key. State lives in the checkpoint and is spread
over the shuffle partitions of the stateful operators. Unless the session names a
state store, the jobs use the RocksDB store with changelog checkpoints, which keeps
state on executor disk rather than heap, since it grows with every key ever seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlake import schemas
from paperlake.functions import columns as C
from paperlake.operators.silver import dedup_first_title, silver_rows
from paperlake.plans.star_load import load_star_schema
from paperlake.sources import feeds


def _file_stream(spark: SparkSession, schema, landing: str, files_per_batch: int | None):
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def bronze_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bronze Parquet files as a stream, oldest file first.

    By default a run takes every file landed since the last run in one micro-batch;
    ``files_per_batch`` caps the files per micro-batch when a backlog is too large
    for one. Results do not depend on where batches are cut.
    """
    return _file_stream(spark, schemas.RAW_PAPERS, landing, files_per_batch)


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed pages (Parquet files with the feed page schema) as a stream, batched as ``bronze_stream``."""
    return _file_stream(spark, schemas.FEED_PAGES, landing, files_per_batch)


# The state store for keyed state that grows with the data, unless the session names one.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_state_store(spark: SparkSession) -> None:
    """Select the RocksDB state store for the session's streaming queries, where unset.

    A restarted query keeps the store recorded in its checkpoint.
    """
    for key, value in STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _run(spark: SparkSession, query_builder, checkpoint: str, every: str | None) -> StreamingQuery:
    """Process what is there and stop, or with an interval such as ``1 minute`` look for more until stopped.

    Both ways use the same checkpoint, so a job can change from one to the other.
    """
    use_disk_state_store(spark)
    builder = query_builder.option("checkpointLocation", checkpoint)
    if every is not None:
        return builder.trigger(processingTime=every).start()
    query = builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/_batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, table: str, keys: list[str], schema) -> DataFrame:
    """The newest row per key of a table of update batches (empty when nothing ran)."""
    try:
        updates = spark.read.parquet(f"{table}/_batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    cols = [f.name for f in schema.fields if f.name not in keys]
    newest = updates.groupBy(*keys).agg(F.max(F.struct(F.col("_batch"), *cols)).alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in cols]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def run_aggregation(aggregated: DataFrame, checkpoint: str, table: str, every: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a replay-safe batch table."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _run(aggregated.sparkSession, writer, checkpoint, every)


def unique_rows(stream: DataFrame) -> DataFrame:
    """Rows counted once per ``ingest_seq``, even when a copy lands in a later micro-batch."""
    return stream.dropDuplicates(["ingest_seq"])


def category_counts(stream: DataFrame) -> DataFrame:
    """Running rows per landing day and category (exact text; NULL and empty are groups)."""
    return (
        unique_rows(stream)
        .groupBy(F.to_date("landed_at").alias("landing_day"), "Category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


CATEGORY_COUNTS = "landing_day date, Category string, rows bigint"


def first_landings(stream: DataFrame) -> DataFrame:
    """Per ``ingest_seq``, the file that landed it first and the last micro-batch that brought a copy.

    ``stream`` is a file stream as read. Within a micro-batch, files count in landing order.
    """
    landing = F.struct(
        F.current_timestamp().alias("taken"),  # one value for all rows of a micro-batch
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.to_date("landed_at").alias("landing_day"),
        "Category",
    )
    landings = stream.select("ingest_seq", landing.alias("landing"))
    return landings.groupBy("ingest_seq").agg(F.min("landing").alias("first"), F.max("landing.taken").alias("last_taken"))


def run_file_counts(stream: DataFrame, checkpoint: str, table: str, every: str | None = None) -> StreamingQuery:
    """Record what each landed file adds to the rows per landing day and category (see ``counts_after_files``).

    A micro-batch takes many files and still gives each its own update, so a backlog of
    small files costs no more than the same rows in a few large ones.
    """
    record = _batch_writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first.taken") == F.col("last_taken")).select("first.*")
        record(new.groupBy("landing_day", "Category", "file_time", "file").agg(F.count(F.lit(1)).alias("added")), batch_id)

    return _run(stream.sparkSession, first_landings(stream).writeStream.outputMode("update").foreachBatch(write), checkpoint, every)


FILE_COUNTS = "landing_day date, Category string, file_time timestamp, file string, added bigint, _batch int"


def counts_after_files(spark: SparkSession, table: str) -> DataFrame:
    """Running rows per landing day and category after each file that added to them."""
    try:
        added = spark.read.schema(FILE_COUNTS).parquet(f"{table}/_batch_id=*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        added = spark.createDataFrame([], FILE_COUNTS)
    so_far = Window.partitionBy("landing_day", "Category").orderBy("_batch", "file_time", "file")
    return added.select("landing_day", "Category", "file", F.sum("added").over(so_far).alias("rows"))


def first_seen_titles(stream: DataFrame) -> DataFrame:
    """Per paper id, its first silver row by landing time, then ingest_seq, and its sightings."""
    silver = silver_rows(unique_rows(stream)).withColumn("paper_id", C.paper_id(F.col("Title_Cleaned")))
    return silver.groupBy("paper_id").agg(
        F.min(F.struct("landed_at", "ingest_seq", "Title_Cleaned")).alias("first"),
        F.count(F.lit(1)).alias("sightings"),
    ).select(
        "paper_id",
        F.col("first.ingest_seq").alias("ingest_seq"),
        F.col("first.Title_Cleaned").alias("Title_Cleaned"),
        F.col("first.landed_at").alias("first_landed_at"),
        "sightings",
    )


FIRST_SEEN_TITLES = "paper_id string, ingest_seq bigint, Title_Cleaned string, first_landed_at timestamp_ntz, sightings bigint"


def landing_lag(stream: DataFrame) -> DataFrame:
    """Per landing day: rows, and the largest and mean days from publication to landing."""
    silver = silver_rows(unique_rows(stream)).withColumn(
        "lag_days", F.datediff(F.to_date("landed_at"), F.col("Publish_Date_Parsed"))
    )
    return silver.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.count_if(F.col("lag_days") > 365).alias("older_than_year"),
    )


LANDING_LAG = "landing_day date, rows bigint, max_lag_days int, avg_lag_days double, older_than_year bigint"


def new_author_names(stream: DataFrame, stored_authors: DataFrame) -> DataFrame:
    """Names neither stored nor seen before, with their first row and the papers naming them."""
    silver = silver_rows(unique_rows(stream))
    names = silver.select(
        "ingest_seq", "landed_at", F.explode(F.array_distinct(C.trimmed_names(F.col("Authors_Array")))).alias("author_name")
    ).join(stored_authors.select("author_name").distinct(), "author_name", "left_anti")
    return names.groupBy("author_name").agg(
        F.min(F.struct("landed_at", "ingest_seq")).alias("first"), F.count(F.lit(1)).alias("papers")
    ).select(
        "author_name",
        F.col("first.ingest_seq").alias("first_ingest_seq"),
        F.col("first.landed_at").alias("first_landed_at"),
        "papers",
    )


NEW_AUTHOR_NAMES = "author_name string, first_ingest_seq bigint, first_landed_at timestamp_ntz, papers bigint"


def emit_once(updates_table: str, alerts_table: str, key: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch sink that records updates and alerts each key once, in the batch that first shows it.

    Keys already alerted in earlier batches are removed with an anti-join against the
    alert table; alerts of the current batch id are overwritten on replay.
    """
    record = _batch_writer(updates_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written twice, but its state is updated once
        try:
            record(batch, batch_id)
            alert(batch, batch_id)
        finally:
            batch.unpersist()

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch
        try:
            earlier = spark.read.parquet(f"{alerts_table}/_batch_id=*").filter(F.col("_batch") < batch_id)
            fresh = batch.join(earlier.select(key), key, "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        fresh.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{alerts_table}/_batch_id={batch_id}"
        )

    return write


def run_emit_once(
    aggregated: DataFrame, checkpoint: str, updates_table: str, alerts_table: str, key: str, every: str | None = None
) -> StreamingQuery:
    return _run(
        aggregated.sparkSession,
        aggregated.writeStream.outputMode("update").foreachBatch(emit_once(updates_table, alerts_table, key)),
        checkpoint,
        every,
    )


def refresh_warehouse(stream: DataFrame, warehouse, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Load each micro-batch of landed bronze files into the warehouse, dimensions before facts.

    Within a batch, titles are deduplicated per landed file; a paper's fact comes from
    its first silver row by landing time, then ``ingest_seq``. Files are taken oldest
    first, so a paper already stored by an earlier batch is never replaced.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        silver = silver_rows(dedup_first_title(batch, within=("source_file",)))
        load_star_schema(silver, warehouse, order=("landed_at", "ingest_seq"))

    return _run(stream.sparkSession, stream.writeStream.foreachBatch(load), checkpoint, every)


def ingest_feed_pages(
    stream: DataFrame, out_dir: str, checkpoint: str, target: int = 2000, every: str | None = None
) -> StreamingQuery:
    """Turn landed feed pages into bronze rows per run, exactly as a batch run over all pages would.

    Each micro-batch parses only its new pages and adds them to a parsed-page table kept by
    run. Admission, empty-page ends and first-title choice depend on the whole run, so the
    runs that the batch touches are derived again from all their parsed pages. The new
    version of a run stands beside the older ones under the number of its batch, and readers
    take the newest (see ``newest_runs``). So a run that loses its rows to a late empty page
    is empty afterwards, the result does not depend on arrival order or batch boundaries, and
    a repeated delivery of a page changes nothing.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(name: str, rows: DataFrame, *partitions: str) -> None:
            rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{out_dir}/{name}/_batch_id={batch_id}")

        parsed = feeds.parse_pages(batch)
        write("parsed", parsed, "run_id")
        write("touched", batch.select("run_id").distinct())
        touched = _batches(spark, out_dir, "touched", "run_id bigint").filter(F.col("_batch_id") == batch_id)
        # Parsed pages lie in one folder for each run, and this join reads only the touched ones.
        pages = spark.read.schema(parsed.schema).parquet(f"{out_dir}/parsed").join(touched, "run_id", "left_semi")
        # Status and entries feed three writes; keep them (spilling to disk) for this batch only.
        status = feeds.page_status(pages.dropDuplicates(["fetch_id"]), target).persist()
        entries = feeds.used_entries_of(status).persist()
        try:
            write("bronze", feeds.first_title_per_run(feeds.bronze_from_entries(entries)))
            write("quarantine_pages", feeds.rejected_pages(status))
            rejected = entries.filter(F.col("problem").isNotNull())
            write("quarantine_entries", rejected.select("run_id", "fetch_id", "entry_pos", F.col("problem").alias("reason")))
        finally:
            entries.unpersist()
            status.unpersist()
        # Written last: an interrupted batch leaves the earlier version of its runs in force.
        write("runs", touched.select("run_id"))

    return _run(stream.sparkSession, stream.writeStream.foreachBatch(ingest), checkpoint, every)


def _batches(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, _batch_id bigint").parquet(f"{out_dir}/{name}")


def newest_runs(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """An output of ``ingest_feed_pages`` (``bronze``, ``quarantine_pages`` or ``quarantine_entries``).

    Each run's rows are those of the last batch that touched it; before the first batch there are none.
    """
    try:
        runs = _batches(spark, out_dir, "runs", "run_id bigint")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    newest = runs.groupBy("run_id").agg(F.max("_batch_id").alias("_batch_id"))
    return _batches(spark, out_dir, name, schema).join(newest, ["run_id", "_batch_id"], "left_semi").drop("_batch_id")


INGESTED_BRONZE = (
    "run_id bigint, request_seq int, entry_pos int, Title string, Abstract string, Published_Date string, "
    "Authors string, Category string, PDF_Link string"
)
QUARANTINED_PAGES = "run_id bigint, fetch_id bigint, category string, page_start int, reason string"
QUARANTINED_ENTRIES = "run_id bigint, fetch_id bigint, entry_pos int, reason string"


def ingested_bronze(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bronze rows produced so far by ``ingest_feed_pages``."""
    return newest_runs(spark, out_dir, "bronze", INGESTED_BRONZE)
