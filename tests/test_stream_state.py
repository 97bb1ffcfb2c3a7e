import glob
import os
from datetime import datetime

from paperlake import schemas
from paperlake.sources.tables import fresh_dir
from paperlake.sources.warehouse import ParquetWarehouse
from paperlake.streaming import incremental as I

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_stream_state_is_kept_in_rocksdb(spark, odd_dir):
    session = spark.newSession()
    base = fresh_dir(session, "state-store-test")
    landing = f"{base}/landing"
    session.read.parquet(os.path.join(odd_dir, "raw_papers.parquet")).write.parquet(landing)
    I.run_aggregation(I.category_counts(I.bronze_stream(session, landing)), f"{base}/checkpoint", f"{base}/counts")
    assert session.conf.get(PROVIDER) == I.STATE_STORE_DEFAULTS[PROVIDER]
    local = base.removeprefix("file:")
    assert glob.glob(f"{local}/checkpoint/state/**/*.changelog", recursive=True)
    schema = session.createDataFrame([], I.CATEGORY_COUNTS).schema
    counts = I.latest_rows(session, f"{base}/counts", ["landing_day", "Category"], schema)
    distinct_rows = session.read.parquet(landing).dropDuplicates(["ingest_seq"]).count()
    assert counts.groupBy().sum("rows").first()[0] == distinct_rows


def test_a_chosen_state_store_is_kept(spark):
    session = spark.newSession()
    session.conf.set(PROVIDER, IN_MEMORY)
    I.use_disk_state_store(session)
    assert session.conf.get(PROVIDER) == IN_MEMORY


def test_refresh_goes_on_after_a_stop_and_survives_a_replay(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "raw_papers.parquet"))
    base = fresh_dir(spark, "refresh-test").removeprefix("file:")
    parts = [rows.filter(f"ingest_seq % 3 = {i}") for i in range(3)]
    warehouse = ParquetWarehouse(spark, f"{base}/warehouse")

    def refresh(every=None):
        return I.refresh_warehouse(I.bronze_stream(spark, f"{base}/landing"), warehouse, f"{base}/checkpoint", every)

    def stored():
        return {r.paper_id for r in warehouse.read("stored_papers").collect()}

    parts[0].write.parquet(f"{base}/landing")
    refresh()
    first = stored()
    running = refresh(every="1 second")
    parts[1].write.mode("append").parquet(f"{base}/landing")
    running.processAllAvailable()
    second = stored()
    parts[2].write.mode("append").parquet(f"{base}/landing")
    running.processAllAvailable()
    running.stop()
    third = stored()
    assert first < second < third
    tables = {name: sorted(map(str, warehouse.read(name).collect())) for name in ("stored_papers", "stored_authors", "stored_paper_authors")}
    last = max(glob.glob(f"{base}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)  # as if the run had stopped between its writes and the commit
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    refresh()
    assert {name: sorted(map(str, warehouse.read(name).collect())) for name in tables} == tables


def test_files_of_one_micro_batch_each_update_the_counts(spark):
    # Made-up rows; row 2 lands in two files at once, row 1 again after a stop.
    base = fresh_dir(spark, "file-counts-test").removeprefix("file:")

    def land(name, hour, keys):
        landed = datetime(2024, 1, 1)
        rows = spark.createDataFrame([(k, "t", "a", "2024", "n", "x", None, name, landed) for k in keys], schemas.RAW_PAPERS)
        rows.coalesce(1).write.parquet(f"{base}/landing/{name}")
        for path in glob.glob(f"{base}/landing/{name}/*.parquet"):
            os.utime(path, (hour * 3600, hour * 3600))

    def counts():
        I.run_file_counts(I.bronze_stream(spark, f"{base}/landing/*"), f"{base}/checkpoint", f"{base}/counts")
        found = I.counts_after_files(spark, f"{base}/counts").collect()
        return {os.path.basename(os.path.dirname(r.file)): r.rows for r in found}

    assert I.counts_after_files(spark, f"{base}/counts").count() == 0
    land("b", 500_000, [1, 2])
    land("a", 500_001, [2, 3, 4])
    land("c", 500_002, [5])
    assert counts() == {"b": 2, "a": 4, "c": 5}
    assert len(glob.glob(f"{base}/counts/_batch_id=*")) == 1
    land("d", 499_999, [1, 6])
    assert counts() == {"b": 2, "a": 4, "c": 5, "d": 6}
