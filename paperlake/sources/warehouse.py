"""Star-schema storage: Parquet table folders or a JDBC database.

Both stores offer the same three operations: read a table (empty with its schema when
it does not exist yet), append rows, and say where the tables live. A table that exists
but cannot be read is an error, never mistaken for a first load.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake import schemas

WAREHOUSE_TABLES = {
    "stored_categories": schemas.STORED_CATEGORIES,
    "stored_authors": schemas.STORED_AUTHORS,
    "stored_dates": schemas.STORED_DATES,
    "stored_papers": schemas.STORED_PAPERS,
    "stored_paper_authors": schemas.STORED_PAPER_AUTHORS,
}


#: Which folder holds a replaced table, and since which version.
PUBLISHED = "version int, name string, path string"


def _missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def key_slices(key: str, limits: list) -> list[str]:
    """SQL conditions for the ranges between ``limits``; NULL keys belong to the first."""
    if not limits:
        return ["1 = 1"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(limits, limits[1:])]
    return [f"{key} < {limits[0]} OR {key} IS NULL", *inner, f"{key} >= {limits[-1]}"]


class ParquetWarehouse:
    """Each table is a folder of Parquet files under ``root``; appends add files.

    ``stored`` holds tables that were there before, such as an export of another warehouse.
    They are read where they lie, together with what has been appended under ``root``.

    Tables can be replaced: ``stage`` writes the new ones aside, and ``publish`` makes them
    current, all at once, by adding rows to the table ``published``. A run that stops before
    that leaves the warehouse as it was. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = dict(stored or {})

    def _found(self, path: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
            return None

    def published(self) -> dict[str, tuple[int, str]]:
        """The latest version and the folder of each table that was replaced."""
        log = self._found(f"{self.root}/published", PUBLISHED)
        if log is None:
            return {}
        latest = log.groupBy("name").agg(F.max(F.struct("version", "path")).alias("latest"))
        return {r.name: (r.latest.version, r.latest.path) for r in latest.collect()}

    def path(self, name: str) -> str:
        return self.published().get(name, (0, f"{self.root}/{name}"))[1]

    def read(self, name: str) -> DataFrame:
        schema = WAREHOUSE_TABLES[name]
        published = self.published().get(name)
        added = self._found(published[1] if published else f"{self.root}/{name}", schema)
        if published or name not in self.stored:
            return self.spark.createDataFrame([], schema) if added is None else added
        return self.stored[name] if added is None else self.stored[name].unionByName(added)

    def stage(self, tables: dict[str, DataFrame]) -> ParquetWarehouse:
        """Write tables aside, as a warehouse of their own that can be checked before it is published."""
        staged = ParquetWarehouse(self.spark, f"{self.root}/staged-{uuid.uuid4().hex}")
        for name, rows in tables.items():
            staged.append(name, rows)
        return staged

    def publish(self, staged: ParquetWarehouse, names: list[str]) -> None:
        """Make these tables of a staged warehouse current, in one write."""
        version = 1 + max((version for version, _ in self.published().values()), default=0)
        rows = [(version, name, staged.path(name)) for name in names]
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def append(self, name: str, rows: DataFrame) -> None:
        schema = WAREHOUSE_TABLES[name]
        rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
            "append"
        ).parquet(self.path(name))


class JdbcWarehouse:
    """Tables in a JDBC database; Spark creates a missing table on first append.

    String columns are compared in Spark rather than pushed down, because some
    databases map Spark strings to types that do not support equality in SQL.

    Tables are read in ``slices`` ranges of their key, each by a task and a query of its own.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None, slices: int = 16):
        self.spark = spark
        self.url = url
        self.slices = slices
        self.properties = dict(properties or {})

    def read(self, name: str) -> DataFrame:
        schema = WAREHOUSE_TABLES[name]
        try:
            properties = {"pushDownPredicate": "false", **self.properties}
            df = self.spark.read.jdbc(self.url, name, predicates=self._slices(name), properties=properties)
        except AnalysisException as err:
            if (err.getCondition() or "") in ("TABLE_OR_VIEW_NOT_FOUND",):
                return self.spark.createDataFrame([], schema)
            raise
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def _slices(self, name: str) -> list[str]:
        """Conditions that split a table by its first column, each row meeting exactly one.

        Paper ids are hexadecimal digests, so equal ranges of their first two digits hold
        about equally many. Other keys are numbers between the smallest and largest stored.
        """
        key = WAREHOUSE_TABLES[name].names[0]
        if key == "paper_id":
            limits = [f"'{i * 256 // self.slices:02x}'" for i in range(1, self.slices)]
        else:
            query = f"(SELECT min({key}) AS low, max({key}) AS high FROM {name}) limits"
            low, high = self.spark.read.jdbc(self.url, query, properties=self.properties).first()
            if low is None:
                return ["1 = 1"]
            limits = sorted({int(low) + (int(high) - int(low)) * i // self.slices for i in range(1, self.slices)})
        return key_slices(key, limits)

    def append(self, name: str, rows: DataFrame) -> None:
        schema = WAREHOUSE_TABLES[name]
        rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.format(
            "jdbc"
        ).option("url", self.url).option("dbtable", name).options(**self.properties).mode("append").save()
