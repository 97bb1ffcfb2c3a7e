"""Sharding a table along a Hilbert curve over several of its columns.

Each column is cut into cells of about equal row counts, the cells' coordinates become an
index on the curve, and rows sorted by it are cut into shards. Rows near each other on the
curve are near in every column, so each file covers a small range of all of them and a
filter on any one skips most files.
"""

from __future__ import annotations

from bisect import bisect_right
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

#: Bits of each column's coordinate.
CELL_BITS = 8
#: Bits under the curve index that spread rows of one cell, so that no cell is too large for a task.
SPREAD_BITS = 24
#: Data for which one task sorts and writes.
BLOCK_BYTES = 1 << 28


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points given as (points, dimensions) unsigned integers.

    From the highest bit down, each dimension with that bit set flips the first
    dimension's lower bits, and each without it swaps its lower bits with the first's.
    The Gray-decoded bits, interleaved over the dimensions, are the position.
    """
    x = coordinates.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, lower = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in x:
            is_set = (axis & high) != 0
            swapped = np.where(is_set, np.uint64(0), (x[0] ^ axis) & lower)
            x[0] ^= np.where(is_set, lower, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] & np.uint64(1 << bit)) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flips
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = (position << one) | ((axis >> np.uint64(bit)) & one)
    return position


def _value(docs: DataFrame, name: str) -> Column:
    """A column in a form that tasks can look up among its cell limits. NULL comes first."""
    if isinstance(docs.schema[name].dataType, StringType):
        return F.coalesce(name, F.lit(""))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def _string_limits(values: DataFrame, name: str) -> np.ndarray:
    """Whole strings that cut the distinct ones into at most ``2**CELL_BITS`` cells of about equal numbers."""
    ranged = values.select(F.col(name).alias("value")).filter("value != ''").distinct().repartitionByRange(1 << CELL_BITS, "value")
    firsts = ranged.groupBy(F.spark_partition_id()).agg(F.min("value").alias("first"))
    ordered = np.array(sorted(r["first"] for r in firsts.collect()), object)
    return ordered[:: -(-len(ordered) // (1 << CELL_BITS)) or 1]


def _cells(values: pd.Series, limits: np.ndarray) -> np.ndarray:
    if limits.dtype != object:
        return np.searchsorted(limits, values, side="right")
    codes, distinct = pd.factorize(values)
    return np.array([bisect_right(limits, v) for v in distinct], np.int64)[codes]


def write_shards(
    docs: DataFrame, path: str, dimensions: list[str], shards: int, id_col: str = "doc_id", blocks: int | None = None
) -> DataFrame:
    """Write ``docs`` as Parquet under ``path``, in ``shards`` folders along the curve, and return them.

    Row counts of shards differ by one at most. Each row gets its ``shard`` and its
    ``slot`` there (from 0, without gaps); columns of ``docs`` with these names are
    replaced. ``dimensions`` are up to four numeric or string columns; NULLs sort first.
    Repeated rows are all written; an empty table gives an empty result. ``blocks`` is the
    number of tasks that sort and write, by default one for each ``BLOCK_BYTES`` of data, and
    at least the session's number of shuffle partitions.

    The cell and block limits are approximate quantiles, but ranks, and with them the
    shards' sizes, come from exact counts. The rows are shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    values = [_value(docs, d) for d in dimensions]
    is_text = [isinstance(docs.schema[d].dataType, StringType) for d in dimensions]
    inner = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    texts = [F.octet_length(f.name) for f in docs.schema if isinstance(f.dataType, (StringType, BinaryType))]
    size = F.sum(sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(8 * len(docs.columns))))
    numbers = [F.percentile_approx(F.when(v > float("-inf"), v), inner) for v, text in zip(values, is_text, strict=True) if not text]
    total_bytes, *found = docs.agg(size, *(n.alias(f"c{i}") for i, n in enumerate(numbers))).first()
    blocks = max(shards, blocks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total_bytes or 0) // BLOCK_BYTES))
    numeric = iter(found)
    cuts = [_string_limits(docs, d) if text else np.array(next(numeric) or [], float) for d, text in zip(dimensions, is_text, strict=True)]
    spread = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - SPREAD_BITS)

    def place(limits: list[int]) -> Column:
        """Place on the curve, or with ``limits`` the block between them that holds it."""

        @pandas_udf("bigint")
        def of(low: pd.Series, *columns: pd.Series) -> pd.Series:
            cells = np.stack([_cells(v, c) for c, v in zip(cuts, columns, strict=True)], axis=1)
            places = (hilbert_index(cells, CELL_BITS).astype(np.int64) << SPREAD_BITS) | low.to_numpy()
            return pd.Series(np.searchsorted(limits, places, side="right") if limits is not None else places)

        return of(spread, *values)

    at = [i / blocks for i in range(1, blocks)]
    found = docs.select(place(None).alias("place")).agg(F.percentile_approx("place", at, 100 * blocks)).first()[0]
    limits = found or []
    counts = {r["block"]: r["count"] for r in docs.select(place(limits).alias("block")).groupBy("block").count().collect()}
    before = np.cumsum([0, *(counts.get(b, 0) for b in range(blocks))]).tolist()
    total = max(before[-1], 1)

    sort_key, block, rank = (f"{name}_{uuid4().hex}" for name in ("place", "block", "rank"))
    placed = docs.withColumns({sort_key: place(None), block: place(limits)})
    ranked = (
        placed.repartitionById(blocks, F.col(block).cast("int"))
        .sortWithinPartitions(sort_key, id_col)
        .withColumn(rank, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn(rank, F.col(rank) + F.element_at(F.array(*map(F.lit, before)), F.col(block).cast("int") + 1))
    )
    sharded = (
        ranked.withColumn("shard", F.expr(f"cast(({rank} * {shards}L) div {total}L as int)"))
        .withColumn("slot", F.expr(f"{rank} - (shard * {total}L + {shards - 1}L) div {shards}L"))
        .drop(sort_key, block, rank)
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)
