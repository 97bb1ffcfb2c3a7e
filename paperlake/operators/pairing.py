"""Pairing the members of groups without one task forming all pairs of a large group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members in a block; one join key forms at most about the square of this many pairs.
BLOCK_MEMBERS = 2000


def pairs_within(rows: DataFrame, groups: list[str], member: str, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """All pairs ``first < second`` of the distinct members of each group.

    A group's members are spread over blocks by hash, and each pair of blocks is a join key
    of its own. So the pairs of one very large group are formed by many tasks; a group of
    ordinary size is a single block and costs nothing more.
    """
    sizes = rows.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / block_members).cast("int").alias("_blocks"))
    placed = rows.join(sizes, groups).withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    left = placed.select(
        *groups,
        F.col(member).alias("_a"),
        F.col("_block").alias("_low"),
        F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_high"),
    )
    right = placed.select(
        *groups,
        F.col(member).alias("_b"),
        F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_low"),
        F.col("_block").alias("_high"),
    )
    return (
        left.join(right, [*groups, "_low", "_high"])
        .filter((F.col("_low") < F.col("_high")) | (F.col("_a") < F.col("_b")))
        .select(*groups, F.least("_a", "_b").alias("first"), F.greatest("_a", "_b").alias("second"))
    )


def pairs_across(rows: DataFrame, others: DataFrame, group: str, member: str, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Each row of ``rows`` with every other member, as ``other``, that ``others`` has in its group.

    As in ``pairs_within``, the rows of a very large group are spread over blocks with a join
    key each. Both tables hold a member once for each group.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_members).cast("int").alias("_blocks"))
    placed = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    copies = others.join(sizes, group).select(
        group, F.col(member).alias("other"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
    )
    return placed.join(copies, [group, "_block"]).filter(F.col(member) != F.col("other")).select(*rows.columns, "other")
