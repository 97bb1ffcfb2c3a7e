"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.staging import saved


def _hung_on_smallest(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link nodes to the smallest node next to a common neighbour.

    With ``all_neighbours`` a node hangs its larger neighbours on the smallest node among
    itself and all neighbours, else it hangs itself and its smaller neighbours on the
    smallest of these.
    """
    pairs = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    if all_neighbours:
        pairs = pairs.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("next")))
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    joined = pairs.join(smallest, "node")
    if all_neighbours:
        hung = joined.filter(F.col("next") > F.col("node")).select(F.col("least").alias("low"), F.col("next").alias("high"))
    else:
        hung = joined.select(F.col("least").alias("low"), F.col("next").alias("high")).unionByName(
            smallest.select(F.col("least").alias("low"), F.col("node").alias("high"))
        )
    return hung.filter(F.col("low") < F.col("high")).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every linked node, where root is the smallest node reachable.

    ``links`` has columns ``low`` < ``high``. Alternating star steps keep the components
    and shrink them to stars around their smallest node; it ends when nothing changes.
    Each step is written out, so plans stay small however many steps it takes.
    """
    links = saved(links.distinct(), "links")
    before = None
    while True:
        sign = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if sign == before or not sign[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = sign
        links = saved(_hung_on_smallest(_hung_on_smallest(links, True), False), "stars")
