from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from paperlake.operators.pairing import pairs_across, pairs_within


def test_pairs_of_a_large_group_are_formed_by_several_tasks(spark):
    groups = {"large": range(300), "small": range(5), "single": [7]}
    rows = spark.createDataFrame([(g, m) for g, members in groups.items() for m in members], "g string, m int")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pairs_within(rows, ["g"], "m", block_members=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    want = Counter((g, a, b) for g, members in groups.items() for a, b in combinations(members, 2))
    assert Counter((r.g, r.first, r.second) for r in found) == want
    per_task = Counter(r.task for r in found)
    assert len(per_task) >= 4 and max(per_task.values()) < 0.6 * len(found)


def test_pairs_across_tables_stay_within_their_group(spark):
    rows = spark.createDataFrame([("a", m, f"x{m}") for m in range(40)] + [("b", 1, "y"), ("c", 1, "z")], "g string, m int, x string")
    others = spark.createDataFrame([("a", m) for m in range(30, 50)] + [("b", 1), ("b", 2)], "g string, m int")
    found = Counter(tuple(r) for r in pairs_across(rows, others, "g", "m", block_members=7).collect())
    assert found == Counter([("a", m, f"x{m}", o) for m in range(40) for o in range(30, 50) if m != o] + [("b", 1, "y", 2)])
