"""Nearest vectors by cosine, scanning probed lists with an adaptive number of dimensions.

Vectors are grouped into lists around centroids. A query is compared with the lists whose
centroids are nearest, in blocks. Within a block the rotated vectors are read a few columns
at a time: the distance over the columns so far estimates the whole one, and a candidate is
abandoned as soon as a test finds it significantly farther than the nearest ones found.
What is left is scored exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from paperlake.llm.staging import saved

#: Vectors on which centroids are fitted and the number of probes is chosen.
SAMPLE = 20_000
SAMPLE_QUERIES = 400
#: Share of true neighbours in the sample that the probed lists must hold.
RECALL = 0.97
#: Vectors of a list, and queries, that one task compares.
BLOCK, QUERY_BLOCK = 8192, 16_384
COLUMNS = 16
#: Vectors compared with all centroids at once.
ROWS = 512
#: Strength of the test: larger values abandon fewer candidates.
DOUBT = 2.1


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal results."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def by_centroid(vectors: np.ndarray, centroids: np.ndarray, choose: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``choose`` of the similarities of unit vectors to all centroids, some vectors at a time."""
    return np.concatenate([choose(vectors[at : at + ROWS] @ centroids.T) for at in range(0, len(vectors), ROWS)])


def nearest_list(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return by_centroid(vectors, centroids, lambda scores: np.argmax(scores, axis=1))


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of ``lists`` groups of unit vectors."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = nearest_list(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centroids)
    return centroids


def probes_needed(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """Lists to probe so that they hold ``RECALL`` of the sample's true neighbours."""
    queries = np.arange(min(SAMPLE_QUERIES, len(sample)))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    true = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    rank = np.argsort(np.argsort(-(sample[queries] @ centroids.T), axis=1), axis=1)
    of_true = np.take_along_axis(rank, nearest_list(sample, centroids)[true], axis=1).ravel()
    needed = int(np.quantile(of_true, RECALL, method="higher")) + 1 if of_true.size else 1
    return min(len(centroids), max(needed, k + 1))


def adaptive_scan(query: np.ndarray, vectors: np.ndarray, keep: int, doubt: float = DOUBT) -> np.ndarray:
    """Indexes of ``vectors`` (rotated units) that may be among the ``keep`` nearest to ``query``.

    With infinite ``doubt`` none of the nearest is ever abandoned.
    """
    width = vectors.shape[1]
    first = min(len(vectors), max(64, 4 * keep))
    exact = ((vectors[:first] - query) ** 2).sum(axis=1)
    if first == len(vectors):
        limit = np.partition(exact, min(keep, first) - 1)[min(keep, first) - 1]
        return np.nonzero(exact <= limit + 1e-9)[0]
    limit = np.partition(exact, keep - 1)[keep - 1]
    alive = np.arange(first, len(vectors))
    partial = np.zeros(len(alive))
    for at in range(0, width, COLUMNS):
        done = min(at + COLUMNS, width)
        partial += ((vectors[alive, at:done] - query[at:done]) ** 2).sum(axis=1)
        slack = (1 + doubt / math.sqrt(done)) ** 2 if done < width else 1.0
        near = partial * width / done <= (limit + 1e-9) * slack
        alive, partial = alive[near], partial[near]
    return np.concatenate([np.nonzero(exact <= limit + 1e-9)[0], alive])


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exact: bool = False,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each query: (``query_id``, ``rank``, ``id``, ``score``).

    Both tables have an id and a vector column, whose vectors are of one length. A vector
    with the query's own id is no candidate. Ties go to smaller ids. Vectors that are NULL,
    zero or not finite, and rows without an id, take no part; repeated rows count once.
    Equal vectors are one entry with their smallest ``k + 1`` ids, and equal queries are
    searched once, so a common vector costs no more than a rare one. Other columns are not read.

    Some neighbours may be missed; with ``exact`` every list is probed and none is, at the
    cost of comparing each query with all vectors.
    """
    spark = vectors.sparkSession
    narrow = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = f"query {id_type}, id {id_type}, score double"
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = saved(
        narrow(vectors).distinct().withColumn("nth", smallest).filter(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "vector-entries",
    )
    asked = saved(narrow(queries).distinct(), "queries")
    searched = saved(asked.groupBy("vector").agg(F.min("id").alias("query")), "distinct-queries")
    total, questions = entries.count(), searched.count()
    if not total or not questions:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score double")

    sampled = entries.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = unit(np.stack(sampled.to_list()))
    centroids = fit_lists(sample, min(len(sample), math.ceil(math.sqrt(total))))
    probes = len(centroids) if exact else probes_needed(sample, centroids, k)
    doubt = math.inf if exact else DOUBT
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1],) * 2))[0]

    @pandas_udf("int")
    def own_list(rows: pd.Series) -> pd.Series:
        return pd.Series(nearest_list(unit(np.stack(rows.to_list())), centroids).astype(np.int32))

    @pandas_udf("array<int>")
    def probed_lists(rows: pd.Series) -> pd.Series:
        first = lambda scores: np.argsort(-scores, axis=1, kind="stable")[:, :probes].astype(np.int32)
        return pd.Series(list(by_centroid(unit(np.stack(rows.to_list())), centroids, first)))

    listed = saved(entries.withColumn("list", own_list("vector")), "vector-lists")
    probed = searched.withColumn("list", F.explode(probed_lists("vector")))
    in_parts = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    # Only lists that many queries probe are copied, once for each slice of their queries.
    lists = saved(
        listed.groupBy("list").agg(in_parts(BLOCK).alias("blocks"))
        .join(probed.groupBy("list").agg(in_parts(QUERY_BLOCK).alias("slices")), "list", "left")
        .fillna(1, ["slices"]),
        "list-sizes",
    )
    lists = F.broadcast(lists)  # at most SAMPLE rows
    part = lambda count: F.pmod(F.xxhash64("vector"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = listed.join(lists, "list").withColumn("block", part("blocks")).withColumn("slice", each("slices")).drop("blocks", "slices")
    right = probed.join(lists, "list").withColumn("slice", part("slices")).withColumn("block", each("blocks")).drop("blocks", "slices")

    def compared(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            original = np.stack(block["vector"].to_list())
            turned = unit(original) @ rotation
            ids = block["ids"].to_list()
            smallest_id = np.array([i[0] for i in ids])
            for query, vector in zip(wanted["query"], wanted["vector"], strict=True):
                near = adaptive_scan(unit(vector[None])[0] @ rotation, turned, k + 1, doubt)
                scores = cosines(vector, original[near])
                for j in np.lexsort((smallest_id[near], -scores))[: k + 1]:
                    found += [(query, i, scores[j]) for i in ids[near[j]]]
            best = pd.DataFrame(found, columns=["query", "id", "score"]).sort_values(["query", "score", "id"], ascending=[True, False, True])
            return best.groupby("query").head(k + 1)
        return pd.DataFrame({"query": [], "id": [], "score": []})

    keys = ["list", "block", "slice"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compared, result)
    best_first = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "id"))
    best = saved(pairs.withColumn("rank", best_first("query")).filter(F.col("rank") <= k + 1).drop("rank"), "nearest")
    named = saved(asked.join(searched, "vector").select(F.col("id").alias("query_id"), "query"), "query-names")
    return (
        named.join(best, "query")
        .filter(F.col("query_id") != F.col("id"))
        .withColumn("rank", best_first("query_id"))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
