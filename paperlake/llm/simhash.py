"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits, each the majority vote of the shingles' hashes. Two
fingerprints are linked if they differ in at most ``max_bits`` bits, and linked documents
form components.

Fingerprints are cut into ``m`` segments, laid out as a ring. With at most ``t`` differing
bits at least ``m - t`` segments agree, so fingerprints are joined on every choice of
``m - t`` segments. Of the pairs so found, the pigeonring principle keeps those with a
segment from which every chain of ``l`` consecutive segments differs in at most
``l * t / m`` bits; every pair within ``t`` bits has one. Only these get the full check.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate, combinations
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from paperlake.llm.components import link_components
from paperlake.llm.staging import saved
from paperlake.operators.pairing import pairs_within

BITS = 64
HASH_SEED = 42
#: Shingles whose hashes are held at once.
BLOCK = 1 << 16
#: Values of a join key for each fingerprint. Chance candidates grow with the square of the fingerprints
#: over the values, so with this many they stay few at any size.
KEY_ROOM = 64
#: Fingerprints of a join key with which all others of the key are compared first.
LEADERS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 if it has no words."""
    words = (text or "").encode().translate(LOWER).split()  # bytes split at space and 0x09-0x0D only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + gaps for gaps, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=False)
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprint(text: F.Column, shingle_words: int) -> F.Column:
    """SimHash of a text column as a signed bigint with the fingerprint's 64 bits."""

    @pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each of ``count`` segments of nearly equal width."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(first: int, bits: int) -> F.Column:
    value = ((1 << bits) - 1) << first
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value)


def _segment(value: F.Column, first: int, bits: int) -> F.Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))


def ring_condition(differing: F.Column, segments: list[tuple[int, int]], max_bits: int) -> F.Column:
    """Whether some segment starts chains that all stay within their share of ``max_bits``."""
    m = len(segments)
    counts = [F.bit_count(differing.bitwiseAND(_mask(*s))) for s in segments]
    chains = []
    for start in range(m):
        totals = accumulate(counts[(start + k) % m] for k in range(m))
        chains.append(reduce(and_, (total <= (k + 1) * max_bits // m for k, total in enumerate(totals))))
    return reduce(or_, chains)


def segment_count(values: int, max_bits: int) -> int:
    """Fewest segments whose join keys can take ``values`` values.

    More segments give longer keys, hence fewer chance candidates, but more keys for each
    fingerprint. Every count finds the same links.
    """
    m = max_bits + 1
    while (m - max_bits) * BITS // m < math.log2(max(values, 2)) and m < 2 * max_bits:
        m += 1
    return m


def connecting_links(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Links (low, high) that join the distinct ``print`` values into the same components as all links do.

    The fingerprints that share a join key are first compared with a few leaders among them.
    Pairs are formed only within keys where this leaves several components, and give links
    between these. So a dense group of fingerprints gives about as many links as it has
    members, and the pairs of a large key are formed by many tasks.
    """
    parts = _segments(segments)

    def near(a: F.Column, b: F.Column) -> F.Column:
        differing = a.bitwiseXOR(b)
        return ring_condition(differing, parts, max_bits) & (F.bit_count(differing) <= max_bits)

    value = F.col("print")
    keys = [
        F.struct(F.lit(n).alias("choice"), reduce(lambda key, i: F.shiftleft(key, parts[i][1]).bitwiseOR(_segment(value, *parts[i])), chosen, F.lit(0).cast("bigint")).alias("bits"))
        for n, chosen in enumerate(combinations(range(segments), segments - max_bits))
    ]
    key = ["choice", "bits"]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.choice", "key.bits")
    shared = keyed.groupBy(*key).agg(F.min("print").alias("first"), F.max("print").alias("last")).filter("first < last")
    members = saved(keyed.join(shared.select(*key), key), "shared-keys")
    leaders = F.array_distinct(F.array(*(F.min_by("print", F.xxhash64("print", F.lit(i))) for i in range(LEADERS))))
    led = members.join(members.groupBy(*key).agg(leaders.alias("leaders")), key)
    met = F.filter("leaders", lambda leader: (leader != value) & near(leader, value)).alias("met")
    # One link hangs a fingerprint on a leader; leaders that it ties together are linked once for all such fingerprints.
    led = saved(led.select("print", met).filter(F.size("met") > 0), "met-leaders")
    first = F.element_at("met", 1)
    tied = led.filter(F.size("met") > 1).select("met").distinct().select(first.alias("a"), F.explode(F.slice("met", 2, LEADERS)).alias("b"))
    to_leaders = led.select(first.alias("a"), F.col("print").alias("b")).unionByName(tied)
    stars = link_components(to_leaders.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")))

    rooted = members.join(stars.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = saved(rooted, "rooted-keys")
    split = rooted.groupBy(*key).agg(F.min("root").alias("first"), F.max("root").alias("last")).filter("first < last")
    several = rooted.join(split, key, "left_semi").select(*key, F.struct("print", "root").alias("member"))
    across = pairs_within(several, key, "member").filter(
        (F.col("first.root") != F.col("second.root")) & near(F.col("first.print"), F.col("second.print"))
    )
    between = across.select(F.least("first.root", "second.root").alias("low"), F.greatest("first.root", "second.root").alias("high"))
    return stars.select(F.col("root").alias("low"), F.col("node").alias("high")).unionByName(between.distinct())


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id``, ``print`` (fingerprint as signed bigint) and ``component`` (smallest id reachable).

    Texts without words, NULL among them, share the fingerprint zero and link like any
    other. Equal fingerprints are one node, so a large group of copies adds no pairs.
    Repeated rows are all returned. NULL ids are never a component's smallest id unless
    it has no other. Other columns of ``docs`` are not read.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")), "prints")
    nodes = saved(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-prints")
    links = connecting_links(nodes, max_bits, segment_count(KEY_ROOM * nodes.count(), max_bits))
    found = link_components(links).withColumnRenamed("node", "print")
    placed = saved(
        nodes.join(found, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root")), "print-roots"
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component"))
    components = saved(placed.join(smallest, "root").select("print", "component"), "print-components")
    return rows.join(components, "print").select("id", "print", "component")
