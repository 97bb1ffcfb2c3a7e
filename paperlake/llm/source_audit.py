"""How far the sources of a corpus differ in the words they use, language by language.

Terms in enough documents of a language are kept. They are numbered in byte order, built
into minimal transducers, and all texts are streamed through these to count the kept terms
of each source. Sources are then compared by their smoothed term frequencies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.staging import saved
from paperlake.llm.term_transducer import END, TermTransducer
from paperlake.operators.dimensions import assign_surrogate_keys

#: Terms are runs of ASCII letters and non-ASCII characters; only A-Z are lower-cased. All other bytes end a term.
FOLDED = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else END for b in range(256))
#: Frequencies are whole numbers out of this many, with this much added to each count.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Distinct terms that a task holds before it hands their counts on.
HELD_TERMS = 1 << 19
#: Terms in one transducer, and bytes of transducers that go to the executors for one pass over the texts.
SHARD_TERMS, PASS_BYTES = 1 << 17, 1 << 26
#: Terms and sources that one task compares at a time.
BLOCK_TERMS, TILE_SOURCES = 4096, 128


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "documents"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            held[lang].update(set(text.as_py().translate(FOLDED).split()))
            if len(held[lang]) > HELD_TERMS:
                yield from handed_on()
    yield from handed_on()


def vocabulary(docs: DataFrame, min_documents: int) -> DataFrame:
    """The terms that at least ``min_documents`` texts of their language hold, with their ``ordinal`` there.

    ``docs`` has ``lang`` and ``text`` (as UTF-8 bytes). Ordinals follow byte order, from 0.
    """
    found = docs.select("lang", "text").mapInArrow(_document_frequencies, "lang string, term binary, documents bigint")
    kept = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)
    numbered = saved(assign_surrogate_keys(kept.select(F.struct("lang", "term").alias("entry")), "entry", "number", 0), "terms")
    firsts = numbered.groupBy("entry.lang").agg(F.min("number").alias("first"))
    return saved(
        numbered.select("entry.lang", "entry.term", "number")
        .join(firsts, "lang")
        .select("lang", "term", (F.col("number") - F.col("first")).alias("ordinal")),
        "vocabulary",
    )


def _transducer(terms: pd.DataFrame) -> pd.DataFrame:
    terms = terms.sort_values("ordinal")
    built = TermTransducer.build(terms["term"])
    arrays = {name: [getattr(built, name).astype("<i8").tobytes()] for name in ("keys", "targets", "skips")}
    return pd.DataFrame({"lang": terms["lang"].iloc[:1].array, "first": terms["ordinal"].iloc[:1].array, **arrays, "root": built.root})


def transducers(terms: DataFrame) -> DataFrame:
    """One row for each run of ``SHARD_TERMS`` terms of a language, with the run's transducer."""
    runs = terms.groupBy("lang", F.expr(f"ordinal div {SHARD_TERMS}").alias("run"))
    schema = "lang string, first bigint, keys binary, targets binary, skips binary, root bigint"
    return saved(runs.applyInPandas(_transducer, schema), "transducers")


def _counter(shards: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_lang = defaultdict(list)
        for s in shards:
            arrays = (np.frombuffer(s[name], "<i8") for name in ("keys", "targets", "skips"))
            of_lang[s["lang"]].append((s["first"], TermTransducer(*arrays, s["root"])))
        for batch in batches:
            rows = defaultdict(list)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                if lang in of_lang:
                    rows[lang].append(i)
            for lang, members in rows.items():
                part = batch.take(pa.array(members))
                source = part.column("source").dictionary_encode()
                texts = [t.as_py().translate(FOLDED) for t in part.column("text")]
                stream = np.frombuffer(bytes([END]) + bytes([END]).join(texts) + bytes([END]), np.uint8)
                starts = np.flatnonzero((stream[1:] != END) & (stream[:-1] == END)) + 1
                text_ends = np.cumsum([len(t) + 1 for t in texts])
                of_text = source.indices.to_numpy()
                keys = []
                for at in range(0, len(starts), 1 << 18):
                    some = starts[at : at + (1 << 18)]
                    of_term = of_text[np.searchsorted(text_ends, some)].astype(np.int64)
                    for first, transducer in of_lang[lang]:
                        place = transducer.places(stream, some)
                        keys.append((of_term << 40 | (place + first))[place >= 0])
                key, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
                columns = [
                    pa.array([lang] * len(key), pa.string()),
                    source.dictionary.take(pa.array(key >> 40)),
                    pa.array(key & ((1 << 40) - 1)),
                    pa.array(n, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "ordinal", "n"])

    return count


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each kept term (by ``ordinal``) in the texts of each language and source.

    The texts are read once for every ``PASS_BYTES`` of transducers, so no more than that is
    ever sent to an executor; one pass is enough for a few million terms.
    """
    size = sum(F.octet_length(c) for c in ("keys", "targets", "skips"))
    sizes = shards.select("lang", "first", size.alias("size")).orderBy("lang", "first").toLocalIterator()
    passes: list[list] = []
    room = 0
    for shard in sizes:
        if shard.size > room:
            passes.append([])
            room = PASS_BYTES
        passes[-1].append((shard.lang, shard.first))
        room -= shard.size
    schema = "lang string, source string, ordinal bigint, n bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for members in passes:
        low, high = (F.struct(F.lit(lang).alias("lang"), F.lit(first).cast("bigint").alias("first")) for lang, first in (members[0], members[-1]))
        chosen = shards.filter(F.struct("lang", "first").between(low, high)).collect()
        counted = docs.select("lang", "source", "text").mapInArrow(_counter(chosen), schema)
        found = found.unionByName(saved(counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term-counts"))
    return found


def _frequency(count: str, total: str) -> F.Column:
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * {SCALE}) div ({total} + {SMOOTHING} * terms)")


def _tile_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between the sources of two tiles over one block of terms."""
    width = int(rows["width"].iloc[0])
    dense, names = [], []
    for side in (rows["tile"] == rows["low"], rows["tile"] == rows["high"]):
        mine = rows[side]
        unseen = mine[mine["ordinal"] < 0]
        sources = pd.Index(unseen["source"])
        table = np.repeat(unseen["p"].to_numpy()[:, None], width, axis=1)
        seen = mine[mine["ordinal"] >= 0]
        table[sources.get_indexer(seen["source"]), seen["ordinal"]] = seen["p"]
        dense.append(table)
        names.append(sources.to_numpy())
    value = np.concatenate([np.abs(row - dense[1]).sum(axis=1) for row in dense[0]])
    a, b = np.repeat(names[0], len(names[1])), np.tile(names[1], len(names[0]))
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    found = pd.DataFrame({"source": a, "item": b, "value": value})
    found.insert(0, "lang", rows["lang"].iloc[0])
    return found[found["source"] != found["item"]]


def _distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ordered pair of a language's sources, the sum of their differences over all kept terms.

    Terms are compared in blocks and sources in tiles, so a task holds at most ``BLOCK_TERMS``
    frequencies for each of twice ``TILE_SOURCES`` sources, however many there are. A source
    has one row for the terms that it lacks in each block.
    """
    sizes = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / TILE_SOURCES).cast("int").alias("tiles"))
    groups = groups.join(sizes, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int"))
    blocks = F.explode(F.expr(f"sequence(0, greatest(terms - 1, 0) div {BLOCK_TERMS})"))
    unseen = groups.select("lang", "source", "tile", "tiles", "terms", F.lit(-1).cast("bigint").alias("ordinal"), F.col("unseen").alias("p"), blocks.alias("block"))
    seen = counts.join(groups.select("lang", "source", "tile", "tiles"), ["lang", "source"]).select(
        "lang", "source", "tile", "tiles", "terms", (F.col("ordinal") % BLOCK_TERMS).alias("ordinal"), "p", F.expr(f"ordinal div {BLOCK_TERMS}").alias("block")
    )
    with_all = unseen.unionByName(seen).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    placed = with_all.select(
        "lang", "source", "tile", "ordinal", "p", "block",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        F.expr(f"least({BLOCK_TERMS}, terms - block * {BLOCK_TERMS})").alias("width"),
    )
    partial = placed.groupBy("lang", "block", "low", "high").applyInPandas(
        _tile_distances, "lang string, source string, item string, value bigint"
    )
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    ``item`` is another source of the language and ``value`` the sum of the differences between
    both sources' frequencies over all kept terms. In part ``term``, ``item`` is one of the
    ``top_terms`` terms that the source uses most above the language as a whole, and ``value``
    by how much. Ranks go by falling value, then by byte order of ``item``.

    NULL texts, languages and sources count as empty ones. A language without kept terms has
    pairs of value 0 and no terms. Repeated rows count each time. An empty table gives no rows.
    Other columns are not read.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), text)
    terms = vocabulary(docs, min_documents)
    counts = recount(docs, transducers(terms))

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"])
    unseen = F.when(F.col("terms") > 0, _frequency("0", "total")).otherwise(0)
    groups = saved(groups.withColumn("unseen", unseen), "source-totals")
    counts = saved(counts.join(groups, ["lang", "source"]).withColumn("p", _frequency("n", "total")), "term-frequencies")

    of_lang = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("terms").alias("terms"))
    usual = of_lang.join(lang_totals, "lang").select("lang", "ordinal", _frequency("lang_n", "lang_total").alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    excess = (
        counts.join(usual, ["lang", "ordinal"])
        .select("lang", "source", "ordinal", (F.col("p") - F.col("q")).alias("value"))
        .filter("value > 0")
        .withColumn("rank", F.row_number().over(by_value))
        .filter(F.col("rank") <= top_terms)
        .join(terms, ["lang", "ordinal"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    )
    by_distance = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(groups, counts).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_distance).alias("rank")
    )
    return pairs.unionByName(excess)
