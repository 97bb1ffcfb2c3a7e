"""A trie over the turns of conversations, to see how much of them repeats.

Distinct conversations are cut into ranges of their order, so a subtree lies in one task
except along the few paths on which ranges meet. Each task builds a z-fast trie of its
range; the nodes on those paths are then added up over the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.staging import saved

#: Bytes of the digest that stands for a sequence of turns.
DIGEST = 16
#: Turns for which one task builds a trie.
RANGE_TURNS = 1 << 19
#: Ids that agree but for this many low bits are listed together, before all of a sequence's ids are put in order.
LISTED_BITS = 10

NO_IDS = sha256(b"").hexdigest()


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each as a digest of role and text and the text's bytes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. NULL roles and texts count as
    empty, and NULL turns come first; rows of one turn are ordered by their digests. Rows without
    a ``conv_id`` are left out. A conversation is one row, at about 40 bytes for each turn.
    """
    role, text = (F.coalesce(c, F.lit("")).cast("binary") for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.sha2(role, 256).cast("binary"), text), 256), 1, 2 * DIGEST))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("size"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["key"], t["size"])).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation with the digests of its first turn, first two turns and so on, as one string of bytes."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            path, last = [], b""
            for turn in turns:
                last = blake2b(last + turn["key"], digest_size=DIGEST).digest()
                path.append(last)
            paths.append(b"".join(path))
            sizes.append([turn["size"] for turn in turns])
        columns = [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "sizes"])


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the id lists of each path, which come in order, and hash them piece by piece."""
    path = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    done.append((path, sizes, first, n, ids.hexdigest()))
                path, sizes, first, n, ids = row["path"], row["sizes"], row["first"], 0, sha256()
            ids.update((b"," if n else b"") + row["ids"].encode())
            n += row["n"]
        yield _sequences(done)
    if path is not None:
        yield _sequences([(path, sizes, first, n, ids.hexdigest())])


def _sequences(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "sizes", "first", "n", "ends"]
    )


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: its ``path`` and text ``sizes``, the smallest conversation
    (``first``), how many there are (``n``) and the hash of all their ids in order (``ends``).

    Ids are listed in pieces before they are brought together, so a sequence with very many
    copies reaches its task as few rows.
    """
    paths = conversations.select("conv_id", "turns").mapInArrow(_paths, "conv_id bigint, path binary, sizes array<bigint>")
    pieces = paths.groupBy("path", F.shiftright("conv_id", LISTED_BITS).alias("piece")).agg(
        F.first("sizes").alias("sizes"),
        F.min("conv_id").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    ordered = pieces.repartition("path").sortWithinPartitions("path", "piece").drop("piece")
    return ordered.mapInArrow(_copies, "path binary, sizes array<bigint>, first bigint, n bigint, ends string")


@dataclass(eq=False)
class Edge:
    """A compacted node: the prefixes of ``path`` with more than ``top`` and up to ``bottom`` turns."""

    top: int
    bottom: int
    path: list[bytes]
    sizes: list[int]
    parent: Edge | None
    end: tuple | None = None  # smallest id, number and hash of the conversations that end at the bottom
    children: dict[bytes, Edge] = field(default_factory=dict)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Finds where a path leaves the trie in about log2(turns) lookups.

    Each edge is filed under one prefix, its handle: the one whose length is the two-fattest
    of the edge's lengths. ``path[d]`` is the digest of the first ``d`` turns.
    """

    def __init__(self):
        self.root = Edge(-1, 0, [b""], [0], None)
        self.handles: dict[bytes, Edge] = {}

    def _file(self, edge: Edge) -> None:
        self.handles[edge.path[two_fattest(edge.top, edge.bottom)]] = edge

    def exit_edge(self, path: list[bytes]) -> tuple[Edge, int]:
        """The edge on which ``path`` leaves the trie, and how many turns they share."""
        edge, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
                continue
            edge = found
            if edge.bottom >= len(path) or path[edge.bottom] != edge.path[edge.bottom]:
                low = middle
                break
            low = edge.bottom
        if low == edge.bottom and low + 1 < len(path):
            edge = edge.children.get(path[low + 1], edge)
        high = min(edge.bottom, len(path) - 1)
        while low < high:  # digests of equal length agree up to the last shared turn
            middle = (low + high + 1) // 2
            if path[middle] == edge.path[middle]:
                low = middle
            else:
                high = middle - 1
        return edge, low

    def insert(self, path: list[bytes], sizes: list[int], end: tuple | None) -> None:
        edge, shared = self.exit_edge(path)
        if shared < edge.bottom:  # split the edge
            upper = Edge(edge.top, shared, edge.path, edge.sizes, edge.parent)
            upper.children[edge.path[shared + 1]] = edge
            edge.parent.children[edge.path[edge.top + 1]] = upper
            del self.handles[edge.path[two_fattest(edge.top, edge.bottom)]]
            edge.top, edge.parent = shared, upper
            self._file(edge)
            self._file(upper)
            edge = upper
        if shared + 1 < len(path):
            leaf = Edge(shared, len(path) - 1, path, sizes, edge)
            edge.children[path[shared + 1]] = leaf
            self._file(leaf)
            edge = leaf
        edge.end = end or edge.end

    def edges(self) -> list[Edge]:
        """All edges, each after the one above it."""
        found = [self.root]
        for edge in found:
            found.extend(edge.children.values())
        return found


NODE_SCHEMA = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, shared boolean"
)


def _nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range, with what its conversations add to each.

    Rows with ``side`` -1 and 1 hold the last path of the range before and the first of the
    range after. Nodes on them are ``shared``. What lies on the former was counted there,
    and a path that continues in the latter does not end in a leaf.
    """
    trie = ZFastTrie()
    borders: dict[int, list[bytes]] = {-1: [], 1: []}
    for batch in table.to_batches(max_chunksize=4096):
        for row in batch.to_pylist():
            path = [b"", *(row["path"][i : i + DIGEST] for i in range(0, len(row["path"]), DIGEST))]
            if row["side"]:
                borders[row["side"]] = path
            trie.insert(path, [0, *row["sizes"]], None if row["side"] else (row["first"], row["n"], row["ends"]))

    def on(border: list[bytes], edge: Edge, depth: int) -> bool:
        return depth < len(border) and border[depth] == edge.path[depth]

    edges = trie.edges()
    first: dict[Edge, int] = {}
    sums: dict[Edge, list[int]] = defaultdict(lambda: [0, 0, 0, 0])  # conversations, children, leaves, saved bytes
    columns: list[list] = [[] for _ in NODE_SCHEMA.split(", ")]
    for edge in reversed(edges):
        n, children, leaves, spared = sums.pop(edge, (0, 0, 0, 0))
        if edge.end:
            first[edge] = min(edge.end[0], first.get(edge, edge.end[0]))
            n += edge.end[1]
            leaves += not edge.children
        if not n:
            continue  # only a border's own
        for depth in range(edge.bottom, edge.top, -1):
            counted = on(borders[-1], edge, depth)
            spared += (n - (not counted)) * edge.sizes[depth]
            ends = edge.end[2] if edge.end and depth == edge.bottom else None
            shared = depth == 0 or counted or on(borders[1], edge, depth)
            row = [edge.path[depth], edge.path[depth - 1] if depth else None, depth, first[edge], None, n, children, leaves, spared, ends, shared]
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            children = int(not counted)
        if edge.parent:
            above = sums[edge.parent]
            for i, value in enumerate((n, children, leaves, spared)):
                above[i] += value
            first[edge.parent] = min(first[edge], first.get(edge.parent, first[edge]))
    parent_of = dict(zip(columns[0], zip(columns[3], columns[10], strict=True), strict=True))
    columns[4] = [None if p is None or parent_of[p][1] else parent_of[p][0] for p in columns[1]]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.bool_()]
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one down.

    ``conversations`` has ``conv_id`` and ``turns`` as ``conversation_turns`` returns them;
    ``turns`` may be empty, and other columns are not read. Each node has ``conv_id`` (the
    smallest conversation that begins so), ``depth`` (its turns), ``parent_conv_id`` (NULL
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it without
    children, or itself), ``saved_tokens`` (bytes of text that storing each node below it, and
    itself, only once would save) and ``ends_sha256`` (hash of the ids of the conversations
    that end here, in order and separated by commas). An empty table gives no rows.
    """
    sequences = saved(distinct_sequences(conversations), "sequences")
    turns = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // RANGE_TURNS))
    placed = saved(sequences.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()), "ranges")

    row = F.struct("path", "sizes")
    limits = placed.groupBy("range").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    in_order = Window.orderBy("range")
    around = limits.select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    borders = [
        around.filter(f"{at} is not null").select("range", F.lit(side).alias("side"), f"{at}.path", f"{at}.sizes")
        for side, at in ((-1, "before"), (1, "after"))
    ]
    parts = placed.withColumn("side", F.lit(0)).unionByName(borders[0].unionByName(borders[1]), allowMissingColumns=True)
    nodes = saved(parts.groupBy("range").applyInArrow(_nodes, NODE_SCHEMA), "trie-nodes")

    total = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = saved(
        nodes.filter("shared").groupBy("node", "depth").agg(
            F.first("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in total),
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        "shared-nodes",
    )
    inner = nodes.filter("not shared")
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent_conv_id is null").drop("parent_conv_id").unionByName(joined, allowMissingColumns=True)
    found = inner.filter("parent_conv_id is not null").unionByName(below.join(parents, "parent", "left"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", *total, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")
    )
