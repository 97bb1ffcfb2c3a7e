"""Token ids of a corpus in compact files, packed into 64-bit words.

A word holds a 4-bit selector and 60 bits for as many ids as fit at equal width, so runs of
small ids take little room and every id is found by shifts and masks. Ids are packed in
blocks, and the first word of each block is noted, so a reader can start at any block.

Files are Parquet. Each row is a chunk of whole documents:

``file``, ``first``  number of the file, and how many ids of that file lie before the chunk
``doc_ids``, ``lengths``  the chunk's documents in order, and how many ids each has
``words``  the packed ids, as little-endian 64-bit words
``blocks``  the place of each block's first word
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paperlake.llm.packing import BYTE_OF
from paperlake.llm.worker_cache import Remembered

#: Ids in a word, by selector; each has 60 // count bits. The last selector is the escape for one wide id.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(COUNTS) - 1
#: Ids in a block.
BLOCK_IDS = 1024
#: Ids after which a chunk ends, at the next end of a document.
CHUNK_IDS = 1 << 19
#: Bytes of text for which one task writes a file.
FILE_BYTES = 1 << 28

CHUNK_SCHEMA = (
    "file int, first bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, blocks array<bigint>"
)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids below 2**60 into words; also returns the place of each block's first word."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    at = np.arange(n)
    left = np.minimum((at // BLOCK_IDS + 1) * BLOCK_IDS, n) - at  # ids up to the block's end
    selector = np.full(n, ESCAPE, np.int8)
    wide = np.zeros(n + 1, np.int32)
    for s in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[s])
        np.cumsum(ids >> np.uint64(60 // count) != 0, out=wide[1:])
        fits = np.flatnonzero((wide[count:] == wide[:-count]) & (left[: max(n - count + 1, 0)] >= count))
        if not len(fits):
            break  # nor would more and narrower ids fit
        selector[fits] = s
    starts = np.zeros(n + 1, bool)
    place = at[::BLOCK_IDS]
    while len(place):  # all blocks move on by one word at a time
        starts[place] = True
        taken = COUNTS[selector[place]]
        place = (place + taken)[left[place] > taken]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        count, rows = int(COUNTS[s]), np.flatnonzero(chosen == s)
        for i in range(count):
            words[rows] |= ids[first[rows] + i] << np.uint64(i * (60 // count))
    return words, np.searchsorted(first, at[::BLOCK_IDS])


def unpack_ids(words: np.ndarray, blocks: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The packed ids from ``start`` up to ``stop``; only the blocks that hold them are read."""
    if stop <= start:
        return np.zeros(0, np.uint64)
    low, high = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
    words = words[blocks[low] : blocks[high] if high < len(blocks) else len(words)]
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.empty(ends[-1], np.uint64)
    for s in np.unique(selector):
        count, rows = int(COUNTS[s]), np.flatnonzero(selector == s)
        mask = np.uint64((1 << (60 // count)) - 1)
        for i in range(count):
            ids[ends[rows] - count + i] = (words[rows] >> np.uint64(i * (60 // count))) & mask
    return ids[start - low * BLOCK_IDS : stop - low * BLOCK_IDS]


class TextEncoder:
    """Encodes whole texts with a lower-casing byte-level tokenizer that never looks across white space.

    Texts are cut at spaces and line ends, and the ids of short pieces are remembered, since
    most pieces of a corpus have been seen before.
    """

    #: The last letter of the Latin blocks whose lower case is one letter and needs no normalising.
    LAST_PLAIN = "\u024f"
    #: How the tokenizer writes bytes as characters.
    SHOWN = {byte: shown for shown, byte in BYTE_OF.items()}

    def __init__(self, definition: str, remembered: int = 1 << 19):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.ids_of = Remembered(self._piece, remembered, longest=24)

    def _piece(self, piece: str) -> bytes:
        word = piece.lower()
        if word.isalpha() and max(word) <= self.LAST_PLAIN:  # one word, so only its merges are left to do
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.SHOWN)
            return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()
        if piece[-1:] in (",", ".") and piece[-2:-1].isalpha():  # a mark after a letter is a token of its own
            return self.ids_of[piece[:-1]] + self.ids_of[piece[-1]]
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.ids_of.__getitem__, text.replace("\n", " ").split(" ")))


_encoders = Remembered(TextEncoder, limit=2)


def _chunks(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = _encoders[definition], np.array([end_id], "<u4").tobytes()
    file, first = TaskContext.get().partitionId(), 0
    doc_ids: list[int] = []
    encoded: list[bytes] = []

    def chunk() -> pa.RecordBatch:
        words, blocks = pack_ids(np.frombuffer(b"".join(encoded), "<u4"))
        row = [file, first, doc_ids, [len(e) // 4 for e in encoded], words.astype("<u8").tobytes(), blocks]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        names = ["file", "first", "doc_ids", "lengths", "words", "blocks"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            doc_ids.append(doc_id)
            encoded.append(encoder.encode(text.as_py()) + end)
            held += len(encoded[-1]) // 4
            if held >= CHUNK_IDS:
                yield chunk()
                first, held, doc_ids, encoded = first + held, 0, [], []
    if encoded:
        yield chunk()


def write_ids(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write their ids under ``path``, a new folder, in ascending order of ``id_col``.

    ``tokenizer`` is the JSON text of a tokenizer file that drops white space and never joins
    what it separates. ``end_id`` follows each document. NULL and empty texts consist of it
    alone. Rows with a NULL id come first; rows that repeat an id are all written, in an order
    that depends on their texts only. Strings of special tokens count as ordinary text. Other
    columns, whatever their names, are not read. An empty table gives a file without rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    (
        rows.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(files, "id", "tie")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
        .mapInArrow(lambda batches: _chunks(batches, tokenizer, end_id), CHUNK_SCHEMA)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, blocks = np.frombuffer(row["words"], "<u8"), np.array(row["blocks"])
            ends = np.cumsum(row["lengths"])
            ids = unpack_ids(words, blocks, 0, int(ends[-1])).astype("<u4").tobytes()
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                names=["id", "start", "length", "ids"],
            )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document written under ``path``: ``id``, ``start``, ``length`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    in_chunk = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    files = chunks.groupBy("file").agg(F.max(F.col("first") + in_chunk).alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return (
        chunks.join(F.broadcast(before), "file")  # two numbers for each file
        .select("doc_ids", "lengths", "words", "blocks", (F.col("first") + F.col("earlier")).alias("before"))
        .mapInArrow(_documents, "id bigint, start bigint, length bigint, ids binary")
    )
