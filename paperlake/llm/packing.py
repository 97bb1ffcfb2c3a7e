"""Packing tokenised documents into sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that fits; then its
smallest piece is taken out again if two unpacked pieces fill the widened gap more
tightly. Each task packs the pieces that it has tokenised, so token ids are not shuffled.
Sequences that a task leaves with a wide gap are opened again and packed together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.staging import saved
from paperlake.llm.worker_cache import Remembered

#: Tokens that a task holds before it packs them.
WINDOW_TOKENS = 1 << 24
#: A sequence with a wider gap, as a share of its length, is opened and packed again.
WIDE_GAP = 1 / 64
#: Open pieces that one task packs in the second pass.
OPEN_PIECES = 50_000

#: How byte-level tokenizers cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that stand for bytes in their files: printable ones for themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(0x100 + n): b for n, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a tokenizer file, given as its JSON text.

    Ids rise in the order of merging there, so they serve as ranks. Strings of special
    tokens are left out and thus are ordinary text.
    """
    parsed = json.loads(definition)
    special = {token["id"] for token in parsed["added_tokens"]}
    vocabulary = parsed["model"]["vocab"].items()
    ranks = {bytes(map(BYTE_OF.__getitem__, token)): i for token, i in vocabulary if i not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


_tokenizers = Remembered(byte_level_encoding, limit=4)


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (each from 1 to ``capacity``) into sequences, given as lists of their indexes."""
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, length in enumerate(lengths):
        stock[length].append(i)
    left = sum(1 << n for n in range(capacity + 1) if stock[n])  # bit n: there are pieces of length n
    mirrored = sum(1 << (capacity - n) for n in range(capacity + 1) if stock[n])

    def take(n: int) -> None:
        nonlocal left, mirrored
        packed[-1].append((n, stock[n].pop()))
        if not stock[n]:
            left ^= 1 << n
            mirrored ^= 1 << (capacity - n)

    def two_for(total: int) -> int:
        """The longer of two stocked lengths with this total, or 0."""
        pairs = left & (mirrored >> (capacity - total))
        longest = pairs.bit_length() - 1
        if 2 * longest == total and len(stock[longest]) < 2:
            return 0
        return max(longest, 0)

    packed: list[list[tuple[int, int]]] = []
    while left:
        packed.append([])
        gap = capacity
        while fitting := left & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            take(n)
            gap -= n
        smallest = packed[-1][-1][0]
        for total in range(gap + smallest, smallest, -1) if gap else ():
            if longer := two_for(total):
                _, out = packed[-1].pop()
                take(longer)
                take(total - longer)
                if not stock[smallest]:
                    left |= 1 << smallest
                    mirrored |= 1 << (capacity - smallest)
                stock[smallest].append(out)
                break
    return [[i for _, i in sequence] for sequence in packed]


def _placed(batch: pa.RecordBatch, capacity: int, first: int) -> pa.RecordBatch:
    """The batch's pieces with the sequence and offset of each; sequences are numbered from ``first``."""
    lengths = batch.column("length").to_numpy().tolist()
    order, sequence, offset, gap = [], [], [], []
    for number, members in enumerate(best_two_fit(lengths, capacity), first):
        at = 0
        for i in members:
            order.append(i)
            sequence.append(number)
            offset.append(at)
            at += lengths[i]
        gap += [capacity - at] * len(members)
    taken = batch.take(pa.array(order, pa.int64()))
    columns = [taken.column(n) for n in ("id", "piece", "start", "length", "tokens")]
    return pa.RecordBatch.from_arrays(
        [*columns, *(pa.array(x, pa.int64()) for x in (sequence, offset, gap))],
        names=["id", "piece", "start", "length", "tokens", "sequence", "offset", "gap"],
    )


def _windows(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pieces packed window by window; numbers are unique over all tasks."""
    first = TaskContext.get().partitionId() << 32
    held, tokens = [], 0

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal first
        whole = pa.Table.from_batches(held).combine_chunks()
        for batch in whole.to_batches():
            out = _placed(batch, capacity, first)
            first += batch.num_rows
            for at in range(0, out.num_rows, 4096):
                yield out.slice(at, 4096)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            tokens += sum(batch.column("length").to_pylist())
        if tokens >= WINDOW_TOKENS:
            yield from packed()
            held, tokens = [], 0
    if held:
        yield from packed()


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``sequence`` and ``offset``. A document ends with ``end_id``; only longer ones than
    ``capacity`` are cut, and then only the first piece is shorter than a sequence. NULL
    and empty texts are packed as their end id alone, repeated rows each for themselves.
    ``tokenizer`` is the JSON text of a byte-level tokenizer. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizers[tokenizer].encode_ordinary
        for batch in batches:
            rows, piece, start, tokens = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4").tobytes()
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    piece.append(n)
                    start.append(a)
                    tokens.append(ids[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(t) // 4 for t in tokens], pa.int64()),
                    pa.array(tokens, pa.binary()),
                ],
                names=["id", "piece", "start", "length", "tokens"],
            )

    columns = f"id {id_type}, piece int, start bigint, length bigint, tokens binary"
    placed = f"{columns}, sequence bigint, offset bigint, gap bigint"
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = saved(narrow.mapInArrow(lambda batches: _windows(pieces(batches), capacity), placed), "packed")
    wide = F.col("gap") > capacity * WIDE_GAP
    opened = first.filter(wide)
    tasks = 1 + opened.count() // OPEN_PIECES
    again = (
        opened.select("id", "piece", "start", "length", "tokens")
        .repartition(tasks)
        .mapInArrow(lambda batches: _windows(batches, capacity), placed)
        .withColumn("sequence", -1 - F.col("sequence"))
    )
    return first.filter(~wide).unionByName(again).drop("gap")
