"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merging is never simulated over a whole text. An Aho-Corasick automaton finds the longest
piece at a position; the encoder takes it, checks that it may stand after the piece before
it, and goes back to a shorter one when it cannot go on. Two neighbours are compatible if
merging their joined characters gives the same two pieces again; a sequence whose
neighbours all are is the one that merging gives. A field remembers positions from which
no end was reached, so that the work stays linear.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paperlake.llm.worker_cache import Remembered

SPACE = "▁"
#: A word with the spaces before it. No piece may reach from a word into the next space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Letters, or other characters, with the spaces before them. No piece may hold both.
RUN = regex.compile(rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}]+|{SPACE}+")
UNKNOWN = " ⁇ "

codecs.register_error("each-byte", lambda error: ("\ufffd", error.start + 1))


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    ``model`` is the content of the model file. The model must keep texts as they are
    (identity normalisation, a space put first, no white space removed) and its pieces may
    not cross from letters to other characters or into a space; that is usual for models
    with byte fallback, and checked.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(count)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(count) if library.is_byte(i)}
        self.end = library.eos_id()
        hidden = {i for i in range(count) if library.is_control(i)}
        special = {*self.bytes.values(), *hidden, library.unk_id()}
        self.surfaces = [b"" if i in hidden else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.surfaces[library.unk_id()] = UNKNOWN.encode()
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(len(RUN.findall(p)) > 1 for p in self.ids) or library.normalize(" Å\n a ") != f"{SPACE}{SPACE}Å\n{SPACE}a{SPACE}":
            raise ValueError("the model normalises texts or has pieces that reach from letters or signs into others")
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        made = {p for p in self.ids if self.merged(p) == [p]}  # others never come out of merging
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in made), "") for p in made}
        self.reach = max(map(len, made))
        self.automaton = ahocorasick.Automaton()
        for piece in made:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = Remembered(lambda pair: self.merged("".join(pair)) == [*pair], limit=1 << 18)
        self.words = Remembered(self.encode_word, limit=1 << 18, longest=64)

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short string: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            options = [(-self.scores[joined], i) for i in range(len(parts) - 1) if (joined := parts[i] + parts[i + 1]) in self.scores]
            if not options:
                break
            i = min(options)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as 32-bit numbers; its runs of letters and of signs are remembered too."""
        if word.lstrip(SPACE).isalpha() or len(runs := RUN.findall(word)) == 1:
            return self.encode_run(word)
        return b"".join([self.words[run] for run in runs])

    def encode_run(self, word: str) -> bytes:
        """Ids of a string that no piece reaches out of, as 32-bit numbers."""
        compatible, shorter, longest, size = self.compatible, self.shorter, self.automaton.iter_long, len(word)
        reach, failed = self.reach, bytearray(size + 1)
        taken: list[str] = []
        at, before, piece = 0, "", None
        while at < size:
            if piece is None:
                last, piece = next(longest(word[at : at + reach]), (0, ""))
                if last + 1 != len(piece):  # it starts later
                    piece = ""
                if not piece:  # a character without a piece stands alone; nothing merges with it
                    taken.append(word[at])
                    at, before, piece = at + 1, "", None
                    continue
            while piece:
                end = at + len(piece)
                if not failed[end] and (not before or compatible[before, piece]):
                    taken.append(piece)
                    at, before, piece = end, piece, None
                    break
                piece = shorter[piece]
            else:
                failed[at] = 1  # what comes before a place is settled by the text, so this holds for all ways to it
                at -= len(before)
                piece = shorter[taken.pop()]
                before = taken[-1] if taken and taken[-1] in self.ids else ""
        ids = array("i")
        for piece in taken:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` without start or end ids; an empty text has none."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORD.findall(marked))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space put first; bytes that form no character become U+FFFD."""
        surfaces = self.surfaces
        joined = b"".join([surfaces[i] for i in ids])
        first = next((i for i in ids if surfaces[i]), None)
        if first is not None and self.pieces[first].startswith(SPACE):
            joined = joined[1:]
        return joined.decode(errors="each-byte")


_codecs = Remembered(PieceCodec, limit=4)


#: Texts whose results are handed on together.
TEXTS_PER_BATCH = 256


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``ids`` (with the end id) and ``decoded``, the text that they give.

    ``model`` is the content of the model file. NULL and empty texts have the end id alone.
    Repeated rows are each encoded. Other columns, whatever their names, are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs[model]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_BATCH):
                part = batch.slice(at, TEXTS_PER_BATCH)
                ids = [np.append(codec.encode(t or ""), np.int32(codec.end)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array([codec.decode(i.tolist()) for i in ids], pa.string())],
                    names=["id", "ids", "decoded"],
                )

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(encoded, f"id {id_type}, ids array<int>, decoded string")
