"""Formatting conversations as training text with a loss flag for each segment.

A template names the roles, which role may follow which, what marks a turn and which
roles' texts are trained on. A finite-state machine walks through each conversation's
turns in order, checks every step and emits text segments. Control strings inside roles
and texts are escaped reversibly, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads: ``opening`` role ``between`` text ``closing``.

    ``follows`` maps each state (``START`` or the last role) to the roles allowed next.
    ``control`` lists further strings that must not appear unescaped, because a tokenizer
    gives them a meaning. A control string is escaped by a backslash after its first
    character, and one more if it already has some.
    """

    opening: str = "<|turn|>"
    between: str = "<|text|>"
    closing: str = "<|end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self):
        strings = {self.opening, self.between, self.closing, *self.control}
        if any(len(s) < 2 or first in s[1:] or "\\" in s for s in strings for first in {t[:1] for t in strings}):
            raise ValueError("control strings need two characters or more, and none may start inside another")

    def _inside_control(self, backslashes: str) -> re.Pattern:
        """Matches ``backslashes`` after the first character of a control string."""
        strings = sorted({self.opening, self.between, self.closing, *self.control})
        return re.compile("|".join(f"(?<={re.escape(s[0])}){backslashes}(?={re.escape(s[1:])})" for s in strings))

    def escaper(self) -> Callable[[str], str]:
        places = self._inside_control(r"\\*")
        return lambda text: places.sub(lambda m: "\\" + m[0], text)

    def unescaper(self) -> Callable[[str], str]:
        places = self._inside_control(r"\\+")
        return lambda text: places.sub(lambda m: m[0][1:], text)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Segments (``conversation``, ``place``, ``segment``, ``loss``, ``in_order``) of all turns.

    The segments of a conversation lie together and in order in one partition; joined,
    they are its formatted text. ``loss`` marks what is trained on. ``in_order`` is false
    from the first turn that the template does not allow; such turns are still formatted.
    NULL roles and texts count as empty. Turns are sorted by number, then role and text, so
    repeated rows stay, side by side. Rows with a NULL conversation form one of their own.
    Turns are streamed: no conversation is held whole. Other columns are not read.
    """
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    id_type = turns.schema[conversation].dataType
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), plain(role).alias("role"), plain(text).alias("text")
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        safe = template.escaper()

        def emitted(schema_type: list) -> Iterator[tuple]:
            current, state, valid, places = object(), START, True, count()
            for batch in batches:
                schema_type[:] = [batch.schema.field("conversation").type]
                for conv, _, who, said in _rows(batch):
                    if conv != current:
                        current, state, valid, places = conv, START, True, count()
                    valid = valid and who in template.follows.get(state, ())
                    state = who
                    yield conv, next(places), template.opening + safe(who) + template.between, False, valid
                    yield conv, next(places), safe(said), who in template.trained, valid
                    yield conv, next(places), template.closing, False, valid

        yield from _typed(emitted, ["conversation", "place", "segment", "loss", "in_order"], [pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    return ordered.mapInArrow(
        segments, f"conversation {id_type.simpleString()}, place bigint, segment string, loss boolean, in_order boolean"
    )


def _typed(emitted, names: list[str], rest: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Batches of what ``emitted`` yields; it puts the type of the first column into its argument."""
    first: list[pa.DataType] = []
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), [*first, *rest], strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    for row in emitted(first):
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield batch()
            held.clear()
    if held:
        yield batch()


def read_back(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Digests of each conversation, parsed from its formatted text.

    ``segments`` must come straight from ``format_conversations``. Returns
    ``conversation``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed
    for each turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the
    loss flags), ``formatted_chars`` and ``in_order``.
    """
    id_type = segments.schema["conversation"].dataType.simpleString()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = template.unescaper()

        def emitted(schema_type: list) -> Iterator[tuple]:
            current = None
            for batch in batches:
                schema_type[:] = [batch.schema.field("conversation").type]
                for conv, place, segment, loss, valid in _rows(batch):
                    if place == 0:
                        if current:
                            yield current.row()
                        current = _Reading(conv)
                    current.add(segment, loss, valid, template, plain)
            if current:
                yield current.row()

        names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        yield from _typed(emitted, names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()])

    return segments.mapInArrow(
        summaries,
        f"conversation {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean",
    )


class _Reading:
    """What has been read of one conversation; only the text of an unfinished turn is held."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.trained = sha256(), sha256()
        self.in_order, self.open = True, ""

    def add(self, segment: str, loss: bool, in_order: bool, template: ChatTemplate, plain) -> None:
        self.chars += len(segment)
        self.in_order = in_order
        if loss:
            text = plain(segment)
            self.loss_chars += len(text)
            self.trained.update(text.encode())
        self.open += segment
        while template.closing in self.open:
            turn, _, self.open = self.open.partition(template.closing)
            role, _, text = turn.removeprefix(template.opening).partition(template.between)
            self.turns += 1
            self.all.update(f"{plain(role)}\n{plain(text)}\n".encode())

    def row(self) -> tuple:
        return (
            self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.trained.hexdigest(), self.chars, self.in_order,
        )
