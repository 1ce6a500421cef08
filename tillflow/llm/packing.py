"""Packing token sequences of a fixed length for training, with next to no padding.

Documents are cut only where they are longer than a sequence. Each piece goes where the sum
of squares stays smallest, taken over the number of open sequences with each amount of room
left: that keeps all amounts about equally common, so that later pieces find a sequence they
fill exactly.

Pieces are dealt into groups of bounded size, packed at once, long pieces first. Those in
sequences that didn't fill up are dealt anew and packed again, until one group holds them all
or most of what is packed again stays open. No piece waits for more than its own group, so
memory is bounded, and the waste is that of the last round.

Defined results: a null or empty text has no tokens but the one that ends a document, and is
one piece; repeated rows are packed each on its own; further columns of ``pieces`` are kept,
whatever their names, except those that :func:`pack` adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm import bpe
from tillflow.llm.tables import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 20_000
#: Another round pays if it closes at least this share of what the last one left open.
MIN_CLOSED = 0.5

_ID_BYTES = 4
_NONE = 1 << 60
ADDED = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset", "room")]


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document's ids, and ``end`` behind them, in pieces of at most ``capacity``: the
    piece's number from 0, where it starts, its length, and its ids as packed little-endian
    32-bit integers."""
    closed = F.concat("ids", F.lit(end.to_bytes(_ID_BYTES, "little")))
    tokens = bpe.encode(docs, vocabulary).select("doc_id", closed.alias("ids"), (F.col("n_tokens") + 1).alias("n"))

    def piece(number: Column) -> Column:
        start = number * capacity
        return F.struct(number.alias("piece"), start.alias("start"), F.least(F.lit(capacity), F.col("n") - start).alias("length"),
                        F.substring("ids", start.cast("int") * _ID_BYTES + 1, F.lit(capacity * _ID_BYTES)).alias("ids"))

    numbers = F.sequence(F.lit(0), ((F.col("n") - 1) / capacity).cast("int"))
    return tokens.select("doc_id", F.inline(F.transform(numbers, piece))).withColumn("start", F.col("start").cast("long"))


class _OpenSequences:
    """Sequences with room left, by how much; ``squares`` changes by ``take[room]`` where one
    is used and by ``give[room]`` where one comes to have that room."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.take = np.full(capacity + 1, _NONE)
        self.give = np.ones(capacity + 1, dtype=np.int64)
        self.give[0] = 0  # a full sequence is closed

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and its offset there."""
        after = self.capacity - length
        change = self.take[length : self.capacity] + self.give[:after]
        best = int(change.argmin()) if after else 0
        if after and change[best] < self.give[after]:
            room = length + best
            sequence = self.by_room[room].pop()
            self._counted(room)
        else:
            room, sequence = self.capacity, self.count
            self.count += 1
        if room > length:
            self.by_room[room - length].append(sequence)
            self._counted(room - length)
        return sequence, self.capacity - room

    def _counted(self, room: int) -> None:
        n = len(self.by_room[room])
        self.take[room], self.give[room] = 1 - 2 * n if n else _NONE, 2 * n + 1


def _place_all(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_sequences = _OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequence[i], offset[i] = open_sequences.place(int(lengths[i]))
    room = capacity - np.bincount(sequence, weights=lengths, minlength=1).astype(np.int64)
    return sequence, offset, room[sequence]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset in it and room left at its end for each piece, longest pieces first.
    Sequences that stay open are packed anew as long as that saves some."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    sequence, offset, room = _place_all(lengths, capacity)
    while len(loose := np.flatnonzero(room > 0)):
        again = _place_all(lengths[loose], capacity)
        if again[0].max() + 1 >= len(np.unique(sequence[loose])):
            break
        sequence[loose], offset[loose], room[loose] = again[0] + sequence.max() + 1, *again[1:]
    return sequence, offset, room


def _pack_round(pieces: DataFrame, capacity: int, groups: int, number: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if not group:
            return
        table = pa.Table.from_batches(group)
        sequence, offset, room = pack_lengths(table["length"].to_numpy(), capacity)
        first = number << 56 | TaskContext.get().partitionId() << 28
        for field, values in zip(ADDED, (first + sequence, offset, room)):
            table = table.append_column(field.name, pa.array(values))
        yield from table.to_batches()

    schema = T.StructType([*pieces.schema.fields, *ADDED])
    return stored(pieces.repartition(groups).mapInArrow(run, schema))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any rows with a ``length``) with the ``sequence_id`` each goes to, its
    ``offset`` there, without gaps from 0, and the ``room`` left at the sequence's end."""
    left = stored(pieces.drop(*[field.name for field in ADDED]))
    columns, done, number, n = left.columns, None, 0, left.count()
    while True:
        groups = max(1, ceil(n / group_pieces))
        placed = _pack_round(left, capacity, groups, number)
        loose = placed.where("room > 0")
        n_loose = loose.count() if groups > 1 else 0
        last = groups == 1 or n_loose > (1 - MIN_CLOSED) * n
        full = placed if last else placed.where("room = 0")
        done = full if done is None else done.unionByName(full)
        if last:
            return done
        left, n, number = loose.select(columns), n_loose, number + 1


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
