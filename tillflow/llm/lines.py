"""Line dedup: drop lines that many documents share, except where the last of them holds it.

Each block of documents sends the distinct hashes of its lines to shards. A shard builds a
minimal perfect hash over its distinct line hashes, which indexes compact arrays: a 32-bit
fingerprint, the number of documents and the largest document id. The blocks' lines probe
these arrays, and only lines to be dropped are reported back; lines are never joined.

Defined results: a null or empty text is one empty line and stays as the empty text; a
null doc_id counts as the smallest id; rows that repeat a doc_id count as one document and
are all cleaned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm import blocks, packed
from tillflow.llm.tables import documents

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
_NO_ID = np.iinfo(np.int64).min


class PerfectHash:
    """Numbers each of n distinct 64-bit keys from 0 to n - 1, at a few bits a key.

    Keys are thrown into a bit array of twice their number; those alone in their place are
    settled there, the rest go on to the next, smaller array. A key's number is the count
    of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int]] = []
        words, at = [], 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.levels.append((at, size))
            keys, at = keys[~alone[place]], at + size
        self.words = np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (packed.salted(keys, level + 1) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; -1 for keys known to be absent (others may get any number)."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (at, size) in enumerate(self.levels):
            place = at + self._place(keys[open_], level, size)
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            there = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[there]] = (self.before[place >> 6] + below)[there]
            open_ = open_[~there]
        return out


class LineIndex:
    """For each distinct line hash: fingerprint, number of documents and largest id."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, last: np.ndarray):
        distinct = np.sort(keys)
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(distinct) else distinct
        self.number = PerfectHash(distinct)
        self.fingerprint = np.zeros(len(distinct), dtype=np.uint32)
        self.count = np.zeros(len(distinct), dtype=np.int64)
        self.last = np.full(len(distinct), _NO_ID, dtype=np.int64)
        at = self.number(keys)
        self.fingerprint[at] = keys.astype(np.uint32)
        np.add.at(self.count, at, counts)
        np.maximum.at(self.last, at, last)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents (0 if unknown) and largest id for each key."""
        at = self.number(keys)
        known = (at >= 0) & (self.fingerprint[at] == keys.astype(np.uint32))
        return np.where(known, self.count[at], 0), self.last[at]


def line_keys(chunk: packed.Chunk) -> tuple[np.ndarray, ...]:
    """Start, end, hash and usability of each line, and the first line of each document."""
    starts, ends, first = chunk.lines()
    low, high = packed.trimmed(chunk, starts, ends)
    long_enough = packed.code_points(chunk, low, high) >= MIN_LENGTH
    return starts, ends, chunk.hashes(low, high, lower=True), long_enough, first


def _ids(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["doc_id"]
    return column.fill_null(_NO_ID).to_numpy() if column.null_count else column.to_numpy()


def _without(chunk: packed.Chunk, starts, ends, first, stays) -> pa.Array:
    """The documents' texts with only the lines that stay, joined by newlines."""
    edge = np.zeros(len(chunk.data) + 1, dtype=np.int8)
    kept = np.flatnonzero(stays)
    owner = np.searchsorted(first, kept, side="right") - 1
    follows = np.append(False, owner[1:] == owner[:-1]) if len(kept) else np.zeros(0, dtype=bool)
    np.add.at(edge, starts[kept] - follows, 1)  # a later line brings the newline before it
    np.subtract.at(edge, ends[kept], 1)
    mask = np.cumsum(edge[:-1], dtype=np.int8) > 0
    sizes = chunk.per_document(mask)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(chunk), pa.py_buffer(offsets), pa.py_buffer(chunk.data[mask]))


def drop_shared_lines(docs: DataFrame, *more: str) -> DataFrame:
    """``(doc_id, text, *more, n_lines, n_dropped)``: the texts without shared lines.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    Keys of :data:`MIN_LENGTH` code points or more in :data:`MIN_DOCUMENTS` documents or
    more lose all their lines except in the document with the largest id.
    """
    docs, shards = blocks.in_blocks(documents(docs, *more))

    def send(table: pa.Table) -> pa.Table:
        keys, ids = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        own = _ids(table)
        for chunk in packed.chunks(table["text"]):
            _, _, hashes, usable, first = line_keys(chunk)
            keys.append(hashes[usable])
            ids.append(np.repeat(own[chunk.first : chunk.last], np.diff(first))[usable])
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])) if len(keys) else np.zeros(0, bool)
        keys, ids = keys[fresh], ids[fresh]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        counts = np.diff(np.append(heads, len(keys)))
        return blocks.pieces(table["block"][0].as_py(), shards, keys[heads], counts, ids[heads + counts - 1])

    def answer(table: pa.Table) -> pa.Table:
        asked = blocks.arrays(table["keys"], np.uint64)
        index = LineIndex(np.concatenate(asked), np.concatenate(blocks.arrays(table["first"], np.int64)),
                          np.concatenate(blocks.arrays(table["second"], np.int64)))
        keys, last = [], []
        for part in asked:
            count, owner = index.probe(part)
            shared = count >= MIN_DOCUMENTS
            keys.append(part[shared].tobytes())
            last.append(owner[shared].tobytes())
        return blocks.message(table["block"].to_pylist(), table["shard"], keys, last, [None] * len(keys))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = blocks.joined(blocks.arrays(answers["keys"], np.uint64), np.uint64)
        last = blocks.joined(blocks.arrays(answers["first"], np.int64), np.int64)
        order = np.argsort(shared)
        shared, last = shared[order], last[order]
        own = _ids(table)
        texts, n_lines, n_dropped = [], [], []
        for chunk in packed.chunks(table["text"]):
            starts, ends, hashes, usable, first = line_keys(chunk)
            drop = np.zeros(len(starts), dtype=bool)
            if len(shared):
                at = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
                owner = np.repeat(own[chunk.first : chunk.last], np.diff(first))
                drop = usable & (shared[at] == hashes) & (last[at] != owner)
            texts.append(_without(chunk, starts, ends, first, ~drop))
            n_lines.append(np.diff(first))
            n_dropped.append(np.diff(np.concatenate(([0], np.cumsum(drop)))[first]))
        out = {"doc_id": table["doc_id"], "text": pa.chunked_array(texts, pa.string())}
        out |= {name: table[name] for name in more}
        return pa.table(out | {"n_lines": blocks.joined(n_lines, np.int64), "n_dropped": blocks.joined(n_dropped, np.int64)})

    found = docs.groupBy("block").applyInArrow(send, blocks.MESSAGE).groupBy("shard").applyInArrow(answer, blocks.MESSAGE)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("block").schema)
    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(clean, f"{schema}, n_lines long, n_dropped long")
