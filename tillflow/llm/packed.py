"""Whole texts as flat byte arrays, so that words, lines and n-grams of many
documents are found and hashed by a few numpy passes instead of a loop per word.

A :class:`Chunk` holds neighbouring documents of an Arrow batch: their UTF-8
bytes end to end and the offset where each begins. Words are maximal runs of
bytes outside ``[\\x20\\x09-\\x0D]``; those six are ASCII, so they never occur
inside a multi-byte character. Hashes are 64 bits wide and depend only on the
bytes hashed, never on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # arrays derived from a chunk then stay in the processor cache

_U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# One random odd-looking value per byte, fixed by the seed, so every worker and every run agree.
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=_U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, _BASE, dtype=_U64)
            back = np.full(size, _BASE_INVERSE, dtype=_U64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> _U64(33))
    h *= _U64(0xFF51AFD7ED558CCD)
    h ^= h >> _U64(33)
    h *= _U64(0xC4CEB9FE1A85EC53)
    h ^= h >> _U64(33)
    return h


def salted(h: np.ndarray, salt) -> np.ndarray:
    """Hashes that differ for different salts (a scalar or one salt per element)."""
    return mix(h + np.asarray(salt, dtype=_U64) * _U64(0x9E3779B97F4A7C15) + _U64(1))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair, from one running sum; equal runs hash alike."""
    up, down = _powers(len(codes) + 1)
    sums = np.empty(len(codes) + 1, dtype=_U64)
    sums[0] = 0
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))


def windows(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``width`` neighbours that stay inside one
    of the segments ``bounds[i]:bounds[i + 1]``."""
    if len(codes) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U64)
    fits = np.ones(len(codes) - width + 1, dtype=bool)
    inner = bounds[1:-1]
    for back in range(1, width):
        at = inner - back
        fits[at[(at >= 0) & (at < len(fits))]] = False
    at = np.flatnonzero(fits)
    return at, range_hashes(codes, at, at + width)


class Chunk:
    """Neighbouring documents of a batch: rows ``first:last``, bytes ``data``, offsets ``at``."""

    def __init__(self, first: int, last: int, data: np.ndarray, at: np.ndarray):
        self.first, self.last, self.data, self.at = first, last, data, at
        self.full = np.flatnonzero(at[1:] > at[:-1])  # documents with at least one byte

    def __len__(self) -> int:
        return self.last - self.first

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each byte range (in order of ``starts``); with ``lower``, A-Z count as a-z."""
        codes = _BYTE_CODE[LOWER] if lower else _BYTE_CODE
        out, i = np.empty(len(starts), dtype=_U64), 0
        while i < len(starts):
            j = int(np.searchsorted(starts, starts[i] + CHUNK_BYTES, side="right"))
            low, high = starts[i], ends[i:j].max()
            out[i:j] = range_hashes(codes[self.data[low:high]], starts[i:j] - low, ends[i:j] - low)
            i = j
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each document (one more
        entry than documents)."""
        inside = ~_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        if len(self.full):
            heads, tails = self.at[self.full], self.at[self.full + 1] - 1
            begins[heads], ends[tails] = inside[heads], inside[tails]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.at)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every \\n-separated line (an empty text is one empty line),
        and the first line of each document."""
        breaks = np.flatnonzero(self.data == 0x0A)
        docs_before = np.searchsorted(self.at[1:], breaks, side="right")
        first = np.arange(len(self) + 1) + np.searchsorted(breaks, self.at)
        starts = np.empty(first[-1], dtype=np.int64)
        ends = np.empty(first[-1], dtype=np.int64)
        starts[first[:-1]], ends[first[1:] - 1] = self.at[:-1], self.at[1:]
        order = np.arange(len(breaks)) + docs_before
        ends[order], starts[order + 1] = breaks, breaks + 1
        return starts, ends, first

    def per_document(self, mask: np.ndarray) -> np.ndarray:
        """Number of true bytes of ``mask`` in each document."""
        out = np.zeros(len(self), dtype=np.int64)
        if len(self.full):
            out[self.full] = np.add.reduceat(mask, self.at[self.full], dtype=np.int64)
        return out

    def in_words(self) -> np.ndarray:
        """True for each byte that begins a code point inside a word."""
        return ~_SPACE[self.data] & ((self.data & 0xC0) != 0x80)

    def text(self, doc: int) -> bytes:
        return self.data[self.at[doc] : self.at[doc + 1]].tobytes()


def trimmed(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges without leading and trailing white space; an all-blank range becomes empty."""
    solid = np.flatnonzero(~_SPACE[chunk.data])
    if not len(solid):
        return starts, starts.copy()
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = high > low
    new_starts = np.where(filled, solid[np.minimum(low, len(solid) - 1)], starts)
    return new_starts, np.where(filled, solid[high - 1] + 1, starts)


def code_points(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of code points in each byte range."""
    heads = np.zeros(len(chunk.data) + 1, dtype=np.int32 if len(chunk.data) < 1 << 31 else np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=heads[1:])
    return heads[ends] - heads[starts]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; null counts as the empty text.
    A longer document makes a chunk of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last
