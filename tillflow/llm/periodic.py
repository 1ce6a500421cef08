"""Stretches of a text that repeat the same words over and over.

A *run* is a stretch of words with a smallest period, at least four times as long as that
period, that no neighbouring word extends. All runs of a text are found on a grammar of it:
word pairs that occur often are replaced by a symbol of their own, the most frequent first
(Re-Pair), until few are left; what remains is paired off neighbour by neighbour. A symbol
stands for the same words wherever it occurs, so the runs that cross the boundary between
its two halves are looked for once, then carried to every place where the text derives it.
A run is found whole at the smallest symbol that holds it; the parts of it that smaller
symbols hold are merged into it.

Such a run holds two full periods on one side of the boundary, next to it. So a symbol is
asked only whether a square ends or begins at its boundary; squares found are extended as
far as they go, by bisection on fingerprints of 64 bits.

The texts of a chunk share one grammar. Everything happens inside a map over the documents,
so nothing is shuffled, and memory is bounded by a chunk or by the longest text.

Defined results: a null or blank text has no words, no runs and collapses to the empty text;
repeated rows are treated alike, each on its own; columns beyond ``doc_id`` and ``text`` are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm import packed
from tillflow.llm.tables import documents

#: Periods that fit in a run, and words in the shortest run.
MIN_PERIODS = 4
MIN_WORDS = 6

#: Pairing by frequency ends when a round would replace less than one symbol in so many.
_WORTHWHILE = 64
#: Squares asked for at a time, which bounds memory for very long texts.
_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)

RUNS = "array<struct<start: long, length: long, period: long>>"
SCHEMA = f"doc_id long, n_words long, runs {RUNS}, collapsed string"


class Grammar(NamedTuple):
    """Symbols that stand for two others each. Numbers below ``words`` are words; symbol
    ``words + i`` is ``left[i]`` followed by ``right[i]``, and first stands at ``start[i]``.
    ``roots`` holds the symbol of each text with words, ``size`` the words of every symbol."""

    words: int
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    size: np.ndarray
    roots: np.ndarray


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Positions of pairs to replace: pairs found twice or more that outnumber the pairs they
    overlap. In a row of one symbol every other pair is taken. ``joined`` marks neighbours
    within a text."""
    pairs = symbols[:-1] << 32 | symbols[1:]
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.where(joined & (counts[which] > 1), counts[which] * len(counts) + which + 1, 0)
    edge = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))  # where a stretch of one pair begins
    height = rank[edge]
    peak = (height > np.append(0, height[:-1])) & (height > np.append(height[1:], 0))
    length = np.diff(np.append(edge, len(rank)))
    offset = np.arange(len(rank)) - np.repeat(edge, length)
    return np.flatnonzero(np.repeat(peak, length) & (offset % 2 == 0))


def build_grammar(words: np.ndarray, first: np.ndarray) -> Grammar:
    """The grammar of word numbers ``words``; text ``i`` holds ``first[i]:first[i + 1]``."""
    n_words = int(words.max()) + 1 if len(words) else 0
    symbols, at = words.astype(np.int64), np.arange(len(words))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    size = np.ones(n_words, dtype=np.int64)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    by_frequency = True
    while True:
        joined = text[1:] == text[:-1]
        if not joined.any():
            break
        if by_frequency:
            take = _frequent_pairs(symbols, joined)
            by_frequency = len(take) * _WORTHWHILE > len(symbols)
        if not by_frequency:
            head = np.flatnonzero(np.append(True, ~joined))
            offset = np.arange(len(symbols)) - np.repeat(head, np.diff(np.append(head, len(symbols))))
            take = np.flatnonzero(joined & (offset[:-1] % 2 == 0))
        pairs = symbols[take] << 32 | symbols[take + 1]
        new, where, which = np.unique(pairs, return_index=True, return_inverse=True)
        left, right = new >> 32, new & 0xFFFFFFFF
        parts.append((left, right, at[take[where]]))
        symbols[take] = len(size) + which
        size = np.append(size, size[left] + size[right])
        stays = np.ones(len(symbols), dtype=bool)
        stays[take + 1] = False
        symbols, at, text = symbols[stays], at[stays], text[stays]
    left, right, start = (np.concatenate([p[i] for p in parts] or [np.zeros(0, dtype=np.int64)]) for i in range(3))
    return Grammar(n_words, left, right, start, size, symbols)


class _Fingerprints:
    """Compares stretches of ``codes`` by running sums."""

    def __init__(self, codes: np.ndarray):
        self.power = np.full(len(codes) + 1, _BASE)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.append(np.uint64(0), np.cumsum(codes * self.power[:-1], dtype=np.uint64))

    def same(self, a: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``codes[a:a + length]`` stands again ``shift`` further on."""
        b = a + shift
        return (self.sums[a + length] - self.sums[a]) * self.power[shift] == self.sums[b + length] - self.sums[b]

    def reach(self, a: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` on (or before it, with ``back``) stand again ``shift``
        further on, ``most`` at the highest."""
        out = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = out + step
            fits = np.flatnonzero(longer <= most)
            begin = a[fits] - longer[fits] if back else a[fits]
            good = fits[self.same(begin, shift[fits], longer[fits])]
            out[good] = longer[good]
        return out


def _crossing_runs(grammar: Grammar, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, within it: symbol, start in it, length, period."""
    low, size = grammar.start, grammar.size[grammar.words :]
    middle, high = low + grammar.size[grammar.left], low + size
    longest = np.where(size >= MIN_WORDS, size // MIN_PERIODS, 0)
    ends = np.cumsum(longest)
    prints = _Fingerprints(codes)
    found = [np.zeros((4, 0), dtype=np.int64)]
    for begin in range(0, int(ends[-1]) if len(ends) else 0, _SLICE):
        number = np.arange(begin, min(begin + _SLICE, ends[-1]))
        owner = np.searchsorted(ends, number, side="right")
        period = number - (ends[owner] - longest[owner]) + 1
        b, lo, hi = middle[owner], low[owner], high[owner]
        squares = []
        for square in (b - 2 * period, b):  # one ends at the middle, one begins there
            inside = np.flatnonzero((square >= lo) & (square + 2 * period <= hi))
            a, p = square[inside], period[inside]
            alike = (codes[a] == codes[a + p]) & (codes[a + p - 1] == codes[a + 2 * p - 1])
            inside, a, p = inside[alike], a[alike], p[alike]
            whole = prints.same(a, p, p)
            squares.append((inside[whole], a[whole]))
        i, a = (np.concatenate(x) for x in zip(*squares))
        p, lo, hi = period[i], lo[i], hi[i]
        start = a - prints.reach(a, p, a - lo, back=True)
        end = a + 2 * p + prints.reach(a + p, p, hi - a - 2 * p, back=False)
        long = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * p)) & (start < b[i]) & (end > b[i])
        found.append(np.stack([owner[i], start - lo, end - start, p])[:, long])
    owner, start, length, period = np.concatenate(found, axis=1)
    return _smallest_periods(owner, start, length, period)


def _smallest_periods(owner, start, length, period) -> tuple[np.ndarray, ...]:
    """One row for each owner, start and length: a multiple of a period is no period of its own."""
    order = np.lexsort((period, length, start, owner))
    owner, start, length, period = owner[order], start[order], length[order], period[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return owner[new], start[new], length[new], period[new]


def _everywhere(grammar: Grammar, runs: tuple[np.ndarray, ...], roots_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of symbols at all positions where the texts derive them: start, length, period."""
    owner, start, length, period = runs
    words, n = grammar.words, len(grammar.left)
    begin, end = np.searchsorted(owner, np.arange(n)), np.searchsorted(owner, np.arange(n), side="right")
    holds = np.zeros(words + n, dtype=bool)  # symbols with runs in them, at any depth
    holds[words + owner] = True
    changed = True
    while changed:
        inner = holds[words:] | holds[grammar.left] | holds[grammar.right]
        changed = bool((inner != holds[words:]).any())
        holds[words:] = inner
    out = [np.zeros((3, 0), dtype=np.int64)]
    symbols, at = grammar.roots, roots_at
    while True:
        live = holds[symbols]
        symbols, at = symbols[live] - words, at[live]
        if not len(symbols):
            break
        count = end[symbols] - begin[symbols]
        place = np.repeat(np.arange(len(symbols)), count)
        run = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + begin[symbols][place]
        out.append(np.stack([at[place] + start[run], length[run], period[run]]))
        left, right = grammar.left[symbols], grammar.right[symbols]
        symbols, at = np.concatenate((left, right)), np.concatenate((at, at + grammar.size[left]))
    return tuple(np.concatenate(out, axis=1))


def find_runs(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start, then period. ``codes`` are hashes of
    words; text ``i`` holds ``first[i]:first[i + 1]``, and no run leaves its text."""
    grammar = build_grammar(np.unique(codes, return_inverse=True)[1], first)
    filled = first[:-1][np.diff(first) > 0]
    start, length, period = _everywhere(grammar, _crossing_runs(grammar, codes), filled)
    # Of one period, keep the stretches that no other holds.
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reach = start + length + period * (len(codes) + 1)
    whole = np.ones(len(reach), dtype=bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    _, start, length, period = _smallest_periods(np.zeros(whole.sum(), dtype=np.int64), start[whole], length[whole], period[whole])
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` places inside one of the stretches."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _collapsed(chunk: packed.Chunk, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    kept = np.flatnonzero(keep)
    owner = np.searchsorted(first, kept, side="right") - 1
    more = np.append(owner[1:] == owner[:-1], False)[: len(kept)]  # another kept word of the text follows
    gaps = ends[kept[more]]
    data = chunk.data.copy()
    data[gaps] = 0x20
    used = _covered(starts[kept], ends[kept], len(data))
    used[gaps] = True
    offsets = np.concatenate(([0], np.cumsum(used)))[chunk.at]
    return pa.Array.from_buffers(pa.large_string(), len(chunk), [None, pa.py_buffer(offsets), pa.py_buffer(data[used])]).cast(pa.string())


def _analyse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in packed.chunks(batch["text"]):
            starts, ends, first = chunk.words()
            start, length, period = find_runs(chunk.hashes(starts, ends), first)
            drop = _covered(start + period, start + length, len(starts))
            text = np.searchsorted(first, start, side="right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(offsets), runs), _collapsed(chunk, starts, ends, first, ~drop)],
                ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of words, its runs (start word, length and period in words,
    by start, then period), and the text with each run collapsed to its first period."""
    return documents(docs).mapInArrow(_analyse, SCHEMA)
