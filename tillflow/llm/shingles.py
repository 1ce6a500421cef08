"""Word shingles of whole texts, as sets of hashes, and minhash signatures of these sets."""

from __future__ import annotations

import numpy as np

from tillflow.llm import packed

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(chunk: packed.Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, one document after the other, and
    where each document's begin (one more entry than documents).

    A shingle is ``width`` neighbouring words, A-Z in lower case. A text with fewer words
    is one shingle as a whole; without words it has none. Hashes keep the bits that the
    numbers of a chunk's documents leave free, 48 or more for chunks of usual size.
    """
    starts, ends, first = chunk.words()
    words = chunk.hashes(starts, ends, lower=True)
    at, hashes = packed.windows(words, first, width)
    document = np.searchsorted(first, at, side="right") - 1
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        hashes = np.concatenate([hashes, packed.range_hashes(words, first[short], first[short + 1])])
        document = np.concatenate([document, short])
    free = np.uint64(64 - max(16, len(chunk).bit_length()))
    keys = np.sort(document.astype(np.uint64) << free | packed.mix(hashes) >> (np.uint64(64) - free))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    begins = np.searchsorted(keys, np.arange(len(chunk) + 1, dtype=np.uint64) << free)
    return packed.mix(keys & ((np.uint64(1) << free) - np.uint64(1))), begins


def signatures(shingles: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set: an id that equal sets share, and ``length`` 16-bit minhashes.
    Two sets agree in each minhash with a probability equal to their similarity."""
    filled = np.flatnonzero(begins[1:] > begins[:-1])
    heads = begins[filled]
    if not len(heads):
        return np.zeros(0, dtype=np.int64), np.zeros((0, length), dtype=np.uint16)
    sizes = (begins[filled + 1] - heads).astype(np.uint64)
    ids = packed.salted(np.add.reduceat(packed.mix(shingles + _GOLDEN), heads), sizes).view(np.int64)
    out = np.empty((len(heads), length), dtype=np.uint16)
    seeds = packed.mix(np.arange(1, 2 * length + 1, dtype=np.uint64) * _GOLDEN)
    for i in range(length):
        least = np.minimum.reduceat((shingles ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1)), heads)
        out[:, i] = packed.mix(least) >> np.uint64(48)
    return ids, out
