"""A table from 64-bit keys to values in two flat arrays, asked for many keys at once."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


class HashTable:
    """Maps distinct unsigned keys (below 2**64 - 1) to values; ``missing`` for all others.

    Open addressing at a quarter's load: most keys are settled at the first place looked at.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing):
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, _FREE, dtype=np.uint64)
        self.values = np.full(1 << self.bits, missing, dtype=values.dtype)
        self.missing = missing
        keys, slot = keys.astype(np.uint64), self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == _FREE)
            at, who = np.unique(slot[free], return_index=True)
            who = free[who]
            self.keys[at], self.values[at] = keys[who], values[who]
            left = np.ones(len(keys), dtype=bool)
            left[who] = False
            keys, values, slot = keys[left], values[left], self._next(slot[left])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64, copy=False)
        slot = self._slot(keys)
        found, out = self.keys[slot], self.values[slot]
        differs = found != keys
        out[differs] = self.missing
        open_ = np.flatnonzero(differs & (found != _FREE))
        slot = slot[open_]
        while len(open_):
            slot = self._next(slot)
            found = self.keys[slot]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[hit]]
            going = ~hit & (found != _FREE)
            open_, slot = open_[going], slot[going]
        return out
