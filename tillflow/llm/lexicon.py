"""A lexicon as a minimal acyclic automaton: words share their prefixes and their suffixes,
and each word has a number, the count of words before it. Four flat arrays in one file hold
it, so a process maps the file instead of loading it."""

from __future__ import annotations

import mmap
import tempfile
from itertools import accumulate

import numpy as np


def compile_lexicon(words: list[bytes]) -> bytes:
    """The automaton of the distinct ``words`` (sorted, none empty) as bytes for :class:`Lexicon`.

    Words are added in order. Once a word leaves a branch, that branch can't change any
    more: a state with the same outgoing edges and finality is looked up and shared.
    """
    states: list[tuple[bool, tuple]] = []  # (ends a word, ((byte, target), ...))
    known: dict[tuple[bool, tuple], int] = {}
    path: list[list] = [[False, []]]  # the branch of the latest word: finality and edges so far

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            label, _ = path[-1][1][-1]
            path[-1][1][-1] = (label, known[state])

    previous = b""
    for word in words:
        shared = 0
        while shared < len(previous) and shared < len(word) and previous[shared] == word[shared]:
            shared += 1
        close(shared)
        for label in word[shared:]:
            path[-1][1].append((label, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))

    size = []  # words that each state leads to; a target always comes before its source
    skip: list[int] = []
    for final, edges in states:
        steps = list(accumulate((size[target] for _, target in edges), initial=int(final)))
        skip += steps[:-1]
        size.append(steps[-1])
    edges = [(state << 8 | label, target) for state, (_, out) in enumerate(states) for label, target in out]
    parts = [[key for key, _ in edges], [target for _, target in edges], skip, [final for final, _ in states]]
    sizes = np.array([len(states), len(edges)], dtype=np.int64)
    return sizes.tobytes() + b"".join(np.array(part, dtype=np.int64).tobytes() for part in parts)


class Lexicon:
    """A compiled lexicon, mapped from a file that vanishes with the process."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = np.frombuffer(self._map, dtype=np.int64)
        n_states, n_edges = numbers[:2]
        # Edges by source state and byte, where they lead, the words they pass, and final states.
        self.edges, self.target, self.skip, self.final = np.split(numbers[2:], np.cumsum([n_edges] * 3))
        self.root = n_states - 1

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1 if it isn't in the lexicon. All
        words take a step at a time; those without an edge drop out."""
        out = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.edges):
            return out
        left, at = np.arange(len(starts)), starts.copy()
        state, number = np.full(len(starts), self.root), np.zeros(len(starts), dtype=np.int64)
        while len(left):
            over = at == ends[left]
            accepted = over & (self.final[state] == 1)
            out[left[accepted]] = number[accepted]
            left, at, state, number = left[~over], at[~over], state[~over], number[~over]
            step = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.edges, step), len(self.edges) - 1)
            there = self.edges[edge] == step
            edge = edge[there]
            left, at, state, number = left[there], at[there] + 1, self.target[edge], number[there] + self.skip[edge]
        return out
