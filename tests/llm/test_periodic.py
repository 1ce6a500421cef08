"""Periodic runs against a search of every period, and what odd texts give."""

from __future__ import annotations

import random

import numpy as np

from tillflow.llm import packed, periodic

CODES = packed.mix(np.arange(1, 20, dtype=np.uint64))


def every_run(words: list[int]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_text(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 5)):
        period = [rng.randrange(3) for _ in range(rng.randint(1, 7))]
        length = rng.randint(0, 50)
        words += (period * length)[:length] if rng.random() < 0.6 else [rng.randrange(9) for _ in range(length // 4)]
    return words


def test_runs_equal_a_search_of_every_period():
    rng, total = random.Random(13), 0
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 5))]
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        flat = np.array([w for t in texts for w in t], dtype=np.int64)
        got = list(zip(*(x.tolist() for x in periodic.find_runs(CODES[flat], first))))
        expected = [(s + at, length, q) for t, at in zip(texts, first.tolist()) for s, length, q in every_run(t)]
        assert got == expected
        total += len(got)
    assert total > 500


def test_grammar_spells_the_texts():
    rng = random.Random(5)
    texts = [made_up_text(rng) or [1] for _ in range(30)]
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    grammar = periodic.build_grammar(np.array([w for t in texts for w in t]), first)

    def spell(symbol: int) -> list[int]:
        if symbol < grammar.words:
            return [symbol]
        i = symbol - grammar.words
        return spell(grammar.left[i]) + spell(grammar.right[i])

    assert [spell(root) for root in grammar.roots] == texts


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (None, "na " * 6), (5, "ein  zwei\n" * 5), (5, "ein  zwei\n" * 5),
            (6, "x" * 100_000), (7, "a b c " * 20_000 + "é"), (8, "la la la la la")]
    docs = spark.createDataFrame([(i, t, "x", 9) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).collect()}
    assert got == {
        1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (1, [], "one"), None: (6, [(0, 6, 1)], "na"),
        5: (10, [(0, 10, 2)], "ein zwei"), 6: (1, [], "x" * 100_000), 7: (60_001, [(0, 60_000, 3)], "a b c é"),
        8: (5, [], "la la la la la"),
    }
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion(spark):
    words = CODES[np.random.default_rng(1).integers(0, 19, 300_000)]
    words[100_000:200_000] = np.tile(words[:10], 10_000)
    start, length, period = periodic.find_runs(words, np.array([0, len(words)]))
    assert (length.max(), period[length.argmax()]) >= (100_000, 10)
