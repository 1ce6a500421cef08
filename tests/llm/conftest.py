"""Texts for the text operators' tests, all made up here, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light under seven maple cloud orbit candle winter signal market".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, "  \n\t"), (4, "one"), (4, "one"), (None, "A null id\nwith two lines"),
        (5, "Ünïcode ÉTÉ 日本語 <|endoftext|> it's 42!"), (6, "loop " * 400), (7, "x" * 3000),
    ]
    shared = "This passage of some length is shared by many documents"
    for i in range(10, 60):
        rows.append((i, f"{sentence(rng, 80)}\n  {shared.upper() if i % 2 else shared} \n{sentence(rng, 30)}"))
    for i in range(60, 80):  # near copies of document 10: one word differs
        words = rows[9][1].split(" ")
        words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with more columns, some under names that operators use themselves."""
    rows = [(i, t, "en", f"s{k % 3}" if k % 5 else None, len(t or ""), k, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, block int, kept string").cache()
