"""Conversation repair against a search of all edits. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from tillflow.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: tuple[tuple[str, str, bool], ...]):
    """Cost, letters and result of the best edits of (role, text, repeated)."""

    @cache
    def rest(i, state, inserted):
        other = "assistant" if state == "u" else "user"
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def edit(letter, cost, then, *turn):
            options.append((cost + then[0], letter + then[1], turn + then[2]))

        if inserted < 3:
            edit("I", 5, rest(i, other[0], inserted + 1), (other, ""))
        if i < len(turns):
            role, text, repeated = turns[i]
            edit("D", 2, rest(i + 1, state, 0))
            if text.strip() and not repeated:
                cut = 5 * (text.strip()[-1] not in ".!?")
                edit("R", 1 + cut, rest(i + 1, other[0], 0), (other, text))
                if role[:1] and role[0] in FOLLOWS[state]:
                    edit("K", cut, rest(i + 1, role[0], 0), (role, text))
        return min(options, default=(1 << 40, "", ()))

    return rest(0, "", 0)


def made_up_turns(rng: random.Random) -> list[tuple[str, str, bool]]:
    turns, seen, noise = [], set(), rng.random()
    for i in range(rng.choice([0, 1, 2, 3, 6, 15, 60])):
        role = rng.choice(["user", "assistant", "system", "tool", " ", ""]) if rng.random() < noise else ["user", "assistant"][i % 2]
        text = rng.choice(["Yes.", "No!", "Why?", "cut", "off", " ", ""]) if rng.random() < noise else f"turn {i}."
        turns.append((role, text, (role, text) in seen))
        seen.add((role, text))
    return turns


@pytest.mark.parametrize("width", [8, 96])
def test_repair_equals_a_search_of_all_edits(monkeypatch, width):
    monkeypatch.setattr(conversations, "_WIDTH", width)  # few digits settle letters often
    rng = random.Random(width)
    for _ in range(500):
        turns = made_up_turns(rng)
        repair, result = conversations._Conversation(1), []
        for i, (role, text, repeated) in enumerate(turns):
            result += repair.add(i, role, text, repeated)
        result += repair.finish()
        figures = repair.figures()
        assert (figures["cost"], figures["audit"], tuple(result)) == cheapest(tuple(turns))


def test_report_and_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 3, "user", "Are you there?"), (2, 7, "user", "Are you there?"), (2, 8, "assistant", "Yes!\n"),
        (3, None, None, None), (3, 4, "assistant", "No question was asked."), (3, 4, "assistant", "No question was asked."),
        (4, 0, "user", "What is"), (None, 0, "user", "Alone."), (None, 1, "assistant", "x" * 50_000 + "."),
    ]
    table = spark.createDataFrame([(*r, 1, "y") for r in rows], "conv_id long, turn long, role string, text string, copy int, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    long = "assistant:" + "x" * 50_000 + "."
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi.")),
        2: (3, 0, 1, 0, 1, 2, "KDK", digest("user:Are you there?", "assistant:Yes!\n")),
        3: (0, 1, 1, 0, 2, 6, "DDD", digest()),
        4: (0, 0, 0, 1, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Alone.", long)),
    }
    turns = {(r.conv_id, r.position): (r.role, r.text) for r in conversations.repaired_turns(table).collect()}
    assert turns[(2, 1)] == ("assistant", "Yes!\n") and len(turns) == 7
    assert conversations.repair_report(table.limit(0)).count() == conversations.repaired_turns(table.limit(0)).count() == 0
