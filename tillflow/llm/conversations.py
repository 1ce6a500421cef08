"""Repair of conversations: the cheapest edits that make each one alternate properly.

A proper conversation reads, by the first letters of its roles, ``(s?(ua)+)?``: perhaps a
system turn, then pairs of a user's and an assistant's turn, or nothing at all. Turns are
taken in order of ``turn`` (null first, then by role and text). Edits and what they cost:

- K, keep a turn: 0
- R, give it to the user or the assistant instead: 1
- D, delete it: 2. Blank turns and exact repeats of an earlier one must go.
- I, insert an empty turn of the user or the assistant: 5

A turn that stays although it ends without ``.``, ``!`` or ``?`` adds 5. Among the cheapest
edits, those whose letters come first in ASCII order win.

A path of edits has one whole number as its weight: the high digits are its cost, and each
letter fills the next of a fixed width of low digits, with zeros behind the last. Adding an
edit adds a number, and the smallest sum is the cheapest path with the least letters, however
many letters each path has. What all paths in question share is settled and leaves the
numbers, and the turns it covers leave memory.

One task reads all turns of a conversation, as a sorted stream: their repaired texts are
hashed one after the other, which can't be split. Sorting spills to disk; what stays in
memory are the letters and the few turns that are not settled yet.

Defined results: null roles and texts count as one blank; a turn whose role has no proper
initial can be kept only under another role; repeated rows are repeats of a turn; columns
beyond ``conv_id``, ``turn``, ``role`` and ``text`` are not read; an empty table gives one.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: No state of the pattern is further than this from any other, by inserts and deletions.
_REACH = 2 * INSERT + DELETE

_WHITE = " \t\n\x0b\x0c\r"
#: Letters of edits by their digit; digits are octal, and 0 stands behind the last letter.
_LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
_DIGIT = {letter: int(digit) for digit, letter in _LETTERS.items()}
_TO_LETTERS = str.maketrans(_LETTERS)
_BITS = 3
_WIDTH = 96

#: First letters of the roles that may follow each other; the first turn follows "".
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")
TURNS = "conv_id long, position long, role string, text string"


def _other_role(state: str) -> str:
    return "assistant" if state == "u" else "user"


class _Conversation:
    """Takes the turns of one conversation in order and repairs them as it goes.

    A state is the initial of the last role so far. ``best`` holds the weight of the best
    path to each state, and its number of letters that are not settled."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.best: dict[str, tuple[int, int]] = {"": (0, 0)}
        self.width = _WIDTH
        self.waiting: deque[tuple[str, str] | None] = deque()
        self.state, self.cost, self.audit = "", 0, []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last_role: str | None = None
        self.turns, self.low, self.high = 0, None, None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple[str, str]]:
        """Take the next turn; yields the repaired turns that this settles."""
        if turn is not None and turn != self.high:
            self.turns, self.high = self.turns + 1, turn
            self.low = turn if self.low is None else self.low
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.last_role = role
        ending = text.rstrip(_WHITE)[-1:]
        must_go = not ending or repeated
        cut_off = not must_go and ending not in ".!?"
        self.blank += not ending
        self.duplicate += repeated and bool(ending)
        self.truncated += cut_off
        self.waiting.append(None if must_go else (role, text))

        self._insert()
        before, self.best = self.best, {}
        for state, path in before.items():
            self._extend(state, path, "D", DELETE)
            if not must_go:
                if role and role[0] in _FOLLOWS[state]:
                    self._extend(role[0], path, "K", CUT_OFF * cut_off)
                self._extend(_other_role(state)[0], path, "R", REROLE + CUT_OFF * cut_off)
        if max(n for _, n in self.best.values()) > _WIDTH // 2:
            yield from self._settle()

    def finish(self) -> Iterator[tuple[str, str]]:
        """End the conversation; yields the rest of its repaired turns."""
        self._insert()
        self.best = {"end": min(self.best[state] for state in ("", "a") if state in self.best)}
        yield from self._settle()

    def _extend(self, state: str, path: tuple[int, int], letter: str, cost: int) -> None:
        weight, n = path
        weight += (cost << _BITS * self.width) + (_DIGIT[letter] << _BITS * (self.width - 1 - n))
        if state not in self.best or weight < self.best[state][0]:
            self.best[state] = weight, n + 1

    def _insert(self) -> None:
        for _ in range(2):  # no state is further from another
            for state, path in list(self.best.items()):
                self._extend(_other_role(state)[0], path, "I", INSERT)

    def _settle(self) -> Iterator[tuple[str, str]]:
        """Write down the letters that all paths begin with, and drop paths that can't win."""
        width, letters = self.width, (1 << _BITS * self.width) - 1
        least = min(self.best.values())[0] >> _BITS * width
        self.best = {s: (w, n) for s, (w, n) in self.best.items() if (w >> _BITS * width) - least <= _REACH}
        weights = [w for w, _ in self.best.values()]
        differ = 0
        for w in weights:
            differ |= (w ^ weights[0]) & letters
        shared = min(width - -(-differ.bit_length() // _BITS), *(n for _, n in self.best.values()), width)
        digits = format((weights[0] & letters) >> _BITS * (width - shared), "o") if shared else ""
        self.cost += least
        # The rest moves up to the highest digits; paths that stay apart get more room.
        rest = (1 << _BITS * (width - shared)) - 1
        longest = max(n for _, n in self.best.values()) - shared
        self.width = _WIDTH * (1 + 2 * longest // _WIDTH)
        self.best = {s: (self._moved(w, width, least, rest, shared), n - shared) for s, (w, n) in self.best.items()}
        yield from self._write(digits.translate(_TO_LETTERS))

    def _moved(self, weight: int, width: int, least: int, rest: int, shared: int) -> int:
        cost, low, places = (weight >> _BITS * width) - least, weight & rest, self.width - (width - shared)
        low = low << _BITS * places if places >= 0 else low >> -_BITS * places
        return (cost << _BITS * self.width) + low

    def _write(self, letters: str) -> Iterator[tuple[str, str]]:
        self.audit.append(letters)
        for letter in letters:
            role, text = (_other_role(self.state), "") if letter == "I" else self.waiting.popleft() or ("", "")
            if letter == "D":
                continue
            if letter == "R":
                role = _other_role(self.state)
            self.state = role[0]
            yield role, text

    def figures(self) -> dict:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
                "truncated": self.truncated, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit)}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[tuple[str, str]], bool]]:
    """Each conversation with the turns just settled, and whether it has ended."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, copy in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "copy"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current, list(current.finish()), True
                current = _Conversation(conv_id)
            if settled := list(current.add(turn, role, text, copy > 1)):
                yield current, settled, False
    if current is not None:
        yield current, list(current.finish()), True


def _in_order(conversations: DataFrame) -> DataFrame:
    """All turns, sorted within whole conversations; ``copy`` counts equal ones from 1."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # The window finds its rows together already: conversations are shuffled once.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return turns.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults (turn numbers that are missing, blank, repeated and cut-off
    turns, roles out of order), the cost and letters of its repair, and a digest of the
    repaired turns, written ``role:text`` and joined by newlines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, begun = [], hashlib.sha256(), False
        for conversation, settled, ended in _repaired(batches):
            for role, text in settled:
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
            if ended:
                rows.append(conversation.figures() | {"repaired_sha256": digest.hexdigest()})
                digest, begun = hashlib.sha256(), False
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, _REPORT_TYPES)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _REPORT_TYPES)

    return _in_order(conversations).mapInArrow(run, REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations, numbered from 0 by ``position``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for conversation, settled, ended in _repaired(batches):
            rows = [{"conv_id": conversation.conv_id, "position": position + i, "role": role, "text": text}
                    for i, (role, text) in enumerate(settled)]
            position = 0 if ended else position + len(rows)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _TURN_TYPES)

    return _in_order(conversations).mapInArrow(run, TURNS)


def _types(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


_REPORT_TYPES, _TURN_TYPES = _types(REPORT), _types(TURNS)
