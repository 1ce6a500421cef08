"""Quality rules on repetition: how much of a text sits inside n-grams and lines that
the same text holds more than once.

For several n-gram lengths, rolling hashes of all word windows of a text are compared
within that text; the code points of words covered by a repeated window are measured
against all code points in words. Repeated lines are measured the same way. Everything
happens inside a map over the documents, so nothing is shuffled and a batch's memory is
bounded by its longest text.

Defined results: a null or blank text has no words, fails the word minimum and is not
kept; repeated rows are judged alike, each on its own; columns beyond ``doc_id`` and
``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm import packed
from tillflow.llm.tables import documents

MIN_WORDS = 20
BASE_WINDOW = 8
MAX_REPEATED_WORDS_PERCENT = 30
#: Highest share of a text's word characters that may lie in repeated windows of so many words.
MAX_COVERAGE = {5: 0.45, 8: 0.40, 12: 0.35}
#: Highest share of word characters that may lie in lines equal to an earlier line.
MAX_LINE_COVERAGE = 0.40

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, dup_line_share double"
)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    ordered = np.sort(hashes)
    doubled = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(doubled):
        return np.zeros(len(hashes), dtype=bool)
    doubled = doubled[np.append(True, doubled[1:] != doubled[:-1])]
    at = np.minimum(np.searchsorted(doubled, hashes), len(doubled) - 1)
    return doubled[at] == hashes


def covered_words(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """True for each word inside a ``width``-word window that its document holds twice or
    more, the first one included."""
    at, windows = packed.windows(words, first, width)
    document = np.searchsorted(first, at, side="right") - 1
    again = at[repeated(packed.salted(windows, document))]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, again, 1)
    np.subtract.at(steps, again + width, 1)
    return np.cumsum(steps[:-1]) > 0


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


def measure(chunk: packed.Chunk) -> dict[str, np.ndarray]:
    """Every column of :data:`SCHEMA` but the id, for the chunk's documents."""
    starts, ends, first = chunk.words()
    words = chunk.hashes(starts, ends)
    chars = packed.code_points(chunk, starts, ends)
    n_words, word_chars = np.diff(first), _sums(chars, first)

    line_starts, line_ends, first_line = chunk.lines()
    lines = chunk.hashes(line_starts, line_ends)
    low, high = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    owner = np.repeat(np.arange(len(chunk)), np.diff(first_line))
    filled = np.flatnonzero(high > low)
    keys = packed.salted(lines[filled], owner[filled])
    earliest = np.unique(keys, return_index=True)[1]
    again = np.zeros(len(lines), dtype=bool)
    again[filled] = True
    again[filled[earliest]] = False
    before = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
    line_chars = np.where(again, before[high] - before[low], 0)

    base = covered_words(words, first, BASE_WINDOW)
    share = np.zeros(len(chunk))
    failed_method = np.zeros(len(chunk), dtype=bool)
    for width, most in MAX_COVERAGE.items():
        inside = base if width == BASE_WINDOW else covered_words(words, first, width)
        covered = _sums(np.where(inside, chars, 0), first) / np.maximum(word_chars, 1)
        share = np.maximum(share, covered)
        failed_method |= covered > most
    line_share = _sums(line_chars, first_line) / np.maximum(word_chars, 1)
    failed_method |= line_share > MAX_LINE_COVERAGE

    n_repeat = _sums(base, first)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_WORDS_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": chunk.per_document(_SYMBOL[chunk.data]),
        "n_dup_lines": _sums(again, first_line), "n_repeat_words": n_repeat, "base_failed": failed,
        "kept": ~failed & ~failed_method, "repeated_share": share, "dup_line_share": line_share,
    }


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in packed.chunks(batch["text"]):
            ids = batch["doc_id"].slice(chunk.first, len(chunk))
            columns = measure(chunk)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])


def repetition_quality(docs: DataFrame) -> DataFrame:
    """Per document: word and repetition figures, the base rules' and the final verdict."""
    return documents(docs).mapInArrow(measure_batches, SCHEMA)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the rules."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(chunk)["kept"] for chunk in packed.chunks(batch["text"])]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(passing, docs.schema)
