"""Language identification in two steps: first the language family, then, among the
family's languages, linear support vector machines for each pair.

Features are hashed letter trigrams of the whole text, square-rooted and scaled to length
one. The machines are fitted on a bounded sample of labelled texts and are linear, so one
matrix product scores a batch.

Defined results: a null text, or one without any letter, is ``und`` with score 0; so is
every text if no labelled text exists; repeated rows get the same answer; labels outside
:data:`FAMILIES` form families of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm import packed
from tillflow.llm.samples import labelled_sample
from tillflow.llm.tables import documents

#: Closely related languages by ISO 639-1 code.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
TRAINING_ROWS = 1500  # per language
FEATURE_BITS = 12
SCHEMA = "doc_id long, lang_pred string, score double"

_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
#: Bytes as features see them: letters in lower case, bytes of other scripts as they are, the rest blank.
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def features(chunk: packed.Chunk) -> np.ndarray:
    """One row of hashed trigram weights per document."""
    out = np.zeros((len(chunk), 1 << FEATURE_BITS), dtype=np.float32)
    letters = _LETTER[chunk.data]
    if len(letters) < 3:
        return out
    # Capitals of the Latin-1 letters: the byte after 0xC3 lies 0x20 lower.
    letters[1:] += 0x20 * ((letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] < 0x9F)).astype(np.uint32)
    key = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    place = (key * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    document = np.repeat(np.arange(len(chunk)), np.diff(chunk.at))
    use = (letters[1:-1] > 0) & (document[:-2] == document[2:])
    counts = np.bincount((document[:-2][use] << FEATURE_BITS) + place[use], minlength=out.size)
    np.sqrt(counts.reshape(out.shape), out=out, casting="unsafe")
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def has_letter(chunk: packed.Chunk) -> np.ndarray:
    """True for each document with a letter of any script."""
    plain = (chunk.data | 0x20) - ord("a") < 26
    out = chunk.per_document(plain) > 0
    for doc in np.flatnonzero(~out & (np.diff(chunk.at) > 0)):
        out[doc] = any(c.isalpha() for c in chunk.text(doc).decode())
    return out


def support_vectors(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, both classes weighed
    alike, by accelerated gradient steps."""
    side = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, dtype=np.float32)
    for step in range(steps):
        slack = np.maximum(1 - side * (x @ ahead[:-1] + ahead[-1]), 0) * weight * side
        gradient = np.append(-2 * (slack @ x), -2 * slack.sum()) + penalty * ahead
        following = (ahead - gradient / 4).astype(np.float32)
        w, ahead = following, following + (step / (step + 3)) * (following - w)
    return w


class LanguageModel:
    """A machine per family against the rest, and one per pair of languages in a family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        known = sorted(set(languages.tolist()))
        family = {code: _FAMILY.get(code, code) for code in known}
        self.families = sorted(set(family.values()))
        self.members = [[code for code in known if family[code] == f] for f in self.families]
        own = np.array([family[code] for code in languages])
        columns = [support_vectors(x, own == f) for f in self.families]
        self.pairs = [list(combinations(range(len(codes)), 2)) for codes in self.members]
        for codes, pairs in zip(self.members, self.pairs):
            for a, b in pairs:
                rows = np.isin(languages, [codes[a], codes[b]])
                columns.append(support_vectors(x[rows], languages[rows] == codes[a]))
        self.weights = np.array(columns).T

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty of each row: the weakest step on the way decides the latter."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        family = margins[:, : len(self.families)].argmax(axis=1)
        certain = margins[np.arange(len(x)), family]
        out = np.empty(len(x), dtype=object)
        at = len(self.families)
        for f, (codes, pairs) in enumerate(zip(self.members, self.pairs)):
            rows = np.flatnonzero(family == f)
            votes = np.zeros((len(rows), len(codes)))
            weakest = np.full((len(rows), len(codes)), np.inf)
            for column, (a, b) in enumerate(pairs, at):
                lead = margins[rows, column]
                votes[np.arange(len(rows)), np.where(lead >= 0, a, b)] += 1
                weakest[:, a], weakest[:, b] = np.minimum(weakest[:, a], lead), np.minimum(weakest[:, b], -lead)
            best = (votes + 1e-3 * np.tanh(np.where(np.isinf(weakest), 0, weakest))).argmax(axis=1)
            out[rows] = np.array(codes, dtype=object)[best]
            certain[rows] = np.minimum(certain[rows], weakest[np.arange(len(rows)), best])
            at += len(pairs)
        return out, 1 / (1 + np.exp(-3 * np.clip(certain.astype(float), -10, 10)))


def fit(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    return LanguageModel(np.concatenate([features(chunk) for chunk in packed.chunks(texts)]), languages)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document; ``labelled`` holds ``(doc_id, text, lang)``."""
    sample = labelled_sample(documents(labelled, "lang"), "lang", TRAINING_ROWS).toArrow().sort_by("doc_id")
    model = fit(sample["text"].combine_chunks(), sample["lang"].to_numpy()) if len(sample) else None
    # Bounded by the number of features and of language pairs within a family.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in packed.chunks(batch["text"]):
                languages, score = np.full(len(chunk), UNKNOWN, dtype=object), np.zeros(len(chunk))
                told = has_letter(chunk)
                if model and told.any():
                    named, certain = model(features(chunk))
                    languages[told], score[told] = named[told], certain[told]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(languages, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return documents(docs).mapInArrow(run, SCHEMA)
