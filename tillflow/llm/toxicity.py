"""Toxicity: is a text likelier under a model of toxic texts or under one of ordinary texts?

Two Kneser-Ney models over the letters of words, one per class, predict each letter from
the five before it within its word (padded at the word's start), so a new form of a known
expression counts too. Both discount what they saw and hand the rest to one shared model
of lower orders, counted over both classes, so letters that neither class has seen after a
context say nothing. Toxic texts are mostly ordinary words, so each of their words comes
from the toxic model only with a small probability, else from the ordinary one. What a text
scores is the difference of its two log-likelihoods, divided by its number of words, and
turned into a probability by the monotone curve that fits labelled texts best; each of
those is judged by models that haven't seen it.

The models are fitted on a bounded sample of labelled rows. Defined results: a null or
blank text scores 0; repeated rows score alike; without labels of both classes every
score is 0; labels that are null or name no document are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import packed
from tillflow.llm.hashtable import HashTable
from tillflow.llm.samples import labelled_sample
from tillflow.llm.tables import documents

#: Rows per class that the models are fitted on.
TRAINING_ROWS = {1: 5000, 0: 7000}
#: Parts of the training texts that are judged, in turn, by models of all other parts.
CALIBRATION_PARTS = 4
CONTEXT = 5
#: This and the next setting order training texts best when each is judged unseen.
DISCOUNT = 0.95
#: Share of a toxic text's words that the toxic model speaks for.
TOXIC_WORDS = 0.003
SCORE_CHUNK = 1 << 21
THRESHOLD = 0.3
SCHEMA = "doc_id long, score double"

_END = 0x20  # no word holds a blank


def word_letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words one after the other, each behind :data:`CONTEXT` zero bytes and
    before an end mark, and the word of every byte."""
    sizes = ends - starts + CONTEXT + 1
    stops = np.cumsum(sizes)
    word = np.repeat(np.arange(len(starts)), sizes)
    inside = np.arange(stops[-1] if len(stops) else 0) - (stops - sizes)[word] - CONTEXT
    letters = packed.LOWER[data[np.clip(starts[word] + inside, 0, max(len(data) - 1, 0))]]
    letters[inside < 0] = 0
    letters[stops - 1] = _END
    return letters, word


def contexts(letters: np.ndarray, width: int) -> np.ndarray:
    """For each position from :data:`CONTEXT` on, a key of the ``width`` bytes before it."""
    key = np.full(len(letters) - CONTEXT, width + 1, dtype=np.uint64)
    for back in range(width, 0, -1):
        key = key << np.uint64(8) | letters[CONTEXT - back : len(letters) - back]
    return key


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, weights=weights, minlength=len(distinct))


class ToxicityModel:
    """Log-likelihood ratios of letters after their context, and the curve from ratio to
    score: points between which it is straight."""

    def __init__(self, grams: HashTable, backoff: HashTable):
        self.grams, self.backoff = grams, backoff
        self.curve = np.zeros(1), np.zeros(1)

    def word_ratios(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log P(word | toxic text) - log P(word | ordinary text) of each word."""
        letters, word = word_letters(data, starts, ends)
        if not len(letters):
            return np.zeros(0)
        context, own = contexts(letters, CONTEXT), letters[CONTEXT:]
        ratio = self.grams(context << np.uint64(8) | own)
        new = np.flatnonzero(np.isnan(ratio) & (own != 0))
        ratio[new] = self.backoff(context[new])
        ratio[own == 0] = 0
        ratio = np.bincount(word[CONTEXT:], weights=ratio, minlength=len(starts))
        return np.log1p(TOXIC_WORDS * np.expm1(np.minimum(ratio, 500)))

    def evidence(self, chunk: packed.Chunk) -> np.ndarray:
        """Each document's ratio per word; NaN without words."""
        starts, ends, first = chunk.words()
        _, where, which = np.unique(chunk.hashes(starts, ends, lower=True), return_index=True, return_inverse=True)
        ratios = self.word_ratios(chunk.data, starts[where], ends[where])[which]
        total = np.concatenate(([0], np.cumsum(ratios)))[first]
        n_words = np.diff(first)
        return np.where(n_words > 0, np.diff(total) / np.maximum(n_words, 1), np.nan)

    def score(self, chunk: packed.Chunk) -> np.ndarray:
        evidence = self.evidence(chunk)
        return np.where(np.isnan(evidence), 0, np.interp(evidence, *self.curve))


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel | None:
    """The two models over labelled texts, or None unless both classes occur. The curve comes
    from texts that the judging models haven't seen: of its own texts a model is too sure."""
    if toxic.all() or not toxic.any():
        return None
    model = count_letters(texts, toxic)
    evidence, part = np.full(len(toxic), np.nan), np.arange(len(toxic)) % CALIBRATION_PARTS
    for i in range(CALIBRATION_PARTS):
        judged, others = part == i, part != i
        if toxic[others].any() and not toxic[others].all():
            evidence[judged] = _evidence(count_letters(texts.filter(pa.array(others)), toxic[others]), texts.filter(pa.array(judged)))
    if np.isnan(evidence).all():  # too few texts to set any aside
        evidence = _evidence(model, texts)
    there = ~np.isnan(evidence)
    if there.any():
        model.curve = _monotone_curve(evidence[there], toxic[there])
    return model


def _evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.evidence(chunk) for chunk in packed.chunks(texts, SCORE_CHUNK))])


def count_letters(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """The two models, still without their curve."""
    spelled, hashes, n_toxic, n_all = [], [], [], []
    for chunk in packed.chunks(texts, SCORE_CHUNK):
        starts, ends, first = chunk.words()
        _, where, which = np.unique(chunk.hashes(starts, ends, lower=True), return_index=True, return_inverse=True)
        bad = np.repeat(toxic[chunk.first : chunk.last], np.diff(first))
        letters, word = word_letters(chunk.data, starts[where], ends[where])
        if not len(letters):
            continue
        context, own = contexts(letters, CONTEXT), letters[CONTEXT:]
        real = own != 0
        grams = context[real] << np.uint64(8) | own[real]
        counts = [np.bincount(which, weights=w, minlength=len(where))[word[CONTEXT:][real]] for w in (bad, np.ones(len(bad)))]
        distinct, at = np.unique(grams, return_inverse=True)
        hashes.append(distinct)
        n_toxic.append(np.bincount(at, weights=counts[0]))
        n_all.append(np.bincount(at, weights=counts[1]))
    grams, at = np.unique(np.concatenate(hashes), return_inverse=True)
    bad = np.bincount(at, weights=np.concatenate(n_toxic))
    good = np.bincount(at, weights=np.concatenate(n_all)) - bad
    shared = _shared_probability(grams)
    context, where = np.unique(grams >> np.uint64(8), return_inverse=True)
    ratio, left = np.zeros(len(grams)), np.zeros(len(context))
    for sign, count in ((1, bad), (-1, good)):
        total = np.bincount(where, weights=count)
        kinds = np.bincount(where, weights=count > 0)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        seen = np.maximum(count - DISCOUNT, 0) / np.maximum(total[where], 1)
        ratio += sign * np.log(seen + rest[where] * shared)
        left += sign * np.log(rest)
    return ToxicityModel(HashTable(grams, ratio, np.nan), HashTable(context, left, 0.0))


def _shared_probability(grams: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each letter given one letter less than its full context:
    lower orders count in how many different longer contexts a letter was seen."""
    by_width, width = [grams], CONTEXT
    while width > 0:
        width -= 1
        mask = np.uint64((1 << (8 * (width + 1))) - 1)
        by_width.append((by_width[-1] & mask) | np.uint64(width + 1) << np.uint64(8 * (width + 1)))
    below = np.full(len(grams), 1 / 256)
    for width in range(CONTEXT):  # from no context up
        longer = np.unique(by_width[CONTEXT - width - 1], return_index=True)[1]
        keys, counts = _counted(by_width[CONTEXT - width][longer], np.ones(len(longer)))
        context, where = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(where, weights=counts), np.bincount(where)
        at = np.searchsorted(keys, by_width[CONTEXT - width])
        below = (np.maximum(counts[at] - DISCOUNT, 0) + DISCOUNT * kinds[where[at]] * below) / total[where[at]]
    return below


def _monotone_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence and share of toxic texts at points of the best curve that never falls.

    Neighbours in order of evidence are pooled as long as the share would fall between them;
    each pool gives a point in its middle."""
    order = np.argsort(evidence, kind="stable")
    pools: list[tuple[float, float, int, int]] = []  # lowest and highest evidence, toxic texts, texts
    for x, y in zip(evidence[order].tolist(), toxic[order].tolist()):
        pool = (x, x, int(y), 1)
        while pools and pools[-1][2] * pool[3] >= pool[2] * pools[-1][3]:
            low, _, bad, n = pools.pop()
            pool = (low, pool[1], bad + pool[2], n + pool[3])
        pools.append(pool)
    low, high, bad, n = np.array(pools).T
    return (low + high) / 2, bad / n


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every document, learned from ``labels``, rows of ``(doc_id, toxic)``."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    # The sample's size is bounded by TRAINING_ROWS.
    chosen = F.broadcast(labelled_sample(labels, "toxic", TRAINING_ROWS))
    sample = documents(docs).join(chosen, "doc_id").toArrow().sort_by("doc_id")
    model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1) if len(sample) else None
    # Bounded by the number of training rows.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in packed.chunks(batch["text"], SCORE_CHUNK):
                score = model.score(chunk) if model else np.zeros(len(chunk))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(score)], ["doc_id", "score"])

    return documents(docs).mapInArrow(run, SCHEMA)

