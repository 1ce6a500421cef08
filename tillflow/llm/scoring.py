"""Language-model scoring: a maximum-entropy model of token classes, refined by the n-grams found.

The softmax is factored: P(token | history) = P(class | history) * P(token | class). The
commonest tokens are classes of their own, all others share classes by their last byte.
The class is predicted from the previous token, the previous two together, and the second
and third previous alone (skips), hashed into one table of weights. Training passes over
every learning text once, a share in each synchronous step: a step's tasks send
the gradient over their texts, which is summed by slices of the table. Inside a class, and
in the plain base model, tokens follow their counts in all learning texts.

That table has a fixed size, so its prediction is only the start for what each history tells
by itself. Every distinct pair and triple of tokens has a count, as many as the texts hold; a
few in ten thousand share theirs with another, at every size. The token's probability is drawn
from the first prediction towards its share after the previous token, and from there towards its
share after the previous two, the further the more often that history was seen. One model scores
all texts, so the probabilities of all texts together sum to 1, and texts that it learned from
are likelier than others.

Counts are looked up block by block (see :mod:`tillflow.llm.blocks`), so no task holds the
vocabulary and a very common word costs no more than any other.

Defined results: a null or empty text is the end token alone; repeated rows score alike,
and each counts when they are learned from; with nothing to learn from, every token has
probability 1; columns beyond ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm import blocks, packed
from tillflow.llm.tables import documents, stored

FREQUENT = 8  # tokens with a class of their own
CLASSES = 32
FEATURE_BITS = 13
SLICES = 16
SMOOTHING = 0.1
#: How many occurrences of a history the prediction without it is worth.
PAIR_PRIOR, TRIPLE_PRIOR = 1000.0, 50.0
SCHEMA = (
    "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
#: Size of each step of the training.
STEP_SIZES = (0.4, 0.3, 0.3, 0.3)
#: Shared class of a token by its last byte.
_GROUP = (FREQUENT + packed.LOWER % (CLASSES - FREQUENT)).astype(np.uint8)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
_END = np.uint64(0xE9D5C3A1B7F80246)  # stands for the end of a text, and for the history before its start


def tokens(chunk: packed.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared class of every token, an end after each document's words, and the
    first token of each document."""
    starts, ends, first = chunk.words()
    first = first + np.arange(len(chunk) + 1)
    word = np.ones(first[-1], dtype=bool)
    word[first[1:] - 1] = False
    hashes = np.full(len(word), _END, dtype=np.uint64)
    group = np.full(len(word), FREQUENT, dtype=np.uint8)
    hashes[word] = chunk.hashes(starts, ends, lower=True)
    group[word] = _GROUP[chunk.data[ends - 1]]
    return hashes, group, first


def earlier(hashes: np.ndarray, first: np.ndarray, back: int) -> np.ndarray:
    """For every token, the one that stands ``back`` places before it in its text."""
    token = np.empty_like(hashes)
    token[back:] = hashes[:-back]
    for step in range(back):  # nothing before a text's start
        at = first[:-1] + step
        token[at[at < first[1:]]] = _END
    return token


def ngrams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every token together with the one before it, and with the two before it."""
    pair = packed.salted(hashes * _ODD[0] + earlier(hashes, first, 1), 2)
    return pair, packed.salted(pair * _ODD[1] + earlier(hashes, first, 2), 3)


def places(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each n-gram is counted: its shard, and below that 32 bits of its own. A shard's
    size doesn't grow with the corpus, so they tell its n-grams apart equally well at every size."""
    low = np.uint64(32)
    return (keys >> low) % np.uint64(shards) << low | keys & np.uint64(0xFFFFFFFF)


def squeezed(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed with their like bytes side by side."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unsqueezed(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def history_features(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For every token, its rows in the table of weights. Hashes are mixed already, so the
    top bits of an odd multiple differ from feature to feature."""
    one, two, three = (earlier(hashes, first, back) for back in (1, 2, 3))
    keys = (one * _ODD[0], one * _ODD[1] + two * _ODD[2], two * _ODD[3], three * _ODD[4])
    return [(key >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for key in keys]


@dataclass
class ClassModel:
    """Weights of each class (rows) for each feature, a bias, and the frequent tokens. A row
    is small enough for the processor's nearest cache, so classes are computed one by one."""

    frequent: np.ndarray  # hashes in order
    weights: np.ndarray
    bias: np.ndarray

    def classes(self, hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
        out = group.copy()
        for i, token in enumerate(self.frequent):
            out[hashes == token] = i
        return out

    def logits(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each class (rows) for every token, and the logarithm of their sum."""
        out = np.empty((CLASSES, len(features[0])), dtype=np.float32)
        for weights, bias, row in zip(self.weights, self.bias, out):
            np.take(weights, features[0], out=row, mode="clip")
            for rows in features[1:]:
                row += weights[rows]
            row += bias
        np.clip(out, -40, 40, out=out)
        return out, np.log(np.exp(out).sum(axis=0))

    def gradient(self, chunk: packed.Chunk, into: np.ndarray) -> None:
        """Add to ``into`` how often each class occurred with each feature, and how often it
        was expected; the last column is the bias."""
        hashes, group, first = tokens(chunk)
        features = history_features(hashes, first)
        expected, total = self.logits(features)
        expected -= total
        np.exp(expected, out=expected)
        kind = self.classes(hashes, group).astype(np.int64)
        width = 1 << FEATURE_BITS
        for rows in features:
            into[0, :, :-1] += np.bincount(kind * width + rows, minlength=CLASSES * width).reshape(CLASSES, width)
            for sums, row in zip(into[1], expected):
                sums[:-1] += np.bincount(rows, weights=row, minlength=width)
        into[0, :, -1] += np.bincount(kind, minlength=CLASSES)
        into[1, :, -1] += expected.sum(axis=1)

    def step(self, sums: np.ndarray, size: float) -> None:
        """A Newton step on each weight by itself, damped where little was seen."""
        seen, expected = sums
        variance = expected * (1 - expected / np.maximum(expected.sum(axis=0), 1))
        change = (size * np.clip((seen - expected) / (variance + 5), -2, 2)).astype(np.float32)
        self.weights, self.bias = self.weights + change[:, :-1], self.bias + change[:, -1]


def train(docs: DataFrame, learning: Column, model: ClassModel) -> ClassModel:
    """Fit the class model to the learning texts, a share of them in each round."""
    texts = documents(docs).where(learning)
    shape = (2, CLASSES, (1 << FEATURE_BITS) + 1)
    for step in range(len(STEP_SIZES)):
        # The table's size is fixed by FEATURE_BITS and CLASSES.
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def gradients(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                for chunk in packed.chunks(batch["text"]):
                    shared.value.gradient(chunk, sums)
            parts = [part.astype(np.float32).tobytes() for part in np.array_split(sums, SLICES, axis=1)] if sums.any() else []
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

        def add(batches: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_buffer(), np.float32).astype(np.float64) for part in batches["sums"])
            return pa.table({"slice": batches["slice"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        share = texts.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(len(STEP_SIZES))) == step).select("text")
        summed = share.mapInArrow(gradients, "slice int, sums binary").groupBy("slice").applyInArrow(add, "slice int, sums binary")
        found = {row.slice: row.sums for row in summed.collect()}
        if found:
            parts = [np.frombuffer(found[i], np.float32).reshape(2, -1, shape[2]) for i in range(SLICES)]
            model = ClassModel(model.frequent, model.weights, model.bias)
            model.step(np.concatenate(parts, axis=1), STEP_SIZES[step])
    return model


def _send_counts(shards: int):
    def send(table: pa.Table) -> pa.Table:
        learned = table["learns"].to_numpy()
        keys, counts, groups, grams = [], [], [], []
        for chunk in packed.chunks(table["text"]):
            hashes, group, first = tokens(chunk)
            weight = np.repeat(learned[chunk.first : chunk.last], np.diff(first))
            distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
            keys.append(distinct)
            counts.append(np.bincount(which, weights=weight, minlength=len(distinct)))
            groups.append(group[where])
            grams += [places(kind, shards) << np.uint64(1) | weight for kind in ngrams(hashes, first)]
        distinct, where, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)
        block = table["block"][0].as_py()
        words = blocks.pieces(block, shards, distinct, total, np.concatenate(groups)[where].astype(np.uint8))
        return pa.concat_tables([words, _ngram_counts(block, shards, np.concatenate(grams))])

    return send


def _ngram_counts(block: int, shards: int, grams: np.ndarray) -> pa.Table:
    """One message per shard with the block's n-grams in order, as the steps between them, and
    how often each is learned. The lowest bit of ``grams`` tells whether that place is."""
    grams.sort()
    place = grams >> np.uint64(1)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    counts = np.add.reduceat(grams & np.uint64(1), starts)
    place = place[starts]
    shard = place >> np.uint64(32)
    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
    steps = np.diff(place, prepend=np.uint64(0))
    steps[cuts[:-1]] = place[cuts[:-1]] & np.uint64(0xFFFFFFFF)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return blocks.message([block] * len(spans), shard[cuts[:-1]].astype(np.int64) + shards, [squeezed(steps[a:b]) for a, b in spans],
                          [squeezed(counts[a:b]) for a, b in spans], [None] * len(spans))


def _count_ngrams(table: pa.Table) -> pa.Table:
    """A shard's reply to each block."""
    asked = [np.cumsum(unsqueezed(steps), dtype=np.uint32) for steps in table["keys"]]
    _, which = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(which, weights=np.concatenate([unsqueezed(part) for part in table["first"]])).astype(np.uint32)
    replies = [squeezed(part) for part in np.split(counts[which], np.cumsum([len(a) for a in asked])[:-1])]
    none = [None] * len(replies)
    return blocks.message(table["block"].to_pylist(), table["shard"], none, replies, none)


def _count(shards: int):
    """Tokens are counted in the first ``shards`` shards, n-grams in as many after them."""
    return lambda table: (_count_tokens if table["shard"][0].as_py() < shards else _count_ngrams)(table)


def _count_tokens(table: pa.Table) -> pa.Table:
    """A shard's reply to each block, and under block -1 its totals by class and commonest tokens."""
    asked = blocks.arrays(table["keys"], np.uint64)
    keys, where, which = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    counts = np.bincount(which, weights=np.concatenate(blocks.arrays(table["first"], np.int64))).astype(np.int64)
    group = np.concatenate(blocks.arrays(table["second"], np.uint8))[where]
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    replies = [counts[part].tobytes() for part in np.split(which, cuts)]
    totals = np.array([np.bincount(group, weights=w, minlength=CLASSES) for w in (counts, counts > 0)], dtype=np.int64)
    top = np.argsort(-counts, kind="stable")[:FREQUENT]
    common = np.array([keys[top].view(np.int64), counts[top], group[top]], dtype=np.int64)
    none = [None] * len(replies)
    return blocks.message([*table["block"].to_pylist(), -1], [*table["shard"].to_pylist(), table["shard"][0].as_py()],
                          [*none, None], [*replies, totals.tobytes()], [*none, common.tobytes()])


@dataclass
class Totals:
    """Counts over all learning texts: tokens and distinct tokens, altogether and by class."""

    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray
    frequent: np.ndarray

    @staticmethod
    def of(rows: list) -> Totals:
        """From one row per shard."""
        by_class = sum((np.frombuffer(r.first, np.int64).reshape(2, CLASSES) for r in rows), np.zeros((2, CLASSES), np.int64))
        common = np.concatenate([np.frombuffer(r.second, np.int64).reshape(3, -1) for r in rows] or [np.zeros((3, 0), np.int64)], axis=1)
        common = common[:, common[1] > 0]
        common = common[:, np.lexsort((common[0], -common[1]))[:FREQUENT]]
        common = common[:, np.argsort(common[0].view(np.uint64))]
        n, v = by_class.sum(axis=1)
        for i, (_, count, group) in enumerate(common.T):  # out of the shared class, into its own
            by_class[:, group] -= (count, 1)
            by_class[:, i] += (count, 1)
        return Totals(int(n), int(v), by_class[0], by_class[1], common[0].view(np.uint64).copy())


def with_histories(prior: np.ndarray, count: np.ndarray, pairs: np.ndarray, triples: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of every token after the one before it, then after the two before it.

    ``prior`` is its probability so far; ``count``, ``pairs`` and ``triples`` tell how often it
    was learned alone and with these histories.
    """
    start = first[:-1]
    for seen, history, strength in ((pairs, count, PAIR_PRIOR), (triples, pairs, TRIPLE_PRIOR)):
        before = np.append(0, history[:-1])
        before[start] = count[first[1:] - 1]  # a text's start is as frequent as its end
        prior = (seen + strength * prior) / (before + strength)
    return prior


def score_texts(docs: DataFrame, learning: Column) -> DataFrame:
    """Score every text with the base model and the maximum-entropy model, both learned from
    the rows for which ``learning`` (an expression of ``doc_id``) holds."""
    spark = docs.sparkSession
    dealt, shards = blocks.in_blocks(documents(docs).withColumn("learns", learning))
    counted = stored(
        dealt.groupBy("block").applyInArrow(_send_counts(shards), blocks.MESSAGE).groupBy("shard").applyInArrow(_count(shards), blocks.MESSAGE)
    )
    # One row per shard, of a size fixed by CLASSES and FREQUENT.
    totals = Totals.of(counted.where("block = -1").select("first", "second").collect())
    bias = np.log((totals.class_tokens + 1) / (totals.tokens + CLASSES)).astype(np.float32)
    model = ClassModel(totals.frequent, np.zeros((CLASSES, 1 << FEATURE_BITS), dtype=np.float32), bias)
    shared = spark.sparkContext.broadcast((totals, train(docs, learning, model)))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        totals, model = shared.value
        chunks = [tokens(chunk) for chunk in packed.chunks(table["text"])]
        keys = np.unique(np.concatenate([hashes for hashes, *_ in chunks]))
        of_tokens = pc.less(replies["shard"], shards)
        by_key = blocks.in_key_order(keys, shards, replies.filter(of_tokens), np.int64)
        grams = [places(kind, shards) for hashes, _, first in chunks for kind in ngrams(hashes, first)]
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        of_ngrams = replies.filter(pc.invert(of_tokens)).sort_by("shard")["first"]
        by_gram = np.concatenate([unsqueezed(part) for part in of_ngrams])[which]
        at = 0
        out = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        for hashes, group, first in chunks:
            count = by_key[np.searchsorted(keys, hashes)]
            kind = model.classes(hashes, group)
            logits, total = model.logits(history_features(hashes, first))
            chosen = (logits[kind, np.arange(len(kind))] - total).astype(np.float64)
            within = (count + SMOOTHING) / (totals.class_tokens + SMOOTHING * (totals.class_distinct + 1))[kind]
            base = (count + SMOOTHING) / (totals.tokens + SMOOTHING * (totals.distinct + 1))
            pairs, triples = by_gram[at : at + 2 * len(hashes)].astype(np.int64).reshape(2, -1)
            at += 2 * len(hashes)
            refined = with_histories(np.exp(chosen) * within, count, pairs, triples, first)
            out["n_tokens"].append(np.diff(first))
            for name, values in (("n_known", (count > 0).astype(np.int64)), ("base_score", np.log10(base)),
                                 ("score", np.log10(refined))):
                out[name].append(np.add.reduceat(values, first[:-1]))
        columns = {name: np.concatenate(parts) for name, parts in out.items()}
        return pa.table({"doc_id": table["doc_id"], "n_tokens": columns["n_tokens"], "n_known": columns["n_known"],
                         "train_tokens": np.full(len(table), totals.tokens), "base_score": columns["base_score"], "score": columns["score"]})

    replies = counted.where("block >= 0")
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, SCHEMA)
