"""Near duplicates: documents whose shingle sets are similar, and the groups they form.

Candidates come from a multi-index Hamming join over minhash signatures. A signature of
21 values of 16 bits is split into 3 parts of 7. If two signatures differ in at most 11
values, some part differs in at most 3 (pigeonhole), so they agree in 4 values of it: each
part is indexed under all 35 choices of 4 values. Sharing a key is therefore certain for
every pair up to that distance. (A pair at similarity 0.8 lies beyond it with probability
2 in 10,000, a closer one less often. Such a pair is still found if both sets come to the
index by shingles below, where signatures no longer count.)

Documents with equal sets are one *set* from the start. Sets under a common key aren't
paired with one another: each is compared with the smallest one it meets. That connects
nearly everything. Where a key still holds several groups, its sets are indexed once more,
under their rarest shingles; two sets similar enough have one of these in common for
certain, while copies that were edited too much mostly have none. Under these keys a few
sets, the centres, meet those of other groups, eight times as many in each round, until
none is left. Where a shared shingle is the rarest that two sets have in common, only those
behind it can be common, too: pairs for which these are too few are dropped before their
sets are read. Links count only if the full sets confirm them.

Defined results: a text without words has no shingles and is a group of its own; rows that
repeat a doc_id are separate documents; a null doc_id is its group's last choice; columns
beyond ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import blocks, packed
from tillflow.llm.components import connected_components
from tillflow.llm.shingles import shingle_sets, signatures
from tillflow.llm.tables import DOCUMENT_COLUMNS, documents, stored

WIDTH = 5
PERCENT = 80
PARTS = 3
PART_VALUES = 7
PART_ERRORS = 3
SIGNATURE = PARTS * PART_VALUES
MAX_DISTANCE = PARTS * (PART_ERRORS + 1) - 1
CENTRES_PER_ROUND = 8


def signature_keys(signature: np.ndarray) -> np.ndarray:
    """All keys of each signature (a row): its parts with every choice of allowed errors left out."""
    out = []
    for part in range(PARTS):
        values = signature[:, part * PART_VALUES : (part + 1) * PART_VALUES].astype(np.uint64)
        for number, kept in enumerate(combinations(range(PART_VALUES), PART_VALUES - PART_ERRORS)):
            key = np.zeros(len(values), dtype=np.uint64)
            for value in kept:
                key = key << np.uint64(16) | values[:, value]
            out.append(packed.salted(key, part << 8 | number))
    return np.stack(out, axis=1)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in packed.chunks(batch["text"]):
                shingles, begins = shingle_sets(chunk, width)
                ids, values = signatures(shingles, begins, SIGNATURE)
                sizes = np.diff(begins)
                filled = np.full(len(chunk), -1)
                filled[sizes > 0] = np.arange(len(ids))
                own = pa.array(filled, mask=filled < 0)
                raw = pa.array([row.tobytes() for row in values], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(sizes), pa.array(ids).take(own), raw.take(own)],
                    ["doc_id", "n_shingles", "set_id", "signature"])

    return sign


def _list_sets(width: int):
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in packed.chunks(batch["text"]):
                shingles, begins = shingle_sets(chunk, width)
                ids, _ = signatures(shingles, begins, 0)
                at = begins[np.append(np.diff(begins) > 0, True)]
                sets = [shingles[i:j].tobytes() for i, j in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    return list_sets


def _signature_keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every signature key of the table's sets, and the row of each."""
    keys = signature_keys(np.concatenate(blocks.arrays(table["signature"], np.uint16)).reshape(-1, SIGNATURE))
    return keys.ravel(), np.repeat(np.arange(len(keys)), keys.shape[1])


def _shingles_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of the table's sets, and the row of each."""
    sets = blocks.arrays(table["shingles"], np.uint64)
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])


def shared_keys(sets: DataFrame, keys_of, percent: int | None = None) -> DataFrame:
    """``(key, set_id)`` for every key that two or more of ``sets`` have.

    With ``percent``, only for the rarest keys of each set, as many as it takes for two sets
    of that similarity to have one of them in common for certain; ``n`` is then the set's
    size and ``rest`` how many of its keys, this one included, are as common or commoner.
    """
    dealt, shards = blocks.in_blocks(sets, by="set_id")

    def send(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(keys_of(table)[0], return_counts=True)
        return blocks.pieces(table["block"][0].as_py(), shards, keys, counts)

    def answer(table: pa.Table) -> pa.Table:
        asked = blocks.arrays(table["keys"], np.uint64)
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(which, weights=np.concatenate(blocks.arrays(table["first"], np.int64))).astype(np.uint32)
        replies = [part.tobytes() for part in np.split(total[which], np.cumsum([len(a) for a in asked])[:-1])]
        none = [None] * len(replies)
        return blocks.message(table["block"].to_pylist(), table["shard"], none, replies, none)

    def keep(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, row = keys_of(table)
        distinct, which = np.unique(keys, return_inverse=True)
        count = blocks.in_key_order(distinct, shards, replies, np.uint32)[which]
        places = {}
        if percent is not None:
            order = np.lexsort((keys, count, row))
            keys, row, count = keys[order], row[order], count[order]
            size = np.bincount(row)
            place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            rare = place <= (size - -(-size * percent // 100))[row]
            keys, row, count, place = keys[rare], row[rare], count[rare], place[rare]
            places = {"n": size[row], "rest": size[row] - place}
        shared = count > 1
        return pa.table({"key": keys[shared].view(np.int64), "set_id": table["set_id"].to_numpy()[row[shared]],
                         **{name: values[shared] for name, values in places.items()}})

    found = dealt.groupBy("block").applyInArrow(send, blocks.MESSAGE).groupBy("shard").applyInArrow(answer, blocks.MESSAGE)
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        keep, "key long, set_id long" + ", n long, rest long" * (percent is not None))


def _close():
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs within the signature distance."""
        for batch in batches:
            if not len(batch):
                continue
            one, two = (np.concatenate(blocks.arrays(batch[s], np.uint16)).reshape(-1, SIGNATURE) for s in ("s_a", "s_b"))
            near = (one != two).sum(axis=1) <= MAX_DISTANCE
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return close


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose full sets have enough in common."""
        for batch in batches:
            found = []
            for one, two in zip(blocks.arrays(batch["f_a"], np.uint64), blocks.arrays(batch["f_b"], np.uint64)):
                both = np.sort(np.concatenate([one, two]))
                common = np.count_nonzero(both[1:] == both[:-1])
                found.append(common * 100 >= (len(both) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return similar


@dataclass
class Confirmer:
    """Keeps those of the candidate pairs whose full sets are similar enough. Pairs found by
    their signatures are compared by these first; all must have sizes that allow the similarity."""

    sets: DataFrame
    full: DataFrame
    percent: int

    def __call__(self, pairs: DataFrame, by_signature: bool) -> DataFrame:
        for side in ("a", "b"):
            signature = [F.col("signature").alias(f"s_{side}")] if by_signature else []
            pairs = pairs.join(self.sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), *signature), side)
        pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * self.percent)
        pairs = stored(pairs.mapInArrow(_close(), "a long, b long") if by_signature else pairs.select("a", "b"))
        for side in ("a", "b"):
            pairs = pairs.join(self.full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"f_{side}")), side)
        return pairs.mapInArrow(_similar(self.percent), "a long, b long")


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after also connecting the groups that ``links`` join."""
    for side in ("a", "b"):
        own = labels.select(F.col("set_id").alias(side), F.col("label").alias(f"label_{side}"))
        links = links.join(own, side)
    merged = connected_components(links.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    moved = labels.join(merged, labels.label == merged.node, "left")
    return stored(moved.select("set_id", F.coalesce("component", "label").alias("label")))


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``members``, with labels, whose key holds more than one group."""
    labelled = members.join(labels, "set_id")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return stored(labelled.join(mixed.select("key"), "key"))


def group_sets(members: DataFrame, confirm: Confirmer) -> DataFrame:
    """``(set_id, label)`` for all sets in ``members``: similar sets, directly or through
    others, share a label."""
    labels = members.select("set_id").distinct().withColumn("label", F.col("set_id"))
    first = members.groupBy("key").agg(F.min("set_id").alias("centre"))
    nearest = members.join(first, "key").groupBy(F.col("set_id").alias("b")).agg(F.min("centre").alias("a"))
    labels = _relabel(labels, confirm(nearest.where("a <> b"), by_signature=True))
    left = _undecided(members, labels).select("set_id").distinct()
    if left.isEmpty():
        return labels
    members = stored(shared_keys(confirm.full.join(left, "set_id", "left_semi"), _shingles_of, confirm.percent))
    centres = 1
    while not (open_ := _undecided(members, labels)).isEmpty():
        centres *= CENTRES_PER_ROUND
        lot = F.pmod(F.xxhash64(F.lit(centres), "set_id"), F.lit(centres))
        chosen = open_.groupBy("key", lot.alias("lot")).agg(F.min_by(F.struct("set_id", "label", "n", "rest"), "set_id").alias("c"))
        chosen = chosen.select("key", *[F.col(f"c.{c}").alias(f"c_{c}") for c in ("label", "n", "rest")], F.col("c.set_id").alias("centre"))
        enough = F.least("rest", "c_rest") * (100 + confirm.percent) >= (F.col("n") + F.col("c_n")) * confirm.percent
        pairs = open_.join(chosen, "key").where((F.col("label") != F.col("c_label")) & enough)
        pairs = pairs.select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct()
        labels = _relabel(labels, confirm(pairs, by_signature=False))
        # A centre has met all others under its key.
        members = open_.drop("label").join(
            chosen.select("key", F.col("centre").alias("set_id")), ["key", "set_id"], "left_anti")
    return labels


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, set_label)`` for every document: the smallest
    id that links of ``percent`` similarity or more lead to, and whether it is the document's own."""
    docs = documents(docs)
    signed = stored(docs.mapInArrow(_sign(width), "doc_id long, n_shingles long, set_id long, signature binary"))
    sets = stored(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))
    members = stored(shared_keys(sets.select("set_id", "signature"), _signature_keys_of))
    needed = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select(F.col("doc_id").alias("_id"))
    full = stored(docs.join(needed, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("text").mapInArrow(
        _list_sets(width), "set_id long, shingles binary"))
    labels = group_sets(members, Confirmer(sets, full, percent))
    labelled = signed.drop("signature").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    labelled = stored(labelled.select("doc_id", "n_shingles", "label"))
    smallest = stored(labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest")))
    found = labelled.join(smallest, "label", "left")
    component = F.coalesce("smallest", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), F.col("label").alias("set_label"))


def keep_one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` (:data:`DOCUMENT_COLUMNS`), but of each group only the one with the
    smallest id. Rows that repeat an id and its text are one document here."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    kept = near_duplicate_groups(docs, width, percent).where("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_n"))
    found = docs.join(stored(kept), F.col("doc_id").eqNullSafe(F.col("_id")))
    repeated = found.where("_n > 1").dropDuplicates(["doc_id", "text"])
    return found.where("_n = 1").unionByName(repeated).select(*DOCUMENT_COLUMNS)
