"""Token pieces against the tokenizers library, and sequences that hold every piece once."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tillflow.llm import packing


def ids_of(texts):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


def test_sequences_hold_all_pieces(docs, texts):
    pieces = packing.token_pieces(docs, capacity=64)
    packed = packing.pack(pieces, capacity=64, group_pieces=50).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    expected = [(i, k // 64, k, bytes(np.array(ids[k : k + 64], dtype="<u4")))
                for (i, _), ids in zip(texts, ids_of(t for _, t in texts)) for k in range(0, len(ids), 64)]
    got = [(r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    sequences = {r.sequence_id: (r.length, bytes(r.ids)) for r in packing.sequences(packed).collect()}
    for sequence, (length, ids) in sequences.items():
        own = [r for r in rows if r.sequence_id == sequence]
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert length == len(ids) // 4 <= 64 and ids == b"".join(r.ids for r in own)
    total = sum(len(e[3]) // 4 for e in expected)
    assert len(sequences) <= 1.02 * total / 64 + 1


def fewest(lengths, capacity):
    """The least number of sequences, by trying every arrangement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= lengths[i]}.values():
            place(i + 1, rooms[:k] + [rooms[k] - lengths[i]] + rooms[k + 1 :])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_close_to_the_fewest_sequences():
    rng = np.random.default_rng(2)
    used = least = 0
    for _ in range(60):
        lengths = np.sort(rng.integers(1, 21, 9))[::-1]
        sequence, _, room = packing.pack_lengths(lengths, 20)
        assert all(lengths[sequence == s].sum() + room[sequence == s][0] == 20 for s in sequence)
        used, least = used + len(np.unique(sequence)), least + fewest(lengths.tolist(), 20)
    assert used <= 1.1 * least


def test_odd_pieces(spark):
    rows = [(length, "kept", 7) for length in [5, 5, 5, 1, 10, 9]]
    pieces = spark.createDataFrame(rows, "length long, ids string, offset int")
    packed = packing.pack(pieces, capacity=10)
    assert packed.columns == ["length", "ids", "sequence_id", "offset", "room"]
    assert packed.select("sequence_id").distinct().count() == 4 and packed.where("ids = 'kept'").count() == 6
    assert packing.pack(pieces.limit(0), capacity=10).count() == 0
    with pytest.raises(Exception, match="1 to 4 tokens"):
        packing.pack(pieces.select(F.col("length")), capacity=4)
