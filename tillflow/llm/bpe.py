"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Frequent words of the corpus are encoded once and compiled, with their ids as output, into
a minimal acyclic automaton that every worker maps into memory. The distinct words of a few
megabytes of text walk through it together; those it doesn't hold are merged pair by pair,
exactly as the merge ranks say, again all together. Which words the lexicon holds doesn't
change any result.

Defined results: a null or empty text has no ids and decodes to the empty text; repeated
rows are encoded alike, each on its own; columns beyond ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import packed
from tillflow.llm.hashtable import HashTable
from tillflow.llm.lexicon import Lexicon, compile_lexicon
from tillflow.llm.tables import documents

#: Words in the compiled lexicon, and words each chunk of text proposes for it.
LEXICON_WORDS = 50_000
WORDS_PER_CHUNK = 1_000
#: Bytes of the longest word in the lexicon; a text without white space is one word.
LONGEST_WORD = 64
CHUNK_BYTES = 1 << 23
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"

#: White space by Unicode, as a character class.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer pieces are merged one by one with a queue.
_LONG_PIECE = 64
_ID_BITS = 24
_ID = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 62


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself where it is
    printable, else the next free code point from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


class Vocabulary:
    """The merges and tokens of a tokenizer file."""

    def __init__(self, spec: bytes):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        spelled = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = pa.array([spelled.get(i, "") for i in range(max(spelled) + 1)])
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        # Rank and merged id in one number, so that the smallest number is the next merge.
        self.merges = {
            vocab[a] << _ID_BITS | vocab[b]: rank << _ID_BITS | vocab[a + b] for rank, (a, b) in enumerate(model["merges"])
        }
        self._table = HashTable(np.fromiter(self.merges, np.int64), np.fromiter(self.merges.values(), np.int64), _NO_MERGE)
        pattern = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", _WHITE)
        self.pieces = regex.compile(rf"\n|{pattern}")

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of neighbours merges to."""
        return self._table(left << _ID_BITS | right)

    def encode_words(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of newline-separated words, and the number of ids of each."""
        n_words = words.count("\n") + 1
        if not words.isascii():
            words = unicodedata.normalize("NFC", words).replace("Σ", "σ")  # no special form at a word's end
        data = np.frombuffer(("\t".join(self.pieces.findall(words.lower())) + "\t").encode(), dtype=np.uint8)
        # Tabs end pieces; a newline is a piece of its own, and ends a word.
        solid = (data != 0x09) & (data != 0x0A)
        ends = np.flatnonzero(solid & ~np.append(solid[1:], False))
        starts = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
        word = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
        ids = self.inner[data]
        ids[ends] = self.last[data[ends]]
        lengths = ends + 1 - starts
        ids, lengths = self._merge_all(ids[solid], lengths)
        return ids, np.bincount(word, weights=lengths, minlength=n_words).astype(np.int64)

    def _merge_all(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece the pair of lowest rank, the leftmost first, until none is left."""
        piece = np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_piece = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for p in np.flatnonzero(lengths > _LONG_PIECE):
            at = np.searchsorted(piece, p)
            merged = self._merge_long(ids[at : at + lengths[p]].tolist())
            done_ids.append(np.array(merged, dtype=np.int64))
            done_piece.append(np.full(len(merged), p))
        if len(done_ids) > 1:
            short = lengths[piece] <= _LONG_PIECE
            ids, piece = ids[short], piece[short]
        within = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.zeros(0, dtype=bool)
        ranks = np.full(len(ids), _NO_MERGE, dtype=np.int64)
        at = np.flatnonzero(within)
        ranks[at] = self.pairs(ids[at], ids[at + 1])
        while len(ids):
            heads = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(ids))))
            going = best != _NO_MERGE
            if not going.all():
                done_ids.append(ids[~going])
                done_piece.append(piece[~going])
                ids, piece, ranks, best = ids[going], piece[going], ranks[going], best[going]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == best)
            at = at[np.append(True, piece[at[1:]] != piece[at[:-1]])]
            ids[at] = best[at] & _ID
            stays = np.ones(len(ids), dtype=bool)
            stays[at + 1] = False
            at -= np.arange(len(at))  # where the merged ids stand afterwards
            ids, piece, ranks = ids[stays], piece[stays], ranks[stays]
            for left in (at - 1, at):
                near = (left >= 0) & (left + 1 < len(ids))
                near[near] = piece[left[near]] == piece[left[near] + 1]
                ranks[left[near]] = self.pairs(ids[left[near]], ids[left[near] + 1])
            ranks[at[(at + 1 == len(ids)) | (piece[np.minimum(at + 1, len(ids) - 1)] != piece[at])]] = _NO_MERGE
        piece, ids = np.concatenate(done_piece), np.concatenate(done_ids)
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(lengths))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one piece of any length, with a queue of pairs."""
        n, get = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [a << _ID_BITS | b for a, b in zip(ids, ids[1:])]
        queue = [(get(pair), i, pair) for i, pair in enumerate(pairs) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            best, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or ids[i] << _ID_BITS | ids[j] != pair:
                continue
            ids[i], ids[j], after[i] = best & _ID, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (p := ids[k] << _ID_BITS | ids[after[k]]) in self.merges:
                    heapq.heappush(queue, (get(p), k, p))
        return [i for i in ids if i >= 0]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes chunks of documents with a vocabulary and a compiled lexicon of words, whose
    ids lie one after the other in ``ids``, ``counts`` of them for each word."""

    def __init__(self, spec: bytes, lexicon: bytes, ids: np.ndarray, counts: np.ndarray):
        self.vocabulary, self.lexicon = Vocabulary(spec), Lexicon(lexicon)
        self.ids, self.counts = ids, counts
        self.starts = np.cumsum(counts) - counts

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]``, and the number of ids of each."""
        number = self.lexicon.numbers(data, starts, ends)
        known, new = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        counts = np.zeros(len(starts), dtype=np.int64)
        counts[known] = self.counts[number[known]]
        merged = np.zeros(0, dtype=np.int64)
        if len(new):
            sizes = ends[new] - starts[new] + 1
            spelled = data[np.minimum(_ranges(starts[new], sizes), len(data) - 1)]
            spelled[np.cumsum(sizes) - 1] = 0x0A
            merged, counts[new] = self.vocabulary.encode_words(spelled[:-1].tobytes().decode())
        out = np.empty(counts.sum(), dtype=np.uint32)
        to = np.cumsum(counts) - counts
        out[_ranges(to[known], counts[known])] = self.ids[_ranges(self.starts[number[known]], counts[known])]
        out[_ranges(to[new], counts[new])] = merged
        return out, counts

    def __call__(self, chunk: packed.Chunk) -> tuple[pa.Array, np.ndarray]:
        """The ids of all documents, one after the other, and the number of ids of each."""
        starts, ends, first = chunk.words()
        _, where, which = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        ids, counts = self._words(chunk.data, starts[where], ends[where])
        begins = np.cumsum(counts) - counts
        per_word = counts[which]
        total = np.concatenate(([0], np.cumsum(per_word)))
        return ids[_ranges(begins[which], per_word)], np.diff(total[first])


def parted(texts: pa.Array, special: list[str]) -> pa.Array:
    """The texts with blanks around special tokens, which are words wherever they stand."""
    for token in special:
        if pc.any(pc.match_substring(texts, token)).as_py():
            texts = pc.replace_substring(texts, token, f" {token} ")
    return texts


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all texts, among those that a chunk of text proposes;
    none is longer than :data:`LONGEST_WORD`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in packed.chunks(batch["text"], CHUNK_BYTES):
                starts, ends, _ = chunk.words()
                hashes = chunk.hashes(starts, ends)
                short = ends - starts <= LONGEST_WORD
                starts, ends, hashes = starts[short], ends[short], hashes[short]
                _, where, n = np.unique(hashes, return_index=True, return_counts=True)
                top = np.argsort(-n, kind="stable")[:WORDS_PER_CHUNK]
                words = [chunk.data[starts[i] : ends[i]].tobytes().decode() for i in where[top]]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n[top])], ["word", "n"])

    proposed = documents(docs).select("text").mapInArrow(count, "word string, n long")
    ranked = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    return [row.word for row in ranked.limit(most).select("word").collect()]


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, ids as packed little-endian 32-bit integers, and the
    text that decoding them gives: this vocabulary comes without a decoder, so that is the
    tokens' own spelling, parted by spaces."""
    with open(vocabulary or default_vocabulary(), "rb") as file:
        spec = file.read()
    own = Vocabulary(spec)
    special = sorted(own.special)
    words = sorted(w.encode() for w in {*frequent_words(docs), *special})
    ids, counts = own.encode_words(b"\n".join(words).decode())
    starts = np.cumsum(counts) - counts
    for token in special:  # in place of the ids of its letters
        at = words.index(token.encode())
        ids[starts[at]], ids[starts[at] + 1 : starts[at] + counts[at]] = own.special[token], -1
        counts[at] = 1
    # Bounded by LEXICON_WORDS, LONGEST_WORD and the vocabulary's own size, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((spec, compile_lexicon(words), ids[ids >= 0], counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        tokens = encoder.vocabulary.tokens
        for batch in batches:
            for chunk in packed.chunks(parted(batch["text"], special), CHUNK_BYTES):
                ids, n_tokens = encoder(chunk)
                at = np.concatenate(([0], np.cumsum(n_tokens))).astype(np.int32)
                spelled = pa.ListArray.from_arrays(pa.array(at), tokens.take(pa.array(ids)))
                raw = pa.Array.from_buffers(pa.binary(), len(chunk), [None, pa.py_buffer(at * np.int32(4)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(n_tokens), raw, pc.binary_join(spelled, " ")],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return documents(docs).mapInArrow(run, SCHEMA)
