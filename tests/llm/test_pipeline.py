"""The corpus pipeline stage by stage, each on all that the one before kept, and the digests of whole tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_exact import LOWER, WHITE, words
from tillflow.llm import bpe, mixing, queries, repetition
from tillflow.llm.tables import DOCUMENT_COLUMNS, stored


@pytest.fixture(scope="module")
def stages(spark, docs):
    """What every stage was given and what it returned."""
    found, given = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, given, "unused"))
        found[name], given = (given, result), result
    return found


@pytest.fixture(scope="module")
def root(docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tokenizer():
    theirs = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    theirs.no_truncation()
    theirs.no_padding()
    return theirs


def rows(df, *columns):
    return Counter(map(tuple, df.select(*(columns or DOCUMENT_COLUMNS)).collect()))


def test_stages_return_documents(stages):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "source mixing", "encoding"]
    assert all(after.columns == DOCUMENT_COLUMNS for name, (_, after) in stages.items() if name != "encoding")


def test_bad_documents_go(stages):
    before, after = stages["quality rules"]
    verdicts = repetition.repetition_quality(before)
    assert rows(after, "doc_id") == rows(verdicts.where("kept"), "doc_id")
    assert 0 < after.count() < before.count() and not rows(after) - rows(before)


def test_shared_lines_go_and_documents_stay(stages):
    before, after = ({r.doc_id: r.text for r in df.where("doc_id >= 10").collect()} for df in stages["line dedup"])
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = {}
    for i, text in before.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    assert shared
    assert after == {i: "\n".join(x for x in t.split("\n") if shared.get(key(x), i) == i) for i, t in before.items()}


def test_one_of_each_group_of_near_copies_stays(stages):
    before, after = stages["near duplicates"]
    texts = sorted((r.doc_id, words(r.text.translate(LOWER))) for r in before.where("doc_id >= 10").collect())
    sets = {i: {tuple(own[k : k + 5]) for k in range(len(own) - 4)} for i, own in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group)
    assert {r.doc_id for r in after.where("doc_id >= 10").collect()} == set(group.values())
    assert not rows(after) - rows(before)


def test_documents_are_repeated_as_the_mix_takes_them(stages):
    before, after = stages["source mixing"]
    taken = {r.doc_id: r.copies for r in mixing.mix_plan(before).collect() if r.copies}
    assert {i: n for (i,), n in rows(after, "doc_id").items()} == taken
    assert set(rows(after)) <= set(rows(before))


def test_every_document_is_encoded(stages, tokenizer):
    before, after = stages["encoding"]
    expected = Counter()
    for (i, text), n in rows(before, "doc_id", "text").items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i, len(ids), np.array(ids, "<u4").tobytes()] += n
    assert Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in after.collect()) == expected


def test_no_documents_at_any_stage(spark, docs):
    none = docs.where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "unused").count() == 0, name


def test_digests_of_whole_tables(spark, root, texts, tokenizer):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = Counter()
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False).encode())] += 1
    assert Counter(map(tuple, queries.encoded_documents(spark, root).collect())) == expected
    held_out = {r.doc_id: r.held_out for r in queries.language_model_scores(spark, root).collect()}
    assert held_out == {i: i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts}  # a null id counts as fold 0


def test_counts_behind_the_verdicts(spark, root, texts):
    sizes = Counter((i, len(words(text))) for i, text in texts)
    assert rows(queries.mix_sources(spark, root), "doc_id", "size") == sizes
    repeated = Counter()
    for i, text in texts:
        lines = [line for line in (text or "").split("\n") if words(line)]
        repeated[i, len(lines) - len(set(lines))] += 1
    assert rows(queries.document_quality(spark, root), "doc_id", "n_dup_lines") == repeated
