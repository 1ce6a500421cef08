"""Operators with one right answer, against plain Python versions, odd rows included."""

from __future__ import annotations

import math
import re
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from tillflow.llm import bpe, html_text, lines, mixing, near_duplicates, neighbours, repetition, scoring
from tillflow.llm.lexicon import Lexicon, compile_lexicon

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r))


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, text in texts:
        own = (text or "").split("\n")
        drop = [len(h := holders.get(key(x), ())) >= 3 and max(h) != (-1 if i is None else i) for x in own]
        expected.append((i, "\n".join(x for x, d in zip(own, drop) if not d), len(own), sum(drop)))
    assert by_id(map(tuple, lines.drop_shared_lines(docs).collect())) == by_id(expected)
    assert sum(e[3] for e in expected) > 40


def test_repetition_figures(docs, texts):
    def figures(i, text):
        own = words(text)
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        inside = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        failed = len(own) < 20 or 100 * len(inside) > 30 * len(own)
        return i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(inside), failed

    got = repetition.repetition_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_repeat_words", "base_failed")
    assert by_id(map(tuple, got.collect())) == by_id([figures(*row) for row in texts])
    kept = {r.doc_id for r in repetition.keep_good_documents(docs).collect()}
    assert set(range(10, 80)) <= kept and not kept & {1, 2, 3, 4, 6, 7}


def test_near_duplicates(docs, texts):
    sets = []
    for _, text in texts:
        own = words((text or "").translate(LOWER))
        sets.append({tuple(own[k : k + 2]) for k in range(len(own) - 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(texts, group):
        smallest[g] = min([x for x in (smallest.get(g), i) if x is not None], default=None)
    expected = [(i, len(s), smallest[g]) for (i, _), s, g in zip(texts, sets, group)]
    got = near_duplicates.near_duplicate_groups(docs, width=2).select("doc_id", "n_shingles", "component_id").collect()
    assert by_id(map(tuple, got)) == by_id(expected)
    left = near_duplicates.keep_one_of_each(docs, width=2).collect()
    assert sorted(r.doc_id or 0 for r in left) == sorted({e[2] or 0 for e in expected})


def test_similar_sets_with_unlike_signatures(spark):
    # Made-up sets with 9 of 11 shingles in common; no value of their signatures agrees.
    shingles = [np.arange(10, dtype=np.uint64), np.arange(1, 11, dtype=np.uint64)]
    rows = [(i, 10, np.full(near_duplicates.SIGNATURE, i, np.uint16).tobytes(), s.tobytes()) for i, s in enumerate(shingles)]
    sets = spark.createDataFrame(rows, "set_id long, n long, signature binary, shingles binary")
    members = spark.createDataFrame([(7, 0), (7, 1)], "key long, set_id long")
    confirm = near_duplicates.Confirmer(sets.drop("shingles"), sets.select("set_id", "shingles"), 80)
    assert {r.label for r in near_duplicates.group_sets(members, confirm).collect()} == {0}


def test_copies_edited_to_about_the_threshold(spark):
    """A large group in which most pairs just miss the similarity, some chains of pairs reach it."""
    rng = np.random.default_rng(8)
    texts = []
    for i in range(150):
        own = [f"word{k}" for k in range(90)]
        for k in rng.choice(90, rng.integers(2, 8), replace=False):
            own[k] = f"edit{i}x{k}" if k % 2 else "same"
        texts.append(own)
    sets = [{*zip(t, t[1:])} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame, width=2).collect()}
    assert got == {i: group.index(g) for i, g in enumerate(group)}
    assert 10 < len(set(group)) < 140


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_plan(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    per_source = rows.groupby("source", dropna=False).agg(size=("size", "sum"), told=("source_size", "first"), target=("target", "first"))
    assert (per_source["size"] == per_source.told).all() and (per_source.target <= 3 * per_source["size"] + 1e-6).all()
    assert math.isclose(per_source.target.sum(), per_source["size"].sum())
    assert rows.taken.sum() == mixing.mixed_documents(docs).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    # Bounds of 30 and 3 cut two targets; the rest goes to the last source.
    sizes = spark.createDataFrame([("a", 10), ("b", 1), (None, 189)], "source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": 3.0, None: 167.0}


def test_encoding_round_trip(docs, texts):
    theirs = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    theirs.no_truncation()
    expected = []
    for i, text in texts:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), ids, theirs.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in bpe.encode(docs).collect()]
    assert by_id(got) == by_id(expected)


def test_lexicon_leaves_out_texts_without_white_space(docs):
    found = bpe.frequent_words(docs)
    assert "loop" in found and max(len(word.encode()) for word in found) <= 64


def test_lexicon_numbers_its_words():
    known = sorted({bytes([97 + a % 3] * (a % 5 + 1)) + str(a % 7).encode() for a in range(200)})
    asked = [*known, b"a", b"zz", b"aa99"]
    data, ends = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(w) for w in asked])
    numbers = Lexicon(compile_lexicon(known)).numbers(data, ends - [len(w) for w in asked], ends)
    assert numbers.tolist() == [*range(len(known)), -1, -1, -1]


def test_base_language_model(docs, texts):
    counts = Counter()
    for i, text in texts:
        if i is None or i % 10:
            counts.update([*words((text or "").translate(LOWER)), "\n"])
    n, v = sum(counts.values()), len(counts)
    expected = []
    for i, text in texts:
        own = [*words((text or "").translate(LOWER)), "\n"]
        score = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        expected.append((i, len(own), sum(counts[w] > 0 for w in own), n, round(score, 4)))
    rows = scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 10 != 0, F.lit(True))).collect()
    assert by_id([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows]) == by_id(expected)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_keeps_every_history_apart(spark):
    # Made-up texts of 3,000 word pairs: the second word only ever follows the first.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.integers(0, 3000, 50))) for i in range(1, 800)]
    pairs = rng.permutation(3000)[:50]
    rows += [(1000, " ".join(f"a{k} b{k}" for k in pairs)), (1001, " ".join(f"a{k} b{j}" for k, j in zip(pairs, np.roll(pairs, 1))))]
    found = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert math.isclose(found[1000].base_score, found[1001].base_score)
    # More than telling the second word's class with certainty could give.
    assert found[1000].score - found[1001].score > 50 * math.log10(scoring.CLASSES)


def test_one_language_model_scores_all_texts(spark):
    # Made-up texts of the words a and b; all short texts together have nearly the whole probability.
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(["a", "b"], rng.geometric(0.6) - 1))) for i in range(3000)]
    rows += [(3000 + 2**n + i, " ".join("ab"[i >> k & 1] for k in range(n))) for n in range(7) for i in range(2**n)]
    scored = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3000)
    assert 0.95 < scored.where("doc_id >= 3000").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] < 1


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[20][1]) for i in range(60)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (420, [None] * 8), (440, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    matrix, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(got.query_id) == {i for i in ids.tolist() if i % 20 == 0}
    for query, found in got.groupby("query_id"):
        score = matrix @ matrix[ids == query][0]
        score[ids == query] = -np.inf
        best = np.lexsort((ids, -np.round(score, 9)))[:20]
        assert found.sort_values("rank").vec_id.tolist() == ids[best].tolist()


def test_main_text():
    page = (
        "<html><title>T</title><body><header>Site name</header><nav><a href=/a>Home</a></nav><script>if (a < b) '<p>no</p>'</script>"
        "<div class='cookie notice'>We use cookies to improve this site for all its visitors.</div><div><h1>News &amp; more</h1>"
        "<p>A first paragraph that is\n long enough to be taken for the article by anyone.<p>Yes.<p>Then another "
        "<b>paragraph</b> follows, with plenty of words in it to keep the company.</div><div id=comments><p>I beg to differ, and I "
        "do so at length in this reader's comment.</p></div><form>Mail <input></form><footer>All rights reserved"
    )
    assert html_text.main_text(page) == (
        "News & more A first paragraph that is long enough to be taken for the article by anyone. Yes. Then another "
        "paragraph follows, with plenty of words in it to keep the company."
    )
    assert [html_text.main_text(p) for p in (None, "", "<!-- open", "<p", "<script>x")] == [""] * 5


def test_main_text_inside_page_wide_elements():
    # A made-up page, whole and inside elements whose names usually mean boilerplate.
    article = "<h1>Tides</h1>" + "".join(
        f"<p>Paragraph {i} tells at some length how the water rises and falls along the coast, and why it does so twice a day.</p>" for i in range(4))
    inner = (f"<nav><a href=/>Home</a> <a href=/b>Boats</a></nav><div>{article}</div><div class=comments><p>A reader disagrees with all of this and "
             "takes more than a hundred characters to say so, as readers will.</p></div><footer>All rights reserved by the harbour office</footer>")
    expected = html_text.main_text(f"<body>{inner}</body>")
    assert expected.startswith("Tides Paragraph 0") and expected.endswith("twice a day.") and "disagrees" not in expected
    for page in (f"<body><form action=/x>{inner}</form></body>", f'<body class="has-sidebar">{inner}</body>',
                 f'<body><div class="has-sidebar"><form>{inner}</form></div><p>Skip to top</p></body>'):
        assert html_text.main_text(page) == expected


def test_repeated_and_equal_vectors(spark):
    rng = np.random.default_rng(6)
    near, far = rng.normal(size=24), rng.normal(size=(40, 24)) / 50
    rows = [(100, (near * 2).tolist())] + [(i, near.tolist()) for i in range(1, 19)] + [(50, (near * 1.5).tolist())] * 30
    rows += [(200 + i, v.tolist()) for i, v in enumerate(far)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 100).orderBy("rank").collect()
    assert [r.vec_id for r in got[:19]] == [50, *range(1, 19)] and len(got) == 20
    assert len({r.score for r in got[1:19]}) == 1


def test_cut_equals_trying_every_labelling():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = int(rng.integers(1, 9))
        costs = [tuple(x) for x in rng.random((n, 2)) * 5]
        ties = [(i, j, float(rng.random() * 3)) for j in range(n) for i in range(j) if rng.random() < 0.5]

        def price(content):
            return sum(c[1] if x else c[0] for c, x in zip(costs, content)) + sum(w for i, j, w in ties if content[i] != content[j])

        assert math.isclose(price(html_text.minimum_cut(costs, ties)), min(map(price, product((False, True), repeat=n))))


def test_odd_markup_keeps_its_text_and_takes_little_time():
    # Made-up pages: an apostrophe in a bare value, tags that never end, very many and very deep blocks.
    first, second = ("The tide comes in twice a day along this coast, " * 3 + end for end in ("as it always has.", "and I don't know why."))
    assert html_text.main_text(f"<p title=it's>{first}</p><p>{second}</p>") == f"{first} {second}"
    started = time.monotonic()
    assert len(html_text.main_text("i <n " * 16_000)) > 70_000
    for page in ("<div class=menu>Home</div><p>Some words of a paragraph.</p>" * 10_000, "<div>deep" * 20_000, "<nav>x" * 20_000, "<a b='" * 20_000):
        html_text.main_text(page)
    assert time.monotonic() - started < 20


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    for result in (lines.drop_shared_lines(none), repetition.repetition_quality(none), near_duplicates.near_duplicate_groups(none),
                   mixing.mix_plan(none), bpe.encode(none), scoring.score_texts(none, F.lit(True))):
        assert result.count() == 0
