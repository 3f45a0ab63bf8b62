"""Language identification on held-out texts and vector search against all vectors. All data is made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

from tillroll.llm import language, nearest

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "en", "über", "ig"], "xc": ["eau", "tion", "é", "lle"]}


def _text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 6))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    langs = sorted(SYLLABLES)
    rows = [(_text(rnd, langs[i % 3], 30), langs[i % 3]) for i in range(150)] + [(None, "xa"), ("ka", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(i, _text(rnd, langs[i % 3], 8), "zz") for i in range(300)]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 !?", "xa"), (903, "катя", "xa")]
    docs = spark.createDataFrame(tests + odd, "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()}
    assert sum(got[i][0] == langs[i % 3] for i in range(300)) >= 295
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[903][0] in langs
    assert all(0 <= s <= 1 for _, s in got.values())
    kept = {r["doc_id"] for r in language.remove_unidentified(docs, model).collect()}
    assert not kept & {900, 901, 902} and len(kept) >= 295
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}
    kept = {r["doc_id"] for r in language.remove_unidentified(docs, nothing).collect()}
    assert kept == {*range(300), 903}


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rnd = random.Random(9)
    rows = [(_text(rnd, lang, 30), lang) for lang, n in (("xa", 2000), ("xb", 2000), ("xc", 12)) for _ in range(n)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_docs=60)
    langs = sorted(SYLLABLES)
    docs = spark.createDataFrame([(i, _text(rnd, langs[i % 3], 8)) for i in range(300)], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert sum(got[i] == langs[i % 3] for i in range(300)) >= 295


def test_small_languages_keep_their_words_beside_a_large_one(spark, monkeypatch):
    """Twelve small languages with one consonant each; the large one has more words than the model may hold."""
    monkeypatch.setattr(language, "MAX_WORDS", 260)
    monkeypatch.setattr(language, "MAX_GRAMS", 260)
    rnd = random.Random(3)
    small = {f"x{c}": [c + v for v in "aeiou"] for c in "bcdfghjklmnp"}
    large = [a + b + c for a in "qrstvwxz" for b in "aeiou" for c in "qrstvwxz"]
    text = lambda parts, n: " ".join("".join(rnd.choices(parts, k=2)) for _ in range(n))
    rows = [(text(large, 40), "big") for _ in range(400)]
    rows += [(text(parts, 40), lang) for lang, parts in small.items() for _ in range(4)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.scores) <= 520
    langs = sorted(small)
    tests = [(i, text(small[langs[i % 12]], 5)) for i in range(120)]
    got = language.identify(spark.createDataFrame(tests + tests[:1], "doc_id long, text string"), model).collect()
    assert len(got) == 121
    assert all(r["lang_pred"] == langs[r["doc_id"] % 12] for r in got)


def test_chosen_words_keep_their_counts_in_every_language(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WORDS", 2)
    rows = [("ka ka ka to", "xa"), ("to to to ka", "xb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    ka, to = model.scores[0, "ka"], model.scores[0, "to"]
    assert ka[0] > ka[1] > np.log(0.2) and to[1] > to[0] > np.log(0.2)


def test_unseen_words_favour_no_language():
    totals = {("xa", 0): 100, ("xb", 0): 10_000, ("xc", 0): 5}
    known, small, large = language.Model(["xa", "xc", "xb"], totals, [("xa", 0, "ka", 3)]).word("ka")
    assert known > small == large


def test_neighbours_against_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((2000, 32)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0, 2.0]]
    rows += [(5000 + 50 * i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    queries = table.where("vec_id % 50 = 0")
    got = {}
    for r in sorted(nearest.nearest_neighbours(table, queries).collect()):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 2000, 50))
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for q, rows in got.items():
        scores = exact @ exact[q]
        scores[q] = -2
        best = np.lexsort((np.arange(2000), -scores.round(12)))[:5]
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[v]) < 1e-12 for _, v, s in rows)
        hits += len({r[1] for r in rows} & set(best.tolist()))
    assert [r[1] for r in got[100]] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * len(got)
    assert nearest.nearest_neighbours(table.limit(0), queries.limit(0)).count() == 0


def test_repeated_ids_are_found_once_and_no_task_gets_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((400, 8)))]
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame(rows, schema)
    repeated = spark.createDataFrame(rows + rows[:60] * 7, schema)
    find = lambda t: sorted(map(tuple, nearest.nearest_neighbours(t, t.where("vec_id % 50 = 0")).collect()))
    assert [r[:3] for r in find(repeated)] == [r[:3] for r in find(table)]

    meetings = nearest._meetings(nearest.usable(table), nearest.usable(table.where("vec_id % 50 = 0")))
    tasks = meetings.where("not is_query").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and all(r["count"] == 1 for r in tasks)


def test_word_and_ngram_counts_match_a_plain_count(spark):
    texts = [("en", "A cat, a CAT and cats"), ("en", "a"), ("de", "Über 𐐨𐐩 a ß"), ("de", ""), ("de", "12 ?!"), ("fr", "été " * 3000)]
    expected = Counter()
    for lang, text in texts:
        for word in regex.findall(r"\p{L}+", text.lower()):
            expected[lang, 0, word] += 1
            for size in language.GRAM_SIZES:
                marked = f"<{word}>" if size > 1 else word
                expected.update((lang, size, marked[i : i + size]) for i in range(len(marked) - size + 1))
    counted = language._counts(spark.createDataFrame(texts, "lang string, text string")).collect()
    assert len(counted) == len(expected)
    assert {(r["lang"], r["kind"], r["item"]): r["n"] for r in counted} == expected
    assert language._counts(spark.createDataFrame([], "lang string, text string")).count() == 0
