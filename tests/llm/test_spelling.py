"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, counts[word], forms[word], counts.get(forms[word]), root, len(near[word])))
    return rows


def test_variants_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    counts = {}
    for length in (1, 2, 3, 6, 7, 8, 9, 12, 20):
        for _ in range(60):
            word = "".join(rnd.choices("aabé", k=length))
            counts[word] = rnd.choice([1, 3, 5, 25, 125, 700])
            at = rnd.randrange(length + 1)
            counts[word[:at] + rnd.choice("abé") + word[at:]] = rnd.randrange(1, 900)
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = spelling.spelling_variants(frame)
    assert got.columns == ["word", "n", "form", "form_n", "root", "n_near"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _expected(counts)))
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_scan_finds_exactly_the_words_one_edit_away():
    rnd = random.Random(5)
    words = sorted({"".join(rnd.choices("abc", k=rnd.randrange(7))) for _ in range(400)})
    shared = spelling.shared_beginnings(words)
    for query in words:
        assert [words[i] for i in spelling.near(query, words, shared)] == [w for w in words if _one_edit(query, w)]


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 3)
    texts = [None, "", "Éclair éclair ECLAIR eclair-eclair2eclair", "short shortsh", "café ÷×÷×÷×", "waterfall " * 9, "waterfall " * 50_000]
    frame = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, n int")
    got = {r["word"]: r["n"] for r in spelling.word_counts(frame, 6, 3).collect()}
    assert got == {"eclair": 8, "waterfall": 100_018}
    assert spelling.word_counts(frame.limit(0)).count() == 0
    assert Counter(r["n"] for r in spelling.word_counts(frame, 6, 2).collect()) == {8: 1, 2: 4, 100_018: 1}
