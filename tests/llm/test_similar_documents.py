"""The near-duplicate join against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import similar_documents as sd


def brute_force(rows, percent=80):
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {(d, len(sets[d]), find(d)) for d in ids}


def made_up_rows(seed):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "naïve", "ÉTÉ", "日本"]
    passage = " ".join(rnd.choices(vocabulary, k=40))
    rows = []
    for base_length in (3, 5, 9, 14, 30, 60, 150, 400):
        for _ in range(4):
            words = rnd.choices(vocabulary, k=base_length)
            rows.append(" ".join(words))
            for _ in range(rnd.randrange(12)):
                if rnd.random() < 0.5:
                    words = list(words)  # a chain of edits, otherwise edits of the same text
                copy = list(words)
                for _ in range(rnd.randrange(1 + len(copy) // 40 + 1)):
                    copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
                rows.append(" ".join(copy + rnd.choices(vocabulary, k=rnd.randrange(3))))
                words = copy
            rows.append(" ".join(rnd.choices(vocabulary, k=base_length)) + "\n" + passage)
    rows += [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A  b\tc\nd e", passage, passage]
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_a_comparison_of_all_pairs(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in sd.document_components(docs).collect()} == brute_force(rows)


@pytest.mark.parametrize("boundary", [0, 10**6])
def test_each_route_alone_finds_all_links(spark, boundary, monkeypatch):
    monkeypatch.setattr(sd, "heavy_from", lambda sets, percent: boundary)
    rows = [(i, t and t[:400]) for i, t in made_up_rows(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in sd.document_components(docs).collect()} == brute_force(rows)


def test_a_large_group_of_near_copies_has_fewer_keys_than_shingles(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(i, " ".join(words[: i % 104] + [f"x{i}"] + words[i % 104 + 1 :])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = sd.shingle_sets(docs).where("items is not null")
    assert sd._keys(sets, 80).count() < 400 * 100
    assert {tuple(r) for r in sd.document_components(docs).collect()} == {(i, 100, 0) for i in range(400)}


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, set_id string, n int, items string, label string"
    assert sd.document_components(spark.createDataFrame([], schema)).count() == 0
    same = "some words that all of these rows have in common"
    rows = [(7, same), (7, same), (3, same), (None, same), (9, None), (None, "x")]
    docs = spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], schema)
    got = sorted((tuple(r) for r in sd.document_components(docs).collect()), key=str)
    assert got == sorted(
        [(7, 6, 3), (7, 6, 3), (3, 6, 3), (None, 6, 3), (9, 0, 9), (None, 1, None)], key=str
    )


def test_a_very_long_word_and_a_very_long_text(spark):
    long_text = " ".join(f"t{i * i}" for i in range(200_000))
    rows = [(1, long_text), (2, long_text + " end"), (3, "x" * 3_000_000), (4, "x" * 3_000_000 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in sd.document_components(docs).collect()}
    assert got == {(1, 199_996, 1), (2, 199_997, 1), (3, 1, 3), (4, 1, 4)}
