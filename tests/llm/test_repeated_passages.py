"""Removal of repeated passages against a table of all strings. All texts are made up."""

from __future__ import annotations

import random

from tillroll.llm import repeated_passages


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            string = data[s : s + length]
            if string in seen:
                gone[s : s + length] = [True] * length
            seen.add(string)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_removal_matches_a_table_of_all_strings(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_STARTS", 500)
    rnd = random.Random(9)
    text = lambda n: "".join(rnd.choices("abcdé \n\0", k=n))
    pool = [text(n) for n in (80, 99, 100, 101, 150, 400, 2000)]
    rows = [(0, None), (-5, ""), (1, "a" * 99), (2, "a" * 100), (3, "a" * 1000), (4, "xyz" * 200), (5, "xyz" * 90)]
    for i in range(6, 90):
        parts = [text(rnd.randrange(120)) for _ in range(3)]
        passage = rnd.choice(pool)
        at = rnd.randrange(len(passage))
        edited = passage[:at] + rnd.choice("xyz") + passage[at + 1 :]
        rows.append((i, parts[0] + passage + parts[1] + edited[rnd.randrange(30) :] + parts[2]))
    rows.append((90, rows[50][1]))
    rnd.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, kept string")
    got = repeated_passages.remove_repeated_passages(frame).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == brute_force(rows, 100)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    a, b = "some text " * 30, "other words " * 30
    rows = [(1, b), (1, b), (None, a), (None, a), (2, a)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r)[:3] for r in repeated_passages.remove_repeated_passages(frame).collect()), key=str)
    own = lambda t: brute_force([(0, t)], 100)[0][1]
    assert got == sorted([(1, 360, own(b))] * 2 + [(None, 300, 0)] * 2 + [(2, 300, own(a))], key=str)
    assert repeated_passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_a_phrase_in_a_third_of_the_documents_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BYTES_PER_PARTITION", 6000)
    rnd = random.Random(5)
    text = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    # Of many phrases the one with the smallest hash, so that most strings around it are anchored there.
    phrase = min((text(16) for _ in range(20_000)), key=lambda p: int(repeated_passages._gram_hashes(p.encode())[0]))
    gram = int(repeated_passages._gram_hashes(phrase.encode())[0])
    around = [(text(90), text(90)) for _ in range(40)]
    rows = []
    for i in range(240):
        before, after = rnd.choice(around) if i % 2 else (text(90), text(90))
        rows.append((i * 64, before + phrase + after + text(20) if i % 3 == 0 else text(250)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    size = sum(len(t) for _, t in rows)
    assert repeated_passages.frequent_grams(frame, size, 100) == {gram}
    got = repeated_passages.remove_repeated_passages(frame).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == brute_force(rows, 100)

    passages = [(b + phrase + a)[6:190].encode() for b, a in around]
    runs = [repeated_passages.split_by_second_gram(p, gram, 100) for p in passages]
    assert all(sum(n for _, n, _ in r) == len(p) - 99 for r, p in zip(runs, passages))
    assert len({key % 8 for r in runs for *_, key in r}) == 8


def test_ids_with_a_common_step_fill_all_partitions():
    assert len({repeated_passages._home(i * 64, 16) for i in range(1000)}) == 16
