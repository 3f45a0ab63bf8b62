"""Packed sequences against whole texts encoded by the tokenizer library. All texts are made up."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.queries import tokenizer_file

FILE = "word_bpe_49k.json"
ODD = [
    None, "", " \n", "don't 'tis \"''s\" ...'s", "A<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "café café ́x", "İstanbul ΣΣ",
    "a b c\x1cd\x85e\x0bf", "你好，世界 123 4.5,", "\U0001f600\U0001f468‍\U0001f469", "stop. STOP, Stop.,", "ªºµßÿ",
    "\x00 a\x00b", "x" * 3000, "naïve, déjà. Été",
]


def _check(rows, docs, length, most_short):
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    pieces, sequences = {}, {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and 0 < r["length"] <= length
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == {d for d, _ in docs}
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(math.ceil(len(ids) / length)))
        assert [r["start"] for r in own] == list(range(0, len(ids), length))
        assert b"".join(r["ids"] for r in own) == np.array(ids, "<u4").tobytes(), text
    filled = []
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
        filled.append(at)
    assert len(filled) <= math.ceil(sum(filled) / length) + most_short


def test_packed_ids_are_those_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS", 7)
    rnd = random.Random(3)
    words = ["one", "Two,", "drei.", "quátro", "v/e", "6", "--"]
    docs = list(enumerate(ODD + [" ".join(rnd.choices(words, k=rnd.randrange(1, 90))) for _ in range(300)]))
    docs.append((10_000, " ".join(rnd.choices(words, k=50_000))))
    frame = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, piece int, ids binary").repartition(2)
    got = packing.pack_texts(frame, tokenizer_file(FILE), length=100, most_open=10)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    _check(got.collect(), docs, 100, 10)
    assert packing.pack_texts(frame.limit(0), tokenizer_file(FILE)).count() == 0


def test_repeated_rows_are_packed_each(spark):
    frame = spark.createDataFrame([(1, "same text")] * 3 + [(None, "no id")], "doc_id long, text string").coalesce(1)
    rows = packing.pack_texts(frame, tokenizer_file(FILE)).collect()
    assert sorted(r["offset"] for r in rows) == [0, 3, 6, 9] and len({r["sequence_id"] for r in rows}) == 1


def test_the_fullest_sequence_closes_first():
    packer = packing.Packer(10, 2)
    add = lambda name, size: [[p[0] for p in s] for s in packer.add((name, size))]
    assert add("a", 6) == [] and add("b", 8) == []
    assert add("c", 7) == [["b"]]  # it fits nowhere, and b leaves least room
    assert add("d", 3) == [["c", "d"]]  # c has exactly the room
    assert [[p[0] for p in s] for s in packer.close()] == [["a"]]
