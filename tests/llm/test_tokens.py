"""Encoding, decoding and counting against the tokenizer libraries. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import encoding, token_counts
from tillroll.llm.bpe import read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts():
    rnd = random.Random(3)
    signs = list("ab \n'sx1<|>é日\x00\x1f\x85　") + ["<|endoftext|>", " the", "ing", "😀"]
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(80))) for _ in range(600)]
    texts += ["", "a" * 3000, "it's 'LL 123٣½", "日本語のテキスト", "\r\n\r\n x ", "word " * 30_000]
    return texts


def _frame(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(-1, None, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")


def test_ids_match_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = read_ranks(f)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _texts()
    encoded = encoding.encode_texts(_frame(spark, texts), path)
    got = {r["doc_id"]: r for r in encoding.decode_texts(encoded, path).collect()}
    assert len(got) == len(texts) + 1 and bytes(got[-1]["ids"]) == bytes(got[-1]["decoded"]) == b""
    for i, text in enumerate(texts):
        assert bytes(got[i]["ids"]) == np.array(library.encode_ordinary(text), "<u4").tobytes()
        assert bytes(got[i]["decoded"]) == text.encode()
    assert encoding.encode_texts(_frame(spark, texts).limit(0), path).count() == 0


def test_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), _texts()
    got = {tuple(r) for r in token_counts.count_tokens(_frame(spark, texts), path).collect()}
    counts = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got == {(-1, 0, 0)} | {(i, len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, counts))}
