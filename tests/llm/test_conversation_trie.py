"""The conversation trie against a count of all prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm.conversation_trie import conversations, prefix_trie
from tillroll.llm.perfect_hash import PerfectHash

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(found):
    members = {}
    for c, turns in found:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        subtree = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = ",".join(map(str, sorted(c for c, turns in found if tuple(turns) == node)))
        rows.add(
            (
                min(own),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(own),
                sum(len(x) == len(node) + 1 for x in subtree),
                sum(x not in parents for x in subtree),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def _made_up(rnd):
    roles, texts = ["user", "assistant", ""], ["hello", "héllo", "", "a", "b" * 50]
    found = [(i, [(rnd.choice(roles), rnd.choice(texts)) for _ in range(rnd.randrange(5))]) for i in range(0, 240, 2)]
    common = [("system", "be brief"), ("user", "hi")]
    found += [(1000 + i, common + [("assistant", str(i % 7))] * (i % 4)) for i in range(60)]
    return found + [(5, [("user", str(i)) for i in range(300)]), (-3, []), (7, common)]


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 20])
def test_trie_matches_a_count_of_all_prefixes(spark, shard_turns):
    found = _made_up(random.Random(8))
    frame = spark.createDataFrame([(*r, "x") for r in found], "conv_id long, turns array<struct<role: string, text: string>>, path string")
    got = prefix_trie(frame.repartition(3), shard_turns)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(found)


def test_turns_are_ordered_and_filled(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (1, 2, "a", "y"), (1, 2, "b", "x"), (None, 1, "a", "b")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, turns int")
    (found,) = conversations(frame).collect()
    assert [tuple(t) for t in found["turns"]] == [("", "first"), ("a", ""), ("a", "y"), ("b", "x"), ("b", "x")]
    assert prefix_trie(conversations(frame.limit(0))).count() == 0


def test_rows_that_share_an_id_count_each(spark):
    frame = spark.createDataFrame([(4, [("u", "a")])] * 2 + [(4, None)], "conv_id long, turns array<struct<role: string, text: string>>")
    rows = {r["depth"]: r for r in prefix_trie(frame).collect()}
    assert rows[0]["n_convs"] == 3 and rows[1]["n_convs"] == 2 and rows[1]["saved_tokens"] == 1


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash(np.unique(keys)).slots(np.unique(keys))) == list(range(len(np.unique(keys))))
    assert len(PerfectHash(keys[:0]).slots(keys[:0])) == 0
