"""Count how conversations share their first turns: the trie of all their prefixes.

A node stands for one sequence of first turns. Every conversation becomes a path of digests, each over
all turns so far, and equal conversations become one weighted path. Paths are dealt out by subtree. A
shard gives each distinct digest a slot by a minimal perfect hash, checks that no two digests share one, and keeps
counts and parent slots in flat arrays. Totals of subtrees are added up from the deepest nodes to the top.

A subtree may hold any share of the corpus, as when most conversations begin alike. Nodes with too much below them form a small
top part, which takes up the totals of the shards in the end.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.wordhash import mix
from tillroll.plans.storage import cut_lineage

# Turns below a node from which its subtree is divided among shards.
SHARD_TURNS = 1 << 20
# Most nodes of the top part; on larger corpora shards grow instead.
TOP_NODES = 1 << 17
ROOT = bytes(16)
_DIGEST = np.dtype([("a", "<u8"), ("b", "<u8")])


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from ``turns(conv_id, turn, role, text)``: the turns of each conversation in order, as structs of role and text.

    A NULL turn comes first, and equal ones are ordered by role and text. NULL roles and texts become empty. Repeated rows are repeated
    turns. Rows without a ``conv_id`` belong to no conversation and are left out. Other columns are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text"))))
    return (
        turns.where("conv_id is not null")
        .groupBy(F.col("conv_id").cast("long"))
        .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .toDF("conv_id", "turns")
    )


def _paths(found: DataFrame) -> DataFrame:
    """``(conv_id, last, path, sizes)``: digests of all prefixes from the root on, and the bytes of each turn's text.

    A task sends the path of equal conversations once.
    """

    def digest(batches):
        sent = set()
        for batch in batches:
            lists = batch.column("turns")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_pylist()
            turns = lists.flatten()
            roles, texts = (turns.field(i).cast(pa.binary()).to_pylist() for i in (0, 1))
            rows, at = [], 0
            for conversation, count in zip(batch.column("conv_id").to_pylist(), counts):
                last, path = ROOT, [ROOT]
                for role, text in zip(roles[at : at + count], texts[at : at + count]):
                    role = role or b""
                    start = last + len(role).to_bytes(8, "little") + role
                    last = hashlib.blake2b(start + (text or b""), digest_size=16).digest()
                    path.append(last)
                known = last in sent or sent.add(last)
                sizes = np.array([0, *(len(t or b"") for t in texts[at : at + count])], "<i8").tobytes()
                rows.append((conversation, last, None if known else b"".join(path), None if known else sizes))
                at += count
            types = [pa.int64()] + [pa.binary()] * 3
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "last", "path", "sizes"])

    return found.select("conv_id", "turns").mapInArrow(digest, "conv_id long, last binary, path binary, sizes binary")


def _distinct(paths: DataFrame) -> DataFrame:
    """``(conv_id, n, path, sizes, ends)``: each path once, with its first conversation, their number and a digest of all.

    The conversations of a path come sorted and are digested as a stream, so their number doesn't matter.
    """

    names = ["conv_id", "n", "path", "sizes", "ends"]

    def merge(batches):
        last = row = digest = None
        for batch in batches:
            done = []
            for conversation, end, path, sizes in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if end == last:
                    digest.update(b",%d" % conversation)
                else:
                    if row:
                        done.append((*row, digest.hexdigest()))
                    last, row, digest = end, [conversation, 0, None, None], hashlib.sha256(b"%d" % conversation)
                row[1] += 1
                if path is not None:
                    row[2:] = path, sizes
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if row:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*row, digest.hexdigest())], names)

    ordered = paths.repartition("last").sortWithinPartitions("last", "conv_id")
    return ordered.mapInArrow(merge, "conv_id long, n long, path binary, sizes binary, ends string")


def _top_nodes(sequences: DataFrame, shard_turns: int) -> set[bytes]:
    """Digests of the root and of all nodes with very many turns below, at most ``TOP_NODES`` and one.

    A task names only nodes that have their part of the bound there, which can hide as many turns as the bound in all.
    """
    turns = F.octet_length("path") / 16
    total = sequences.agg(F.sum(turns * (turns + 1) / 2)).first()[0] or 0
    bound = max(shard_turns, total / TOP_NODES)
    local = bound / max(1, sequences.rdd.getNumPartitions())

    def count(batches):
        below: dict[bytes, int] = {}
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for i in range(16, len(path), 16):
                    node = path[i : i + 16]
                    below[node] = below.get(node, 0) + (len(path) - i) // 16
        found = [(k, v) for k, v in below.items() if v >= local]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "below"])

    counted = sequences.select("path").mapInArrow(count, "node binary, below long")
    heavy = counted.groupBy("node").agg(F.sum("below").alias("below")).where(F.col("below") >= bound)
    return {ROOT, *(bytes(r["node"]) for r in heavy.collect())}


def _slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """Slot of each digest and the number of slots; equal digests share one and different ones don't."""
    for seed in range(64):
        keys = mix(digests["a"] + np.uint64(seed)) ^ digests["b"]
        distinct = np.unique(keys)
        slots = PerfectHash(distinct).slots(keys)
        held = np.zeros(len(distinct), _DIGEST)
        held[slots] = digests
        if (held[slots] == digests).all():
            return slots, len(distinct)
    raise RuntimeError("digests keep colliding")


def _add_up(parents: np.ndarray, depths: np.ndarray, *totals: np.ndarray) -> None:
    """Add each node's totals to its parent's, from the deepest nodes up; a parent of -1 is elsewhere."""
    order = np.argsort(-depths, kind="stable")
    order = order[parents[order] >= 0]
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        for total in totals:
            np.add.at(total, parents[nodes], total[nodes])


_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, above binary"
)
_NO_ENDS = hashlib.sha256().hexdigest()


def _count_shard(batches):
    """All nodes of a partition's subtrees. ``above`` names the parent of those whose parent is in the top part."""
    columns = ("conv_id", "n", "path", "sizes", "ends", "top")
    rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in columns))]
    if not rows:
        return
    conversation, n, paths, sizes, ends, top = zip(*rows)
    top = np.array(top)
    counts = np.array([len(p) // 16 for p in paths]) - top
    first = np.cumsum(counts) - counts
    digests = np.frombuffer(b"".join(p[16 * t :] for p, t in zip(paths, top)), _DIGEST)
    slots, size = _slots(digests)
    depth = np.arange(len(slots)) - np.repeat(first - top, counts)
    parent = np.append(-1, slots[:-1])
    parent[first] = -1
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(members, slots, np.repeat(n, counts))
    np.minimum.at(smallest, slots, np.repeat(conversation, counts))
    texts, depths, parents = (np.zeros(size, np.int64) for _ in range(3))
    texts[slots] = np.frombuffer(b"".join(s[8 * t :] for s, t in zip(sizes, top)), "<i8")
    depths[slots], parents[slots] = depth, parent
    children = np.bincount(parents[parents >= 0], minlength=size)
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * texts
    _add_up(parents, depths, leaves, saved)
    digest, above = np.full(size, _NO_ENDS, object), np.full(size, None, object)
    digest[slots[first + counts - 1]] = ends
    above[slots[first]] = [p[16 * (t - 1) : 16 * t] for p, t in zip(paths, top)]
    inside = parents >= 0
    values = [smallest, depths, pa.array(smallest[parents], mask=~inside), members, children, leaves, saved, digest, above]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary()]
    table = pa.table([pa.array(v, t) if isinstance(v, np.ndarray) else v for v, t in zip(values, types)], _names(_NODES))
    yield from table.to_batches(max_chunksize=10_000)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _top_counts(sequences: DataFrame, top: set[bytes]) -> DataFrame:
    """Nodes of the top part with their own counts."""
    shared = sequences.sparkSession.sparkContext.broadcast(top)

    def count(batches):
        found: dict[bytes, list] = {}
        for batch in batches:
            for conversation, n, path, sizes, ends in zip(*(batch.column(i).to_pylist() for i in range(5))):
                for i in range(0, len(path), 16):
                    node = path[i : i + 16]
                    if node not in shared.value:
                        break
                    text = int.from_bytes(sizes[i // 2 : i // 2 + 8], "little")
                    row = found.setdefault(node, [path[i - 16 : i] if i else None, i // 16, text, 0, conversation, None])
                    row[3] += n
                    row[4] = min(row[4], conversation)
                    if i + 16 == len(path):
                        row[5] = ends
        if found:
            types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = zip(*((node, *row) for node, row in found.items()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["node", "above", "depth", "text", "n", "conv_id", "ends"]
            )

    counted = sequences.mapInArrow(
        count, "node binary, above binary, depth long, text long, n long, conv_id long, ends string"
    )
    return counted.groupBy("node", "above", "depth", "text").agg(
        F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends")
    )


def _join_top(batches):
    """The top part with the totals of the shards below it; it has a bounded size."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    at = {r["node"]: i for i, r in enumerate(rows)}
    column = lambda name: np.array([r[name] for r in rows], np.int64)
    parents = np.array([at.get(r["above"], -1) for r in rows])
    children = column("children") + np.bincount(parents[parents >= 0], minlength=len(rows))
    leaves = column("leaves") + (children == 0)
    saved = column("saved") + (column("n") - 1) * column("text")
    _add_up(parents, column("depth"), leaves, saved)
    smallest = column("conv_id")
    values = [
        smallest, column("depth"), pa.array(smallest[parents], mask=parents < 0), column("n"), children, leaves, saved,
        [r["ends"] or _NO_ENDS for r in rows], [r["node"] for r in rows],
    ]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary()]
    yield pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)], _names(_NODES)
    )


def prefix_trie(found: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``found(conv_id, turns)``, the root without turns included.

    - ``conv_id``, ``depth``: the node's turns are the first ``depth`` ones of this conversation, the smallest that has them;
    - ``parent_conv_id``: the same for the node with one turn less, NULL for the root;
    - ``n_convs``, ``n_children``: conversations that begin so, and different ways in which they go on;
    - ``n_leaves``: different whole conversations in the subtree that no other one continues;
    - ``saved_tokens``: bytes of text that a store of the subtree saves by keeping shared turns once;
    - ``ends_sha256``: SHA-256 of the sorted ids, joined by commas, of the conversations that end here.

    ``turns`` are structs of role and text; a NULL or empty list is a conversation without turns. Rows that share a ``conv_id``
    count each. Without any conversation there is no node. Other columns are ignored.
    """
    sequences = cut_lineage(_distinct(_paths(found)))
    top = _top_nodes(sequences, shard_turns)
    shared = sequences.sparkSession.sparkContext.broadcast(top)

    def deal(batches):
        for batch in batches:
            depths, shards = [], []
            for path in batch.column("path").to_pylist():
                depth = next((i for i in range(0, len(path), 16) if path[i : i + 16] not in shared.value), len(path))
                depths.append(depth // 16)
                shards.append(path[depth : depth + 16])
            yield batch.append_column("top", pa.array(depths, pa.int64())).append_column("shard", pa.array(shards, pa.binary()))

    turns = sequences.agg(F.sum(F.octet_length("path") / 16)).first()[0] or 0
    configured = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "conv_id long, n long, path binary, sizes binary, ends string, top long, shard binary"
    below = cut_lineage(
        sequences.mapInArrow(deal, schema)
        .where(F.octet_length("shard") > 0)
        .repartition(max(configured, math.ceil(turns / shard_turns)), "shard")
        .mapInArrow(_count_shard, _NODES)
    )
    totals = (
        below.where("above is not null")
        .groupBy(F.col("above").alias("node"))
        .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    )
    joined = _top_counts(sequences, top).join(totals, "node", "left").fillna(0, ["children", "leaves", "saved"])
    upper = cut_lineage(joined.coalesce(1).mapInArrow(_join_top, _NODES))
    parents = upper.select(F.col("above"), F.col("conv_id").alias("parent"))
    lower = below.join(F.broadcast(parents), "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return upper.drop("above").union(lower.select(upper.drop("above").columns))
