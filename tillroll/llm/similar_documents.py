"""Documents whose word shingles overlap: a size-aware heavy-light Jaccard join.

Texts with equal shingle sets form one *set* and are compared once. A set can
only have a partner if most of its shingles occur in other sets too, so the
first step counts in how many sets each shingle occurs and keeps the sets that
pass. These are few, and their shared shingles are all that an overlap needs.

Candidates come from two routes. For light (small) sets every two-shingle
subset of the rarest-first prefix is a key: two sets that overlap enough have a
subset in common. For heavy (large) sets there would be too many subsets, so they
scan the inverted lists of single prefix shingles. The size that parts them is
where the summed cost of both routes is least, among the sizes at which a set has
no more subsets than shingles.

Within a list, sets are first compared with one hub. Only sets that are not yet
connected to the rest of the list then meet all of it, so that a large group of
near copies needs about one comparison for each member. A few bits for each set
rule out nearly all dissimilar pairs while these are joined, so they are never written.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import component_labels
from tillroll.llm.wordhash import block_words, shingles, text_blocks
from tillroll.plans.storage import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Text that one partition of the shingle count takes in.
BYTES_PER_PARTITION = 16 << 20
# 64-bit numbers in the marks of a set.
MARKS = 8


def _set_id(items: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


_SENT = "part int, ids binary, sizes binary, counts binary, items binary, more binary, doc_id long, n long, set_id long"
_NAMES = [c.split()[0] for c in _SENT.split(",")]


def _pack(part, ids, sizes, items, more) -> pa.RecordBatch:
    """One row for each part: its sets, and their shingles one after the other."""
    order = np.lexsort((ids, part))
    part, ids, sizes, items, more = (x[order] for x in (part, ids, sizes, items, more))
    edges = np.flatnonzero(np.diff(part)) + 1
    rows = []
    for a, b in zip([0, *edges], [*edges, len(part)]):
        first = np.flatnonzero(np.diff(ids[a:b], prepend=ids[a] ^ 1))
        counts = np.diff(first, append=b - a).astype(np.uint32)
        packed = (ids[a:b][first], sizes[a:b][first], counts, items[a:b], more[a:b])
        rows.append((int(part[a]), *(x.tobytes() for x in packed)))
    types = [pa.int32()] + [pa.binary()] * 5
    none = [pa.nulls(len(rows), pa.int64())] * 3
    return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), types)), *none], _NAMES)


def _described(part: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
    """Rows that describe documents; they travel beside the packed ones."""
    none = [pa.nulls(len(part), pa.binary())] * 5
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *none, *columns], _NAMES)


def _unpack(rows: list[tuple], items: type, more: type) -> list[np.ndarray]:
    """Part, set id, set size, shingle and what goes with it, of every packed shingle of a partition; empties ``rows``."""
    found = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.uint32, items, more)]
    for part, ids, sizes, counts, *values in rows:
        counts = np.frombuffer(counts, np.uint32)
        found[0].append(np.full(counts.sum(), part))
        found[1].append(np.repeat(np.frombuffer(ids, np.int64), counts))
        found[2].append(np.repeat(np.frombuffer(sizes, np.uint32), counts))
        found[3].append(np.frombuffer(values[0], items))
        found[4].append(np.frombuffer(values[1], more))
    rows.clear()
    return [np.concatenate(x) for x in found]


def _parted(batches, packed: list[tuple]):
    """The rows on documents as they come; the packed ones are added to the list."""
    for batch in batches:
        is_packed = pc.is_valid(batch.column("ids"))
        packed += zip(*(c.to_pylist() for c in batch.filter(is_packed).columns[:6]))
        yield batch.filter(pc.invert(is_packed))


def _marks(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The marks of sets whose shingles follow each other in ``items``, ``MARKS`` numbers for each set."""
    marks = np.zeros(len(counts) * MARKS, np.int64)
    place = np.repeat(np.arange(len(counts)) * MARKS, counts) + (items >> 6) % MARKS
    np.bitwise_xor.at(marks, place, np.int64(1) << (items & 63))
    return marks


def shingle_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n, set_id, items, marks)``: all documents, and the shingle sets that may have a partner.

    Rows with NULL ``items`` describe one document each: the number of its shingles and the id of their set, a 64-bit digest (NULL for no
    words). Two of a billion different sets share one with a chance of 3 %. The other rows are sets. Their ``items`` are the shingles that occur in other
    sets too, as structs of the number of such sets and the shingle, rarest first. Each bit of ``marks`` tells whether an odd number of them share it.

    Each text is read once. Its shingles travel packed, first to the part of the hash space where their sets are counted, then
    back to their set. The part stands for the topmost bits of a shingle's hash, so only 40 bits are sent. A task sends equal sets once.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    configured = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(configured, math.ceil(size / BYTES_PER_PARTITION))

    def send(batches):
        sent = set()
        for batch, texts in text_blocks(batches):
            hashes, bounds = block_words(texts)
            sets = [shingles(hashes[a:b], words) for a, b in zip(bounds, bounds[1:])]
            ids = [_set_id(s) if len(s) else None for s in sets]
            counts = pa.array([len(s) for s in sets], pa.int64())
            # Any part will do for these rows; the first is chosen at random, so that no part gets more.
            part = (np.arange(len(sets)) + (hash(ids[0]) if ids else 0)) % parts
            yield _described(part, batch.column("doc_id"), counts, pa.array(ids, pa.int64()))
            new = []
            for key, items in zip(ids, sets):
                if len(items) > 1 and key not in sent:
                    sent.add(key)
                    new.append((key, items))
            if new:
                ids, sets = zip(*new)
                sizes = np.array([len(s) for s in sets], np.uint32)
                items = np.concatenate(sets)
                part = ((items >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
                low, more = items.astype(np.uint32), (items >> np.uint64(32)).astype(np.uint8)
                yield _pack(part, np.repeat(np.array(ids), sizes), np.repeat(sizes, sizes), low, more)

    def count(batches):
        packed: list[tuple] = []
        yield from _parted(batches, packed)
        part, ids, sizes, items, more = _unpack(packed, np.uint32, np.uint8)
        if not len(ids):
            return
        items = (part << 40) | (more.astype(np.int64) << 32) | items
        order = np.lexsort((ids, items))
        ids, sizes, items = ids[order], sizes[order], items[order]
        new_item = np.diff(items, prepend=-1) != 0
        kept = new_item | (np.diff(ids, prepend=0) != 0)
        ids, sizes, items, new_item = ids[kept], sizes[kept], items[kept], new_item[kept]
        group = np.cumsum(new_item) - 1
        holders = np.bincount(group)[group].astype(np.uint32)
        shared = holders > 1
        if shared.any():
            yield _pack(*(x[shared] for x in (ids % parts, ids, sizes, items, holders)))

    names = ["doc_id", "n", "set_id", "items", "marks"]
    pair = pa.struct([("holders", pa.int64()), ("item", pa.int64())])

    def gather(batches):
        packed: list[tuple] = []
        for batch in _parted(batches, packed):
            columns = [batch.column(c) for c in names[:3]]
            none = [pa.nulls(len(batch), pa.list_(t)) for t in (pair, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *none], names)
        _, ids, sizes, items, holders = _unpack(packed, np.int64, np.uint32)
        order = np.lexsort((items, holders, ids))
        ids, sizes, items, holders = ids[order], sizes[order], items[order], holders[order]
        _, first, counts = np.unique(ids, return_index=True, return_counts=True)
        many = counts * 100 >= sizes[first].astype(np.int64) * percent
        kept = np.repeat(many, counts)
        pairs = pa.StructArray.from_arrays([pa.array(holders[kept].astype(np.int64)), pa.array(items[kept])], fields=list(pair))
        offsets = pa.array(np.append(0, np.cumsum(counts[many])), pa.int32())
        marks = pa.ListArray.from_arrays(pa.array(np.arange(many.sum() + 1) * MARKS, pa.int32()), pa.array(_marks(items[kept], counts[many])))
        found = [pa.array(sizes[first][many].astype(np.int64)), pa.array(ids[first][many]), pa.ListArray.from_arrays(offsets, pairs), marks]
        yield pa.RecordBatch.from_arrays([pa.nulls(int(many.sum()), pa.int64()), *found], names)

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(send, _SENT)
        .repartitionById(parts, "part")
        .mapInArrow(count, _SENT)
        .repartitionById(parts, "part")
        .mapInArrow(gather, "doc_id long, n long, set_id long, items array<struct<holders: long, item: long>>, marks array<long>")
    )


def _prefix(percent: int, extra: int):
    """The rarest shared shingles, so many that two similar sets have ``extra`` of them in common."""
    least_overlap = F.ceil(F.col("n") * percent / 100)
    length = F.least(F.size("items"), F.size("items") - least_overlap + extra).cast("int")
    return F.slice("items", F.lit(1), length)


def heavy_from(sets: DataFrame, percent: int) -> int:
    """The set size from which scanning inverted lists costs less than enumerating subsets.

    Subsets are written and lists are not, so sets that have more subsets than shingles always scan lists.
    """
    step = math.log(100 / percent)
    length = F.size(_prefix(percent, 2)).cast("double")
    scanned = F.aggregate(_prefix(percent, 1), F.lit(0).cast("long"), lambda s, x: s + x["holders"])
    costs = (
        sets.groupBy(F.floor(F.log("n") / step).alias("size_class"))
        .agg(F.sum(length * (length - 1) / 2).alias("subsets"), F.sum(scanned).alias("lists"), F.sum("n").alias("shingles"))
        .orderBy("size_class")
        .collect()
    )
    best, boundary = total, at = sum(r["lists"] for r in costs), 0
    for r in costs:
        if r["subsets"] > r["shingles"]:
            break
        total += r["subsets"] - r["lists"]
        if total < best:
            best, boundary = total, math.exp((r["size_class"] + 1) * step)
    return math.ceil(boundary)


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, left, set_id, n, typical)``: two similar sets have a key in common.

    ``left`` is how many shared shingles the set has from the key's first one on.
    ``typical`` is high for a set that most others of its kind derive from.
    """
    boundary = heavy_from(sets, percent)
    rare = _prefix(percent, 2)
    subsets = F.flatten(
        F.transform(
            rare,
            lambda x, i: F.transform(
                F.slice(rare, i + 2, F.size(rare)),
                lambda y: F.struct(F.xxhash64(x["item"], y["item"]).alias("key"), i.alias("place")),
            ),
        )
    )
    single = F.transform(
        _prefix(percent, 1), lambda x, i: F.struct(x["item"].alias("key"), i.alias("place"))
    )
    held = F.aggregate("items", F.lit(0).cast("long"), lambda s, x: s + x["holders"])
    sets = sets.withColumn("typical", held / F.col("n"))
    # Light sets just under the boundary can be partners of heavy ones.
    light, heavy = F.col("n") < boundary, F.col("n") * 100 >= boundary * percent
    return (
        sets.where(light)
        .withColumn("at", F.explode(subsets))
        .union(sets.where(heavy).withColumn("at", F.explode(single)))
        .select("at.key", (F.size("items") - F.col("at.place")).alias("left"), "set_id", "n", "typical")
    )


def _may_fit(x: str, y: str, percent: int):
    """Whether sizes and places in the list leave room for enough common shingles."""
    both = F.col(f"{x}.n") + F.col(f"{y}.n")
    return F.least(f"{x}.left", f"{y}.left", f"{x}.n", f"{y}.n") * (100 + percent) >= both * percent


def _near_enough(x: str, y: str, percent: int):
    """Whether marks, and the shingles that no other set has, leave room for enough common shingles.

    Two sets differ in at least as many shared shingles as their marks differ in bits.
    """
    of = lambda name: (F.col(f"{x}.{name}"), F.col(f"{y}.{name}"))
    bits = (F.bit_count(F.get(of("marks")[0], F.lit(i)).bitwiseXOR(F.get(of("marks")[1], F.lit(i)))) for i in range(MARKS))
    return (sum(of("alone")) + sum(bits)) * (100 + percent) <= sum(of("n")) * (100 - percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose Jaccard similarity is high enough."""
    side = lambda x: sets.select(
        F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("items.item").alias(f"items_{x}")
    )
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent)
        .select("a", "b")
    )


def set_links(sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``(node, label)`` for the sets of ``shingle_sets`` that are linked with another one."""
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    member = F.struct("typical", "set_id", "n", "left").alias("member")
    keys = _keys(sets, percent).select("key", member)
    lists = keys.groupBy("key").agg(F.max("member").alias("hub"), F.count("*").alias("members"))
    met = (F.col("member.set_id") != F.col("hub.set_id")) & _may_fit("member", "hub", percent)
    # Narrow rows, since there is one for each set and key.
    keys = cut_lineage(
        keys.join(lists.where("members > 1"), "key").select(
            "key", "member.set_id", "member.left", F.when(met, F.col("hub.set_id")).alias("hub")
        )
    )
    stars = keys.where("hub is not null").select(*pair("hub", "set_id")).distinct()
    links = cut_lineage(_verified(stars, sets, percent))
    labels = component_labels(links).withColumnRenamed("node", "set_id")

    members = keys.join(labels, "set_id", "left").select("key", "set_id", "left", F.coalesce("label", "set_id").alias("label"))
    parts = members.groupBy("key", "label").count()
    main = parts.groupBy("key").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("parts")
    )
    members = members.join(main.where("parts > 1").drop("parts"), "key")
    described = sets.select("set_id", "n", (F.col("n") - F.size("items")).alias("alone"), "marks")
    member = F.struct("set_id", "n", "left", "alone", "marks").alias("member")
    members = cut_lineage(members.join(described, "set_id").select("key", "label", "main", member))
    apart = members.where("label <> main").selectExpr("key", "member as one", "label as one_label")
    may_link = _may_fit("one", "member", percent) & _near_enough("one", "member", percent)
    rest = (
        apart.join(members, "key")
        .where((F.col("one_label") != F.col("label")) & may_link)
        .select(*pair("one.set_id", "member.set_id"))
        .distinct()
    )
    return component_labels(links.union(_verified(rest, sets, percent)))


def document_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` %. ``component_id`` is the smallest
    ``doc_id`` that links lead to. Links themselves are neither returned nor counted: pairs that other
    links already connect are not compared. Words are parted by ASCII white space and A-Z
    are lower-cased. A text of fewer words is one shingle. A NULL text, or one without
    words, has no shingles and no links. Rows that repeat are returned as often as they
    occur; a NULL ``doc_id`` never names a component with other members. Other columns are ignored.
    """
    found = cut_lineage(shingle_sets(docs, words, percent))
    described = found.where("items is null").select("doc_id", F.col("n").alias("n_shingles"), "set_id")
    labels = set_links(found.where("items is not null").drop("doc_id"), percent)
    classes = (
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .where("copies > 1 or label is not null")
        .withColumn("label", F.coalesce("label", "set_id"))
    )
    smallest = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    found = classes.join(smallest, "label").select("set_id", "component_id")
    return described.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest ``doc_id``.

    If a row without a ``doc_id`` has a near duplicate with one, all rows without one go. Columns stay as they are.
    """
    components = document_components(docs.select("doc_id", "text"))
    dropped = components.where("component_id is not null and not doc_id <=> component_id").select(
        F.col("doc_id").alias("id")
    )
    dropped = broadcast_if_small(cut_lineage(dropped.distinct()))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["id"]), "left_anti")
