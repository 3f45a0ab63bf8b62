"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import broadcast_if_small, cut_lineage


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lookup_array(values: list[int]) -> Column:
    """A constant array column; ``values`` must have a fixed size, as it travels with the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and text digest are in ``dropped(id, digest)``.

    ``dropped`` is broadcast if a count proves it small, and joined by a shuffle otherwise.
    """
    dropped = broadcast_if_small(cut_lineage(dropped))
    same = docs["doc_id"].eqNullSafe(dropped["id"]) & (F.xxhash64(docs["text"]) == dropped["digest"])
    return docs.join(dropped, same, "left_anti")
