"""Exact similarity join of sets: all pairs whose Jaccard similarity reaches a threshold.

Equal sets are compared once, through one representative. The items of a set
are ordered from the rarest to the commonest. Two sets that are similar enough
must share an item among the first few of that order, and have similar sizes, so
only sets that do are compared in full. No pair is missed, and items that many
sets share hardly ever bring sets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.storage import shared_root


def _least_shared(size: Column, other: Column, threshold: float) -> Column:
    """Items that two sets of these sizes must share to be similar enough."""
    return F.ceil(F.lit(threshold / (1 + threshold)) * (size + other) - 1e-6)


def _leading_items(sets: DataFrame, threshold: float) -> DataFrame:
    """(set, size, place, item): each set's rarest items, as many as decide whether it can be similar to another."""
    items = sets.select("set", "size", F.explode("items").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    ordered = items.join(counts, "item").groupBy("set", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "item"))).alias("_ordered"))
    leading = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - 1e-6) + 1
    placed = ordered.select("set", "size", F.posexplode(F.slice("_ordered", F.lit(1), leading.cast("int"))).alias("place", "_item"))
    return placed.where("_item.sets > 1").select("set", "size", "place", F.col("_item.item").alias("item"))


def _similar_distinct_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(set, other, shared, similarity) of different sets, each pair once."""
    leading = _leading_items(sets, threshold).checkpoint(eager=True)
    others = leading.select("item", *[F.col(c).alias(f"other_{c}") for c in ("set", "size", "place")])
    rest = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    candidates = leading.join(others, "item").where(
        (F.col("set") < F.col("other_set"))
        & (F.least("size", "other_size") >= F.lit(threshold) * F.greatest("size", "other_size") - 1e-6)
        & (F.least("place", "other_place") + rest >= _least_shared(F.col("size"), F.col("other_size"), threshold))
    )
    pairs = candidates.select("set", F.col("other_set").alias("other")).distinct()
    compared = pairs.join(sets.select("set", "items"), "set").join(
        sets.select(F.col("set").alias("other"), F.col("items").alias("other_items")), "other"
    )
    shared = F.size(F.array_intersect("items", "other_items"))
    counted = compared.select("set", "other", shared.alias("shared"), (F.size("items") + F.size("other_items")).alias("_both"))
    similarity = F.col("shared") / (F.col("_both") - F.col("shared"))
    return counted.select("set", "other", "shared", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def similar_sets(sets: DataFrame, threshold: float, id_column: str = "id", items_column: str = "items") -> DataFrame:
    """(id, other_id, shared, similarity) of every two sets with similarity ``threshold`` or more; id < other_id.

    ``sets`` has a unique id and an array without repeats or nulls. The similarity is the
    number of items in both sets divided by the number in at least one. Empty
    and null sets are similar to nothing. ``threshold`` is above 0, at most 1.
    """
    shared_root(sets.sparkSession)
    items = F.sort_array(items_column)
    rows = sets.select(F.col(id_column).alias("id"), items.alias("items")).where(F.size("items") > 0)
    rows = rows.withColumn("digest", F.sha2(F.array_join(F.col("items").cast("array<string>"), ","), 256)).checkpoint(eager=True)
    members = rows.select("id", "digest")
    first = members.groupBy("digest").agg(F.min("id").alias("set"))
    distinct = rows.select(F.col("id").alias("set"), "items", F.size("items").alias("size")).join(first.select("set"), "set")
    distinct = distinct.checkpoint(eager=True)

    equal = distinct.select("set", F.col("set").alias("other"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    found = _similar_distinct_sets(distinct, threshold).unionByName(equal)
    members = members.join(first, "digest").select("set", "id")
    pairs = found.join(members, "set").join(members.select(F.col("set").alias("other"), F.col("id").alias("other_id")), "other")
    pairs = pairs.where((F.col("set") != F.col("other")) | (F.col("id") < F.col("other_id")))
    return pairs.select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id"), "shared", "similarity")
