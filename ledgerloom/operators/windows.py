"""Skew-safe ordered computations over transactions.

A window partitioned by account alone would send every row of a busy
account (a clearing account may hold a large share of all rows) to one task.
The operators here first aggregate to coarser grains, run windows over those
small tables, and join the results back on a finer key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``group``, ordered by ``order``.

    With order (o1, ..., ok) the sum at a row is split by level: for each level
    i < k, the total of all rows with the same o1..o(i-1) and a smaller o(i),
    from a window over per-(group, o1..oi) totals partitioned by (group,
    o1..o(i-1)); then the running sum inside the row's (group, o1..o(k-1)),
    from a row-level window. For (day, export_id, line_no) the largest window
    partition is one file's lines on one day, however busy the account, and
    the coarser windows run over aggregated rows only. NaN and infinities
    propagate as in a sequential sum.
    """
    group, order = list(group), list(order)
    finest = group + order[:-1]
    inside = Window.partitionBy(*finest).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*finest)
    within = rows.withColumns({"_within": F.sum(value).over(inside), "_total": F.sum(value).over(whole)})
    # Totals per finest bucket come from the windowed rows, which are already
    # clustered by that bucket, so they need no further shuffle of the rows.
    totals = within.groupBy(*finest).agg(F.max_by("_total", F.struct(order[-1])).alias("_total"))
    before = None
    for level in range(len(order) - 1, 0, -1):
        key = group + order[:level]
        parent = group + order[: level - 1]
        if level == len(order) - 1:
            level_totals = totals
        else:
            level_totals = totals.groupBy(*key).agg(F.sum("_total").alias("_total"))
        earlier = Window.partitionBy(*parent).orderBy(order[level - 1]).rowsBetween(Window.unboundedPreceding, -1)
        prefix = level_totals.select(
            *key, F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias(f"_before{level}")
        )
        before = prefix if before is None else before.join(prefix, key, "inner")
    if before is None:
        return within.drop("_total").withColumnRenamed("_within", out)
    offset = F.lit(0.0)
    for column in before.columns:
        if column.startswith("_before"):
            offset = offset + F.col(column)
    offsets = before.select(*finest, offset.alias("_before"))
    joined = within.join(offsets, on=finest, how="inner")
    return joined.withColumn(out, F.col("_before") + F.col("_within")).drop("_before", "_within", "_total")
