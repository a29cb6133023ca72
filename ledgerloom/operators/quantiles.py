"""Exact nearest-rank quantiles per group.

The q-quantile of n values is the k-th smallest, k = floor(q * n + 1/2)
clamped to 1..n: the value whose rank fraction k/n is nearest q. It is found
from counts per (group, value): a running count over the group's distinct
values, ordered, and the first value whose running count reaches k.

``exact_quantiles`` counts in one window per group, which suits values of
which there are few (days of delay, for instance). ``exact_amount_quantiles``
splits the window and suits amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.windows import running_sum
from ledgerloom.plans.common import materialize


def _names(q: float) -> str:
    return "q" + str(q).replace(".", "_")


def _nearest_rank(q: float) -> Column:
    return F.least(F.greatest(F.floor(F.lit(q) * F.col("_n") + F.lit(0.5)), F.lit(1)), F.col("_n"))


def exact_quantiles(rows: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float]) -> DataFrame:
    """Per group: n (``_n``), the largest value (``_max``) and one column per quantile (``q0_5``...)."""
    group = list(group)
    counted = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    running = counted.select(
        *group, value, F.sum("_c").over(ordered).alias("_upto"), F.sum("_c").over(whole).alias("_n")
    )
    picks = [F.min(F.when(F.col("_upto") >= _nearest_rank(q), F.col(value))).alias(_names(q)) for q in quantiles]
    return running.groupBy(*group).agg(F.max("_n").alias("_n"), F.max(value).alias("_max"), *picks)


def exact_amount_quantiles(rows: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float]) -> DataFrame:
    """Per group: n (``_n``) and one column per quantile, for numbers with many distinct values.

    The running count is split at whole numbers: one window counts within a
    whole number, another over the totals of whole numbers. So no window holds
    all values of a group, and every group follows the same rule. Groups must
    not be null.
    """
    group = list(group)
    counted = materialize(rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    counted = counted.withColumn("_whole", F.floor(value))
    totals = counted.groupBy(*group).agg(F.sum("_c").alias("_n"))
    running = running_sum(counted, group, ["_whole", value], "_c", "_upto").join(totals, group)
    picks = [F.min(F.when(F.col("_upto") >= _nearest_rank(q), F.col(value))).alias(_names(q)) for q in quantiles]
    return running.groupBy(*group).agg(F.max("_n").alias("_n"), *picks)


def quantile_column(q: float) -> str:
    return _names(q)
