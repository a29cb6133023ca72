"""Heavy hitters by mergeable Misra-Gries summaries.

Each task summarises its rows in ``counters`` counters (exact counts, then
every count lowered by the (counters+1)-th largest); the summaries, at most
``counters`` rows per task, are summed and reduced once more. Every estimate
is an undercount by at most N / (counters + 1), where N is the number of
rows, so one pass finds every value above a frequency threshold without a
shuffle of the full data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.storage import shared_root


def misra_gries(values: DataFrame, column: str, counters: int) -> tuple[DataFrame, int]:
    """Return (summary, N): per value an undercount ``estimate``, and the row count N.

    Two scalars reach the driver: N and the cut of the final reduction.
    """

    # Defined inside so the task code travels with the closure and Python
    # workers need not import this package.
    def _reduce(counts: pd.Series, keep: int) -> pd.Series:
        if len(counts) <= keep:
            return counts
        ordered = counts.sort_values(ascending=False)
        kept = ordered - ordered.iloc[keep]
        return kept[kept > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch[column].value_counts(), fill_value=0)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        counts = _reduce(counts.astype("int64"), counters)
        yield pd.DataFrame(
            {"value": counts.index.astype(str), "estimate": counts.values.astype("int64"), "rows": 0}
        )
        yield pd.DataFrame({"value": [None], "estimate": [0], "rows": [rows]})

    partial = values.select(column).mapInPandas(summarise, "value string, estimate long, rows long")
    partial = partial.persist()
    try:
        total = partial.agg(F.sum("rows").alias("n")).first()["n"] or 0
        summed = (
            partial.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("estimate").alias("estimate"))
        )
        # The merged summary holds at most ``counters`` rows per task; saving it
        # to the checkpoint folder lets the cached task summaries go.
        shared_root(values.sparkSession)
        summed = summed.checkpoint(eager=True)
    finally:
        partial.unpersist()
    # The (counters+1)-th largest summed counter. Each task contributed at most
    # ``counters`` rows, so this top-k stays small.
    top = summed.orderBy(F.col("estimate").desc()).limit(counters + 1)
    stats = top.agg(F.count(F.lit(1)).alias("k"), F.min("estimate").alias("low")).first()
    cut = stats["low"] if stats["k"] > counters else 0
    reduced = summed.select("value", (F.col("estimate") - F.lit(cut)).alias("estimate")).where(
        F.col("estimate") > 0
    )
    return reduced, int(total)
