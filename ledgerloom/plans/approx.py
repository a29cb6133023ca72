"""Cheap figures at scale: distinct counts, quantiles and heavy hitters.

Sketches and counts are built map-side and merged, so a busy account or type
costs a few small rows per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.quantiles import exact_amount_quantiles, quantile_column
from ledgerloom.operators.sketches import misra_gries
from ledgerloom.plans.common import account_transactions, transactions


def approx_distinct_types_per_account(
    spark: SparkSession, tables_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Per account: exact transaction count and a HyperLogLog++ estimate of its distinct types."""
    rows = account_transactions(spark, tables_dir)
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("transaction_type", relative_error).alias("distinct_types"),
    )


def approx_amount_quantiles_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: payment count and the median, 90th and 99th percentile payment.

    Payments are counted per distinct amount before anything is shuffled, and
    the nearest ranks are found from those counts.
    """
    paid = F.col("amount_paid")
    rows = account_transactions(spark, tables_dir).where(
        (paid > 0) & ~F.isnan(paid) & (paid != F.lit(float("inf")))
    )
    qs = [0.5, 0.9, 0.99]
    found = exact_amount_quantiles(rows, ["account_id"], "amount_paid", qs)
    return found.select(
        "account_id",
        F.col("_n").alias("payments"),
        F.col(quantile_column(0.5)).alias("p50"),
        F.col(quantile_column(0.9)).alias("p90"),
        F.col(quantile_column(0.99)).alias("p99"),
    )


def approx_heavy_transaction_types(
    spark: SparkSession, tables_dir: str, support: float = 0.01, counters: int = 400
) -> DataFrame:
    """Transaction types making up at least ``support`` of all lines, in one pass.

    Estimates undercount by at most N / (counters + 1). Types are kept when
    their estimate reaches ``support`` less that bound, so every type at or
    above ``support`` is returned and none below ``support`` minus twice the
    bound.
    """
    summary, total = misra_gries(transactions(spark, tables_dir), "transaction_type", counters)
    threshold = support * total - total / (counters + 1)
    return summary.where(F.col("estimate") >= F.lit(threshold)).select(
        F.col("value").alias("transaction_type"), F.col("estimate").alias("estimated_rows")
    )
