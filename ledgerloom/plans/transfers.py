"""Transfers between known accounts and the groups of accounts they link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import statement_day
from ledgerloom.operators.graphs import connected_components
from ledgerloom.plans.accounts import account_transactions_deduplicated
from ledgerloom.plans.common import materialize

TRANSFER_KEY = ["day", "amount", "reference"]


def _finite(name: str):
    c = F.col(name)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _payments_and_receipts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (account, day, amount, reference) of money paid, and of money received."""
    rows = account_transactions_deduplicated(spark, tables_dir).withColumn("day", statement_day(F.col("date")))
    rows = materialize(rows.where(F.col("day").isNotNull() & (F.col("reference") != "")))
    paid, received = (
        rows.where(_finite(amount) & (F.col(amount) > 0))
        .select("account_id", "day", F.col(amount).alias("amount"), "reference")
        .distinct()
        for amount in ("amount_paid", "amount_received")
    )
    return paid, received


def cross_account_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments out of one account matched with receipts into another.

    Both sides are first reduced to distinct (account, day, amount,
    reference), so the join emits each result row once and nothing more.
    """
    paid, received = _payments_and_receipts(spark, tables_dir)
    pairs = paid.withColumnRenamed("account_id", "from_account").join(
        received.withColumnRenamed("account_id", "to_account"), TRANSFER_KEY
    )
    return pairs.where(F.col("from_account") != F.col("to_account")).select("from_account", "to_account", *TRANSFER_KEY)


def transfer_links(paid: DataFrame, received: DataFrame) -> DataFrame:
    """(src, dst) links that join the same accounts as all transfers do, without pairing them.

    Where a day, amount and reference has a payer and a receiver, all its
    accounts are connected, so each is linked to the smallest of them. That is
    one link per account, however many accounts share the reference.
    """
    sides = paid.withColumn("paid", F.lit(True)).unionByName(received.withColumn("paid", F.lit(False)))
    hubs = (
        sides.groupBy(*TRANSFER_KEY)
        .agg(F.min("account_id").alias("dst"), F.bool_or("paid").alias("_out"), F.bool_and("paid").alias("_only_out"))
        .where(F.col("_out") & ~F.col("_only_out"))
    )
    links = sides.join(hubs, TRANSFER_KEY).select(F.col("account_id").alias("src"), "dst")
    return links.where("src != dst").distinct()


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts connected through chains of transfers, with their group and its size."""
    components = connected_components(transfer_links(*_payments_and_receipts(spark, tables_dir)))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("vertex").alias("account_id"), F.col("component").alias("group_id"), "group_size"
    )
