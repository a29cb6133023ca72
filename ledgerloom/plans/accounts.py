"""Per-account and per-type views of transactions.

All totals are plain aggregations, so Spark combines them map-side before the
shuffle and a busy account or type costs one partial row per task. Ordered
views (running net, previous month, seven-day totals) run their windows over
data first reduced to one row per account and day or month, whose size per
account is bounded by the calendar rather than by the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import month_text
from ledgerloom.operators.windows import running_sum
from ledgerloom.plans.common import account_transactions, dated_account_transactions, materialize, transactions

# What makes two lines the same transaction.
SIGNATURE = ["date", "transaction_type", "amount_received", "amount_paid", "reference"]


def _is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_received").alias("total_received"),
        F.sum("amount_paid").alias("total_paid"),
    ]


def transaction_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money in and out per exact transaction type, over all files."""
    return transactions(spark, tables_dir).groupBy("transaction_type").agg(*_totals())


def account_monthly_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, out and net per account and calendar month of transaction."""
    rows = transactions(spark, tables_dir).withColumn("month", month_text(F.col("day")))
    return (
        rows.groupBy("account_id", "month")
        .agg(*_totals())
        .withColumn("net", F.col("total_received") - F.col("total_paid"))
    )


def account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out per account and transaction day."""
    return transactions(spark, tables_dir).groupBy("account_id", "day").agg(*_totals())


def account_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction of an account with its running net, in date order."""
    rows = dated_account_transactions(spark, tables_dir).select(
        "export_id",
        "line_no",
        "account_id",
        "day",
        (F.col("amount_received") - F.col("amount_paid")).alias("net"),
    )
    # The running sum reads the rows in several branches.
    rows = materialize(rows)
    with_running = running_sum(
        rows, group=["account_id"], order=["day", "export_id", "line_no"], value="net", out="running_net"
    )
    return with_running.select("export_id", "line_no", "account_id", "day", "net", "running_net")


def top_payments_per_account(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Each account's largest payments, ties to the earlier file and line.

    The rank filter lets Spark keep only the top rows of each account in every
    task before the shuffle, so a busy account moves at most ``top`` rows per
    task.
    """
    rows = account_transactions(spark, tables_dir).where(
        _is_finite(F.col("amount_paid")) & (F.col("amount_paid") > 0)
    )
    order = Window.partitionBy("account_id").orderBy(
        F.col("amount_paid").desc(), F.col("export_id").asc(), F.col("line_no").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "account_id",
        F.col("rank").cast("int"),
        "export_id",
        "line_no",
        "date",
        "transaction_type",
        "amount_paid",
    )


def top_transaction_types(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The transaction types with the most money paid, largest first."""
    rows = transactions(spark, tables_dir).where(_is_finite(F.col("amount_paid")))
    per_type = rows.groupBy("transaction_type").agg(
        F.sum("amount_paid").alias("total_paid"), F.count(F.lit(1)).alias("transactions")
    )
    leaders = per_type.orderBy(F.col("total_paid").desc(), F.col("transaction_type").asc()).limit(top)
    order = Window.orderBy(F.col("total_paid").desc(), F.col("transaction_type").asc())
    return leaders.select(
        F.row_number().over(order).cast("int").alias("rank"), "transaction_type", "total_paid", "transactions"
    )


def recurring_payments(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    """Payments of one type and amount an account makes in several months."""
    rows = dated_account_transactions(spark, tables_dir).where(
        _is_finite(F.col("amount_paid")) & (F.col("amount_paid") > 0)
    )
    per_month = rows.select(
        "account_id", "transaction_type", "amount_paid", month_text(F.col("day")).alias("month")
    ).distinct()
    grouped = per_month.groupBy("account_id", "transaction_type", "amount_paid").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return grouped.where(F.col("months") >= min_months)


def variant_key(type_text: Column) -> Column:
    """A transaction type reduced to its spelling-insensitive key.

    Double quotes and right-to-left marks are removed, every Unicode white
    space character becomes a space, runs of spaces collapse to one, spaces at
    the ends go, and the text is lower-cased by the simple case mapping (the
    two characters whose full mapping differs are mapped first).
    """
    text = F.regexp_replace(type_text, "[\"\u200f]", "")
    text = F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    text = F.btrim(text, F.lit(" "))
    text = F.replace(F.replace(text, F.lit("\u0130"), F.lit("i")), F.lit("\u03a3"), F.lit("\u03c3"))
    return F.lower(text)


def transaction_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys reached by several spellings of a transaction type."""
    rows = transactions(spark, tables_dir).select("transaction_type")
    per_type = rows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_type.withColumn("key", variant_key(F.col("transaction_type")))
    grouped = keyed.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("variants"), F.sum("n").alias("transactions")
    )
    return grouped.where(F.col("variants") >= 2)


def deduplicated(rows: DataFrame) -> DataFrame:
    """Each account's transactions once, from the parsed lines of all its files; see below.

    Rows are shuffled once, by transaction, which serves both counts.
    """
    one = ["account_id", *SIGNATURE]
    per_file = rows.select(*one, "export_id").repartition(*one).groupBy(*one, "export_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*one).agg(F.max("n").cast("int").alias("copies"))


def account_transactions_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's transactions once, however many files repeat them.

    ``copies`` is the most times a transaction appears within one file, so
    genuine repeats inside a statement survive while overlapping files count
    once.
    """
    return deduplicated(account_transactions(spark, tables_dir))


def account_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's month against its previous month with activity."""
    monthly = account_monthly_cash_flow(spark, tables_dir).where(
        F.col("account_id").isNotNull() & F.col("month").isNotNull()
    )
    order = Window.partitionBy("account_id").orderBy("month")
    return monthly.select(
        "account_id",
        "month",
        "total_received",
        "total_paid",
        F.lag("month").over(order).alias("previous_month"),
        (F.col("total_paid") - F.lag("total_paid").over(order)).alias("paid_change"),
        (F.col("total_received") - F.lag("total_received").over(order)).alias("received_change"),
    )


def account_weekly_moving_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and active day: that day's money and the seven days ending on it."""
    daily = (
        dated_account_transactions(spark, tables_dir)
        .groupBy("account_id", "day")
        .agg(F.sum("amount_received").alias("day_received"), F.sum("amount_paid").alias("day_paid"))
    )
    week = Window.partitionBy("account_id").orderBy(F.unix_date(F.col("day"))).rangeBetween(-6, 0)
    return daily.select(
        "account_id",
        "day",
        "day_received",
        "day_paid",
        F.sum("day_received").over(week).alias("week_received"),
        F.sum("day_paid").over(week).alias("week_paid"),
    )


def transaction_type_first_last_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and type: first and last day used, active days and rows."""
    rows = dated_account_transactions(spark, tables_dir)
    return rows.groupBy("account_id", "transaction_type").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("row_count"),
    )


def transactions_outside_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated outside the period their file claims to cover."""
    rows = transactions(spark, tables_dir).where(
        F.col("day").isNotNull() & F.col("period_from").isNotNull() & F.col("period_to").isNotNull()
    )
    outside = (F.col("day") < F.col("period_from")) | (F.col("day") > F.col("period_to"))
    return rows.where(outside).select("export_id", "line_no", "date", "day", "period_from", "period_to")


def duplicate_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines repeated word for word within one file."""
    rows = transactions(spark, tables_dir)
    grouped = rows.groupBy("export_id", "line").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.min("line_no").alias("first_line_no")
    )
    return grouped.where(F.col("copies") >= 2)
