"""Reported running balances: reconciliation, opening and closing, overdrafts.

Banks print a running balance on some lines. Checks within one file use
windows partitioned by the file, whose size is bounded by the file. Checks
across files first reduce to one row per account and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import month_text, statement_day
from ledgerloom.plans.accounts import SIGNATURE, deduplicated
from ledgerloom.plans.common import account_transactions, materialize, transactions
from ledgerloom.sources.tables import bank_accounts


# Tasks that sort the lines of one split of the exports table.
TASKS_PER_SPLIT = 8


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def statement_balance_reconciliation(
    spark: SparkSession, tables_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Reported balances that do not equal the previous balance plus the amounts between.

    Lines are cut into segments at each balance line: a segment holds the lines
    after one balance line up to and including the next. The expected balance
    at a segment's end is the earlier balance plus the segment's net, so an
    odd amount upsets one segment only.
    """
    rows = transactions(spark, tables_dir).select(
        "export_id",
        "line_no",
        "balance",
        (F.col("amount_received") - F.col("amount_paid")).alias("net"),
    )
    # The number of tasks follows the size of the table, so that each sorts a bounded share.
    # Left to itself, Spark sizes tasks by compressed bytes, and sorted rows take many times that.
    rows = rows.repartition(TASKS_PER_SPLIT * rows.rdd.getNumPartitions(), "export_id")
    in_file = Window.partitionBy("export_id").orderBy("line_no")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.select(
        "*",
        F.coalesce(F.count("balance").over(before), F.lit(0)).alias("_segment"),
        F.last("balance", ignorenulls=True).over(before).alias("_previous_balance"),
        F.last(F.when(F.col("balance").isNotNull(), F.col("line_no")), ignorenulls=True)
        .over(before)
        .alias("previous_line_no"),
    )
    segment = Window.partitionBy("export_id", "_segment")
    summed = marked.withColumn("_segment_net", F.sum("net").over(segment))
    checked = summed.where(F.col("balance").isNotNull() & F.col("previous_line_no").isNotNull()).select(
        "export_id",
        "line_no",
        F.col("balance").alias("reported_balance"),
        (F.col("_previous_balance") + F.col("_segment_net")).alias("expected_balance"),
        F.col("previous_line_no").cast("int"),
    )
    reported, expected = F.col("reported_balance"), F.col("expected_balance")
    off = ~_finite(reported) | ~_finite(expected) | (F.abs(reported - expected) > tolerance)
    return checked.where(off)


def statement_opening_closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: first and last reported balance and the net of its transactions."""
    rows = transactions(spark, tables_dir)
    with_balance_line = F.when(F.col("balance").isNotNull(), F.col("line_no"))
    return rows.groupBy("export_id").agg(
        F.min_by("balance", with_balance_line).alias("first_balance"),
        F.max_by("balance", with_balance_line).alias("last_balance"),
        F.count("balance").cast("int").alias("balance_lines"),
        F.sum(F.col("amount_received") - F.col("amount_paid")).alias("net"),
    )


def closing_balances(rows: DataFrame) -> DataFrame:
    """The closing balance of each account and day, from the parsed lines of its files; latest delivery wins."""
    rows = rows.where(F.col("account_id").isNotNull() & F.col("balance").isNotNull() & F.col("day").isNotNull())
    order = F.struct("delivered_at", "export_id", "line_no")
    closing = F.max_by(F.struct("balance", "export_id", "line_no"), order)
    grouped = rows.groupBy("account_id", "day").agg(
        closing.alias("_closing"), F.count(F.lit(1)).cast("int").alias("reports")
    )
    return grouped.select(
        "account_id",
        "day",
        F.col("_closing.balance").alias("closing_balance"),
        F.col("_closing.export_id").alias("export_id"),
        F.col("_closing.line_no").alias("line_no"),
        "reports",
    )


def account_daily_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's reported closing balance per day, latest delivery winning."""
    return closing_balances(transactions(spark, tables_dir))


def account_balance_gaps(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Closing balances that do not follow from the account's previous one and the transactions since.

    The two balances may come from any files; transactions that several files
    repeat count once. Days are cut into intervals, each ending on a day with a
    balance, and every interval is summed on its own, so an odd amount upsets
    one comparison only. The window runs over one row per account and day.
    """
    columns = ["export_id", "line_no", "account_id", "delivered_at", "day", "balance", *SIGNATURE]
    rows = materialize(account_transactions(spark, tables_dir).where("day is not null").select(columns))
    amount = F.col("copies") * (F.col("amount_received") - F.col("amount_paid"))
    nets = deduplicated(rows).groupBy("account_id", statement_day(F.col("date")).alias("day")).agg(F.sum(amount).alias("_net"))
    closings = closing_balances(rows).select("account_id", "day", F.struct("closing_balance", "day", "export_id").alias("_closing"))
    before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = nets.join(closings, ["account_id", "day"], "left").select(
        "*", F.count("_closing").over(before).alias("_interval"), F.last("_closing", ignorenulls=True).over(before).alias("_previous")
    )
    intervals = days.groupBy("account_id", "_interval").agg(
        F.sum("_net").alias("_net"), F.max_by("_closing", "day").alias("_closing"), F.max_by("_previous", "day").alias("_previous")
    )
    closing = F.col("_closing.closing_balance")
    expected = F.col("_previous.closing_balance") + F.col("_net")
    off = ~_finite(closing) | ~_finite(expected) | (F.abs(closing - expected) > tolerance)
    return intervals.where(F.col("_closing").isNotNull() & F.col("_previous").isNotNull() & off).select(
        "account_id",
        "_closing.day",
        "_closing.closing_balance",
        expected.alias("expected_balance"),
        F.col("_previous.day").alias("previous_day"),
        "_closing.export_id",
        F.col("_previous.export_id").alias("previous_export_id"),
    )


def account_month_end_balances(
    spark: SparkSession, tables_dir: str, first_month: str = "2019-01", last_month: str = "2026-12"
) -> DataFrame:
    """Each account's balance at every month end from its first report on, the last report carried forward.

    Months are 'yyyy-MM', both limits included. An account that closed has no
    month ends after its closing day. Each reported balance holds until the next
    one, so it is spread over the month ends in between and no months are joined.
    """
    closed = bank_accounts(spark, tables_dir).select("account_id", "closed_on")
    by_day = Window.partitionBy("account_id").orderBy("day")
    reports = account_daily_closing_balance(spark, tables_dir).select(
        "account_id", "day", "closing_balance", F.lead("day").over(by_day).alias("_next")
    )
    first, last = (F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month))
    start = F.greatest(F.trunc("day", "month"), first)
    end = F.least(F.coalesce(F.trunc("_next", "month"), last), last)
    months = F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))))
    spread = reports.select("*", months.alias("_month")).withColumn("_month_end", F.last_day("_month"))
    held = spread.where(F.col("_next").isNull() | (F.col("_month_end") < F.col("_next"))).join(closed, "account_id", "left")
    return held.where(F.col("closed_on").isNull() | (F.col("_month_end") <= F.col("closed_on"))).select(
        "account_id", month_text(F.col("_month")).alias("month"), F.col("closing_balance").alias("balance"), F.col("day").alias("balance_day")
    )


def overdrawn_account_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days an account closed overdrawn, with how many reported days the overdraft had run."""
    daily = account_daily_closing_balance(spark, tables_dir)
    negative = F.coalesce(F.col("closing_balance") < 0, F.lit(False)) & ~F.isnan("closing_balance")
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    marked = daily.select(
        "account_id",
        "day",
        "closing_balance",
        negative.alias("_neg"),
        F.sum(F.when(negative, 0).otherwise(1)).over(upto).alias("_run"),
    )
    in_run = Window.partitionBy("account_id", "_run").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn("run_days", F.sum(F.col("_neg").cast("int")).over(in_run).cast("int"))
    return counted.where(F.col("_neg")).select("account_id", "day", "closing_balance", "run_days")
