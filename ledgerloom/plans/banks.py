"""Views that tie statements to registered accounts and banks.

Transactions are aggregated to one row per account (and month or year) before
they meet the accounts table, so a join never carries the exploded lines.
Where line-level rows must meet accounts, rows without an account id skip
the join, so a mass of unknown-account rows cannot pile up in one task.
Join strategies are left to Spark: small sides are broadcast by the planner's
size estimate and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import month_text, strip_padding
from ledgerloom.plans.common import TRANSACTION_COLUMNS, transactions
from ledgerloom.sources.tables import bank_accounts, banks, statement_exports

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _money() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_received").alias("total_received"),
        F.sum("amount_paid").alias("total_paid"),
    ]


def bank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank: accounts, statement files, transactions and money in and out."""
    accounts = bank_accounts(spark, tables_dir).select("account_id", "bank_code")
    exports_per_account = (
        statement_exports(spark, tables_dir)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("exports"))
    )
    money_per_account = (
        transactions(spark, tables_dir)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(*_money())
    )
    per_account = accounts.join(exports_per_account, "account_id", "left").join(
        money_per_account, "account_id", "left"
    )
    per_bank = per_account.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("exports").alias("exports"),
        F.sum("transactions").alias("transactions"),
        F.sum("total_received").alias("total_received"),
        F.sum("total_paid").alias("total_paid"),
    )
    joined = banks(spark, tables_dir).select("bank_code", "bank_name").join(per_bank, "bank_code", "left")
    return joined.select(
        "bank_code",
        "bank_name",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("exports", F.lit(0)).cast("bigint").alias("exports"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("total_received", F.lit(0.0)).alias("total_received"),
        F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
    )


def bank_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out by bank and month, with bank subtotals and a grand total."""
    per_account_month = (
        transactions(spark, tables_dir)
        .withColumn("month", month_text(F.col("day")))
        .groupBy("account_id", "month")
        .agg(*_money())
    )
    accounts = bank_accounts(spark, tables_dir).select("account_id", "bank_code")
    with_bank = per_account_month.join(accounts, "account_id", "left")
    rolled = with_bank.rollup("bank_code", "month").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("total_received").alias("total_received"),
        F.sum("total_paid").alias("total_paid"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "bank_month").when(F.col("_gid") == 1, "bank").otherwise("all")
    names = banks(spark, tables_dir).select("bank_code", "bank_name")
    labelled = rolled.withColumn("level", level).join(names, "bank_code", "left")
    return labelled.select(
        "level",
        "bank_code",
        F.when(F.col("bank_code").isNotNull(), F.col("bank_name")).alias("bank_name"),
        "month",
        F.col("transactions").cast("bigint"),
        "total_received",
        "total_paid",
    )


def normalized_currency(currency: Column) -> Column:
    """Currency code trimmed and upper-cased in ASCII only; '' becomes null."""
    return F.nullif(F.translate(strip_padding(currency), ASCII_LOWER, ASCII_UPPER), F.lit(""))


def cash_flow_cube_by_holder_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out over every combination of holder kind, currency and year."""
    per_account_year = (
        transactions(spark, tables_dir)
        .where(F.col("account_id").isNotNull())
        .withColumn("year", F.year("day"))
        .groupBy("account_id", "year")
        .agg(*_money())
    )
    accounts = bank_accounts(spark, tables_dir).select(
        "account_id", "holder_kind", normalized_currency(F.col("currency")).alias("currency")
    )
    joined = per_account_year.join(accounts, "account_id", "inner")
    cube = joined.cube("holder_kind", "currency", "year").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("total_received").alias("total_received"),
        F.sum("total_paid").alias("total_paid"),
        F.grouping_id().alias("_gid"),
    )
    return cube.select(
        F.lpad(F.bin(F.col("_gid")), 3, "0").alias("grouping"),
        "holder_kind",
        "currency",
        F.col("year").cast("int"),
        F.col("transactions").cast("bigint"),
        "total_received",
        "total_paid",
    )


def statement_ingest_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with their account's bank, bank name, currency and number.

    Rows of unknown or missing accounts are kept with nulls.
    """
    rows = transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS)
    lookup = (
        bank_accounts(spark, tables_dir)
        .select("account_id", "bank_code", "currency", "account_no")
        .join(banks(spark, tables_dir).select("bank_code", "bank_name"), "bank_code", "left")
        .withColumn("_salt", F.lit(0))
    )
    # Rows without an account can match nothing; a salt taken from the line
    # spreads them over the join's tasks instead of one task for the null key.
    salted = rows.withColumn(
        "_salt",
        F.when(F.col("account_id").isNull(), F.pmod(F.xxhash64("export_id", "line_no"), F.lit(64))).otherwise(0),
    )
    joined = salted.join(lookup, ["account_id", "_salt"], "left")
    return joined.select(*TRANSACTION_COLUMNS, "bank_code", "bank_name", "currency", "account_no")


def account_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose printed numbers differ only in format at one bank and branch."""
    accounts = bank_accounts(spark, tables_dir).select(
        "account_id",
        "bank_code",
        "branch_no",
        "account_no",
        F.regexp_replace(F.regexp_replace("account_no", "[^0-9]", ""), "^0+", "").alias("normalized_no"),
    )
    key = ["bank_code", "branch_no", "normalized_no"]
    sizes = accounts.groupBy(*key).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    joined = accounts.join(sizes, on=key, how="inner")
    return joined.select("account_id", "bank_code", "branch_no", "account_no", "normalized_no", "group_size")


def accounts_without_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered accounts that never received a statement file."""
    exported = statement_exports(spark, tables_dir).select("account_id").where(F.col("account_id").isNotNull())
    accounts = bank_accounts(spark, tables_dir).select("account_id", "bank_code", "opened_on", "closed_on")
    return accounts.join(exported, "account_id", "left_anti")


def orphan_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files that cannot be tied to a registered account."""
    exports = statement_exports(spark, tables_dir).select("export_id", "account_id", "file_name")
    accounts = bank_accounts(spark, tables_dir).select("account_id")
    no_account = exports.where(F.col("account_id").isNull()).withColumn("reason", F.lit("no_account"))
    unknown = (
        exports.where(F.col("account_id").isNotNull())
        .join(accounts, "account_id", "left_anti")
        .withColumn("reason", F.lit("unknown_account"))
    )
    return no_account.unionByName(unknown).select("export_id", "account_id", "file_name", "reason")


def orphan_export_accounts(spark: SparkSession, tables_dir: str, least_digits: int = 9) -> DataFrame:
    """The accounts that each orphan file may belong to, by the long numbers in its name.

    A number of ``least_digits`` or more digits is taken as an account number;
    shorter ones are dates and counters. ``evidence`` counts the files of a known
    account that share a number with the orphan; an orphan without such an
    account has one row with a null account. Files are first counted by account
    and set of numbers, so a number in many names joins few rows.
    """
    numbers = F.array_sort(F.array_distinct(F.regexp_extract_all("file_name", F.lit(f"[0-9]{{{least_digits},}}"), F.lit(0))))
    orphans = orphan_exports(spark, tables_dir).select("export_id", numbers.alias("numbers"))
    known = bank_accounts(spark, tables_dir).select("account_id")
    placed = statement_exports(spark, tables_dir).select("account_id", numbers.alias("_placed")).where(F.size("_placed") > 0)
    placed = placed.join(known, "account_id", "left_semi").groupBy("account_id", "_placed").agg(F.count(F.lit(1)).alias("files"))
    asked = orphans.select("numbers").distinct()
    sharing = asked.select("numbers", F.explode("numbers").alias("_number")).join(
        placed.select("*", F.explode("_placed").alias("_number")), "_number"
    )
    sharing = sharing.select("numbers", "account_id", "_placed", "files").distinct()
    evidence = sharing.groupBy("numbers", "account_id").agg(F.sum("files").alias("evidence"))
    return orphans.join(evidence, "numbers", "left").select(
        "export_id", F.col("account_id").alias("candidate_account_id"), F.coalesce("evidence", F.lit(0)).cast("long").alias("evidence")
    )


def _life(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bank_accounts(spark, tables_dir).select("account_id", "opened_on", "closed_on")


def _outside_life(start: Column, end: Column) -> Column:
    return (start < F.col("opened_on")) | (F.col("closed_on").isNotNull() & (end > F.col("closed_on")))


def exports_outside_account_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files whose period starts before the account opened or ends after it closed."""
    exports = statement_exports(spark, tables_dir).where(
        F.col("period_from").isNotNull() & F.col("period_to").isNotNull() & F.col("account_id").isNotNull()
    )
    joined = exports.select("export_id", "account_id", "period_from", "period_to").join(
        _life(spark, tables_dir), "account_id", "inner"
    )
    return joined.where(_outside_life(F.col("period_from"), F.col("period_to"))).select(
        "export_id", "account_id", "period_from", "period_to", "opened_on", "closed_on"
    )


def transactions_outside_account_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated before their account opened or after it closed."""
    rows = (
        transactions(spark, tables_dir)
        .where(F.col("account_id").isNotNull() & F.col("day").isNotNull())
        .select("export_id", "line_no", "account_id", "day")
    )
    joined = rows.join(_life(spark, tables_dir), "account_id", "inner")
    return joined.where(_outside_life(F.col("day"), F.col("day"))).select(
        "export_id", "line_no", "account_id", "day", "opened_on", "closed_on"
    )


def missing_statement_months(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = "2019-01-01",
    last_day: str = "2026-12-31",
) -> DataFrame:
    """Months in an account's life that no statement covers.

    Each account contributes at most one row per month of the window, and each
    export the months of its period clipped to the window, so both sides stay
    bounded by the calendar.
    """
    lo = F.to_date(F.lit(first_month))
    hi = F.to_date(F.lit(last_day))
    accounts = bank_accounts(spark, tables_dir).select(
        "account_id",
        F.trunc(F.greatest("opened_on", lo), "month").alias("_start"),
        F.trunc(F.least(F.coalesce("closed_on", hi), hi), "month").alias("_end"),
    )
    account_months = accounts.where(F.col("_start") <= F.col("_end")).select(
        "account_id",
        F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    exports = statement_exports(spark, tables_dir).where(
        F.col("account_id").isNotNull() & F.col("period_from").isNotNull() & F.col("period_to").isNotNull()
    )
    spans = exports.select(
        "account_id",
        F.greatest(F.trunc("period_from", "month"), F.trunc(lo, "month")).alias("_from"),
        F.least(F.trunc("period_to", "month"), F.trunc(hi, "month")).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    covered = spans.select(
        "account_id", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).distinct()
    missing = account_months.join(covered, ["account_id", "_month"], "left_anti")
    return missing.select("account_id", month_text(F.col("_month")).alias("month"))
