"""Reports that put the views of an account together, and the history that past reports rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import month_text, statement_day
from ledgerloom.plans.accounts import SIGNATURE, account_transactions_deduplicated
from ledgerloom.plans.balances import account_month_end_balances
from ledgerloom.plans.banks import missing_statement_months
from ledgerloom.plans.common import transactions_of
from ledgerloom.plans.deliveries import STATEMENT_KEY
from ledgerloom.sources.storage import new_version, saved, table_path
from ledgerloom.sources.tables import statement_exports

SUMS = ["income", "spending", "transferred_in", "transferred_out"]


def transfer_accounts(rows: DataFrame) -> DataFrame:
    """Each day, amount and reference that one account paid and another received, with the first and last account of either side."""
    account, nobody = F.col("account_id"), F.lit(None)
    paid = F.struct(F.col("amount_paid").alias("amount"), account.alias("payer"), nobody.alias("receiver"))
    received = F.struct(F.col("amount_received").alias("amount"), nobody.alias("payer"), account.alias("receiver"))
    sides = rows.where("reference != ''").select("day", "reference", F.inline(F.array(paid, received)))
    sides = sides.where((F.col("amount") > 0) & (F.col("amount") < float("inf")))
    accounts = sides.groupBy("day", "amount", "reference").agg(
        *[of(side).alias(f"{name}_{side}") for side in ("payer", "receiver") for name, of in (("first", F.min), ("last", F.max))]
    )
    return accounts.where("first_payer != last_receiver or last_payer != first_receiver")


def account_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: income, spending, transfers, balance at the end and whether a statement is missing.

    Money moved between known accounts (same day, amount and reference in
    another account) is kept out of income and spending. Whether another account
    is on the far side shows in the smallest and largest account there, so
    no transfers are paired.
    """
    rows = account_transactions_deduplicated(spark, tables_dir).withColumn("day", statement_day(F.col("date")))
    rows = rows.where("day is not null").select("account_id", "day", "amount_received", "amount_paid", "reference", "copies")
    rows = saved(rows, "transactions")

    # Once saved, their size is known, so where they are few Spark looks them up without moving the transactions.
    moved = saved(transfer_accounts(rows), "transfers")

    def with_far_side(table: DataFrame, own: str, other: str, name: str) -> DataFrame:
        far = moved.select("day", F.col("amount").alias(own), "reference", f"first_{other}", f"last_{other}")
        elsewhere = (F.col(f"first_{other}") != F.col("account_id")) | (F.col(f"last_{other}") != F.col("account_id"))
        marked = table.join(far, ["day", own, "reference"], "left").withColumn(name, F.coalesce(elsewhere, F.lit(False)))
        return marked.drop(f"first_{other}", f"last_{other}")

    marked = with_far_side(rows, "amount_paid", "receiver", "sent")
    marked = with_far_side(marked, "amount_received", "payer", "got")
    received, paid = F.col("amount_received") * F.col("copies"), F.col("amount_paid") * F.col("copies")
    amounts = [F.when(~F.col("got"), received), F.when(~F.col("sent"), paid), F.when(F.col("got"), received), F.when(F.col("sent"), paid)]
    totals = marked.groupBy("account_id", month_text(F.col("day")).alias("month")).agg(
        F.sum("copies").alias("transactions"), *[F.sum(amount).alias(name) for amount, name in zip(amounts, SUMS, strict=True)]
    )
    balances = account_month_end_balances(spark, tables_dir).select("account_id", "month", "balance")
    missing = missing_statement_months(spark, tables_dir).withColumn("statement_missing", F.lit(True))
    parts = totals.unionByName(balances, allowMissingColumns=True).unionByName(missing, allowMissingColumns=True)
    return parts.groupBy("account_id", "month").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in SUMS],
        F.max("balance").alias("balance"),
        F.coalesce(F.bool_or("statement_missing"), F.lit(False)).alias("statement_missing"),
    )


def transaction_versions(exports: DataFrame) -> DataFrame:
    """Each statement's transactions with the time from which, and until which, deliveries showed them.

    A version lasts while consecutive deliveries of the statement hold the transaction equally
    often. Of deliveries at the same time the last one counts. Once joined with their
    deliveries, rows are shuffled once, by statement and transaction, which serves both
    counting them and comparing deliveries. For that, amounts are held as text, which gives
    back the same numbers: Spark deals out rows anew where a window's key is a double.
    """
    chain = Window.partitionBy(*STATEMENT_KEY).orderBy("delivered_at", "export_id")
    links = exports.select("export_id", *STATEMENT_KEY, "delivered_at", F.lead("delivered_at").over(chain).alias("_until"))
    links = links.where("_until is null or _until != delivered_at").select(
        "export_id",
        F.first("export_id").over(chain).alias("_statement"),
        F.row_number().over(chain).alias("_number"),
        F.col("delivered_at").alias("_from"),
        "_until",
    )
    amounts = ["amount_received", "amount_paid"]
    rows = transactions_of(exports).select("export_id", "account_id", *SIGNATURE)
    # Adding 0.0 makes a negative zero the same text as zero.
    rows = rows.withColumns({c: (F.col(c) + F.lit(0.0)).cast("string") for c in amounts}).join(links, "export_id")
    one = ["_statement", *SIGNATURE]
    delivery = ["export_id", "account_id", "_number", "_from", "_until"]
    counts = rows.repartition(*one).groupBy(*one, *delivery).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    # Deliveries in a row keep the same distance to their rank among those with as many copies.
    rank = F.row_number().over(Window.partitionBy(*one, "copies").orderBy("_number"))
    runs = counts.withColumn("_run", F.col("_number") - rank).groupBy(*one, "copies", "_run").agg(
        F.min(F.struct("_number", "export_id", "account_id", "_from")).alias("first"),
        F.max(F.struct("_number", "_until")).alias("last"),
    )
    runs = runs.withColumns({c: F.col(c).cast("double") for c in amounts})
    return runs.select(
        "first.export_id", *SIGNATURE, "first.account_id", "copies", F.col("first._from").alias("valid_from"), F.col("last._until").alias("valid_to")
    )


def statement_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each statement's transactions to a table, with the time span in which it was current.

    The rows whose span holds a moment are the transactions as they were known then.
    """
    versions = transaction_versions(statement_exports(spark, tables_dir))
    target = new_version(table_path(spark, "transaction_history"))
    versions.write.parquet(target)
    return spark.read.schema(versions.schema).parquet(target)
