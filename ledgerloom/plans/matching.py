"""Payments matched one to one with receipts of the same amount in other accounts.

Two banks often book a transfer on different days and under different
references, so a payment can fit several receipts. The closest fit wins: equal
references first, then the fewest days between, then the smallest accounts and
references. No payment or receipt is used twice.

Fits of one kind (references equal or any, a number of days between) are
settled together, kind after kind. Within a kind only the payments and receipts
of one amount on one pair of days compete, and going down their order is a merge
of two sorted lists. So no pair is listed that does not hold, and the largest
piece of work is what one amount moves on one day, with equal transactions
counted instead of repeated.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import statement_day
from ledgerloom.plans.accounts import account_transactions_deduplicated
from ledgerloom.sources.storage import saved

# A receipt may be booked so many days after its payment.
MOST_DAYS = 3

SIDE = ["account_id", "day", "amount", "reference"]
MERGED = (
    "array<struct<from_account: bigint, to_account: bigint, paid_reference: string, "
    "received_reference: string, transfers: bigint>>"
)
MATCH = ["from_account", "to_account", "paid_day", "received_day", "amount", "paid_reference", "received_reference"]


def merge_sides(payments: Iterable[tuple], receipts: Iterable[tuple]) -> Iterator[tuple]:
    """Match sorted (account, reference, copies) of both sides in order, never within one account.

    Gives (from_account, to_account, paid_reference, received_reference, transfers).
    """
    waiting, own, payer = deque(map(list, receipts)), [], None
    for account, reference, copies in payments:
        if account != payer:
            # Receipts that the last payer had to pass over are the first for the next one.
            waiting.extendleft(reversed(own))
            own, payer = [], account
        while copies and waiting:
            receipt = waiting[0]
            if receipt[0] == account:
                own.append(waiting.popleft())
                continue
            taken = min(copies, receipt[2])
            yield account, receipt[0], reference, receipt[1], taken
            copies -= taken
            receipt[2] -= taken
            if not receipt[2]:
                waiting.popleft()


def match_one_to_one(payments: DataFrame, receipts: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """Matches of payments and receipts, each given as (account_id, day, amount, reference, copies).

    Rows with a null in any of these columns take no part, other columns are left
    out, and repeated rows add up. The result has one row for each pair of accounts,
    days, amount and references that match, and how often they do (``transfers``).
    """

    def counted(rows: DataFrame) -> DataFrame:
        return rows.select(*SIDE, "copies").dropna().groupBy(*SIDE).agg(F.sum("copies").alias("copies"))

    def with_partner(rows: DataFrame, others: DataFrame, days: list[int]) -> DataFrame:
        """Rows whose amount occurs on the other side within reach."""
        near = F.explode(F.array(*[F.date_add("day", n) for n in days])).alias("day")
        return rows.join(others.select("amount", near).distinct(), ["amount", "day"], "left_semi").select(*SIDE, "copies")

    payments, receipts = saved(counted(payments), "payments"), saved(counted(receipts), "receipts")
    later = range(most_days + 1)
    fitting = saved(with_partner(payments, receipts, [-n for n in later]), "payments")
    receipts = saved(with_partner(receipts, payments, list(later)), "receipts")
    payments = fitting

    def left(rows: DataFrame, matches: DataFrame | None, names: list[str]) -> DataFrame:
        """What earlier matches have not used up."""
        if matches is None:
            return rows
        used = matches.groupBy(*[F.col(c).alias(name) for c, name in zip(names, SIDE, strict=True)])
        rows = rows.join(used.agg(F.sum("transfers").alias("used")), SIDE, "left")
        return rows.withColumn("copies", F.col("copies") - F.coalesce("used", F.lit(0))).where("copies > 0").drop("used")

    def side(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("account_id", "reference", "copies"))).alias(name))

    merged = F.udf(lambda payments, receipts: list(merge_sides(payments, receipts)), MERGED)
    matches = None
    for same_reference in (True, False):
        keys = ["amount", "day", *(["reference"] if same_reference else [])]
        for days in later:
            paid = left(payments, matches, ["from_account", "paid_day", "amount", "paid_reference"])
            received = left(receipts, matches, ["to_account", "received_day", "amount", "received_reference"])
            received = received.withColumn("day", F.date_sub("day", days))
            if same_reference:
                paid, received = paid.where("reference != ''"), received.where("reference != ''")
            both = side(paid, keys, "payments").join(side(received, keys, "receipts"), keys)
            found = both.select("amount", F.col("day").alias("paid_day"), F.inline(merged("payments", "receipts")))
            found = found.withColumn("received_day", F.date_add("paid_day", days)).select(*MATCH, "transfers")
            found = saved(found, "matches")
            matches = found if matches is None else matches.unionByName(found)
    return matches


def transfers_matched_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with at most one receipt of the same amount in another account, up to three days later."""
    rows = account_transactions_deduplicated(spark, tables_dir).withColumn("day", statement_day(F.col("date")))
    rows = rows.where(F.col("day").isNotNull()).select("account_id", "day", "amount_paid", "amount_received", "reference", "copies")
    rows = saved(rows, "transactions")
    payments, receipts = (
        rows.withColumn("amount", F.col(amount)).where((F.col("amount") > 0) & (F.col("amount") < float("inf")))
        for amount in ("amount_paid", "amount_received")
    )
    return match_one_to_one(payments, receipts)
