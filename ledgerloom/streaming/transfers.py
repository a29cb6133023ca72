"""Transfers between known accounts, reported once the statements of both sides have arrived.

Each side (an account's payment or receipt of an amount on a day under a
reference) is kept in a table, which tells the sides that are new in a batch. New
sides are joined with each other and with those kept from earlier batches, so either
bank may deliver first and by any margin. Of the kept sides only the months that
a batch touches are read, once, for those that share a day, amount and reference with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.common import transactions_of
from ledgerloom.streaming.statements import batch_writer, month_number, not_kept, read_arrivals, read_batches, run_stream

TRANSFER_KEY = ["day", "amount", "reference"]
SIDE_KEY = ["account_id", *TRANSFER_KEY, "paid"]
SIDES = "account_id bigint, day date, amount double, reference string, paid boolean, known_at timestamp, month int"
TRANSFERS = (
    "from_account bigint, to_account bigint, day date, amount double, reference string, matched_at timestamp"
)


def completed_transfers(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Transfers with at least one side in ``new`` and the other in either table; each side occurs once."""

    def pairs(payers: DataFrame, receivers: DataFrame) -> DataFrame:
        payers = payers.where("paid").select(F.col("account_id").alias("from_account"), *TRANSFER_KEY, "known_at")
        receivers = receivers.where("not paid").select(
            F.col("account_id").alias("to_account"), *TRANSFER_KEY, F.col("known_at").alias("received_known_at")
        )
        found = payers.join(receivers, TRANSFER_KEY).where("from_account != to_account")
        matched_at = F.greatest("known_at", "received_known_at").alias("matched_at")
        return found.select("from_account", "to_account", *TRANSFER_KEY, matched_at)

    return pairs(new, new.unionByName(earlier)).unionByName(pairs(earlier, new))


def sides_of(exports: DataFrame) -> DataFrame:
    """Each account's payments and receipts of an amount on a day under a reference, with the first delivery that shows them."""
    amounts = F.array(
        *[F.struct(F.lit(paid).alias("paid"), F.col(c).alias("amount")) for paid, c in ((True, "amount_paid"), (False, "amount_received"))]
    )
    rows = transactions_of(exports).where("day is not null and reference != ''")
    rows = rows.select("account_id", "day", "reference", "delivered_at", F.inline(amounts))
    rows = rows.where((F.col("amount") > 0) & (F.col("amount") < float("inf")))
    sides = rows.groupBy(*SIDE_KEY).agg(F.min("delivered_at").alias("known_at"))
    return sides.withColumn("month", month_number(F.col("day")))


def start_transfers(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Write each transfer to ``<target>/transfers`` in the batch that completes it.

    Exports must arrive in order of delivery; ``matched_at`` is the delivery that made the
    later side known. Overlapping and re-delivered files report nothing again,
    and no file is too late. Sides are kept in ``<target>/sides``, written after
    the transfers of their batch, so that a batch taken up again finds only
    the sides of those before it.
    """
    exports = read_arrivals(spark, landing, files_per_batch).where(F.col("account_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = sides_of(batch).persist()
        try:
            new, earlier = not_kept(seen, SIDE_KEY, f"{target}/sides", SIDES, related_by=TRANSFER_KEY)
            try:
                outputs = {
                    "transfers": lambda sides: completed_transfers(sides, earlier),
                    "sides": lambda sides: sides.sortWithinPartitions("month"),
                }
                batch_writer(outputs, target)(new, batch_id)
            finally:
                earlier.unpersist()
        finally:
            seen.unpersist()

    return run_stream(exports.writeStream.foreachBatch(write), checkpoint, available_now)


def read_transfers(spark: SparkSession, target: str) -> DataFrame:
    """Every transfer reported so far."""
    return read_batches(spark, f"{target}/transfers", TRANSFERS)
