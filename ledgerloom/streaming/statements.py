"""Structured Streaming jobs over arriving statement exports.

Exports arrive as Parquet files of ``statement_exports`` rows in a landing
folder. Each job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off.

Outputs are written per micro-batch into ``batch_id=<n>/attempt=<id>``
folders, each row carrying its batch id. A batch replayed after a failure is
skipped when an attempt of it already committed, and readers take one
committed attempt per batch, so every batch lands exactly once and nothing is
overwritten or deleted. Totals have no watermark, because a file delivered
months late must still change old days: each batch writes the new totals of
the keys (types, or account and day) that it touches, added to what earlier
batches wrote. Readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.text import statement_day
from ledgerloom.plans.common import QUARANTINE_COLUMNS, TRANSACTION_COLUMNS, rejected_of, transactions_of
from ledgerloom.sources.storage import committed, subfolders

EXPORTS_SCHEMA = (
    "export_id bigint, account_id bigint, file_name string, period_from date, period_to date, "
    "delivered_at timestamp, channel string, content string"
)

SIGNATURE = ["date", "transaction_type", "amount_received", "amount_paid", "reference"]

TOTALS = ["transactions", "total_received", "total_paid"]

# How many batches of changed totals lie between two that hold every total.
TOTALS_EVERY = 20

SEEN = (
    "account_id bigint, date string, transaction_type string, amount_received double, amount_paid double, "
    "reference string, month int"
)


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream exports as Parquet files land in a folder, oldest files first."""
    reader = spark.readStream.schema(EXPORTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], target: str, cache: bool = True):
    """Write each output of a batch once; ``cache=False`` computes the batch anew for each of several outputs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        pending = {}
        for name in outputs:
            folder = f"{target}/{name}/batch_id={batch_id:012d}"
            if not any(committed(batch.sparkSession, a) for a in subfolders(batch.sparkSession, folder, "attempt=")):
                pending[name] = folder
        # A batch feeding several outputs is cached so it is computed once.
        shared = cache and len(pending) > 1
        if shared:
            batch.persist()
        try:
            for name, folder in pending.items():
                rows = outputs[name](batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                attempt = f"{folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
                rows.write.mode("errorifexists").parquet(attempt)
        finally:
            if shared:
                batch.unpersist()

    return write


def _committed_batches(spark: SparkSession, folder: str, since: int = 0) -> list[str]:
    """One committed attempt folder per batch, from batch ``since`` on."""
    chosen = []
    for batch in subfolders(spark, folder, "batch_id="):
        if int(batch.rsplit("=", 1)[1]) < since:
            continue
        attempts = [a for a in subfolders(spark, batch, "attempt=") if committed(spark, a)]
        if attempts:
            chosen.append(attempts[0])
    return chosen


def run_stream(stream, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True, files_per_batch=None
) -> StreamingQuery:
    """Parse arriving exports into ``<target>/transactions`` and ``<target>/quarantine``."""
    exports = read_arrivals(spark, landing, files_per_batch)
    # Each output reads the files themselves: their parsed lines, kept in memory
    # for both, would take many times the room of the compressed text.
    outputs = {
        "transactions": lambda b: transactions_of(b).select(*TRANSACTION_COLUMNS),
        "quarantine": lambda b: rejected_of(b).select(*QUARANTINE_COLUMNS),
    }
    stream = exports.select("export_id", "account_id", "content").writeStream
    stream = stream.foreachBatch(batch_writer(outputs, target, cache=False))
    return run_stream(stream, checkpoint, available_now)


def start_rejected_lines(
    spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True, files_per_batch=None
) -> StreamingQuery:
    """Emit every line too short to be a transaction, with its file's delivery time."""
    exports = read_arrivals(spark, landing, files_per_batch)
    rejected = rejected_of(exports).select("export_id", "line_no", "line", "delivered_at")
    stream = rejected.writeStream.foreachBatch(batch_writer({"rejected": lambda b: b}, target))
    return run_stream(stream, checkpoint, available_now)


def new_totals(added: DataFrame, folder: str, every_key: bool, since: int) -> DataFrame:
    """Totals of the keys in ``added`` (or of every key) after adding it to those in ``folder`` from batch ``since`` on."""
    keys = [c for c in added.columns if c not in TOTALS]
    parts = added.withColumn("batch_id", F.lit(None).cast("bigint"))
    earlier = _committed_batches(added.sparkSession, folder, since)
    if earlier:
        parts = parts.unionByName(added.sparkSession.read.schema(parts.schema).parquet(*earlier))
    is_new = F.col("batch_id").isNull()
    summed = parts.groupBy(*keys).agg(
        F.max_by(F.struct(*TOTALS), F.col("batch_id")).alias("_before"),
        *[F.sum(F.when(is_new, F.col(c))).alias(c) for c in TOTALS],
    )
    if not every_key:
        summed = summed.where(F.col("transactions").isNotNull())
    return summed.select(*keys, *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_before.{c}", F.lit(0))).alias(c) for c in TOTALS])


def _start_totals(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool,
    files_per_batch,
) -> StreamingQuery:
    exports = read_arrivals(spark, landing, files_per_batch).select("export_id", "account_id", "content")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Every so many batches all totals are written, so that no batch reads further back.
        since = max(batch_id - 1, 0) // TOTALS_EVERY * TOTALS_EVERY

        def changes(arrived: DataFrame) -> DataFrame:
            added = transactions_of(arrived).groupBy(*keys).agg(
                F.count(F.lit(1)).alias("transactions"),
                F.sum("amount_received").alias("total_received"),
                F.sum("amount_paid").alias("total_paid"),
            )
            return new_totals(added, f"{target}/changes", batch_id % TOTALS_EVERY == 0, since)

        batch_writer({"changes": changes}, target)(batch, batch_id)

    return run_stream(exports.writeStream.foreachBatch(write), checkpoint, available_now)


def start_type_totals(
    spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True, files_per_batch=None
) -> StreamingQuery:
    """Keep per-type counts and money in and out current as exports arrive."""
    return _start_totals(
        spark, landing, target, checkpoint, ["transaction_type"], available_now, files_per_batch
    )


def start_account_daily_totals(
    spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True, files_per_batch=None
) -> StreamingQuery:
    """Keep each account's daily money in and out current, late files included."""
    return _start_totals(
        spark, landing, target, checkpoint, ["account_id", "day"], available_now, files_per_batch
    )


def month_number(day: Column) -> Column:
    """A day's month, counted over the years; 0 without a day."""
    return F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0))


def not_kept(
    seen: DataFrame, keys: list[str], folder: str, schema: str, related_by: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of ``seen`` whose keys no batch has kept in ``folder``, and the kept rows of the months that ``seen`` touches.

    With ``related_by``, some of the keys, only kept rows that have these in common with a row of ``seen``
    are given. They are read once and cached until the caller unpersists them.
    """
    months = [row.month for row in seen.select("month").distinct().collect()]  # as many as the calendar has
    kept = read_batches(seen.sparkSession, folder, schema).where(F.col("month").isin(months))
    if related_by:
        kept = kept.join(seen, related_by, "left_semi").persist()
        kept.count()  # Once cached, their size is known, so Spark need not shuffle what it compares with a few rows.
    return seen.join(kept, keys, "left_anti"), kept


def start_first_seen(
    spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True, files_per_batch=None
) -> StreamingQuery:
    """Report each account transaction once, in the batch that first shows it.

    Of several sightings in that batch the earliest delivery is reported. The
    reports themselves tell which transactions were seen before, so a repeat in an
    overlapping or re-delivered file raises nothing, also after a restart. Of
    earlier reports only the months that a batch touches are read, and no
    executor holds them in memory between batches.
    """
    exports = read_arrivals(spark, landing, files_per_batch).where(F.col("account_id").isNotNull())
    keys = ["account_id", *SIGNATURE]

    def write(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("delivered_at", "export_id", "line_no")).alias("first")
        seen = transactions_of(batch).groupBy(*keys).agg(first).select(
            *keys,
            F.col("first.export_id").alias("first_export_id"),
            F.col("first.line_no").alias("first_line_no"),
            F.col("first.delivered_at").alias("first_delivered_at"),
            month_number(statement_day(F.col("date"))).alias("month"),
        )
        seen = seen.persist()
        try:
            reports = {"reports": lambda rows: not_kept(rows, keys, f"{target}/reports", SEEN)[0].sortWithinPartitions("month")}
            batch_writer(reports, target)(seen, batch_id)
        finally:
            seen.unpersist()

    return run_stream(exports.writeStream.foreachBatch(write), checkpoint, available_now)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by a stream's batches, without the batch column."""
    attempts = _committed_batches(spark, folder)
    if not attempts:
        # The filter shows Spark that there are no rows, so the first batch is compared with nothing.
        return spark.createDataFrame([], schema).where(F.lit(False))
    return spark.read.schema(schema + ", batch_id bigint").parquet(*attempts).drop("batch_id")


def read_latest(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch of an update-mode stream."""
    attempts = _committed_batches(spark, folder)
    if not attempts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch_id bigint").parquet(*attempts)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
