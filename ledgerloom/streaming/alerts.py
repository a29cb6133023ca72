"""Alerts for statements that are overdue, raised and withdrawn while files arrive.

Time is what the deliveries say: it stands at the latest delivery seen, and is
the stream's watermark. Each account keeps one character of state for every month of
its life and a timer for the next month that falls due, so a bank that sends
nothing is noticed as soon as any other file moves the time on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.streaming.statements import batch_writer, read_arrivals, read_batches, run_stream

DAYS_UNTIL_DUE = 30

# What is known of a month's statement.
PENDING, COVERED, OVERDUE, CAME_LATE = "pcol"

EVENTS = "account_id bigint, month string, due_at timestamp, withdrawn_at timestamp"

# Rows without an account are spread over so many groups; they only move the time on.
SPREAD = 64


def _month_number(day):
    return F.year(day) * 12 + F.month(day) - 1


def due_micros(month: int, days: int) -> int:
    """When a month's statement is due, in microseconds: so many days after its last day, 00:00 UTC."""
    next_month = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1)
    return (next_month.toordinal() - 1 + days - dt.date(1970, 1, 1).toordinal()) * 86_400_000_000


def start_overdue_alerts(
    spark: SparkSession,
    landing: str,
    registry: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    first_month: str = "2019-01-01",
    last_day: str = "2026-12-31",
    days: int = DAYS_UNTIL_DUE,
) -> StreamingQuery:
    """Write an event to ``<target>/alerts`` when a statement becomes overdue, and when it comes after all.

    ``registry`` is a folder with the accounts (account_id, opened_on, closed_on)
    as Parquet, complete when the stream first starts. Exports must arrive in order of delivery.
    Months run from ``first_month`` to ``last_day`` within the account's life, and any
    file whose period touches a month covers it. Files without an account or
    period, or of an unknown account, cover nothing. Progress, open alerts and timers are kept in
    the checkpoint, so a restart raises nothing twice.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_day).cast("date")
    exports = read_arrivals(spark, landing, files_per_batch).select(
        "account_id",
        F.when(F.col("account_id").isNull(), F.col("export_id") % SPREAD).otherwise(0).alias("spread"),
        F.lit(False).alias("registered"),
        "delivered_at",
        _month_number(F.greatest("period_from", lo)).alias("first"),
        _month_number(F.least("period_to", hi)).alias("last"),
        (F.col("period_from").isNotNull() & F.col("period_to").isNotNull()).alias("has_period"),
    )
    accounts = spark.readStream.schema("account_id bigint, opened_on date, closed_on date").parquet(registry).select(
        "account_id",
        F.lit(0).cast("bigint").alias("spread"),
        F.lit(True).alias("registered"),
        F.timestamp_seconds(F.lit(1)).alias("delivered_at"),  # before any delivery, so that it moves no time on
        _month_number(F.greatest("opened_on", lo)).alias("first"),
        _month_number(F.least(F.coalesce("closed_on", hi), hi)).alias("last"),
        F.lit(True).alias("has_period"),
    )
    rows = exports.unionByName(accounts).withColumn("delivered", F.unix_micros("delivered_at"))

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, marks = state.get if state.exists else (0, "")
        covered: dict[int, int] = {}
        if not state.hasTimedOut:
            for frame in frames:
                frame = frame[frame["has_period"]]
                for row in frame[frame["registered"]].itertuples():
                    start, marks = row.first, marks or PENDING * (row.last - row.first + 1)
                files = frame[~frame["registered"]]
                for first, last, delivered in zip(files["first"], files["last"], files["delivered"], strict=True):
                    for month in range(int(first), int(last) + 1):
                        covered[month] = min(delivered, covered.get(month, delivered))
        if not marks:
            return
        now = (state.getCurrentWatermarkMs() + 1) * 1000  # the watermark stays a millisecond behind
        events, after, pending = [], [], []
        for month, mark in enumerate(marks, start):
            due, came = due_micros(month, days), covered.get(month)
            name = f"{month // 12:04d}-{month % 12 + 1:02d}"
            if mark == PENDING and came is not None and came < due:
                mark = COVERED
            elif mark == PENDING and (came is not None or due <= now):
                mark = OVERDUE
                events.append((key[0], name, due, None))
            if mark == OVERDUE and came is not None:
                mark = CAME_LATE
                events.append((key[0], name, due, came))
            if mark == PENDING:
                pending.append(due)
            after.append(mark)
        state.update((start, "".join(after)))
        if pending:
            state.setTimeoutTimestamp(min(pending) // 1000 - 2)  # passed once a delivery reaches the due time
        if events:
            found = pd.DataFrame(events, columns=["account_id", "month", "due", "withdrawn"])
            yield found.astype({"withdrawn": "Int64"})

    events = (
        rows.withWatermark("delivered_at", "1 millisecond")
        .groupBy("account_id", "spread")
        .applyInPandasWithState(
            follow,
            "account_id bigint, month string, due bigint, withdrawn bigint",
            "start int, marks string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "account_id",
            "month",
            F.timestamp_micros("due").alias("due_at"),
            F.timestamp_micros("withdrawn").alias("withdrawn_at"),
        )
    )
    stream = events.writeStream.outputMode("append").foreachBatch(batch_writer({"alerts": lambda b: b}, target))
    return run_stream(stream, checkpoint, available_now)


def read_overdue_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert raised so far, with the delivery that withdrew it or null."""
    events = read_batches(spark, f"{target}/alerts", EVENTS)
    return events.groupBy("account_id", "month", "due_at").agg(F.max("withdrawn_at").alias("withdrawn_at"))
