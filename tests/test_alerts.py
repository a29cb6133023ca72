"""Overdue alerts over a few files made up for the test, with a restart after each."""

from __future__ import annotations

import datetime as dt

from ledgerloom.streaming.alerts import EVENTS, read_overdue_alerts, start_overdue_alerts
from ledgerloom.streaming.statements import read_batches
from tests.helpers import exports_frame


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path):
    landing, registry, target, checkpoint = (str(tmp_path / name) for name in ("in", "accounts", "out", "progress"))
    accounts = [(1, dt.date(2024, 1, 9), dt.date(2024, 2, 3)), (2, dt.date(2024, 2, 1), None)]
    spark.createDataFrame(accounts, "account_id long, opened_on date, closed_on date").write.parquet(registry)

    def export(number, account, month, delivered):
        start = month and dt.date(2024, month, 1)
        return (number, account, "f", start, start and start + dt.timedelta(20), delivered, "api", "")

    due_january, due_february = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 30)
    batches = [
        [export(1, 1, 1, due_january - dt.timedelta(microseconds=1))],  # just in time
        [export(2, None, None, due_february)],  # of no account, but it moves the time on
        [export(3, 2, 2, dt.datetime(2024, 4, 2)), export(4, 2, 2, dt.datetime(2024, 4, 3)), export(5, 9, 2, dt.datetime(2024, 4, 3))],
        [export(6, 2, 2, dt.datetime(2024, 4, 4))],
    ]
    seen = []
    for batch in batches:
        exports_frame(spark, batch).write.mode("append").parquet(landing)
        start_overdue_alerts(spark, landing, registry, target, checkpoint, last_day="2024-02-29").awaitTermination()
        seen.append(sorted(tuple(row) for row in read_overdue_alerts(spark, target).collect()))
    assert seen[0] == []
    assert seen[1] == [(1, "2024-02", due_february, None), (2, "2024-02", due_february, None)]
    assert seen[2] == seen[3] == [seen[1][0], (2, "2024-02", due_february, dt.datetime(2024, 4, 2))]
    assert read_batches(spark, f"{target}/alerts", EVENTS).where("withdrawn_at is null").count() == 2
