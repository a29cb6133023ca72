"""Totals and transactions kept current as made-up statement files arrive, restarted after each."""

from __future__ import annotations

import datetime as dt
import os

from ledgerloom.streaming import statements as streams
from tests.helpers import exports_frame


def test_daily_totals_add_up_over_restarts_without_state_in_memory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "TOTALS_EVERY", 2)
    landing, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))
    schema = "account_id bigint, day date, transactions bigint, total_received double, total_paid double"
    first, second = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    for number in range(1, 6):
        lines = "05/03/24,,a,1,2\n" + ("06/03/24,,b,,7\nsoon,,c,3,\n" if number == 1 else "x,y\n")
        account = None if number == 4 else 1
        export = (number, account, "f", None, None, dt.datetime(2024, 4, number), "api", "h\n" + lines)
        exports_frame(spark, [export]).write.mode("append").parquet(landing)
        streams.start_account_daily_totals(spark, landing, target, checkpoint).awaitTermination()
        rows = streams.read_latest(spark, f"{target}/changes", schema, ["account_id", "day"]).collect()
        days = number - (number >= 4)
        expected = {(1, first, days, float(days), 2.0 * days), (1, second, 1, 0.0, 7.0), (1, None, 1, 3.0, 0.0)}
        if number >= 4:
            expected.add((None, first, 1, 1.0, 2.0))
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert not os.path.exists(f"{checkpoint}/state")


def test_ingest_keeps_no_parsed_lines_in_memory(spark, tmp_path, monkeypatch):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))
    files = exports_frame(spark, [(1, "h\n05/03/24,,a,1,2\nx,y\n")])
    files.write.parquet(landing)
    kept = []
    monkeypatch.setattr(type(files), "persist", lambda df, *_: kept.append(df) or df)
    streams.start_ingest(spark, landing, target, checkpoint).awaitTermination()
    assert not kept
    assert [r.line_no for r in streams.read_batches(spark, f"{target}/transactions", "line_no int").collect()] == [2]
    assert [r.line for r in streams.read_batches(spark, f"{target}/quarantine", "line string").collect()] == ["x,y"]
