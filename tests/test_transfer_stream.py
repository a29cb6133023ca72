"""Transfers reported as made-up statement files arrive, restarted after each."""

from __future__ import annotations

import datetime as dt
import os

from ledgerloom.streaming.statements import not_kept
from ledgerloom.streaming.transfers import SIDE_KEY, SIDES, TRANSFER_KEY, read_transfers, sides_of, start_transfers
from tests.helpers import exports_frame


def test_transfers_are_reported_once_whichever_side_comes_first(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))
    paid, received = "h\n05/03/24,,move,,70.5,,881\n", "h\n05/03/24,,got,70.5,,,881\n"

    def export(number, account, delivered, content):
        return (number, account, "f", None, None, delivered, "api", content)

    first, second, late = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2), dt.datetime(2025, 6, 1)
    batches = [
        [export(2, 1, second, paid), export(1, 1, first, paid), export(3, 1, second, received)],
        [export(4, 2, late, received)],  # more than a year after the other side
        [export(5, 2, late, received), export(6, 1, late, paid), export(7, None, late, received)],
        [export(8, 3, late, paid)],
    ]
    seen = []
    for batch in batches:
        exports_frame(spark, batch).write.mode("append").parquet(landing)
        start_transfers(spark, landing, target, checkpoint).awaitTermination()
        seen.append(sorted((row.from_account, row.to_account, row.matched_at) for row in read_transfers(spark, target).collect()))
    assert seen == [[], [(1, 2, late)], [(1, 2, late)], [(1, 2, late), (3, 1, late), (3, 2, late)]]
    # Known sides are kept in a table, not in the memory of executors.
    assert not os.path.exists(f"{checkpoint}/state")


def test_kept_sides_are_read_once_for_what_a_batch_shares_with_them(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))

    def export(number, account, content):
        return (number, account, "f", None, None, dt.datetime(2024, 4, number), "api", content)

    # Made-up files: one comes twice, one has no text, and one line has neither day nor reference.
    kept = export(1, 1, "h\n05/03/24,,move,,70.5,,881\n06/03/24,,rent,,9,,882\n,,odd,,70.5,,\n")
    exports_frame(spark, [kept, kept, export(2, 2, None)]).write.parquet(landing)
    start_transfers(spark, landing, target, checkpoint).awaitTermination()
    arrived = [export(3, 1, "h\n05/03/24,,move,,70.5,,881\n"), export(4, 3, "h\n05/03/24,,got,70.5,,,881\n")]
    new, earlier = not_kept(sides_of(exports_frame(spark, arrived)), SIDE_KEY, f"{target}/sides", SIDES, related_by=TRANSFER_KEY)
    try:
        assert [(row.account_id, row.reference, row.known_at.day) for row in earlier.collect()] == [(1, "881", 1)]
        assert [row.account_id for row in new.collect()] == [3]
        assert "parquet" not in new._jdf.queryExecution().sparkPlan().toString().split("InMemoryRelation")[0]
    finally:
        earlier.unpersist()
