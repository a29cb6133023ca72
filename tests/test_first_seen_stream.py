"""Transactions reported as made-up statement files arrive, restarted after each."""

from __future__ import annotations

import datetime as dt
import os

from ledgerloom.streaming.statements import read_batches, start_first_seen
from tests.helpers import exports_frame


def test_a_transaction_is_reported_once_without_state_in_memory(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))
    first, late = dt.datetime(2024, 4, 1), dt.datetime(2025, 6, 1)
    dated, undated, odd = "05/03/24,,move,,70.5,,881\n", "soon,,move,,1,,\n", "05/03/24,,odd,NaN,-0,,\n"

    def export(number, delivered, *lines):
        return (number, 1, "f", None, None, delivered, "api", "h\n" + "".join(lines))

    seen = []
    for batch in (
        [export(2, first, dated, odd), export(1, first, dated)],
        [export(3, late, odd, undated, dated)],
        [export(4, late, undated, dated, odd)],
    ):
        exports_frame(spark, batch).write.mode("append").parquet(landing)
        start_first_seen(spark, landing, target, checkpoint).awaitTermination()
        rows = read_batches(spark, f"{target}/reports", "transaction_type string, date string, first_export_id bigint, first_line_no int")
        seen.append(sorted(tuple(row) for row in rows.collect()))
    known = [("move", "05/03/24", 1, 2), ("odd", "05/03/24", 2, 3)]
    assert seen == [known, sorted([*known, ("move", "soon", 3, 3)]), sorted([*known, ("move", "soon", 3, 3)])]
    assert not os.path.exists(f"{checkpoint}/state")
