"""Recovered amounts against a plain walk through each file. The statement lines are made up for the tests."""

from __future__ import annotations

import math
import random

from ledgerloom.plans import recovery
from ledgerloom.plans.loads import read_quarantine
from ledgerloom.sources.storage import latest_version, table_path
from tests.helpers import exports_frame, write_tables

HEADER = "date,value_date,type,credit,debit,balance,ref"


def recovered(rows: list[tuple]) -> list[tuple]:
    """(received, paid, source) of a file's (credit, debit, balance), each a text."""

    def number(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    out, stretch, opening = [], [], None
    for credit, debit, balance in rows:
        lost = credit == debit == "" or any(t != "" and number(t) is None for t in (credit, debit))
        amounts = [float(t) if t in ("NaN", "Infinity") else number(t) or 0.0 for t in (credit, debit)]
        out.append((*amounts, "unknown" if lost else "read"))
        stretch.append(len(out) - 1)
        closing = number(balance)
        if closing is not None:
            gone = [n for n in stretch if out[n][2] == "unknown"]
            if opening is not None and len(gone) == 1:
                net = round(closing - opening - sum(out[n][0] - out[n][1] for n in stretch if n != gone[0]), 2)
                out[gone[0]] = (max(net, 0.0), max(-net, 0.0), "recovered")
            stretch, opening = [], closing
    return out


def test_recovered_amounts_equal_a_plain_walk(spark, tmp_path):
    pick = random.Random(4)
    files = {}
    for export_id in range(60):
        files[export_id] = [
            (
                pick.choice(["", "", "5", "12.25", "x1", "NaN"]) if pick.random() < 0.6 else "7.5",
                pick.choice(["", "", "", "3.75", "Infinity"]),
                pick.choice(["", "", f"{pick.randint(-9000, 9000) / 100}", "NaN"]),
            )
            for _ in range(pick.randint(0, 25))
        ]
    # A repeated header and a line too short to be a transaction lie in between.
    texts = [
        (n, "\n".join([HEADER, f" {HEADER} ", *[f'01/01/24,,"a,b",{",".join(row)},1' for row in rows], "x,y"]))
        for n, rows in files.items()
    ]
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [*texts, texts[-1], (900, ""), (901, None)]))
    rows = recovery.statement_ingest_amounts_recovered(spark, folder).orderBy("export_id", "line_no").collect()
    found = [(r.export_id, r.line_no, str(r.amount_received), str(r.amount_paid), r.amount_source) for r in rows]
    expected = [
        (n, at + 3, str(received), str(paid), source)
        for n, rows in [*files.items(), (59, files[59])]
        for at, (received, paid, source) in enumerate(recovered(rows))
    ]
    assert found == sorted(expected, key=lambda row: row[:2]) and {source for *_, source in found} == {"read", "recovered", "unknown"}
    quarantine = read_quarantine(spark, latest_version(spark, table_path(spark, "transactions_recovered")))
    assert quarantine.count() == len(files) + 1
