"""Operators checked against brute force on rows the tests build."""

from __future__ import annotations

import math
import random

from ledgerloom.operators.windows import running_sum


def test_running_sum_matches_a_sequential_sum(spark):
    # Made-up rows: one hot account with many files per day, a quiet one, a NaN.
    rng = random.Random(5)
    rows = []
    for line in range(1500):
        account = 1 if line % 10 else 2
        rows.append((account, rng.randint(1, 9), rng.randint(1, 30), line, round(rng.uniform(-50, 50), 2)))
    rows.append((2, 5, 3, 10_000, float("nan")))
    df = spark.createDataFrame(rows, "account long, day int, export long, line long, net double")
    got = {
        (r.account, r.line): r.running
        for r in running_sum(df, ["account"], ["day", "export", "line"], "net", "running").collect()
    }
    expected = {}
    for account in (1, 2):
        total = 0.0
        for a, day, export, line, net in sorted(r for r in rows if r[0] == account):
            total += net
            expected[(a, line)] = total
        # sorted() above orders by (account, day, export, line), the running order.
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        have = got[key]
        assert (math.isnan(want) and math.isnan(have)) or math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-6)
