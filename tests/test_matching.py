"""One-to-one matches against going down all possible pairs in order."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.functions.text import statement_day
from ledgerloom.plans import accounts, matching

SIDE = "account_id long, day date, amount double, reference string, copies int"


def matched_by_ranking_all_pairs(payments, receipts, most_days=3):
    ranked = []
    for a, paid in enumerate(payments):
        for b, received in enumerate(receipts):
            days = (received[1] - paid[1]).days
            if paid[0] != received[0] and paid[2] == received[2] and 0 <= days <= most_days:
                other = not (paid[3] and paid[3] == received[3])
                ranked.append((other, days, paid[0], received[0], paid[1], paid[3], received[3], a, b))
    left_paid, left_received = [p[4] for p in payments], [r[4] for r in receipts]
    found = Counter()
    for *_, a, b in sorted(ranked):
        taken = min(left_paid[a], left_received[b])
        if taken:
            left_paid[a] -= taken
            left_received[b] -= taken
            paid, received = payments[a], receipts[b]
            found[paid[0], received[0], paid[1], received[1], paid[2], paid[3], received[3]] += taken
    return found


def as_counter(rows):
    return Counter({tuple(row)[:-1]: row.transfers for row in rows})


def test_matches_equal_ranking_all_pairs(spark):
    rng = random.Random(5)

    def side():
        keys = {
            (rng.randrange(6), dt.date(2024, 2, 25 + rng.randrange(5)), rng.choice([5.0, 7.5]), rng.choice(["", "1", "2", "é"]))
            for _ in range(90)
        }
        return [(*key, rng.randrange(1, 4)) for key in sorted(keys)]

    payments, receipts = side(), side()
    frames = [spark.createDataFrame(rows + [(1, None, 5.0, "1", 1)], SIDE) for rows in (payments, receipts)]
    found = matching.match_one_to_one(*frames).collect()
    expected = matched_by_ranking_all_pairs(payments, receipts)
    assert len(found) == len(expected) and as_counter(found) == expected
    none = spark.createDataFrame([], SIDE)
    assert matching.match_one_to_one(frames[0], none).count() == 0


def test_statement_transfers_equal_ranking_all_pairs(spark, tiny):
    rows = accounts.account_transactions_deduplicated(spark, tiny).withColumn("day", statement_day(F.col("date")))
    rows = rows.where("day is not null").collect()
    sides = []
    for amount in ("amount_paid", "amount_received"):
        counts = Counter()
        for row in rows:
            if 0 < row[amount] < float("inf"):
                counts[row.account_id, row.day, row[amount], row.reference] += row.copies
        sides.append([(*key, copies) for key, copies in counts.items()])
    by_amount = {amount: ([], []) for amount in {row[2] for side in sides for row in side}}
    for number, side in enumerate(sides):
        for row in side:
            by_amount[row[2]][number].append(row)
    expected = Counter()
    for payments, receipts in by_amount.values():
        expected.update(matched_by_ranking_all_pairs(payments, receipts))
    assert expected and as_counter(matching.transfers_matched_one_to_one(spark, tiny).collect()) == expected
