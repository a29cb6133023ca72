"""Near copies, redeliveries and consolidated files on small cases. All statement lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from ledgerloom.operators.similar_sets import similar_sets
from ledgerloom.plans import balances, versions
from tests.helpers import exports_frame, write_tables

HEADER = "date,value_date,type,credit,debit,balance,ref"


def statement(*lines: str) -> str:
    return "\n".join([HEADER, *lines]) + "\n"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_similar_sets_equals_brute_force(spark, threshold):
    rng = random.Random(int(threshold * 10))
    sets = []
    for number in range(120):
        if sets and rng.random() < 0.6:  # a near copy of an earlier set, often an exact one
            items = set(rng.choice(sets)[1] or [])
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                (items.add if rng.random() < 0.5 else items.discard)(rng.randrange(60))
        else:  # low numbers are common to many sets
            items = {min(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randrange(0, 40))}
        sets.append((number, sorted(items) if number % 17 else None))
    expected = []
    for a, first in sets:
        for b, second in sets:
            if a < b and first and second:
                shared = len(set(first) & set(second))
                similarity = shared / len(set(first) | set(second))
                if similarity >= threshold:
                    expected.append((a, b, shared, similarity))
    found = similar_sets(spark.createDataFrame(sets, "id long, items array<long>"), threshold)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_a_changed_amount_gives_two_rows_and_an_empty_delivery_drops_all(spark, tmp_path):
    first = statement("01/01/24,,a,1,,,r", "02/01/24,,b,,2,,", "02/01/24,,b,,2,,")
    second = statement("02/01/24, 03/01/24, b ,,2,9,", "01/01/24,,a,1.5,,,r", "02/01/24,,b,,2,,")
    files = [
        (number, 7, "may.csv", None, None, dt.datetime(2024, 1, day), None, text)
        for number, day, text in [(1, 1, first), (3, 2, second), (2, 3, HEADER), (4, 3, second)]
    ]
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, files))
    rows = versions.statement_redelivery_changes(spark, folder)
    found = {(r.previous_export_id, r.export_id, r.transaction_type, r.amount_received, r.previous_copies, r.copies) for r in rows.collect()}
    assert found == {
        (1, 3, "a", 1.0, 1, 0), (1, 3, "a", 1.5, 0, 1),
        (3, 2, "a", 1.5, 1, 0), (3, 2, "b", 0.0, 2, 0),
        (2, 4, "a", 1.5, 0, 1), (2, 4, "b", 0.0, 0, 2),
    }


def test_an_infinite_amount_upsets_only_its_own_interval(spark, tmp_path):
    lines = ["01/01/24,,a,10,,10,", "02/01/24,,b,Infinity,,20,", "03/01/24,,c,5,,25,", "05/01/24,,d,1,,30,"]
    files = exports_frame(spark, [(i, statement(line)) for i, line in enumerate(lines)])  # one file for each day
    rows = balances.account_balance_gaps(spark, write_tables(spark, str(tmp_path), statement_exports=files)).collect()
    found = {(r.day.day, r.closing_balance, r.expected_balance, r.previous_day.day, r.previous_export_id) for r in rows}
    assert found == {(2, 20.0, float("inf"), 1, 0), (5, 30.0, 26.0, 3, 2)}


def test_month_ends_carry_old_balances_up_to_the_closing_day(spark, tmp_path):
    files = exports_frame(spark, [(1, statement("15/11/18,,a,1,,5,", "31/01/19,,b,1,,6,", "01/04/19,,c,1,,7,"))])
    accounts = spark.createDataFrame([(1, dt.date(2019, 5, 31)), (2, None)], "account_id long, closed_on date")
    folder = write_tables(spark, str(tmp_path), statement_exports=files, bank_accounts=accounts)
    rows = balances.account_month_end_balances(spark, folder).collect()
    assert sorted((r.month, r.balance) for r in rows) == [
        ("2019-01", 6.0), ("2019-02", 6.0), ("2019-03", 6.0), ("2019-04", 7.0), ("2019-05", 7.0)
    ]
    early = balances.account_month_end_balances(spark, folder, "2018-10", "2018-12").collect()
    assert sorted((r.month, r.balance, r.balance_day.day) for r in early) == [("2018-11", 5.0, 15), ("2018-12", 5.0, 15)]
