"""Monthly reports of accounts whose statement files are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.reports import account_monthly_report
from tests.helpers import exports_frame, write_tables

REGISTRY = "account_id bigint, opened_on date, closed_on date"


def report_of(spark, folder, files):
    exports = exports_frame(spark, [(n, account, f"{n}", None, None, dt.datetime(2024, 4, 1), "api", text) for n, account, text in files])
    return account_monthly_report(spark, write_tables(spark, str(folder), statement_exports=exports, bank_accounts=spark.createDataFrame([], REGISTRY)))


def test_transfers_are_kept_out_of_income_and_spending(spark, tmp_path):
    paid, got = "h\n05/03/24,,move,,70,,A\n06/03/24,,rent,,9,,\n", "h\n05/03/24,,in,70,,,A\n06/03/24,,pay,9,,,\n"
    files = [
        (1, 1, paid), (1, 1, paid), (2, 1, paid),  # one file comes twice, and again under another number
        (3, 2, got), (4, None, got), (5, 2, None), (6, 2, "h\n"),
        (7, 3, "h\n05/03/24,,own,,8,,B\n05/03/24,,own,8,,,B\n05/03/24,,odd,NaN,Infinity,,A\n"),  # both sides in one account
        (8, 4, "h\n05/03/24,,both,70,70,,A\n"),
    ]
    found = {
        row.account_id: (row.transactions, row.income, row.spending, row.transferred_in, row.transferred_out)
        for row in report_of(spark, tmp_path, files).collect()
    }
    assert str(found.pop(3)) == "(3, nan, inf, 0.0, 0.0)"
    assert found == {1: (4, 0.0, 18.0, 0.0, 140.0), 2: (2, 9.0, 0.0, 70.0, 0.0), 4: (1, 0.0, 0.0, 70.0, 70.0)}


def test_transactions_stay_in_place_to_mark_transfers(spark, tmp_path):
    plan = report_of(spark, tmp_path, [(1, 1, "h\n05/03/24,,move,,70,,A\n")])._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "copies#" in line for line in plan.splitlines()) == 1
    assert not any("Exchange" in line and "reference#" in line and "hashpartitioning" in line for line in plan.splitlines())
