"""Queries over whole transactions shuffle these rows no more often than they need."""

from __future__ import annotations

from ledgerloom.plans import balances, loads, models
from ledgerloom.plans.accounts import deduplicated
from ledgerloom.plans.common import transactions_of
from ledgerloom.plans.reports import transaction_versions
from tests.helpers import exports_frame, write_tables


def shuffles_by(df, column: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line and f"{column}#" in line for line in plan.splitlines())


def test_transactions_are_shuffled_once_to_count_them_in_files_and_accounts(spark):
    assert shuffles_by(deduplicated(transactions_of(exports_frame(spark, [(1, "h\n,,a,1\n")]))), "transaction_type") == 1


def test_versions_are_counted_and_compared_in_one_shuffle(spark):
    assert shuffles_by(transaction_versions(exports_frame(spark, [(1, "h\n,,a,1\n")])), "transaction_type") == 1


def made_up_tables(spark, tmp_path) -> str:
    texts = ["h\n05/03/24,,salary,9,,9\n06/04/24,,rent,,4,6\n07/04/24,,shoes,,1,5\n", "h\nx,y\n", "h\n"]
    return write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, list(enumerate(texts))))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checked_files_are_read_once(spark, tmp_path):
    folder = made_up_tables(spark, tmp_path)

    def tasks(load) -> int:
        group, tracker = f"{tmp_path}-{load.__name__}", spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(group, group)
        load(spark, folder)
        stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
        return sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    try:
        assert tasks(loads.statement_ingest_checked_files) <= tasks(loads.statement_ingest_to_table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_forecast_reads_the_transactions_once(spark, tmp_path):
    forecast = models.account_spend_forecast(spark, made_up_tables(spark, tmp_path))
    assert "transaction_type" not in plan_of(forecast) and "content" not in plan_of(forecast)
    assert [(r.forecast_month, r.history_months, r.last_month_paid) for r in forecast.collect()] == [("2024-05", 2, 5.0)]


def test_reconciliation_sorts_in_tasks_that_follow_the_size_of_the_table(spark, tmp_path):
    checked = balances.statement_balance_reconciliation(spark, made_up_tables(spark, tmp_path))
    assert "REPARTITION_BY_NUM" in plan_of(checked).split("Window")[-1]


def test_transactions_are_not_sorted_to_look_up_their_category(spark, tmp_path):
    assert "SortMergeJoin" not in plan_of(models.transaction_category_model(spark, made_up_tables(spark, tmp_path), max_iter=1))
