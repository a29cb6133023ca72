"""Plan shape of the load: no Python evaluation, no shuffle beyond spreading files on request."""

from __future__ import annotations

from ledgerloom.plans import accounts, parsing
from tests.helpers import exports_frame, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_runs_in_the_jvm_without_shuffle(spark, tiny):
    plan = _plan(parsing.statement_project(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    # The only exchange is the one that the session asks for by spark.ledgerloom.exportTasks.
    assert all("REPARTITION_BY_NUM" in line for line in exchanges)
    assert "Generate" in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(parsing.statement_scan(spark, tiny))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("channel" not in line and "file_name" not in line for line in read_schema)


def test_aggregation_is_partial_before_the_shuffle(spark, tiny):
    plan = _plan(accounts.transaction_type_totals(spark, tiny))
    assert "partial_count" in plan or "partial_sum" in plan


def test_type_variants_group_spellings(spark, tmp_path):
    # Made-up types: three spellings of one wording, and one that stands alone.
    kinds = ["POS", "pos", '"POS', "POS", "salary"]
    content = "date,value_date,type,credit,debit,balance,ref\n" + "".join(f"01/01/24,,{k},,1,,x\n" for k in kinds)
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, content)]))
    found = accounts.transaction_type_variants(spark, folder).select("key", "variants", "transactions").collect()
    assert [tuple(r) for r in found] == [("pos", 3, 4)]
