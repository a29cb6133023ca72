"""Written tables: month layout and reruns. The statement lines are made up for the tests."""

from __future__ import annotations

import os

from ledgerloom.plans import loads
from ledgerloom.sources.storage import latest_version, table_path
from tests.helpers import exports_frame, write_tables

HEADER = "date,value_date,type,credit,debit,balance,ref"
CONTENT = "\n".join(
    [HEADER, "01/01/24,,a,1,,,1", "15/01/24,,b,,2,,2", "03/02/24,,c,3,,,3", "31/02/24,,bad day,4,,,4", "x,y"]
)


def test_month_folders_and_reruns(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, CONTENT + "\n")]))
    first = sorted(tuple(r) for r in loads.statement_ingest_partitioned_by_month(spark, folder).collect())
    second = sorted(tuple(r) for r in loads.statement_ingest_partitioned_by_month(spark, folder).collect())
    assert first == second and len(first) == 4
    version = latest_version(spark, table_path(spark, "transactions_by_month"))
    folder = f"{version}/status=accepted"
    months = sorted(name for name in os.listdir(folder.replace("file:", "")) if name.startswith("month="))
    assert months == ["month=2024-01", "month=2024-02", "month=__HIVE_DEFAULT_PARTITION__"]
    january = spark.read.parquet(f"{folder}/month=2024-01").collect()
    assert sorted(r.transaction_type for r in january) == ["a", "b"]
    quarantine = loads.read_quarantine(spark, version)
    assert [(r.export_id, r.line_no, r.line) for r in quarantine.collect()] == [(1, 6, "x,y")]


def test_table_rerun_does_not_double(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, CONTENT + "\n")]))
    assert loads.statement_ingest_to_table(spark, folder).count() == 4
    assert loads.statement_ingest_to_table(spark, folder).count() == 4


def test_per_file_load_lists_rejected_files(spark, tmp_path):
    clean = HEADER + "\n01/03/24,,d,5,,,5\n"
    folder = write_tables(
        spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, CONTENT + "\n"), (2, clean), (3, "")])
    )
    rows = sorted((r.export_id, r.line_no, r.transaction_type) for r in loads.statement_ingest_per_file(spark, folder).collect())
    assert rows == [(2, 2, "d")]
    listed = loads.read_quarantine(spark, latest_version(spark, table_path(spark, "transactions_whole_files")))
    assert [(r.export_id, r.line_no, r.line) for r in listed.collect()] == [(1, 6, "x,y")]


def test_load_without_files_or_lines(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, ""), (2, None)]))
    assert loads.statement_ingest_to_table(spark, folder).collect() == []
    assert loads.statement_ingest_partitioned_by_month(spark, folder).collect() == []


def test_text_after_a_closing_quote_is_kept(spark, tmp_path):
    # Made-up fields; U+2028 and U+0085 are no line ends here.
    content = HEADER + '\n01/01/24,,"a,b"\u2028c,1,,,1\n02/01/24,,"d"\u0085e,,2,,2\nx\n'
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(1, content)]))
    found = loads.statement_ingest_quoted_csv(spark, folder).orderBy("line_no").collect()
    assert [(r.transaction_type, r.amount_received) for r in found] == [("a,b\u2028c", 1.0), ("d\u0085e", 0.0)]
    rejected = loads.read_quarantine(spark, latest_version(spark, table_path(spark, "transactions_quoted")))
    assert [(r.line_no, r.line) for r in rejected.collect()] == [(4, "x")]
