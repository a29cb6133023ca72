"""Incremental, merge and streaming loads on exports the tests build.

The statement files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.plans import incremental
from ledgerloom.streaming import statements as streams
from tests.helpers import exports_frame

HEADER = "date,value_date,type,credit,debit,balance,ref"


def _export(export_id, account, name, period, delivered, lines):
    start, end = period
    return (
        export_id,
        account,
        name,
        start,
        end,
        delivered,
        "sftp",
        HEADER + "\n" + "\n".join(lines) + "\n",
    )


JAN = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
FEB = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
EXPORTS = [
    _export(1, 10, "jan.csv", JAN, dt.datetime(2024, 2, 2), ["01/01/24,,rent,,500,,1", "02/01/24,,pay,900,,,2"]),
    # A corrected re-delivery of the same statement, later.
    _export(2, 10, "jan.csv", JAN, dt.datetime(2024, 2, 9), ["01/01/24,,rent,,500,,1", "03/01/24,,fix,,5,,3"]),
    _export(3, 10, "feb.csv", FEB, dt.datetime(2024, 3, 2), ["01/02/24,,rent,,500,,4", "02/02/24"]),
    _export(4, None, "x.csv", (None, None), dt.datetime(2024, 3, 5), ["05/02/24,,misc,1,,,9"]),
]


def _rows(df):
    return sorted(tuple(r) for r in df.select("export_id", "line_no", "transaction_type").collect())


def test_incremental_load_survives_a_failed_run(spark, tmp_path):
    table = str(tmp_path / "incremental")
    all_exports = exports_frame(spark, EXPORTS)
    incremental.ingest_new_exports(spark, all_exports.where(F.col("export_id") <= 2), table)
    failing = all_exports.withColumn(
        "content", F.when(F.col("export_id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("content"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        incremental.ingest_new_exports(spark, failing, table)
    incremental.ingest_new_exports(spark, all_exports, table)
    incremental.ingest_new_exports(spark, all_exports, table)
    assert _rows(incremental.read_incremental_transactions(spark, table)) == [
        (1, 2, "rent"), (1, 3, "pay"), (2, 2, "rent"), (2, 3, "fix"), (3, 2, "rent"), (4, 2, "misc"),
    ]
    assert [(r.export_id, r.line_no) for r in incremental.read_incremental_quarantine(spark, table).collect()] == [
        (3, 3)
    ]


def test_merge_keeps_the_latest_delivery_in_any_order(spark, tmp_path):
    exports = exports_frame(spark, EXPORTS)
    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    for ids in ([1, 3], [2], [4]):
        incremental.merge_deliveries(spark, exports.where(F.col("export_id").isin(ids)), forward, buckets=4)
    for ids in ([4], [2], [1, 3]):
        incremental.merge_deliveries(spark, exports.where(F.col("export_id").isin(ids)), backward, buckets=4)
    expected = [(2, 2, "rent"), (2, 3, "fix"), (3, 2, "rent"), (4, 2, "misc")]
    assert _rows(incremental.read_merged_transactions(spark, forward)) == expected
    assert _rows(incremental.read_merged_transactions(spark, backward)) == expected


def test_merge_rewrites_only_the_months_of_its_batch(spark, tmp_path):
    exports, table = exports_frame(spark, EXPORTS), str(tmp_path / "merged")
    for ids in ([1, 3, 4], [2]):
        incremental.merge_deliveries(spark, exports.where(F.col("export_id").isin(ids)), table)
    written = [sorted(p.name for p in version.glob("part=*")) for version in sorted((tmp_path / "merged").iterdir())]
    assert written == [["part=2024-01_0", "part=2024-02_0", "part=undated_0"], ["part=2024-01_0"]]


def test_merge_moves_no_texts_or_rows_to_choose_deliveries(spark, tmp_path):
    exports, table = exports_frame(spark, EXPORTS), str(tmp_path / "merged")
    incremental.merge_deliveries(spark, exports.where("export_id = 1"), table)
    existing = spark.read.schema(incremental.MERGED_SCHEMA).parquet(*map(str, (tmp_path / "merged").glob("v=*/part=*")))
    batch = incremental._statement_id(exports.where("export_id > 1"))
    rows = incremental.newest_rows(batch, existing, buckets=1)
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.export_id, r.line_no, r.part) for r in rows.where("kind = 'transaction'").collect())
    assert found == [(2, 2, "2024-01_0"), (2, 3, "2024-01_0"), (3, 2, "2024-02_0"), (4, 2, "undated_0")]


def test_merge_keeps_repeated_exports_and_unknown_statements(spark, tmp_path):
    text, table = HEADER + "\n01/01/24,,rent,,500,,1\n", str(tmp_path / "merged")
    unknown = [(n, None, None, None, None, None, None, text) for n in (5, 6)]  # one statement, of unknown delivery
    empty = (7, 10, "empty.csv", *JAN, dt.datetime(2024, 2, 2), "sftp", None)
    for batch in ([EXPORTS[0], EXPORTS[0], unknown[1], empty], [unknown[0]], [EXPORTS[2]]):
        incremental.merge_deliveries(spark, exports_frame(spark, batch), table)
    assert _rows(incremental.read_merged_transactions(spark, table)) == [
        (1, 2, "rent"), (1, 2, "rent"), (1, 3, "pay"), (1, 3, "pay"), (3, 2, "rent"), (6, 2, "rent"),
    ]


def test_stream_totals_restart_without_double_counting(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))
    exports = exports_frame(spark, EXPORTS)
    exports.where(F.col("export_id") <= 2).coalesce(1).write.parquet(landing, mode="append")
    streams.start_type_totals(spark, landing, target, checkpoint).awaitTermination()
    # Restart from the saved progress with one more file landed.
    exports.where(F.col("export_id") > 2).coalesce(1).write.parquet(landing, mode="append")
    streams.start_type_totals(spark, landing, target, checkpoint).awaitTermination()
    streams.start_type_totals(spark, landing, target, checkpoint).awaitTermination()
    schema = "transaction_type string, transactions bigint, total_received double, total_paid double"
    got = {r.transaction_type: (r.transactions, r.total_paid) for r in
           streams.read_latest(spark, f"{target}/changes", schema, ["transaction_type"]).collect()}
    assert got == {"rent": (3, 1500.0), "pay": (1, 0.0), "fix": (1, 5.0), "misc": (1, 0.0)}


def test_first_seen_reports_raise_each_transaction_once(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))
    exports = exports_frame(spark, EXPORTS)
    exports.where(F.col("export_id") == 1).coalesce(1).write.parquet(landing, mode="append")
    streams.start_first_seen(spark, landing, target, checkpoint).awaitTermination()
    # The re-delivery repeats "rent" on 01/01/24; only "fix" and February are new.
    exports.where(F.col("export_id").isin(2, 3)).coalesce(1).write.parquet(landing, mode="append")
    streams.start_first_seen(spark, landing, target, checkpoint).awaitTermination()
    # Everything is delivered again: nothing is new.
    exports.coalesce(1).write.parquet(landing, mode="append")
    streams.start_first_seen(spark, landing, target, checkpoint).awaitTermination()
    schema = (
        "account_id bigint, date string, transaction_type string, amount_received double, amount_paid double, "
        "reference string, first_export_id bigint, first_line_no int, first_delivered_at timestamp"
    )
    reported = sorted(
        (r.date, r.transaction_type, r.first_export_id)
        for r in streams.read_batches(spark, f"{target}/reports", schema).collect()
    )
    assert reported == [("01/01/24", "rent", 1), ("01/02/24", "rent", 3), ("02/01/24", "pay", 1), ("03/01/24", "fix", 2)]
