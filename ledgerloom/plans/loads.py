"""Loads that write the transactions table and its quarantine.

Every load parses each file once: transactions and quarantined lines leave in
the same write, in folders of their own.
Tables are written with Spark's committers into a new version folder per
run: a job that fails leaves no committed version, and a rerun's committed
version replaces the previous one for readers without appending to it or
deleting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    file_lines,
    header_position,
    is_accepted_fields,
    is_accepted_line,
    month_text,
    quoted_line_fields,
)
from ledgerloom.operators.statements import (
    accepted_data_line_count,
    data_line_count,
    data_lines,
    first_rejected_line,
    is_data_line,
    parse_accepted,
    scan_lines,
)
from ledgerloom.plans.common import QUARANTINE_COLUMNS, TRANSACTION_COLUMNS, lines_of, materialize
from ledgerloom.plans.parsing import file_status
from ledgerloom.sources.storage import new_version, table_path
from ledgerloom.sources.tables import statement_exports

TRANSACTIONS_SCHEMA = (
    "export_id bigint, line_no int, account_id bigint, date string, transaction_type string, "
    "amount_received double, amount_paid double"
)
QUARANTINE_SCHEMA = "export_id bigint, line_no int, account_id bigint, line string"
ACCEPTED, REJECTED = "accepted", "rejected"


def rows_by_status(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows for one write: accepted lines with their values, rejected ones with their text."""
    values = [c for c in [*TRANSACTION_COLUMNS, *(extra or [])] if c not in QUARANTINE_COLUMNS]
    return parsed.select(
        "export_id",
        "line_no",
        "account_id",
        *[F.when(F.col("status") == ACCEPTED, F.col(c)).alias(c) for c in values],
        F.when(F.col("status") == REJECTED, F.col("line")).alias("line"),
        "status",
    )


def write_transactions(
    spark: SparkSession,
    exports: DataFrame,
    name: str,
    quoted: bool = False,
    extra: dict[str, Column] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Parse exports and write a new version of the named table; returns its folder.

    One write holds both the transactions (``status=accepted``) and the lines
    too short to be one (``status=rejected``). With ``quoted`` the lines are cut
    by standard CSV quoting instead of at every comma. ``extra`` adds derived
    columns; ``partition_by`` lays the transactions out in one folder per value.
    """
    partition_by = partition_by or []
    data = data_lines(lines_of(exports))
    fields, accepted = None, is_accepted_line(F.col("line"))
    if quoted:
        data = data.withColumn("_fields", quoted_line_fields(F.col("line")))
        fields, accepted = F.col("_fields"), is_accepted_fields(F.col("_fields"))
    data = data.withColumn("status", F.when(accepted, ACCEPTED).otherwise(REJECTED))
    parsed = parse_accepted(data, fields).withColumns(extra or {})
    rows = rows_by_status(parsed, list(extra or {}))
    if partition_by:
        # Ranges are found in a first pass over the rows, so these are saved once.
        # File and line split a busy account's month over many tasks; sorting by
        # account lets readers skip row groups of other accounts.
        order = ["status", *partition_by, "account_id", "export_id", "line_no"]
        rows = materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    target = new_version(table_path(spark, name))
    rows.write.mode("errorifexists").partitionBy("status", *partition_by).parquet(target)
    return target


def read_transactions(spark: SparkSession, version: str, extra: str = "") -> DataFrame:
    """The transactions of a written version; ``extra`` names further columns as ``, name type``."""
    rows = spark.read.schema(f"{TRANSACTIONS_SCHEMA}{extra}, status string").parquet(version)
    return rows.where(F.col("status") == ACCEPTED).drop("status")


def read_quarantine(spark: SparkSession, version: str) -> DataFrame:
    """The lines of a written version that were too short to be a transaction."""
    rows = spark.read.schema(f"{QUARANTINE_SCHEMA}, status string").parquet(version)
    return rows.where(F.col("status") == REJECTED).drop("status")


def statement_ingest_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all transactions with file and line to a table; short lines to quarantine."""
    return read_transactions(spark, write_transactions(spark, statement_exports(spark, tables_dir), "transactions"))


def statement_ingest_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like the transactions table, but reading quoted fields by standard CSV rules."""
    exports = statement_exports(spark, tables_dir)
    return read_transactions(spark, write_transactions(spark, exports, "transactions_quoted", quoted=True))


def statement_ingest_partitioned_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write transactions laid out in one folder per transaction month."""
    target = write_transactions(
        spark,
        statement_exports(spark, tables_dir),
        "transactions_by_month",
        extra={"month": month_text(F.col("day"))},
        partition_by=["month"],
    )
    return read_transactions(spark, target, ", month string").select(
        "export_id",
        "line_no",
        "account_id",
        "month",
        "date",
        "transaction_type",
        "amount_received",
        "amount_paid",
    )


def statement_ingest_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load files whole or not at all: a file with any too-short line yields nothing.

    The first bad line of each file is found on the file's own line array, so
    deciding which files to reject needs no shuffle. A rejected file leaves that
    one line, which ``read_quarantine`` gives back.
    """
    exports = statement_exports(spark, tables_dir).withColumn(
        "first_bad_line_no", first_rejected_line(file_lines(F.col("content")), header_position(F.col("content")))
    )
    lines = data_lines(scan_lines(exports, carry=["account_id", "first_bad_line_no"]))
    first_bad = F.col("line_no") == F.col("first_bad_line_no")
    lines = lines.where((F.col("first_bad_line_no") == 0) | first_bad)
    rows = rows_by_status(parse_accepted(lines.withColumn("status", F.when(first_bad, REJECTED).otherwise(ACCEPTED))))
    target = new_version(table_path(spark, "transactions_whole_files"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(target)
    return read_transactions(spark, target).drop("account_id")


def statement_ingest_checked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files that pass validation, and list each of the others in one row.

    Good lines of a rejected file are not loaded. The status is found on the
    file's own row, so nothing is shuffled, and only files that pass are cut
    into lines. The table holds the loaded transactions and the files held back
    in folders of their own.
    """
    content, ok = F.col("content"), F.col("status") == "ok"
    counted = statement_exports(spark, tables_dir).select(
        "export_id",
        "account_id",
        "content",
        data_line_count(content).alias("_data"),
        accepted_data_line_count(content).alias("_accepted"),
    )
    checked = counted.withColumn("status", file_status(F.col("_data"), F.col("_accepted"))).withColumn("content", F.when(ok, content))
    lines = scan_lines(checked, carry=["account_id", "status"], keep_empty=True)
    kept = lines.where(~ok | is_data_line(F.col("line_no"), F.col("line"), F.col("header_line_no")))
    values = [c for c in TRANSACTION_COLUMNS if c not in ("export_id", "line_no", "account_id")]
    rows = parse_accepted(kept).select(
        "export_id", "line_no", "account_id", *[F.when(ok, F.col(c)).alias(c) for c in values], "status"
    )
    target = new_version(table_path(spark, "transactions_checked_files"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(target)
    return spark.read.schema(f"{TRANSACTIONS_SCHEMA}, status string").parquet(target)
