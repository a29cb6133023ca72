"""Amounts that a statement lost, worked out from the balances reported around them.

A missing or badly written amount loads as zero. Where the bank prints a balance
before and after such a line, the amount follows from the two, as long as it is
the only one missing between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    file_lines,
    header_position,
    is_accepted_fields,
    number_or_null,
    quoted_line_fields,
    strip_padding,
    trimmed_field,
)
from ledgerloom.operators.statements import data_lines, parse_accepted, scan_lines
from ledgerloom.plans.loads import ACCEPTED, REJECTED, read_transactions, rows_by_status
from ledgerloom.sources.storage import new_version, table_path
from ledgerloom.sources.tables import statement_exports


def _finite_or_null(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def recovered_amounts(lines: DataFrame) -> DataFrame:
    """Fill in lost amounts: adds ``amount_source`` (``read``, ``recovered`` or ``unknown``).

    ``lines`` has file, line_no, balance (null where none is printed),
    amount_received, amount_paid and ``lost``. A line with a balance closes a
    stretch of lines, which reaches back to the balance before. A lost amount is
    recovered when it is the only one in a closed stretch that follows another
    balance; otherwise the line keeps the amounts it has. The largest piece of
    work is one file.
    """
    before = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    stretch = Window.partitionBy("file", "_stretch")
    net = F.when(~F.col("lost"), F.col("amount_received") - F.col("amount_paid"))
    marked = lines.withColumns(
        {"_stretch": F.count("balance").over(before), "_opening": F.last("balance", ignorenulls=True).over(before)}
    ).withColumns(
        {
            "_closing": F.max("balance").over(stretch),
            "_others": F.coalesce(F.sum(net).over(stretch), F.lit(0.0)),
            "_lost": F.count_if("lost").over(stretch),
        }
    )
    missing = F.round(F.col("_closing") - F.col("_opening") - F.col("_others"), 2)
    found = marked.withColumn("_missing", F.when(F.col("lost") & (F.col("_lost") == 1), missing))
    missing, zero = F.col("_missing"), F.lit(0.0)
    source = F.when(~F.col("lost"), "read").when(missing.isNull(), "unknown").otherwise("recovered")
    return found.withColumns(
        {
            "amount_received": F.when(missing.isNull(), F.col("amount_received")).when(missing > 0, missing).otherwise(zero),
            "amount_paid": F.when(missing.isNull(), F.col("amount_paid")).when(missing < 0, -missing).otherwise(zero),
            "amount_source": source,
        }
    ).drop("_stretch", "_opening", "_closing", "_others", "_lost", "_missing")


def statement_ingest_amounts_recovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all transactions with lost amounts recovered; short lines go to quarantine.

    Fields follow standard CSV quoting, and lines that repeat their file's
    header are left out. An export that is there twice is read twice.
    """
    content = F.col("content")
    header = strip_padding(F.get(file_lines(content), header_position(content) - 1))
    exports = statement_exports(spark, tables_dir).withColumns({"header": header, "file": F.monotonically_increasing_id()})
    data = data_lines(scan_lines(exports, carry=["account_id", "header", "file"]))
    data = data.where(strip_padding(F.col("line")) != F.col("header")).withColumn("_cut", quoted_line_fields(F.col("line")))
    data = data.withColumn("status", F.when(is_accepted_fields(F.col("_cut")), ACCEPTED).otherwise(REJECTED))

    def unreadable(token: Column) -> Column:
        return (token != "") & _finite_or_null(number_or_null(token)).isNull()

    received, paid = trimmed_field(F.col("_cut"), 3), trimmed_field(F.col("_cut"), 4)
    lost = ((received == "") & (paid == "")) | unreadable(received) | unreadable(paid)
    lines = parse_accepted(data, F.col("_cut")).withColumns(
        # A line too short to be a transaction has no amount to lose.
        {"lost": lost & (F.col("status") == ACCEPTED), "balance": _finite_or_null(F.col("balance"))}
    )
    target = new_version(table_path(spark, "transactions_recovered"))
    rows = rows_by_status(recovered_amounts(lines), ["amount_source"])
    rows.write.mode("errorifexists").partitionBy("status").parquet(target)
    return read_transactions(spark, target, ", amount_source string")
