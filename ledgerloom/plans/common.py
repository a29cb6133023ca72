"""Shared building blocks: statement exports parsed into lines and transactions.

Every query that looks at transactions starts from ``transactions_of``: one
row per accepted line with the export's columns, the typed values and the
calendar day. The columns a query does not use are pruned by the optimizer,
so the shared definition costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.statements import accepted_lines, data_lines, parse_accepted, rejected_lines, scan_lines
from ledgerloom.sources.storage import shared_root
from ledgerloom.sources.tables import statement_exports

# Export columns carried onto every line; unused ones are pruned.
EXPORT_COLUMNS = ["account_id", "file_name", "delivered_at", "period_from", "period_to"]

# Columns of the transactions table.
TRANSACTION_COLUMNS = [
    "export_id",
    "line_no",
    "account_id",
    "date",
    "transaction_type",
    "amount_received",
    "amount_paid",
]

# Columns of the quarantine table of rejected lines.
QUARANTINE_COLUMNS = ["export_id", "line_no", "account_id", "line"]


def lines_of(exports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every line of every export, with the export's columns and those named in ``carry``."""
    known = [c for c in EXPORT_COLUMNS if c in exports.columns]
    return scan_lines(exports, key="export_id", carry=[*known, *carry])


def transactions_of(exports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Accepted lines of the exports with their typed values and day, and the columns named in ``carry``."""
    return parse_accepted(accepted_lines(data_lines(lines_of(exports, carry))))


def rejected_of(exports: DataFrame) -> DataFrame:
    """Data lines of the exports too short to be a transaction."""
    return rejected_lines(data_lines(lines_of(exports)))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_of(statement_exports(spark, tables_dir))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_of(statement_exports(spark, tables_dir))


def account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of exports tied to an account id."""
    return transactions(spark, tables_dir).where(F.col("account_id").isNotNull())


def dated_account_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with an account id and a calendar day."""
    return account_transactions(spark, tables_dir).where(F.col("day").isNotNull())


def materialize(df: DataFrame) -> DataFrame:
    """Save rows that several branches of a plan read to the shared checkpoint folder.

    Without it each branch would parse the statement text again; with it the
    text is parsed once and the lineage below stays short.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
