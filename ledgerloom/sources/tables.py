"""Readers for the account-management tables stored as Parquet.

Each table lives at ``<tables_dir>/<name>.parquet``. The readers only declare
the scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_TASKS = "spark.ledgerloom.exportTasks"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def statement_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files as delivered: one row per file with its whole text.

    The scan has a task for each split of the Parquet files. Where a small
    table has too few splits to use all cores, the session setting
    ``spark.ledgerloom.exportTasks`` names a number of tasks to spread the
    files over; that costs a shuffle of the text.
    """
    exports = read_table(spark, tables_dir, "statement_exports")
    tasks = spark.conf.get(EXPORT_TASKS, None)
    return exports.repartition(int(tasks), "export_id") if tasks else exports


def bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered bank accounts."""
    return read_table(spark, tables_dir, "bank_accounts")


def banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The banks, a small fixed table."""
    return read_table(spark, tables_dir, "banks")
