"""Incremental loads: append new exports, and keep one delivery per statement.

Both tables are plain Parquet folders written only through Spark's
committers, so a job that stops midway leaves nothing a reader will see.

``ingest_new_exports`` appends one batch folder per run. A run writes the
new transactions, their rejected lines and a done-marker per export in one
job, so the markers are committed exactly when the rows are. The next run
skips exports with a committed marker and takes everything else, including
the exports of a run that was stopped.

``merge_deliveries`` keeps the transactions table to the latest delivery of
each statement. The table is laid out by the month in which a statement begins,
and within it by a hash of the statement key. A merge writes a new version of only
the parts its batch touches, so a month's delivery leaves all other months alone. It chooses
per statement the delivery with the latest ``delivered_at`` (ties to the
larger export id) among the rows already there and the new ones. Readers take
each part's newest committed version; nothing is overwritten or deleted.
The choice is a maximum, so merging batches in any order gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_accepted_line
from ledgerloom.operators.statements import data_lines, parse_accepted
from ledgerloom.plans.common import QUARANTINE_COLUMNS, TRANSACTION_COLUMNS, lines_of, materialize, transactions_of
from ledgerloom.sources.storage import committed, new_version, saved, subfolders

TRANSACTIONS_SCHEMA = (
    "export_id bigint, line_no int, account_id bigint, date string, transaction_type string, "
    "amount_received double, amount_paid double"
)
STATEMENT_KEY = ["account_id", "file_name", "period_from", "period_to"]


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _batch_folders(spark: SparkSession, table: str) -> list[tuple[str, bool]]:
    """Batch folders of a table, each with whether its job committed."""
    fs, path, jvm = _fs(spark, table)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((status.getPath().toString(), committed))
    return sorted(found)


def _kind(spark: SparkSession, table: str, kind: str, schema: str) -> DataFrame:
    committed = [f"{p}/kind={kind}" for p, ok in _batch_folders(spark, table) if ok]
    existing = [p for p in committed if _fs(spark, p)[0].exists(_fs(spark, p)[1])]
    if not existing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*existing)


def ingest_new_exports(spark: SparkSession, exports: DataFrame, table: str) -> str:
    """Append the exports not yet committed to the incremental table; return the batch folder."""
    folders = _batch_folders(spark, table)
    done = _kind(spark, table, "done", "export_id bigint")
    # Which files are new is found from their ids alone, so old texts are not moved around.
    new = materialize(exports.select("export_id").join(done, "export_id", "left_anti"))
    lines = parse_accepted(data_lines(lines_of(exports.join(new, "export_id", "left_semi"))))
    accepted = is_accepted_line(F.col("line"))
    lines = lines.withColumn("kind", F.when(accepted, "transaction").otherwise("quarantine"))
    values = [c for c in TRANSACTION_COLUMNS if c not in QUARANTINE_COLUMNS]
    rows = lines.select(
        "export_id",
        "line_no",
        "account_id",
        *[F.when(F.col("kind") == "transaction", F.col(c)).alias(c) for c in values],
        F.when(F.col("kind") == "quarantine", F.col("line")).alias("line"),
        "kind",
    )
    batch = rows.unionByName(new.withColumn("kind", F.lit("done")), allowMissingColumns=True)
    number = len(folders) + 1
    target = f"{table.rstrip('/')}/batch={number:08d}"
    while _fs(spark, target)[0].exists(_fs(spark, target)[1]):
        number += 1
        target = f"{table.rstrip('/')}/batch={number:08d}"
    batch.write.mode("errorifexists").partitionBy("kind").parquet(target)
    return target


def read_incremental_transactions(spark: SparkSession, table: str) -> DataFrame:
    """The committed transactions of an incremental table."""
    return _kind(spark, table, "transaction", TRANSACTIONS_SCHEMA).select(*TRANSACTION_COLUMNS)


def read_incremental_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The committed rejected lines of an incremental table."""
    return _kind(spark, table, "quarantine", "export_id bigint, line_no int, account_id bigint, line string")


def _statement_id(df: DataFrame) -> DataFrame:
    key = F.to_json(F.struct(*STATEMENT_KEY))
    return df.withColumn("statement_id", key)


def _part(buckets: int) -> Column:
    """The part of the table that a statement belongs to; it follows from the statement's id alone."""
    month = F.substring(F.get_json_object("statement_id", "$.period_from"), 1, 7)
    return F.concat_ws("_", F.coalesce(month, F.lit("undated")), F.pmod(F.xxhash64("statement_id"), F.lit(buckets)))


def _latest_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Per part, the folder holding its newest committed version."""
    latest: dict[str, str] = {}
    for version in subfolders(spark, table, "v="):
        if not committed(spark, version):
            continue
        for folder in subfolders(spark, version, "part="):
            latest[folder.rsplit("part=", 1)[1]] = folder
    return latest


MERGED_SCHEMA = (
    "statement_id string, export_id bigint, line_no int, account_id bigint, date string, "
    "transaction_type string, amount_received double, amount_paid double, delivered_at timestamp, kind string"
)


def newest_rows(batch: DataFrame, existing: DataFrame | None, buckets: int) -> DataFrame:
    """The newest delivery of each statement in a batch of exports and rows merged before, with its transactions.

    Deliveries are compared without their texts, and only the texts of the chosen ones are parsed.
    """
    delivery = ["statement_id", "export_id", "delivered_at"]
    known = batch.select(*delivery)
    if existing is not None:
        known = known.unionByName(existing.where("kind = 'delivery'").select(*delivery))
    newest = known.groupBy("statement_id").agg(F.max(F.struct("delivered_at", "export_id")).alias("newest"))
    newest = newest.select("statement_id", "newest.*", _part(buckets).alias("part")).where("export_id is not null")
    # Once saved, their size is known, so where they are few Spark looks them up without moving texts and rows.
    newest = saved(newest, "deliveries")
    chosen = newest.select("statement_id", "export_id", "part")
    columns = ["part", "statement_id", *TRANSACTION_COLUMNS, "delivered_at"]
    arrived = batch.join(chosen, ["statement_id", "export_id"])
    rows = transactions_of(arrived, carry=["statement_id", "part"]).select(*columns)
    if existing is not None:
        merged = existing.where("kind = 'transaction'").join(chosen, ["statement_id", "export_id"])
        rows = rows.unionByName(merged.select(*columns))
    rows = rows.withColumn("kind", F.lit("transaction"))
    return rows.unionByName(newest.withColumn("kind", F.lit("delivery")), allowMissingColumns=True)


def merge_deliveries(spark: SparkSession, exports: DataFrame, table: str, buckets: int = 1) -> None:
    """Merge a batch of exports into the one-delivery-per-statement table.

    ``buckets`` is the number of parts that each month is split into, the same for
    every merge of a table. Choose it so that a part is quickly rewritten.
    """
    batch = _statement_id(exports.select("export_id", *STATEMENT_KEY, "delivered_at", "content"))
    # At most ``buckets`` short names for each month reach the driver.
    touched = [r.part for r in batch.select(_part(buckets).alias("part")).distinct().collect()]
    latest = _latest_parts(spark, table)
    folders = [latest[b] for b in touched if b in latest]
    existing = spark.read.schema(MERGED_SCHEMA).parquet(*folders) if folders else None
    kept = newest_rows(batch, existing, buckets)
    # Adaptive execution gathers small parts in a task and splits large ones over several.
    kept.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(new_version(table))


def read_merged_transactions(spark: SparkSession, table: str) -> DataFrame:
    """Transactions of the chosen delivery of every statement."""
    folders = list(_latest_parts(spark, table).values())
    if not folders:
        return spark.createDataFrame([], TRANSACTIONS_SCHEMA)
    rows = spark.read.schema(MERGED_SCHEMA).parquet(*folders)
    return rows.where(F.col("kind") == "transaction").select(*TRANSACTION_COLUMNS)
