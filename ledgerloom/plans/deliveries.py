"""Views of statement deliveries: channels, delays, copies and overlaps.

These read the exports table itself. File texts are compared by a SHA-256
digest and their length, so grouping by content shuffles 40 bytes per file
rather than the file's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import BOM, is_blank, month_text, utc_date
from ledgerloom.operators.quantiles import exact_quantiles, quantile_column
from ledgerloom.plans.common import materialize
from ledgerloom.plans.parsing import statement_file_validation
from ledgerloom.sources.tables import statement_exports

STATEMENT_KEY = ["account_id", "file_name", "period_from", "period_to"]


def content_digest(content: Column) -> Column:
    """A fingerprint of a file's exact text: SHA-256 of its UTF-8 bytes and its length."""
    return F.concat_ws(":", F.sha2(content, 256), F.length(content).cast("string"))


def _first(key: Column, order: Column) -> Column:
    return F.min_by(key, order)


def late_deliveries(spark: SparkSession, tables_dir: str, min_days_late: int = 30) -> DataFrame:
    """Statement files delivered at least ``min_days_late`` days after their period."""
    exports = statement_exports(spark, tables_dir).where(F.col("period_to").isNotNull())
    with_delay = exports.select(
        "export_id",
        "account_id",
        "period_to",
        "delivered_at",
        F.datediff(utc_date(F.col("delivered_at")), F.col("period_to")).cast("int").alias("days_late"),
    )
    return with_delay.where(F.col("days_late") >= min_days_late)


def delivery_channel_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC delivery month: files, empty files, text volume, accounts."""
    exports = statement_exports(spark, tables_dir).select("channel", "delivered_at", "account_id", "content")
    without_bom = F.regexp_replace(F.col("content"), "^" + BOM, "")
    rows = exports.select(
        "channel",
        month_text(utc_date(F.col("delivered_at"))).alias("month"),
        "account_id",
        is_blank(without_bom).alias("_empty"),
        F.length("content").alias("_chars"),
    )
    return rows.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_empty")).alias("empty_files"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("bigint").alias("total_chars"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_if(F.col("account_id").isNull()).alias("unknown_account_files"),
    )


def duplicate_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose whole text equals another delivered file's text."""
    exports = statement_exports(spark, tables_dir).where(~is_blank(F.col("content")))
    # Read twice below (grouped, then joined back): hashing each text once.
    keyed = materialize(
        exports.select("export_id", "account_id", "delivered_at", content_digest(F.col("content")).alias("_digest"))
    )
    groups = keyed.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        _first(F.col("export_id"), F.struct("delivered_at", "export_id")).alias("original_export_id"),
        (
            (F.count_distinct("account_id") == 1) & (F.count("account_id") == F.count(F.lit(1)))
        ).alias("same_account"),
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, "_digest", "inner").select(
        "export_id", "original_export_id", "copies", "same_account"
    )


def redelivered_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements delivered more than once, with delivery count and distinct texts."""
    exports = statement_exports(spark, tables_dir).select(
        *STATEMENT_KEY, "export_id", "delivered_at", content_digest(F.col("content")).alias("_digest")
    )
    order = F.struct("delivered_at", "export_id")
    grouped = exports.groupBy(*STATEMENT_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_digest").alias("distinct_contents"),
        F.min_by("export_id", order).alias("first_export_id"),
        F.max_by("export_id", order).alias("latest_export_id"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("latest_delivered_at"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def approx_delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: files, largest delay and the median and 95th percentile delay in days.

    Delays are whole days, so each channel has a bounded number of distinct
    delays; nearest-rank quantiles are then exact from counts per delay, with
    no channel's files gathered in one task.
    """
    exports = statement_exports(spark, tables_dir).where(F.col("period_to").isNotNull())
    delays = exports.select(
        "channel", F.datediff(utc_date(F.col("delivered_at")), F.col("period_to")).alias("delay_days")
    )
    found = exact_quantiles(delays, ["channel"], "delay_days", [0.5, 0.95])
    return found.select(
        "channel",
        F.col("_n").alias("files"),
        F.col("_max").cast("int").alias("max_delay"),
        F.col(quantile_column(0.5)).cast("int").alias("p50"),
        F.col(quantile_column(0.95)).cast("int").alias("p95"),
    )


def account_statement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: deliveries, file names, delivery span and line counts."""
    exports = statement_exports(spark, tables_dir).where(F.col("account_id").isNotNull())
    counts = statement_file_validation(spark, tables_dir).select(
        "export_id", "data_lines", "accepted_lines", "rejected_lines"
    )
    joined = exports.select("export_id", "account_id", "file_name", "delivered_at").join(
        counts, "export_id", "inner"
    )
    return joined.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("exports"),
        F.count_distinct("file_name").alias("file_names"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.sum("accepted_lines").cast("bigint").alias("accepted_lines"),
        F.sum("rejected_lines").cast("bigint").alias("rejected_lines"),
    )


def statement_period_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files whose period overlaps other statements of the same account.

    Overlaps are counted without pairing files: for a period [s, e], the files
    of the account that overlap it are all of them, less those ending before s,
    less those starting after e. Both counts come from running totals over the
    account's distinct period dates, a table bounded by the calendar. Copies of
    the same statement (same name and period) are then subtracted.
    """
    exports = (
        statement_exports(spark, tables_dir)
        .where(
            F.col("account_id").isNotNull()
            & F.col("period_from").isNotNull()
            & F.col("period_to").isNotNull()
            & (F.col("period_from") <= F.col("period_to"))
        )
        .select("export_id", *STATEMENT_KEY)
    )
    events = exports.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.col("period_from").alias("d"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(F.col("period_to").alias("d"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("e"),
    ).select("account_id", "e.d", "e.starts", "e.ends")
    per_date = events.groupBy("account_id", "d").agg(F.sum("starts").alias("s"), F.sum("ends").alias("n_end"))
    upto = Window.partitionBy("account_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("account_id")
    running = per_date.select(
        "account_id",
        "d",
        (F.sum("n_end").over(upto) - F.col("n_end")).alias("ends_before"),
        (F.sum("s").over(everything) - F.sum("s").over(upto)).alias("starts_after"),
        F.sum("s").over(everything).alias("total"),
    )
    ends_before = running.select("account_id", F.col("d").alias("period_from"), "ends_before", "total")
    starts_after = running.select("account_id", F.col("d").alias("period_to"), "starts_after")
    copies = exports.groupBy(*STATEMENT_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    counted = (
        exports.join(ends_before, ["account_id", "period_from"], "inner")
        .join(starts_after, ["account_id", "period_to"], "inner")
        .join(copies, STATEMENT_KEY, "inner")
    )
    overlapping = F.col("total") - F.col("ends_before") - F.col("starts_after") - F.col("_copies")
    return counted.select("export_id", "account_id", overlapping.cast("bigint").alias("overlapping")).where(
        F.col("overlapping") > 0
    )
