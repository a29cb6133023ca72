"""Queries over the statement load itself: its stages, checks and audits.

Each function takes a session and the folder of Parquet tables and returns
a DataFrame. None of them shuffles: all per-file facts are computed on the
file's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    BOM,
    blank_line_count,
    file_lines,
    header_position,
    is_accepted_line,
    is_blank,
    is_number,
    line_fields,
    number_or_null,
    statement_day,
    strip_padding,
    trimmed_field,
)
from ledgerloom.operators.statements import (
    RAW_FIELDS,
    accepted_data_line_count,
    accepted_lines,
    coerce_amounts,
    data_line_count,
    data_lines,
    fail_on_rejected,
    parse_accepted,
    rejected_lines,
    scan_lines,
    split_fields,
    trim_text_fields,
)
from ledgerloom.plans.common import export_lines, transactions
from ledgerloom.sources.tables import statement_exports


def statement_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every statement file, with its file and 1-based line number."""
    return export_lines(spark, tables_dir).select("export_id", "line_no", "line")


def statement_skip_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after dropping blank lines and each file's header."""
    return data_lines(export_lines(spark, tables_dir)).select("export_id", "line_no", "line")


def statement_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines cut into seven raw fields at every comma, quotes meaning nothing."""
    return split_fields(data_lines(export_lines(spark, tables_dir))).select("export_id", "line_no", *RAW_FIELDS)


def statement_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines too short to be a transaction."""
    return rejected_lines(data_lines(export_lines(spark, tables_dir))).select("export_id", "line_no", "line")


def statement_trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed date and transaction type of every accepted line."""
    accepted = accepted_lines(data_lines(export_lines(spark, tables_dir)))
    return trim_text_fields(accepted).select("export_id", "line_no", "date", "transaction_type")


def statement_coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit and debit of every accepted line as numbers; malformed reads as 0.0."""
    accepted = accepted_lines(data_lines(export_lines(spark, tables_dir)))
    return coerce_amounts(accepted).select("export_id", "line_no", "amount_received", "amount_paid")


def statement_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four output fields of every accepted line, keyed by file and line."""
    return transactions(spark, tables_dir).select(
        "export_id", "line_no", "date", "transaction_type", "amount_received", "amount_paid"
    )


def ingest_statements(files: DataFrame, file_label: str = "file_name") -> DataFrame:
    """Load statement files into typed transactions, failing on a too-short line.

    ``files`` holds one row per file with ``export_id``, ``content`` and the
    label column that names a file in the error.
    """
    carry = [file_label] if file_label != "export_id" else []
    lines = scan_lines(files, key="export_id", carry=carry)
    checked = fail_on_rejected(data_lines(lines), F.col(file_label))
    return parse_accepted(checked).select("date", "transaction_type", "amount_received", "amount_paid")


def statement_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statement files as one typed table of transactions.

    The run fails, naming the file and line, when any data line is too short
    to be a transaction.
    """
    return ingest_statements(statement_exports(spark, tables_dir).select("export_id", "file_name", "content"))


def _file_facts(exports: DataFrame) -> DataFrame:
    """Per export: its lines and the number of its header line."""
    with_lines = exports.withColumn("_lines", file_lines(F.col("content")))
    return with_lines.withColumn("_header", header_position(F.col("content")))


def file_status(data: Column, accepted: Column) -> Column:
    """Whether a file with so many data and accepted lines can be loaded: 'ok', 'rejected' or 'empty'."""
    return F.when(data == 0, "empty").when(data > accepted, "rejected").otherwise("ok")


def statement_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line counts, rejected lines and text format, before loading."""
    exports = statement_exports(spark, tables_dir).select("export_id", "content")
    content = F.col("content")
    counted = exports.select(
        "export_id",
        "content",
        F.size(file_lines(content)).cast("int").alias("line_count"),
        blank_line_count(content).alias("blank_lines"),
        data_line_count(content).alias("data_lines"),
        accepted_data_line_count(content).alias("accepted_lines"),
        F.startswith(F.col("content"), F.lit(BOM)).alias("has_bom"),
        F.col("content").contains("\r\n").alias("has_crlf"),
        (F.endswith(content, F.lit("\n")) | F.endswith(content, F.lit("\r"))).alias("final_newline"),
    )
    return counted.drop("content").select(
        "export_id",
        "line_count",
        "blank_lines",
        "data_lines",
        "accepted_lines",
        (F.col("data_lines") - F.col("accepted_lines")).alias("rejected_lines"),
        "has_bom",
        "has_crlf",
        "final_newline",
        file_status(F.col("data_lines"), F.col("accepted_lines")).alias("status"),
    )


def _header_line(facts: DataFrame) -> Column:
    return F.when(F.col("_header") > 0, F.get(F.col("_lines"), F.col("_header") - 1))


def statement_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lines, with how many files and accounts use each."""
    exports = statement_exports(spark, tables_dir).select("account_id", "delivered_at", "content")
    facts = _file_facts(exports)
    headers = facts.select(
        "account_id", "delivered_at", strip_padding(_header_line(facts)).alias("header")
    ).where(F.col("header").isNotNull())
    grouped = headers.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return grouped.select(
        "header",
        (F.lit(1) + F.regexp_count(F.col("header"), F.lit(","))).cast("int").alias("fields"),
        "files",
        "accounts",
        "first_delivered_at",
        "last_delivered_at",
    )


def statement_headerless_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header line is really a transaction, silently dropped as header."""
    facts = _file_facts(statement_exports(spark, tables_dir).select("export_id", "content"))
    header = _header_line(facts)
    parts = line_fields(header)
    looks_like_transaction = (
        is_accepted_line(header)
        & statement_day(trimmed_field(parts, 0)).isNotNull()
        & (is_number(trimmed_field(parts, 3)) | is_number(trimmed_field(parts, 4)))
    )
    return facts.where(F.coalesce(looks_like_transaction, F.lit(False))).select(
        "export_id", header.alias("lost_line")
    )


def statement_repeated_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later lines of a file that repeat its header and load as zero transactions."""
    facts = _file_facts(statement_exports(spark, tables_dir).select("export_id", "content"))
    with_text = facts.withColumn("_header_text", strip_padding(_header_line(facts)))
    exploded = with_text.select(
        "export_id", "_header", "_header_text", F.posexplode("_lines").alias("_pos", "line")
    )
    line_no = (F.col("_pos") + 1).cast("int")
    return exploded.where(
        (F.col("_header") > 0)
        & (line_no > F.col("_header"))
        & ~is_blank(F.col("line"))
        & (strip_padding(F.col("line")) == F.col("_header_text"))
    ).select("export_id", line_no.alias("line_no"), "line")


def statement_amount_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount fields read as zero though not empty, or read as non-finite values."""
    accepted = accepted_lines(data_lines(export_lines(spark, tables_dir)))
    parts = line_fields(F.col("line"))
    tokens = accepted.select(
        "export_id",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit(3).alias("position"), trimmed_field(parts, 3).alias("token")),
                F.struct(F.lit(4).alias("position"), trimmed_field(parts, 4).alias("token")),
            )
        ).alias("t"),
    ).select("export_id", "line_no", "t.position", "t.token")
    value = number_or_null(F.col("token"))
    outcome = (
        F.when(value.isNull(), "malformed")
        .when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), "nonfinite")
    )
    return (
        tokens.where(F.col("token") != "")
        .withColumn("outcome", outcome)
        .where(F.col("outcome").isNotNull())
        .select("export_id", "line_no", F.col("position").cast("int"), "token", "outcome")
    )


def statement_quoted_comma_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines where a quoted comma cut a field and shifted the later ones."""
    accepted = accepted_lines(data_lines(export_lines(spark, tables_dir)))
    parts = F.slice(line_fields(F.col("line")), 1, 7)

    def broken_quote(f: Column) -> Column:
        text = strip_padding(f)
        quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
        return F.startswith(text, F.lit('"')) & (quotes % 2 == 1)

    positions = F.filter(
        F.transform(parts, lambda f, i: F.when(broken_quote(f), i)), lambda p: p.isNotNull()
    )
    flagged = accepted.withColumn("first_position", F.array_min(positions).cast("int"))
    return flagged.where(F.col("first_position").isNotNull()).select(
        "export_id", "line_no", "line", "first_position"
    )


def statement_date_order_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose transaction days go backwards, a sign of a merged or damaged export.

    Within a file, accepted lines with a calendar day are taken in line order;
    a line breaks the order when its day is earlier than the day of the
    previous such line. One row per file with at least one break: export_id,
    account_id, breaks (how many lines break the order) and first_break_line_no.
    The window is partitioned by file, so its size is bounded by the file.
    """
    rows = transactions(spark, tables_dir).where(F.col("day").isNotNull())
    in_file = Window.partitionBy("export_id").orderBy("line_no")
    flagged = rows.select(
        "export_id", "account_id", "line_no", (F.col("day") < F.lag("day").over(in_file)).alias("_break")
    ).where(F.col("_break"))
    return flagged.groupBy("export_id", "account_id").agg(
        F.count(F.lit(1)).alias("breaks"), F.min("line_no").alias("first_break_line_no")
    )
