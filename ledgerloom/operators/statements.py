"""The statement load, stage by stage, as DataFrame -> DataFrame operators.

A statement file is one row holding its whole text. Each stage below is a
narrow transformation: the text is cut into lines with a generator, and the
file-level facts a line needs (which line is the header) are computed on the
file's line array before the lines are exploded. No stage shuffles, so a
file's lines stay in the task that read the file.

Stages, in load order:

* ``scan_lines``      one row per line with its 1-based number
* ``data_lines``      drop blank lines and each file's first non-blank line
* ``split_fields``    seven positional fields cut at every comma
* ``rejected_lines``  data lines too short to be a transaction
* ``accepted_lines``  the other data lines
* ``parse_accepted``  trimmed text fields and amounts of accepted lines
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    accepted_line_count,
    amount,
    blank_line_count,
    file_lines,
    header_position,
    is_accepted_line,
    is_blank,
    line_field,
    number_or_null,
    statement_day,
    trimmed_field,
    trimmed_line_field,
)

RAW_FIELDS = [f"c{i}" for i in range(7)]


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def scan_lines(
    files: DataFrame,
    key: Sequence[str] | str = "export_id",
    content: str = "content",
    carry: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """One row per line of every file: key, carry, line_no, line, header_line_no.

    ``header_line_no`` is the number of the file's first non-blank line (0 when
    the file has none); it is computed on the file's line array, so finding
    each file's header needs no window and no shuffle. With ``keep_empty`` a
    file without lines gives one row with a null line_no and line.
    """
    keep = _names(key) + list(carry)
    with_lines = files.select(
        *keep,
        header_position(F.col(content)).alias("header_line_no"),
        file_lines(F.col(content)).alias("_lines"),
    )
    # The outer form keeps the optimizer from inferring a non-empty filter on
    # the line array, which it would evaluate a second time below the generator.
    exploded = with_lines.select(
        *keep, "header_line_no", F.posexplode_outer("_lines").alias("_pos", "line")
    )
    if not keep_empty:
        exploded = exploded.where(F.col("_pos").isNotNull())
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        "header_line_no",
    )


def is_data_line(line_no: Column, line: Column, header_line_no: Column) -> Column:
    """A line that is neither blank nor its file's header."""
    return ~is_blank(line) & (line_no != header_line_no)


def data_lines(scanned: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, whatever the header says."""
    return scanned.where(is_data_line(F.col("line_no"), F.col("line"), F.col("header_line_no")))


def split_fields(data: DataFrame) -> DataFrame:
    """Add c0 to c6, the untrimmed fields cut at every comma; empty or absent is null."""
    line = F.col("line")
    return data.withColumns({name: F.nullif(line_field(line, i), F.lit("")) for i, name in enumerate(RAW_FIELDS)})


def rejected_lines(data: DataFrame) -> DataFrame:
    """Data lines too short to be a transaction."""
    return data.where(~is_accepted_line(F.col("line")))


def accepted_lines(data: DataFrame) -> DataFrame:
    """Data lines long enough to be a transaction."""
    return data.where(is_accepted_line(F.col("line")))


def fail_on_rejected(data: DataFrame, file_label: Column) -> DataFrame:
    """Keep data lines, failing the action at the first line too short to load.

    The check is a filter, so the optimizer cannot prune it away; the error
    names the file and line so the delivery can be traced.
    """
    message = F.concat(
        F.lit("statement line too short to be a transaction in file "),
        F.coalesce(file_label.cast("string"), F.lit("<unknown>")),
        F.lit(" at line "),
        F.col("line_no").cast("string"),
    )
    return data.where(F.when(is_accepted_line(F.col("line")), F.lit(True)).otherwise(F.raise_error(message)))


def parse_accepted(accepted: DataFrame, fields_of: Column | None = None) -> DataFrame:
    """Add the typed values of accepted lines.

    Adds date and transaction_type (trimmed fields 0 and 2, '' when absent),
    amount_received and amount_paid (trimmed fields 3 and 4 as numbers, else
    0.0), reference (trimmed field 6), balance (trimmed field 5 when it is a
    number, else null) and day (the calendar day of date, or null). Columns a
    query does not use are pruned by the optimizer.
    """
    if fields_of is not None:
        with_parts = accepted.withColumn("_fields", fields_of)

        def text(i: int) -> Column:
            return trimmed_field(F.col("_fields"), i)

    else:
        with_parts = accepted

        def text(i: int) -> Column:
            return trimmed_line_field(F.col("line"), i)

    typed = with_parts.withColumns(
        {
            "date": text(0),
            "transaction_type": text(2),
            "amount_received": amount(text(3)),
            "amount_paid": amount(text(4)),
            "balance": number_or_null(text(5)),
            "reference": text(6),
        }
    ).drop("_fields")
    return typed.withColumn("day", statement_day(F.col("date")))


def trim_text_fields(accepted: DataFrame) -> DataFrame:
    """Add date and transaction_type, fields 0 and 2 with padding removed."""
    line = F.col("line")
    return accepted.withColumns({"date": trimmed_line_field(line, 0), "transaction_type": trimmed_line_field(line, 2)})


def coerce_amounts(accepted: DataFrame) -> DataFrame:
    """Add amount_received and amount_paid from fields 3 and 4; never null."""
    line = F.col("line")
    return accepted.withColumns(
        {"amount_received": amount(trimmed_line_field(line, 3)), "amount_paid": amount(trimmed_line_field(line, 4))}
    )


def _short_line_flags(lines: Column) -> Column:
    """Per line: non-blank and too short to be a transaction."""
    return F.transform(lines, lambda line: ~is_blank(line) & ~is_accepted_line(line))


def first_rejected_line(lines: Column, header_line_no: Column) -> Column:
    """Number of a file's first data line too short to load, 0 when there is none.

    Lines before the header are blank, so only lines after it are searched.
    No per-line lambda refers to the header position: a lambda that did would
    have the position recomputed for every line.
    """
    after_header = F.slice(_short_line_flags(lines), header_line_no + 1, F.greatest(F.size(lines), F.lit(1)))
    found = F.array_position(after_header, F.lit(True)).cast("int")
    return F.when(found > 0, found + header_line_no).otherwise(F.lit(0))


def data_line_count(content: Column) -> Column:
    """Non-blank lines of a file other than its header."""
    non_blank = F.size(file_lines(content)) - blank_line_count(content)
    return (non_blank - F.when(header_position(content) > 0, 1).otherwise(0)).cast("int")


def accepted_data_line_count(content: Column) -> Column:
    """Data lines of a file long enough to be a transaction.

    An accepted line always holds a comma, so it is never blank; the header is
    subtracted when it would itself be accepted.
    """
    header = F.get(file_lines(content), header_position(content) - 1)
    header_accepted = F.coalesce(is_accepted_line(header), F.lit(False))
    return (accepted_line_count(content) - F.when(header_accepted, 1).otherwise(0)).cast("int")
