"""Reusable column expressions for statement text."""

from ledgerloom.functions.text import (
    amount,
    file_lines,
    header_position,
    is_accepted_line,
    is_blank,
    is_number,
    line_fields,
    month_text,
    number_or_null,
    statement_day,
    strip_padding,
    trimmed_field,
    utc_date,
)

__all__ = [
    "amount",
    "file_lines",
    "header_position",
    "is_accepted_line",
    "is_blank",
    "is_number",
    "line_fields",
    "month_text",
    "number_or_null",
    "statement_day",
    "strip_padding",
    "trimmed_field",
    "utc_date",
]
