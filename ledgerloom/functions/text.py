"""Column expressions for statement text: lines, padding, fields and numbers.

Every function here builds a JVM-side Spark expression, so the parsing of a
statement file stays inside whole-stage code generation and never crosses
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from the ends of a field: U+0000 to U+0020, which
# covers space, tab and the other ASCII control characters. No-break space,
# direction marks and other Unicode white space are kept.
PADDING_CHARS = "".join(chr(code) for code in range(0x21))

# Line ends inside a statement file: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# The byte-order mark some banks put at the start of a file.
BOM = "\ufeff"

# A number as statement amounts are read: optional sign, then NaN, Infinity,
# a decimal with at most one point and at least one digit, an optional
# exponent and an optional d/D/f/F suffix, or a hexadecimal float with a
# binary exponent. Anything else reads as 0.0.
NUMBER_PATTERN = (
    r"^[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?)\z"
)

# A line is long enough to be a transaction when, split at every comma, some
# field at position 2 or later is non-empty: two commas, then any non-comma.
ACCEPTED_LINE_PATTERN = r"^[^,]*,[^,]*,,*[^,]"

# A statement date: dd/MM/yy or dd/MM/yyyy.
DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}|[0-9]{4})\z"


def strip_padding(col: Column) -> Column:
    """Remove U+0000-U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(PADDING_CHARS))


def is_blank(col: Column) -> Column:
    """True when a line holds only U+0000-U+0020 characters, or nothing.

    Most lines start with a character above U+0020 (UTF-8 order is code-point
    order), which settles them without trimming a copy of the line.
    """
    starts_visible = F.substring(col, 1, 1) > F.lit(" ")
    return ~starts_visible & (strip_padding(col) == F.lit(""))


def unified_text(content: Column) -> Column:
    """A file's text without its leading byte-order mark, with every line end as LF.

    Only literal comparisons and replacements are used, so the cost is a few
    linear passes over the text.
    """
    text = F.coalesce(content, F.lit(""))
    no_bom = F.when(F.startswith(text, F.lit(BOM)), text.substr(F.lit(2), F.length(text))).otherwise(text)
    return F.replace(F.replace(no_bom, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def _body(unified: Column) -> Column:
    """The unified text without one final line end, which adds no line."""
    return F.when(F.endswith(unified, F.lit("\n")), unified.substr(F.lit(1), F.length(unified) - 1)).otherwise(
        unified
    )


def file_lines(content: Column) -> Column:
    """Cut a file's text into its lines.

    Lines end at LF, CR or CR LF. A line end at the very end of the text adds
    no further line, empty text has no lines, and a leading byte-order mark is
    removed from line 1.
    """
    text = F.coalesce(content, F.lit(""))
    lines = F.split(_body(unified_text(content)), "\n", -1)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(lines)


# Leading blank lines of a unified text: padding characters other than LF,
# each run closed by an LF. Possessive quantifiers keep the match linear.
_LEADING_BLANK_LINES = r"^(?:[\x00-\x09\x0B-\x20]*+\n)*+"


def header_position(content: Column) -> Column:
    """1-based number of a file's first non-blank line, 0 when it has none.

    Only the leading blank lines are read: their line ends are counted.
    """
    unified = unified_text(content)
    leading = F.regexp_extract(unified, _LEADING_BLANK_LINES, 0)
    blanks = F.length(leading) - F.length(F.replace(leading, F.lit("\n"), F.lit("")))
    return F.when(is_blank(unified), F.lit(0)).otherwise(blanks + 1).cast("int")


def blank_line_count(content: Column) -> Column:
    """Number of blank lines in a file.

    Non-blank lines are counted (each match holds a character above U+0020)
    and taken from the number of lines, since a count of empty matches would
    miss an empty last line.
    """
    body = _body(unified_text(content))
    non_blank = F.regexp_count(body, F.lit(r"(?dm)^[\x00-\x09\x0B-\x20]*+[^\x00-\x20]"))
    return (F.size(file_lines(content)) - non_blank).cast("int")


def accepted_line_count(content: Column) -> Column:
    """Number of lines in a file long enough to be a transaction (header included)."""
    body = _body(unified_text(content))
    return F.regexp_count(body, F.lit(r"(?dm)^[^,\n]*,[^,\n]*,,*[^,\n]")).cast("int")


def line_count(content: Column) -> Column:
    """Number of lines in a file."""
    return F.size(file_lines(content)).cast("int")


def line_fields(line: Column) -> Column:
    """Split a line at every comma; quotes have no meaning and empties are kept."""
    return F.split(line, ",", -1)


def is_accepted_line(line: Column) -> Column:
    """True when some field from position 2 on is non-empty before trimming."""
    return line.rlike(ACCEPTED_LINE_PATTERN)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position of a field array, or null when the line is shorter."""
    return F.get(fields, position)


def trimmed_field(fields: Column, position: int) -> Column:
    """Field at a position of a field array with its padding removed; '' when absent."""
    return strip_padding(F.coalesce(field(fields, position), F.lit("")))


def line_field(line: Column, position: int) -> Column:
    """Field at a 0-based position of a line cut at every comma; '' when absent.

    ``split_part`` cuts the UTF-8 bytes at a literal comma, with no regular
    expression and no conversion of the line to a Java string.
    """
    if position == 0:
        # The first field ends at the first comma; nothing past it is read.
        return F.substring_index(line, ",", 1)
    return F.split_part(line, F.lit(","), F.lit(position + 1))


def trimmed_line_field(line: Column, position: int) -> Column:
    """Field at a position of a line, padding removed; '' when absent."""
    return strip_padding(line_field(line, position))


def is_number(token: Column) -> Column:
    """True when a trimmed token is a number by the amount grammar."""
    return (token != F.lit("")) & F.coalesce(token.rlike(NUMBER_PATTERN), F.lit(False))


def number_or_null(token: Column) -> Column:
    """A trimmed token read as a double, or null when it is not a number.

    Spark's cast accepts lower-case 'nan' and 'inf', so the grammar check comes
    first; values that pass it are cast exactly as Java parses doubles.
    """
    return F.when(is_number(token), token.try_cast("double"))


def amount(token: Column) -> Column:
    """A trimmed token read as an amount: the number, else 0.0. Never null."""
    return F.coalesce(number_or_null(token), F.lit(0.0))


def statement_day(date_text: Column) -> Column:
    """The calendar day of a trimmed statement date, or null.

    The text must be dd/MM/yy or dd/MM/yyyy and name a real date; two-digit
    years are read as 20yy.
    """
    # One pattern check picks the layout; strict date parsing rejects dates
    # that do not exist, and reads two-digit years as 20yy.
    shaped = F.coalesce(date_text.rlike(DATE_PATTERN), F.lit(False)) & ~F.endswith(date_text, F.lit("/0000"))
    parsed = F.when(F.length(date_text) == 8, F.try_to_date(date_text, "dd/MM/yy")).otherwise(
        F.try_to_date(date_text, "dd/MM/yyyy")
    )
    return F.when(shaped, parsed)


def month_text(day: Column) -> Column:
    """A day as 'yyyy-MM', null stays null."""
    return F.date_format(day, "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# One field of a line read by standard CSV quoting, after a leading comma: a
# quoted field closed by a quote that is not doubled (then any text up to the
# next comma), a quoted field left open to the end of the line, or a plain
# field. The possessive repetition stops a doubled quote from closing a field.
QUOTED_FIELD_PATTERN = r',("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+\z|[^,]*)'
CLOSED_QUOTED_PATTERN = r'(?s)^"((?:[^"]|"")*+)"(.*)\z'


def quoted_line_fields(line: Column) -> Column:
    """Split a line into fields by standard CSV quoting; fields never span lines.

    A field starting with a double quote runs to the next quote that is not
    doubled; doubled quotes inside stand for one quote and commas inside do not
    cut. The enclosing quotes are removed and text after the closing quote up
    to the next comma is kept. An unclosed quoted field runs to the end of the
    line without its opening quote. Quotes inside unquoted fields are ordinary.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD_PATTERN), 1)

    def unquote(token: Column) -> Column:
        closed_body = F.regexp_extract(token, CLOSED_QUOTED_PATTERN, 1)
        closed_tail = F.regexp_extract(token, CLOSED_QUOTED_PATTERN, 2)
        is_closed = token.rlike(CLOSED_QUOTED_PATTERN)
        open_body = F.substring(token, 2, 1 << 30)
        body = F.when(is_closed, closed_body).otherwise(open_body)
        unescaped = F.replace(body, F.lit('""'), F.lit('"'))
        return F.when(
            F.startswith(token, F.lit('"')),
            F.when(is_closed, F.concat(unescaped, closed_tail)).otherwise(unescaped),
        ).otherwise(token)

    return F.transform(tokens, unquote)


def is_accepted_fields(fields: Column) -> Column:
    """True when some field from position 2 on is non-empty before trimming."""
    return F.exists(F.slice(fields, 3, 1 << 30), lambda f: F.length(f) > 0)
