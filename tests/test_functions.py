"""Column expressions for dates, numbers and file text, on hand-picked values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    amount,
    blank_line_count,
    file_lines,
    header_position,
    quoted_line_fields,
    statement_day,
)

DAYS = [
    ("05/03/21", dt.date(2021, 3, 5)),
    ("31/12/99", dt.date(2099, 12, 31)),
    ("05/03/2021", dt.date(2021, 3, 5)),
    ("29/02/24", dt.date(2024, 2, 29)),
    ("29/02/2000", dt.date(2000, 2, 29)),
    ("05/03/0001", dt.date(1, 3, 5)),
    ("29/02/21", None),
    ("29/02/1900", None),
    ("31/02/21", None),
    ("00/00/00", None),
    ("01/13/21", None),
    ("05/03/0000", None),
    ("5/3/21", None),
    ("05/03/202", None),
    ("2021-03-05", None),
    ("##########", None),
    ("", None),
]


def test_statement_day(spark):
    df = spark.createDataFrame([(text,) for text, _ in DAYS], "d string")
    got = [r.day for r in df.select(statement_day(F.col("d")).alias("day")).collect()]
    assert got == [day for _, day in DAYS]


AMOUNTS = [
    ("12.75", 12.75), ("-3", -3.0), ("+3", 3.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("1.5d", 1.5), ("2F", 2.0), ("0x1p3", 8.0), ("0x.8p1", 1.0), ("NaN", math.nan), ("-Infinity", -math.inf),
    ("1e999", math.inf), ("", 0.0), ("abc", 0.0), ("$5", 0.0), ("(5)", 0.0), ("5-", 0.0), ('"5"', 0.0),
    ("0x10", 0.0), ("nan", 0.0), ("inf", 0.0), ("-inf", 0.0), ("infinity", 0.0), ("1_000", 0.0),
    ("−5", 0.0), ("1e", 0.0), (".", 0.0), ("1.5dd", 0.0),
]


def test_amounts(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [r.v for r in df.select(amount(F.col("t")).alias("v")).collect()]
    for (token, want), value in zip(AMOUNTS, got):
        assert (math.isnan(value) and math.isnan(want)) or value == want, token


@pytest.mark.parametrize(
    "content, lines, header, blanks",
    [
        ("", [], 0, 0),
        ("\n", [""], 0, 1),
        ("﻿", [""], 0, 1),
        ("a", ["a"], 1, 0),
        ("a\n", ["a"], 1, 0),
        ("a\n\n", ["a", ""], 1, 1),
        ("﻿h\r\nx\r\n", ["h", "x"], 1, 0),
        (" \n\t\nh\rx", [" ", "\t", "h", "x"], 3, 2),
        ("h\r\r\nx", ["h", "", "x"], 1, 1),
        ("  \n \n", ["  ", " "], 0, 2),
    ],
)
def test_file_text(spark, content, lines, header, blanks):
    df = spark.createDataFrame([(content,)], "c string")
    row = df.select(
        file_lines(F.col("c")).alias("lines"),
        header_position(F.col("c")).alias("header"),
        blank_line_count(F.col("c")).alias("blanks"),
    ).first()
    assert (row.lines, row.header, row.blanks) == (lines, header, blanks)


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,,b", ["a", "", "b"]),
        ('07/03/21,,"rent, March",4,9', ["07/03/21", "", "rent, March", "4", "9"]),
        ('d,,"AB""C fee",,20', ["d", "", 'AB"C fee', "", "20"]),
        ('x,"abc"def,y', ["x", "abcdef", "y"]),
        ('x,"open, to end', ["x", "open, to end"]),
        ('x,"x"",y', ["x", 'x",y']),
        ('x,ab"c,d', ["x", 'ab"c', "d"]),
        ('d,,g,"1,250.50",,', ["d", "", "g", "1,250.50", "", ""]),
    ],
)
def test_quoted_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(quoted_line_fields(F.col("l")).alias("f")).first().f == fields
