"""Every query with a fixed answer, checked against its plain-SQL statement in DuckDB.

The SQL restates each query independently of the Spark code; both run over
the same tables and must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from ledgerloom.plans import  banks, loads, transfers
from ledgerloom.plans import plain_sql as sql


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and value == 0.0:
        return 0.0
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)} expected"
    for x, y in zip(actual, expected):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("statement_exports", "bank_accounts", "banks"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


def test_more_queries_match_plain_sql(spark, tables):
    folder, con = tables
    extra = {
        "by_month": (loads.statement_ingest_partitioned_by_month, sql.TRANSACTIONS_BY_MONTH_SQL),
        "per_file": (loads.statement_ingest_per_file, sql.WHOLE_FILE_TRANSACTIONS_SQL),
    }
    for name, (query, reference) in extra.items():
        actual = [tuple(r) for r in query(spark, folder).collect()]
        assert_same_rows(actual, con.execute(reference).fetchall())
