"""Helpers for building statement files inside tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

EXPORT_SCHEMA = (
    "export_id bigint, account_id bigint, file_name string, period_from date, period_to date, "
    "delivered_at timestamp, channel string, content string"
)


def exports_frame(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """Exports from (export_id, content) or full tuples; other columns default."""
    import datetime as dt

    rows = []
    for item in files:
        if len(item) == 2:
            export_id, content = item
            rows.append(
                (export_id, 1, f"f{export_id}.csv", None, None, dt.datetime(2024, 1, 1), "sftp", content)
            )
        else:
            rows.append(item)
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write DataFrames as <folder>/<name>.parquet and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def same_float(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def rows_equal(actual: list, expected: list) -> bool:
    if len(actual) != len(expected):
        return False
    return all(len(x) == len(y) and all(same_float(p, q) for p, q in zip(x, y)) for x, y in zip(actual, expected))
