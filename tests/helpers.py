"""Small input builders shared by the tests."""

import datetime as dt

from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

SHEET_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("row_num", IntegerType()),
    StructField("headers", ArrayType(StringType())),
    StructField("cells", ArrayType(StringType())),
    StructField("error", StringType()),
])
DROP_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("size_bytes", LongType()),
    StructField("content", BinaryType()),
])


def sheet_rows(spark, path, headers, rows):
    data = [(path, i, list(headers), list(r), None) for i, r in enumerate(rows, start=1)]
    if not rows:
        data = [(path, None, list(headers), None, None)]
    return spark.createDataFrame(data, SHEET_SCHEMA)


def listing(spark, entries):
    """entries: (path, content bytes or None, size)"""
    base = dt.datetime(2025, 4, 6, 8, 0)
    data = [(p, base + dt.timedelta(minutes=i), size if size is not None else len(c or b""), c)
            for i, (p, c, size) in enumerate(entries)]
    return spark.createDataFrame(data, DROP_SCHEMA)


def csv_bytes(headers, rows, sep=";", encoding="utf-8", newline="\r\n"):
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in (sep, '"', "\n", "\r")):
            return '"' + v.replace('"', '""') + '"'
        return v
    lines = [sep.join(field(h) for h in headers)] + [sep.join(field(v) for v in r) for r in rows]
    return (newline.join(lines) + newline).encode(encoding)
