"""Distributed decoding of CSV exports into raw sheet rows.

Each file is decoded inside a Python task (``mapInArrow``): encoding
detection (UTF-8, BOM removed, else Windows-1251), separator choice (``;`` if
the first line has one, else ``,``) and RFC 4180 records, which may contain
quoted separators, doubled quotes and line breaks. Spark spreads the files
over the cluster; one file is decoded by one task.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from meterflow.session import spread
from meterflow.sources.drop import DEFAULT_DROP_ROOT, is_csv, is_eligible

RAW_ROW_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("row_num", IntegerType(), True),
        StructField("headers", ArrayType(StringType(), True), True),
        StructField("cells", ArrayType(StringType(), True), True),
        StructField("error", StringType(), True),
    ]
)

_CONTROL_BYTES = re.compile(rb"[\x00-\x08]")
_LONE_CR = re.compile(r"\r(?!\n)")
#: Rows of decoded cells that a task holds at once.
ROWS_PER_BATCH = 5000
#: Bytes of files that a task gets, since a Python worker may hold them all at once. A larger file is a task of its own.
BYTES_PER_TASK = 8_000_000


def decode_text(content: bytes) -> str:
    """UTF-8 (a BOM is dropped) when valid, else Windows-1251."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("cp1251", errors="replace")


def split_records(content: bytes | None):
    """Bytes of one CSV export -> (headers, records, error).

    ``records`` is a list of cell lists with empty fields as None. A file with
    a byte 0x00-0x08 is unreadable.
    """
    if content is None:
        return None, [], "no content"
    if _CONTROL_BYTES.search(content):
        return None, [], "binary content"
    if len(content) == 0:
        return None, [], None
    text = decode_text(content)
    first_line = text.split("\n", 1)[0]
    # A lone CR is part of its field, but the csv module ends a record there. Byte 1 can't occur here, so it stands in.
    text = _LONE_CR.sub("\x01", text)
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    sep = ";" if ";" in first_line else ","
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True, strict=False)
    headers = None
    records = []
    for rec in reader:
        rec = [c.replace("\x01", "\r") for c in rec] or [""]
        if headers is None:
            headers = rec
            continue
        records.append([c if c != "" else None for c in rec])
    return headers, records, None


def _rows_of(path: str, content: bytes | None) -> Iterator[tuple]:
    try:
        headers, records, error = split_records(content)
    except (csv.Error, ValueError) as e:
        headers, records, error = None, [], f"unreadable: {e}"
    if error is not None or not records:
        yield path, None, headers, None, error
    for i, record in enumerate(records, start=1):
        yield path, i, headers, record, None


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    types = (pa.string(), pa.int32(), texts, texts, pa.string())
    for batch in batches:
        # One file's bytes at a time become a Python object.
        rows = (row for path, content in zip(batch["file_path"], batch["content"]) for row in _rows_of(path.as_py(), content.as_py()))
        while part := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), types)], RAW_ROW_SCHEMA.names)


def scan_csv_exports(drop_files: DataFrame, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Raw rows ``(file_path, row_num, headers, cells, error)`` of every eligible CSV.

    A header-only or zero-byte file gives one marker row with NULL ``row_num``
    and ``cells``; an unreadable file one marker row with ``error`` set.
    """
    found = drop_files.where(is_eligible(F.col("file_path"), root) & is_csv(F.col("file_path")))
    files = found.select("file_path", "content")
    if not files.isStreaming:
        size = found.agg(F.sum("size_bytes")).first()[0] or 0
        files = spread(files, max(files.sparkSession.sparkContext.defaultParallelism, ceil(size / BYTES_PER_TASK)))
    return files.mapInArrow(_decode_batches, RAW_ROW_SCHEMA)
