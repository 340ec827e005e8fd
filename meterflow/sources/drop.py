"""The raw drop: a listing of ``<root>/<folder>/<name>`` files with their bytes.

Day folders are named ``yyyy-MM-dd``. Workbooks arrive already decoded as
sheet rows; text files (CSV) carry their bytes in ``content``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DROP_ROOT = "/data/raw"
INGEST_SUFFIXES = (".xlsx", ".xls", ".csv")
WORKBOOK_SUFFIXES = (".xlsx", ".xls")


def file_name(path: Column) -> Column:
    """Last path segment, case kept."""
    return F.substring_index(path, "/", -1)


def _direct_child(path: Column, root: str) -> Column:
    return path.rlike("^" + re.escape(root.rstrip("/")) + r"/[^/]+/[^/]+$")


def folder_name(path: Column, root: str = DEFAULT_DROP_ROOT) -> Column:
    return F.regexp_extract(path, "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/", 1)


def folder_day(path: Column, root: str = DEFAULT_DROP_ROOT) -> Column:
    """The date of a ``yyyy-MM-dd`` folder, NULL for other folders."""
    name = folder_name(path, root)
    return F.when(name.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(name, F.lit("yyyy-MM-dd")).cast("date"))


def has_suffix(path: Column, suffixes) -> Column:
    low = F.lower(path)
    cond = None
    for s in suffixes:
        c = low.endswith(s)
        cond = c if cond is None else cond | c
    return cond


def is_eligible(path: Column, root: str = DEFAULT_DROP_ROOT) -> Column:
    """Files the ingest picks up: directly in a drop folder, ``.xlsx`` / ``.xls`` /
    ``.csv`` in any case, and not an Office lock file (``~$``)."""
    return _direct_child(path, root) & has_suffix(path, INGEST_SUFFIXES) & ~file_name(path).startswith("~$")


def is_csv(path: Column) -> Column:
    return F.lower(path).endswith(".csv")


def discover_files(drop_files: DataFrame, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Eligible files ordered by path: ``file_path, file_name``."""
    return (
        drop_files.where(is_eligible(F.col("file_path"), root))
        .select("file_path", file_name(F.col("file_path")).alias("file_name"))
        .orderBy("file_path")
    )


def glob_to_regex(pattern: str) -> str:
    """Shell glob over a file name (``*`` any run, ``?`` one character) -> anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_files(drop_files: DataFrame, patterns, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Files of every drop folder matching each glob, concatenated.

    Matching is case-sensitive on the file name; blank patterns are ignored; a
    file matching two patterns appears twice.
    """
    files = drop_files.where(_direct_child(F.col("file_path"), root)).select("file_path")
    parts = [
        files.where(file_name(F.col("file_path")).rlike(glob_to_regex(p))).withColumn("pattern", F.lit(p))
        for p in patterns
        if p and p.strip()
    ]
    if not parts:
        return files.limit(0).withColumn("pattern", F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fingerprint_files(drop_files: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of every stored file's bytes (zero-byte files included)."""
    return drop_files.where(F.col("content").isNotNull()).select(
        "file_path", F.sha2(F.col("content"), 256).alias("sha256")
    )


def duplicate_upload_files(drop_files: DataFrame) -> DataFrame:
    """Groups of two or more stored files with byte-identical, non-empty content."""
    return (
        fingerprint_files(drop_files.where(F.length("content") > 0))
        .groupBy("sha256")
        .agg(
            F.count("*").alias("files"),
            F.min("file_path").alias("first_path"),
            F.max("file_path").alias("last_path"),
        )
        .where(F.col("files") >= 2)
    )
