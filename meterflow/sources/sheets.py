"""Raw sheet rows: one schema for decoded workbooks and CSV exports.

``raw_rows(file_path, row_num, headers, cells, error)``: one row per data row,
numbered from 1 below the header row; an empty or unreadable file has a single
marker row with NULL ``row_num``. Files of different layouts share one plan
because headers travel with each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import cut_lineage, spread
from meterflow.sources.csv_scan import scan_csv_exports
from meterflow.sources.drop import DEFAULT_DROP_ROOT, WORKBOOK_SUFFIXES, has_suffix, is_eligible

RAW_COLUMNS = ("file_path", "row_num", "headers", "cells", "error")


def scan_workbooks(meter_sheets: DataFrame, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Decoded first-sheet rows of every eligible workbook (``.xlsx`` / ``.xls``).

    The eligibility test is a function of the path alone, so it is a filter on
    the sheet rows, not a join with the listing.
    """
    path = F.col("file_path")
    return meter_sheets.where(is_eligible(path, root) & has_suffix(path, WORKBOOK_SUFFIXES)).select(*RAW_COLUMNS)


def raw_rows(
    meter_sheets: DataFrame, drop_files: DataFrame, root: str = DEFAULT_DROP_ROOT, materialize_csv: bool = False
) -> DataFrame:
    """Workbook rows and decoded CSV rows of every eligible file, in one DataFrame.

    With ``materialize_csv`` the decoded CSV rows are written once to the
    shared folder, so the several passes over raw rows decode each file once.
    """
    sheets = scan_workbooks(meter_sheets, root)
    csv_rows = scan_csv_exports(drop_files, root)
    if not sheets.isStreaming:
        sheets = spread(sheets)
    if materialize_csv and not csv_rows.isStreaming:
        csv_rows = cut_lineage(csv_rows)
    return sheets.unionByName(csv_rows)


def unlisted_workbooks(deliveries: DataFrame, drop_files: DataFrame, at=None) -> DataFrame:
    """Workbooks whose rows have arrived although no listing names them yet:
    ``file_path, rows_waiting, first_delivered_at, waiting_seconds, versions``.

    ``deliveries`` is the log of the workbook reader. ``at`` is the time of the report, by default that
    of the latest delivery; later deliveries don't count.
    """
    at = deliveries.agg(F.max("delivered_at")).first()[0] if at is None else at
    until = F.lit(at).cast("timestamp")
    waiting = deliveries.where(F.col("delivered_at") <= until).join(drop_files.select("file_path"), "file_path", "left_anti")
    first = F.min("delivered_at").alias("first_delivered_at")
    latest = F.max(F.struct("delivered_at", "delivery_id", "row_count"))["row_count"].alias("rows_waiting")
    found = waiting.groupBy("file_path").agg(latest, first, F.count_distinct("sha256").alias("versions"))
    seconds = F.floor((F.unix_micros(until) - F.unix_micros("first_delivered_at")) / 1_000_000)
    return found.select("file_path", "rows_waiting", "first_delivered_at", seconds.alias("waiting_seconds"), "versions")
