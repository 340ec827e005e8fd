"""Incident kinds, recommendations, unlisted workbooks and restored loads on small made-up rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from tests.helpers import listing, sheet_rows
from meterflow.plans import etl
from meterflow.plans.pipeline import Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.sheets import unlisted_workbooks

START = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_workbooks_wait_until_they_are_listed(spark):
    rows = [(1, "/a.xlsx", 5, "x", 0), (2, "/a.xlsx", None, "y", 2), (3, "/a.XLSX", 7, "x", 1), (4, "/b.xlsx", 1, "x", 1), (5, "/c.xlsx", 1, "x", 3)]
    deliveries = spark.createDataFrame([(i, p, n, s, START + h * HOUR) for i, p, n, s, h in rows], "delivery_id long, file_path string, row_count long, sha256 string, delivered_at timestamp")
    listed = spark.createDataFrame([("/b.xlsx",)], "file_path string")
    found = lambda *at: {(r.file_path, r.rows_waiting, r.waiting_seconds, r.versions) for r in unlisted_workbooks(deliveries, listed, *at).collect()}
    assert found() == {("/a.xlsx", None, 10800, 2), ("/a.XLSX", 7, 7200, 1), ("/c.xlsx", 1, 0, 1)}
    assert found(START + HOUR) == {("/a.xlsx", 5, 3600, 1), ("/a.XLSX", 7, 0, 1)}


def test_restored_loads_show_what_they_change(spark):
    headers = ["timestamp", "building", "itp", "meter", "metric", "value", "unit"]
    row = lambda ts, value, metric="подача": [ts, "Дом 1", "ИТП-1", "M-1", metric, value, "m3"]
    names = [f"/data/raw/2025-04-0{i}/a.xlsx" for i in (1, 2)]
    sheets = sheet_rows(spark, names[0], headers, [row("2025-03-01 10:00", "1"), row("2025-03-01 11:00", "2")])
    sheets = sheets.union(sheet_rows(spark, names[1], headers, [row("2025-03-01 10:00", "5", "обратка"), row("2025-03-01 12:00", "6", "обратка")]))
    pipe, wh = Pipeline(sheets, listing(spark, [(n, None, 1) for n in names])), Warehouse(spark, tempfile.mkdtemp(prefix="restore-"))
    first = pipe.listing.where(F.col("file_path") == names[0])
    etl.run_etl(wh, pipe)
    etl.set_withdrawn(wh, pipe, first)
    found = {(r.ts.hour, r.change, r.old_value, r.new_value, r.old_metric, r.new_metric, r.attributes_changed) for r in etl.restore_loads(wh, pipe, pipe.listing).collect()}
    assert found == {(10, "changed", 5.0, 1.0, "RETURN", "SUPPLY", True), (11, "added", None, 2.0, None, "SUPPLY", False), (12, "changed", 6.0, 6.0, "RETURN", "SUPPLY", True)}
    assert etl.restore_loads(wh, pipe, first).count() == 0
