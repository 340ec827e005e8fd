"""Listings before their rows, inputs without data rows, reads of only what is new, and summer time; all rows are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tests.helpers import DROP_SCHEMA, SHEET_SCHEMA, csv_bytes, listing, sheet_rows

from meterflow.functions.timestamps import truncate_local
from meterflow.operators import core
from meterflow.plans import etl
from meterflow.plans.backfill import backfill
from meterflow.plans.corrections import apply_corrections
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.streaming.incremental import incremental_drop_stream

HEADERS = ["timestamp", "building", "itp", "meter", "metric", "value", "unit"]
BALANCE = ["building_code", "day", "supply", "return", "consumption", "loss"]


def reading(ts, value, meter="M-1", metric="подача"):
    return [ts, "Дом 1", "ИТП-1-1", meter, metric, value, "m3"]


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def folder(spark):
    """Input tables as folders, so that files can be added."""
    root = tempfile.mkdtemp(prefix="inputs-")

    def add(name, df):
        df.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    add("building_registry", spark.createDataFrame([], "record_id long, unom long, building_label string, address string, district string, valid_from timestamp, source string"))
    return root, add


def test_rows_that_come_after_their_listing_are_loaded(spark, folder):
    root, add = folder
    names = [f"/data/raw/2025-04-0{i}/{n}.xlsx" for i, n in ((6, "a"), (6, "b"), (7, "c"))]
    sheets = [
        sheet_rows(spark, names[0], HEADERS, [reading("2025-04-05 10:00", "1"), reading("2025-04-05 11:00", "2")]),
        sheet_rows(spark, names[1], HEADERS, [reading("2025-04-05 10:00", "7", metric="обратка"), reading("2025-04-06 10:00", "3")]),
        sheet_rows(spark, names[2], HEADERS, [reading("2025-04-06 10:00", "9"), reading("2025-04-06 12:00", "4", "M-2")]),
    ]
    add("drop_files", listing(spark, [(n, None, 1) for n in names]))
    add("meter_sheets", sheets[1])
    run = tempfile.mkdtemp(prefix="late-")
    stream = lambda: rows(incremental_drop_stream(spark, Inputs(spark, root), run), *BALANCE)
    assert [r[3] for r in stream()] == [7.0, 3.0]
    # The first file comes last: it sets the meter's metric and the hour's value.
    add("meter_sheets", sheets[2])
    add("meter_sheets", sheets[0])
    found = stream()
    assert found == rows(Pipeline.from_inputs(Inputs(spark, root), order=core.STREAM_ORDER).daily, *BALANCE)
    assert [r[2] for r in found] == [3.0, 7.0]


@pytest.mark.parametrize("entries", [[], [("/data/raw/2025-04-06/a.csv", csv_bytes(HEADERS, []), None), ("/data/raw/2025-04-06/a.xlsx", None, 1)]])
def test_inputs_without_data_rows_give_empty_results(spark, folder, entries):
    root, add = folder
    add("drop_files", listing(spark, entries) if entries else spark.createDataFrame([], DROP_SCHEMA))
    add("meter_sheets", spark.createDataFrame([("/data/raw/2025-04-06/a.xlsx", None, HEADERS, None, None)], SHEET_SCHEMA).where(F.lit(bool(entries))))
    inputs = Inputs(spark, root)
    for run in (lambda wh, p: backfill(wh, inputs, "2025-04-01", "2025-04-09"), apply_corrections):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="empty-"))
        assert run(wh, Pipeline.from_inputs(inputs, order=core.STREAM_ORDER)).collect() == []
    assert etl.quality_checkpoint(wh).count() == 0
    run = tempfile.mkdtemp(prefix="empty-stream-")
    assert incremental_drop_stream(spark, inputs, run).collect() == incremental_drop_stream(spark, inputs, run).collect() == []


def test_a_new_file_reads_one_batch_and_one_day(spark):
    names = ["/data/raw/2025-04-06/a.xlsx", "/data/raw/2025-04-07/b.xlsx"]
    sheets = sheet_rows(spark, names[0], HEADERS, [reading(f"2025-03-{d:02} 10:00", "1") for d in range(1, 20)])
    sheets = sheets.union(sheet_rows(spark, names[1], HEADERS, [reading("2025-03-07 11:00", "1")]))
    uploads, wh = listing(spark, [(n, None, 1) for n in names]), Warehouse(spark, tempfile.mkdtemp(prefix="new-only-"))
    for known in (1, 2):
        etl.run_etl(wh, Pipeline(sheets, uploads, file_filter=F.col("file_path").isin(names[:known])))
    newest = wh.read("load_registry").where(F.col("file_path") == names[1])
    parts = lambda df: {os.path.basename(os.path.dirname(f)) for f in df.inputFiles()}
    staged = wh.spark.read.parquet(wh.path("staged"))
    assert len(parts(staged)) == 2 and rows(wh.read_loads("staged", newest), "row_num") == [(1,)]
    plan = wh.read_days("measurements", spark.sql("select date'2025-03-07'"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2025-03-07" in plan
    assert rows(wh.read_days("measurements", spark.sql("select date'2025-03-07'")), F.hour("ts")) == [(10,), (11,)]


def test_autumn_has_an_hour_more(spark):
    at = spark.sql("select explode(sequence(timestamp'2024-10-26 20:30:00', timestamp'2024-10-28 01:30:00', interval 30 minutes)) ts")
    hours = at.select(truncate_local("hour", F.col("ts"), "Europe/Berlin").alias("hour"), truncate_local("day", F.col("ts"), "Europe/Berlin").alias("day")).distinct()
    assert hours.groupBy("day").count().where("day = timestamp'2024-10-26 22:00:00'").first()["count"] == 25
    half = spark.sql("select timestamp'2024-10-27 00:45:00' ts").select(truncate_local("hour", F.col("ts"), "Asia/Kolkata"))
    assert half.first()[0] == dt.datetime(2024, 10, 27, 0, 30)
