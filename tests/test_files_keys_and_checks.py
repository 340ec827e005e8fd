"""File listings, surrogate keys, load defaults, load summaries and data checks; all rows are made up.

Each expected value is worked out by hand from the rows beside it.
"""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from tests.helpers import csv_bytes, listing, sheet_rows

from meterflow import jobs
from meterflow.operators import core, parse, reports
from meterflow.plans import etl
from meterflow.plans.pipeline import Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.sources import drop

HEADERS = ["timestamp", "building", "itp", "meter", "metric", "value", "unit"]
REGISTRY = "record_id long, unom long, building_label string, address string, district string, valid_from timestamp, source string"
T = dt.datetime(2025, 4, 5, 10)


@pytest.fixture(scope="module")
def folder(spark):
    """Two workbooks, the second of which repeats an hour of the first, and a CSV export of the day after."""
    root = tempfile.mkdtemp(prefix="inputs-")
    first = [
        ["2025-04-05 10:00", "Дом 1", "ИТП-1-1", "M-1", "подача", "5", "м3"],
        ["2025-04-05 10:30", "Дом 1", "ИТП-1-1", "M-1", "Подача", "6", "м3"],
        ["", "Дом 1", "ИТП-1-1", "M-1", "подача", "7", "м3"],
        ["2025-04-05 11:00", "Дом 1", "ИТП-1-1", "M-2", "обратка", "n/a", None],
    ]
    second = [
        ["2025-04-05 10:00", "Дом 1", "ИТП-1-1", "M-1", "подача", "50", "куб.м"],
        ["2025-04-05 11:00", "Дом 1", "ИТП-1-1", "M-2", "обратка", "3", "м3"],
        ["2025-04-06 01:00", "Дом 1", "ИТП-1-1", "M-1", "подача", "4", "м3"],
    ]
    export = csv_bytes(HEADERS, [["2025-04-06 10:00", "Дом 2", "ИТП-2-1", "M-3", "T1", "200", "C"]])
    paths = ["/data/raw/2025-04-06/a.xlsx", "/data/raw/2025-04-06/b.xlsx", "/data/raw/2025-04-15/c.csv"]
    sheet_rows(spark, paths[0], HEADERS, first).union(sheet_rows(spark, paths[1], HEADERS, second)).write.parquet(f"{root}/meter_sheets.parquet")
    listing(spark, [(paths[0], None, 1), (paths[1], None, 2), (paths[2], export, None)]).write.parquet(f"{root}/drop_files.parquet")
    spark.createDataFrame([], REGISTRY).write.parquet(f"{root}/building_registry.parquet")
    return root


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_globs_keep_repeats_and_match_case(spark):
    names = ["2025-04-06/a.xlsx", "2025-04-06/A.XLSX", "2025-04-06/ab.csv", "2025-04-06/deep/a.csv", "2025-04-07/a.xlsx", "2025-04-06/a+xlsx"]
    files = listing(spark, [(f"/data/raw/{n}", None, 1) for n in names])
    found = [(p.removeprefix("/data/raw/"), g) for p, g in rows(drop.glob_files(files, ["a.*", "?.xlsx", " ", ""]), "file_path", "pattern")]
    assert found == [("2025-04-06/a.xlsx", "?.xlsx"), ("2025-04-06/a.xlsx", "a.*"), ("2025-04-07/a.xlsx", "?.xlsx"), ("2025-04-07/a.xlsx", "a.*")]
    assert drop.glob_files(files, [""]).count() == 0


def test_fingerprints_are_those_of_the_bytes(spark):
    contents = {"/data/raw/x/a.csv": b"\x00\xff;\r\n", "/data/raw/x/b.csv": b"", "/data/raw/x/c.xlsx": None}
    found = rows(drop.fingerprint_files(listing(spark, [(p, c, None) for p, c in contents.items()])), "file_path", "sha256")
    assert found == [(p, hashlib.sha256(c).hexdigest()) for p, c in contents.items() if c is not None]


def test_load_defaults_build_on_each_other(spark):
    staged = spark.createDataFrame(
        [(1, None, "", None, None, ""), (2, "B", None, "", "", None), (3, "B", "I", None, "SUPPLY", "C"), (4, "", "I", "m", "T1", "m3")],
        "row_num int, building_code string, itp_code string, meter_code string, metric string, unit string",
    )
    found = rows(parse.apply_load_defaults(staged), *staged.columns)
    assert found == [
        (1, "UNKNOWN_BUILDING", "UNKNOWN_BUILDING_ITP", "UNKNOWN_BUILDING_ITP_METER", "consumption", "m3"),
        (2, "B", "B_ITP", "B_ITP_METER", "consumption", "m3"),
        (3, "B", "I", "I_METER", "SUPPLY", "C"), (4, "UNKNOWN_BUILDING", "I", "m", "T1", "m3"),
    ]


def test_keys_depend_on_kind_and_code_alone(spark):
    codes = lambda *c: spark.createDataFrame([(x,) for x in c], "external_code string")
    ids = lambda *tables: {(r.kind, r.code): r.id for r in core.assign_keys(*tables).collect()}
    found = ids(codes("A", "A", "B"), codes("A"), codes("a", "A"))
    assert sorted(found) == [("building", "A"), ("building", "B"), ("itp", "A"), ("meter", "A"), ("meter", "a")]
    assert len(set(found.values())) == 5
    again = ids(codes("B"), codes("C", "A"), codes("A"))
    assert all(again[k] == found[k] for k in again if k in found) and again[("itp", "C")] not in found.values()


def test_load_summary_counts_first_arrivals(spark, folder):
    found = rows(jobs.load_summary(spark, folder), "file_path", "parsed", "ok", "enriched", "inserted")
    assert [(p[-6:], *n) for p, *n in found] == [("a.xlsx", 4, 2, 4, 2), ("b.xlsx", 3, 3, 3, 2), ("/c.csv", 1, 1, 1, 1)]


def test_not_null_counts_cover_staged_rows_and_views(spark, folder):
    found = {r["check"]: (r["success"], r["element_count"], r["unexpected_count"]) for r in jobs.expect_not_null(spark, folder).collect()}
    assert found["not_null_ts"] == (False, 8, 1) and found["not_null_value"] == (False, 8, 1)
    assert all(ok and bad == 0 for name, (ok, _, bad) in found.items() if name not in ("not_null_ts", "not_null_value"))
    assert found["not_null_ml_hourly_by_building_ts"][1] > 0


def test_quality_runs_are_stored_with_their_samples(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    pipe = Pipeline(read("meter_sheets"), read("drop_files"), read("building_registry"))
    etl.ingest(wh, pipe)
    etl.parse_normalize_loads(wh, pipe)
    report = etl.quality_checkpoint(wh)
    assert report.count() == 3 * report.select("check").distinct().count() == wh.read("quality_results").count()
    file_of = {r.load_id: r.file_path[-6:] for r in pipe.listing.collect()}
    failed = sorted((file_of[r.load_id], r.check, r.unexpected_count) for r in report.where("not success").collect())
    assert failed == [("/c.csv", "temperature_between", 1), ("a.xlsx", "not_null_ts", 1), ("a.xlsx", "not_null_value", 1)]
    samples = sorted((file_of[r.load_id], r.check, r.row_num, r.offending_value) for r in wh.read("quality_samples").collect())
    assert samples == [("/c.csv", "temperature_between", 1, "200.0"), ("a.xlsx", "not_null_ts", 3, None), ("a.xlsx", "not_null_value", 4, None)]
    # A second run is added to the first.
    etl.quality_checkpoint(wh)
    assert wh.read("quality_results").select("run_at").distinct().count() == 2


def test_header_layouts_count_files_and_rows(spark):
    layouts = [("/a", ["Дата", "Значение"], 2), ("/b", ["Дата", "Значение"], 0), ("/c", ["x"], 1)]
    sheets = [sheet_rows(spark, path, headers, [["1"] * len(headers)] * n) for path, headers, n in layouts]
    found = rows(reports.header_layout_census(sheets[0].union(sheets[1]).union(sheets[2])), "headers", "files", "data_rows", "ts_header", "value_header", "unit_header")
    assert found == [(["x"], 1, 1, None, None, None), (["Дата", "Значение"], 2, 2, "Дата", "Значение", None)]


def test_spellings_and_labels_are_counted(spark):
    cells = spark.createDataFrame([("м3", "Подача"), ("м3", "Подача"), (None, "подача"), ("куб.м", None)], "raw_unit string, raw_metric string")
    assert rows(reports.unit_spelling_report(cells), "raw_unit", "rows", "unit") == [("куб.м", 1, "м3"), ("м3", 2, "м3"), (None, 1, "")]
    assert rows(reports.metric_label_map(cells), "raw_metric", "rows", "metric")[:2] == [("Подача", 2, "SUPPLY"), ("подача", 1, "SUPPLY")]


def test_reprocessing_keeps_every_row_once(spark, folder):
    cols = ("load_id", "row_num", "value")
    whole = rows(jobs.parse_normalize_loads(spark, folder), *cols)
    assert rows(jobs.reprocess_loads(spark, folder), *cols) == whole and len(whole) == 8


def test_local_balances_count_hours_of_the_business_zone(spark, folder):
    # Written times are wall times in Moscow, three hours ahead: one o'clock at night is still the day before in UTC.
    found = rows(jobs.publish_local_time_balances(spark, folder).where("supply > 0"), "hour", "local_day", "supply", "day_night")
    at = lambda day, hour: dt.datetime(2025, 4, day, hour)
    # 5 at ten o'clock and 6 at half past.
    assert sorted(found) == [(at(5, 7), dt.date(2025, 4, 5), 11.0, "day"), (at(5, 22), dt.date(2025, 4, 6), 4.0, "night")]
