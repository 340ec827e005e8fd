"""A hand-made workbook (and its CSV copy) through the whole pipeline, against
results derived by hand: NFKC, decimal commas, duplicates dropped by first
arrival, a later row with another metric attributed to the meter's first
metric, a temperature-only bucket and every identity default."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.plans.pipeline import Pipeline
from tests.helpers import csv_bytes, listing, sheet_rows

HEADERS = ["Дата", "Дом", "ИТП", "Счетчик", "Метрика", "Значение", "Ед. изм."]
ROWS = [
    ["2025-04-04 10:15", "Дом №5", "ИТП-1", "M-1", "Подача", "10,5", "м3"],
    ["2025-04-04 10:15", "Дом №5", "ИТП-1", "M-2", "Обратка", "8", "м3"],
    ["2025-04-04 10:45", "Дом №5", "ИТП-1", "M-1", "Подача", "4.5", "м3"],
    ["2025-04-04 10:15", "Дом №5", "ИТП-1", "m 1", "Подача", "99", "м3"],
    ["2025-04-04 11:00", "Дом №5", "ИТП-1", "M-1", "Обратка", "2", "м3"],
    ["2025-04-05 23:00", "Дом №5", "ИТП-1", "M-3", "Т1", "65", "°C"],
    ["2025-04-04 10:30", None, None, None, None, "3", "м3"],
    ["2025-04-04 12:00", "Дом 9", "ИТП-1", "M-2", "Обратка", "1", "м3"],
]
T = dt.datetime


def xlsx_pipeline(spark):
    path = "/data/raw/2025-04-05/a_гвс.xlsx"
    return Pipeline(sheet_rows(spark, path, HEADERS, ROWS), listing(spark, [(path, None, 5000)]))


def test_golden_workbook(spark):
    p = xlsx_pipeline(spark)
    assert p.gated.count() == 8
    assert sorted(r[0] for r in p.buildings.select("external_code").collect()) == sorted(
        ["ДОМ_NO5", "BUILDING_GVS", "ДОМ_9"])
    assert sorted(r[0] for r in p.itp.select("external_code").collect()) == sorted(["ИТП_1", "BUILDING_GVS_ITP"])
    assert sorted(r[0] for r in p.meters.select("external_code").collect()) == sorted(["m_1", "m_2", "m_3", "a_гвс"])
    assert p.facts.count() == 7
    reg = p.registry.collect()[0]
    assert (reg["detected_from"], reg["detected_to"], reg["rows"]) == (T(2025, 4, 4, 10, 15), T(2025, 4, 5, 23), 8)

    hourly = {(r[0], r[1]): tuple(r[2:]) for r in p.hourly.collect()}
    assert hourly == {
        ("ДОМ_NO5", T(2025, 4, 4, 10)): (15.0, 8.0, 0.0, 7.0),
        ("ДОМ_NO5", T(2025, 4, 4, 11)): (2.0, 0.0, 0.0, 2.0),
        ("ДОМ_NO5", T(2025, 4, 4, 12)): (0.0, 1.0, 0.0, -1.0),
        ("ДОМ_NO5", T(2025, 4, 5, 23)): (0.0, 0.0, 0.0, 0.0),
        ("BUILDING_GVS", T(2025, 4, 4, 10)): (0.0, 0.0, 3.0, 0.0),
    }
    daily = {(r[0], r[1]): tuple(r[2:]) for r in p.daily.collect()}
    assert daily == {
        ("ДОМ_NO5", T(2025, 4, 4)): (17.0, 9.0, 0.0, 8.0),
        ("ДОМ_NO5", T(2025, 4, 5)): (0.0, 0.0, 0.0, 0.0),
        ("BUILDING_GVS", T(2025, 4, 4)): (0.0, 0.0, 3.0, 0.0),
    }
    district = p.ml_hourly_by_district.collect()
    assert len(district) == 4 and all(r["district_id"] is None for r in district)
    first = district[0]
    assert (first["ts"], first["buildings_reporting"], first["sum_consumption"], first["sum_supply"],
            first["sum_return"], first["avg_loss"]) == (T(2025, 4, 4, 10), 2, 3.0, 15.0, 8.0, 3.5)
    # Saturday reading: weekday 5
    enr = p.enriched.where(F.col("row_num") == 6).collect()[0]
    assert (enr["dow"], enr["is_weekend"]) == (5, True)


def test_golden_csv_copy(spark):
    path = "/data/raw/2025-04-05/a_гвс.csv"
    content = csv_bytes(HEADERS, ROWS, sep=";", encoding="cp1251")
    p = Pipeline(sheet_rows(spark, "/none/x.xlsx", HEADERS, []).limit(0), listing(spark, [(path, content, None)]))
    meters = sorted(r[0] for r in p.meters.select("external_code").collect())
    assert meters == sorted(["m_1", "m_2", "m_3", "a_гвс.csv"])
    daily = {(r[0], r[1]): tuple(r[2:]) for r in p.daily.collect()}
    assert daily[("ДОМ_NO5", T(2025, 4, 4))] == (17.0, 9.0, 0.0, 8.0)
    assert daily[("BUILDING_GVS", T(2025, 4, 4))] == (0.0, 0.0, 3.0, 0.0)


def test_meter_key_by_substation_and_metric(spark):
    path = "/data/raw/2025-04-05/a_гвс.xlsx"
    p = Pipeline(sheet_rows(spark, path, HEADERS, ROWS), listing(spark, [(path, None, 5000)]), meter_key="itp_code_metric")
    # m_1 now has a SUPPLY meter and a RETURN meter; row 5 (Обратка at 11:00) counts as return.
    hourly = {(r[0], r[1]): tuple(r[2:]) for r in p.hourly.collect()}
    assert hourly[("ДОМ_NO5", T(2025, 4, 4, 11))] == (0.0, 2.0, 0.0, -2.0)
    assert p.meters.count() == 5


def test_reject_load_drops_the_whole_file(spark):
    good = "/data/raw/2025-04-05/a_гвс.xlsx"
    bad = "/data/raw/2025-04-05/b_гвс.xlsx"
    bad_rows = ROWS[:2] + [["2025-04-04 13:00", "Дом №5", "ИТП-1", "M-1", "Подача", "н/д", "м3"]]
    sheets = sheet_rows(spark, good, HEADERS, ROWS).unionByName(sheet_rows(spark, bad, HEADERS, bad_rows))
    drops = listing(spark, [(good, None, 5000), (bad, None, 4000)])
    quarantine = Pipeline(sheets, drops)
    assert quarantine.gated.where("quality = 'bad'").count() == 1
    assert quarantine.staged.where(F.col("source_file") == "b_гвс.xlsx").count() == 2
    reject = Pipeline(sheets, drops, on_invalid="reject_load")
    assert reject.staged.where(F.col("source_file") == "b_гвс.xlsx").count() == 0
    assert reject.staged.count() == 8
