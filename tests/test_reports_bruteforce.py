"""Reports on small hand-made rows (with odd cases) against plain-Python results."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import balances, reports
from meterflow.operators.registry import building_district_map, registry_district_conflicts

T = dt.datetime
FACTS = "meter_code string, ts timestamp, value double, itp_code string, building_code string, metric string, unit string"
STAGED = ("load_id string, file_path string, row_num int, ts timestamp, building_code string, itp_code string, "
          "meter_code string, metric string, value double, unit string")


def test_gaps_and_last_reading(spark):
    rows = [("m1", T(2025, 1, 1, 0), 1.0), ("m1", T(2025, 1, 1, 3, 30), 2.0), ("m1", T(2025, 1, 1, 5), 3.0),
            ("m2", T(2025, 1, 2, 7), 9.0)]
    facts = spark.createDataFrame([(m, t, v, "I", "B", "SUPPLY", "м3") for m, t, v in rows], FACTS)
    gaps = {r["meter_code"]: tuple(r)[1:] for r in reports.meter_reporting_gaps(facts).collect()}
    assert gaps["m1"] == (T(2025, 1, 1, 0), T(2025, 1, 1, 5), 6, 3, 3)
    assert gaps["m2"] == (T(2025, 1, 2, 7), T(2025, 1, 2, 7), 1, 1, 0)
    last = {r["meter_code"]: tuple(r)[1:] for r in reports.meter_last_reading(facts).collect()}
    assert last == {"m1": ("B", T(2025, 1, 1, 5), 3.0, 3), "m2": ("B", T(2025, 1, 2, 7), 9.0, 1)}


def test_delta_t_band(spark):
    rows = [("a", T(2025, 1, 1, 1), 80.0, "I1", "T1"), ("b", T(2025, 1, 1, 1, 30), 84.0, "I1", "T1"),
            ("c", T(2025, 1, 1, 1), 62.0, "I1", "T2"), ("d", T(2025, 1, 1, 2), 70.0, "I1", "T1"),
            ("e", T(2025, 1, 1, 1), 40.0, "I2", "T1"), ("f", T(2025, 1, 1, 1), 30.0, "I2", "T2")]
    facts = spark.createDataFrame([(m, t, v, i, "B", met, "C") for m, t, v, i, met in rows], FACTS)
    got = {(r["itp_code"], r["hour"]): (r["t1"], r["t2"], r["delta_t"], r["in_band"])
           for r in reports.delta_t_band(facts).collect()}
    assert got == {("I1", T(2025, 1, 1, 1)): (82.0, 62.0, 20.0, True), ("I2", T(2025, 1, 1, 1)): (40.0, 30.0, 10.0, False)}


def test_monthly_district_daynight_profile(spark):
    hours = [("A", T(2025, 1, 4, 6), 1.0, 0.5, 2.0), ("A", T(2025, 1, 4, 7), 2.0, 0.5, 3.0),
             ("A", T(2025, 1, 4, 21), 4.0, 1.0, 0.0), ("A", T(2025, 1, 4, 22), 8.0, 0.0, 1.0),
             ("A", T(2025, 2, 1, 12), 16.0, 0.0, 0.0), ("B", T(2025, 1, 4, 7), 1.0, 2.0, 0.0)]
    hourly = spark.createDataFrame([(b, h, s, r, c, s - r) for b, h, s, r, c in hours],
                                   "building_code string, hour timestamp, supply double, return double, "
                                   "consumption double, loss double")
    daily = balances.daily_from_hourly(hourly)
    monthly = {(r["building_code"], r["month"]): (r["days"], r["supply"]) for r in balances.building_monthly_balance(daily).collect()}
    assert monthly == {("A", dt.date(2025, 1, 1)): (1, 15.0), ("A", dt.date(2025, 2, 1)): (1, 16.0),
                       ("B", dt.date(2025, 1, 1)): (1, 1.0)}
    split = {(r[0], r[1]): tuple(r)[2:] for r in reports.day_night_split(hourly).collect()}
    assert split[("A", T(2025, 1, 4))] == (6.0, 9.0, 3.0, 3.0)
    buildings = spark.createDataFrame([("A", "North"), ("B", None)], "external_code string, district_id string")
    dd = {(r["district_id"], r["day"]): (r["buildings_reporting"], r["supply"], r["avg_loss"])
          for r in balances.district_daily_balance(daily, buildings).collect()}
    assert dd[("North", T(2025, 1, 4))] == (1, 15.0, 13.0) and dd[(None, T(2025, 1, 4))] == (1, 1.0, -1.0)
    prof = {(r[0], r[1], r[2]): (r["hours"], r["avg_supply"]) for r in reports.hourly_profile_by_daytype(hourly).collect()}
    assert prof[("A", 7, True)] == (1, 2.0) and prof[("A", 12, True)] == (1, 16.0)


def test_staged_reports(spark):
    rows = [
        ("L1", "/data/raw/2025-01-10/a.xlsx", 1, T(2025, 1, 1, 1), "B", "I1", "m", "SUPPLY", 1.0, "м3"),
        ("L1", "/data/raw/2025-01-10/a.xlsx", 2, T(2025, 1, 2, 1), "B", "I1", "m", "SUPPLY", -1.0, "м3"),
        ("L2", "/data/raw/2025-01-11/b.xlsx", 1, T(2025, 1, 1, 1), "B", "I2", "m", "RETURN", 5.0, "m3"),
        ("L2", "/data/raw/2025-01-11/b.xlsx", 2, T(2025, 1, 1, 1), "B", "I2", "m", "RETURN", 5.0, "m3"),
        ("L2", "/data/raw/2025-01-11/b.xlsx", 3, T(2025, 1, 3, 1), "B", "I2", "t", "T1", 151.0, "C"),
        ("L3", "/data/raw/incoming/c.csv", 1, T(2025, 1, 5, 1), "B", "I2", "t", "T1", float("nan"), "C"),
    ]
    staged = spark.createDataFrame(rows, STAGED)
    dup = [tuple(r) for r in reports.duplicate_reading_conflicts(staged).collect()]
    assert dup == [("m", T(2025, 1, 1, 1), 3, 2, 1.0, 1.0, 5.0, "/data/raw/2025-01-10/a.xlsx")]
    conf = [tuple(r) for r in reports.meter_attribute_conflicts(staged).collect()]
    assert conf == [("m", "I1", "SUPPLY", "м3", 2, 2, 2, 4, 2)]
    late = {r["file_path"]: (r["folder_day"], r["days_touched"], r["earliest_day"], r["latest_day"], r["lag_days"])
            for r in reports.late_file_days(staged).collect()}
    assert late == {"/data/raw/2025-01-10/a.xlsx": (dt.date(2025, 1, 10), 2, dt.date(2025, 1, 1), dt.date(2025, 1, 2), 9),
                    "/data/raw/2025-01-11/b.xlsx": (dt.date(2025, 1, 11), 2, dt.date(2025, 1, 1), dt.date(2025, 1, 3), 10)}
    bad = {(r["load_id"], r["row_num"]): r["rule"] for r in reports.implausible_readings(staged).collect()}
    assert bad == {("L1", 2): "negative", ("L2", 3): "temperature", ("L3", 1): "temperature"}
    gated = staged.withColumn("quality", F.when(F.col("row_num") == 1, "bad").otherwise("ok")).withColumn(
        "reason", F.when(F.col("row_num") == 1, "null_ts,null_value"))
    fail = {r["file_path"]: tuple(r)[1:] for r in reports.parse_failure_report(gated).collect()}
    assert fail["/data/raw/2025-01-11/b.xlsx"] == (3, 1, 1, 1, 1 / 3)


def test_registry(spark):
    recs = [(1, 10, "Дом №1", "a", " Север ", T(2024, 1, 1), "реестр"),
            (2, 10, "дом № 1", "a", "Юг", T(2024, 6, 1), "ручной ввод"),
            (3, 10, "Дом №1", "a", None, T(2024, 9, 1), "реестр"),
            (4, None, "ДОМ 2", "b", "Восток", T(2024, 1, 1), "реестр"),
            (5, 11, "Дом 3", "c", "СЕВЕР", T(2024, 1, 1), "реестр"),
            (6, 11, "Дом 3", "c", "север ", T(2024, 1, 1), "реестр")]
    reg = spark.createDataFrame(recs, "record_id bigint, unom bigint, building_label string, address string, "
                                      "district string, valid_from timestamp, source string")
    m = {r["building_code"]: tuple(r)[1:] for r in building_district_map(reg).collect()}
    assert m["ДОМ_NO1"] == ("Север", 10, 2)
    assert m["ДОМ_NO_1"] == ("Юг", 10, 1)
    assert m["ДОМ_3"] == ("север", 11, 2)
    conflicts = {r["unom"]: (r["districts"], r["records"]) for r in registry_district_conflicts(reg).collect()}
    assert conflicts == {10: (2, 3)}
