"""Column functions against hand-derived cases, including odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code, normalize_meter_code, normalize_metric
from meterflow.functions.numbers import parse_number
from meterflow.functions.timestamps import coerce_timestamp, parse_iso_timestamp
from meterflow.operators.parse import fill_identity, resolve_columns


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_number(spark):
    got = one_col(spark, ["1,5", "1,234", "1e3", "1 234,5", "1,234.5", "1d", "", None, "NA", "#N/A", "nan", " -2.5 ",
                          "inf", "1_000", ".5", "н/д", "-"], parse_number)
    assert got == [1.5, 1.234, 1000.0, None, None, None, None, None, None, None, None, -2.5,
                   None, None, 0.5, None, None]


def test_coerce_timestamp(spark):
    vals = ["01.04.2025", "13.04.2025", "31.02.2025", "2025-04-01T10:00:00Z", "2025-01-06T00:00:00+03:00",
            "2025-04-04 10:15", "01/23/2025 01:00", "2025/1/2", "10:00", "2025", "garbage", "", None,
            "21.03.2025 08:00", "2024-11-16 08:00:00"]
    got = one_col(spark, vals, coerce_timestamp)
    assert got == [
        dt.datetime(2025, 1, 4), dt.datetime(2025, 4, 13), None, dt.datetime(2025, 4, 1, 10),
        dt.datetime(2025, 1, 5, 21), dt.datetime(2025, 4, 4, 10, 15), dt.datetime(2025, 1, 23, 1),
        dt.datetime(2025, 1, 2), None, None, None, None, None, dt.datetime(2025, 3, 21, 8),
        dt.datetime(2024, 11, 16, 8),
    ]
    assert one_col(spark, ["01.04.2025"], lambda c: coerce_timestamp(c, day_first=True)) == [dt.datetime(2025, 4, 1)]


def test_parse_iso_timestamp(spark):
    got = one_col(spark, ["2025-04-01T10:00:00Z", "2025-04-01 10:00", "2025-04-01T10:00:00+03:00", "", "x"],
                  parse_iso_timestamp)
    assert got == ["2025-04-01T10:00:00+00:00", "2025-04-01T10:00:00+00:00", "2025-04-01T10:00:00+03:00", None, None]


def test_normalize_metric(spark):
    got = one_col(spark, ["T1 подачи", "Расход подачи", "Накопленный расход", "т2", "Давление воды",
                          "Температура подачи", "  ", None, "pump runtime", "Обратка", "G1"], normalize_metric)
    assert got == ["SUPPLY", "SUPPLY", "CONSUMPTION", "T2", "ДАВЛЕНИЕ_ВОДЫ", "SUPPLY", None, None,
                   "PUMP_RUNTIME_HOURS", "RETURN", "G1"]


def test_codes(spark):
    vals = ["Дом №5", "(A)", "---", "  ", None, "ИТП-1", "M-12-1-1", "Дом № 12 ", "ｍ－１"]
    assert one_col(spark, vals, normalize_entity_code) == [
        "ДОМ_NO5", "_A_", "_", None, None, "ИТП_1", "M_12_1_1", "ДОМ_NO_12", "M_1"]
    assert one_col(spark, vals, normalize_meter_code) == [
        "дом_no5", "_a_", "_", None, None, "итп_1", "m_12_1_1", "дом_no_12", "m_1"]
    # Cyrillic М stays a different letter from Latin M
    assert one_col(spark, ["М-1"], normalize_meter_code) == ["м_1"]


def test_resolve_columns_traps(spark):
    rows = [
        ("/d/a.xlsx", ["Date", "Time", "Value"]),
        ("/d/b.xlsx", ["Время", "Дата"]),
        ("/d/c.xlsx", ["Счётчик"]),
        ("/d/d.xlsx", ["timestamp", "units"]),
        ("/d/e.xlsx", ["№ п/п", "Дата", "Дом", "ИТП", "Счетчик", "Метрика", "Значение", "", "Ед. изм."]),
    ]
    raw = spark.createDataFrame(rows, "file_path string, headers array<string>")
    got = {r["file_path"]: r for r in resolve_columns(raw).collect()}
    assert got["/d/a.xlsx"]["ts_col"] == 2 and got["/d/a.xlsx"]["unit_col"] == 3
    assert got["/d/b.xlsx"]["ts_col"] == 2
    assert got["/d/c.xlsx"]["meter_col"] is None
    assert got["/d/d.xlsx"]["ts_col"] == 2
    e = got["/d/e.xlsx"]
    assert (e["ts_col"], e["building_col"], e["itp_col"], e["meter_col"], e["metric_col"], e["value_col"],
            e["unit_col"]) == (2, 3, 4, 5, 6, 7, 9)


def test_fill_identity(spark):
    files = spark.createDataFrame([("/x/ХВС апрель.xlsx",), ("/x/X.XLSX",), ("/x/a_гвс.csv",)], "file_path string")
    got = {r["file_path"]: tuple(r)[1:] for r in fill_identity(files).collect()}
    assert got["/x/ХВС апрель.xlsx"] == ("BUILDING_XVS", "BUILDING_XVS_ITP", "ХВС апрель", "CONSUMPTION")
    assert got["/x/X.XLSX"] == ("UNKNOWN", "UNKNOWN_ITP", "X.XLSX", "CONSUMPTION")
    assert got["/x/a_гвс.csv"] == ("BUILDING_GVS", "BUILDING_GVS_ITP", "a_гвс.csv", "CONSUMPTION")


def test_business_time_zone(spark):
    from meterflow.functions.timestamps import truncate_local

    got = one_col(spark, ["2025-04-04 10:15", "2025-04-04T10:15:00Z", "04.04.2025 01:00", "2025-04-04"],
                  lambda c: coerce_timestamp(c, tz="Europe/Moscow"))
    assert got == [dt.datetime(2025, 4, 4, 7, 15), dt.datetime(2025, 4, 4, 10, 15), dt.datetime(2025, 4, 3, 22, 0),
                   dt.datetime(2025, 4, 3, 21, 0)]
    day = one_col(spark, [dt.datetime(2025, 4, 3, 22, 0)], lambda c: truncate_local("day", c, "Europe/Moscow"), "timestamp")
    assert day == [dt.datetime(2025, 4, 3, 21, 0)]


def test_each_different_label_of_a_batch_is_normalized_once(monkeypatch):
    import unicodedata

    import pyarrow as pa

    from meterflow.functions import text

    seen = []

    class Counting:
        @staticmethod
        def normalize(form, label):
            seen.append(label)
            return unicodedata.normalize(form, label)

    monkeypatch.setattr(text, "unicodedata", Counting)
    assert text.nfkc.func(pa.array(["Дом №5", None, "Ⅷ", "Дом №5"])).to_pylist() == ["Дом No5", None, "VIII", "Дом No5"]
    assert text.nfkc.func(pa.array([None, None], pa.string())).to_pylist() == [None, None]
    assert seen == ["Дом №5", "Ⅷ"]


def test_code_text_of_each_label():
    import pyarrow as pa

    from meterflow.functions import text

    labels = pa.array([" Дом №5 ", None, "ИТП-1-2", "a_b — c", " ", "Дом №5"])
    assert text.code_text.func(labels).to_pylist() == ["Дом_No5", None, "ИТП_1_2", "a_b_c", "", "Дом_No5"]
