"""Corrected readings, named source headers, gateway telemetry and incident costs on small made-up rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tests.helpers import listing, sheet_rows

from meterflow.operators import core, parse
from meterflow.operators.reports import incident_impact
from meterflow.plans.corrections import apply_corrections
from meterflow.plans.pipeline import Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.streaming.telemetry import stream_meter_telemetry

HEADERS = ["timestamp", "building", "itp", "meter", "metric", "value", "unit"]


def row(ts, value, meter="M-1"):
    return [ts, "Дом 1", "ИТП-1-1", meter, "подача", value, "m3"]


def test_later_uploads_correct_facts_in_one_run_or_several(spark):
    paths = ["/data/raw/2025-04-06/b.xlsx", "/data/raw/2025-04-06/a.xlsx", "/data/raw/2025-04-07/c.xlsx"]
    files = [
        [row("2025-04-05 10:00", "1"), row("2025-04-05 11:00", "5")],
        [row("2025-04-05 10:00", "2"), row("2025-04-05 10:00", "2"), row("2025-04-05 11:00", "")],
        [row("2025-04-05 10:00", "1"), row("2025-04-06 10:00", "7")],
    ]
    sheets = sheet_rows(spark, paths[0], HEADERS, files[0])
    for path, rows in zip(paths[1:], files[1:], strict=True):
        sheets = sheets.union(sheet_rows(spark, path, HEADERS, rows))
    uploads = listing(spark, [(p, None, i + 1) for i, p in enumerate(paths)])

    def run(wh, known):
        chosen = F.col("file_path").isin(paths[:known])
        facts = apply_corrections(wh, Pipeline(sheets, uploads, file_filter=chosen, order=core.STREAM_ORDER))
        return sorted((r.ts.day, r.ts.hour, r.value, r.first_value, r.distinct_values, r.file_path) for r in facts.collect())

    expected = [(5, 10, 1.0, 1.0, 2, paths[2]), (5, 11, 5.0, 5.0, 1, paths[0]), (6, 10, 7.0, 7.0, 1, paths[2])]
    once, steps = (Warehouse(spark, tempfile.mkdtemp(prefix="corrections-")) for _ in range(2))
    assert run(once, 3) == expected
    assert run(steps, 1) == [(5, 10, 1.0, 1.0, 1, paths[0]), (5, 11, 5.0, 5.0, 1, paths[0])]
    assert run(steps, 3) == run(steps, 3) == expected
    for wh in (once, steps):
        replaced = wh.read("replaced_readings").select("value", "file_path").collect()
        assert sorted(tuple(r) for r in replaced) == [(1.0, paths[0]), (2.0, paths[1]), (2.0, paths[1])]
        assert sorted(r.supply for r in wh.read("daily_balance").collect()) == [6.0, 7.0]


def test_named_headers_and_day_first_dates(spark):
    split = sheet_rows(spark, "/data/raw/2025-04-06/a.xlsx", [" DATE", "Time", "Счётчик ", "value"],
                       [["01.04.2025", "10:00", "M-1", "1"], ["01.04.2025", " ", "M-1", "2"], ["4/1/2025", "11:00", "M-2", "3"]])
    plain = sheet_rows(spark, "/data/raw/2025-04-06/b.xlsx", HEADERS, [row("13.04.2025 10:00", "4", "M-3"), row("04.13.2025 10:00", "5", "M-4")])
    uploads = listing(spark, [("/data/raw/2025-04-06/a.xlsx", None, 1), ("/data/raw/2025-04-06/b.xlsx", None, 2)])
    named = {"meter": ["счётчик"], "date": ["date"], "time": ["time"]}
    parsed = Pipeline(split.union(plain), uploads, source_headers=named, day_first=True).parsed
    found = {r.value: (r.meter_code, r.ts) for r in parsed.collect()}
    april = lambda day, hour: dt.datetime(2025, 4, day, hour)
    assert found == {1.0: ("m_1", april(1, 10)), 2.0: ("m_1", None), 3.0: ("m_2", april(1, 11)), 4.0: ("m_3", april(13, 10)), 5.0: ("m_4", april(13, 10))}


def test_telemetry_keeps_first_arrivals_however_batches_fall(spark):
    at, schema = dt.datetime(2025, 1, 1, 5), "reading_id long, itp_label string, channel string, read_at timestamp, volume_m3 double, received_at timestamp"
    late = lambda minutes: at + dt.timedelta(minutes=minutes)
    parts = [
        [(5, "ИТП-1-1", "ХВС ИТП", at, 2.0, late(9)), (6, "ИТП-1-1", " ", at, 2.0, late(1)), (7, "ИТП-1-1", "ОДПУ ГВС", at, None, late(1))],
        [(4, "итп 1-1", " хвс итп ", at, -3.0, late(5)), (3, "ИТП-1-1", "ХВС ИТП", at, 4.0, late(9)), (8, " ", "ХВС ИТП", at, float("nan"), late(2))],
    ]
    data, one_run, two_runs = (tempfile.mkdtemp(prefix="telemetry-") for _ in range(3))

    def run(run_dir):
        return [(r.channel, r.ts, r.value, r.reading_id) for r in stream_meter_telemetry(spark, data, run_dir).collect()]

    add = lambda part: spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{data}/water_meter_readings.parquet")
    add(parts[0])
    assert run(two_runs) == [("хвс итп", at, 2.0, 5)]
    add(parts[1])
    assert run(two_runs) == run(two_runs) == run(one_run) == [("хвс итп", at, -3.0, 4)]
    reasons = {r.reading_id: r.reason for r in spark.read.parquet(f"{two_runs}/quarantine").collect()}
    assert reasons == {6: "no_channel", 7: "no_volume", 8: "no_substation,no_volume"}


def test_telemetry_renews_only_the_days_that_new_readings_touch(spark):
    data, run_dir = (tempfile.mkdtemp(prefix="telemetry-") for _ in range(2))
    schema = "reading_id long, itp_label string, channel string, read_at timestamp, volume_m3 double, received_at timestamp"
    day = lambda n, hour=5: dt.datetime(2025, 1, n, hour)

    def run(part):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{data}/water_meter_readings.parquet")
        return sorted((r.reading_id, r.ts, r.value) for r in stream_meter_telemetry(spark, data, run_dir).collect())

    files = lambda n: {f for f in os.listdir(f"{run_dir}/facts/day=2025-01-0{n}") if f.endswith(".parquet")}
    assert run([]) == []
    assert run([(1, "1-1", "ХВС", day(1), 1.0, day(9)), (2, "1-1", "ХВС", day(2), 2.0, day(9))]) == [(1, day(1), 1.0), (2, day(2), 2.0)]
    first, second = files(1), files(2)
    # Reading 3 came before reading 2 did, and reading 4 is of another hour.
    found = run([(3, "1-1", "ХВС", day(2), 3.0, day(8)), (4, "1-1", "ХВС", day(2, 6), 4.0, day(9))])
    assert found == [(1, day(1), 1.0), (3, day(2), 3.0), (4, day(2, 6), 4.0)]
    assert files(1) == first and not files(2) & second


def test_incident_cost_beyond_normal_loss(spark):
    hour = lambda h: dt.datetime(2025, 1, 1, h)
    losses = [("A", hour(h), loss) for h, loss in enumerate([1.0, 2.0, 10.0, 20.0, 3.0, 6.0])] + [("A2", hour(2), 5.0), ("B", hour(1), 1.0)]
    hourly = spark.createDataFrame(losses, "building_code string, hour timestamp, loss double")
    aliases = spark.createDataFrame([("A", "A"), ("A2", "A"), ("B", "B")], "building_code string, canonical_code string")
    marks = [
        (2, "A2", " Утечка ", hour(2), hour(3) + dt.timedelta(minutes=1), True, hour(4)),
        (1, "A2", " Утечка ", hour(2), hour(3) + dt.timedelta(minutes=1), True, hour(5)),
        (3, "B", "x", hour(0), None, True, None), (4, "B", None, hour(5), hour(5), True, None),
        (5, None, "x", hour(0), hour(1), True, None), (6, "A", "x", hour(0), hour(5), False, None), (7, "A", "x", hour(0), hour(5), None, None),
    ]
    marks = spark.createDataFrame(marks, "mark_id long, building_label string, kind string, started_at timestamp, ended_at timestamp, confirmed boolean, marked_at timestamp")
    found = sorted(tuple(r) for r in incident_impact(hourly, marks, aliases, "2025-01-02 00:00:00").collect())
    assert found == [
        (1, "A", "утечка", 2, 35.0, 2.5, 30.0), (3, "B", "x", 1, 1.0, None, None),
        (4, "B", None, 0, None, None, None), (5, None, "x", 0, None, None, None),
    ]


def test_named_headers_are_cleaned_once_for_all_roles(spark):
    rows = sheet_rows(spark, "/data/raw/2025-01-02/a.xlsx", [" Счётчик", "DATE", "time", "value", "счётчик", None], [["M-1", "02.01.2025", "3:00", "5", "M-2", "x"]])
    cells = parse.role_cells(rows, {"meter": ["№", "счётчик"], "date": ["date"], "time": ["time"]})
    assert cells.select("raw_meter", "raw_ts", "raw_value").first()[:] == ("M-1", "02.01.2025 3:00", "5")
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(") == 1
