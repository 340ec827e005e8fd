"""Reporting periods, night flow, balances by level, incident evidence, export revisions and level shifts,
each against plain Python on made-up rows."""

import datetime as dt
import itertools
import math
import random
import statistics
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.helpers import sheet_rows

from meterflow.operators import revisions
from meterflow.operators.balances import balance_by_level
from meterflow.operators.leaks import night_flow
from meterflow.operators.shifts import level_runs, level_shifts
from meterflow.streaming.periods import reporting_periods

START = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)
READINGS = "reading_id long, itp_label string, channel string, read_at timestamp, volume_m3 double, received_at timestamp"
FACTS = "building_code string, itp_code string, meter_code string, metric string, unit string, ts timestamp, value double"


def expected_periods(times):
    found = []
    for ts in sorted(set(times)):
        if found and ts - found[-1][-1] <= HOUR:
            found[-1].append(ts)
        else:
            found.append([ts])
    return [(p[0], p[-1], len(p), q[0] if q else None) for p, q in zip(found, [*found[1:], None], strict=True)]


def test_late_readings_join_periods(spark):
    draw = random.Random(3)
    times = [START + HOUR * draw.choice([n, n, n + 0.5]) for n in range(60) if draw.random() < 0.7]
    draw.shuffle(times)
    rows = [(i, "итп 1", "ХВС ИТП", ts, 1.0, START) for i, ts in enumerate(times + times[:9])] + [(99, "итп 1", "ХВС ИТП", START + 900 * HOUR, None, START)]
    root, run = tempfile.mkdtemp(prefix="periods-"), tempfile.mkdtemp(prefix="periods-run-")
    for start, end in ((0, 20), (20, 21), (21, len(rows))):
        spark.createDataFrame(rows[start:end], READINGS).coalesce(1).write.mode("append").parquet(f"{root}/water_meter_readings.parquet")
        found = reporting_periods(spark, root, run)
        known = [r[3] for r in rows[:end] if r[4] is not None]
        assert [tuple(r)[2:] for r in found.orderBy("period_start").collect()] == expected_periods(known)


def test_night_flow_frames_go_by_time(spark):
    draw, flows = random.Random(5), {}
    for hour in range(24 * 70):
        if draw.random() < 0.9 and not 24 * 20 < hour < 24 * 45:
            flows[START + hour * HOUR] = draw.choice([0.0, 1.0, 2.0, 4.0])
    facts = [("a", "хвс итп", ts, v) for ts, v in flows.items()] + [("a", "одпу гвс", START, 9.0), ("a", "хвс итп", START, -1.0), ("a", "хвс итп", START, math.inf)]
    nights = {}
    for day in range(72):
        date = START + dt.timedelta(days=day)
        hours = [date + h * HOUR for h in range(-2, 7)]
        sums = [sum(flows[t] for t in hours[i : i + 3]) for i in range(7) if all(t in flows for t in hours[i : i + 3])]
        if sums:
            nights[date.date()] = min(sums)
    expected = {}
    for night, flow in nights.items():
        before = [f for n, f in nights.items() if 1 <= (night - n).days <= 28]
        normal = statistics.median(before) if before else None
        expected[night] = (flow, normal, len(before), flow / normal if normal else None)
    found = night_flow(spark.createDataFrame(facts, "itp_code string, channel string, ts timestamp, value double"))
    assert {r.night: tuple(r)[2:] for r in found.collect()} == expected


def test_a_missing_district_is_not_a_total(spark):
    facts = [("b1", "i1", "m", "SUPPLY", None, START, 1.0), ("b1", "i2", "m", "RETURN", None, START + HOUR, 0.5), ("b2", "i3", "m", "SUPPLY", None, START, 4.0), ("b3", "i4", "m", "T1", None, START, 80.0)]
    districts = spark.createDataFrame([("b1", "Лесной"), ("b9", "Озёрный")], "building_code string, district string")
    found = {(r.level, r.district, r.building_code, r.itp_code): (r.supply, r["return"], r.loss) for r in balance_by_level(spark.createDataFrame(facts, FACTS), districts).collect()}
    assert found == {
        ("substation", "Лесной", "b1", "i1"): (1, 0, 1), ("substation", "Лесной", "b1", "i2"): (0, 0.5, -0.5), ("substation", None, "b2", "i3"): (4, 0, 4), ("substation", None, "b3", "i4"): (0, 0, 0),
        ("building", "Лесной", "b1", None): (1, 0.5, 0.5), ("building", None, "b2", None): (4, 0, 4), ("building", None, "b3", None): (0, 0, 0),
        ("district", "Лесной", None, None): (1, 0.5, 0.5), ("district", None, None, None): (4, 0, 4), ("town", None, None, None): (5, 0.5, 4.5),
    }


def test_revisions_count_repeated_rows(spark):
    files = {"/d/1/Отчёт.xlsx": [["1", "a"], ["1", "a "], ["2", None], ["3", "x"]], "/d/2/отчёт_испр.XLSX": [["1", "a"], [" 2"], ["2", ""], ["4", "\x01"]], "/d/3/отчёт.csv": [], "/d/3/other.csv": [["1", "a"]]}
    raw = None
    for path, rows in files.items():
        raw = (part := sheet_rows(spark, path, ["h", "i"], rows)) if raw is None else raw.union(part := sheet_rows(spark, path, ["h", "i"], rows))
    profiles = spark.createDataFrame([(p, p.split("/")[-1], START + i * HOUR, len(r)) for i, (p, r) in enumerate(files.items())] + [("/d/4/отчёт.xls", "отчёт.xls", START + 9 * HOUR, None)], "file_path string, file_name string, modified_at timestamp, rows int")
    pairs = revisions.versions(profiles)
    changes = revisions.row_changes(raw, pairs)
    one, two, three, _ = files
    assert {tuple(r) for r in revisions.revision_summary(pairs, changes).collect()} == {(two, one, 2, 2, 2), (three, two, 0, 0, 4)}
    assert Counter(r.new - r.old for r in changes.where(F.col("file_path") == two).collect()) == Counter({-1: 2, 1: 2})


def exhaustive(series, strength):
    n = len(series)
    noise = statistics.mean((a - b) ** 2 for a, b in itertools.pairwise(series)) / 2 if n > 1 else 0.0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [series[a:b] for a, b in zip((0, *cuts), (*cuts, n), strict=True)]
            cost = sum((x - statistics.mean(r)) ** 2 for r in runs for x in r) + len(runs) * strength * math.log(n) * noise
            found.append((round(cost, 9), len(runs), cuts))
    return [0, *min(found)[2]]


def test_level_shifts_equal_an_exhaustive_search(spark):
    draw = random.Random(9)
    series = [[draw.gauss(level, 0.3) for level in draw.choices([0, 0, 5, -3], k=3) for _ in range(draw.randint(1, 4))] for _ in range(60)] + [[1.0], [2.0] * 6, [0.0, 9.0]]
    for strength in (0.2, 1.0, 3.0):
        assert [level_runs(s, strength) for s in series] == [exhaustive(s, strength) for s in series]
    facts = [("b", "i", m, metric, None, START + dt.timedelta(days=d) + h * HOUR, v + h) for m, metric in (("m1", "T1"), ("m2", "PUMP_RUNTIME_HOURS")) for d, v in enumerate([1.0, 1.2, 0.9, 1.1] * 4 + [9.0, 9.1, 8.9, 9.2] * 4) for h in (0, 1)]
    found = [tuple(r) for r in level_shifts(spark.createDataFrame(facts, FACTS)).orderBy("first_day").collect()]
    day = lambda n: (START + dt.timedelta(days=n)).date()
    assert found == [("m1", day(0), day(15), 16, pytest.approx(1.55), None), ("m1", day(16), day(31), 16, pytest.approx(9.55), pytest.approx(8.0))]
    assert level_shifts(spark.createDataFrame(facts[:0], FACTS)).collect() == []
