"""Reports on small hand-made facts and balances, against brute-force results."""

import datetime as dt
import statistics

from meterflow.operators import reports

T = dt.datetime


def test_counter_resets(spark):
    facts = spark.createDataFrame(
        [("m", "B", T(2025, 1, 1, h), v, "PUMP_RUNTIME_HOURS") for h, v in [(0, 10.0), (1, 11.0), (2, 3.0), (3, 4.0), (5, 4.0)]]
        + [("x", "B", T(2025, 1, 1, 0), 5.0, "SUPPLY"), ("x", "B", T(2025, 1, 1, 1), 1.0, "SUPPLY")],
        "meter_code string, building_code string, ts timestamp, value double, metric string",
    )
    got = [tuple(r) for r in reports.counter_resets(facts).collect()]
    assert got == [("m", "B", T(2025, 1, 1, 1), T(2025, 1, 1, 2), 11.0, 3.0, 8.0)]


def test_top_loss_and_anomalies(spark):
    rows = [("B%02d" % i, T(2025, 1, 1), 0.0, 0.0, 0.0, float(i % 4)) for i in range(12)]
    daily = spark.createDataFrame(rows, "building_code string, day timestamp, supply double, return double, "
                                        "consumption double, loss double")
    top = [(r["rank"], r["building_code"]) for r in reports.top_loss_buildings_daily(daily).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[5], r[0]))[:10]
    assert top == [(i + 1, r[0]) for i, r in enumerate(expected)]

    losses = [1.0, 2.0, 2.0, 3.0, 2.5, 40.0, 1.5, 2.2]
    hourly = spark.createDataFrame(
        [("B", T(2025, 1, 1, h), 0.0, 0.0, 0.0, v) for h, v in enumerate(losses)],
        "building_code string, hour timestamp, supply double, return double, consumption double, loss double",
    )
    med = statistics.median(losses)
    mad = statistics.median(abs(v - med) for v in losses)
    flagged = [v for v in losses if abs(v - med) / (1.4826 * mad) > 3.5]
    got = reports.loss_anomaly_flags(hourly).collect()
    assert [r["loss"] for r in got] == flagged
    assert abs(got[0]["median_loss"] - med) < 1e-12 and abs(got[0]["mad"] - mad) < 1e-12


def test_alias_components(spark):
    staged = spark.createDataFrame(
        [("A", "I1"), ("B", "I1"), ("B", "I2"), ("C", "I2"), ("D", "I3"), ("E", "I4"), ("D", "I4")],
        "building_code string, itp_code string",
    )
    got = {r["building_code"]: (r["component"], r["component_size"]) for r in reports.building_alias_components(staged).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


def test_a_spike_or_dip_is_no_reset(spark):
    series = {"spike": [10, 99999, 11, 12], "dip": [10, 11, 0, 12, 13], "noise": [100, 99.5, 100, 101], "reset": [50, 51, 0, 1, 2]}
    rows = [(m, "B", T(2025, 1, 1, h), float(v), "PUMP_RUNTIME_HOURS") for m, values in series.items() for h, v in enumerate(values)]
    facts = spark.createDataFrame(rows, "meter_code string, building_code string, ts timestamp, value double, metric string")
    assert [(r.meter_code, r.value) for r in reports.counter_resets(facts).collect()] == [("reset", 0.0)]


def test_pump_stop_hours(spark):
    pump = [(0, 10.0), (1, 11.0), (2, 11.2), (4, 11.2), (5, 11.2), (6, 3.0)]
    rows = [("I", "p", T(2025, 1, 1, h, 5), v, "PUMP_RUNTIME_HOURS") for h, v in pump]
    rows += [("I", "s", T(2025, 1, 1, h), 2.0, "SUPPLY") for h in (0, 1, 2, 4, 6)] + [("J", "s2", T(2025, 1, 1, 5), 2.0, "SUPPLY")]
    facts = spark.createDataFrame(rows, "itp_code string, meter_code string, ts timestamp, value double, metric string")
    assert [(r.hour, r.counter, r.supply) for r in reports.pump_stop_hours(facts).collect()] == [(T(2025, 1, 1, 2), 11.2, 2.0)]


def test_cold_and_hot_are_compared_on_shared_hours(spark):
    rows = []
    for day, (cold, hot) in enumerate([(10.0, 10.5), (10.0, 5.0)], 1):
        for hour in range(14):
            rows.append(("ИТП-1-1", "хвс итп ", T(2025, 1, day, hour), cold))
            if hour != 3:
                rows.append(("итп 1-1", "ОДПУ ГВС", T(2025, 1, day, hour), hot))
    rows += [("ИТП-1-1", "ОДПУ ГВС", T(2025, 1, 2, 3), None), ("ИТП-1-1", "ОДПУ ГВС", T(2025, 1, 2, 20), 99.0)]
    readings = spark.createDataFrame([(i, *r, r[2]) for i, r in enumerate(rows)], "reading_id long, itp_label string, channel string, read_at timestamp, volume_m3 double, received_at timestamp")
    got = reports.cold_hot_mismatch(readings).collect()
    assert [(r.day, r.hours, r.cold_m3, r.hot_m3, r.rel_diff) for r in got] == [(T(2025, 1, 2), 13, 130.0, 65.0, 0.5)]


def test_a_day_with_an_outage_of_one_meter_still_raises_an_alert(spark):
    rows = [("ХВС ИТП", h, 10.0) for h in range(24)] + [("ОДПУ ГВС", h, 4.0) for h in range(3)]
    readings = spark.createDataFrame([(i, "1-1", c, T(2025, 1, 1, h), v, T(2025, 1, 1, h)) for i, (c, h, v) in enumerate(rows)], "reading_id long, itp_label string, channel string, read_at timestamp, volume_m3 double, received_at timestamp")
    assert [(r.hours, r.cold_m3, r.hot_m3, r.rel_diff) for r in reports.cold_hot_mismatch(readings).collect()] == [(3, 30.0, 12.0, 0.6)]


def test_alias_resolution_follows_the_latest_record(spark):
    components = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "C")], "building_code string, component string")
    records = [(1, 10, "B", T(2024, 1, 1)), (2, None, "b", T(2025, 1, 1)), (3, 11, "A", T(2024, 6, 1)), (4, 12, "Z", T(2026, 1, 1))]
    registry = spark.createDataFrame(records, "record_id long, unom long, building_label string, valid_from timestamp")
    got = sorted(tuple(r) for r in reports.building_alias_resolution(components, registry).collect())
    assert got == [("A", "B", 2, None), ("B", "B", 2, None), ("C", "C", None, None)]
