"""Matching with a history, against a search through all of it; rows are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from meterflow.operators.asof import as_of_join
from meterflow.operators.registry import district_history


def test_latest_earlier_row_of_a_history(spark):
    draw, start = random.Random(6), dt.datetime(2024, 1, 1)
    when = lambda: draw.choice([None, *[start + dt.timedelta(days=d) for d in (0, 1, 1, 31, 31.5, 60, 200, 400)]])
    rows = [(i, draw.choice(["a", "b", None]), when()) for i in range(120)]
    history = [(draw.choice(["a", "b", "c", None]), when(), n, draw.choice(["x", None, "y"])) for n in range(25)]
    left, right = spark.createDataFrame(rows, "id long, key string, time timestamp"), spark.createDataFrame(history, "key string, since timestamp, n long, value string")
    for before in (False, True):
        found = {r.id: (r.n, r.value) for r in as_of_join(left, right, "key", "time", "since", ["n", "value"], before=before).collect()}
        expected = {}
        for i, key, time in rows:
            fit = [(s, n, v) for k, s, n, v in history if key and k == key and s and time and (s < time or s == time and not before)]
            expected[i] = max(fit, key=lambda f: f[:2])[1:] if fit else (None, None)
        assert found == expected


def test_a_building_that_moves_keeps_its_old_district_before(spark):
    hours = [("ДОМ_1", "2025-01-01 10:00:00", 1.0), ("ДОМ_1", "2025-01-01 12:00:00", 2.0), ("ДОМ_01", "2025-01-01 13:00:00", 4.0), ("ДОМ_2", "2025-01-01 13:00:00", 8.0), ("ДОМ_1", "2025-01-02 00:00:00", 16.0)]
    hourly = spark.createDataFrame(hours, "building_code string, hour string, supply double").selectExpr("building_code", "cast(hour as timestamp) hour", "supply", "0D `return`", "0D consumption", "supply loss")
    records = [(1, "дом 1", " Лесной", "2020-01-01"), (2, "Дом 01", "ОЗЁРНЫЙ", "2025-01-01 12:00:00"), (3, "дом 1", " ", "2025-01-01 12:30:00"), (4, "дом 2", "Лесной", "2025-01-01 14:00:00")]
    registry = spark.createDataFrame(records, "record_id long, building_label string, district string, valid_from string").withColumn("valid_from", F.col("valid_from").cast("timestamp"))
    aliases = spark.createDataFrame([("ДОМ_1", "ДОМ_1"), ("ДОМ_01", "ДОМ_1")], "building_code string, canonical_code string")
    found = {(r.day.day, r.district): (r.buildings, r.supply) for r in district_history(hourly, registry, aliases).collect()}
    assert found == {(1, "лесной"): (1, 1.0), (1, "озёрный"): (1, 6.0), (1, None): (1, 8.0), (2, "озёрный"): (1, 16.0)}
