"""Learned jobs against their accuracy targets on real tables (held-out week / period)."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import models
from meterflow.plans.pipeline import Inputs, Pipeline


def test_distances_stay_finite(spark):
    # Made-up balances of one building that keeps its level but for a few spikes.
    values = [10.0] * 20 + [-1e9, 1e200, float("-inf"), 10.0]
    rows = [("A", dt.datetime(2025, 1, 1 + i), v, v, v) for i, v in enumerate(values)]
    hourly = spark.createDataFrame(rows, "building_code string, ts timestamp, supply double, return double, loss double")
    found = {r.day.day: r.supply for r in models.daily_anomalies(hourly, dt.datetime(2025, 2, 1)).collect()}
    assert found[1] == 0 < found[21] < found[22] < found[23] < 1000


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive(spark, data_root, size):
    p = Pipeline.from_inputs(Inputs(spark, os.path.join(data_root, size)))
    fc = models.forecast_hourly_supply(p.hourly, *jobs.FORECAST_HORIZON)
    rows = fc.collect()
    assert rows and all(r["forecast_supply"] == r["forecast_supply"] and abs(r["forecast_supply"]) < float("inf") for r in rows)
    naive = models.seasonal_naive(p.hourly, fc)
    actual = p.hourly.select("building_code", "hour", F.col("supply").alias("actual"))
    ev = fc.join(naive, ["building_code", "hour"]).join(actual, ["building_code", "hour"])
    mae, naive_mae, n = ev.agg(
        F.avg(F.abs(F.col("forecast_supply") - F.col("actual"))),
        F.avg(F.abs(F.col("naive") - F.col("actual"))),
        F.count("*"),
    ).first()
    assert n > 0 and mae <= naive_mae


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_incident_risk_auc(spark, data_root, size):
    data_dir = os.path.join(data_root, size)
    risk = jobs.incident_risk_scores(spark, data_dir)
    labels = models.incident_hours(Inputs(spark, data_dir).incident_marks, jobs.OPEN_INCIDENT_END)
    scored = risk.join(labels.withColumn("label", F.lit(1.0)), ["building_code", "ts"], "left").fillna(
        0.0, subset=["label"]
    )
    r = scored.agg(F.min("risk"), F.max("risk"), F.min("ts")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    print(f"area under the curve, {size}: {auc:.3f}")
    assert auc >= 0.6
