"""Approximate aggregates against exact brute-force results on real tables."""

import os

from pyspark.sql import functions as F

from meterflow.operators import reports
from meterflow.plans.pipeline import Inputs, Pipeline


def test_approx_meters_reporting(spark, data_root):
    p = Pipeline.from_inputs(Inputs(spark, os.path.join(data_root, "sf0.01")))
    approx = reports.approx_meters_reporting(p.facts_attr, p.buildings)
    b = p.buildings.select(F.col("external_code").alias("building_code"), "district_id")
    exact = (
        p.facts_attr.join(b, "building_code", "left")
        .groupBy("district_id", F.date_trunc("day", "ts").alias("day"))
        .agg(F.count_distinct("meter_code").alias("exact"))
    )
    j = approx.join(exact, [approx.district_id.eqNullSafe(exact.district_id), approx.day == exact.day], "full_outer")
    rows = j.select("meters_approx", "exact").collect()
    assert rows and all(r["meters_approx"] is not None and r["exact"] is not None for r in rows)
    within = sum(abs(r["meters_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert within >= 0.95 * len(rows)
    assert all(r["meters_approx"] == r["exact"] for r in rows if r["exact"] <= 10)


def test_approx_value_quantiles(spark, data_root):
    p = Pipeline.from_inputs(Inputs(spark, os.path.join(data_root, "sf0.01")))
    got = {r["metric"]: r for r in reports.approx_value_quantiles(p.staged).collect()}
    values = {}
    for r in p.staged.select("metric", "value").collect():
        if r["value"] is not None and r["value"] == r["value"]:
            values.setdefault(r["metric"], []).append(r["value"])
    assert set(got) == set(values)
    for metric, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[metric]["n"] == n
        for col, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            v = got[metric][col]
            lo = sum(x < v for x in vs)
            hi = sum(x <= v for x in vs)
            target = q * n
            # some rank of v (ties give a range) lies within 1 % of n of the target rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (metric, col)
