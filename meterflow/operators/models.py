"""Learned jobs: hourly supply forecasts and incident risk scores.

The forecast is a robust level per building that weighs recent hours more. The risk
model is an MLlib logistic regression over building days, labelled from dispatcher marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code
from meterflow.functions.numbers import asinh
from meterflow.session import cut_lineage


def forecast_hourly_supply(hourly: DataFrame, horizon_start: str, horizon_end: str, min_days: int = 14, half_life_days: float = 28.0) -> DataFrame:
    """Hourly supply forecast per building for ``[horizon_start, horizon_end]``.

    Trained on all rows before ``horizon_start``; only buildings with at least
    ``min_days`` distinct training days are forecast. A building's supply switches
    between levels depending on which of its meters report, so the forecast is a
    level, not a profile. It is the weighted mean on the inverse hyperbolic sine scale,
    where sensor spikes count little; a row's weight halves every ``half_life_days``.
    """
    start, end = (F.to_timestamp(F.lit(t)) for t in (horizon_start, horizon_end))
    age = (F.unix_timestamp(start) - F.unix_timestamp("hour")) / 86400
    weight = F.pow(F.lit(2.0), -age / half_life_days)
    usable = F.col("supply").isNotNull() & ~F.isnan("supply")
    level = F.sinh(F.try_divide(F.sum(F.when(usable, weight * asinh(F.col("supply")))), F.sum(F.when(usable, weight))))
    levels = (
        hourly.where(F.col("hour") < start).groupBy("building_code")
        .agg(F.count_distinct(F.to_date("hour")).alias("days"), F.coalesce(level, F.lit(0.0)).alias("forecast_supply"))
        .where(F.col("days") >= min_days)
    )
    return levels.select("building_code", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour"), "forecast_supply")


def seasonal_naive(hourly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Baseline: supply at the same hour seven days earlier, 0 if missing."""
    prev = hourly.select("building_code", (F.col("hour") + F.expr("INTERVAL 7 DAYS")).alias("hour"),
                         F.col("supply").alias("naive"))
    return forecast.join(prev, ["building_code", "hour"], "left").select(
        "building_code", "hour", F.coalesce("naive", F.lit(0.0)).alias("naive")
    )


def incident_hours(marks: DataFrame, open_end: str) -> DataFrame:
    """Building-hours covered by a confirmed incident: ``building_code, ts``.

    A mark covers the hours overlapping ``[started_at, ended_at)``; open marks
    end at ``open_end``. Marks entered twice cover the same hours once.
    Unreviewed marks and false alarms cover nothing.
    """
    end = F.coalesce(F.col("ended_at"), F.to_timestamp(F.lit(open_end)))
    confirmed = marks.where(F.col("confirmed") == F.lit(True)).select(
        normalize_entity_code(F.col("building_label")).alias("building_code"),
        F.date_trunc("hour", "started_at").alias("h0"),
        (end - F.expr("INTERVAL 1 MICROSECOND")).alias("last"),
    ).where(F.col("last") >= F.col("h0"))
    return confirmed.select(
        "building_code",
        F.explode(F.sequence("h0", F.date_trunc("hour", "last"), F.expr("INTERVAL 1 HOUR"))).alias("ts"),
    ).distinct()


BALANCES = ("supply", "return", "loss")
FEATURES = ("known", *BALANCES)


def daily_anomalies(ml_hourly: DataFrame, before) -> DataFrame:
    """``building_code, day`` and how far each balance lay from the building's usual level that day.

    The usual level is the median over the hours ``before`` a time, and the distance
    is measured in median deviations on the inverse hyperbolic sine scale.
    """
    past = ml_hourly.where(F.col("ts") < before)
    levels = past.groupBy("building_code").agg(*(F.percentile(c, 0.5).alias(f"{c}_level") for c in BALANCES))
    spreads = past.join(levels, "building_code").groupBy("building_code").agg(
        *(F.percentile(F.abs(F.col(c) - F.col(f"{c}_level")), 0.5).alias(f"{c}_spread") for c in BALANCES)
    )
    usual = levels.join(spreads, "building_code")
    distance = [F.avg(F.abs(asinh((F.col(c) - F.col(f"{c}_level")) / (F.col(f"{c}_spread") + 1e-3)))).alias(c) for c in BALANCES]
    return ml_hourly.join(usual, "building_code", "left").groupBy("building_code", F.to_date("ts").alias("day")).agg(*distance)


def known_incidents(days: DataFrame, incident_days: DataFrame, split_day, period: int, half_life: float) -> DataFrame:
    """Adds ``known``: the incident hours of the building known when the day's period began, fading with their age.

    Periods of ``period`` days end at the split, and all days after it count as one,
    so training days see as little of the recent past as scored ones do.
    """
    periods = F.least(F.floor(F.datediff("day", split_day) / period), F.lit(0)).cast("int")
    days = days.withColumn("start", F.date_add(split_day, periods * period))
    faded = F.col("hours") * F.pow(F.lit(2.0), -F.datediff("start", "incident_day") / half_life)
    known = (
        days.select("building_code", "start").distinct()
        .join(incident_days.withColumnRenamed("day", "incident_day"), "building_code")
        .where(F.col("incident_day") < F.col("start"))
        .groupBy("building_code", "start").agg(F.log1p(F.sum(faded)).alias("known"))
    )
    return days.join(known, ["building_code", "start"], "left").drop("start")


def incident_risk_scores(ml_hourly: DataFrame, marks: DataFrame, split: str, open_end: str, period: int = 15, half_life: float = 30.0) -> DataFrame:
    """Probability of an incident per building-hour from ``split`` on; the hours of a day share it.

    The model learns from every building day between the first confirmed incident and
    ``split``, with or without readings, since meters often fall silent during an
    incident. It knows the building's earlier incidents (:func:`known_incidents`) and
    the day's balances (:func:`daily_anomalies`). Without earlier incidents the risk is 0.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cut = F.to_timestamp(F.lit(split))
    split_day = F.to_date(cut)
    hours = ml_hourly.where(F.col("ts") >= cut).select("building_code", "ts")
    incident_days = cut_lineage(
        incident_hours(marks, open_end).where(F.col("building_code").isNotNull() & (F.col("ts") < cut))
        .groupBy("building_code", F.to_date("ts").alias("day")).agg(F.count("*").alias("hours"))
    )
    first = incident_days.agg(F.min("day")).first()[0]
    if first is None:
        return hours.withColumn("risk", F.lit(0.0))

    anomalies = cut_lineage(daily_anomalies(ml_hourly, cut))
    buildings = anomalies.select("building_code").union(incident_days.select("building_code")).distinct()
    past = buildings.select("building_code", F.explode(F.sequence(F.lit(first), F.date_sub(split_day, 1))).alias("day"))
    days = past.union(anomalies.where(F.col("day") >= split_day).select("building_code", "day"))
    rows = (
        known_incidents(days, incident_days, split_day, period, half_life)
        .join(anomalies, ["building_code", "day"], "left")
        .join(incident_days, ["building_code", "day"], "left")
        .withColumn("label", F.col("hours").isNotNull().cast("double"))
        .fillna(0.0, subset=list(FEATURES))
    )
    rows = cut_lineage(rows.select("building_code", "day", "label", *FEATURES))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(rows.where(F.col("day") < split_day))
    scored = model.transform(rows.where(F.col("day") >= split_day)).select("building_code", "day", vector_to_array("probability")[1].alias("risk"))
    return hours.withColumn("day", F.to_date("ts")).join(scored, ["building_code", "day"]).select("building_code", "ts", "risk")
