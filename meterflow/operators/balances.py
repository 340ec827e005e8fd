"""Supply, return, consumption and loss balances per building and time bucket.

Balances are conditional sums over facts whose meter metric is exactly
SUPPLY, RETURN or CONSUMPTION (case-sensitive; units are not checked). A
bucket with only other metrics gives an all-zero row; a bucket without facts
gives no row; ``loss = supply - return`` may be negative. Each is one hash
aggregation with map-side partial sums, so hot buildings are pre-aggregated
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timestamps import truncate_local

BALANCE_METRICS = {"supply": "SUPPLY", "return": "RETURN", "consumption": "CONSUMPTION"}


def measurements_flat(facts_attr: DataFrame) -> DataFrame:
    """One row per fact with its building, substation and meter codes;
    ``metric = coalesce(meter metric, unit, '')`` and ``timestamp`` = fact ts."""
    return facts_attr.select(
        "building_code",
        "itp_code",
        "meter_code",
        F.coalesce("metric", "unit", F.lit("")).alias("metric"),
        F.col("ts").alias("timestamp"),
        "value",
        "unit",
    )


def _balance(flat: DataFrame, grain: str, out: str, tz: str = "UTC") -> DataFrame:
    sums = [
        F.sum(F.when(F.col("metric") == m, F.col("value")).otherwise(F.lit(0.0))).alias(name)
        for name, m in BALANCE_METRICS.items()
    ]
    return (
        flat.groupBy("building_code", truncate_local(grain, F.col("timestamp"), tz).alias(out))
        .agg(*sums)
        .withColumn("loss", F.col("supply") - F.col("return"))
    )


def daily_balance(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per building and day (in ``tz``, default UTC): ``building_code, day, supply, return, consumption, loss``."""
    return _balance(flat, "day", "day", tz)


def hourly_balance(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per building and hour: ``building_code, hour, supply, return, consumption, loss``."""
    return _balance(flat, "hour", "hour", tz)


def daily_from_hourly(hourly: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily balance rolled up from the hourly balance (same result as
    :func:`daily_balance`, from the much smaller hourly table)."""
    return (
        hourly.groupBy("building_code", truncate_local("day", F.col("hour"), tz).alias("day"))
        .agg(*(F.sum(c).alias(c) for c in BALANCE_METRICS))
        .withColumn("loss", F.col("supply") - F.col("return"))
    )


def building_monthly_balance(daily: DataFrame) -> DataFrame:
    """Per building and calendar month (first day, UTC): days reported and summed balances."""
    return (
        daily.groupBy("building_code", F.trunc(F.to_date("day"), "month").alias("month"))
        .agg(
            F.count("*").alias("days"),
            *(F.sum(c).alias(c) for c in BALANCE_METRICS),
        )
        .withColumn("loss", F.col("supply") - F.col("return"))
    )


def attach_district(balance: DataFrame, buildings: DataFrame, time_col: str = "hour") -> DataFrame:
    """Inner join of balance rows to buildings on the code; unknown buildings are dropped
    and ``loss`` is recomputed as ``supply - return``."""
    b = buildings.select(F.col("external_code").alias("building_code"), "district_id")
    return balance.join(b, "building_code", "inner").select(
        F.col(time_col).alias("ts"),
        "district_id",
        "building_code",
        "supply",
        "return",
        "consumption",
        (F.col("supply") - F.col("return")).alias("loss"),
    )


def district_balance(with_district: DataFrame) -> DataFrame:
    """Per (ts, district_id), NULL district its own group: buildings reporting,
    summed balances and the mean building loss.

    Input rows are unique per (ts, building_code), so the exact distinct
    building count equals the row count and needs no distinct aggregation.
    """
    return with_district.groupBy("ts", "district_id").agg(
        F.count("building_code").alias("buildings_reporting"),
        F.sum("consumption").alias("sum_consumption"),
        F.sum("supply").alias("sum_supply"),
        F.sum("return").alias("sum_return"),
        F.avg("loss").alias("avg_loss"),
    )


def district_daily_balance(daily: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per district and day: ``district_id, day, buildings_reporting, supply, return, consumption, avg_loss``."""
    d = district_balance(attach_district(daily, buildings, "day"))
    return d.select(
        "district_id",
        F.col("ts").alias("day"),
        "buildings_reporting",
        F.col("sum_supply").alias("supply"),
        F.col("sum_return").alias("return"),
        F.col("sum_consumption").alias("consumption"),
        "avg_loss",
    )


def balance_by_level(facts_attr: DataFrame, districts: DataFrame) -> DataFrame:
    """Daily balances of substations, buildings, districts and the whole town:
    ``day, level, district, building_code, itp_code, supply, return, consumption, loss``.

    ``districts`` has one ``district`` per ``building_code``. ``level`` tells the total of the
    buildings without a district from that of the town; both have no ``district``.
    """
    sums = [F.sum(c).alias(c) for c in BALANCE_METRICS]
    flat = measurements_flat(facts_attr)
    metric = {name: F.sum(F.when(F.col("metric") == m, F.col("value")).otherwise(F.lit(0.0))).alias(name) for name, m in BALANCE_METRICS.items()}
    # Summed by substation first, so that only these few rows are repeated for each level.
    daily = flat.groupBy(F.date_trunc("day", "timestamp").alias("day"), "building_code", "itp_code").agg(*metric.values())
    daily = daily.join(districts.select("building_code", "district"), "building_code", "left")
    columns = ["district", "building_code", "itp_code"]
    grouped = daily.groupingSets([["day", *columns[:n]] for n in (3, 2, 1, 0)], "day", *columns).agg(F.grouping_id().alias("left_out"), *sums)
    level = F.element_at(F.create_map(*(F.lit(x) for x in (0, "substation", 1, "building", 3, "district", 7, "town"))), F.col("left_out").cast("int"))
    return grouped.select("day", level.alias("level"), *columns, *BALANCE_METRICS, (F.col("supply") - F.col("return")).alias("loss"))
