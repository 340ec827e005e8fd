"""Calendar attributes and feature views for learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timestamps import local_to_utc, utc_to_local
from meterflow.operators.balances import attach_district, district_balance

CALENDAR_COLUMNS = ("ts", "day_night", "month", "season", "is_weekend")


def calendar_attributes(ts_col: str = "ts", day_start: int = 7, day_end: int = 22, tz: str = "UTC"):
    """Columns computed from an hourly timestamp in time zone ``tz``: day / night, month, season, weekend."""
    ts = utc_to_local(F.col(ts_col), tz)
    h, mo = F.hour(ts), F.month(ts)
    season = (
        F.when(mo.isin(12, 1, 2), "winter").when(mo.isin(3, 4, 5), "spring").when(mo.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )
    return [
        F.when((h >= day_start) & (h < day_end), "day").otherwise("night").alias("day_night"),
        mo.alias("month"),
        season.alias("season"),
        (F.weekday(ts) >= 5).alias("is_weekend"),
    ]


def time_attributes(balance: DataFrame, time_col: str, day_start: int = 7, day_end: int = 22, tz: str = "UTC") -> DataFrame:
    """Calendar of every hour of each day on which ``balance`` has rows.

    ``day_night`` is 'day' for ``day_start <= hour < day_end``; seasons are
    winter = Dec-Feb, spring, summer, autumn; weekend = Saturday and Sunday. A
    stray timestamp far away adds one day, not the span up to it.
    """
    days = balance.where(F.col(time_col).isNotNull()).select(F.date_trunc("day", utc_to_local(F.col(time_col), tz)).alias("day")).distinct()
    hours = days.select(F.explode(F.sequence("day", F.expr("day + INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("local"))
    return hours.select(local_to_utc(F.col("local"), tz).alias("ts")).select("ts", *calendar_attributes("ts", day_start, day_end, tz))


def attach_time_attributes(balance: DataFrame, time_col: str, day_start: int = 7, day_end: int = 22, tz: str = "UTC") -> DataFrame:
    """Add the calendar attributes of each row's own time; NULL where it has none."""
    names = CALENDAR_COLUMNS[1:]
    known = F.col(time_col).isNotNull()
    return balance.select("*", *(F.when(known, c).alias(n) for n, c in zip(names, calendar_attributes(time_col, day_start, day_end, tz), strict=True)))


def ml_by_building(balance: DataFrame, time_col: str, day_start: int = 7, day_end: int = 22, tz: str = "UTC") -> DataFrame:
    """Feature rows per (ts, building_code): the three balances, ``loss`` =
    mean of (supply - return) over the already-unique grain, plus calendar attributes."""
    feats = balance.select(
        F.col(time_col).alias("ts"),
        "building_code",
        "supply",
        "return",
        "consumption",
        (F.col("supply") - F.col("return")).alias("loss"),
    )
    return attach_time_attributes(feats, "ts", day_start, day_end, tz)


def ml_hourly_by_district(hourly: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per (ts, district_id): buildings reporting, sums and mean loss; sorted
    by ts, then district with NULL last."""
    return district_balance(attach_district(hourly, buildings, "hour")).orderBy(
        F.col("ts").asc(), F.col("district_id").asc_nulls_last()
    )
