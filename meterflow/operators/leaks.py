"""Night flow of cold water, whose rise over the weeks before is a usual sign of leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def night_flow(facts: DataFrame, channel: str = "хвс итп", night: tuple[int, int] = (22, 7), hours: int = 3, days: int = 28) -> DataFrame:
    """``itp_code, night, night_flow, normal_flow, nights_before, ratio`` per substation and night.

    ``facts`` are gateway readings (``itp_code, channel, ts, value``). A night bears the date on which
    it ends. Its flow is the lowest sum over ``hours`` successive clock hours that all have a reading;
    the normal flow is the median of the nights of the ``days`` before. Both frames go by time and not
    by row, so missing hours and nights don't stretch them.
    """
    begin, end = night
    usable = facts.where((F.col("channel") == channel) & (F.col("value") >= 0) & (F.col("value") < float("inf")))
    hour = F.date_trunc("hour", "ts")
    flows = usable.groupBy("itp_code", hour.alias("hour")).agg(F.sum("value").alias("flow"))
    # Moved on by the hours before midnight, a night lies within one date.
    moved = F.col("hour") + F.expr(f"INTERVAL {24 - begin} HOURS")
    flows = flows.withColumn("night", F.to_date(moved)).where(F.hour(moved) < 24 - begin + end)
    frame = Window.partitionBy("itp_code", "night").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * (hours - 1), 0)
    sums = flows.select("itp_code", "night", F.sum("flow").over(frame).alias("sum"), F.count("*").over(frame).alias("n"))
    nights = sums.where(F.col("n") == hours).groupBy("itp_code", "night").agg(F.min("sum").alias("night_flow"))
    before = Window.partitionBy("itp_code").orderBy(F.unix_date("night")).rangeBetween(-days, -1)
    found = nights.withColumns({"normal_flow": F.percentile("night_flow", F.lit(0.5)).over(before), "nights_before": F.count("*").over(before)})
    return found.withColumn("ratio", F.when(F.col("normal_flow") != 0, F.col("night_flow") / F.col("normal_flow")))
