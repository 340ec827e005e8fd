"""Matching rows with the latest earlier row of a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, history: DataFrame, key, time: str, since: str, values, order=(), before: bool = False, span: str = "month") -> DataFrame:
    """Add to each row the ``values`` of its key's latest ``history`` row with ``since <= time``.

    With ``before`` the history row must be earlier than ``time``. Ties go to the larger ``order``
    columns. Rows without a match get NULL, and so do those with a missing key or time. A missing
    ``since`` never matches. ``key`` and ``values`` are column names; the values are new to ``rows``.

    Both sides are sorted by time within a key and a calendar ``span``, so a key with very many
    rows is spread over many tasks. What a span starts with is carried over from the last history
    row of each earlier span.
    """
    key = [key] if isinstance(key, str) else list(key)
    fields = F.struct(F.col(since).alias("at"), *(F.col(c).alias(f"order{i}") for i, c in enumerate(order)), *values)
    known = history.where(F.col(since).isNotNull()).select(*key, F.date_trunc(span, since).alias("_span"), fields.alias("_found"))

    latest = known.groupBy(*key, "_span").agg(F.max("_found").alias("_found"))
    asked = rows.where(F.col(time).isNotNull()).select(*key, F.date_trunc(span, time).alias("_span")).distinct()
    earlier = Window.partitionBy(*key).orderBy("_span").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marks = latest.select(*key, "_span", "_found", F.lit(False).alias("_asks")).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    # A span's own last row is not what it starts with, so each row counts from the next span on.
    shifted = marks.withColumn("_span", F.when(F.col("_asks"), F.col("_span")).otherwise(F.col("_span") + F.expr("INTERVAL 1 MICROSECOND")))
    carried = shifted.withColumn("_found", F.max("_found").over(earlier)).where("_asks").where("_found is not null").select(*key, "_span", "_found")

    side = F.lit(0 if before else 2)
    timeline = known.unionByName(carried).select(*key, "_span", F.col("_found.at").alias("_at"), F.lit(1).alias("_side"), "_found", F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row"))
    questions = rows.select(*key, F.date_trunc(span, time).alias("_span"), F.col(time).alias("_at"), side.alias("_side"), F.lit(None).cast(known.schema["_found"].dataType).alias("_found"), F.struct("*").alias("_row"))
    so_far = Window.partitionBy(*key, "_span").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = timeline.unionByName(questions).withColumn("_found", F.max("_found").over(so_far)).where("_row is not null")
    usable = F.col("_at").isNotNull()
    for column in key:
        usable &= F.col(column).isNotNull()
    return matched.select("_row.*", *(F.when(usable, F.col("_found")[v]).alias(v) for v in values))
