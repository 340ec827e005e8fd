"""Unbroken reporting periods of gateway meters, kept up to date as readings arrive in any order.

Each micro-batch forms the periods of its new readings and merges them with those known
before, so a late reading that fills a gap joins the periods on both sides, however old it
is. The hours already counted are stored by day, and only the days that a batch touches are
read. What batch ``n`` writes depends on earlier batches alone, so it can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import cut_lineage, is_folder, table_path, use_utc
from meterflow.streaming.incremental import file_stream
from meterflow.streaming.telemetry import checked_readings

METER = ("itp_code", "channel")
PERIOD = "itp_code string, channel string, period_start timestamp, last_ts timestamp, readings long"


def periods_of(hours: DataFrame, gap: str) -> DataFrame:
    """The periods of distinct readings: each is at most ``gap`` after the one before."""
    # A session ends before its last row plus the gap, and a reading right there still belongs to it.
    session = F.session_window("ts", f"{gap} 1 microsecond")
    return hours.groupBy(*METER, session).agg(F.min("ts").alias("period_start"), F.max("ts").alias("last_ts"), F.count("*").alias("readings")).drop("session_window")


def merged(periods: DataFrame, gap: str) -> DataFrame:
    """Join periods that overlap or are at most ``gap`` apart."""
    in_order = Window.partitionBy(*METER).orderBy("period_start", "last_ts")
    reached = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = periods.withColumn("starts", (reached.isNull() | (F.col("period_start") > reached + F.expr(f"INTERVAL {gap}"))).cast("int"))
    numbered = starts.withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*METER, "number").agg(F.min("period_start").alias("period_start"), F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings")).drop("number")


def reporting_periods(spark: SparkSession, data_dir: str, run_dir: str, gap: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """``itp_code, channel, period_start, last_ts, readings, next_start`` of every period so far.

    The outage after a period lies between ``last_ts`` and ``next_start``, which is NULL for a meter's last period.
    """
    use_utc(spark)
    reader = spark.readStream.schema(spark.read.parquet(table_path(data_dir, "water_meter_readings")).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usable = checked_readings(batch).where("reason is null")
        hours = cut_lineage(usable.select(*METER, "ts", F.to_date("ts").alias("day")).distinct())
        if is_folder(spark, f"{run_dir}/hours"):
            days = [r.day for r in hours.select("day").distinct().collect()]
            counted = spark.read.schema(hours.schema.add("batch", "long")).parquet(f"{run_dir}/hours").where((F.col("batch") < batch_id) & F.col("day").isin(days))
            hours = cut_lineage(hours.join(counted, [*METER, "ts"], "left_anti")) if days else hours
        hours.write.mode("overwrite").partitionBy("day").parquet(f"{run_dir}/hours/batch={batch_id}")
        found = periods_of(hours, gap)
        if is_folder(spark, f"{run_dir}/periods/batch={batch_id - 1}"):
            found = merged(found.unionByName(spark.read.schema(PERIOD).parquet(f"{run_dir}/periods/batch={batch_id - 1}")), gap)
        found.write.mode("overwrite").parquet(f"{run_dir}/periods/batch={batch_id}")

    stream = file_stream(reader, data_dir, "water_meter_readings")
    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if not is_folder(spark, f"{run_dir}/periods"):
        return spark.createDataFrame([], f"{PERIOD}, next_start timestamp")
    written = spark.read.schema(f"{PERIOD}, batch long").parquet(f"{run_dir}/periods")
    latest = written.where(F.col("batch") == written.agg(F.max("batch")).first()[0]).drop("batch")
    return latest.withColumn("next_start", F.lead("period_start").over(Window.partitionBy(*METER).orderBy("period_start")))
