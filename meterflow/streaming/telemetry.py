"""Gateway readings taken into facts as they arrive.

Every micro-batch writes its first readings, and the rows it rejects, to folders of
its own, so a batch that runs again after a stop replaces what it wrote. Then it renews the
facts of the days that its readings touch, and no others. The facts are the first arrivals
over all batches: how the rows were split into batches makes no difference, and a reading of
any age counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.codes import normalize_entity_code
from meterflow.functions.text import blank_to_null
from meterflow.operators.core import first_by_key
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage, table_path, use_utc
from meterflow.streaming.incremental import file_stream

KEY = ("itp_code", "channel", "ts")
ARRIVAL = ("received_at", "reading_id")
DAY = "day"


def checked_readings(readings: DataFrame) -> DataFrame:
    """Normalized readings with the ``reason`` why one can't be a fact (NULL if it can)."""
    rows = readings.select(
        normalize_entity_code(F.col("itp_label")).alias("itp_code"), F.lower(blank_to_null(F.col("channel"))).alias("channel"),
        F.col("read_at").alias("ts"), F.col("volume_m3").alias("value"), *ARRIVAL,
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("itp_code").isNull(), "no_substation"),
        F.when(F.col("channel").isNull(), "no_channel"),
        F.when(F.col("value").isNull() | F.isnan("value"), "no_volume"),
    )
    return rows.withColumn("reason", F.when(reason != "", reason))


def first_readings(rows: DataFrame) -> DataFrame:
    """The reading of each substation, channel and time that arrived first."""
    keyed = rows.withColumns({f"_{c}": F.col(c) for c in ARRIVAL})
    return first_by_key(keyed, KEY, ["value", *(f"_{c}" for c in ARRIVAL)], ARRIVAL).withColumnsRenamed({f"_{c}": c for c in ARRIVAL})


def day_of(ts: Column) -> Column:
    """The day that a reading is stored under; readings without a time share one before all others."""
    return F.coalesce(F.to_date(ts), F.lit("0001-01-01").cast("date"))


def by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their day, gathered so that each day is written to few files."""
    return rows.withColumn(DAY, day_of(F.col("ts"))).hint("rebalance", DAY)


def stream_meter_telemetry(spark: SparkSession, data_dir: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available rows of ``water_meter_readings``; returns
    ``itp_code, channel, ts, value, reading_id`` of all facts so far.

    A later call with the same ``run_dir`` takes only what is new.
    """
    use_utc(spark)
    schema = spark.read.parquet(table_path(data_dir, "water_meter_readings")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    wh = Warehouse(spark, run_dir)
    for name in ("arrivals", "facts"):
        # Gives both tables their columns before the first reading comes.
        wh.overwrite_partitions(name, by_day(first_readings(checked_readings(spark.createDataFrame([], schema)))), DAY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(checked_readings(batch))
        rows.where("reason is not null").write.mode("overwrite").parquet(wh.path(f"quarantine/batch={batch_id}"))
        new = by_day(first_readings(rows.where("reason is null")))
        new.write.mode("overwrite").partitionBy(DAY).parquet(wh.path(f"arrivals/batch={batch_id}"))
        touched = rows.where("reason is null").select(day_of(F.col("ts")))
        wh.overwrite_partitions("facts", by_day(first_readings(wh.read_days("arrivals", touched, DAY))), DAY)

    query = (
        file_stream(reader, data_dir, "water_meter_readings").writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("facts").select(*KEY, "value", "reading_id")
