"""Gateway readings watched meter by meter, with timers that fire when nothing arrives.

Both streams here take readings in the order of their arrival. The clock is the latest
arrival of any meter: it wakes a meter's timer although the meter itself sends nothing.
State lives in the query's checkpoint, so a restart goes on where the last run stopped.
Every micro-batch writes its output to a folder of its own and replaces it when it runs
again, so nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from meterflow.session import table_path, use_utc
from meterflow.streaming.incremental import file_stream
from meterflow.streaming.telemetry import checked_readings

HOUR = 3_600_000_000
DAY = 24 * HOUR
COLD, HOT = "хвс итп", "одпу гвс"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession):
    """Keep state in RocksDB, which keyed state with timers needs, and restore the setting afterwards."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def arriving(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Checked readings as a stream whose clock is the time of arrival, in microseconds beside it."""
    reader = spark.readStream.schema(spark.read.parquet(table_path(data_dir, "water_meter_readings")).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    readings = checked_readings(file_stream(reader, data_dir, "water_meter_readings"))
    # Readings that arrive in the very millisecond at which the last batch ended are still in time.
    return readings.withWatermark("received_at", "1 millisecond").withColumn("arrived", F.unix_micros("received_at"))


def run_to_end(stream: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Process all that is available; returns everything that this and earlier runs wrote."""
    output = f"{run_dir}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{run_dir}/checkpoint-{name}").trigger(availableNow=True).start()
    query.awaitTermination()
    spark = stream.sparkSession
    return spark.read.schema(stream.schema).option("recursiveFileLookup", "true").parquet(output)


class SilenceWatch(StatefulProcessor):
    """Raises an alert when a meter has been silent for too long, and says when it is back."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "arrived long")

    def _timer(self, last: int) -> int:
        return (last + self.limit) // 1000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = before = self.last.get()[0] if self.last.exists() else None
        for arrived in sorted(row.arrived for row in rows):
            if last is not None and arrived - last > self.limit:
                yield Row(itp_code=key[0], channel=key[1], silent_since=last, resumed_at=arrived)
            last = arrived if last is None else max(last, arrived)
        if last != before:
            if before is not None:
                self.handle.deleteTimer(self._timer(before))
            self.handle.registerTimer(self._timer(last))
            self.last.update((last,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last = self.last.get()[0]
        if expiredTimerInfo.getExpiryTimeInMs() == self._timer(last):
            yield Row(itp_code=key[0], channel=key[1], silent_since=last, resumed_at=None)

    def close(self) -> None:
        pass


def silent_meter_alerts(spark: SparkSession, data_dir: str, run_dir: str, hours: float = 6, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on gateway meters that sent no usable reading for more than ``hours``:
    ``itp_code, channel, silent_since, alerted_at, resumed_at``.

    An alert is written once to ``<run_dir>/alerts``, while the meter is still silent if the clock
    gets that far first, and a second row follows when the meter is back. The result has one row
    per silence; ``resumed_at`` is NULL while it lasts.
    """
    use_utc(spark)
    limit = round(hours * HOUR)
    readings = arriving(spark, data_dir, max_files_per_trigger)
    # Naming the clock's column keeps this filter behind the clock, which unusable readings drive as well.
    usable = readings.where(F.when(F.col("received_at").isNotNull(), F.col("reason").isNull())).select("itp_code", "channel", "arrived", "received_at")
    with keyed_state(spark):
        alerts = run_to_end(
            usable.groupBy("itp_code", "channel").transformWithState(SilenceWatch(limit), "itp_code string, channel string, silent_since long, resumed_at long", "Append", "EventTime"),
            run_dir, "alerts",
        )
    silences = alerts.groupBy("itp_code", "channel", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
    at = F.timestamp_micros
    return silences.select("itp_code", "channel", at("silent_since").alias("silent_since"), at(F.col("silent_since") + limit).alias("alerted_at"), at("resumed_at").alias("resumed_at"))


class Pairing(StatefulProcessor):
    """Joins the first cold and the first hot reading of each time, and forgets a day's readings when no other can be in time.

    A substation's day is one key, so its readings are fetched and kept together.
    """

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle) -> None:
        self.handle = handle
        self.first = handle.getListState("first", "ts long, channel string, volume double, arrived long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        kept = list(self.first.get()) if self.first.exists() else []
        if not kept:
            self.handle.registerTimer(((key[1] + 1) * DAY + self.patience) // 1000)
        known = {(ts, channel): (volume, arrived) for ts, channel, volume, arrived in kept}
        new, pairs = [], []
        for row in sorted(rows, key=lambda row: (row.arrived, row.reading_id)):
            if (row.ts, row.channel) in known:
                continue
            known[row.ts, row.channel] = row.value, row.arrived
            new.append((row.ts, row.channel, row.value, row.arrived))
            if (row.ts, COLD) in known and (row.ts, HOT) in known:
                (cold, a), (hot, b) = known[row.ts, COLD], known[row.ts, HOT]
                pairs.append(Row(itp_code=key[0], ts=row.ts, cold_m3=cold, hot_m3=hot, paired_at=max(a, b)))
        if new:
            self.first.appendList(new)
        yield from pairs

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.first.clear()
        return iter(())

    def close(self) -> None:
        pass


def cold_hot_pairs(spark: SparkSession, data_dir: str, run_dir: str, hours: float = 48, max_files_per_trigger: int | None = None) -> DataFrame:
    """The first cold-water and hot-water reading of each substation and hour: ``itp_code, ts, cold_m3, hot_m3, paired_at``.

    A reading that arrives more than ``hours`` after its hour is in no pair; such readings are
    written to ``<run_dir>/too_late``. The readings of a day are forgotten ``hours`` after its end,
    when none of them can find a partner, so the state holds the latest days only.
    """
    use_utc(spark)
    patience = round(hours * HOUR)
    readings = arriving(spark, data_dir, max_files_per_trigger).where(F.col("reason").isNull() & F.col("channel").isin(COLD, HOT))
    late = F.col("arrived") - F.unix_micros("ts") > patience
    run_to_end(readings.where(late).select("itp_code", "channel", "ts", "value", "received_at", "reading_id"), run_dir, "too_late")
    with keyed_state(spark):
        pairs = run_to_end(
            readings.where(~late)
            .select("itp_code", F.unix_date(F.to_date("ts")).cast("long").alias("day"), F.unix_micros("ts").alias("ts"), "channel", "value", "arrived", "reading_id", "received_at")
            .groupBy("itp_code", "day")
            .transformWithState(Pairing(patience), "itp_code string, ts long, cold_m3 double, hot_m3 double, paired_at long", "Append", "EventTime"),
            run_dir, "pairs",
        )
    return pairs.withColumns({c: F.timestamp_micros(c) for c in ("ts", "paired_at")})
