"""Incremental processing of the raw drop with Structured Streaming.

The drop listing and the decoded sheet rows are file streams; each
micro-batch is processed with ``foreachBatch`` and every write it does is
idempotent, so a batch re-run after a failure or a restart from the
checkpoint neither duplicates nor loses rows. No watermark is used: a
reading of any age is accepted, and the fact table itself is the
deduplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timestamps import utc_to_local
from meterflow.operators import balances as bal
from meterflow.operators import core, loads, parse
from meterflow.plans import etl
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage, is_folder, table_path
from meterflow.sources.csv_scan import scan_csv_exports
from meterflow.sources.drop import DEFAULT_DROP_ROOT, is_csv, is_eligible
from meterflow.sources.sheets import scan_workbooks

BALANCE_PARTITION = "day_part"
#: Workbooks that were listed before their rows arrived, by batch.
WAITING = "listed_without_rows"


def file_stream(reader, data_dir: str, name: str) -> DataFrame:
    """A Parquet file stream of table ``name`` in ``data_dir``.

    A table stored as one ``<name>.parquet`` file is streamed by watching the
    folder and filtering on that name; a table stored as a folder is watched
    directly, and every new part file arrives as new rows.
    """
    path = table_path(data_dir, name)
    if is_folder(SparkSession.getActiveSession(), path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(data_dir)


def refresh_touched_days(wh: Warehouse, days: DataFrame, tz: str = "UTC") -> None:
    """Recompute the hourly and daily balances of the days of ``tz`` that the UTC ``days``
    reach into, overwriting only those days' partitions."""
    local_day = lambda ts: F.to_date(utc_to_local(ts, tz))
    ends = days.select(F.explode(F.array(F.col("day").cast("timestamp"), F.col("day").cast("timestamp") + F.expr("INTERVAL 86399 SECONDS"))).alias("ts"))
    touched = cut_lineage(ends.select(local_day(F.col("ts")).alias(BALANCE_PARTITION)).distinct())
    # A local day may begin on the UTC day before and end on the one after.
    around = touched.select(F.explode(F.array(*(F.date_add(BALANCE_PARTITION, n) for n in (-1, 0, 1)))))
    facts = wh.read_days("measurements", days if tz == "UTC" else around)
    facts = facts.withColumn(BALANCE_PARTITION, local_day(F.col("ts"))).join(touched, BALANCE_PARTITION, "left_semi")
    flat = bal.measurements_flat(core.facts_with_attributes(facts, wh.read("meters"), wh.read("itp")))
    hourly = cut_lineage(bal.hourly_balance(flat, tz).withColumn(BALANCE_PARTITION, local_day(F.col("hour"))))
    daily = bal.daily_from_hourly(hourly, tz).withColumn(BALANCE_PARTITION, local_day(F.col("day")))
    wh.overwrite_partitions("hourly_balance", hourly, BALANCE_PARTITION)
    wh.overwrite_partitions("daily_balance", daily, BALANCE_PARTITION)


def process_drop_batch(wh: Warehouse, inputs: Inputs, batch: DataFrame, batch_id: int = 0, root: str = DEFAULT_DROP_ROOT) -> None:
    """One micro-batch of new drop files: register, parse, enrich, load in
    arrival order ``(modified_at, file_path, row_num)`` and refresh the
    balances of the days the batch's readings touch.

    Workbooks that are listed before their rows arrive wait for :func:`load_late_workbooks`.
    """
    listing = cut_lineage(batch.where(is_eligible(F.col("file_path"), root)))
    sheets = inputs.meter_sheets.join(listing.select("file_path"), "file_path", "left_semi")
    csv = is_csv(F.col("file_path"))
    waiting = listing.where(~csv).join(sheets.select("file_path").distinct(), "file_path", "left_anti")
    waiting.write.mode("overwrite").parquet(f"{wh.path(WAITING)}/batch={batch_id}")
    listing = listing.join(wh.spark.read.schema(listing.schema).parquet(f"{wh.path(WAITING)}/batch={batch_id}"), "file_path", "left_anti")
    pipe = etl.pending(wh, Pipeline(sheets, listing, inputs.building_registry, root=root, order=core.STREAM_ORDER))
    ids = etl.load_pending(wh, pipe, core.STREAM_ORDER)
    touched = pipe.staged.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("day")).distinct()
    refresh_touched_days(wh, cut_lineage(touched))
    wh.append("loads_done", ids)


def load_late_workbooks(wh: Warehouse, inputs: Inputs, root: str = DEFAULT_DROP_ROOT) -> None:
    """Load workbooks whose rows have arrived since they were listed.

    They may hold the first reading of an hour, or the first row of a meter, that other files
    have supplied meanwhile. So the core model and the balances are built anew from the staged
    rows, as if every file had come in time.
    """
    waiting = wh.read(WAITING)
    if waiting is None or waiting.isEmpty():
        return
    waiting = waiting.drop("batch").join(inputs.meter_sheets.select("file_path").distinct(), "file_path", "left_semi").select(*inputs.drop_files.columns)
    pipe = etl.pending(wh, Pipeline(inputs.meter_sheets.join(waiting, "file_path", "left_semi"), waiting, inputs.building_registry, root=root, order=core.STREAM_ORDER))
    if pipe.listing.isEmpty():
        return
    etl.ingest(wh, pipe)
    ids = etl.parse_normalize_loads(wh, pipe, pipe.listing.select("load_id"))
    etl.enrich_time_features(wh, pipe, ids)
    etl.rebuild_core(wh, pipe, core.STREAM_ORDER)
    refresh_touched_days(wh, cut_lineage(wh.read("measurements").select("day").distinct()))
    wh.append("loads_done", ids)


def incremental_drop_stream(spark: SparkSession, inputs: Inputs, run_dir: str, root: str = DEFAULT_DROP_ROOT,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the drop listing into the core model until all available files
    are processed; returns the daily balance of all facts."""
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    reader = spark.readStream.schema(inputs.drop_files.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = file_stream(reader, inputs.data_dir, "drop_files")
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_drop_batch(wh, inputs, df, batch_id, root))
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load_late_workbooks(wh, inputs, root)
    daily = wh.read("daily_balance")
    if daily is None:
        return spark.createDataFrame([], "building_code string, day timestamp, supply double, return double, "
                                         "consumption double, loss double")
    return daily.drop(BALANCE_PARTITION)


STAGED_STREAM_COLUMNS = ("load_id", "row_num", "source_file", "ts", "value", "quality", "reason")


def stream_staged_readings(spark: SparkSession, inputs: Inputs, run_dir: str, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Parse arriving sheet rows and CSV exports into gated staged rows.

    Load ids come from the drop listing. Rows that arrive before their file is
    listed wait in the run folder and are tried again with every later batch.
    Bad rows are written to ``quarantine`` too. Each micro-batch overwrites its own
    ``batch=<id>`` folders, so a re-run batch replaces its output.
    """
    sink = f"{run_dir}/staged"
    sheets = file_stream(spark.readStream.schema(inputs.meter_sheets.schema), inputs.data_dir, "meter_sheets")
    files = file_stream(spark.readStream.schema(inputs.drop_files.schema), inputs.data_dir, "drop_files")
    raw = scan_workbooks(sheets, root).unionByName(scan_csv_exports(files, root))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        waiting = f"{run_dir}/waiting/batch={batch_id - 1}"
        if is_folder(spark, waiting):
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(waiting))
        batch = cut_lineage(batch)
        listed = inputs.table("drop_files").join(batch.select("file_path").distinct(), "file_path", "left_semi")
        listing = cut_lineage(loads.eligible_listing(listed, root))
        late = batch.join(listing.select("file_path"), "file_path", "left_anti")
        late.write.mode("overwrite").parquet(f"{run_dir}/waiting/batch={batch_id}")
        gated = cut_lineage(parse.gate_staged(parse.parse_readings(batch, listing)).select(*STAGED_STREAM_COLUMNS))
        gated.where(F.col("quality") == "bad").write.mode("overwrite").parquet(f"{run_dir}/quarantine/batch={batch_id}")
        gated.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        raw.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select(*STAGED_STREAM_COLUMNS)
