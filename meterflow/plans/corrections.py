"""Loading where a later upload corrects earlier readings.

All readings are kept by day in ``readings``. The current fact of a meter and time
is its last reading in upload order; the others stay in ``replaced_readings`` with
their file. A run rewrites only the days that its new files touch, so several runs in
upload order give the same facts as one, and a run after a stop finishes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import core
from meterflow.plans import etl
from meterflow.plans.pipeline import Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage
from meterflow.streaming.incremental import refresh_touched_days

READING = ("load_id", *core.STREAM_ORDER, "meter_code", "ts", "value")


def current_facts(readings: DataFrame) -> DataFrame:
    """The last and first value of every meter and time, and how many different ones it had."""
    arrival = F.struct(*core.STREAM_ORDER, "value")
    return readings.groupBy("meter_code", "ts").agg(
        F.max(arrival).alias("last"), F.min(arrival).alias("first"), F.count_distinct("value").alias("distinct_values")
    ).select(
        core.meter_id().alias("meter_id"), "meter_code", "ts", "last.value", F.col("first.value").alias("first_value"), "distinct_values",
        *(F.col(f"last.{c}").alias(c) for c in core.STREAM_ORDER), F.to_date("ts").alias("day"),
    )


def replaced_readings(readings: DataFrame, facts: DataFrame) -> DataFrame:
    """All readings but the current ones, with the file they came from."""
    return readings.join(facts, ["meter_code", "ts", "file_path", "row_num"], "left_anti")


def apply_corrections(wh: Warehouse, pipe: Pipeline) -> DataFrame:
    """Load the files that no earlier run finished and correct the facts; returns all current facts."""
    pipe = etl.pending(wh, pipe)
    etl.ingest(wh, pipe)
    ids = etl.parse_normalize_loads(wh, pipe, pipe.listing.select("load_id"))
    staged = cut_lineage(etl.staged_for_loading(wh, ids))
    etl.load_dimensions(wh, pipe, staged, core.STREAM_ORDER)

    days = cut_lineage(staged.select(F.to_date("ts").alias("day")).distinct())
    new = staged.select(*READING, F.to_date("ts").alias("day"))
    stored = wh.read_days("readings", days)
    if stored is not None:
        new = new.join(stored, ["load_id", "row_num", "day"], "left_anti").select(*new.columns)
    wh.append("readings", cut_lineage(new).hint("rebalance", "day"), ("day",))

    readings = wh.read_days("readings", days)
    facts = cut_lineage(current_facts(readings))
    wh.overwrite_partitions("measurements", facts, "day")
    wh.overwrite_partitions("replaced_readings", replaced_readings(readings, facts), "day")
    refresh_touched_days(wh, days, pipe.tz)
    wh.append("loads_done", ids)
    return wh.read("measurements")
