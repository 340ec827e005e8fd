"""Persisted steps: idempotent reruns, load replacement, backfill and streaming."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators import loads
from meterflow.plans import etl
from meterflow.plans.backfill import backfill
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.session import cut_lineage, shared_root
from meterflow.streaming.incremental import incremental_drop_stream


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_second_run_adds_nothing(spark, data_root, wh):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    first = rows(etl.run_etl(wh, Pipeline.from_inputs(inputs)), ["building_code", "day", "supply"])
    counts = {t: wh.read(t).count() for t in ("load_registry", "staged", "buildings", "itp", "meters", "measurements")}
    second = rows(etl.run_etl(wh, Pipeline.from_inputs(inputs)), ["building_code", "day", "supply"])
    assert first == second
    assert counts == {t: wh.read(t).count() for t in counts}
    batch = rows(Pipeline.from_inputs(inputs).daily, ["building_code", "day", "supply"])
    assert [r[:2] for r in first] == [r[:2] for r in batch]


def test_replace_loads_is_idempotent_and_empties(spark, wh):
    t = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], "load_id string, row_num int, value double")
    fresh = spark.createDataFrame([("a", 1, 9.0)], "load_id string, row_num int, value double")
    ids = spark.createDataFrame([("a",), ("c",)], "load_id string")
    once = loads.replace_loads(t, fresh, ids)
    twice = loads.replace_loads(once, fresh, ids)
    assert rows(once, once.columns) == rows(twice, twice.columns) == [("a", 1, 9.0), ("b", 1, 3.0)]
    # On disk: an emptied load leaves no rows, other loads are untouched.
    wh.replace_loads("staged", t, t.select("load_id"))
    wh.replace_loads("staged", fresh.limit(0), spark.createDataFrame([("a",)], "load_id string"))
    assert rows(wh.read("staged"), ["load_id", "row_num", "value"]) == [("b", 1, 3.0)]


def test_new_loads_are_written_once(spark, wh):
    """Rows of loads that the table doesn't hold aren't staged in the shared folder first."""
    staged = lambda: {f for f in os.listdir(os.path.join(shared_root(spark), "meterflow")) if f.startswith("stage-")}
    t = cut_lineage(spark.createDataFrame([("a", 1), ("b", 1)], "load_id string, row_num int"))
    before = staged()
    wh.replace_loads("staged", t, t.select("load_id"))
    assert staged() == before
    # A replacement after that leaves each row once.
    wh.replace_loads("staged", t, t.select("load_id"))
    assert rows(wh.read("staged"), ["load_id", "row_num"]) == [("a", 1), ("b", 1)]


def test_backfill_rejects_reversed_range(spark, data_root, wh):
    with pytest.raises(ValueError):
        backfill(wh, Inputs(spark, os.path.join(data_root, "sf0.001")), "2024-12-31", "2024-12-01")


def test_stream_matches_batch_and_resumes(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    run_dir = tempfile.mkdtemp(prefix="stream-")
    streamed = rows(incremental_drop_stream(spark, inputs, run_dir), ["building_code", "day"])
    # Restart from the same checkpoint: nothing new arrives, nothing changes.
    again = rows(incremental_drop_stream(spark, inputs, run_dir), ["building_code", "day"])
    assert streamed == again
    batch = rows(Pipeline.from_inputs(inputs).daily, ["building_code", "day"])
    assert streamed == batch


def test_staging_stream_matches_batch_and_resumes(spark, data_root):
    from meterflow.streaming.incremental import stream_staged_readings

    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    run_dir = tempfile.mkdtemp(prefix="staging-stream-")
    cols = ["load_id", "row_num", "quality", "reason"]
    streamed = rows(stream_staged_readings(spark, inputs, run_dir), cols)
    again = rows(stream_staged_readings(spark, inputs, run_dir), cols)
    batch = rows(Pipeline.from_inputs(inputs).gated, cols)
    assert streamed == again == batch
    assert len(set((r[0], r[1]) for r in streamed)) == len(streamed)
