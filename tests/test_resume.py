"""Runs that stop between steps, new files beside finished ones, and late listings."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.operators.features import ml_by_building, time_attributes
from meterflow.operators.reports import building_alias_components
from meterflow.plans import etl
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.csv_scan import split_records


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("step", ["parse_normalize_loads", "load_core_model", "publish"])
def test_run_after_a_stop_finishes_the_rest(spark, data_root, monkeypatch, step):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stop-"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(etl, step, stop)
        with pytest.raises(RuntimeError):
            etl.run_etl(wh, Pipeline.from_inputs(inputs))
    daily = etl.run_etl(wh, Pipeline.from_inputs(inputs))
    batch = Pipeline.from_inputs(inputs)
    assert rows(daily, "building_code", "day") == rows(batch.daily, "building_code", "day")
    assert wh.read("measurements").count() == batch.facts.count()


def test_second_run_decodes_only_new_files(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="new-"))
    newest = inputs.meter_sheets.agg(F.max("file_path")).first()[0]
    etl.run_etl(wh, Pipeline.from_inputs(inputs, file_filter=F.col("file_path") != newest))
    left = etl.pending(wh, Pipeline.from_inputs(inputs))
    assert rows(left.raw.select("file_path").distinct(), "file_path") == [(newest,)]
    before = {f for _, _, names in os.walk(wh.path("staged")) for f in names if f.endswith(".parquet")}
    etl.run_etl(wh, Pipeline.from_inputs(inputs))
    assert before < {f for _, _, names in os.walk(wh.path("staged")) for f in names if f.endswith(".parquet")}


def test_calendar_covers_whole_days_and_no_gaps(spark):
    hours = spark.sql("select 'a' building_code, timestamp'2025-01-04 10:00:00' hour, 1D supply, 0D `return`, 0D consumption union all select 'a', timestamp'9999-12-31 05:00:00', 1D, 0D, 0D")
    assert time_attributes(hours, "hour").count() == 48
    day = ml_by_building(hours.withColumn("day", F.date_trunc("day", "hour")), "day").orderBy("ts").first()
    assert (day.day_night, day.month, day.season, day.is_weekend) == ("night", 1, "winter", True)


def test_components_follow_chains_to_the_end(spark):
    chain = [(f"b{i:03}", f"i{i}") for i in range(130)] + [(f"b{i + 1:03}", f"i{i}") for i in range(129)] + [("z", "alone")]
    found = building_alias_components(spark.createDataFrame(chain, "building_code string, itp_code string")).collect()
    assert {(r.component, r.component_size) for r in found} == {("b000", 130), ("z", 1)}
    edges = spark.createDataFrame([(5, 3), (3, 9), (7, 7), (None, 1), (8, 4)], "a long, b long")
    assert rows(connected_components(edges), "node", "component") == [(3, 3), (4, 4), (5, 3), (8, 4), (9, 3)]


def test_odd_csv_content():
    assert split_records("h;i\r\n\r\nа\x98".encode("cp1251", "replace") + b"\x98\xff;2\r\n")[1][0] == [None]
    assert split_records(b"h;i\nx\ry;2\n")[1] == [["x\ry", "2"]]
    assert len(split_records(b"h;i\n" + b"a" * 200_000 + b";2\n")[1][0][0]) == 200_000


def test_withdrawn_loads_leave_no_trace_and_can_return(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    wh, pipe = Warehouse(spark, tempfile.mkdtemp(prefix="withdraw-")), Pipeline.from_inputs(inputs)
    columns = ["building_code", "day", F.round("supply", 6), F.round("return", 6)]
    before = rows(etl.run_etl(wh, pipe), *columns)
    taken = F.col("file_path") < "/data/raw/2025-01-01"
    without = rows(Pipeline.from_inputs(inputs, file_filter=~taken).daily, *columns)
    assert rows(etl.set_withdrawn(wh, pipe, pipe.listing.where(taken)), *columns) == without != before
    assert rows(etl.run_etl(wh, Pipeline.from_inputs(inputs)), *columns) == without
    assert rows(etl.set_withdrawn(wh, pipe, pipe.listing.limit(0)), *columns) == before
