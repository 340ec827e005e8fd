"""Backfill: process the day folders of an inclusive date range from scratch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.plans import etl
from meterflow.plans.pipeline import Inputs, Pipeline
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.drop import DEFAULT_DROP_ROOT, folder_day


def backfill(wh: Warehouse, inputs: Inputs, start: str, end: str, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Run the ETL on the eligible files of the ``yyyy-MM-dd`` folders in
    ``[start, end]`` (one scan of all selected folders); missing days are
    simply absent and other folders are ignored. Returns the daily balance.

    Raises ``ValueError`` when ``start`` is after ``end``.
    """
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    if s > e:
        raise ValueError(f"backfill start {start} is after end {end}")
    day = folder_day(F.col("file_path"), root)
    pipe = Pipeline.from_inputs(inputs, root=root, file_filter=day.between(F.lit(s), F.lit(e)))
    return etl.run_etl(wh, pipe)
