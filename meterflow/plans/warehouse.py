"""Parquet tables under one warehouse root (stage, core, published and quality layers).

Plain Parquet has no transactions, so every write step can be run again after a
stop: appends are of rows anti-joined against the table (and materialized before
the append), replaced loads are removed and written anew, and published tables
are fully rebuilt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import cut_lineage

LOAD_BATCH = "load_batch"
#: Days that a read names one by one; more are matched by a join, which doesn't skip partitions.
MAX_NAMED_DAYS = 5_000
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Warehouse:
    """Named Parquet tables below ``root``.

    Staged and enriched rows are partitioned by the batch that wrote them, so new
    loads are appended and a replacement rewrites only the batches that hold the
    replaced loads. Facts are partitioned by reading day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table, or None where nothing has been written to it yet."""
        table = self._read(name)
        return None if table is None else table.drop(LOAD_BATCH)

    def _read(self, name: str) -> DataFrame | None:
        # A partitioned table without rows has no files, so its columns are kept beside it.
        for path in (self.path(name), self.path(f"_columns/{name}")):
            try:
                return self.spark.read.parquet(path)
            except AnalysisException as e:
                if not (e.getCondition() or "").startswith(_ABSENT):
                    raise
        return None

    def read_days(self, name: str, days: DataFrame, column: str = "day") -> DataFrame | None:
        """The rows of the given ``days`` (one date column). Only their partitions are read."""
        table = self.read(name)
        if table is None:
            return None
        days = days.toDF(column).where(F.col(column).isNotNull()).distinct()
        named = [r[0] for r in days.limit(MAX_NAMED_DAYS + 1).collect()]
        if len(named) > MAX_NAMED_DAYS:
            return table.join(days, column, "left_semi")
        return table.where(F.col(column).isin(named)) if named else table.limit(0)

    def read_loads(self, name: str, load_ids: DataFrame) -> DataFrame | None:
        """The rows of the given loads. Only the batches that were written for them are read."""
        table = self._read(name)
        if table is None:
            return None
        ids = load_ids.select("load_id").distinct()
        batches = [r[0] for r in self._batches(name, ids).collect()]
        return table.where(F.col(LOAD_BATCH).isin(batches)).join(ids, "load_id", "left_semi").drop(LOAD_BATCH) if batches else table.limit(0).drop(LOAD_BATCH)

    def _batches(self, name: str, ids: DataFrame) -> DataFrame:
        """The batches that may hold rows of the loads ``ids``: one for each time that they were written."""
        index = self._read(f"{name}_batches")
        if index is None:
            return ids.select(F.col("load_id").alias(LOAD_BATCH)).limit(0)
        return index.join(ids, "load_id", "left_semi").select(F.col("batch").alias(LOAD_BATCH)).distinct()

    def _write(self, mode: str, name: str, df: DataFrame, partition_by) -> None:
        w = df.write.mode(mode)
        if partition_by:
            df.limit(0).write.mode("ignore").parquet(self.path(f"_columns/{name}"))
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by=()) -> None:
        self._write("append", name, df, partition_by)

    def overwrite(self, name: str, df: DataFrame, partition_by=()) -> None:
        self._write("overwrite", name, df, partition_by)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Replace the partitions that ``df`` has rows for; the others stay.

        Rows are dealt out by partition first, so that not every task writes a file for each.
        """
        df.limit(0).write.mode("ignore").parquet(self.path(f"_columns/{name}"))
        rows = df.hint("rebalance", partition_by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(self.path(name))

    def replace_loads(self, name: str, fresh: DataFrame, load_ids: DataFrame) -> None:
        """Replace the rows of ``load_ids`` in table ``name`` by ``fresh``.

        The new rows are written once, as a batch of their own; then the batches that
        held the loads before are rewritten without them. Running the same replacement
        again, after a stop too, gives the same rows.
        """
        ids = load_ids.select("load_id").distinct()
        existing = self._read(name)
        batches = [] if existing is None else [r[0] for r in self._batches(name, ids).collect()]
        batch = F.lit(f"b{uuid.uuid4().hex}")
        self.append(f"{name}_batches", ids.withColumn("batch", batch))
        self.append(name, fresh.coalesce(self.spark.sparkContext.defaultParallelism).withColumn(LOAD_BATCH, batch), (LOAD_BATCH,))
        if batches:
            stored = existing.where(F.col(LOAD_BATCH).isin(batches))
            touched = cut_lineage(stored.join(ids, "load_id", "left_semi").select(LOAD_BATCH).distinct())
            if not touched.isEmpty():
                self._remove(name, stored.join(touched, LOAD_BATCH, "left_semi"), touched, ids)

    def _remove(self, name: str, rows: DataFrame, touched: DataFrame, ids: DataFrame) -> None:
        kept = cut_lineage(rows.join(ids, "load_id", "left_anti"))
        (
            kept.hint("rebalance", LOAD_BATCH).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_BATCH)
            .parquet(self.path(name))
        )
        # A dynamic overwrite keeps partitions that get no rows, so emptied batches are overwritten by name.
        empty = kept.limit(0).drop(LOAD_BATCH)
        for row in touched.join(kept.select(LOAD_BATCH).distinct(), LOAD_BATCH, "left_anti").toLocalIterator():
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{LOAD_BATCH}={row[LOAD_BATCH]}")
