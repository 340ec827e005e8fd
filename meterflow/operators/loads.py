"""The load registry: one load per eligible file, with its profile.

A load is identified by its path and bytes (workbooks, whose bytes are not
stored with the listing, by path and size), so a retried run produces the
same ids and an unchanged file is never registered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.keys import surrogate_key
from meterflow.functions.timestamps import coerce_timestamp
from meterflow.operators.parse import RANGE_KEYWORDS
from meterflow.sources.drop import DEFAULT_DROP_ROOT, file_name, is_eligible

REGISTRY_COLUMNS = ("load_id", "file_path", "file_name", "detected_from", "detected_to", "rows", "inserted_at")


def eligible_listing(drop_files: DataFrame, root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Eligible files with their load id: ``file_path, file_name, modified_at, size_bytes, fingerprint, load_id``."""
    fingerprint = F.when(F.col("content").isNotNull(), F.sha2(F.col("content"), 256)).otherwise(
        F.concat(F.lit("size:"), F.col("size_bytes").cast("string"))
    )
    return (
        drop_files.where(is_eligible(F.col("file_path"), root))
        .select(
            "file_path",
            file_name(F.col("file_path")).alias("file_name"),
            "modified_at",
            "size_bytes",
            fingerprint.alias("fingerprint"),
        )
        .withColumn("load_id", surrogate_key(F.lit("load"), F.col("file_path"), F.col("fingerprint")))
    )


def _detected_range(raw: DataFrame) -> DataFrame:
    """Per file: min / max timestamp of the first date-like column (in column
    order) that has at least one parseable cell."""
    dated = F.transform("headers", lambda header, i: F.when(F.lower(header).rlike("|".join(RANGE_KEYWORDS)), i))
    cand = (
        raw.where(F.col("row_num").isNotNull())
        .select("file_path", "cells", F.explode(F.array_compact(dated)).alias("pos"))
        .select("file_path", "pos", coerce_timestamp(F.try_element_at("cells", F.col("pos") + 1)).alias("ts"))
        .groupBy("file_path", "pos")
        .agg(F.min("ts").alias("mn"), F.max("ts").alias("mx"))
        .where(F.col("mn").isNotNull())
    )
    first = cand.groupBy("file_path").agg(F.min_by(F.struct("mn", "mx"), "pos").alias("r"))
    return first.select("file_path", F.col("r.mn").alias("detected_from"), F.col("r.mx").alias("detected_to"))


def profile_files(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per eligible file: ``rows`` (data rows; 0 for header-only; NULL
    when unreadable, zero bytes or absent) and the detected reading range."""
    counts = raw.groupBy("file_path").agg(
        F.count("row_num").alias("n"),
        F.max(F.col("error").isNotNull().cast("int")).alias("has_error"),
    )
    rows = F.when(
        (F.col("has_error") == 0) & (F.col("size_bytes") > 0), F.col("n").cast("int")
    )
    return (
        listing.join(counts, "file_path", "left")
        .join(_detected_range(raw), "file_path", "left")
        .select(*listing.columns, rows.alias("rows"), "detected_from", "detected_to")
    )


def build_registry(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Registry rows for every eligible file (``REGISTRY_COLUMNS`` plus
    ``modified_at``, ``size_bytes`` and ``fingerprint``)."""
    prof = profile_files(raw, listing)
    return prof.select(
        *REGISTRY_COLUMNS[:-1], F.current_timestamp().alias("inserted_at"), "modified_at", "size_bytes", "fingerprint"
    )


def register_loads(candidates: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Candidate registry rows whose load id is not registered yet."""
    if registry is None:
        return candidates
    return candidates.join(registry.select("load_id"), "load_id", "left_anti")


def select_loads(table: DataFrame, load_ids) -> DataFrame:
    """Rows of the given loads; unknown or empty loads contribute nothing.

    ``load_ids`` is a list of ids or a DataFrame with a ``load_id`` column
    (applied as a semi join, so it may be large).
    """
    if isinstance(load_ids, DataFrame):
        return table.join(load_ids.select("load_id").distinct(), "load_id", "left_semi")
    return table.where(F.col("load_id").isin(list(load_ids)))


def replace_loads(table: DataFrame, fresh: DataFrame, load_ids) -> DataFrame:
    """The table with the rows of ``load_ids`` replaced by ``fresh`` rows of those loads.

    Idempotent: replacing twice gives the same table, and a load whose fresh
    parse is empty leaves no rows.
    """
    ids = load_ids if isinstance(load_ids, DataFrame) else table.sparkSession.createDataFrame(
        [(i,) for i in load_ids], "load_id string"
    )
    ids = ids.select("load_id").distinct()
    kept = table.join(ids, "load_id", "left_anti")
    return kept.unionByName(select_loads(fresh, ids).select(*table.columns))
