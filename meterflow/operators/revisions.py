"""What repeated and corrected exports add and remove against the version before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import unicode_trim

#: Ending of the names of corrected exports.
CORRECTED = "_испр"
_SEPARATOR = "\x01"


def export_name(file_name: Column) -> Column:
    """The name that all versions of an export share."""
    return F.regexp_replace(F.regexp_replace(F.lower(file_name), r"\.[^.]*$", ""), f"{CORRECTED}$", "")


def row_text(cells: Column) -> Column:
    """The cells of a row as one text: without white space around them and without blank cells at the end."""
    clean = lambda cell: F.replace(F.coalesce(unicode_trim(cell), F.lit("")), F.lit(_SEPARATOR), F.lit(f"{_SEPARATOR}\x02"))
    return F.regexp_replace(F.array_join(F.transform(cells, clean), _SEPARATOR), f"{_SEPARATOR}+$", "")


def versions(profiles: DataFrame) -> DataFrame:
    """``file_path, previous_path`` of every file with an earlier version; ``profiles`` has the number of ``rows`` of readable files."""
    files = profiles.where(F.col("rows").isNotNull()).select("file_path", "modified_at", export_name(F.col("file_name")).alias("name"))
    previous = F.lag("file_path").over(Window.partitionBy("name").orderBy("modified_at", "file_path"))
    return files.select("file_path", previous.alias("previous_path")).where("previous_path is not null")


def row_changes(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """``file_path, row, new, old``: how often each different row occurs in a version and in the one before.

    This is the difference of two multisets, so repeated rows count as often as they occur.
    """
    counts = raw.where("row_num is not null").groupBy("file_path", row_text(F.col("cells")).alias("row")).agg(F.count("*").alias("n"))
    new = versions.select("file_path").join(counts, "file_path").select("file_path", "row", F.col("n").alias("new"), F.lit(0).alias("old"))
    old = versions.select(F.col("file_path").alias("version"), F.col("previous_path").alias("file_path")).join(counts, "file_path").select(F.col("version").alias("file_path"), "row", F.lit(0).alias("new"), F.col("n").alias("old"))
    return new.union(old).groupBy("file_path", "row").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))


def revision_summary(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """``file_path, previous_path, rows_kept, rows_added, rows_removed`` of every version."""
    kept = F.least("new", "old")
    sums = changes.groupBy("file_path").agg(F.sum(kept).alias("kept"), F.sum(F.col("new") - kept).alias("added"), F.sum(F.col("old") - kept).alias("removed"))
    return versions.join(sums, "file_path", "left").select("file_path", "previous_path", *(F.coalesce(c, F.lit(0)).alias(f"rows_{c}") for c in ("kept", "added", "removed")))
