"""Reading a raw drop folder with Spark's ``binaryFile`` source.

``read_drop`` gives the listing table (``file_path, modified_at, size_bytes,
content``) and ``read_sheets`` the decoded workbook rows, the two inputs the
pipeline starts from. Spark lists and reads the files in parallel; a file's
bytes are only read when ``content`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.drop import WORKBOOK_SUFFIXES, has_suffix
from meterflow.sources.xlsx import decode_workbooks


def read_drop(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (recursively): path, upload time, size and bytes.

    Local paths lose their ``file:`` scheme so that they compare with plain
    ``root`` paths. Spark's file source skips empty files and names starting
    with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def read_sheets(listing: DataFrame) -> DataFrame:
    """Decoded first-sheet rows of every workbook in a listing from :func:`read_drop`."""
    return decode_workbooks(listing.where(has_suffix(F.col("file_path"), WORKBOOK_SUFFIXES)))
