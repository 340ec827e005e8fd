"""Reading tables and splitting labelled rows, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text column, with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` stable folds (CRC-32 of the id as text)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, column: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, label`` outside the held-out fold, one row per document (the largest label wins)."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
        .groupBy("doc_id")
        .agg(F.max(F.col(column).cast("int")).alias("label"))
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents, picked by a hash of their ids.

    The bound keeps the ids small enough to broadcast, so the texts of the
    corpus are filtered where they are read and never shuffled.
    """
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", text_of().alias("text")).join(F.broadcast(picked), "doc_id").select("text", "label")
