"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the Spark session, the documents that the stage before kept and
the folder of the input tables. ``run`` writes each stage's result as Parquet in
the session's shared folder and reads it back for the next one. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import mixing, packing, quality, queries, simhash, toxicity
from meterflow.llm.tables import read_table, text_of, training_labels
from meterflow.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the clause grammar does not find toxic."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "toxic", queries.TOXICITY_FOLDS, queries.TOXICITY_HELD_OUT)
    model = toxicity.fit_toxicity(docs, labels)
    return docs.filter(model.score(text_of()) < queries.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality", queries.QUALITY_FOLDS, queries.QUALITY_HELD_OUT)
    bins = cut_lineage(docs.select("doc_id", quality.form_bins("text").alias("bins")))
    model = quality.fit_quality(bins, labels.filter("label = 1"))
    return docs.filter(model.score(quality.form_bins("text")) >= queries.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated, shared and missing ids do no harm.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), queries.SHINGLE, queries.MAX_DISTANCE)
    groups = cut_lineage(groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    dropped = cut_lineage(groups.join(kept, "_row", "left_anti").select("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come close to their target shares."""
    rates = mixing.sampling_rates(mixing.with_cell(docs).drop("row"), queries.MIX_EXPONENTS)
    return mixing.sample_to_targets(mixing.with_cell(docs), rates, queries.MIX_SEED).filter("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return packing.pack(packing.document_pieces(docs, queries.rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
