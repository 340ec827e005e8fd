"""Published queries of the corpus operators, each taking ``(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``labels``, ``embeddings``,
``pages`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import hilbert_search, language, mixing, packing, pieces, quality, rotation_codes, simhash, token_counts, toxicity
from meterflow.llm.tables import in_fold, read_table, text_of, training_labels
from meterflow.session import cut_lineage

QUALITY_FOLDS, QUALITY_HELD_OUT, GOOD_FROM = 4, 2, 0.7
TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXIC_FROM = 5, 0, 0.5
SHINGLE, MAX_DISTANCE = 3, 2
#: How far the shares of each dimension are levelled when mixing: 1 keeps them, 0 makes them equal.
MIX_EXPONENTS = {"source": 0.8, "lang": 0.9, "topic": 1.0}
MIX_SEED = 7


def rank_file() -> str:
    """The rank file of the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity and whether it counts as toxic."""
    documents = read_table(spark, data_dir, "documents")
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic", TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", in_fold(F.col("doc_id"), TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"), model.score(text_of()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that it is good and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    bins = cut_lineage(documents.select("doc_id", quality.form_bins("text").alias("bins")))
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality", QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = quality.fit_quality(bins, labels.filter("label = 1"))
    scored = bins.select("doc_id", in_fold(F.col("doc_id"), QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), model.score(F.col("bins")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, MAX_DISTANCE)
    return groups.select("doc_id", simhash.as_hex("bits").alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its cell, its sampling rate and whether the mix takes it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    cells = mixing.with_cell(documents)
    cells = cut_lineage(cells.select(F.struct("row.doc_id").alias("row"), "source", "lang", "topic", "words"))
    mixed = mixing.sample_to_targets(cells, mixing.sampling_rates(cells, MIX_EXPONENTS), MIX_SEED)
    return mixed.select("row.doc_id", "source", "lang", "topic", "words", "rate", "sampled")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(packing.document_pieces(read_table(spark, data_dir, "documents"), rank_file()))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links and the smallest vector that links reach."""
    return rotation_codes.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return hilbert_search.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of tokens under a unigram vocabulary."""
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, data_dir, "documents").select("doc_id", token_counts.token_count(text_of(), scores).alias("n_tokens"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its most probable language."""
    return language.identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with digests of its pieces, an end piece included, and of the text that they decode to."""
    documents, model = read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents, model, end_id=2)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(documents, F.col("ids"), model), 256).alias("decoded_sha256"),
    )
