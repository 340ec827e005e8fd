"""Nearest neighbours by inner product: exact search in blocks, with a first bound from Hilbert curves.

The stated set of queries passes all rows in blocks, and every returned neighbour comes from
this pass. Before it, vectors are projected to a few dimensions, shifted differently for each
of several Hilbert curves, and range-partitioned by their keys. Each query is compared with its
own and the neighbouring windows of keys, and the last score of the merged list is the bar
that a row has to reach in the exact pass. The curves alone would miss neighbours, since the
vectors may have no coarse structure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.vectors import as_lists, by_dimension, matrix, usable
from meterflow.session import cut_lineage

CURVES = 3
DIMENSIONS, BITS = 6, 8
#: Rows in a window of a curve, and queries and rows in a block of the exact pass.
WINDOW, QUERY_BLOCK, ROW_BLOCK = 2048, 2048, 8192
SEED = 9


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points with ``bits`` bits in each dimension (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(axis & q, q - 1, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> b & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors on one curve: projected at random, scaled to the unit cube and shifted."""
    random = np.random.default_rng((SEED, curve, vectors.shape[1]))
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    flat = scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ random.normal(size=(vectors.shape[1], DIMENSIONS))
    inside = 0.5 + np.arctan(flat) / math.pi
    return hilbert_keys(((inside + random.uniform(size=DIMENSIONS)) / 2 * (1 << BITS)).astype(np.int64), BITS)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, bars: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows (query, row, score) among the given ones, ties to smaller ids.

    Only scores from the query's bar on count. Scores are summed alike for every
    pair, so equal vectors tie.
    """
    products = queries @ vectors.T
    products[query_ids[:, None] == ids] = -np.inf
    bar = np.full(len(queries), -np.inf) if bars is None else bars
    if len(ids) > k:
        bar = np.maximum(bar, np.partition(products, -k, axis=1)[:, -k])
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(bar), bar, 0)))
    row, column = np.nonzero((products >= (bar - slack)[:, None]) & (products > -np.inf))
    scores = np.concatenate([(queries[row[a : a + 10_000]] * vectors[column[a : a + 10_000]]).sum(axis=1) for a in range(0, len(row), 10_000)] or [np.array([])])
    order = np.lexsort((ids[column], -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    first = np.searchsorted(row, row)
    best = np.arange(len(row)) - first < k
    return query_ids[row[best]], ids[column[best]], scores[best]


_FOUND = "query_id long, vec_id long, score double"


def _found(rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["query_id", "vec_id", "score"])


def along_curves(vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best rows in the windows around each query, on every curve."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = dict(zip(batch["vec_id"].to_pylist(), batch["query"].to_pylist(), strict=True))
            for ids, x in by_dimension(batch):
                asked = pa.array([queries[i] for i in ids.tolist()])
                for curve in range(CURVES):
                    on = pa.array(np.full(len(ids), x.shape[1] * CURVES + curve))
                    yield pa.RecordBatch.from_arrays([on, pa.array(curve_keys(x, curve)), pa.array(ids), asked, as_lists(x)], ["curve", "key", "vec_id", "query", "vector"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                for curve in part["curve"].unique():
                    rows = part.filter(pa.array(part["curve"].to_numpy() == curve.as_py()))
                    now = curve.as_py(), rows["vec_id"].to_numpy(), matrix(rows["vector"]), rows["query"].to_numpy(zero_copy_only=False)
                    if before and before[0] == now[0]:
                        both = [np.concatenate([a, b]) for a, b in zip(before[1:], now[1:], strict=True)]
                    else:
                        both = now[1:]
                    ids, x, asked = both
                    yield _found(nearest(ids[asked], x[asked], ids, x, k))
                    before = now

    keyed = vectors.mapInArrow(keys, "curve long, key long, vec_id long, query boolean, vector array<double>")
    return keyed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id").mapInArrow(windows, _FOUND)


def in_blocks(vectors: DataFrame, bars: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of each query's best rows in every block, from its bar on."""
    sizes = vectors.agg(F.count_if("query").alias("queries"), F.count("*").alias("rows")).first()
    query_blocks, row_blocks = max(1, math.ceil(sizes.queries / QUERY_BLOCK)), max(1, math.ceil(sizes.rows / ROW_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = vectors.filter("query").join(bars, "vec_id", "left").select("vec_id", "vector", "bar", F.size("vector").alias("size"), block(query_blocks).alias("i"), each(row_blocks).alias("j"), F.lit(True).alias("query"))
    rows = vectors.select("vec_id", "vector", F.lit(None).cast("double").alias("bar"), F.size("vector").alias("size"), each(query_blocks).alias("i"), block(row_blocks).alias("j"), F.lit(False).alias("query"))

    def search(group):
        group = group.combine_chunks()
        asked = group["query"].to_numpy()
        queries, rows = group.filter(pa.array(asked)), group.filter(pa.array(~asked))
        if not queries.num_rows or not rows.num_rows:
            return pa.Table.from_batches([_found((np.array([], np.int64), np.array([], np.int64), np.array([])))])
        x, y = (matrix(t["vector"].combine_chunks()) for t in (queries, rows))
        bars = np.nan_to_num(queries["bar"].to_numpy().astype(float), nan=-np.inf, neginf=-np.inf)
        ids, others = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        return pa.Table.from_batches([_found(nearest(ids[a : a + 256], x[a : a + 256], others, y, k, bars[a : a + 256])) for a in range(0, len(ids), 256)])

    return queries.union(rows).groupBy("size", "i", "j").applyInArrow(search, _FOUND)


def search(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query row.

    A query's own row is no candidate; ties go to smaller ids. Vectors that are
    missing, zero or hold missing or non-finite components take no part, and only
    vectors of one length are compared. With fewer candidates, all are returned.
    """
    vectors = cut_lineage(usable(embeddings).withColumn("query", is_query))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = along_curves(vectors, k).distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    bars = cut_lineage(first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar")))
    ranked = in_blocks(vectors, bars, k).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
