"""Near-duplicate vectors by randomly rotated binary codes.

Each vector is scaled to length one, rotated at random and reduced to the signs of
its coordinates, stored with a correction factor that makes the inner product with
another vector, estimated from the signs, unbiased. A confidence bound on that
estimate decides which pairs are computed exactly.

Vectors are compared within cells, one for each direction along a rotated axis. A
vector lives in the cell of its largest coordinate and visits every cell whose
coordinate comes close to that. The margin is a confidence bound too: two vectors
at the threshold miss each other in fewer than one of 10,000 cases, and closer
pairs practically never. Large cells are cut into chunks that meet pairwise. A task
returns the number of links per vector and edges that connect what is linked, so a
group of copies never becomes a list of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.llm.vectors import as_lists, by_dimension, matrix, usable
from meterflow.session import cut_lineage

THRESHOLD = 0.9
#: Vectors of a cell that live there, or visit it, in one task at most, on average.
CHUNK = 4096
#: Widths of the confidence bounds, in standard deviations: for visits to cells and for estimates.
VISIT_WIDTH, ESTIMATE_WIDTH = 3.0, 5.0
SEED = 20


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED + size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, rotated."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def cells(turned: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each rotated vector, and for every cell whether the vector visits it (its own included)."""
    along = np.hstack([turned, -turned])
    margin = VISIT_WIDTH * math.sqrt(max(2 - 2 * threshold, 0) / turned.shape[1])
    return along.argmax(axis=1), along >= along.max(axis=1, keepdims=True) - margin


def encode(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and the inner product of each vector with its own code."""
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded vectors with whole ones, and their error bounds."""
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    products = signs @ turned.T.astype(np.float32) / (math.sqrt(size) * factors[:, None].astype(np.float32))
    spread = np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / max(size - 1, 1))
    return products, ESTIMATE_WIDTH * spread[:, None] + 1e-5


def connecting_edges(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[list, list]:
    """Few edges that connect the same ids as the matrix of links."""
    a, b = [], []
    left = links.any(axis=1)
    while left.any():
        group = np.zeros(len(rows), bool)
        group[left.argmax()] = True
        while True:
            reached = links[group].any(axis=0)
            grown = links[:, reached].any(axis=1)
            if (grown == group).all():
                break
            group = grown
        members = np.concatenate([rows[group], columns[reached]])
        a += [members[0]] * (len(members) - 1)
        b += members[1:].tolist()
        left &= ~group
    return a, b


def compare(group: pa.Table, cell: int, threshold: float) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Linked ids of one task with their number of links, and connecting edges."""
    home = group["home"].to_numpy()
    here, there = group.filter(pa.array(home)).combine_chunks(), group.filter(pa.array(~home)).combine_chunks()
    if not here.num_rows or not there.num_rows:
        return np.array([], np.int64), np.array([], np.int64), [], []
    ids, x = here["vec_id"].to_numpy(), matrix(here["vector"].combine_chunks())
    others, y = there["vec_id"].to_numpy(), matrix(there["vector"].combine_chunks())
    codes = np.frombuffer(b"".join(here["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    turned = rotated(y)
    products, error = estimate(codes, here["factor"].to_numpy(), turned)
    maybe = products >= threshold - error
    # A pair that also meets in the other vector's cell counts in the lower of both; within one cell, once.
    _, visits = cells(rotated(x), threshold)
    their_cell, _ = cells(turned, threshold)
    maybe &= np.where(their_cell == cell, ids[:, None] < others, ~visits[:, their_cell] | (cell < their_cell))
    rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x[rows] / np.abs(x[rows]).max(axis=1, keepdims=True), y[columns] / np.abs(y[columns]).max(axis=1, keepdims=True))]
    links = (unit[0] @ unit[1].T >= threshold) & maybe[np.ix_(rows, columns)]
    a, b = connecting_edges(links, ids[rows], others[columns])
    counted = np.concatenate([ids[rows], others[columns]]), np.concatenate([links.sum(axis=1), links.sum(axis=0)])
    return counted[0][counted[1] > 0], counted[1][counted[1] > 0], a, b


def links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``a, b, n``: with ``b`` missing, ``n`` links of vector ``a`` found by one task; else an edge that connects linked vectors."""

    def place(batches, with_vectors):
        for batch in batches:
            for ids, x in by_dimension(batch):
                for at in range(0, len(ids), 2000):
                    part, turned = x[at : at + 2000], rotated(x[at : at + 2000])
                    own, visits = cells(turned, threshold)
                    row, cell = np.nonzero(visits)
                    row, cell = np.concatenate([np.arange(len(part)), row]), np.concatenate([own, cell])
                    columns = [pa.array(np.full(len(row), x.shape[1], np.int32)), pa.array(cell.astype(np.int32)), pa.array(np.arange(len(row)) < len(part))]
                    names = ["size", "cell", "home"]
                    if with_vectors:
                        codes, factors = encode(turned)
                        columns += [pa.array(ids[at : at + 2000][row]), as_lists(part[row]), pa.array([codes[r].tobytes() for r in row], pa.binary()), pa.array(factors[row])]
                        names += ["vec_id", "vector", "code", "factor"]
                    yield pa.RecordBatch.from_arrays(columns, names)

    key = "size int, cell int, home boolean"
    counts = vectors.mapInArrow(lambda batches: place(batches, False), key).groupBy("size", "cell").agg(F.count_if("home").alias("living"), F.count_if(~F.col("home")).alias("visiting"))
    chunks = counts.select("size", "cell", *(F.ceil(F.greatest(F.col(c), F.lit(1)) / CHUNK).cast("int").alias(c) for c in ("living", "visiting")))
    placed = vectors.mapInArrow(lambda batches: place(batches, True), f"{key}, vec_id long, vector array<double>, code binary, factor double")
    placed = placed.join(F.broadcast(chunks), ["size", "cell"])  # two cells a dimension
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["size", "cell", "home", "vec_id", "vector", "code", "factor"]
    here = placed.filter("home").select(*columns, own("living").alias("i"), each("visiting").alias("j"))
    there = placed.filter("not home").select(*columns, each("living").alias("i"), own("visiting").alias("j"))

    def run(key, group):
        ids, n, a, b = compare(group, key[1].as_py(), threshold)
        return pa.table({"a": pa.array([*ids.tolist(), *a], pa.int64()), "b": pa.array([None] * len(ids) + b, pa.int64()), "n": pa.array([*n.tolist(), *[0] * len(a)], pa.int64())})

    return here.union(there).groupBy("size", "cell", "i", "j").applyInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors linked by a cosine of at least ``threshold``.

    One row per id. Vectors that are missing, zero or hold missing or non-finite
    components link with nothing, nor do vectors of different lengths.
    """
    found = cut_lineage(links(cut_lineage(usable(embeddings)), threshold))
    counts = found.filter("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.filter("b is not null")).toDF("vec_id", "component_id")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    rows = ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
