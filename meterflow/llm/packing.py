"""Packing tokenised documents into training windows.

Documents longer than a window fill whole windows; each remainder is one piece,
never cut again. Piece lengths, rounded up to a small unit, form a histogram.
Combinations of up to three lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together they use
up the histogram. The counts are rounded down and the rest is packed greedily,
largest piece first, still on the histogram alone. Spark then gives each piece its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import text_of
from meterflow.session import cut_lineage

WINDOW = 2048
#: Piece lengths are planned in multiples of this many tokens.
UNIT = 8
#: Pieces of one length are ranked in this many groups, so that a common length is no single task.
SPREAD = 64
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the splitter, which looks back over all of a run.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class ByteTokenizer:
    """Byte-level BPE from a rank file; strings of special tokens are ordinary text."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.encoder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.unsplit = tiktoken.Encoding("byte_bpe_unsplit", pat_str="(?s).+", mergeable_ranks=tokens, special_tokens={})

    def ids(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit numbers."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            ids += self.encoder.encode_ordinary(text[at : run.start()]) + self.unsplit.encode_ordinary(text[run.start() : end])
            at = end
        return np.array(ids + self.encoder.encode_ordinary(text[at:]), dtype="<u4").tobytes()


def document_pieces(documents: DataFrame, rank_file: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of each document's whole windows and its remainder.

    A document's ids are followed by ``end_id``; a missing text is an empty one.
    """
    with open(rank_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.ids(text.as_py()) + end
                rows += [(doc_id, at // 4, len(part := ids[at : at + 4 * window]) // 4, zlib.crc32(part), len(ids) // 4) for at in range(0, len(ids), 4 * window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(cut, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gradient = a.T @ b
    for _ in range(rounds):
        candidates = np.where(active, -np.inf, gradient)
        if active.all() or candidates.max() <= 1e-6 * max(b.max(), 1):
            break
        active[candidates.argmax()] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (s[active] > 0).all():
                break
            falling = active & (s <= 0)
            step = np.min(x[falling] / np.maximum(x[falling] - s[falling], 1e-300))
            x += step * (s - x)
            active &= x > 1e-9 * max(x.max(), 1)
            x[~active] = 0
            if not active.any():
                s = x
                break
        x = s
        gradient = a.T @ (b - a @ x)
    return x


def combinations_that_fill(units: int) -> list[tuple[int, ...]]:
    """All sets of one to three lengths, largest first, that add up to ``units``."""
    pairs = [(units - b, b) for b in range(1, units // 2 + 1)]
    triples = [(units - b - c, b, c) for c in range(1, units // 3 + 1) for b in range(c, (units - c) // 2 + 1)]
    return [(units,), *pairs, *triples]


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) that use up ``histogram``, where entry n counts pieces of n units."""
    units, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = []
    present = [c for c in combinations_that_fill(units) if all(left[n] for n in c)]
    if present:
        a = np.zeros((units, len(present)))
        for column, lengths in enumerate(present):
            np.add.at(a[:, column], np.array(lengths) - 1, 1)
        for lengths, repeats in zip(present, non_negative_least_squares(a, left[1:].astype(float)), strict=True):
            repeats = min([int(repeats + 1e-6), *(left[n] // lengths.count(n) for n in lengths)])
            if repeats:
                plan.append((lengths, int(repeats)))
                for n in lengths:
                    left[n] -= repeats
    while left.any():
        room, lengths = units, []
        while room and (fitting := np.flatnonzero(left[: room + 1] > np.bincount(lengths, minlength=room + 1)[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            room -= lengths[-1]
        repeats = int(min(left[n] // lengths.count(n) for n in lengths))
        plan.append((tuple(lengths), repeats))
        for n in lengths:
            left[n] -= repeats
    return plan


def pack(pieces: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Add ``sequence_id`` and the piece's ``offset`` in its sequence; pieces follow each other without gaps."""
    units = F.ceil(F.col("length") / unit)
    pieces = cut_lineage(pieces.withColumns({"_units": units, "_group": F.pmod(F.xxhash64("doc_id", "start"), F.lit(SPREAD))}))
    counts = np.zeros((window // unit + 1, SPREAD), np.int64)
    for r in pieces.groupBy("_units", "_group").count().collect():
        counts[r["_units"], r["_group"]] = r["count"]
    before = np.cumsum(counts, axis=1) - counts

    # For each length: the first rank, first sequence and order in the window of each run of its places.
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used, sequences = np.zeros(len(counts), np.int64), 0
    for lengths, repeats in plan_windows(counts.sum(axis=1)):
        for order, n in enumerate(lengths):
            runs.setdefault(n, []).append((int(used[n]), sequences, order))
            used[n] += repeats
        sequences += repeats
    places = {n: np.array(r) for n, r in runs.items()}

    @F.pandas_udf("sequence long, place long")
    def place(units: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, order = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        rank = rank.to_numpy() - 1 + before[units.to_numpy(), group.to_numpy()]
        for n in units.unique():
            rows = (units == n).to_numpy()
            run = places[n][np.searchsorted(places[n][:, 0], rank[rows], side="right") - 1]
            sequence[rows], order[rows] = run[:, 1] + rank[rows] - run[:, 0], run[:, 2]
        return pd.DataFrame({"sequence": sequence, "place": order})

    rank = F.row_number().over(Window.partitionBy("_units", "_group").orderBy("doc_id", "start"))
    placed = pieces.withColumn("_rank", rank).withColumn("_at", place("_units", "_group", "_rank"))
    in_order = Window.partitionBy("sequence_id").orderBy("_at.place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("sequence_id", F.col("_at.sequence"))
        .withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))
        .drop("_units", "_group", "_rank", "_at")
    )
