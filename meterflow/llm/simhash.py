"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

Two fingerprints that differ in at most two bits differ in at most one bit within
one of their 32-bit halves. For each half, the anchors are the words of a code:
the binary Golay code on 23 bits, in which every word is within three bits of a
code word, and all values of the other nine. A fingerprint lives at the anchor
nearest to it and is copied to every anchor that a fingerprint one bit away could
live at; all of these lie within the covering radius plus one. So every close
pair meets at an anchor, and only fingerprints that share one are compared.
Equal fingerprints are one node, however many documents have them; distinct
fingerprints have at most 2,080 others within two bits, so links stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.llm.tables import text_of
from meterflow.session import cut_lineage

SEED = 42
#: Largest number of differing bits that the anchors cover.
MAX_DISTANCE = 2
_SMALL_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GOLAY = 0b101011100011  # generator polynomial of the binary Golay code of length 23


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().translate(_SMALL_LETTERS).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    hashes = [xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts.tolist(), last.tolist(), strict=False)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at : at + 65536], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes())


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` with the fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(compute, "doc_id long, bits long")


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 23-bit word modulo the generator, as tables for its low 12 and high 11 bits."""
    single = []
    for bit in range(23):
        value = 1 << bit
        for top in range(22, 10, -1):
            if value >> top & 1:
                value ^= _GOLAY << (top - 11)
        single.append(value)
    low, high = np.zeros(1 << 12, np.uint32), np.zeros(1 << 11, np.uint32)
    for bit, value in enumerate(single):
        table, at = (low, bit) if bit < 12 else (high, bit - 12)
        table[np.arange(len(table)) >> at & 1 == 1] ^= value
    return low, high


def nearest_codewords(words: np.ndarray) -> np.ndarray:
    """The Golay code word within three bits of each 23-bit word."""
    low, high = _SYNDROMES
    return words ^ _ERRORS[low[words & 0xFFF] ^ high[words >> 12]]


_SYNDROMES = _syndromes()
_PATTERNS = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], dtype=np.uint32)
_ERRORS = np.zeros(1 << 11, np.uint32)
_ERRORS[_SYNDROMES[0][_PATTERNS & 0xFFF] ^ _SYNDROMES[1][_PATTERNS >> 12]] = _PATTERNS


def anchors(half: np.ndarray) -> np.ndarray:
    """For each 32-bit half: its own anchor, then those of the 32 halves one bit away."""
    flips = np.concatenate(([0], 1 << np.arange(32))).astype(np.uint32)
    near = half[:, None] ^ flips
    return near & np.uint32(0xFF800000) | nearest_codewords(near & np.uint32(0x7FFFFF))


def at_anchors(distinct: DataFrame) -> DataFrame:
    """``anchor, home, bits``: each fingerprint at its own anchors (home) and copied to those in reach."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                bits = batch["bits"].slice(at, 20_000).to_numpy(zero_copy_only=False)
                for side, half in enumerate((bits.view(np.uint64) >> np.uint64(32), bits.view(np.uint64) & np.uint64(0xFFFFFFFF))):
                    near = anchors(half.astype(np.uint32))
                    own = near[:, 0].copy()
                    near.sort(axis=1)
                    first = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
                    row, _ = np.nonzero(first)
                    anchor = near[first]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int64) * 2 + side), pa.array(anchor == own[row]), pa.array(bits[row])], ["anchor", "home", "bits"])

    return distinct.select("bits").mapInArrow(place, "anchor long, home boolean, bits long")


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: all pairs of distinct fingerprints with at most ``max_distance`` differing bits; some appear more than once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover up to {MAX_DISTANCE} differing bits, not {max_distance}")
    placed = at_anchors(distinct)
    home = placed.filter("home").select("anchor", F.col("bits").alias("a"))
    visiting = placed.select("anchor", F.col("bits").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    # Both sides have many rows for each fingerprint, far more than their estimated size tells, so neither is broadcast.
    return home.hint("merge").join(visiting, "anchor").filter(near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, bits, component_id``: documents linked through fingerprints at most ``max_distance`` bits apart.

    ``component_id`` is the smallest document id that links reach, the document's
    own included. Missing, empty and blank texts have fingerprint 0 and are linked
    like any others. Repeated rows stay; a missing ``doc_id`` stays missing.
    """
    prints = cut_lineage(fingerprints(documents, shingle))
    first = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(close_pairs(first, max_distance)).withColumnRenamed("node", "bits")
    linked = cut_lineage(components.join(first, "bits"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("bits", "component_id")
    groups = cut_lineage(first.join(named, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def as_hex(bits: str = "bits"):
    """The fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
