"""A Merkle manifest of a dataset: hashes that prove each document's place in it.

Every document is a leaf. The leaves of a source are hashed together three at a time,
and so on up to one hash for the source; the sources' hashes lead to the root in the
same way. Whoever holds the root can check a document with the hashes of its siblings.

A parent keeps a copy of its running SHA-256 state from before each child. To see what
the root becomes when a child changes, the state before that child is resumed with the
new hash and the siblings to its right; those to its left aren't hashed again.

The tree is built from blocks of ``ARITY ** LEVELS`` neighbours, each within one task, so
a source of any size is spread over many tasks, and each round of blocks leaves far fewer
hashes for the next.

Missing values are leaves of their own kind, rows with one ``doc_id`` follow each other by
their hashes, and repeated rows are leaves each. Only the columns named in ``FIELDS`` count.
An empty dataset has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
#: Levels of the tree that one block spans.
LEVELS = 4
SPAN = ARITY**LEVELS


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each value with its number of bytes in front, so that no two rows look alike."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """A node with the hash states from before each of its children, and what follows each child."""

    def __init__(self, children: list[str]):
        state = sha256()
        self.children, self.states = children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.hash = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1 :])


def resume(state, child: str, right: str) -> str:
    """The parent's hash with ``child`` in the place where ``state`` was kept."""
    state = state.copy()
    state.update((child + right).encode())
    return state.hexdigest()


class Block:
    """The part of a tree above up to ``SPAN`` neighbours; the topmost block ends at a single node."""

    def __init__(self, hashes: list[str], top: bool):
        self.levels: list[list[Parent]] = []
        while len(hashes) > 1 if top else len(self.levels) < LEVELS:
            self.levels.append([Parent(hashes[i : i + ARITY]) for i in range(0, len(hashes), ARITY)])
            hashes = [parent.hash for parent in self.levels[-1]]
        self.hash = hashes[0]

    def path(self, i: int) -> Iterator[tuple[Parent, int]]:
        """The parents above node ``i``, each with the slot that leads to it."""
        for parents in self.levels:
            i, slot = divmod(i, ARITY)
            yield parents[i], slot


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add to each node its position ``pos`` in its ``tree`` and the tree's ``size``.

    Rows are dealt out by range and sorted, so a position is the row's number in its task
    plus the rows of the same tree in earlier tasks.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = cut_lineage(dealt.withColumns({"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("number").alias("first"))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(parts, ["tree", "part"]).withColumn("pos", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _blocks(nodes: DataFrame, *payload: str) -> DataFrame:
    """One row per block of neighbours: ``tree, block, size, hash, members``."""
    members = F.array_sort(F.collect_list(F.struct("pos", F.col("hash").alias("leaf"), *payload))).alias("members")
    grouped = nodes.groupBy("tree", F.floor(F.col("pos") / SPAN).alias("block")).agg(F.first("size").alias("size"), members)

    @F.pandas_udf("string")
    def top(leaves: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([Block(list(hashes), n <= SPAN).hash for hashes, n in zip(leaves, size, strict=True)])

    return cut_lineage(grouped.withColumn("hash", top("members.leaf", "size")))


def _grown(nodes: DataFrame, *payload: str) -> list[DataFrame]:
    """The blocks of each round, up to the one whose blocks hold whole trees."""
    rounds = []
    while True:
        blocks = _blocks(nodes, *payload)
        rounds.append(blocks)
        if blocks.filter(F.col("size") > SPAN).isEmpty():
            return rounds
        nodes, payload = blocks.select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / SPAN).alias("size"), "hash"), ()


ABOVE = "array<struct<left:string,right:string>>"


def _paths(blocks: DataFrame) -> DataFrame:
    """``tree, block, above`` for the members of ``blocks``, which are blocks of the round below.

    ``above`` holds the siblings on the way from the member to the root, level by level.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tree, size, members, above = (batch[c][row].as_py() for c in ("tree", "size", "members", "above"))
                block = Block([m["leaf"] for m in members], size <= SPAN)
                paths = [[dict(zip(("left", "right"), parent.siblings(slot), strict=True)) for parent, slot in block.path(i)] + above for i in range(len(members))]
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(members)), pa.array([m["pos"] for m in members], pa.int64()), pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))], ["tree", "block", "above"])

    return blocks.select("tree", "size", "members", "above").mapInArrow(descend, f"tree string, block long, above {ABOVE}")


def _descended(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's blocks with the siblings ``above`` them, given those above each tree."""
    blocks = rounds[-1].join(above, "tree")
    for lower in reversed(rounds[:-1]):
        blocks = lower.join(cut_lineage(_paths(blocks)), ["tree", "block"])
    return blocks


def dataset_manifest(documents: DataFrame, received_text: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every document.

    ``received_text`` names a column with the text as it arrived elsewhere. ``folded_root``
    is the root that follows from it and the original siblings, and ``verified`` tells whether
    that is the root. ``subroot`` is the hash of the source, and ``proof_sha256`` that of all
    siblings on the way to the root.
    """
    fields = [F.col(c) for c in FIELDS]
    received = leaf_hash(*fields[:-1], F.col(received_text))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = _numbered(documents.select(tree.alias("tree"), "doc_id", leaf_hash(*fields).alias("hash"), received.alias("received")), ["doc_id", "hash"])
    rounds = _grown(leaves, "doc_id", "received")
    sources = cut_lineage(_numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("hash")), ["source"]))
    tops = _grown(sources)
    root = tops[-1].select("hash").first()

    # From the root down to the sources, and from those to the blocks of documents.
    start = documents.sparkSession.createDataFrame([("", [])], f"tree string, above {ABOVE}")
    ways = _paths(_descended(tops, start)).select(F.col("block").alias("pos"), "above")
    sources = cut_lineage(sources.join(ways, "pos").select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "above"))
    blocks = _descended(rounds, sources.drop("subroot")).join(sources.drop("above"), "tree")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, members, above, subroot = (batch[c][row].as_py() for c in ("size", "members", "above", "subroot"))
                block = Block([m["leaf"] for m in members], size <= SPAN)
                kept = [(sha256(level["left"].encode()), level["right"]) for level in above]
                further = "".join(level["left"] + level["right"] for level in above)
                rows = []
                for i, member in enumerate(members):
                    folded, proof = member["received"], []
                    for parent, slot in block.path(i):
                        left, right = parent.siblings(slot)
                        proof += left, right
                        folded = resume(parent.states[slot], folded, right)
                    for state, right in kept:
                        folded = resume(state, folded, right)
                    rows.append((member["doc_id"], member["leaf"], subroot, sha256(("".join(proof) + further).encode()).hexdigest(), folded))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [batch["members"].type.value_type.field("doc_id").type, *[pa.string()] * 4], strict=True)], ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    folded = blocks.select("size", "members", "above", "subroot").mapInArrow(fold, f"doc_id {ids}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root["hash"] if root else None).cast("string")
    return folded.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
