"""The dataset manifest on small made-up documents, against a tree that is folded by hand."""

from hashlib import sha256

from pyspark.sql import functions as F

from meterflow.llm.manifest import dataset_manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf int, received string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)))


def siblings_above(hashes):
    """The hash of a tree, and the siblings to the left and right of each leaf, level by level."""
    paths, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    paths[i].append(("".join(hashes[run.start : node]), "".join(hashes[node + 1 : run.stop])))
        hashes, members = [digest("".join(hashes[r.start : r.stop])) for r in runs], [[i for n in r for i in members[n]] for r in runs]
    return hashes[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r, r.text)))
        trees[name] = siblings_above([leaf(r, r.text) for r in sources[name]])
    root, above = siblings_above([trees[name][0] for name in names])
    found = []
    for name, further in zip(names, above, strict=True):
        for row, path in zip(sources[name], trees[name][1], strict=True):
            folded = leaf(row, row.received)
            for left, right in path + further:
                folded = digest(left + folded + right)
            found.append((row.doc_id, leaf(row, row.text), trees[name][0], root, digest("".join(a + b for a, b in path + further)), folded, folded == root))
    return found


def test_manifest_equals_a_tree_folded_by_hand(spark):
    # A large source of three rounds of blocks, small ones, a missing one, repeated rows and ids, missing values, a long text.
    rows = [(i, f"text {i}\n", "en", "big", i, i, f"text {i}" if i % 5 == 0 else f"text {i}\n") for i in range(6700)]
    rows += [(i, "é", None, f"s{i % 11}é", None, 0, "é") for i in range(40)] + [(7, None, "de", None, 1, 0, None), (7, "", "de", None, 1, 0, None), (None, "x" * 100_000, "de", "s1", 1, 0, "x")] * 2
    docs = spark.createDataFrame(rows, DOCS)
    found = [tuple(r) for r in dataset_manifest(docs, "received").collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(found, key=key) == sorted(expected(docs.collect()), key=key)


def test_small_and_empty_datasets(spark):
    docs = spark.createDataFrame([(5, "a", "en", "s", 1, 0, "a")], DOCS)
    only = dataset_manifest(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == digest("")
    assert dataset_manifest(docs.filter(F.lit(False))).collect() == []
