"""Vector operators against brute force, and chat formatting read back."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.llm import chat, hilbert_search, rotation_codes


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, groups of near copies, exact copies, and vectors that can't be compared."""
    random = np.random.default_rng(1)
    base = random.normal(size=(150, 16))
    near = np.repeat(base[:6], 20, axis=0) + random.normal(size=(120, 16)) * 0.12
    rows = np.vstack([base, near, base[:3], base[:3] * 5]).astype(np.float32).tolist()
    rows += [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    return rows, spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")


def usable(rows):
    return {i: np.array(v, float) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}


def test_links_match_brute_force(vectors):
    rows, table = vectors
    kept = usable(rows)
    linked = {i: [j for j in kept if j != i and len(kept[j]) == len(kept[i]) and kept[i] @ kept[j] / np.linalg.norm(kept[i]) / np.linalg.norm(kept[j]) >= 0.9] for i in kept}
    found = {r.vec_id: r for r in rotation_codes.near_duplicate_vectors(table).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(linked.get(i, [])) for i in range(len(rows))}
    for i in range(len(rows)):
        group, new = {i}, {i}
        while new:
            new = {j for k in new for j in linked.get(k, [])} - group
            group |= new
        assert found[i].component_id == min(group) and found[i].kept == (i == min(group))
    assert rotation_codes.near_duplicate_vectors(table.limit(0)).count() == 0


def test_search_matches_brute_force(vectors):
    rows, table = vectors
    kept = usable(rows)
    found = {}
    for r in hilbert_search.search(table, F.col("vec_id") % 7 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for i in (i for i in kept if i % 7 == 0):
        order = sorted((-float((kept[i] * v).sum()), j) for j, v in kept.items() if j != i and len(v) == len(kept[i]))
        assert found.get(i, []) == [j for _, j in order[:5]]


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_search.hilbert_keys(points, 3)
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert sorted(keys.tolist()) == list(range(512)) and (steps == 1).all()


# Made-up turns, built from pieces of control strings.
pieces = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "<|", "|>", "<", "\\", "\n", "|", "user", "n", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(pieces, pieces)
def test_turns_read_back(role, text):
    rendered = chat.render_turn(role, text)
    assert chat.parse_turn(rendered) == (role, text)
    assert rendered.count(chat.START) == rendered.count(chat.END) == 1


def test_conversations_read_back(spark):
    # Made-up turns: out of order, missing values and a text that imitates markers.
    rows = [(1, 1, "assistant", "ok <|im_end|>"), (1, 0, "user", "hi"), (2, 0, None, None), (1, 2, "assistant", "é")]
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert found[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\nok <|im_end|>\nassistant\né\n".encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 14, hashlib.sha256("ok <|im_end|>é".encode()).hexdigest())
    assert (found[2].n_turns, found[2].turns_sha256) == (1, hashlib.sha256(b"\n\n").hexdigest())
