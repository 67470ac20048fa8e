"""Whitening, near-duplicate vectors and the prefix trie against plain versions.

All vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from chronolog.llm import prefix_trie as tries
from chronolog.llm.near_vectors import near_vector_groups
from chronolog.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, key1 string, root string, x int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 6, [NAN, 1, 1, 1, 1, 1], [INF, 1, 1, 1, 1, 1], [1, None, 1, 1, 1, 1], [1.0, 2.0]]


def table(spark, vectors: list, start: int = 0):
    """Vectors beside columns whose names the operators use inside."""
    rows = [(start + i, None if v is None else [None if c is None else float(c) for c in v], "k", "r", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def test_whitening_matches_an_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((300, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1])).astype(np.float32)
    vectors[200:] = vectors[0]  # a third are copies of one
    found = whiten(table(spark, [*vectors.tolist(), *ODD[:2], *ODD[3:]])).toPandas()
    assert sorted(found.vec_id.unique()) == list(range(300)) and len(found) == 1200

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    np.testing.assert_allclose(found.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-9)
    first = found[found.component == 1].set_index("vec_id").deviation
    assert (found.n == n).all() and [first[i] for i in range(300)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert found.identity_error.max() < 1e-9


def test_whitening_finds_equal_variances_and_leaves_out_flat_directions(spark):
    corners = [[a, b, 0.0, 0.0] for a in (-1, 1) for b in (-1, 1)]  # two equal variances, two of nothing
    found = whiten(table(spark, corners)).toPandas()
    assert sorted(found.component.unique()) == [1, 2] and found.identity_error.max() < 1e-9
    np.testing.assert_allclose(found.explained, 0.5)
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, ODD[:2])).count() == 0 and whiten(table(spark, [])).count() == 0


def plain_groups(vectors: np.ndarray, least: float) -> tuple[list[int], list[int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    root = list(range(len(unit)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(unit))]
    return linked.sum(1).tolist(), root


@pytest.mark.parametrize("shard_size", [100_000, 60])
def test_near_vectors_match_all_pairs(spark, shard_size):
    draw = np.random.default_rng(2)
    family = draw.standard_normal(6)
    near = [family + 0.08 * draw.standard_normal(6) for _ in range(150)]  # more links than a beam holds
    chain = [[math.cos(0.3 * i), math.sin(0.3 * i), 0, 0, 0, 0] for i in range(9)]
    vectors = np.array([*draw.standard_normal((150, 6)), *near, *chain, *[family] * 100, 5 * family], np.float32)
    order = draw.permutation(len(vectors))
    vectors = vectors[order]
    links, root = plain_groups(vectors.astype(float), 0.95)
    found = near_vector_groups(table(spark, [*vectors.tolist(), *ODD]), shard_size=shard_size).toPandas().set_index("vec_id").sort_index()
    assert found.component_id.tolist() == root + list(range(len(root), len(root) + len(ODD)))
    assert found.n_links.sum() >= 0.99 * sum(links) and (found.n_links[: len(links)] <= links).all()
    assert found.kept.tolist() == (found.index == found.component_id).tolist()
    assert (found.n_links[len(links) :] == 0).all()
    assert near_vector_groups(table(spark, [])).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, text = defaultdict(list), {(): ""}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    }


def test_trie_matches_a_plain_one(spark):
    draw = np.random.default_rng(3)
    said = ["", "Hi", "Ünï", "ok then"]
    conversations = {c: [(str(draw.choice(["user", "bot", ""])), str(draw.choice(said))) for _ in range(draw.integers(1, 6))] for c in range(0, 600, 3)}
    conversations |= {c: [("user", "Hi"), ("bot", "ok then")] for c in range(1, 600, 3)}  # half are copies of one
    conversations[2] = [("user", "Hi")] * 700
    turns = [(c, i or None, r or None, t or None, "x") for c, path in conversations.items() for i, (r, t) in enumerate(path)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string").repartition(5)
    found = tries.prefix_trie(tries.turn_paths(df)).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_trie_of_no_turns_and_no_conversations(spark):
    paths = spark.createDataFrame([(7, [], []), (3, [], []), (None, [], [])], "conv_id long, path array<long>, chars array<int>")
    assert {tuple(r) for r in tries.prefix_trie(paths).collect()} == plain_trie({3: [], 7: []})
    assert tries.prefix_trie(paths.limit(0)).count() == 0
