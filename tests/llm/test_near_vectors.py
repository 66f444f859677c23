import math
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import cover_tree
from ledgerloom.llm import near_vectors as N
from ledgerloom.llm.cover_tree import Meeting

SCHEMA = "vec_id long, embedding array<double>, label int"


def compared(rows: list[tuple]) -> dict:
    """Links and components from comparing every vector with every other."""
    links, low = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a, x, k in rows:
            for b, y, m in rows:
                if a != b and k == m is not None and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    low[a] = low[b] = min(low[a], low[b])
        if all(low[low[a]] == low[a] for a in low):
            break
    for a, x, k in rows:
        links[a] = sum(a != b and k == m is not None and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98 for b, y, m in rows)
    return {a: (links[a], low[a]) for a in links}


def clustered(count: int, size: int, spread: float) -> list[tuple]:
    """Vectors around a few directions, some equal, some longer, with two labels."""
    random = np.random.default_rng(5)
    middles = random.normal(size=(6, size))
    rows = []
    for i in range(count):
        vector = middles[i % 6] + random.normal(size=size) * spread
        rows.append((i, (rows[-6][1] if i % 7 == 6 else (vector * (1 + i % 3)).tolist()), i % 2 if i % 11 else None))
    return rows


@pytest.mark.parametrize("leaf_bytes", [N.LEAF_BYTES, 10 * 8 * 8])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, leaf_bytes):
    monkeypatch.setattr(N, "LEAF_BYTES", leaf_bytes)
    rows = clustered(150, 8, 0.12)
    found = N.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = compared(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert 0 < sum(n for n, _ in expected.values()) and len({low for _, low in expected.values()}) > 10


def test_close_nodes_are_linked_as_a_whole():
    random = np.random.default_rng(1)
    points = N.units(np.array([1.0, 0, 0, 0]) + random.normal(size=(500, 4)) * 0.01)
    ones = np.ones(len(points), dtype=np.int64)
    found = Meeting(points, None, ones, None, 0.98)
    assert set(found.counts) == {499} and set(found.forest()[1]) == {0}
    parts = Meeting(points[:200], points[200:], ones[:200], ones[200:], 0.98)
    assert set(parts.counts[:200]) == {300} and set(parts.counts[200:]) == {200}


@pytest.mark.parametrize("few", [cover_tree.FEW, 3])
def test_a_walk_finds_all_links_and_takes_few_steps(monkeypatch, few):
    monkeypatch.setattr(cover_tree, "FEW", few)
    steps, meet = [], Meeting.meet
    monkeypatch.setattr(Meeting, "meet", lambda self, left, right: steps.append(1) or meet(self, left, right))
    random = np.random.default_rng(2)
    middles = random.normal(size=(300, 32))
    points = N.units(np.repeat(middles, 4, axis=0) + random.normal(size=(1200, 32)) * 0.08)
    weights = random.integers(1, 4, 1200)
    linked = points @ points.T >= 0.98
    np.fill_diagonal(linked, False)
    found = Meeting(points, None, weights, None, 0.98)
    assert (found.counts == linked @ weights).all() and 0 < linked.sum() < 3 * 1200
    parts = Meeting(points[::2], points[1::2], weights[::2], weights[1::2], 0.98)
    assert (parts.counts[:600] == linked[::2, 1::2] @ weights[1::2]).all() and (parts.counts[600:] == linked[1::2, ::2] @ weights[::2]).all()
    assert few == 3 or len(steps) < 100


def test_a_clump_of_near_copies_takes_few_steps(monkeypatch):
    monkeypatch.setattr(cover_tree, "MANY_LINKS", 10_000)
    steps, pair = [], Meeting.pair
    monkeypatch.setattr(Meeting, "pair", lambda self, a, b, near: steps.append(1) or pair(self, a, b, near))
    random = np.random.default_rng(3)
    points = N.units(random.normal(size=64) + random.normal(size=(700, 64)) * 0.14)
    ones = np.ones(len(points), dtype=np.int64)
    linked = points @ points.T >= 0.98
    found = Meeting(points, None, ones, None, 0.98)
    assert (found.counts == linked.sum(axis=1) - 1).all() and 0.2 < linked.mean() < 0.9
    assert len(steps) < 10


def test_leaves_of_a_common_label_are_dealt_out_evenly(spark):
    # made up: 40 leaves of one label and 3 of another, all near each other
    leaves = spark.createDataFrame([(i << 33, "a" if i < 40 else "b", 2, [1.0, 0.0], 0.5) for i in range(43)], "leaf long, label string, size int, centre array<double>, reach double")
    pairs = [(r.leaf, r.other) for r in N.near_leaves(leaves, 0.98).collect()]
    assert len(pairs) == len({frozenset(p) for p in pairs}) == 40 * 41 // 2 + 3 * 4 // 2
    assert max(Counter(other for _, other in pairs).values()) <= 30


def test_odd_rows(spark):
    # made up: vectors without a direction, of two sizes, without a label or an id, and ids used twice
    one = [1.0, 0.0]
    rows = [(1, one, 0), (2, [2e300, 0.0], 0), (3, None, 0), (4, [], 0), (5, [0.0, 0.0], 0), (6, [1.0, None], 0), (7, [math.nan, 1.0], 0),
            (8, [math.inf, 1.0], 0), (9, one, None), (10, [1.0, 0.0, 0.0], 0), (None, one, 0), (11, one, 1), (11, [0.0, 1.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS class", "2 AS component")
    found = sorted((tuple(r) for r in N.near_vectors(df).collect()), key=str)
    alone = [(i, 0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11, 11)]
    assert found == sorted([(1, 2, 1), (2, 2, 1), (None, 2, 1), *alone], key=str)
    assert N.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
