"""Hard negatives through the hyperplane tree, against comparing all rows.

All vectors are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string"


def expected(rows, is_anchor):
    rows = [
        r
        for r in rows
        if None not in r[1:3] and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    width = max(len(r[1]) for r in rows)
    grid = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        grid[i, : len(row[1])] = np.floor(256 * np.float32(row[1]).astype(float))
    found = set()
    for i, (anchor, _, label, _) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scores = (grid @ grid[i]).tolist()
        order = sorted((-s, r[0], r[2]) for s, r in zip(scores, rows, strict=True))
        positives = [(-s, v) for s, v, k in order if k == label and v != anchor][:5]
        for top, positive in positives:
            fit = [(-s, v) for s, v, k in order if k != label and 80 * top <= -100 * s <= 100 * top]
            for rank, (score, negative) in enumerate(fit[:5], 1):
                found.add((anchor, positive, rank, negative, top, score))
    return found


@pytest.mark.parametrize("part_rows", [64, 1 << 15])
def test_equals_comparing_all_rows(spark, monkeypatch, part_rows):
    monkeypatch.setattr(mining, "PART_ROWS", part_rows)
    monkeypatch.setattr(mining, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(mining, "LEAF_SAMPLE", 8)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    vectors = (centres[draw.integers(0, 6, 500)] + 0.3 * draw.normal(size=(500, 12))).tolist()
    vectors[300:450] = [vectors[0]] * 150
    vectors[450] = [0.0] * 12
    vectors[451] = []
    labels = draw.integers(0, 4, 500).tolist()
    rows = [(i, vectors[i], labels[i], "clash") for i in range(500)]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(600 + i, v, 1, "clash") for i, v in enumerate(odd)]
    rows.append((700, vectors[1], None, "clash"))
    table = spark.createDataFrame(rows, SCHEMA)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 100
    assert len({tuple(r) for r in got}) == len(got)
    assert {tuple(r) for r in got} == expected(rows, lambda v: v % 10 == 0)


def test_repeated_rows_count_once_and_empty_tables_give_none(spark):
    rows = [(i, [1.0, i / 10], i % 2, "clash") for i in range(8)]
    table = spark.createDataFrame(rows, SCHEMA)
    once = mining.hard_negatives(table, F.col("vec_id") == 0).collect()
    twice = mining.hard_negatives(table.union(table), F.col("vec_id") == 0).collect()
    assert once and sorted(once) == sorted(twice)
    assert mining.hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def test_search_leaves_subtrees_out():
    draw = np.random.default_rng(2)
    rows = np.floor(256 * (10 * draw.normal(size=(20, 1, 6)) + draw.normal(size=(20, 100, 6))))
    rows = rows.reshape(-1, 6)
    tree = mining.Tree(float((rows**2).sum(axis=1).max()))
    long = mining._lengthened(rows, tree.length)
    tree.grow(long)
    shape = (len(tree.splits), mining.SPLIT_POINTS, mining.SPLIT_POINTS)
    tree.near, tree.far = np.full(shape, np.inf), np.full(shape, -np.inf)
    for node, _, distances, nearest in tree.walk(long):
        for i in np.unique(nearest):
            own = distances[nearest == i]
            tree.near[node, : own.shape[1], i] = own.min(axis=0)
            tree.far[node, : own.shape[1], i] = own.max(axis=0)
    leaves = tree.leaf_of(long)
    scores = rows[:50] @ rows.T
    high = np.sort(scores, axis=1)[:, [-2]]
    low = 0.95 * high
    met = tree.meets(np.column_stack([rows[:50], np.zeros(50)]), low, high)
    anchor, row = np.nonzero((scores >= low) & (scores <= high))
    assert met[anchor, leaves[row]].all()
    assert met.mean() < 0.7
