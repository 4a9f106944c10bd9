"""Hard negatives for training embeddings: rows of another label that are nearly as close to an
anchor as its positives.

The search tree is a multiway hyperplane tree in the manner of GNAT. Each node holds some rows as
split points, and every other row goes to the nearest of them. For each pair of siblings the node
stores the least and the greatest distance from the one's split point to the rows below the other.
A search asks for rows whose score lies in a window, which is a ring around the anchor; a sibling
whose range of distances cannot meet that ring, seen from any split point, is left out whole. The
leaves that remain are searched exactly.

Scores are inner products of whole numbers. One more coordinate gives all rows the same length,
after which the nearest row in distance is the one with the highest score.

The tree is fitted on a bounded sample, every row is then placed in it, and the ranges cover every
row. Rows are dealt out by leaf and anchors go only to the parts of the table that hold one of their
leaves. A leaf of any size, such as one with many copies of a vector, is spread over several parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import staged

#: Components are multiplied by this and rounded down.
GRID = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive's score, and at most as much.
LEAST_PERCENT = 80
#: Rows that the tree is fitted on.
SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
LEAF_SAMPLE = 64
#: Rows, and anchors, that one task compares at most, on average.
PART_ROWS = 1 << 15
#: Scores that a task holds at a time.
_SCORES = 1 << 22
_NO_LIMIT = 1 << 52


@dataclass
class Tree:
    """``splits``: for each node its split points; ``below``: for each split point the node below,
    or -1 minus the leaf. ``near`` and ``far``: the ranges of distances, by split point and
    sibling."""

    length: float
    splits: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    leaves: int = 0

    def grow(self, rows: np.ndarray) -> int:
        """Fit the subtree of these rows: the number of its node, or -1 minus its leaf."""
        chosen = self._spread(rows) if len(rows) > LEAF_SAMPLE else []
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.splits)
        self.splits.append(rows[chosen])
        self.below.append([])
        nearest = self.distances(rows, node).argmin(axis=1)
        for i in range(len(chosen)):
            self.below[node].append(self.grow(rows[nearest == i]))
        return node

    def _spread(self, rows: np.ndarray) -> list[int]:
        """Split points far apart: each the farthest from those before it."""
        chosen = [0]
        gap = np.full(len(rows), np.inf)
        while len(chosen) < SPLIT_POINTS:
            gap = np.minimum(gap, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
            if gap.max() == 0:
                break
            chosen.append(int(gap.argmax()))
        return chosen

    def distances(self, rows: np.ndarray, node: int) -> np.ndarray:
        """From lengthened rows to the node's split points."""
        squares = (rows**2).sum(axis=1)[:, None] + self.length - 2 * rows @ self.splits[node].T
        return np.sqrt(np.maximum(squares, 0))

    def walk(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every node that some rows pass: the node, the rows, their distances and nearest."""
        waiting = [(0, np.arange(len(rows)))] if self.splits else []
        while waiting:
            node, here = waiting.pop()
            distances = self.distances(rows[here], node)
            nearest = distances.argmin(axis=1)
            yield node, here, distances, nearest
            for i, below in enumerate(self.below[node]):
                if below >= 0 and len(there := here[nearest == i]):
                    waiting.append((below, there))

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), dtype=np.int32)
        for node, here, _, nearest in self.walk(rows):
            found[here] = -1 - np.array(self.below[node])[nearest]
        return found

    def meets(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold a row whose score is in one of the anchor's windows. ``low`` and
        ``high`` have a column for each window."""
        squares = (anchors**2).sum(axis=1)[:, None] + self.length
        slack = 1e-6 * np.sqrt(squares + self.length)
        inner = np.sqrt(np.maximum(squares - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2 * low, 0)) + slack
        found = np.zeros((len(anchors), self.leaves), dtype=bool)
        if not self.splits:
            found[:] = True
        waiting = [(0, np.arange(len(anchors)))] if self.splits else []
        while waiting:
            node, here = waiting.pop()
            apart = self.distances(anchors[here], node)[:, :, None]
            k = apart.shape[1]
            near, far = self.near[node, :k, :k], self.far[node, :k, :k]
            kept = np.zeros((len(here), k), dtype=bool)
            windows = (inner[here].T, outer[here].T, (low <= high)[here].T)
            for a, b, wanted in zip(*windows, strict=True):
                a, b = a[:, None, None], b[:, None, None]
                meets = (far >= np.maximum(a - apart, apart - b)) & (near <= apart + b)
                kept |= meets.all(axis=1) & wanted[:, None]
            for i, below in enumerate(self.below[node]):
                there = here[kept[:, i]]
                if below < 0:
                    found[there, -1 - below] = True
                elif len(there):
                    waiting.append((below, there))
        return found


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lengthened(rows: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length - (rows**2).sum(axis=1), 0))
    return np.column_stack([rows, rest])


def _highest(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[: len(group)]
    rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return order[rank < most]


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, of the rows that take part.

    Rows without an id, a label or a vector, or with a component that is NULL or not finite, are
    left out. Of rows with one id the least counts. Shorter vectors end in zeros.
    """
    part = F.transform("embedding", lambda x: F.floor(GRID * x.cast("double")).cast("double"))
    usable = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")),
    )
    label = F.col("label").cast("bigint").alias("label")
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct(label, part.alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = staged(rows, "grid-vectors")
    widest = rows.agg(F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if widest[0] != widest[1]:
        missing = F.array_repeat(F.lit(0.0), F.lit(widest[0]) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", missing))
    return rows


class _Index:
    """The tree over a table of vectors, and the table dealt out by its leaves."""

    def __init__(self, rows: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        length = float(rows.agg(F.max(square)).first()[0] or 0)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        self.sample = _matrix(sample.column("vector"))
        self.sample_ids = sample.column("vec_id").to_numpy()
        self.sample_labels = sample.column("label").to_numpy()
        tree = Tree(length)
        tree.grow(_lengthened(self.sample, length))
        self.tree = tree

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = tree.leaf_of(_lengthened(_matrix(batch.column("vector")), length))
                    yield batch.append_column("leaf", pa.array(leaf))

        kind = "vec_id bigint, label bigint, vector array<double>"
        self.rows = staged(rows.mapInArrow(place, f"{kind}, leaf int"), "placed-vectors")
        self._measure()
        self._deal_out()

    def _measure(self) -> None:
        """The ranges of distances of all rows. What reaches the driver is bounded by the tree."""
        tree = self.tree
        shape = (len(tree.splits), SPLIT_POINTS, SPLIT_POINTS)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near, far = np.full(shape, np.inf), np.full(shape, -np.inf)
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = _lengthened(_matrix(batch.column("vector")), tree.length)
                for node, _, distances, nearest in tree.walk(rows):
                    for i in np.unique(nearest):
                        own, k = distances[nearest == i], distances.shape[1]
                        near[node, :k, i] = np.minimum(near[node, :k, i], own.min(axis=0))
                        far[node, :k, i] = np.maximum(far[node, :k, i], own.max(axis=0))
            seen = np.flatnonzero(np.isfinite(near))
            columns = [seen, near.ravel()[seen], far.ravel()[seen]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "near", "far"])

        ranges = (
            self.rows.select("vector")
            .mapInArrow(measure, "cell bigint, near double, far double")
            .groupBy("cell")
            .agg(F.min("near"), F.max("far"))
            .toArrow()
        )
        cell, near, far = (c.to_numpy() for c in ranges.columns)
        tree.near, tree.far = np.full(shape, np.inf), np.full(shape, -np.inf)
        tree.near.ravel()[cell], tree.far.ravel()[cell] = near, far

    def _deal_out(self) -> None:
        """Consecutive leaves form a part; a leaf larger than that is spread over several."""
        counts = self.rows.groupBy("leaf").count().toArrow()
        sizes = np.zeros(max(self.tree.leaves, 1), dtype=np.int64)
        sizes[counts.column("leaf").to_numpy()] = counts.column("count").to_numpy()
        self.pieces = np.maximum(1, -(-sizes // PART_ROWS))
        self.first = np.zeros(len(sizes), dtype=np.int64)
        part, held = 0, 0
        for leaf, size in enumerate(sizes.tolist()):
            if held and held + size > PART_ROWS:
                part, held = part + 1, 0
            self.first[leaf] = part
            held += size
            if self.pieces[leaf] > 1:
                part, held = part + int(self.pieces[leaf]), 0

    def part(self) -> Column:
        """The part that holds a row."""
        first = F.element_at(F.lit(self.first.tolist()), F.col("leaf") + 1)
        pieces = F.element_at(F.lit(self.pieces.tolist()), F.col("leaf") + 1)
        return first + F.pmod(F.xxhash64("vec_id"), pieces)

    def search(self, requests: DataFrame, same_label: bool, most: int) -> DataFrame:
        """For each row of ``requests`` (``vec_id``, ``label``, ``vector``, and the windows ``low``
        and ``high``, arrays of whole numbers) and each of its windows, the ``most`` highest scores
        in it: ``anchor_id``, ``slot`` (from 0), ``vec_id``, ``score``."""
        tree, first, pieces = self.tree, self.first, self.pieces
        sample, sample_ids, sample_labels = self.sample, self.sample_ids, self.sample_labels

        def tightened(ids, labels, vectors, low, high):
            """Raise the lower ends to scores that enough rows of the sample reach."""
            scores = vectors @ sample.T
            wanted = (labels[:, None] == sample_labels) == same_label
            wanted &= ids[:, None] != sample_ids
            for slot in range(low.shape[1]):
                inside = wanted & (scores >= low[:, [slot]]) & (scores <= high[:, [slot]])
                known = np.where(inside, scores, -np.inf)
                if known.shape[1] >= most:
                    enough = np.partition(known, -most, axis=1)[:, -most]
                    low[:, slot] = np.maximum(low[:, slot], enough)
            return low

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1024):
                    batch = whole.slice(at, 1024)
                    ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
                    vectors, high = _matrix(batch.column("vector")), _matrix(batch.column("high"))
                    low = _matrix(batch.column("low"))
                    low = tightened(ids, labels, vectors, low.copy(), high)
                    flat = np.column_stack([vectors, np.zeros(len(vectors))])
                    anchor, leaf = np.nonzero(tree.meets(flat, low, high))
                    times = pieces[leaf]
                    anchor, leaf = np.repeat(anchor, times), np.repeat(leaf, times)
                    ends = np.cumsum(times)
                    part = first[leaf] + np.arange(len(leaf)) - np.repeat(ends - times, times)
                    order = np.lexsort((leaf, part, anchor))
                    anchor, leaf, part = anchor[order], leaf[order], part[order]
                    new = np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))
                    starts = np.flatnonzero(new[: len(anchor)])
                    low = pa.FixedSizeListArray.from_arrays(pa.array(low.ravel()), low.shape[1])
                    batch = batch.set_column(3, "low", low.cast(pa.list_(pa.float64())))
                    edges = np.append(starts, len(leaf)).astype(np.int32)
                    yield (
                        batch.take(pa.array(anchor[starts]))
                        .append_column("part", pa.array(part[starts]))
                        .append_column(
                            "leaves", pa.ListArray.from_arrays(edges, leaf.astype(np.int32))
                        )
                    )

        def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return _compared(anchors, rows, same_label, most)

        blocks = max(1, -(-requests.count() // PART_ROWS))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
        windows = [F.col(c).cast("array<double>").alias(c) for c in ("low", "high")]
        kind = "vec_id bigint, label bigint, vector array<double>, low array<double>"
        sent = (
            requests.select("vec_id", "label", "vector", *windows)
            .mapInArrow(send, f"{kind}, high array<double>, part bigint, leaves array<int>")
            .select("*", block)
        )
        every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
        rows = self.rows.select("*", self.part().alias("part"), every_block.alias("block"))
        found = (
            sent.groupBy("part", "block")
            .cogroup(rows.groupBy("part", "block"))
            .applyInArrow(compare, "anchor_id bigint, slot int, vec_id bigint, score bigint")
        )
        best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _compared(anchors: pa.Table, rows: pa.Table, same_label: bool, most: int) -> pa.Table:
    """The highest scores in each anchor's windows among the rows of its leaves."""
    found: list[tuple[np.ndarray, ...]] = []
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        leaf, ids, labels = (rows.column(c).to_numpy() for c in ("leaf", "vec_id", "label"))
        vectors = _matrix(rows.column("vector"))
        own_ids, own_labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        own, low, high = (_matrix(anchors.column(c)) for c in ("vector", "low", "high"))
        wanted = anchors.column("leaves").combine_chunks()
        owner = np.repeat(np.arange(len(own)), wanted.value_lengths().to_numpy())
        wanted = wanted.flatten().to_numpy()
        for value in np.unique(leaf):
            inside = np.flatnonzero(leaf == value)
            asking = owner[wanted == value]
            step = max(1, _SCORES // len(inside))
            for some in (asking[i : i + step] for i in range(0, len(asking), step)):
                scores = own[some] @ vectors[inside].T
                fits = (own_labels[some][:, None] == labels[inside]) == same_label
                fits &= own_ids[some][:, None] != ids[inside]
                for slot in range(low.shape[1]):
                    within = fits & (scores >= low[some, slot][:, None])
                    within &= scores <= high[some, slot][:, None]
                    a, b = np.nonzero(within)
                    score = scores[a, b]
                    top = _highest(a, score, ids[inside[b]], most)
                    group = some[a[top]] * low.shape[1] + slot
                    found.append((group, score[top], ids[inside[b[top]]]))
    names = ["anchor_id", "slot", "vec_id", "score"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    if not found:
        return pa.table([pa.array([], k) for k in kinds], names)
    group, score, ids = (np.concatenate(c) for c in zip(*found, strict=True))
    top = _highest(group, score, ids, most)
    anchor, slot = np.divmod(group[top], low.shape[1])
    columns = (own_ids[anchor], slot.astype(np.int32), ids[top], score[top].astype(np.int64))
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other
    labels that score nearly as high: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id`` or ``label``. Higher scores come first, ties by smaller ``vec_id``. Positives without
    such a negative have no row.
    """
    ship_library(vectors.sparkSession)
    rows = grid_vectors(vectors)
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint"
    if rows.isEmpty():
        schema = f"{names}, positive_score bigint, negative_score bigint"
        return vectors.sparkSession.createDataFrame([], schema)
    index = _Index(rows)
    anchors = rows.where(is_anchor)
    ends = {"low": -_NO_LIMIT, "high": _NO_LIMIT}
    open_window = [F.array(F.lit(end)).alias(c) for c, end in ends.items()]
    positives = staged(
        index.search(anchors.select("*", *open_window), same_label=True, most=POSITIVES).select(
            "anchor_id",
            (F.col("rank") - 1).alias("slot"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        "positives",
    )
    scored = F.array_sort(F.collect_list(F.struct("slot", "positive_score")))
    high = F.transform(scored, lambda p: p["positive_score"])
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(high.alias("high"))
    no_window = F.array_repeat(F.lit(-_NO_LIMIT), POSITIVES - F.size("high"))
    low = F.transform("high", lambda p: F.ceil(p * LEAST_PERCENT / F.lit(100)))
    requests = (
        anchors.join(windows, "vec_id")
        .withColumn("low", F.concat(low, F.transform(no_window, lambda p: -p)))
        .withColumn("high", F.concat("high", no_window))
    )
    negatives = index.search(requests, same_label=False, most=NEGATIVES)
    return positives.join(negatives, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
