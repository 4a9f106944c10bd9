"""Repeated stretches of many strings, by merging Burrows-Wheeler transforms.

The strings are dealt into shards. Each shard's rotations are sorted and give its transform: the
symbol before each rotation, in sorted order. Shards are merged without sorting again. Their
interleave, which row of which transform comes next, starts as one shard after the other; each
round moves every row to the rotation one symbol earlier, grouped by that symbol, and so the
interleave is in order of one more symbol. Rows that still share a block after ``k`` rounds have a
common prefix of at least ``k`` symbols.
"""

from __future__ import annotations

import numpy as np

SHARDS = 4


class Transform:
    """The Burrows-Wheeler transform of a collection of strings of symbols above 0, each closed by
    a 0. ``rows`` are the sorted rotations' places, ``before`` the symbols before them and
    ``earlier`` the row of the rotation that starts one symbol earlier."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        """``ends``: for each string the place after its 0."""
        size = np.diff(ends, prepend=0)
        place = np.arange(len(symbols), dtype=np.int32)
        back = place - 1
        back[ends - size] = ends - 1
        order = place
        for _ in range(int(size.max())):
            order = back[order]
            order = order[np.argsort(symbols[order], kind="stable")]
        self.rows = order
        self.before = symbols[back[order]]
        self.earlier = np.empty_like(order)
        self.earlier[np.argsort(self.before, kind="stable")] = place


def common_prefix_blocks(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``shards``: the places of all rotations in order of their first ``depth`` symbols
    (places count on from shard to shard), and a number for each that is equal for equal ones."""
    sizes = [len(s.rows) for s in shards]
    base = np.cumsum(sizes) - sizes
    before = np.concatenate([s.before for s in shards])
    base = base.astype(np.int32)
    earlier = np.concatenate([s.earlier + b for s, b in zip(shards, base, strict=True)])
    rows = np.concatenate([s.rows + b for s, b in zip(shards, base, strict=True)])
    interleave = np.arange(len(rows), dtype=np.int32)
    block = np.zeros(len(rows), dtype=np.int32)
    for _ in range(depth):
        symbol = before[interleave]
        moved = np.argsort(symbol, kind="stable")
        symbol, block = symbol[moved], block[moved]
        apart = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        np.cumsum(apart, out=block[1:])
        block[0] = 0
        interleave = earlier[interleave[moved]]
    return rows[interleave], block


def repeated_starts(symbols: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """For every place whether its next ``depth`` symbols, inside one string, also start at
    another place. ``ends``: for each string the place after its closing 0."""
    cuts = np.unique(np.searchsorted(ends, np.linspace(0, len(symbols), SHARDS + 1)[1:]) + 1)
    cuts = np.unique(np.minimum(cuts, len(ends)))
    shards, done = [], 0
    for cut in cuts:
        begin = ends[done - 1] if done else 0
        shards.append(Transform(symbols[begin : ends[cut - 1]], ends[done:cut] - begin))
        done = cut
    places, block = common_prefix_blocks(shards, depth)
    shared = np.bincount(block)[block] > 1
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[places[shared]] = True
    size = np.diff(ends, prepend=0)
    return repeated & (np.arange(len(symbols)) + depth < np.repeat(ends, size))
