"""Find repeated windows of a corpus by super-k-mers.

A text is a row of symbols (words or bytes) and a window is a fixed number of consecutive ones. The
minimiser of a window is the run of a few symbols inside it with the smallest hash. It depends on
the window alone, so equal windows anywhere have equal minimisers; and consecutive windows mostly
share one. Such a stretch of windows travels as one packed string to the bucket of its minimiser,
instead of each window on its own. All copies of a window meet in one bucket, where sorting finds
them.

A task packs what goes to one bucket into a compressed block, and sends strings that repeat within
the block once: a passage that a third of all documents share costs one string per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.shipping import ship_library
from ridelake.llm.words import pieces, span_hashes, text_bytes

#: Low bits of a sort key that hold a position, so that the leftmost of equal hashes wins.
_PLACE_BITS = 28
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
#: Blocks for each shuffle partition, so that the blocks of one bucket fit in a task's memory.
BUCKETS_PER_PARTITION = 2

#: Symbols of several texts: their bytes, the start and end of each symbol, and its text.
Symbols = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Stretches:
    """Stretches of consecutive windows with one minimiser: the first window's symbol, the number
    of windows, and the minimiser's symbol."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done :])


def stretches(symbols: Symbols, window: int, gram: int) -> tuple[Stretches, np.ndarray]:
    """The stretches of all texts in order, and the hash of each one's minimiser."""
    data, starts, ends, owner = symbols
    if len(starts) < window:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none), np.zeros(0, np.uint64)
    hashes = span_hashes(data, starts[: len(starts) - gram + 1], ends[gram - 1 :])
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_sliding_least(keys, window - gram + 1) & _PLACE).astype(np.int64)
    inside = np.flatnonzero(owner[: len(anchor)] == owner[window - 1 :])
    anchor = anchor[inside]
    if not len(inside):
        return Stretches(inside, inside, inside), np.zeros(0, np.uint64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    size = np.diff(np.append(new, len(anchor)))
    found = Stretches(inside[new], size, anchor[new])
    return found, hashes[found.anchor] >> np.uint64(_PLACE_BITS)


def packed_stretches(
    docs: DataFrame,
    read: Callable[[np.ndarray, np.ndarray], Symbols],
    window: int,
    gram: int,
    buckets: int,
) -> DataFrame:
    """``bucket`` and ``block``: all stretches of ``docs`` (``id``, ``tie``, ``text``).

    A block is a compressed table with ``id``, ``tie``, ``start`` (symbols before it in its text),
    ``windows``, ``anchor`` (symbols before the minimiser) and ``text``. Its rows are in order of
    ``id``, ``tie``, ``start``; ``text`` is NULL where it repeats that of the row ``same`` before.
    """
    ship_library(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            batch = batch.sort_by([("id", "ascending"), ("tie", "ascending")])
            symbols = read(*text_bytes(batch.column("text")))
            data, starts, ends, owner = symbols
            found, hashes = stretches(symbols, window, gram)
            if not len(found.first):
                continue
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            text = data.tobytes()
            begin = starts[found.first[order]].tolist()
            end = ends[found.first[order] + found.windows[order] + window - 2].tolist()
            seen: dict[bytes, int] = {}
            same = np.array(
                [seen.setdefault(text[a:b], i) for i, (a, b) in enumerate(zip(begin, end, strict=True))]
            )
            own = same == np.arange(len(same))
            strings = iter(seen)
            texts = pa.array([next(strings) if x else None for x in own.tolist()], pa.binary())
            first_symbol = np.searchsorted(owner, np.arange(batch.num_rows))
            doc = owner[found.first[order]]
            bucket = bucket[order]
            edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            edges = np.append(edges, len(bucket))
            base = np.repeat(edges[:-1], np.diff(edges))
            table = pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(doc)),
                    batch.column("tie").take(pa.array(doc)),
                    pa.array((found.first[order] - first_symbol[doc]).astype(np.int64)),
                    pa.array(found.windows[order].astype(np.int32)),
                    pa.array((found.anchor - found.first)[order].astype(np.int32)),
                    pa.array((same - base).astype(np.int32)),
                    texts,
                ],
                ["id", "tie", "start", "windows", "anchor", "same", "text"],
            )
            packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
            blocks = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=packed) as writer:
                    writer.write_batch(table.slice(a, b - a))
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[edges[:-1]]), pa.array(blocks, pa.binary())], ["bucket", "block"]
            )

    return docs.select("id", "tie", "text").mapInArrow(pack, "bucket int, block binary")


def unpacked(blocks: pa.ChunkedArray) -> tuple[pa.Table, np.ndarray]:
    """The rows of all blocks of a bucket by ``id``, ``tie``, ``start``, and for each row the row
    that has its text."""
    tables, base = [], 0
    for block in blocks:
        table = pa.ipc.open_stream(block.as_buffer()).read_all()
        same = table.column("same").to_numpy() + base
        tables.append(table.set_column(5, "same", pa.array(same.astype(np.int64))))
        base += table.num_rows
    table = pa.concat_tables(tables)
    keys = [table.column(c).to_numpy() for c in ("start", "tie", "id")]
    order = np.lexsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    table = table.take(pa.array(order))
    return table, place[table.column("same").to_numpy()]


def first_equal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For every span of ``data`` the first one with the same bytes.

    Spans are in order and ``row`` names the string each is from. They are grouped by hash; then
    every run of neighbours that match neighbours is compared byte by byte, and if a hash ever
    misled, spans are grouped by their bytes instead.
    """
    hashes = span_hashes(data, starts, ends)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1]) if len(order) else np.zeros(0, bool)
    first = np.empty_like(order)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.flatnonzero(first != np.arange(len(first)))
    if not len(later):
        return first
    to = first[later]
    run = np.append(
        True,
        (later[1:] != later[:-1] + 1)
        | (to[1:] != to[:-1] + 1)
        | (row[later[1:]] != row[later[:-1]])
        | (row[to[1:]] != row[to[:-1]]),
    )
    at = np.flatnonzero(run)
    last = np.append(at[1:], len(later)) - 1
    text = data.tobytes()
    spans = [starts[later[at]], ends[later[last]], starts[to[at]], ends[to[last]]]
    if all(text[a:b] == text[c:d] for a, b, c, d in zip(*(s.tolist() for s in spans), strict=True)):
        return first
    seen: dict[bytes, int] = {}
    pairs = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array([seen.setdefault(text[a:b], i) for i, (a, b) in enumerate(pairs)])
