"""Words of whole batches of texts as arrays, for operators that work on them in bulk.

A batch of texts is one array of UTF-8 bytes with the offset of each text. Words are found and
hashed with a handful of array operations for the whole batch, not one by one.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``PIECE_BYTES`` of ``column``.

    After the last one the process returns memory that it no longer uses, since Spark keeps it for
    the tasks of later stages.
    """
    try:
        yield from _pieces(batches, column)
    finally:
        _powers.clear()
        return_memory()


def return_memory() -> None:
    """Give free memory back to the system, where the C library and Arrow would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        ends = offsets[1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``len(texts) + 1`` offsets that part them. NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross from one text into the next."""
    filled = np.zeros(len(data) + 2, dtype=np.int8)
    filled[1:-1] = ~_SPACE[data]
    edge = filled[1:] - filled[:-1]
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    inner = offsets[1:-1]
    cuts = np.unique(inner[(filled[inner] == 1) & (filled[inner + 1] == 1)])
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends


def _power(n: int, name: str, base: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes. Starts are in order."""
    found = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = len(starts)
        if len(data) > 2 * PIECE_BYTES:
            to = max(at + 1, int(np.searchsorted(starts, low + PIECE_BYTES)))
        part = data[low : int(ends[at:to].max())]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.multiply(_LETTER[part], _power(len(part), "up", _BASE), out=sums[1:])
        np.cumsum(sums, out=sums)
        back = _power(len(part) + 1, "down", pow(_BASE, -1, 2**64))
        begin = starts[at:to] - low
        found[at:to] = mixed((sums[ends[at:to] - low] - sums[begin]) * back[begin])
        at = to
    return found


def joined_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of every text with a single blank between them: the bytes, the start and end of
    every word in them, and the text each word belongs to."""
    starts, ends = word_spans(data, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    kept = np.cumsum(edges, dtype=np.int8) > 0
    between = ends[:-1][owner[1:] == owner[:-1]]
    kept[between] = True
    data = np.append(data, np.uint8(32))
    data[between] = 32
    place = np.cumsum(kept) - kept
    return data[kept], place[starts], place[ends - 1] + 1, owner
