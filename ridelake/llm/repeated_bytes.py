"""Remove every byte of text that is part of a long string found more than once.

Unlike the removal of repeated passages, which keeps the first occurrence, this takes out all
occurrences of any ``LENGTH``-byte string that starts at two or more places of the corpus.

Strings are dealt to buckets by super-k-mers (see ``super_kmers``), so that all places where a
string starts meet. A bucket first settles what needs no search: a packed string that came more
than once is repeated throughout, and one whose minimiser is unique is not repeated at all. The
others are searched by merging Burrows-Wheeler transforms (see ``transforms``). Equal strings have
their minimiser at the same distance, so texts are read as symbols of ``SYMBOL`` bytes aligned to
it, once for each alignment; a repeat of ``LENGTH`` bytes is then one of ``LENGTH / SYMBOL``
symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.super_kmers import BUCKETS_PER_PARTITION, Symbols, packed_stretches, unpacked
from ridelake.llm.tables import documents, with_row_key
from ridelake.llm.transforms import repeated_starts
from ridelake.llm.words import pieces, span_hashes, text_bytes

LENGTH = 200
#: Bytes of a minimiser.
GRAM = 32
SYMBOL = 8
#: Bytes of strings searched together: few enough for 16-bit symbols.
SEARCHED_BYTES = 1 << 19


def _bytes(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    at = np.arange(len(data))
    return data, at, at + 1, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def search_group(texts: list[bytes], anchors: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each string, where its ``length``-byte strings start that also start elsewhere in
    ``texts`` at the same distance from the anchor."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for shift in range(SYMBOL):
        begin = (anchors - shift) % SYMBOL
        usable = [i for i, t in enumerate(texts) if len(t) >= begin[i] + length]
        if len(usable) < 2:
            continue
        read = []
        for i in usable:
            count = (len(texts[i]) - begin[i]) // SYMBOL
            read.append(np.frombuffer(texts[i], "<u8", count, begin[i]))
        size = np.array([len(x) for x in read])
        _, names = np.unique(np.concatenate(read), return_inverse=True)
        ends = np.cumsum(size + 1)
        kind = np.uint16 if names.max() < 65_535 else np.int64
        symbols = np.zeros(ends[-1], dtype=kind)
        inner = np.ones(ends[-1], dtype=bool)
        inner[ends - 1] = False
        symbols[inner] = names + 1
        repeated = np.flatnonzero(repeated_starts(symbols, ends, length // SYMBOL))
        owner = np.searchsorted(ends, repeated, side="right")
        starts = (repeated - (ends - size - 1)[owner]) * SYMBOL
        cuts = np.searchsorted(owner, np.arange(len(usable) + 1))
        for n, i in enumerate(usable):
            found[i].append(starts[cuts[n] : cuts[n + 1]] + begin[i])
    return [np.sort(np.concatenate(x)) if x else np.zeros(0, np.int64) for x in found]


def _groups(anchor: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Strings that share their minimiser with others, whole groups of about ``SEARCHED_BYTES``."""
    order = np.argsort(anchor, kind="stable")
    edges = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    edges = np.append(edges, len(order))
    members = np.repeat(np.diff(edges), np.diff(edges))
    order = order[members > 1]
    if not len(order):
        return
    new = np.append(True, anchor[order][1:] != anchor[order][:-1])
    before = np.cumsum(size[order]) - size[order]
    part = before[np.flatnonzero(new)][np.cumsum(new) - 1] // SEARCHED_BYTES
    yield from np.split(order, np.flatnonzero(np.diff(part)) + 1)


def repeated_strings(keyed: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``id``, ``tie``, ``start``, ``windows``: stretches of places where strings of ``length``
    bytes start that also start elsewhere. ``keyed`` has ``id``, ``tie`` and ``text``."""
    if length % SYMBOL:
        raise ValueError(f"the length must be a multiple of {SYMBOL}")
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(blocks: pa.Table) -> pa.Table:
        table, same = unpacked(blocks.column("block"))
        own = np.flatnonzero(same == np.arange(len(same)))
        seen: dict[bytes, int] = {}
        texts = table.column("text").take(pa.array(own)).to_pylist()
        string = np.zeros(len(same), np.int64)
        string[own] = [seen.setdefault(text, len(seen)) for text in texts]
        string = string[same]
        distinct = list(seen)
        count = np.zeros(len(distinct), np.int64)
        anchor = np.zeros(len(distinct), np.int64)
        count[string] = table.column("windows").to_numpy()
        anchor[string] = table.column("anchor").to_numpy()
        copies = np.bincount(string, minlength=len(distinct))

        size = np.array([len(t) for t in distinct])
        at = np.cumsum(size) - size + anchor
        data = np.frombuffer(b"".join(distinct), np.uint8)
        starts = {i: np.arange(count[i]) for i in np.flatnonzero(copies > 1).tolist()}
        for group in _groups(span_hashes(data, at, at + gram), size):
            if (copies[group] > 1).all():
                continue
            found = search_group([distinct[i] for i in group], anchor[group], length)
            for i, places in zip(group.tolist(), found, strict=True):
                if copies[i] == 1 and len(places):
                    starts[i] = places

        hit = np.flatnonzero(np.isin(string, np.fromiter(starts, np.int64, len(starts))))
        rows, begins, sizes = [], [], []
        runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for row, i in zip(hit.tolist(), string[hit].tolist(), strict=True):
            if i not in runs:
                places = starts[i]
                new = np.flatnonzero(np.append(True, np.diff(places) != 1))
                runs[i] = places[new], np.diff(np.append(new, len(places)))
            begin, many = runs[i]
            rows += [row] * len(begin)
            begins.append(begin)
            sizes.append(many)
        taken = table.select(["id", "tie", "start"]).take(pa.array(rows, pa.int64()))
        none = [np.zeros(0, np.int64)]
        start = taken.column("start").to_numpy() + np.concatenate(none + begins)
        return taken.set_column(2, "start", pa.array(start)).append_column(
            "windows", pa.array(np.concatenate(none + sizes))
        )

    return (
        packed_stretches(keyed, _bytes, length, gram, partitions * BUCKETS_PER_PARTITION)
        .groupBy("bucket")
        .applyInArrow(find, "id bigint, tie bigint, start bigint, windows bigint")
    )


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    runs of removed bytes), ``kept`` (the remaining UTF-8 bytes, joined).

    Strings never cross documents and are judged on the input, not on what is left. NULL texts are
    empty. Rows that repeat both id and text count as two places, like other copies, and get the
    same result.
    """
    keyed = with_row_key(docs)
    covered = (
        repeated_strings(keyed, length)
        .groupBy("id", "tie")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    )
    ship_library(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            begin, size = batch.column("starts"), batch.column("windows")
            of = np.repeat(np.arange(len(begin)), begin.value_lengths().fill_null(0).to_numpy())
            at = offsets[of] + begin.flatten().to_numpy()
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, at, 1)
            np.add.at(change, at + size.flatten().to_numpy() + length - 1, -1)
            removed = np.cumsum(change)[:-1] > 0
            total = np.append(0, np.cumsum(removed))
            opens = removed & np.append(True, ~removed[:-1])
            opens[offsets[:-1][offsets[:-1] < len(data)]] |= removed[
                offsets[:-1][offsets[:-1] < len(data)]
            ]
            spans = np.append(0, np.cumsum(opens))
            left = data[~removed].tobytes()
            edges = (offsets - total[offsets]).tolist()
            kept = [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(total[offsets])),
                    pa.array(np.diff(spans[offsets])),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(covered, ["id", "tie"], "left")
        .select("doc_id", "text", "starts", "windows")
        .mapInArrow(
            cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
        )
    )


def repeated_bytes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document are part of long strings found more than once?"""
    return remove_repeated_bytes(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
