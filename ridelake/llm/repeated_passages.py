"""Remove passages that an earlier document already has.

Every window of ``WINDOW`` consecutive words that also starts earlier in the corpus (in a document
with a smaller id, or further up in the same one) is a repeat, and the words it covers go. The
first occurrence stays. Repeats are found by super-k-mers: see ``super_kmers``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.super_kmers import (
    BUCKETS_PER_PARTITION,
    first_equal,
    packed_stretches,
    unpacked,
)
from ridelake.llm.tables import documents, with_row_key
from ridelake.llm.words import joined_words, pieces, text_bytes, word_spans

WINDOW = 20
#: Words of a minimiser.
GRAM = 4


def _string_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """All windows of several strings: the bytes, start and end of each, and its string."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    whole = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
    return data, starts[whole], ends[whole + window - 1], owner[whole]


def repeated_windows(keyed: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``id``, ``tie``, ``start``, ``windows``: stretches of windows that start earlier too.
    ``keyed`` has ``id``, ``tie`` and ``text``."""
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION

    def find(blocks: pa.Table) -> pa.Table:
        table, same = unpacked(blocks.column("block"))
        doc, tie, start = (table.column(c).to_numpy() for c in ("id", "tie", "start"))

        def at_one_place(a: np.ndarray, b: np.ndarray, apart: np.ndarray | int = 0) -> np.ndarray:
            """Whether windows of rows ``a`` and ``b`` are the same place of one document, which
            the table holds more than once; neither is earlier then."""
            return (doc[a] == doc[b]) & (tie[a] == tie[b]) & (start[a] - start[b] + apart == 0)

        count = table.column("windows").to_numpy().astype(np.int64)
        own = np.flatnonzero(same == np.arange(len(same)))
        first_of = np.zeros(len(same), np.int64)
        first_of[own] = np.cumsum(count[own]) - count[own]
        texts = table.column("text").take(pa.array(own)).combine_chunks()
        data, starts, ends, string = _string_windows(texts, window)
        row = np.repeat(own, count[own])
        place = np.arange(len(starts)) - first_of[row]
        first = first_equal(data, starts, ends, string)
        later = np.flatnonzero(first != np.arange(len(first)))
        first = first[later]
        later = later[~at_one_place(row[later], row[first], place[later] - place[first])]
        # A row whose text an earlier row has repeats it whole.
        rest = np.flatnonzero(same != np.arange(len(same)))
        rest = rest[~at_one_place(rest, same[rest])]
        row = np.append(row[later], np.repeat(rest, count[rest]))
        place = np.append(place[later], _within(count[rest]))
        new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))
        at = np.flatnonzero(new) if len(row) else np.zeros(0, np.int64)
        size = np.diff(np.append(at, len(row)))
        found = table.select(["id", "tie", "start"]).take(pa.array(row[at]))
        found = found.set_column(2, "start", pa.array(start[row[at]] + place[at]))
        return found.append_column("windows", pa.array(size.astype(np.int64)))

    return (
        packed_stretches(keyed, joined_words, window, gram, buckets)
        .groupBy("bucket")
        .applyInArrow(find, "id bigint, tie bigint, start bigint, windows bigint")
    )


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    ``kept_text`` has the words that stay, joined by single blanks. Windows are judged on the
    input, not on what is left. NULL texts have no words. Texts under one ``doc_id`` that differ
    are ordered by a hash; rows that repeat id and text count as one document.
    """
    keyed = with_row_key(docs)
    covered = (
        repeated_windows(keyed, window)
        .groupBy("id", "tie")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    )
    ship_library(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, starts, ends, owner = joined_words(*text_bytes(batch.column("text")))
            words = np.bincount(owner, minlength=batch.num_rows)
            first = np.cumsum(words) - words
            removed = np.zeros(len(starts) + 1, dtype=np.int64)
            begin, size = batch.column("starts"), batch.column("windows")
            of = np.repeat(np.arange(len(begin)), begin.value_lengths().fill_null(0).to_numpy())
            at = first[of] + begin.flatten().to_numpy()
            np.add.at(removed, at, 1)
            np.add.at(removed, at + size.flatten().to_numpy() + window - 1, -1)
            kept = np.cumsum(removed)[:-1] == 0
            text = data.tobytes()
            spans = list(zip(starts[kept].tolist(), ends[kept].tolist(), strict=True))
            left = np.bincount(owner[kept], minlength=batch.num_rows)
            edges = np.append(0, np.cumsum(left)).tolist()
            texts = [
                b" ".join([text[a:b] for a, b in spans[i:j]]).decode()
                for i, j in zip(edges[:-1], edges[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(words - left), pa.array(texts)],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(covered, ["id", "tie"], "left")
        .select("doc_id", "text", "starts", "windows")
        .mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")
    )


def repeated_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and what is left?"""
    return remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
