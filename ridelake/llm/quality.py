"""Text quality scores from a factorisation machine.

Features of a document are its words, hashed into ``SLOTS`` slots and damped by the logarithm of
their count, and a few measurements of its structure (line lengths, capitals, punctuation,
repetition). Every feature has a weight and a short vector; a pair of features adds the product of
their vectors, so combinations count as well as single words. All pairs together cost no more than
the features do: half of (sum of vectors) squared minus the sum of squared vectors.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id,
and is a fixed-size array; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import documents
from ridelake.llm.words import pieces, span_hashes, text_bytes, word_spans
from ridelake.sources.feeds import read_table

SLOTS = 1 << 17
VECTOR = 8
TRAINING_ROWS = 8192
KEEP_FROM = 0.3
STRUCTURE = ("length", "word_length", "capitals", "marks", "digits", "lines", "distinct", "constant")


@dataclass
class Features:
    """Sparse features of several documents: ``slot`` and ``value`` from ``starts[i]`` on."""

    starts: np.ndarray
    slot: np.ndarray
    value: np.ndarray


@dataclass
class FactorisationMachine:
    weight: np.ndarray
    vectors: np.ndarray

    def sums(self, f: Features) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the summed vectors of each document."""
        scaled = self.vectors[f.slot] * f.value[:, None]
        total = np.add.reduceat(scaled, f.starts)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), f.starts)
        linear = np.add.reduceat(self.weight[f.slot] * f.value, f.starts)
        return linear + 0.5 * ((total * total).sum(axis=1) - squares), total

    def score(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(f)[0].astype(np.float64), -30, 30)))


def features(texts: pa.Array) -> Features:
    """Features of every text. A NULL or empty text has its structure only."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    starts, ends = word_spans(data, offsets)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    slots = span_hashes(data, starts, ends) % np.uint64(SLOTS)
    keys, counts = np.unique(doc.astype(np.int64) * SLOTS + slots.astype(np.int64), return_counts=True)
    owner = keys // SLOTS
    value = np.log1p(counts).astype(np.float32)
    norm = np.sqrt(np.bincount(owner, value.astype(np.float64) ** 2, n))
    value = value / np.maximum(norm, 1e-9)[owner].astype(np.float32)

    size = np.diff(offsets)
    inside = np.repeat(np.arange(n), size)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(inside[mask], minlength=n) / np.maximum(size, 1)

    words = np.bincount(doc, minlength=n)
    structure = np.stack(
        [
            np.log1p(size) / 12,
            np.minimum(size / np.maximum(words, 1) / 20, 1),
            share((data >= 65) & (data <= 90)),
            share((data > 32) & (data < 127) & ~_ALPHANUMERIC[data]),
            share((data >= 48) & (data <= 57)),
            np.minimum(share(data == 10) * 20, 1),
            np.bincount(owner, minlength=n) / np.maximum(words, 1),
            np.ones(n),
        ],
        axis=1,
    ).astype(np.float32)
    own = np.tile(SLOTS + np.arange(len(STRUCTURE)), n)
    order = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), len(STRUCTURE))]), kind="stable")
    per_doc = np.bincount(owner, minlength=n) + len(STRUCTURE)
    return Features(
        np.concatenate([[0], np.cumsum(per_doc)[:-1]]).astype(np.int64),
        np.concatenate([keys % SLOTS, own])[order],
        np.concatenate([value, structure.ravel()])[order],
    )


_ALPHANUMERIC = np.array([chr(i).isalnum() and i < 128 for i in range(256)])


def fit(f: Features, labels: np.ndarray, batch: int = 128) -> FactorisationMachine:
    """Logistic loss, adaptive steps, documents in seeded random order; the rarer label weighs
    more, so it is learned too. Few documents are gone through more often."""
    random = np.random.default_rng(11)
    total = SLOTS + len(STRUCTURE)
    model = FactorisationMachine(
        np.zeros(total, np.float32),
        random.normal(0, 0.05, (total, VECTOR)).astype(np.float32),
    )
    seen_w, seen_v = np.full(total, 1e-4, np.float32), np.full((total, VECTOR), 1e-2, np.float32)
    ends = np.append(f.starts[1:], len(f.slot))
    rounds = min(60, max(10, 100_000 // max(1, len(labels))))
    rarer = np.array([np.sum(labels == 0), np.sum(labels == 1)]).clip(1)
    importance = (len(labels) / 2 / rarer)[labels.astype(int)] ** 0.5
    for _ in range(rounds):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            size = ends[docs] - f.starts[docs]
            first = np.cumsum(size) - size
            take = np.repeat(f.starts[docs] - first, size) + np.arange(size.sum())
            part = Features(first, f.slot[take], f.value[take])
            raw, sums = model.sums(part)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[docs]
            error *= importance[docs] / len(docs)
            owner = np.repeat(np.arange(len(docs)), size)
            slots, place = np.unique(part.slot, return_inverse=True)
            pull = error[owner] * part.value
            by_vector = pull[:, None] * (
                sums[owner] - model.vectors[part.slot] * part.value[:, None]
            )
            step_w = np.bincount(place, pull, len(slots)) + 1e-6 * model.weight[slots]
            step_v = np.stack(
                [np.bincount(place, by_vector[:, j], len(slots)) for j in range(VECTOR)], axis=1
            )
            seen_w[slots] += step_w**2
            seen_v[slots] += step_v**2
            model.weight[slots] -= (0.1 * step_w / np.sqrt(seen_w[slots])).astype(np.float32)
            model.vectors[slots] -= (0.02 * step_v / np.sqrt(seen_v[slots])).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> FactorisationMachine | None:
    """A model of ``labels.quality`` from documents that are not held out; None without any.

    At most ``training_rows`` labels are used, so handing them to every task is cheap at any size
    of the corpus.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(training_rows)
    )
    ship_library(docs.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            f = features(batch.column("text"))
            edges = np.append(f.starts, len(f.slot)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("quality"),
                    pa.ListArray.from_arrays(edges, f.slot.astype(np.int32)),
                    pa.ListArray.from_arrays(edges, f.value.astype(np.float32)),
                ],
                ["doc_id", "quality", "slot", "value"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(extract, f"doc_id {kind}, quality int, slot array<int>, value array<float>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    if rows.empty:
        return None
    sizes = rows["slot"].map(len).to_numpy()
    gathered = Features(
        np.cumsum(sizes) - sizes,
        np.concatenate(rows["slot"].to_list()),
        np.concatenate(rows["value"].to_list()).astype(np.float32),
    )
    return fit(gathered, rows["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``score`` is the probability of a good document, ``predicted`` 1 from ``KEEP_FROM`` on. NULL
    texts are scored as empty ones. Without a model every score is 0.5.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in pieces(batches, "text"):
            n = batch.num_rows
            scores = learned.score(features(batch.column("text"))) if learned else np.full(n, 0.5)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(scores),
                    pa.array((scores >= KEEP_FROM).astype(np.int32)),
                ],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int"
    )


def quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good is each document, judged by what labelled documents look like?"""
    docs = documents(spark, base_dir)
    return score_quality(docs, learn(docs, read_table(spark, base_dir, "labels")))
