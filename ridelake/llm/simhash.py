"""Near-duplicates by SimHash, linked through a hierarchical index in Gray order.

A fingerprint has one bit for each bit position of a 64-bit hash: 1 if over half of the hashes of
the text's shingles have it set. Similar texts have fingerprints that differ in few bits.

Distinct fingerprints are compared, not documents, so a group of exact copies of any size is one
row. Two fingerprints that differ in at most 4 bits agree on at least 2 of 6 blocks of bits, so
each is sent to 15 buckets, one for each pair of blocks. Inside a bucket fingerprints are sorted
by Gray rank, which brings those with common leading bits together, and those bits are factored
into upper nodes of a tree. Two branches are followed down together only while the differences
added up so far allow a match, so whole groups are ruled out at once. A bucket reports one link
for each fingerprint it connects, never all pairs. The links are joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import documents, keep_rows, staged, text_digest
from ridelake.llm.words import joined_words, pieces, text_bytes

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: First bit and width of the blocks of which two must agree.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Bits of the fingerprint that the nodes of each level of the index add.
LEVEL_BITS = 16
_EXPANDED = 1 << 20
_ONES = np.array([i.bit_count() for i in range(1 << LEVEL_BITS)], dtype=np.uint8)


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text. Capitals A to Z count as small letters. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0."""
    data, offsets = text_bytes(texts)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    joined, starts, ends, owner = joined_words(data, offsets)
    joined = joined.tobytes()
    words = np.bincount(owner, minlength=len(texts))
    first_word = np.cumsum(words) - words

    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), shingles)
    index = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = first_word[doc] + index
    last = first + np.minimum(words[doc], shingle_words) - 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((len(texts), 64), dtype=np.int64)
    for at in range(0, len(doc), 1 << 17):
        part = slice(at, at + (1 << 17))
        begin, end = starts[first[part]].tolist(), ends[last[part]].tolist()
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(begin, end, strict=True)], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        docs, rows = np.unique(doc[part], return_index=True)
        counts[docs] += np.add.reduceat(bits, rows, axis=0, dtype=np.int64)
    ones = np.packbits(counts * 2 > shingles[:, None], axis=1, bitorder="little")
    return ones.view(np.uint64).ravel()


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges ``low`` to ``high``: the index of the range and each member."""
    size = high - low
    owner = np.repeat(np.arange(len(low)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]


class HierarchicalIndex:
    """Fingerprints in Gray order, with the bits that neighbours share factored into nodes."""

    def __init__(self, bucket: np.ndarray, fingerprint: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprint), bucket))
        bucket, sorted_ = bucket[self.order], fingerprint[self.order]
        apart = np.append(True, bucket[1:] != bucket[:-1])
        self.levels = [(np.append(np.flatnonzero(apart), len(bucket)), None)]
        for bits in range(LEVEL_BITS, 65, LEVEL_BITS):
            prefix = sorted_ >> np.uint64(64 - bits)
            apart = apart | np.append(True, prefix[1:] != prefix[:-1])
            first = np.flatnonzero(apart)
            pattern = (prefix[first] & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)
            self.levels.append((np.append(first, len(bucket)), pattern))

    def links(self, most_bits: int) -> np.ndarray:
        """For each fingerprint, in the order given, the first one it is connected to inside its
        bucket by steps of at most ``most_bits`` differing bits."""
        root = np.arange(len(self.order))
        nodes = np.arange(len(self.levels[0][0]) - 1)
        self._descend(1, nodes, nodes, np.zeros(len(nodes), np.uint8), most_bits, root)
        found = np.empty_like(root)
        found[self.order] = self.order[root]
        return found

    def _descend(self, level, left, right, apart, most_bits, root) -> None:
        if level == len(self.levels):
            _connect(root, left, right)
            return
        above, (first, pattern) = self.levels[level - 1][0], self.levels[level]
        children = np.searchsorted(first, above)
        pair, a = _expand(children[left], children[left + 1])
        low = np.where(left[pair] == right[pair], a, children[right[pair]])
        high = children[right[pair] + 1]
        at, total = 0, np.cumsum(high - low)
        while at < len(a):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + _EXPANDED, side="right")))
            row, b = _expand(low[at:to], high[at:to])
            row += at
            differ = apart[pair[row]] + _ONES[pattern[a[row]] ^ pattern[b]]
            near = differ <= most_bits
            self._descend(level + 1, a[row][near], b[near], differ[near], most_bits, root)
            at = to


def _connect(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` leads every member to the first of its group."""
    while True:
        a, b = root[left], root[right]
        open_ = a != b
        if not open_.any():
            return
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values (bigint) that
    differ in at most ``most_bits`` bits, directly or through others."""
    if most_bits > len(BLOCKS) - 2:
        raise ValueError(f"at most {len(BLOCKS) - 2} differing bits can be searched")
    value = F.col("fingerprint")

    def block(i: int):
        start, width = BLOCKS[i]
        return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))

    buckets = [
        F.shiftleft(block(i) * (1 << 11) + block(j), 4) + n
        for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ]
    ship_library(fingerprints.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))

        def linked(bucket: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            same = bucket[1:] == bucket[:-1]
            shared = np.append(same, False) | np.append(False, same)
            bucket, value = bucket[shared], value[shared]
            found = HierarchicalIndex(bucket, value).links(most_bits) if len(value) else value
            other = value[found.astype(np.int64)]
            moved = other != value
            pair = [value[moved].view(np.int64), other[moved].view(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["a", "b"])

        for batch in batches:
            bucket = np.append(rest[0], batch.column("bucket").to_numpy())
            value = np.append(rest[1], batch.column("fingerprint").to_numpy().view(np.uint64))
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield linked(bucket[:whole], value[:whole])
            rest = (bucket[whole:], value[whole:])
        if len(rest[0]):
            yield linked(*rest)

    return (
        fingerprints.select("fingerprint", F.explode(F.array(*buckets)).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search, "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest`` (of the text), ``fingerprint`` (16
    hexadecimal digits), ``component_id``, ``component`` (one value for each group).

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included
    (NULL only if no reachable document has an id). Texts without words are linked like others.
    """
    ship_library(docs.sparkSession)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = simhashes(batch.column("text"), shingle_words).view(np.int64)
            columns = [batch.column("doc_id"), batch.column("digest"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(
        docs.select("doc_id", text_digest().alias("digest"), "text").mapInArrow(
            fingerprint, f"doc_id {kind}, digest binary, fingerprint bigint"
        ),
        "simhashes",
    )
    distinct = staged(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-simhashes"
    )
    member_of = connected_components(link_fingerprints(distinct.select("fingerprint"), most_bits))
    grouped = distinct.join(
        member_of.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(
        grouped.join(smallest, "component").select("fingerprint", "component_id", "component"),
        "simhash-groups",
    )
    return rows.join(named, "fingerprint").select(
        "doc_id",
        "digest",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component",
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, the one with the smallest id, with
    all its columns. If that id stands on several texts of the group, one of them stays. Rows
    without an id stay unless their group has one with an id."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    named = first.groupBy("component", "doc_id").agg(F.min("digest").alias("digest"))
    nameless = first.where("doc_id is null").select("doc_id", "digest")
    kept = named.where("doc_id is not null").select("doc_id", "digest").union(nameless)
    return keep_rows(docs, kept.select("doc_id", "digest", F.lit(1).alias("copies")))


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near-duplicates of one another?"""
    return near_duplicates(documents(spark, base_dir)).drop("digest", "component")
