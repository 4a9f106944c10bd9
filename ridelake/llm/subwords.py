"""SentencePiece encoding and decoding with a forward pass shared between words.

A text is marked: each blank becomes a word mark, with one more in front, and no piece of the
vocabulary continues past the end of a marked word. So each distinct marked word of a batch is
encoded once. The distinct words are sorted and walked like a trie, all of them one letter further at
a time: for every prefix the forward table holds the last piece of that prefix's encoding, and a word
reuses the entries of the prefix it shares with the word before it.

The vocabulary merges pieces by rank, so adding up piece scores would give ids that other users of
the same vocabulary do not have. The forward table therefore extends a prefix by the one piece
that leaves every neighbouring pair as the merge order would leave it, which gives exactly the ids
of the merge procedure.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import documents
from ridelake.llm.words import pieces

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Letters of the longest word that is walked together with others.
WALKED_TOGETHER = 32
#: Remembered pairs of pieces, of about 200 bytes each.
REMEMBERED_PAIRS = 250_000
#: Slots for pairs of pieces that are looked up in bulk, of 9 bytes each.
PAIR_SLOTS = 1 << 20
_LETTER_BITS = 21
_SPREAD = 0x9E3779B97F4A7C15 - (1 << 64)
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_coders: dict[int, Coder] = {}


class Coder:
    """Encodes and decodes with the vocabulary of a serialised SentencePiece model.

    In arrays a piece stands as its id, and a letter that no piece spells as ``size`` plus its code
    point.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.size = vocabulary.get_piece_size()
        names = self.names = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) for i in range(size)]
        is_byte = [vocabulary.is_byte(i) for i in range(size)]
        self.ids = {n: i for i, n in enumerate(names) if not special[i] and not is_byte[i]}
        self.rank = {n: vocabulary.get_score(i) for n, i in self.ids.items()}
        if any(MARK in n.lstrip(MARK) for n in self.ids):
            raise ValueError("pieces of this vocabulary go past the end of a word")
        sizes: dict[str, set[int]] = {}
        for name in self.ids:
            sizes.setdefault(name[-2:], {1}).add(len(name))
        #: By the last two letters, the lengths of pieces that end so, longest first.
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.of_byte = {int(names[i][1:-1], 16): i for i in range(size) if is_byte[i]}
        self.unknown = vocabulary.unk_id()
        self.bytes = [
            b"" if special[i] else bytes([int(names[i][1:-1], 16)]) if is_byte[i] else names[i].encode()
            for i in range(size)
        ]
        self.fits: dict[tuple[str, str], bool] = {}
        self.pairs = np.full(PAIR_SLOTS, -1, np.int64)
        self.pair_fits = np.zeros(PAIR_SLOTS, bool)
        self._index_endings()

    def _index_endings(self) -> None:
        """A trie of the pieces read backwards: ``steps`` holds, in order, parent and letter of
        every node but the root, and ``piece_at`` the piece that is complete at a node, or -1."""
        endings = {name[i:] for name in self.ids for i in range(len(name))}
        keys, nodes = [], {"": 0}
        for ending in sorted(endings, key=len):
            nodes[ending] = len(nodes)
            keys.append(nodes[ending[1:]] << _LETTER_BITS | ord(ending[0]))
        order = np.argsort(keys)
        self.steps = np.array(keys, np.int64)[order]
        self.step_to = order + 1
        self.piece_at = np.array([self.ids.get(ending, -1) for ending in nodes], np.int64)

    def _merge(self, text: str) -> list[str]:
        """The plain merge procedure, for the short text of two pieces."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.rank.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether the merge procedure leaves these two pieces side by side."""
        known = self.fits.get((left, right))
        if known is None:
            joined = left + right
            known = joined not in self.ids and self._merge(joined) == [left, right]
            self.fits[left, right] = known
        return known

    def _name(self, piece: int) -> str:
        return self.names[piece] if piece < self.size else chr(piece - self.size)

    def _fit_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fit`` for arrays of pieces. Each pair has one slot, which the latest pair keeps."""
        pairs = left.astype(np.int64) << _LETTER_BITS | right
        slots = (pairs * _SPREAD >> 20) & (PAIR_SLOTS - 1)
        fits = self.pair_fits[slots]
        missing = np.flatnonzero(self.pairs[slots] != pairs)
        if len(missing):
            new, first, back = np.unique(pairs[missing], return_index=True, return_inverse=True)
            at = missing[first]
            found = np.array(
                [
                    self._fit(self._name(a), self._name(b))
                    for a, b in zip(left[at].tolist(), right[at].tolist(), strict=True)
                ]
            )
            fits[missing] = found[back]
            # Of new pairs that share a slot, the last one stays in both arrays.
            self.pairs[slots[at]] = new
            self.pair_fits[slots[at]] = found
        return fits

    def _endings(
        self, letters: np.ndarray, rows: np.ndarray, end: int
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """The pieces that end at ``end`` in each of ``rows``, longest first: their length, their
        places in ``rows`` and the pieces. A single letter always is one."""
        found = []
        singles = letters[end - 1, rows] + self.size
        places, nodes = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for size in range(1, end + 1):
            keys = nodes << _LETTER_BITS | letters[end - size, rows[places]]
            at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            known = self.steps[at] == keys
            places, nodes = places[known], self.step_to[at[known]]
            if not len(places):
                break
            complete = self.piece_at[nodes]
            whole = complete >= 0
            if size == 1:
                singles[places[whole]] = complete[whole]
            else:
                found.append((size, places[whole], complete[whole]))
        return [*reversed(found), (1, np.arange(len(rows)), singles)]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of sorted words as 32-bit integers, all words walked at once, letter by letter.

        A prefix that a word shares with the one before it is looked up only once.
        """
        lengths = np.array([len(w) for w in words])
        longest = int(lengths.max())
        letters = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest)
        letters = np.ascontiguousarray(letters.T).astype(np.int32)
        last = np.zeros((longest, len(words)), np.int32)
        sizes = np.zeros((longest, len(words)), np.int8)
        shared = np.ones(len(words), bool)
        shared[0] = False
        for end in range(1, longest + 1):
            reaches = lengths >= end
            shared[1:] &= (letters[end - 1, 1:] == letters[end - 1, :-1]) & reaches[:-1]
            rows = np.flatnonzero(reaches & ~shared)
            open_rows = np.ones(len(rows), bool)
            for size, places, ending in self._endings(letters, rows, end):
                free = open_rows[places]
                places, ending = places[free], ending[free]
                if 1 < size < end:
                    fits = self._fit_all(last[end - size - 1, rows[places]], ending)
                    places, ending = places[fits], ending[fits]
                open_rows[places] = False
                last[end - 1, rows[places]] = ending
                sizes[end - 1, rows[places]] = size
            source = np.zeros(len(words), np.int64)
            source[rows] = rows
            source = np.maximum.accumulate(source)
            last[end - 1], sizes[end - 1] = last[end - 1, source], sizes[end - 1, source]
        kept = np.full((len(words), longest), -1, np.int32)
        rows, ends = np.arange(len(words)), lengths
        while len(rows):
            kept[rows, ends - 1] = last[ends - 1, rows]
            ends = ends - sizes[ends - 1, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return self._as_bytes(words, kept)

    def _as_bytes(self, words: list[str], kept: np.ndarray) -> dict[str, bytes]:
        """The pieces of each word, one row each with gaps of -1, as 32-bit ids."""
        used = kept >= 0
        found, counts = kept[used], used.sum(axis=1)
        strange, which = np.unique(found[found >= self.size], return_inverse=True)
        spelled = [self._spell(chr(c - self.size)) for c in strange.tolist()]
        width = np.ones(len(found), np.int64)
        width[found >= self.size] = np.array([len(s) for s in spelled], np.int64)[which]
        ids = np.repeat(found, width).astype(np.int32)
        ids[np.repeat(found >= self.size, width)] = [i for w in which.tolist() for i in spelled[w]]
        edges = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(counts)])]
        data, edges = ids.tobytes(), (edges * 4).tolist()
        return {w: data[a:b] for w, a, b in zip(words, edges, edges[1:], strict=False)}

    def _spell(self, letter: str) -> list[int]:
        """The ids of the bytes of a letter that is no piece."""
        return [self.of_byte.get(b, self.unknown) for b in letter.encode()]

    def _encode_long_word(self, word: str) -> bytes:
        """The ids of one word as 32-bit integers, walked alone."""
        last: list[str] = []
        for end in range(1, len(word) + 1):
            for size in self.sizes.get(word[max(0, end - 2) : end], (1,)):
                start = end - size
                if start < 0:
                    continue
                piece = word[start:end]
                if (piece in self.ids or start == end - 1) and (
                    start == 0 or self._fit(last[start - 1], piece)
                ):
                    last.append(piece)
                    break
        found: list[int] = []
        end = len(word)
        while end:
            piece = last[end - 1]
            known = self.ids.get(piece)
            found += reversed(self._spell(piece)) if known is None else [known]
            end -= len(piece)
        return array("i", reversed(found)).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits.clear()
        marked = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = set().union(*marked)
        short = sorted(w for w in words if len(w) <= WALKED_TOGETHER)
        known = self._encode_words(short) if short else {}
        known |= {w: self._encode_long_word(w) for w in words if len(w) > WALKED_TOGETHER}
        return [
            np.frombuffer(b"".join(map(known.__getitem__, found)), np.int32) for found in marked
        ]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.bytes[i] for i in ids]).decode(errors="replace").replace(MARK, " ")
        return text.removeprefix(" ")


def coder(model: bytes) -> Coder:
    """The coder of this model, built once per process."""
    key = hash(model)
    if key not in _coders:
        _coders[key] = Coder(model)
    return _coders[key]


def read_model(path: str | None = None) -> bytes:
    """The model file; by default ``MODEL_FILE`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``piece_ids``, ``n_pieces``, ``decoded_sha256``,
    ``round_trip``.

    ``piece_ids`` are the ids of the text without begin or end marks; NULL and empty texts have
    none. They are decoded again at once: ``round_trip`` tells whether that gave the same text. It
    is false only for texts that contain the word mark itself, which decodes as a blank.
    """
    ship_library(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model)
        for batch in pieces(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            encoded = own.encode(texts)
            decoded = [own.decode(ids.tolist()) for ids in encoded]
            sizes = [len(ids) for ids in encoded]
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(edges, np.concatenate(encoded)),
                    pa.array(sizes, pa.int64()),
                    pa.array([sha256(t.encode()).hexdigest() for t in decoded]),
                    pa.array([a == b for a, b in zip(texts, decoded, strict=True)]),
                ],
                ["doc_id", "piece_ids", "n_pieces", "decoded_sha256", "round_trip"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode,
        f"doc_id {kind}, piece_ids array<int>, n_pieces bigint, decoded_sha256 string, "
        "round_trip boolean",
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``piece_ids``; NULL ids give an empty text."""
    ship_library(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("piece_ids")).mapInArrow(
        decode, f"doc_id {kind}, text string"
    )


def subwords_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subword ids of every document, checked by decoding them."""
    return encode_documents(documents(spark, base_dir), read_model())
