"""BPE encoding and decoding with a tokenization automaton.

The automaton reads tokens, not bytes, and accepts exactly the token sequences that merging would
leave. It starts as one that accepts any sequence of single bytes, and every merge of the
vocabulary, in order, adds one gadget to it: wherever ``left`` could be read, the new token can be
read too, and leads on as ``right`` did; and after ``left``, ``right`` can no longer be read, since
the two would have been merged. All arcs into a state carry the same token, so a state is named by
it, and a gadget is four table entries: the arcs that the new token copies are found through its
left part, the state it leads to through its right part, both as they were at that moment.

A text is split into words as the vocabulary demands. The automaton has one path that spells a
word; it is found by taking the longest token that may be read next and stepping back where that
leads nowhere. Decoding writes out the bytes of each arc's token.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import documents
from ridelake.llm.words import pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of remembered words, with their ids, after which a worker starts afresh.
REMEMBERED_BYTES = 48 << 20
#: Remembered pairs of tokens, of about 100 bytes each.
REMEMBERED_PAIRS = 300_000
#: Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 64
#: How byte-level vocabularies split a text: contractions, letters, digits, other signs, blanks.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_automata: dict[int, Automaton] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable characters of
    Latin-1 for themselves, then those from U+0100 on for the other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def doubtful_letters() -> frozenset[str]:
    """Letters and digits too new for this Python's character table. Libraries disagree on them."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known = regex.findall(r"[\p{L}\p{N}]", characters)
    return frozenset(c for c in known if unicodedata.category(c) == "Cn")


class Automaton:
    """The tokenization automaton of a byte-level vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, file: bytes):
        settings = json.loads(file)
        model, splitter = settings["model"], settings["pre_tokenizer"] or {}
        added = settings.get("added_tokens", [])
        if (
            model["type"] != "BPE"
            or settings["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or model.get("ignore_merges")
            or any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added)
        ):
            raise ValueError("this is no plain byte-level BPE vocabulary")
        letters = byte_letters()
        spelled = {t: bytes(letters[c] for c in t) for t in model["vocab"]}
        size = 1 + max([*model["vocab"].values(), *(a["id"] for a in added)])
        self.labels = [b""] * size
        for token, i in model["vocab"].items():
            self.labels[i] = spelled[token]
        self.ids = {label: i for i, label in enumerate(self.labels) if label}
        self.added = {a["content"]: a["id"] for a in added}
        for content, i in self.added.items():
            self.labels[i] = content.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.doubtful = doubtful_letters()
        self.splitter = ByteLevel(add_prefix_space=False)

        self.left, self.right, self.born = [-1] * size, [-1] * size, [-1] * size
        self.barred: dict[tuple[int, int], int] = {}
        self.unread: set[int] = set()
        for step, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(step, *(self.ids[spelled[t]] for t in (left, right)))
        self._index_labels()
        self.sizes = [len(label) for label in self.labels]
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def _add_gadget(self, step: int, left: int, right: int) -> None:
        token = self.ids[self.labels[left] + self.labels[right]]
        if self.born[token] >= 0 or any(
            len(self.labels[t]) > 1 and self.born[t] < 0 for t in (left, right)
        ):
            raise ValueError("the merges of this vocabulary are not in the order they were made")
        if left in self.unread or right in self.unread or not self.may_follow(left, right):
            self.unread.add(token)
        self.left[token], self.right[token], self.born[token] = left, right, step
        self.barred[left, right] = step

    def _index_labels(self) -> None:
        """``steps``: a trie of all labels, from a node and the next byte to a node. Nodes below
        ``len(labels)`` are the labels' own. ``shorter``: for each label, the longest other one
        that it begins with, -1 for none."""
        read = {
            label: i
            for label, i in self.ids.items()
            if i not in self.unread and (len(label) == 1 or self.born[i] >= 0)
        }
        nodes = dict(read)
        self.steps: dict[int, int] = {}
        self.root = len(self.labels)
        nodes[b""] = self.root
        self.shorter = [-1] * len(self.labels)
        for label in sorted(read):
            node, last = self.root, -1
            for n in range(1, len(label) + 1):
                start = label[:n]
                below = nodes.setdefault(start, len(self.labels) + len(nodes))
                self.steps[node << 8 | label[n - 1]] = below
                if n < len(label) and start in read:
                    last = read[start]
                node = below
            self.shorter[node] = last

    def may_follow(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read in the state that ``state`` leads to.

        The younger of the two got its arcs from one of its parts, so the question goes back to
        that part and to the moment of that merge. Of equal neighbours the left pair merges first:
        the new token's own merge counts for what stands before it, not for what follows it.
        """
        left, right, born, barred = self.left, self.right, self.born, self.barred
        until = len(barred)
        made, read = born[state], born[token]
        while True:
            if barred.get((state, token), until) < until:
                return False
            if read >= made:
                if read < 0:
                    return True
                until, token = read + 1, left[token]
                read = born[token]
            else:
                until, state = made, right[state]
                made = born[state]

    def path(self, word: bytes) -> array:
        """The tokens on the automaton's path that spells ``word``."""
        steps, shorter, sizes, follows = self.steps, self.shorter, self.sizes, self.follows
        root, own = self.root, self.root
        found, at, closed, end = array("i"), 0, set(), len(word)
        state, token = -1, -1
        while at < end:
            node, n = root, at
            while n < end:
                node = steps.get(node << 8 | word[n], -1)
                if node < 0:
                    break
                if node < own:
                    token = node
                n += 1
            while True:
                while token >= 0:
                    if not closed or at + sizes[token] not in closed:
                        if state < 0:
                            break
                        pair = state << 32 | token
                        allowed = follows.get(pair)
                        if allowed is None:
                            allowed = follows[pair] = self.may_follow(state, token)
                        if allowed:
                            break
                    token = shorter[token]
                if token >= 0:
                    break
                if not found:
                    raise ValueError("the vocabulary lacks a byte of this word")
                closed.add(at)
                token = found.pop()
                at -= sizes[token]
                token = shorter[token]
                state = found[-1] if found else -1
            found.append(token)
            at += sizes[token]
            state, token = token, -1
        return found

    def split(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if text.isascii() or self.doubtful.isdisjoint(text):
            return SPLIT.findall(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def _plain_ids(self, text: str) -> bytes:
        words = self.split(text)
        if self.remembered > REMEMBERED_BYTES:
            self.words.clear()
            self.remembered = 0
        if len(self.follows) > REMEMBERED_PAIRS:
            self.follows.clear()
        known, long = self.words, {}
        for word in set(words).difference(known):
            ids = self.path(word.encode()).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                known[word] = ids
                self.remembered += 150 + len(word) + len(ids)
            else:
                long[word] = ids
        if long:
            return b"".join([known.get(w) or long[w] for w in words])
        return b"".join([known[w] for w in words])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as 32-bit integers."""
        parts, at = [], 0
        for found in self.special.finditer(text):
            parts += [self._plain_ids(text[at : found.start()])]
            parts += [array("i", [self.added[found[0]]]).tobytes()]
            at = found.end()
        parts.append(self._plain_ids(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        labels = self.labels
        return b"".join([labels[i] for i in ids]).decode(errors="replace")


def automaton(file: bytes) -> Automaton:
    """The automaton of this vocabulary, built once per process."""
    key = hash(file)
    if key not in _automata:
        _automata[key] = Automaton(file)
    return _automata[key]


def read_tokenizer(path: str | None = None) -> bytes:
    """The vocabulary file; by default ``TOKENIZER_FILE`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``,
    ``token_ids``.

    Added tokens that stand in a text, such as an end mark, get their own id. NULL and empty texts
    have no ids. ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers. They are
    decoded again at once: ``decoded_sha256`` equals the digest of the text.
    """
    ship_library(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton(tokenizer)
        for batch in pieces(batches, "text"):
            encoded = [own.encode(t or "") for t in batch.column("text").to_pylist()]
            sizes = [len(ids) for ids in encoded]
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            texts = (own.decode(ids.tolist()) for ids in encoded)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in encoded]),
                    pa.array([sha256(t.encode()).hexdigest() for t in texts]),
                    pa.ListArray.from_arrays(edges, np.concatenate(encoded)),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode,
        f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
        "token_ids array<int>",
    )


def decode_documents(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; NULL ids give an empty text."""
    ship_library(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton(tokenizer)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def byte_pairs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    return encode_documents(documents(spark, base_dir), read_tokenizer())
