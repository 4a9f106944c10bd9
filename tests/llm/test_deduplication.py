"""Exact, near and passage de-duplication against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelake.llm import block_naming, repeated_bytes, repeated_passages, simhash
from ridelake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, kept string, id int, source string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, shared passages, repeats, blanks and odd characters."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["é", "漢字", "😀"]

    def some(n: int) -> str:
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = some(60)
    texts: list[str | None] = [some(rnd.randrange(1, 150)) for _ in range(30)]
    texts += [f"{some(9)}\n{shared}  {some(30)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[4], f"{texts[5]} more", shared, "To " * 90, "x" * 700]
    return [*texts, None, "", "", "  \n", "one", some(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "clash", i, "s") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(docs) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


@pytest.mark.parametrize("block", [7, 8192])
def test_exact_duplicates(docs, block):
    got = {r.doc_id: r for r in block_naming.exact_duplicates(docs, block).collect()}
    rows = by_id(docs)
    assert len(got) == len(rows)
    for i, text in rows:
        same = [j for j, t in rows if t == text]
        assert (got[i].keep_id, got[i].group_size) == (max(same), len(same))
        assert got[i].kept == (i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_blocks_with_one_address_are_told_apart(docs):
    named = block_naming.name_documents(docs, 9, address=F.length)
    pairs = named.select("blocks", "name").distinct().count()
    assert pairs == len({t for _, t in by_id(docs)})


def test_rows_that_stay_keep_all_columns(spark, docs):
    left = block_naming.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len({t for _, t in by_id(docs)})
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], SCHEMA[:26])
    assert sorted(map(str, block_naming.without_exact_duplicates(twice).collect())) == [
        "Row(doc_id=1, text='a')",
        "Row(doc_id=None, text='b')",
    ]


def test_repeated_passages(docs):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for i, text in by_id(docs):
        words = WORD.findall(text)
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                keep[s : s + 20] = [False] * 20
            seen.add(window)
        left = " ".join(w for w, k in zip(words, keep, strict=True) if k)
        row = got.pop(i)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), keep.count(False), left)
    assert not got


def test_repeated_bytes(docs):
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    texts = [(i, t.encode()) for i, t in by_id(docs)]
    places: dict[bytes, int] = {}
    for _, text in texts:
        for s in range(len(text) - 199):
            places[text[s : s + 200]] = places.get(text[s : s + 200], 0) + 1
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - 199):
            if places[text[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", gone))
        row = got.pop(i)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), spans)
        assert bytes(row.kept) == left
    assert not got


def brute_simhash(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhashes():
    texts = [*made_up_texts(), "A B", "a\tb  C d"]
    got = simhash.simhashes(pa.array(texts))
    assert [int(x) for x in got] == [brute_simhash(t or "") for t in texts]


def test_linked_fingerprints_form_the_same_groups_as_all_pairs(spark):
    rnd = np.random.default_rng(5)
    values = rnd.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [np.uint64(1) << rnd.integers(0, 64, 400, dtype=np.uint64) for _ in range(3)]
    near = values[rnd.integers(0, 60, 400)] ^ flips[0] ^ flips[1] ^ flips[2]
    values = np.unique(np.concatenate([values, near, near ^ flips[2]]))
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4):
            old, new = group[int(j)], group[i]
            group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    found = connected_components(simhash.link_fingerprints(rows)).collect()
    own = {r.node: r.component for r in found}
    signed = values.view(np.int64).tolist()
    pairs = {(g, own.get(v, v)) for g, v in zip(group, signed, strict=True)}
    assert len(pairs) == len(set(group)) == len({c for _, c in pairs})


def test_near_copies_under_one_id_leave_one(spark):
    body = " ".join(f"w{i}" for i in range(300))
    rows = [(1, body), (1, body + " end"), (2, "other words entirely here"), (2, body + " fin")]
    rows += [(3, "unrelated text of its own kind"), (None, "no id on this one at all")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((r.doc_id or 0, r.text[:5]) for r in simhash.without_near_duplicates(docs).collect())
    assert [i for i, _ in kept] == [0, 1, 2, 3]


def test_chains_are_one_component(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert {r.component for r in found} == {1} and len(found) == 39


@pytest.mark.parametrize(
    "operator",
    [
        block_naming.exact_duplicates,
        block_naming.without_exact_duplicates,
        repeated_passages.remove_repeats,
        repeated_bytes.remove_repeated_bytes,
        simhash.near_duplicates,
        simhash.without_near_duplicates,
    ],
)
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_repeated_ids_with_different_texts(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (1, "short"), (None, text), (None, "other"), (2, text), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in got) == [
        ("1", 1, 0),
        ("1", 60, 60),
        ("2", 60, 60),
        ("2", 60, 60),
        ("None", 1, 0),
        ("None", 60, 0),
    ]


@pytest.mark.parametrize("partitions", [1, 3])
def test_a_document_listed_twice_does_not_repeat_itself(spark, partitions):
    text = " ".join(map(str, range(60)))
    twice = f"{text} and {text}"
    rows = [(5, text), (5, text), (7, text), (3, "a b"), (4, twice[::-1]), (4, twice[::-1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions)
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [
        (3, 2, 0),
        (4, 121, 60),
        (4, 121, 60),
        (5, 60, 0),
        (5, 60, 0),
        (7, 60, 60),
    ]
