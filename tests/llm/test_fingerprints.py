"""Fingerprints against a plain reading of the same rule.

All texts are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ridelake.llm import fingerprints
from ridelake.llm.fingerprints import K, likeness, marks_of, with_marks

LONG = " ".join(f"w{i * i % 10007}x{i}" for i in range(9000))
SHORT = " ".join(f"s{i * 7919 % 1009}" for i in range(90))
FEW = "a few plain words stand here"
SOLID = "".join(chr(0x4E00 + i * i * 31 % 5003) for i in range(900))


def test_anchors_are_runs_with_their_least_unit_at_an_edge(spark):
    texts = [FEW, SHORT, SOLID, LONG, "", None, " \n", "Déjà vu, 3 fois!", "a b", "same " * 50]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, units string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    units = [re.findall(r"[A-Za-z0-9]{1,4}|[^\x20\x09-\x0D]", t or "") for t in texts]
    every = sorted({u for found in units for u in found})
    hashes = spark.createDataFrame([(u,) for u in every], "u string")
    of = {r.u: r.h for r in hashes.select("u", F.xxhash64("u").alias("h")).collect()}
    for i, found in enumerate(units):
        h = [of[u] for u in found]
        runs = range(len(h) - K + 1)
        places = [p for p in runs if min(h[p], h[p + K - 1]) == min(h[p : p + K])]
        apart = [min(b - a, 15) for a, b in zip(places, places[1:])] + [0]
        marks = re.findall(".{8}", got[i])
        assert len(marks) == (len(places) or min(len(h), 1))
        assert [int(m[-1], 16) for m in marks] == (apart if h else [])


def test_likeness_needs_nothing_but_the_fingerprints(spark):
    pairs = [
        (SHORT, f"{LONG} {SHORT} {LONG[::-1]}", 0.9, 1),
        (SOLID, SOLID[:600] + SOLID[:300][::-1], 0.5, 0.8),
        (SOLID[200:400], SOLID, 0.9, 1),
        (SHORT, LONG, 0, 0.02),
        (SOLID, SHORT, 0, 0),
        ("", SHORT, 0, 0),
        ("", " ", 1, 1),
        (LONG, LONG, 1, 1),
    ]
    rows = [(i, a, b) for i, (a, b, *_) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    marked = with_marks(with_marks(df, "a", "x"), "b", "y")
    stored = [marks_of(fingerprints.fingerprint(c)).alias(f"{c}_stored") for c in ("x", "y")]
    stored = marked.select("id", "x", "y", *stored)
    for row in stored.select("id", likeness("x", "y"), likeness("x_stored", "y_stored")).collect():
        least, most = pairs[row[0]][2:]
        assert row[1] == row[2] and least <= row[1] <= most, (row[0], row[1])
