"""Language profiles against explicit binding and bundling, and the limit for unknown languages.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from ridelake.llm import languages

SCHEMA = "doc_id bigint, text string, lang string, score string"
ENGLISH = "the old man went down to the river and saw that there was nothing in the water that day"
FRENCH = "le vieil homme est descendu vers la riviere et il a vu que rien ne bougeait dans les eaux"


def shuffled(words: str, draw: random.Random, n: int = 60) -> str:
    return " ".join(draw.choices(words.split(), k=n))


def test_profile_is_the_bundle_of_bound_letters():
    first, second, third = languages._letter_vectors()
    symbols = languages._symbols()
    for text in ["Abba ça", "a", "x1y", "ß " * 3000]:
        codes = [0, *(int(symbols[ord(c)]) for c in text.lower()), 0]
        total = np.zeros(languages.DIMENSIONS)
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            if b:
                total += first[a].astype(int) * second[b] * third[c]
        expected = total / np.linalg.norm(total)
        assert np.allclose(languages.profile(text), expected, atol=1e-5)


def test_unknown_languages_go_and_known_ones_stay(spark):
    draw = random.Random(4)
    known = [shuffled(w, draw) for w in (ENGLISH, FRENCH) for _ in range(40)]
    short = ["Yes.", "Oui!", "Avec.", "zq"]
    greek = "αβγ δεζηθ ικλμν ξοπρ στυ φχψω"
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(10)]
    unknown = [*noise, *(shuffled(greek, draw) for _ in range(10)), "", None, "12 !? 34"]
    rows = [(i, t, "en" if i < 40 else "fr", "clash") for i, t in enumerate(known)]
    rows += [(100 + i, t, None, "clash") for i, t in enumerate(short)]
    rows += [(200 + i, t, None, "clash") for i, t in enumerate(unknown)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = languages.with_known_language(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[0] < 200}


def test_a_rare_language_is_learned_whole(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, shuffled(ENGLISH, draw), "en", "clash") for i in range(600)]
    rows += [(700 + i, shuffled(FRENCH, draw), "fr", "clash") for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(languages.learn_from_sample(docs, 5)) == {"en", "fr"}
