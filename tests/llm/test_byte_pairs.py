"""The tokenization automaton, against plain merging and the tokenizer library.

All texts and vocabularies are made up for the tests.
"""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from ridelake.llm.byte_pairs import (
    Automaton,
    byte_letters,
    decode_documents,
    encode_documents,
    read_tokenizer,
)


def vocabulary_file(draw: random.Random, letters: str, merges: int) -> bytes:
    """A small byte-level vocabulary whose merges join any two earlier tokens."""
    vocabulary = {letter: i for i, letter in enumerate(byte_letters())}
    tokens, rules = list(letters), []
    while len(rules) < merges:
        left, right = draw.choice(tokens), draw.choice(tokens)
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            rules.append([left, right])
    settings = json.loads(read_tokenizer())
    model = settings["model"] | {"vocab": vocabulary, "merges": rules}
    end = settings["added_tokens"][0] | {"id": len(vocabulary)}
    return json.dumps(settings | {"model": model, "added_tokens": [end]}).encode()


def merged(word: str, rules: list[list[str]]) -> list[str]:
    parts = list(word)
    for left, right in rules:
        at = 0
        while at < len(parts) - 1:
            if parts[at] == left and parts[at + 1] == right:
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(40))
def test_path_is_what_merging_leaves(seed):
    draw = random.Random(seed)
    letters = draw.choice(["a", "ab", "abc"])
    file = vocabulary_file(draw, letters, draw.randint(1, 12))
    model = json.loads(file)["model"]
    automaton = Automaton(file)
    for _ in range(200):
        word = "".join(draw.choices(letters, k=draw.randint(1, 14)))
        expected = [model["vocab"][t] for t in merged(word, model["merges"])]
        assert automaton.path(word.encode()).tolist() == expected


def test_ids_equal_the_library_s():
    automaton = Automaton(read_tokenizer())
    library = Tokenizer.from_str(read_tokenizer().decode())
    draw = random.Random(3)
    blanks = [" ", "  ", "\n", "\t", "\x1c", "\u3000", "\u200b"]
    words = ["'s", "'t", "é", "e\u0301", "日本", "한", "½", "12", "x", "the", "Ing", "<|endoftext|>"]
    signs = [*blanks, *words, "🎉", "!?", "\U00032400", "\U00010940"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 12)))
        ids = automaton.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_merges_out_of_order_are_refused():
    file = json.loads(vocabulary_file(random.Random(0), "ab", 6))
    file["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        Automaton(json.dumps(file).encode())


def test_documents_round_trip(spark):
    very_long = "word " * 400_000 + "x" * 1_000_000
    texts = [None, "", " ", "same text", "same text", "né\n\n  12 <|endoftext|>", very_long]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    tokenizer = read_tokenizer()
    encoded = encode_documents(docs, tokenizer)
    got = {r.doc_id: r for r in encoded.collect()}
    assert len(got) == len(rows)
    assert got[0].n_tokens == got[1].n_tokens == 0 and got[0].token_ids == []
    assert got[0].ids_sha256 == sha256(b"").hexdigest()
    assert got[3].token_ids == got[4].token_ids
    for row, text, _ in rows:
        assert got[row].decoded_sha256 == sha256((text or "").encode()).hexdigest()
    back = {r.doc_id: r.text for r in decode_documents(encoded, tokenizer).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert encode_documents(docs.limit(0), tokenizer).isEmpty()
