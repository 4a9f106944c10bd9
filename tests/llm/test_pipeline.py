"""The corpus pipeline, stage by stage, against plain recomputation on made-up documents."""

from __future__ import annotations

import random

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from ridelake.llm import subwords

WORDS = {
    "en": "the of and to in that was for with his they had from which there their been were",
    "fr": "le la et les des une dans que qui pour avec sur est pas plus elle nous vous",
}


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(WORDS[k].split(), k=80)) for k in ("en", "fr") for _ in range(40)]
    rows = [(i, t, ["en", "fr"][i // 40], ["web", "books", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "web") for i in range(10)]
    rows += [(200 + i, texts[i] + " of", "en", "books") for i in range(20, 30)]
    rows += [(300, "12345 !", None, "web"), (301, None, "en", "web"), (302, "", None, None)]
    columns = "doc_id bigint, text string, lang string, source string"
    return spark.createDataFrame(rows + rows[:5], columns)


def fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_stage_does_its_part(spark, corpus, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    rows = {r.doc_id: r for r in corpus.collect()}

    known = stages["language ID"](spark, corpus, str(tmp_path))
    assert {r.doc_id for r in known.collect()} == {i for i in rows if i < 300}

    unique = stages["exact dedup"](spark, known, str(tmp_path))
    last = {rows[i].text: i for i in sorted(rows) if i < 300}
    assert sorted(r.doc_id for r in unique.collect()) == sorted(last.values())

    apart = stages["near dedup"](spark, unique, str(tmp_path))
    group = {i: i for i in last.values()}
    prints = {i: fingerprint(rows[i].text) for i in group}
    for a in sorted(group):
        for b in sorted(group):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    left = [r.doc_id for r in apart.collect()]
    assert sorted(left) == sorted(set(group.values())) and len(left) < len(last)

    mixed = stages["source mix"](spark, apart, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(left)
    words = sum(80 for _ in left)
    assert len(mixed) * 80 == pytest.approx(1.5 * words, rel=0.1)


def test_the_whole_run_encodes_the_mix(spark, corpus, tmp_path):
    folder = str(tmp_path / "tables")
    corpus.write.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in corpus.collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=subwords.read_model())
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert len(encoded) > 60
    assert all(r.piece_ids == library.encode(texts[r.doc_id]) for r in encoded)
