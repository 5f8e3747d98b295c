from __future__ import annotations

import os
import random
import re
import struct

import pytest
from tokenizers import Tokenizer

from reelpulse.llm.mixing import WEIGHTS, mix_sources, mixed_documents
from reelpulse.llm.packing import TOKENIZER, pack
from tests.llm.corpus import frame, odd_texts, sentence


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_sequences_hold_every_token_once(spark, vocabulary):
    rng = random.Random(2)
    texts = odd_texts() + ["don't <|endoftext|> STOP\nline two ΣΑΣ", *[sentence(rng, rng.randint(0, 3000)) for _ in range(20)]]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    pieces = pack(frame(spark, texts).repartition(3), vocabulary, 1000).orderBy("sequence_id", "offset").collect()
    rebuilt: dict[int, list[int]] = {}
    at = 0
    for p in pieces:
        assert p["sequence_id"] * 1000 + p["offset"] == at and p["offset"] + p["length"] <= 1000
        at += p["length"]
        own = rebuilt.setdefault(p["doc_id"], [])
        assert p["start"] == len(own) and p["doc_tokens"] == len(expected[p["doc_id"]])
        own += struct.unpack(f"<{p['length']}I", p["ids"])
    assert rebuilt == expected
    assert pack(frame(spark, texts).limit(0), vocabulary).isEmpty()


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight; what is above a cap is shared again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    while len(out) < len(sizes):
        rest = sum(sizes.values()) - sum(out.values())
        shares = {s: rest * weight[s] / sum(weight[x] for x in names if x not in out) for s in names if s not in out}
        above = {s: 3.0 * sizes[s] for s, x in shares.items() if x > 3 * sizes[s]}
        out |= above or shares
    return out


def mixture(spark):
    rng = random.Random(8)
    texts = odd_texts() + [sentence(rng, rng.randint(0, 90)) for _ in range(400)]
    sources = [rng.choice([None, "", "a", "b", "c", "Z", "é", *["hot"] * 9]) for _ in texts]
    return texts, sources, frame(spark, texts, sources)


def test_mix_meets_every_target(spark):
    texts, sources, docs = mixture(spark)
    rows = mix_sources(docs).orderBy("doc_id").collect()
    assert [r["size"] for r in rows] == [len(words(t)) for t in texts]
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in set(sources)}
    expected = targets(sizes)
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(expected[source])
        assert abs(sum(r["taken"] for r in own) - expected[source]) <= 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert rows == mix_sources(docs.repartition(5)).orderBy("doc_id").collect()
    assert mix_sources(docs.limit(0)).isEmpty()
    assert mix_sources(docs.where("text is null")).first()["taken"] == 0


def test_mixed_texts_hold_the_words_taken(spark):
    texts, _, docs = mixture(spark)
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect() if r["taken"]}
    got: dict[int, int] = {}
    for r in mixed_documents(docs).collect():
        assert texts[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(words(r["text"]))
    assert got == taken
