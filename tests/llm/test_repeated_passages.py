from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import repeated_passages
from reelpulse.llm.repeated_passages import WINDOW, remove_repeated
from tests.llm.corpus import frame, odd_texts, sentence


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    """Bytes, removed bytes, runs and digest, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        runs = len([part for part in bytes(gone).split(b"\0") if part])
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def found(docs, **limits: int) -> list[tuple[int, int, int, str]]:
    rows = remove_repeated(docs, **limits).select("doc_id", "n_bytes", F.octet_length("kept").alias("k"), F.size("removed").alias("n"), F.sha2("kept", 256).alias("h"))
    return [(r["n_bytes"], r["n_bytes"] - r["k"], r["n"], r["h"]) for r in rows.orderBy("doc_id").collect()]


def passages() -> list[str | None]:
    rng = random.Random(3)
    shared = [sentence(rng, n) for n in (40, 45, 60, 200)]
    texts: list[str | None] = [None, "", "short", "a" * 900, "b" * 199, "b" * 199, "b" * 200, "c" * 200, "c" * 201]
    for i in range(60):
        own = [sentence(rng, rng.randint(0, 80)) for _ in range(3)]
        texts.append(f"{own[0]} {shared[i % 4]} {own[1]} {rng.choice(shared)[rng.randint(0, 90):]}é{own[2]}")
    copy = list(texts[20])
    for at in range(250, len(copy), 260):
        copy[at] = "#"
    return [*texts, texts[9], texts[9], "".join(copy), texts[30] + texts[30]]


def test_equals_counting_every_window(spark):
    texts = passages()
    assert found(frame(spark, texts)) == brute_force(texts)


def test_anchors_with_many_kinds_of_parts(spark):
    texts = passages()
    assert found(frame(spark, texts), max_kinds=2) == brute_force(texts)


def test_frequent_anchors_are_split(spark):
    texts = passages()
    assert found(frame(spark, texts), key_rows=3) == brute_force(texts)
    assert found(frame(spark, texts), key_rows=3, max_kinds=2) == brute_force(texts)


def test_equal_hashes_remove_nothing(monkeypatch):
    """Parts are told apart by their bytes even where every hash is the same."""
    np = pytest.importorskip("numpy")
    monkeypatch.setattr(repeated_passages, "mix", lambda h: h * np.uint64(0))
    rng = random.Random(8)
    text = sentence(rng, 300).encode()
    data = np.frombuffer(text, np.uint8)
    *_, anchor, one, two = repeated_passages.parts_of(data, np.array([0, len(text)]))
    assert len(set(anchor.tolist())) == 1 and len(set(zip(one.tolist(), two.tolist()))) == len(one) > 5


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, odd_texts())
    assert found(docs) == brute_force(odd_texts())
    assert found(docs.limit(0)) == []
    twice = remove_repeated(docs.union(docs)).where("octet_length(kept) > 0 and n_bytes >= 200")
    assert twice.isEmpty()


def test_suffixes_are_sorted():
    np = pytest.importorskip("numpy")
    rng = random.Random(5)
    text = "".join(rng.choices("ab", k=60)) * 8 + "".join(rng.choices("ab", k=400))
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.array(rng.sample(range(len(text) - WINDOW), 300))
    segments = np.sort(np.array(rng.choices(range(9), k=300)))
    order = repeated_passages.suffix_order(data, repeated_passages.prefix_hashes(data), starts, segments)
    expected = sorted(range(300), key=lambda i: (segments[i], text[starts[i]:starts[i] + WINDOW], i))
    assert order.tolist() == expected
