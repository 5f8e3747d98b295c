from __future__ import annotations

import random
import re

import numpy as np

from reelpulse.llm.components import connected_components
from reelpulse.llm.near_duplicates import likely_similarity, links_in_full, near_duplicates, registers_of
from tests.llm.corpus import frame, odd_texts, sentence


def shingles(text: str | None) -> set[tuple[str, ...]]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    """Set sizes and components by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return [(len(s), c) for s, c in zip(sets, component)]


def found(docs) -> list[tuple[int, int]]:
    return [(r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).orderBy("doc_id").collect()]


def copies() -> list[str | None]:
    """Groups of copies with ever more words changed, some beyond the bar."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "one two", "One TWO", "one two three", "É a b c d e", "é a b c d e"]
    for _ in range(12):
        words = sentence(rng, rng.randint(30, 300)).split()
        texts.append(" ".join(words))
        for changes in range(6):
            for at in rng.sample(range(len(words)), max(1, len(words) * changes // 120)):
                words[at] = words[at] + "x"
            texts.append("\n".join(words).upper() if changes % 2 else " ".join(words))
    texts += [texts[9]] * 20
    rng.shuffle(texts)
    return texts


def test_equals_comparing_all_pairs(spark):
    texts = copies()
    assert found(frame(spark, texts)) == brute_force(texts)


def variants(n: int) -> list[str]:
    """Copies of one text, each changed in places of its own: most are just
    too far from each other, some just near enough."""
    rng = random.Random(8)
    base = sentence(rng, 200).split()
    texts = []
    for i in range(n):
        words = list(base)
        for at in rng.sample(range(len(words)), rng.randint(3, 9)):
            words[at] = f"{words[at]}{i}"
        texts.append(" ".join(words))
    return texts


def test_links_between_members_that_no_hub_joins(spark):
    texts = variants(150)
    expected = brute_force(texts)
    assert 10 < len({component for _, component in expected}) < 140
    assert found(frame(spark, texts)) == expected


def test_large_buckets_are_compared_in_parts(spark):
    texts = variants(90)
    docs = frame(spark, texts)
    members = docs.selectExpr("1L bucket", "doc_id", "150L n_shingles", "doc_id component")
    for limits in ({}, {"block_docs": 20}, {"block_shingles": 4000}):
        links = links_in_full(members, docs, **limits)
        component = {r["node"]: r["component"] for r in connected_components(links).collect()}
        assert [component.get(i, i) for i in range(90)] == [c for _, c in brute_force(texts)]


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, odd_texts())
    assert found(docs) == brute_force(odd_texts())
    assert found(docs.limit(0)) == []
    assert [r for r in found(docs.union(docs)) if r[1] not in range(10)] == []
    nameless = near_duplicates(docs.selectExpr("cast(null as bigint) doc_id", "text"))
    assert nameless.where("component_id is not null").isEmpty() and nameless.count() == 10


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 120), (120, 110), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(1, 51)}, 110: 100, 120: 100}


def test_registers_tell_similarity():
    random_ids = np.random.default_rng(2).integers(0, 1 << 52, 3000).astype(np.uint64)
    estimates = []
    for shared in (0, 500, 900):
        a, b = random_ids[:1000], random_ids[1000 - shared:2000 - shared]
        ra, rb = (registers_of(np.sort(x), np.array([0])) for x in (a, b))
        size = np.array([1000.0])
        estimates.append(likely_similarity(ra, rb, size, size)[0] - shared / (2000 - shared))
    assert max(map(abs, estimates)) < 0.15
