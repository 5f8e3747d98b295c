from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from reelpulse.llm.source_divergence import audit_sources, source_divergence
from tests.llm.corpus import odd_texts, sentence


def terms_of(text):
    """Runs of letters and characters beyond ASCII."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return list(filter(None, "".join(c if c > "\x7f" or "a" <= c <= "z" else " " for c in lower).split(" ")))


def brute_force(docs, least=30, ranks=50):
    df, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in docs:
        found = terms_of(text)
        df[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    rows = []
    for lang, sources in counts.items():
        kept = [term for term, n in df[lang].items() if n >= least]

        def shares(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + 1000000000 * (found[term] + 5) // (total + 5 * len(kept)) for term in kept}

        p, q = {source: shares(found) for source, found in sources.items()}, shares(sum(sources.values(), Counter()))
        for source in sources:
            pairs = sorted((-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in sources if other != source)
            over = sorted((q[t] - p[source][t], t.encode()) for t in kept if sources[source][t] and p[source][t] > q[t])[:ranks]
            for part, found in (("pair", pairs), ("term", over)):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def rows_of(found):
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    vocabulary = sentence(rng, 120).split(" ") + ["Été", "été", "ÉTÉ", "don't", "x1y"]
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "a", "b", "", None, "Ω"]),
             " ".join(rng.choices(vocabulary, k=rng.randint(0, 90)))) for _ in range(500)]
    return rows + [("xx", "odd", text) for text in odd_texts()] + [("xx", "even", None), ("yy", "alone", "few words")] + rows[:40]


@pytest.mark.parametrize("bits", [64, 5])  # five bits make most terms share a digest
def test_equals_counts_of_all_terms(spark, corpus, bits):
    docs = spark.createDataFrame(corpus, "lang string, source string, text string").selectExpr("*", "1 n", "2 docs", "'k' digest", "'t' term").repartition(3)
    assert rows_of(source_divergence(docs, 12, 20, bits)) == brute_force(corpus, 12, 20)


def test_terms_spread_over_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr("reelpulse.llm.source_divergence.CELLS", 50)
    docs = spark.createDataFrame(corpus, "lang string, source string, text string")
    assert rows_of(source_divergence(docs)) == brute_force(corpus)


def test_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text")
    got = audit_sources(spark, sf001)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert rows_of(got) == brute_force(docs.collect())
    assert source_divergence(docs.where("false")).count() == 0
