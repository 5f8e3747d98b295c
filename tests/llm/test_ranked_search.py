from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelpulse.llm import ranked_search, slices
from reelpulse.llm.ranked_search import query_terms, rank_documents, search_benchmark
from tests.llm.corpus import frame, odd_texts, sentence


def terms_of(text):
    """Runs of letters, digits and characters beyond ASCII."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c > "\x7f" or (c.isascii() and c.isalnum()) else " " for c in lower).split(" ")


def brute_force(docs, queries, k=10):
    counts = {i: Counter(filter(None, terms_of(text))) for i, text in docs}
    counts = {i: found for i, found in counts.items() if found}
    n, length = len(counts), sum(sum(found.values()) for found in counts.values())
    df = Counter(term for found in counts.values() for term in found)
    rows = []
    for query, text in queries:
        asked, scores = list(filter(None, terms_of(text))), []
        for i, found in counts.items():
            m = 100 - 75 + (75 * sum(found.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * found[t] // (1000 * found[t] + 8 * m)) for t in asked if t in found)
            if score > 0:
                scores.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def rows_of(found):
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    vocabulary = sentence(rng, 150).split(" ") + ["É", "Zürich", "42", "x2y"]
    texts = [" ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.7)) % 900)) for _ in range(400)]
    queries = [", ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(25)]
    return [*odd_texts(), *texts, *texts[:60]], [None, "", "?!", "unknown", "same Again again", *queries]


def test_equals_scores_of_all_documents(spark, corpus, monkeypatch):
    texts, queries = corpus
    docs, asked = frame(spark, texts), spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    want = brute_force(enumerate(texts), enumerate(queries))
    assert rows_of(rank_documents(docs, asked)) == want
    # many small indexes, few documents visited first, several blocks of queries
    monkeypatch.setattr(ranked_search, "INDEX_DOCS", 40)
    monkeypatch.setattr(ranked_search, "FIRST_DOCS", 5)
    monkeypatch.setattr(ranked_search, "query_blocks", lambda queries: iter([[(q, query_terms(t)) for q, t in rows] for rows in np.array_split(np.array(queries.collect(), object), 3)]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        assert rows_of(rank_documents(docs.coalesce(2), asked.withColumn("item_id", asked["item_id"].cast("string")))) == sorted((str(q), *rest) for q, *rest in want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_terms_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(ranked_search, "hashed", lambda data, starts, ends: slices.hashed(data, starts, ends) % np.uint64(3))
    words = ["a", "bb", "cc", "a longer word than eight", "a longer word than night"]
    data = np.frombuffer("".join([*words, "dd", "a longer word than sight"]).encode(), np.uint8)
    ends = np.cumsum([len(word) for word in [*words, "dd", words[3]]])
    assert ranked_search.Terms(words).numbers(data, np.append(0, ends[:-1]), ends).tolist() == [0, 1, 2, 3, 4, -1, -1]


def test_blocks_of_queries(spark):
    queries = spark.createDataFrame([(1, "a b c"), (2, "d"), (3, None), (4, "e f")], "id int, text string").coalesce(1)
    assert [[i for i, _ in block] for block in ranked_search.query_blocks(queries, 3)] == [[1], [2, 3, 4]]


def test_repeated_missing_and_empty(spark):
    docs = spark.createDataFrame([("b", "x y"), ("b", "x y"), (None, "x y"), ("c", "z")], "doc_id string, text string")
    asked = spark.createDataFrame([(7, "x"), (None, "z"), (7, "x")], "q int, text string")
    got = [(r["q"], r["rank"], r["doc_id"]) for r in rank_documents(docs, asked).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, "c"), *[(7, 1, None), (7, 2, "b"), (7, 3, "b")] * 2], key=str)
    assert rank_documents(docs.where("false"), asked).count() == rank_documents(docs, asked.where("false")).count() == 0


def test_benchmark_items(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    want = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    got = search_benchmark(spark, sf0001)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and rows_of(got) == want
