from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelpulse.llm import nearest
from reelpulse.llm.nearest import nearest_vectors, top_inner_products


def brute_force(queries, data, k=5):
    out = []
    for q, a in queries:
        scores = sorted(((-sum(x * y for x, y in zip(a, b)), i) for i, b in data if i != q))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def clustered(rng: random.Random, n: int) -> list[tuple[int, list[float]]]:
    centres = [[rng.randint(-200, 200) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(c + rng.randint(-9, 9)) for c in rng.choice(centres)]) for i in range(n)]
    return rows + [(n + i, rows[0][1]) for i in range(n // 3)]  # a third more are equal


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 7)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 150)
    data = clustered(random.Random(1), 600)
    frame = spark.createDataFrame(data, "id bigint, vector array<double>")
    got = top_inner_products(frame.where("id % 20 = 0"), frame)
    assert sorted(map(tuple, got.collect())) == brute_force([r for r in data if r[0] % 20 == 0], data)


def test_queries_go_to_no_more_slices_than_their_group_fills(spark, monkeypatch):
    """Two clusters in opposite directions: neither's queries need the other."""
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 10)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 50)
    rng = random.Random(2)
    data = [(i, [(1 if i % 2 else -1) * float(900 + rng.randint(0, 9)), float(rng.randint(0, 9))]) for i in range(400)]
    frame = spark.createDataFrame(data, "id bigint, vector array<double>")
    written = {}
    monkeypatch.setattr(nearest, "saved", lambda df, job, save=nearest.saved: written.setdefault(job, save(df, job)))
    got = top_inner_products(frame.where("id % 20 < 2"), frame)
    assert sorted(map(tuple, got.collect())) == brute_force([r for r in data if r[0] % 20 < 2], data)
    slices = [r["slices"] for r in written["slices"].collect()]
    assert len(slices) >= 4 and min(slices) < 400 / 50


def test_odd_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan")]), (5, [float("inf"), 0.0]), (50, []), (51, [1.0, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 1, 128 * 256), (0, 2, 51, 128 * 256 - 256), (0, 3, 50, 0), (50, 1, 0, 0), (50, 2, 1, 0), (50, 3, 51, 0)]
    repeated = spark.createDataFrame([(i, [float(x)]) for i, x in [(1, 9), (1, 3), (1, 3), (2, 5), (2, 5), (3, 4), (None, 9)]], "id bigint, vector array<double>")
    got = top_inner_products(repeated, repeated.withColumn("part", F.lit("x")), 1).orderBy("query_id")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 2, 15), (2, 1, 3, 20), (3, 1, 2, 20)]
    empty = spark.createDataFrame([], "id bigint, vector array<double>")
    assert top_inner_products(empty, empty).isEmpty()
