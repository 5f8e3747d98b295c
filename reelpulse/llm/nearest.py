"""Exact search for the highest inner products by a Voronoi join.

Pivots cut the space into cells. Queries are grouped by cell, and so are the
data. From each cell's summary (its members' distances from the pivot) follows
a score that every query of a group is sure to reach, and an upper bound for
each vector; only vectors whose bound reaches that score are sent to the
group. Groups are solved in slices of bounded size, as many as the vectors
that a group received need, and its queries go to these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import broadcast

from reelpulse.llm.storage import sampled, saved, sent
from reelpulse.tables import load_table

#: The least number of pivots; more data have more, their number's cube root.
CELLS = 64
GROUP_QUERIES = 2_000
SLICE_ROWS = 20_000


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    out = np.zeros((len(column), width))
    for i, x in enumerate(column):
        out[i, :len(x)] = x
    return out


def _placed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its nearest pivot, its distance from it and its norm."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for i in range(0, len(x), 1000):
                part = x.iloc[i:i + 1000]
                m = _matrix(part["vector"], pivots.shape[1])
                squares = (m**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * m @ pivots.T
                yield part.assign(cell=squares.argmin(1), away=np.sqrt(np.maximum(squares.min(1), 0)), norm=np.linalg.norm(m, axis=1))

    return vectors.mapInPandas(place, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in vectors.schema)}, cell int, away double, norm double")


def _sure_scores(groups: dict[int, tuple[float, float, int]], cells: list, pivots: np.ndarray, k: int) -> dict[int, float]:
    """A score that each query of a group reaches with at least k vectors.

    For a query q within ``u`` of pivot a, and a vector x within ``r`` of
    pivot p, ``q.x >= a.p - u |p| - |q| r``.
    """
    at = pivots[np.repeat([row["cell"] for row in cells], [len(row["nearest"]) for row in cells])]
    size, near = np.linalg.norm(at, axis=1), np.concatenate([row["nearest"] for row in cells])
    sure = {}
    for cell, (away, norm, _) in groups.items():
        bounds = at @ pivots[cell] - away * size - norm * near
        # one more, as a query is no answer to itself
        sure[cell] = np.partition(bounds, -k - 1)[-k - 1] if len(bounds) > k else -np.inf
    return sure


def _one_of_each_id(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors, one for each id, and their number."""
    vectors = vectors.where("id is not null").select("id", "vector")
    ids, most = vectors.groupBy("id").count().agg(F.count("*"), F.max("count")).first()
    return vectors.groupBy("id").agg(F.min("vector").alias("vector")) if ids and most > 1 else vectors, ids


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """Find each query's ``k`` vectors of the highest inner product.

    Both have ``id`` and ``vector`` (an array of whole-numbered doubles, not
    null). Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``. A
    vector with the query's own id is no answer; equal scores go by the smaller
    id; fewer rows are returned if there are fewer vectors. Vectors of unequal
    length are compared as if the shorter one ended in zeros. Where an id
    repeats, its least vector counts; rows without an id take no part. Empty
    tables give an empty result.
    """
    schema = "query_id bigint, id bigint, score bigint"
    width = data.agg(F.max(F.size("vector"))).union(queries.agg(F.max(F.size("vector")))).agg(F.max("max(size(vector))")).first()[0]
    queries, _ = _one_of_each_id(queries)
    data, total = _one_of_each_id(data)
    if not width or not total or queries.isEmpty():
        return data.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    # vectors picked by hash; 10,000 of them for a million million
    n_cells = max(CELLS, round(total ** (1 / 3)))
    chosen = data.where(sampled(min(1.0, 2 * n_cells / total), "id")).orderBy(F.xxhash64("id")).limit(n_cells).toPandas()
    pivots = _matrix(chosen["vector"], width) if len(chosen) else np.zeros((1, width))

    placed, asked = saved(_placed(data, pivots), "vectors"), saved(_placed(queries, pivots), "queries")
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    cells = placed.select("cell", "away", nearest.alias("n")).where(f"n <= {k + 1}").groupBy("cell").agg(F.collect_list("away").alias("nearest")).collect()
    groups = {r["cell"]: (r["away"], r["norm"], r["n"]) for r in asked.groupBy("cell").agg(
        F.max("away").alias("away"), F.max("norm").alias("norm"), F.count("*").alias("n")).collect()}
    sure = _sure_scores(groups, cells, pivots, k)

    # a group's first number, and how many groups its queries fill; small cells share a group
    numbers, filled = {}, 0
    for cell, (_, _, n) in sorted(groups.items()):
        numbers[cell] = (filled // GROUP_QUERIES, -(-n // GROUP_QUERIES))
        filled += n

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy of a vector for each group that may need it."""
        for x in batches:
            m, norm = _matrix(x["vector"], width), x["norm"].to_numpy()
            wanted = np.zeros((len(x), filled // GROUP_QUERIES + 1), bool)
            for cell, (first, count) in numbers.items():
                bound = m @ pivots[cell] + groups[cell][0] * norm
                wanted[:, first:first + count] |= (bound >= sure[cell] - 1e-6)[:, None]
            for group in np.flatnonzero(wanted.any(0)):
                yield x.loc[wanted[:, group], ["id", "vector"]].assign(part=int(group))

    found = saved(placed.mapInPandas(send, "id bigint, vector array<double>, part int"), "sent-vectors")
    slices = saved(found.groupBy("part").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices")), "slices")
    number = broadcast(data.sparkSession.createDataFrame(  # a row for each cell
        [(cell, *own) for cell, own in numbers.items()], "cell int, first int, count int"))
    asked = (
        asked.join(number, "cell").select("id", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), "count")).cast("int").alias("part"))
        .join(sent(slices), "part").select("id", "vector", "part", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"))
    )
    found = found.join(sent(slices), "part").select("id", "vector", "part", F.pmod(F.xxhash64("id"), "slices").alias("slice"))

    def solve(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        others = others.sort_values("id")
        ids, vectors = others["id"].to_numpy(), _matrix(others["vector"], width).T
        out = []
        for i in range(0, len(own), 256):
            part = own["id"].to_numpy()[i:i + 256]
            scores = _matrix(own["vector"].iloc[i:i + 256], width) @ vectors
            scores[part[:, None] == ids] = -np.inf
            n = min(k, len(ids))
            bar = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
            rows, at = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
            best = pd.DataFrame({"query_id": part[rows], "id": ids[at], "score": scores[rows, at].astype(np.int64)})
            out.append(best.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(out)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.groupBy("part", "slice").cogroup(found.groupBy("part", "slice")).applyInPandas(solve, schema)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by
    the inner product of components in 256ths, rounded down."""
    rows = load_table(spark, tables, "embeddings").where(
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    data = rows.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> cast(floor(256 * double(x)) as double))").alias("vector"))
    return top_inner_products(data.where("id % 50 = 0"), data).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
