"""Score text quality with random-indexing word vectors and a small network.

Every token has a sparse random index vector. A token's word vector is the sum
of its neighbours' index vectors over the whole corpus, so tokens used alike
get like vectors. A document's vector pools those of its tokens; a two-layer
network scores it, and a temperature fitted on rows it wasn't trained on makes
the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelpulse.llm.language_id import held_out
from reelpulse.llm.storage import documents, sampled
from reelpulse.llm.text_blocks import IS_SPACE, mix, prefix_hashes, slice_hashes, spans, text_blocks
from reelpulse.tables import load_table

#: Tokens share this many word vectors by hash, so that the table's size is fixed.
SLOTS = 1 << 13
DIMENSIONS = 32
NEIGHBOURS = (1, 2)
MAX_TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 30, 128, 0.005

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_slots = np.arange(SLOTS, dtype=np.uint64)
#: Each slot's index vector has two entries of 1 or -1.
INDEX_AT = np.stack([(mix(_slots * np.uint64(2) + np.uint64(k)) % np.uint64(DIMENSIONS)).astype(np.int64) for k in (0, 1)])
INDEX_SIGN = np.stack([1.0 - 2.0 * (mix(_slots * np.uint64(2) + np.uint64(k)) >> np.uint64(63)).astype(float) for k in (0, 1)])


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all tokens and each text's range of tokens. Tokens are runs
    of letters and digits, and runs of other bytes that aren't white space."""
    words = spans(_WORD_BYTE[data], bounds)
    marks = spans(~_WORD_BYTE[data] & ~IS_SPACE[data], bounds)
    starts, ends = np.concatenate([words[0], marks[0]]), np.concatenate([words[1], marks[1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    hashes = mix(slice_hashes(prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64))
    return (hashes % np.uint64(SLOTS)).astype(np.int64), np.searchsorted(starts, bounds)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the neighbours' index vectors of every token of all documents.

    Each task sends one table of fixed size; executors add them up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * DIMENSIONS)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                slots, edges = tokens(data, bounds)
                text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                for distance in NEIGHBOURS:
                    near = text[distance:] == text[:-distance]
                    a, b = slots[distance:][near], slots[:-distance][near]
                    for own, other in ((a, b), (b, a)):
                        for at, sign in zip(INDEX_AT, INDEX_SIGN):
                            table += np.bincount(own * DIMENSIONS + at[other], sign[other], len(table))
        parts = table.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(64)), pa.array(list(parts))], ["part", "sums"])

    columns = SLOTS * DIMENSIONS // 64

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(b.column("sums").flatten().to_numpy().reshape(-1, columns).sum(0) for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total])], ["part", "sums"])

    sums = docs.select("text").mapInArrow(count, "part bigint, sums array<double>").groupBy("part").applyInArrow(add, "part bigint, sums array<double>")
    table = np.zeros((64, columns))
    for row in sums.collect():
        table[row["part"]] = row["sums"]
    table = table.reshape(SLOTS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word vectors of each text: their mean, their mean square, their mean
    product with the next token's (high where tokens repeat); and its length."""
    slots, edges = tokens(data, bounds)
    sizes = np.diff(edges)
    out = np.zeros((len(sizes), 3 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        own = vectors[slots]
        following = own * np.roll(own, -1, 0)
        following[edges[1:][full] - 1] = 0  # the next token is another text's
        for k, values in enumerate((own, own * own, following)):
            out[full, k * DIMENSIONS:(k + 1) * DIMENSIONS] = np.add.reduceat(values, edges[full]) / sizes[full][:, None]
    out[:, -1] = np.log1p(sizes) / 10
    return out


class QualityModel(NamedTuple):
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _logits(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, (hidden @ layers[2] + layers[3])[:, 0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_layers(x: np.ndarray, y: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """Fit the network by Adam; both labels weigh the same."""
    random = np.random.default_rng(seed)
    layers = [random.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
              random.standard_normal((HIDDEN, 1)) / np.sqrt(HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in layers]
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(x))
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            hidden, logits = _logits(x[rows], layers)
            error = ((_sigmoid(logits) - y[rows]) * weight[rows] / len(rows))[:, None]
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for p, g, (m, v) in zip(layers, [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error, error.sum(0)], moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels of unseen rows are likeliest."""
    choices = np.geomspace(0.1, 20, 200)
    loss = [np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def learn(docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Build the word vectors from all of ``docs``, and train on about
    ``max_rows`` labelled rows, picked by a hash of their id among those where
    ``training`` holds. None if the labels don't show both classes."""
    labels = labels.where(training).where("doc_id is not null and quality in (0, 1)")
    picked = labels.where(sampled(min(1.0, max_rows / max(labels.count(), 1)), "doc_id")).select("doc_id", "quality")
    # the parameter bounds the picked rows: a few hundred KB
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(0)):
                x = pooled(vectors, data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(x)), pa.array([row.tobytes() for row in x])], ["y", "x"])

    found = rows.select("text", "quality").mapInArrow(pool, "y int, x binary").orderBy("x", "y").collect()
    y = np.array([r["y"] for r in found], float)
    if len(set(y)) < 2:
        return None
    x = np.frombuffer(b"".join(r["x"] for r in found), np.float32).reshape(len(y), -1).astype(float)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - centre) / scale
    aside = np.arange(len(y)) % 5 == 0
    layers = fit_layers(x[~aside], y[~aside])
    return QualityModel(vectors, centre, scale, layers, fit_temperature(_logits(x[aside], layers)[1], y[aside]))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole text.

    ``docs`` has ``doc_id`` and ``text``; only the text is looked at. Returns a
    row per document: ``doc_id`` and ``score``, the probability that the text
    is good. A null text is scored as an empty one, and an empty one by its
    length alone; without a model all scores are 0.5. Repeated rows are scored
    each.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                x = (pooled(model.vectors, data, bounds) - model.centre) / model.scale
                found = _sigmoid(_logits(x, model.layers)[1] / model.temperature)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, score double")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document; a third is held out."""
    docs = documents(spark, tables)
    out = F.coalesce(held_out(3, 1), F.lit(False))
    model = learn(docs, load_table(spark, tables, "labels"), ~out)
    return score(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
