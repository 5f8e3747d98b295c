"""Identify languages with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows, each
filter keeps its largest response, and a softmax layer turns those into
probabilities. A text's probabilities are the mean over all its windows. The
network is trained in numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelpulse.llm.storage import documents, sampled
from reelpulse.llm.text_blocks import text_blocks

WINDOW = 128
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 10  # of each width
#: About this many texts of each language are learned from.
MAX_TRAINING_TEXTS = 1500
EPOCHS, BATCH, RATE = 12, 64, 0.01
UNDETERMINED = "und"


class ByteNetwork(NamedTuple):
    """``bytes``: an embedding row per byte and one for padding; ``filters``:
    the embedded bytes of a position and the following ones to each filter."""
    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


PADDING = 256


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text into windows of WINDOW bytes, the last one padded.
    Returns the windows and the text of each."""
    sizes = np.diff(bounds)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][text][:, None]
    padded = np.append(data.astype(np.int16), PADDING)
    return padded[np.where(inside, at, len(data))], text


def _responses(net: ByteNetwork, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedded bytes seen from each position, and the filters' responses."""
    n, width = len(windows), WIDTHS[-1]
    seen = net.bytes[np.pad(windows, ((0, 0), (0, width - 1)), constant_values=PADDING)]
    seen = np.lib.stride_tricks.sliding_window_view(seen.reshape(n, -1), width * EMBEDDING, axis=1)[:, ::EMBEDDING]
    seen = np.ascontiguousarray(seen).reshape(n * WINDOW, -1)
    return seen, (seen @ net.filters).reshape(n, WINDOW, -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def probabilities(net: ByteNetwork, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The languages' probabilities for each text of a block."""
    windows, text = windows_of(data, bounds)
    found = np.zeros((len(bounds) - 1, len(net.languages)))
    for i in range(0, len(windows), 256):
        _, responses = _responses(net, windows[i:i + 256])
        pooled = np.maximum(responses.max(1) + net.bias, 0)
        np.add.at(found, text[i:i + 256], _softmax(pooled @ net.out + net.out_bias))
    return found / found.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 5) -> ByteNetwork:
    """Fit a network by Adam on cross-entropy."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    count, width = FILTERS * len(WIDTHS), WIDTHS[-1]
    # a filter narrower than the widest sees zeros beyond its width
    mask = np.concatenate([np.repeat((np.arange(width) < w)[:, None], FILTERS, 1) for w in WIDTHS], 1).repeat(EMBEDDING, 0)
    params = [random.standard_normal((257, EMBEDDING)).astype(np.float32), draw(width * EMBEDDING, count) * mask,
              np.zeros(count, np.float32), draw(count, len(languages)), np.zeros(len(languages), np.float32)]
    params[0][PADDING] = 0
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            n, x = len(rows), windows[rows]
            net = ByteNetwork(languages, *params)
            seen, responses = _responses(net, x)
            best = responses.argmax(1)
            pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.out + net.out_bias)
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            back = (error @ net.out.T) * (pooled > 0)
            patches = seen[(np.arange(n)[:, None] * WINDOW + best).ravel()].reshape(n, count, -1)
            to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(n, count, width, EMBEDDING)
            at = best[:, :, None] + np.arange(width)
            codes = np.pad(x, ((0, 0), (0, width - 1)), constant_values=PADDING)[np.arange(n)[:, None, None], at]
            embedded = np.zeros_like(net.bytes)
            np.add.at(embedded, codes.ravel(), to_bytes.reshape(-1, EMBEDDING))
            embedded[PADDING] = 0
            gradients = [embedded, np.einsum("nfk,nf->kf", patches, back) * mask, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, *params)


def learn(docs: DataFrame, training: Column, per_language: int = MAX_TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on up to about ``per_language`` labelled texts of each language,
    picked by a hash of their id among the rows where ``training`` holds, and
    two random windows of each. None if there is nothing to learn from."""
    labelled = docs.where(training).where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    picked = F.lit(False)
    for language in languages:
        picked |= (F.col("lang") == language) & sampled(min(1.0, per_language / counts[language]), "doc_id")
    # the sample's size is bounded by the parameter, so the driver can hold it
    random = np.random.default_rng(3)
    windows, labels = [], []
    for row in labelled.where(picked).select("lang", F.expr("cast(text as binary)").alias("text")).orderBy(F.xxhash64("doc_id", "text")).toLocalIterator():
        data = np.frombuffer(row["text"], np.uint8)
        own, _ = windows_of(data, np.array([0, len(data)]))
        windows.append(own[random.choice(len(own), min(2, len(own)), replace=False)])
        labels += [languages.index(row["lang"])] * len(windows[-1])
    return train(np.concatenate(windows), np.array(labels), languages)


def identify(docs: DataFrame, net: ByteNetwork | None, with_text: bool = False) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id`` and ``text``; only the text is looked at. Returns a
    row per document: ``doc_id``, ``lang_pred`` (a learned language) and
    ``score``, its probability. A text that is null or has no letter is ``und``
    with score 0, as is every text without a network. Repeated rows are
    predicted each. ``with_text`` returns the texts too, which saves a join.
    """
    text = ["text"] if with_text else []
    if net is None:
        return docs.select("doc_id", *text, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                found = probabilities(net, data, bounds)
                own = [batch.column(i).slice(first, len(found)) for i in range(len(text) + 1)]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([net.languages[i] for i in found.argmax(1)]),
                     pa.array(found.max(1)), batch.column(2).slice(first, len(found))],
                    ["doc_id", *text, "lang_pred", "score", "lettered"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = docs.select("doc_id", "text", lettered).mapInArrow(
        predict, f"doc_id {kind}, {'text string, ' if with_text else ''}lang_pred string, score double, lettered boolean")
    return found.select(
        "doc_id", *text, F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a row is kept from training, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out."""
    docs = documents(spark, tables)
    out = F.coalesce(held_out(4, 2), F.lit(False))
    found = identify(docs, learn(docs, ~out))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
