"""Quality rules on repetition: how much of a text lies in repeated passages.

Rolling hashes of several n-gram lengths find word sequences that occur more
than once in a text. A text fails when the share of its characters inside
them, or inside repeated lines, is too high. Symbols are counted, but decide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.llm.storage import documents
from reelpulse.llm.text_blocks import keyed, mix, prefix_hashes, slice_hashes, spans, text_blocks, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The largest share of characters inside repeated n-grams, by n-gram length. A
#: short text that says one line twice stays below it.
MAX_GRAM_SHARE = {5: 0.35, 7: 0.30, 10: 0.30}
MAX_LINE_SHARE = 0.30
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = before[order[1:][same]] = True
    return again, before


def _covered(sums: np.ndarray, edges: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that their text repeats."""
    hashes, text, first = window_hashes(sums, edges, size)
    start = first[_repeated(keyed(text, hashes))[0]]
    depth = np.bincount(start, minlength=n_words + 1) - np.bincount(start + size, minlength=n_words + 1)
    return np.cumsum(depth)[:n_words] > 0


def measures(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and shares of every text of a block."""
    n = len(bounds) - 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # the first bytes of characters
    words, starts, ends, edges = word_hashes(data, bounds)
    owner = np.repeat(np.arange(n), np.diff(edges))
    total = lambda which, weights: np.bincount(which, weights, n).astype(np.int64)
    length = chars[ends] - chars[starts]
    word_chars = total(owner, length)
    sums = prefix_hashes(words)

    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    line_start, line_end, line_edges = spans(data != 0x0A, bounds)
    line_text = np.repeat(np.arange(n), np.diff(line_edges))
    line_words = np.searchsorted(starts, np.stack([line_start, line_end]))
    worded = line_words[1] > line_words[0]
    line_start, line_end, line_text = line_start[worded], line_end[worded], line_text[worded]
    line_chars = np.concatenate([[0], np.cumsum(length)])
    line_chars = (line_chars[line_words[1]] - line_chars[line_words[0]])[worded]
    hashes = mix(slice_hashes(prefix_hashes(data), line_start, line_end) + (line_end - line_start).astype(np.uint64))
    repeated = _repeated(keyed(line_text, hashes))[1]

    of_text = np.maximum(word_chars, 1)
    out = {
        "n_words": np.diff(edges), "word_chars": word_chars, "n_symbols": np.diff(symbols[bounds]),
        "n_dup_lines": total(line_text, repeated), "n_repeat_words": total(owner, _covered(sums, edges, 3, len(words))),
        "line_share": total(line_text, line_chars * repeated) / of_text,
    }
    for size in MAX_GRAM_SHARE:
        out[f"share_{size}"] = total(owner, length * _covered(sums, edges, size, len(words))) / of_text
    return out


def repetition(docs: DataFrame) -> DataFrame:
    """Measure the repetition in every whole text and judge it.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns a
    row per document: counts of words, characters in words, symbols, repeated
    lines and words in repeated 3-word windows; the shares of characters in
    repeated lines and in repeated sequences of 5, 7 and 10 words; ``passes``,
    true if no share is too high. Null and empty texts have zeros and pass, as
    nothing repeats. Repeated rows are measured each.
    """
    shares = ["line_share", *[f"share_{n}" for n in MAX_GRAM_SHARE]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                found = measures(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), *[pa.array(found[c]) for c in (*COUNTS, *shares)]],
                    ["doc_id", *COUNTS, *shares])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"{c} bigint" for c in COUNTS], *[f"{c} double" for c in shares]])
    passes = F.col("line_share") <= MAX_LINE_SHARE
    for size, most in MAX_GRAM_SHARE.items():
        passes &= F.col(f"share_{size}") <= most
    return docs.select("doc_id", "text").mapInArrow(measure, schema).withColumn("passes", passes)


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return (
        repetition(documents(spark, tables))
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("passes")).drop("passes")
    )
