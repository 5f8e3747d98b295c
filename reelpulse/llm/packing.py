"""Pack documents into token sequences of one length: concatenate and cut.

The first pass writes every document's token ids with its place among the
tokens of its partition. Prefix sums over the partitions' totals turn that
into a place among all tokens. Sequence ``s`` is the window of tokens from
``s * length`` on; a document that crosses a boundary gives a piece to each
side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelpulse.llm.storage import documents, saved

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
#: Words whose ids a worker remembers; beyond it, it starts anew.
MAX_REMEMBERED = 1_000_000


def _parts(word: str) -> tuple[str, ...]:
    """A word, without a last punctuation mark: letters and marks are never in one token."""
    return (word[:-1], word[-1]) if word[-1:] in (".", ",", ";", ":", "!", "?") and word[:-1].isalpha() else (word,)


def word_ids(tokenizer, words: list[str], at_once: int = 200) -> dict[str, bytes]:
    """The ids of each word. Many are encoded as one text, which is faster,
    with zeros between them: a zero is always a token by itself."""
    apart = lambda word: "0" in word
    texts = [[word] for word in filter(apart, words)]
    joined = list(filterfalse(apart, words))
    texts += [joined[i:i + at_once] for i in range(0, len(joined), at_once)]
    zero, = tokenizer.encode("0", add_special_tokens=False).ids
    found = {}
    for own, encoded in zip(texts, tokenizer.encode_batch_fast([" 0 ".join(own) for own in texts], add_special_tokens=False)):
        ids = np.array(encoded.ids, "<u4")
        cuts = (np.flatnonzero(ids == zero) * 4).tolist() if len(own) > 1 else []
        data = ids.tobytes()
        found.update(zip(own, [data[i:j] for i, j in zip([0, *[cut + 4 for cut in cuts]], [*cuts, len(data)])]))
    return found


@lru_cache(1)  # a worker process keeps what it has learned for its next tasks
def encoder(path: str, end_id: int = END_ID):
    """A function from texts to their ids, each text's as little-endian
    unsigned 32-bit integers followed by ``end_id``.

    The vocabulary drops white space before it looks for tokens, so words
    between ASCII white space are encoded once each and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}
    end = np.array([end_id], "<u4").tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = [word for word in set().union(*words) if word not in known]
        if len(known) + len(new) > MAX_REMEMBERED:
            known.clear()
            new = list(set().union(*words))
        parts = [_parts(word) for word in new]
        unknown = [part for part in set().union(*parts) if part not in known]
        known.update(word_ids(tokenizer, unknown))
        for word, own in zip(new, parts):
            known[word] = b"".join([known[part] for part in own])
        return [b"".join([known[word] for word in own]) + end for own in words]

    return encode


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, and its place among its partition's tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, partition, start = encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = encode_texts(part.column(1).to_pylist())
                ends = start + np.cumsum([len(x) // 4 for x in ids])
                places = np.concatenate([[start], ends[:-1]])
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), partition, np.int64)), pa.array(places.astype(np.int64))],
                    ["doc_id", "ids", "partition", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, partition bigint, place bigint")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns a
    row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Every document ends
    with ``end_id``, so a null or empty text is that id alone. Repeated rows
    are packed each; a document may span any number of sequences; only the
    last sequence is shorter than ``length``. An empty table has no pieces.
    """
    ids = saved(tokenized(docs, tokenizer, end_id), "token-ids")
    size = F.expr("octet_length(ids) div 4")
    # a row for each task of the first pass
    before = Window.partitionBy(F.lit(0)).orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = ids.groupBy("partition").agg(F.max(F.col("place") + size).alias("total")).select(
        "partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("tokens_before"))
    first, last = f"greatest(s * {length} - at, 0L)", f"least((s + 1) * {length} - at, doc_tokens)"
    pieces = F.expr(f"""transform(sequence(at div {length}, (at + doc_tokens - 1) div {length}), s -> named_struct(
        'start', {first}, 'length', {last} - {first},
        'ids', substring(ids, cast({first} * 4 + 1 as int), cast(({last} - {first}) * 4 as int)),
        'sequence_id', s, 'offset', at + {first} - s * {length}))""")
    return (
        ids.join(F.broadcast(starts), "partition")
        .select("doc_id", "ids", size.alias("doc_tokens"), (F.col("tokens_before") + F.col("place")).alias("at"))
        .select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
    )


def pack_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each part of every document lies in sequences of 4,096 tokens.

    ``tokenizer`` is the vocabulary's path; without it, the file is looked up
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(documents(spark, tables), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
