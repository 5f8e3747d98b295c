"""Token ids of a corpus in flat binary files that readers map into memory.

Documents are dealt to shards by ranges of their ids, and each task writes one
shard while it encodes:

* ``NAME.tokens``: the ids of all its documents, one after the other, as
  little-endian unsigned integers of 16 bits if the vocabulary allows, else 32;
* ``NAME.offsets``: 64-bit unsigned integers, the place in that file where each
  document begins, and at last its end;
* ``NAME.documents``: an Arrow file with the documents' ids.

The Parquet table ``index`` has a row per shard. Prefix sums over the shards'
totals give the number of tokens before each, and so every document's place in
the corpus. A shard's name holds the number of the task attempt, and only the
attempts that succeeded are in the index, so lost executors do no harm.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelpulse.llm.slices import byte_set, equal_slices, gathered, hashed
from reelpulse.llm.storage import documents
from reelpulse.llm.text_blocks import text_blocks
from reelpulse.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Distinct pieces of text whose ids a worker remembers, and their bytes; beyond it, it starts anew.
MAX_PIECES, MAX_PIECE_BYTES = 1_000_000, 64 << 20
#: Text encoded at once, and tokens read at once.
BLOCK_BYTES, READ_TOKENS = 1 << 20, 1 << 21

_LETTER = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")))
#: Bytes that surely begin a character other than white space.
_VISIBLE = byte_set((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))


def _cutting_marks(settings: dict) -> bytes:
    """The marks before which a tokenizer's words always end.

    A byte-level vocabulary begins a new word at a space before a visible
    character and at a mark after a letter. For other kinds there are none.
    """
    step, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
    plain = step.get("type") == "ByteLevel" and step.get("use_regex", True) and not step["add_prefix_space"]
    if settings["normalizer"] or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return b""
    marks = "".join(mark for mark in " ,.;:!?" if not any(mark in t["content"] for t in added))
    return marks.encode() if " " in marks else b""


class Encoder:
    """Turns blocks of texts into token ids. Texts are cut where a word of the
    vocabulary must end, and each distinct piece is encoded once."""

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        marks = _cutting_marks(json.loads(self.tokenizer.to_str()))
        self.marks = np.isin(np.arange(256), list(marks.replace(b" ", b"")))
        self.cuts = bool(marks)
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    @property
    def width(self) -> str:
        """The smallest unsigned integer type that holds every id."""
        return "<u2" if max(self.tokenizer.get_vocab_size(), self.end_id + 1) <= 1 << 16 else "<u4"

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(data), bool)
        if self.cuts:
            begins[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
            begins[1:] |= self.marks[data[1:]] & _LETTER[data[:-1]]
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(begins)

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > MAX_PIECES or self.known_bytes > MAX_PIECE_BYTES:
            self.known, self.known_bytes, new = {}, 0, list(dict.fromkeys(pieces))
        texts = [piece.decode("utf-8", "replace") for piece in new]
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
            self.known_bytes += len(piece)
        return [self.known[piece] for piece in pieces]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and their bounds."""
        starts = self._pieces(data, bounds)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        _, first, which = np.unique(hashed(data, starts, ends), return_index=True, return_inverse=True)
        like, sizes = first[which], ends - starts
        if not ((sizes == sizes[like]) & equal_slices(data, starts, data, starts[like], sizes)).all():
            first = which = np.arange(len(starts))  # two pieces have one hash
        whole = data.tobytes()
        ids = self._ids([whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places, counts = (np.cumsum(counts) - counts)[which], counts[which]
        tokens = np.frombuffer(b"".join(ids), "<u4")[gathered(places, counts)]
        edges = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
        return np.insert(tokens, edges[1:], self.end_id), edges + np.arange(len(bounds))


@lru_cache(1)  # a worker process keeps what it has learned for its next tasks
def _encoder(path: str, end_id: int) -> Encoder:
    return Encoder(path, end_id)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path on it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _opened(store: fs.FileSystem, path: str):
    """A file to read from any place: mapped into memory where it is local."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Write the token ids of all documents, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id``, of any type that sorts, and ``text``; other columns
    are not read. ``folder`` is new, and all executors must reach it. Every
    document ends with ``end_id``, so a null or empty text is that id alone.
    Rows without ``doc_id`` come first; rows that share one lie side by side,
    each as a document. An empty table gives an index without shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), _encoder(tokenizer, end_id)
        name, rows, tokens = f"{task.partitionId():06d}-{task.taskAttemptId()}", 0, 0
        store, path = _store(folder)
        batch = next(batches, None)
        if batch is None:
            return
        ids, offsets, keys = (store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("tokens", "offsets", "documents"))
        with ids, offsets, keys, pa.ipc.new_file(keys, pa.schema([("doc_id", batch.schema.field(0).type)])) as table:
            offsets.write(np.zeros(1, "<u8").tobytes())
            while batch is not None:
                table.write_batch(pa.record_batch([batch.column(0)], names=["doc_id"]))
                for _, data, bounds in text_blocks(batch.column(1), BLOCK_BYTES):
                    found, edges = encoder.encode(data, bounds)
                    ids.write(found.astype(encoder.width).tobytes())
                    offsets.write((edges[1:] + tokens).astype("<u8").tobytes())
                    tokens += len(found)
                rows += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict(
            {"shard": [task.partitionId()], "name": [name], "width": [encoder.width], "documents": [rows], "tokens": [tokens]})

    spark = docs.sparkSession
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, "shard bigint, name string, width string, documents bigint, tokens bigint").write.parquet(f"{folder}/shards")
    # a row for each task
    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/shards")
    shards.select(
        (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("shard")) - 1).cast("long").alias("shard"), "name", "width", "documents", "tokens",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token")).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """The documents of a folder that ``write_tokens`` wrote: ``doc_id``,
    ``start`` (the tokens of all documents before it) and ``ids`` (binary,
    little-endian unsigned 32-bit). A task reads a shard, a few MB at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, keys = (_opened(store, f"{path}/{shard['name']}.{kind}") for kind in ("tokens", "offsets", "documents"))
            places = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
            documents, size = pa.ipc.open_file(keys).read_all().column(0).combine_chunks(), int(shard["width"][-1])
            i = 0
            while i < len(documents):
                j = max(i + 1, int(np.searchsorted(places, places[i] + READ_TOKENS, "right")) - 1)
                ids.seek(int(places[i]) * size)
                tokens = np.frombuffer(ids.read_buffer(int(places[j] - places[i]) * size), shard["width"]).astype("<u4")
                bounds = ((places[i:j + 1] - places[i]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [documents.slice(i, j - i), pa.array(places[i:j] + shard["first_token"]),
                     pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])],
                    ["doc_id", "start", "ids"])
                i = j

    index = spark.read.parquet(f"{folder}/index")
    shards = max(1, index.count())
    # each shard in a task of its own
    each = spark.range(0, shards, 1, shards).join(F.broadcast(index), F.col("id") == F.col("shard")).drop("id", "shard")
    return each.mapInArrow(read, f"doc_id {id_type}, start bigint, ids binary")


def write_and_read_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, and list what they hold.

    ``tokenizer`` is the vocabulary's path; without it, the file is looked up
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs, folder = documents(spark, tables), work_dir(spark, "token-files")
    write_tokens(docs, path, folder)
    return read_tokens(spark, folder, docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
