"""Remove passages of 200 bytes and more that occur elsewhere in the corpus.

Sorting every suffix of a corpus would move each byte many times over, so equal
passages are brought together first. Every 200-byte window is assigned to its
*anchor*, the 40-byte string in it of the least hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, which makes a *part* of a
text: a run of windows with one anchor. Only anchors that occur twice go on.
Parts equal in full are repeated as they are; a cryptographic digest of their
bytes tells, so that no collision removes a unique passage. Of the others, one of
each kind is sent with its bytes to where its anchor's parts meet, and a suffix
sort puts equal windows side by side: prefix hashes and a binary search find how
far two suffixes agree, a merge sort uses that as its comparison, and the bytes
of windows found equal are compared in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import broadcast

from reelpulse.llm.storage import documents, saved
from reelpulse.llm.text_blocks import mix, prefix_hashes, slice_hashes, text_blocks

WINDOW = 200
ANCHOR = 40
#: Parts sorted in one go.
SORTED_PARTS = 10_000
#: An anchor with more kinds of parts has them spread out window by window.
MAX_KINDS = 2_000
#: Rows with one key that a task joins before the key is split.
KEY_ROWS = 20_000
#: The columns of a digest of a whole part, and of one window.
WHOLE, ALONE = ["whole", "whole2"], ["window", "window2"]
_PLACE = np.uint64((1 << 28) - 1)


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leads: np.ndarray) -> list[np.ndarray]:
    """A 128-bit digest of each slice and its ``lead``, a number that goes with it, as two integers."""
    view = memoryview(np.ascontiguousarray(data))
    found = [blake2b(view[a:b], digest_size=16, salt=lead.to_bytes(8, "little")).digest()
             for a, b, lead in zip(starts.tolist(), ends.tolist(), leads.tolist())]
    return list(np.frombuffer(b"".join(found), "<i8").reshape(-1, 2).T)


def parts_of(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The parts of a block's texts: text, first window, number of windows,
    the anchor's distance from the first window, anchor hash, digest of all (two)."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return [np.zeros(0, np.int64)] * 7
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = mix(slice_hashes(sums, at, at + ANCHOR))
    least, width, span = (hashes & ~_PLACE) | at.astype(np.uint64), 1, WINDOW - ANCHOR + 1
    while width < span:  # the least of ever wider ranges; of equal ones the first
        more = min(width, span - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    inside = np.arange(n) + WINDOW <= np.repeat(bounds[1:], np.diff(bounds))[:n]
    anchor = np.where(inside, (least & _PLACE).astype(np.int64), -1)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, n))
    real = anchor[first] >= 0
    first, count, anchor = first[real], count[real], anchor[first][real]
    whole = digests(data, first, first + count - 1 + WINDOW, anchor - first)
    text = np.searchsorted(bounds, first, "right") - 1
    return [text, first - bounds[text], count, anchor - first, hashes[anchor].view(np.int64), *whole]


def agreement(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of their first WINDOW bytes the suffixes at a and b share."""
    shared = np.zeros(len(a), np.int64)
    for step in (128, 64, 32, 16, 8, 4, 2, 1):
        longer = np.minimum(shared + step, WINDOW)
        equal = slice_hashes(sums, a, a + longer) == slice_hashes(sums, b, b + longer)
        shared = np.where(equal, longer, shared)
    return shared


def suffix_order(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first WINDOW bytes within each
    segment of equal, consecutive numbers: a merge sort of all segments at once."""
    n = len(starts)
    heads = np.flatnonzero(np.concatenate([[True], segments[1:] != segments[:-1]]))
    sizes = np.diff(np.append(heads, n))
    head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    local, order, width = np.arange(n) - head, np.arange(n), 1
    while width < sizes.max():
        run = local // width
        low = head + np.minimum((run ^ 1) * width, size)
        high = np.minimum(low + width, head + size)
        at, begin, right = starts[order], low.copy(), run % 2 == 1
        rows = np.flatnonzero(low < high)
        while len(rows):  # how many of the neighbouring run go before each suffix
            middle = (low[rows] + high[rows]) // 2
            a, b = at[middle], at[rows]
            shared = agreement(sums, a, b)
            inner = np.minimum(shared, WINDOW - 1)
            before = np.where(shared == WINDOW, right[rows], data[a + inner] < data[b + inner])
            low[rows], high[rows] = np.where(before, middle + 1, low[rows]), np.where(before, high[rows], middle)
            rows = rows[low[rows] < high[rows]]
        place = head + run // 2 * 2 * width + local % width + low - begin
        merged = np.empty(n, np.int64)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def repeated_windows(data: np.ndarray, starts: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Which windows equal another one of their segment."""
    found = np.zeros(len(starts), bool)
    if not len(starts):
        return found
    order = suffix_order(data, sums := prefix_hashes(data), starts, segments)
    a, b = order[:-1], order[1:]
    pairs = np.flatnonzero(segments[a] == segments[b])
    pairs = pairs[agreement(sums, starts[a[pairs]], starts[b[pairs]]) == WINDOW]
    a, b = a[pairs], b[pairs]
    same = np.ones(len(pairs), bool)
    words = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,), writeable=False)
    for i in range(0, WINDOW, 8):  # hashes may collide, bytes don't
        same &= words[starts[a] + i] == words[starts[b] + i]
    if not same.all():
        raise ArithmeticError("two different windows have one hash; choose another BASE")
    found[a] = found[b] = True
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for i, data, bounds in text_blocks(batch.column(1)):
            text, *rest = parts_of(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[i + text], *rest)], ["key", "start", "n", "lead", "anchor", *WHOLE])


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts with their bytes; single windows, known by digest, of an anchor with many kinds."""
    names = ["place", "key", "start", "n", "lead", "single", "bytes", *ALONE]
    for batch in batches:
        for i in range(batch.num_rows):
            key, data = batch.column(0)[i].as_py(), np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)
            own = batch.column(2)[i].values
            start, n, lead, anchor, single, few = (own.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "lead", "anchor", "single", "few"))
            columns = [anchor[few], start[few], n[few], lead[few], single[few]]
            slices = [data[a:a + c + WINDOW - 1].tobytes() for a, c in zip(start[few], n[few])]
            windows = [np.zeros(len(slices), np.int64)] * 2
            if not few.all():
                many = np.flatnonzero(~few)
                part = np.repeat(many, n[many])
                at = start[part] + np.arange(len(part)) - np.repeat(np.cumsum(n[many]) - n[many], n[many])
                one = np.ones(len(part), np.int64)
                columns = [np.concatenate(x) for x in zip(columns, [anchor[part], at, one, one, single[part]])]
                slices += [None] * len(part)
                windows = [np.concatenate(x) for x in zip(windows, digests(data, at, at + WINDOW, 0 * at))]
            place, *rest = columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(np.full(len(place), key)), *[pa.array(x) for x in rest], pa.array(slices, pa.binary()), *[pa.array(x) for x in windows]], names)


def _compare(table: pa.Table) -> pa.Table:
    """The repeated stretches of the single parts among those that met."""
    table = table.combine_chunks()
    place, key, start, n, lead, single = (table.column(c).to_numpy() for c in ("place", "key", "start", "n", "lead", "single"))
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    sizes = n + WINDOW - 1
    part = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
    # equal windows have their anchor at the same distance
    segment = np.unique(place, return_inverse=True)[1][part] * WINDOW + (lead[part] - window)
    order = np.argsort(segment, kind="stable")
    part, window, segment = part[order], window[order], segment[order]
    hit = repeated_windows(data, (np.cumsum(sizes) - sizes)[part] + window, segment) & single[part]
    order = np.lexsort((window[hit], part[hit]))
    part, window = part[hit][order], window[hit][order]
    first = np.concatenate([[True], (part[1:] != part[:-1]) | (window[1:] != window[:-1] + 1)])[:len(part)]
    last = np.append(first[1:], True)[:len(part)]
    begin, end = start[part[first]] + window[first], start[part[last]] + window[last] + WINDOW
    return pa.table({"key": key[part[first]], "start": begin, "end": end})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for j in range(0, batch.num_rows, 500):
            part = batch.slice(j, 500)
            removed, kept = [], []
            for text, spans in zip(part.column(1), part.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                if not spans.is_valid:
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                depth = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
                gone = np.concatenate([[0], depth[:-1] > 0, [0]])
                edges = np.flatnonzero(np.diff(gone))
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(data[depth[:-1] == 0].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(x.as_buffer()) if x.is_valid else 0 for x in part.column(1)], pa.int64()),
                 pa.array(removed, removed_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _joined(rows: DataFrame, counted: DataFrame, keys: list[str], key_rows: int = KEY_ROWS) -> DataFrame:
    """Join ``rows`` with ``counted``, which has one row for each of their keys
    and in ``c`` how often it occurs; others drop out. Rows of a frequent key
    are dealt to slices, so that no task gets them all.

    A key is frequent if it has over a thousandth of all rows, so at most 1,000
    keys are, and these few travel to every task.
    """
    least = max(key_rows, (counted.agg(F.sum("c")).first()[0] or 0) // 1000)
    frequent = broadcast(counted.where(F.col("c") > least).select(*keys, F.ceil(F.col("c") / key_rows).alias("slices")))
    number, last = F.coalesce("slices", F.lit(1)), F.coalesce("slices", F.lit(1)) - 1
    dealt = rows.join(frequent, keys, "left").withColumn("slice", F.pmod(F.xxhash64("key", "start"), number)).drop("slices")
    copies = counted.join(frequent, keys, "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("slices", "c")
    return dealt.join(copies, [*keys, "slice"]).drop("slice")


def remove_repeated(docs: DataFrame, max_kinds: int = MAX_KINDS, key_rows: int = KEY_ROWS) -> DataFrame:
    """Remove every byte covered by a 200-byte string that starts twice.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Texts are
    judged as UTF-8 bytes, as they came in; a string may repeat in another
    document or in its own, and all of its places are removed. Returns a row
    per document: ``doc_id``, ``n_bytes``, ``removed`` (``start`` and ``end`` of
    the maximal removed runs) and ``kept``, the other bytes. Null texts are
    empty; texts under 200 bytes stay; of repeated rows, all copies go. An
    empty table gives an empty result.
    """
    # equal rows share a key, and what is removed from one is from the other
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))
    parts = texts.select("key", "text").mapInArrow(_cut, "key bigint, start bigint, n bigint, lead bigint, anchor bigint, whole bigint, whole2 bigint")
    differ = (F.min("whole") != F.max("whole")) | (F.min("whole2") != F.max("whole2"))
    twice = parts.groupBy("anchor").agg(F.count("*").alias("c"), differ.alias("mixed")).where("c > 1")
    shared = saved(_joined(parts, saved(twice, "shared-anchors"), ["anchor"], key_rows), "shared-parts")
    kinds = saved(
        shared.where("mixed").groupBy("anchor", *WHOLE).agg(F.count("*").alias("c"), F.min(F.struct("key", "start", "n", "lead")).alias("one")), "part-kinds")
    again = shared.where("not mixed").select("key", "start", "n").union(
        _joined(shared.where("mixed"), kinds.where("c > 1").select("anchor", *WHOLE, "c"), ["anchor", *WHOLE], key_rows).select("key", "start", "n"))

    many = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    wanted = kinds.join(many, "anchor").select("one.key", F.struct("one.start", "one.n", "one.lead", "anchor", (F.col("c") == 1).alias("single"), (F.col("kinds") <= max_kinds).alias("few")).alias("part"))
    wanted = wanted.groupBy("key").agg(F.collect_list("part").alias("parts"))
    sent = saved(texts.join(wanted, "key").select("key", "text", "parts").mapInArrow(
        _send, "place bigint, key bigint, start bigint, n bigint, lead bigint, single boolean, bytes binary, window bigint, window2 bigint"), "sent-parts")
    small = sent.where("bytes is not null")
    rounds = max(1, -(-small.count() // SORTED_PARTS))
    sorted_out = small.groupBy(F.pmod("place", F.lit(rounds)).alias("_")).applyInArrow(_compare, "key bigint, start bigint, end bigint")
    spread = sent.where("bytes is null")
    spread = _joined(spread.where("single"), spread.groupBy(*ALONE).agg(F.count("*").alias("c")).where("c > 1"), ALONE, key_rows)

    end = (F.col("start") + F.col("n") - 1 + WINDOW).alias("end")
    spans = again.select("key", "start", end).union(sorted_out).union(spread.select("key", "start", end))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is repeated, and a digest of what is left."""
    return remove_repeated(documents(spark, tables)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
