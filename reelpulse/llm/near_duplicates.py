"""Near-duplicate documents by SetSketch registers.

A sketch keeps, for each of its registers, the smallest of the exponential
variables that a hash gives to a set's members, truncated to exponentially
spaced steps. Registers of two sets are equal about as often as the sets'
similarity, so documents that agree on a whole band of registers are
candidates. A likelihood over all registers then drops the unlike ones, and
the rest is confirmed on the full sets.

In a band's bucket, members are first compared with one common member (a hub),
not with each other, which links most copies. Where a bucket's other members
still belong to several components, they are compared in blocks, by their
registers and then in full, so that no link between documents of one bucket is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.llm.components import connected_components
from reelpulse.llm.storage import documents, saved, sent
from reelpulse.llm.text_blocks import (
    ID_BITS, ID_MASK, LOWER, keyed, mix, prefix_hashes, text_blocks, window_hashes, word_hashes)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Documents of similarity 0.75 share none of 30 bands of 4 registers once in 90,000 times.
BANDS, BAND_SIZE = 30, 4
REGISTERS = BANDS * BAND_SIZE
FIRST_BANDS = 6
#: Documents with equal sets are dealt to so many slices.
CLASS_SLICES = 256
#: By their registers, pairs may seem less alike than they must be by seven standard errors.
LEAST_SIMILARITY = SIMILAR_PERCENT / 100 - 7 * (SIMILAR_PERCENT * (100 - SIMILAR_PERCENT) / REGISTERS) ** 0.5 / 100
#: Documents of a bucket in one block of a comparison by registers.
SKETCHED_BLOCK_DOCS = 512
#: Documents of a bucket, and their shingles, in one block of a comparison in full.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 500_000
#: Each register value stands for hashes this many times smaller than the one below it.
STEP = 1.001
SCALE = np.exp(4)
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_TERMS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_keys(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of each text of a block, as sorted keys."""
    words, _, _, edges = word_hashes(LOWER[data], bounds)
    hashes, text, _ = window_hashes(prefix_hashes(words), edges, size, whole=True)
    keys = np.sort(keyed(text, hashes))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def registers_of(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Register values (sets x registers) of the sets that begin at ``starts``."""
    members = mix(keys & ID_MASK).astype(np.uint32)
    least = np.empty((len(starts), REGISTERS), np.float64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(members * _FACTORS[i] + _TERMS[i], starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 + np.log(SCALE / exponential) / np.log(STEP)), 0, 65535).astype("<u2")


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, size of the shingle set, its 128-bit fingerprint and registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                n = len(bounds) - 1
                keys = shingle_keys(data, bounds)
                edges = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(ID_BITS))
                sizes = np.diff(edges)
                full = np.flatnonzero(sizes)
                marks = np.zeros((2, n), np.int64)
                registers = np.full(n, None, object)
                if len(full):
                    ids = keys & ID_MASK
                    for k, seed in enumerate((1, 2)):
                        marks[k, full] = np.add.reduceat(mix(ids * np.uint64(2) + np.uint64(seed << 60)), edges[full]).view(np.int64)
                    registers[full] = [row.tobytes() for row in registers_of(keys, edges[full])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(sizes.astype(np.int64)), pa.array(marks[0]), pa.array(marks[1]), pa.array(registers, pa.binary())],
                    ["doc_id", "n_shingles", "mark", "mark2", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles bigint, mark bigint, mark2 bigint, registers binary")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The similarity under which the registers of two sets, being larger,
    smaller or equal as often as they are, are likeliest."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: np.clip(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-12, 1)
    up, down = chance(u - v * grid), chance(v - u * grid)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(grid, fit.argmax(1)[:, None], 1)[:, 0]


def _likely(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs whose registers don't speak against them."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for i in range(0, len(x), 2000):
                part = x.iloc[i:i + 2000]
                a, b = (np.frombuffer(b"".join(part[c]), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
                yield part.loc[likely_similarity(a, b, part["na"].to_numpy(float), part["nb"].to_numpy(float)) >= LEAST_SIMILARITY, ["a", "b"]]

    side = lambda k: sketched.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n{k}"), F.col("registers").alias(f"r{k}"))
    possible = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * SIMILAR_PERCENT
    return side("a").join(sent(pairs), "a").join(side("b"), "b").where(possible).mapInPandas(keep, pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                sets = []
                for column in (part.column(2), part.column(3)):
                    keys = [shingle_keys(data, bounds) + (np.uint64(first) << np.uint64(ID_BITS)) for first, data, bounds in text_blocks(column)]
                    sets.append(np.concatenate(keys))
                sizes = lambda keys: np.bincount((keys >> np.uint64(ID_BITS)).astype(np.int64), minlength=part.num_rows)
                common = sizes(np.intersect1d(*sets, assume_unique=True))
                union = sizes(sets[0]) + sizes(sets[1]) - common
                yield part.select([0, 1]).filter(pa.array(common * 100 >= union * SIMILAR_PERCENT))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(docs.select("doc_id", "text").join(sent(ids), "doc_id", "left_semi"), "candidate-texts")
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, pairs.select("a", "b").schema)
    )


def common_shingles(sets: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share. ``sets`` and ``shingles``
    hold a set's number and a hash for every member."""
    _, kind, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    sets, kind = sets[times[kind] > 1], shared[kind[times[kind] > 1]]
    order = np.argsort(kind, kind="stable")
    sets, kind = sets[order], kind[order]
    common, width = np.zeros((n, n)), 2048
    for low in range(0, int(kind[-1]) + 1 if len(kind) else 0, width):
        i, j = np.searchsorted(kind, [low, low + width])
        holds = np.zeros((n, width), np.float32)
        holds[sets[i:j], kind[i:j] - low] = 1
        common += holds @ holds.T
    return common


def _joining(a: list[int], b: list[int], components: list[int]) -> list[int]:
    """Which of the links a-b suffice to join all components that they join."""
    parent = {}
    needed = []
    for i, link in enumerate(zip(a, b)):
        tops = []
        for node in link:
            top = components[node]
            while top in parent:
                top = parent[top]
            tops.append(top)
        if tops[0] != tops[1]:
            parent[max(tops)] = min(tops)
            needed.append(i)
    return needed


def _compare_block(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    n, sets, shingles = len(table), [], []
    for first, data, bounds in text_blocks(pa.concat_arrays(table.column("text").chunks)):
        keys = shingle_keys(data, bounds)
        sets.append((keys >> np.uint64(ID_BITS)).astype(np.int64) + first)
        shingles.append(keys & ID_MASK)
    sets, shingles = np.concatenate(sets), np.concatenate(shingles)
    sizes, common = np.bincount(sets, minlength=n), common_shingles(sets, shingles, n)
    component = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
    similar = common * 100 >= (sizes[:, None] + sizes - common) * SIMILAR_PERCENT
    a, b = np.nonzero(np.triu(similar & (component[:, None] != component), 1))
    needed = _joining(a.tolist(), b.tolist(), component.tolist())
    ids = table.column("doc_id")
    return pa.table({"a": ids.take(pa.array(a[needed])), "b": ids.take(pa.array(b[needed]))})


def _dealt(members: DataFrame, block_docs: int, block_shingles: float) -> DataFrame:
    """Deal the members of buckets with several components to parts of bounded
    size. Every two parts, ``one`` and ``two``, meet in a group of their own, so
    a large bucket is spread over many tasks."""
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_shingles)).alias("parts")
    ).where("low <> high").select("bucket", "parts")
    dealt = members.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    other = F.explode(F.expr("filter(sequence(0L, parts - 1), other -> other <> part or parts = 1)")).alias("other")
    return dealt.select("bucket", "doc_id", "n_shingles", "component", "part", other).select(
        "bucket", "doc_id", "n_shingles", "component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))


def _with_likely_partner(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    equal = np.zeros((len(table), len(table)), np.uint8)
    for column in registers.T:
        equal += column[:, None] == column
    sizes = table.column("n_shingles").to_numpy()
    component = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
    likely = (equal >= LEAST_SIMILARITY * REGISTERS) & (component[:, None] != component)
    likely &= np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * SIMILAR_PERCENT
    return table.select(["bucket", "doc_id"]).filter(pa.array(likely.any(axis=1)))


def likely_members(members: DataFrame, sketched: DataFrame, block_docs: int = SKETCHED_BLOCK_DOCS) -> DataFrame:
    """The members whose registers agree with those of a member of another
    component in their bucket. Most documents that share a bucket by chance go
    here, before any text is read."""
    dealt = saved(_dealt(members, block_docs, float("inf")), "sketched-blocks")
    registers = sketched.select("doc_id", "registers").join(sent(dealt.select("doc_id").distinct()), "doc_id", "left_semi")
    kind = members.schema["doc_id"].dataType.simpleString()
    likely = dealt.join(registers, "doc_id").groupBy("bucket", "one", "two").applyInArrow(_with_likely_partner, f"bucket bigint, doc_id {kind}")
    return members.join(sent(saved(likely.distinct(), "likely-members")), ["bucket", "doc_id"], "left_semi")


def links_in_full(members: DataFrame, docs: DataFrame, block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links that join the components of each bucket's members.

    ``members`` has ``bucket``, ``doc_id``, ``n_shingles`` and ``component``.
    """
    dealt = saved(_dealt(members, block_docs, block_shingles), "open-buckets")
    texts = docs.select("doc_id", "text").join(sent(dealt.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.drop("n_shingles").join(texts, "doc_id").groupBy("bucket", "one", "two").applyInArrow(_compare_block, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose word shingles are similar.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A
    document's set holds its distinct shingles of five lower-cased words (with
    fewer words, their sequence); sets are linked when the intersection is at
    least 75% of the union. Returns a row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links. Null and wordless texts have no shingles and are linked with
    nothing. A row without ``doc_id`` gets no component. Rows that repeat a
    ``doc_id`` share one component. An empty table gives an empty result.
    """
    sketched = saved(sketches(docs), "sketches")
    sets = sketched.where("n_shingles > 0 and doc_id is not null")
    # documents with equal sets are one class, compared through its smallest document
    marks = ["mark", "mark2", "n_shingles"]
    # a third of all documents may be copies of one, so that classes are joined in slices
    sliced = sets.select("doc_id", *marks, F.pmod(F.xxhash64("doc_id"), F.lit(CLASS_SLICES)).alias("slice"))
    slices = sliced.groupBy(*marks, "slice").agg(F.min("doc_id").alias("low"), F.count("*").alias("size"))
    classes = slices.groupBy(*marks).agg(F.min("low").alias("a"), F.sum("size").alias("size"))
    copied = slices.select(*marks, "slice").join(classes.where("size > 1").drop("size"), marks)
    equal = sliced.join(copied, [*marks, "slice"]).where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    firsts = sets.join(classes.select(F.col("a").alias("doc_id"), *marks), ["doc_id", *marks], "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "registers")
    firsts = saved(firsts, "first-sketches")
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {2 * BAND_SIZE} + 1, {2 * BAND_SIZE})))")
    members = firsts.select("doc_id", "n_shingles", F.posexplode(bands).alias("band", "bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = saved(members.join(shared, "bucket"), "buckets")
    # the document that meets most others is likeliest to link them all
    weights = members.groupBy("doc_id").agg(F.sum("count").alias("weight"))
    members = saved(members.drop("count").join(weights, "doc_id"), "buckets")

    def placed(components: DataFrame | None) -> DataFrame:
        if components is None:
            return members.withColumn("component", F.col("doc_id"))
        return members.join(sent(components), members["doc_id"] == components["node"], "left").select(
            *members.columns, F.coalesce("component", "doc_id").alias("component"))

    rows = members.count()
    components, links, tried = None, saved(equal, "equal-sets"), None
    hub = F.max(F.struct("weight", "doc_id", "component")).alias("hub")
    # the first bands join most copies, so that the others have little left to compare
    for bands_used in (FIRST_BANDS, BANDS):
        now = placed(components).where(F.col("band") < bands_used)
        open_buckets = (
            now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), hub)
            .where("low <> high").select("bucket", "hub")
        )
        new = (
            now.join(open_buckets, "bucket").where("component <> hub.component")
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
        )
        tried = new = saved(new.join(tried, ["a", "b"], "left_anti") if tried else new, "pairs", rows)
        links = links.union(saved(_confirmed(saved(_likely(new, firsts), "likely-pairs", rows), docs), "new-links", rows))
        components = connected_components(links)
    # every member has met its bucket's hub by now, but not the other members
    now = placed(components)
    others = now.join(now.groupBy("bucket").agg(hub), "bucket").where("doc_id <> hub.doc_id")
    others = likely_members(saved(others.select("bucket", "doc_id", "n_shingles", "component"), "other-members"), firsts)
    found = saved(links_in_full(others, docs), "last-links")
    if not found.isEmpty():
        components = connected_components(links.union(found))
    return (
        sketched.select("doc_id", "n_shingles").join(components, sketched["doc_id"] == components["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document; one of each group is kept."""
    return near_duplicates(documents(spark, tables)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
