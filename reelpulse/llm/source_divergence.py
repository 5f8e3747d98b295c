"""How far the sources of one language differ in the words that they use.

Terms travel as digests of fixed width. The counting pass writes each term's
text beside its digest in a column file, and that column is only read again
for what is kept: the smallest and the largest text of every frequent digest
show whether different terms share it, such terms are then counted apart by
their texts, and the terms of the report get theirs in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelpulse.llm.slices import byte_set, equal_slices, hashed, strings, terms
from reelpulse.llm.storage import documents, saved, sent
from reelpulse.llm.text_blocks import LOWER, text_blocks

#: Letters and every byte of other characters.
TERM_BYTES = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LEAST_DOCS = 30
TERM_RANKS = 50
#: Added to every count, so that a term that a source lacks is still likely there.
SMOOTHING = 5
UNIT = 1_000_000_000
BLOCK_BYTES = 16 << 20
#: Sources times terms that are compared in one task.
CELLS = 1_000_000


def count_block(data: np.ndarray, bounds: np.ndarray, lang: np.ndarray, source: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Count the terms of each source's texts in each language. The texts are in
    order of ``lang`` and ``source``, which are numbers. Terms with one digest
    of ``bits`` bits are told apart."""
    starts, ends, text = terms(data, bounds, TERM_BYTES)
    digest, size = hashed(data, starts, ends) >> np.uint64(64 - bits), ends - starts
    order = np.argsort(digest, kind="stable")
    digest, start, size, text = digest[order], starts[order], size[order], text[order]
    changed = lambda column: np.concatenate([[True], column[1:] != column[:-1]])[:len(column)]
    new = changed(digest)
    like = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else order
    same = (size == size[like]) & equal_slices(data, start, data, start[like], size)
    if not same.all():
        shared = np.flatnonzero(np.isin(digest, digest[~same]))
        rank = np.zeros(len(digest), np.int64)
        rank[shared] = np.unique([data[a:a + n].tobytes() for a, n in zip(start[shared], size[shared])], return_inverse=True)[1]
        order = np.lexsort((rank, digest))
        digest, start, size, text, rank = (column[order] for column in (digest, start, size, text, rank))
        new = changed(digest) | changed(rank)
    new |= changed(lang[text])
    entry = new | changed(source[text])
    heads = np.flatnonzero(entry)
    docs = np.add.reduceat((entry | changed(text)).astype(np.int64), heads) if len(heads) else heads
    return {"text": text[heads], "digest": digest[heads].view(np.int64), "start": start[heads], "size": size[heads],
            "n": np.diff(np.append(heads, len(digest))), "docs": docs, "first": new[heads]}


def term_counts(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Terms by ``lang`` and ``source``, counted over some thousand documents at
    a time: ``digest``, ``term``, occurrences ``n`` and documents ``docs``.
    ``first`` marks one row of each language's term among those counted together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            order = np.lexsort((source.indices.to_numpy(), lang.indices.to_numpy()))
            lang, source, text = (column.take(pa.array(order)) for column in (lang, source, batch.column(2)))
            for first, data, bounds in text_blocks(text, BLOCK_BYTES):
                data = LOWER[data]
                own = [column.slice(first, len(bounds) - 1) for column in (lang, source)]
                found = count_block(data, bounds, *[column.indices.to_numpy() for column in own], bits)
                yield pa.RecordBatch.from_arrays(
                    [*[column.dictionary.take(column.indices.take(pa.array(found["text"]))) for column in own], pa.array(found["digest"]),
                     strings(data, found["start"], found["start"] + found["size"]), *[pa.array(found[c]) for c in ("n", "docs", "first")]],
                    ["lang", "source", "digest", "term", "n", "docs", "first"])

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, digest bigint, term string, n bigint, docs bigint, first boolean")


def kept_terms(counts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The terms in enough documents of a language, numbered, and their
    occurrences in each source. ``own`` is a term's text if others share its
    digest, else empty."""
    often = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    often = saved(often.select("lang", "digest"), "frequent-digests")
    texts = counts.where("first").join(sent(often), ["lang", "digest"]).groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    texts = saved(texts, "digest-texts")
    shared = sent(texts.select("lang", "digest", (F.col("low") != F.col("high")).alias("shared")))
    own = F.when(F.col("shared"), F.col("term")).otherwise("").alias("own")
    by_source = counts.join(shared, ["lang", "digest"]).select("lang", "source", "digest", own, "n", "docs").groupBy(
        "lang", "source", "digest", "own").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_source = saved(by_source, "source-terms")
    kept = by_source.groupBy("lang", "digest", "own").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    term = F.when(F.col("own") == "", F.col("low")).otherwise(F.col("own")).alias("term")
    kept = kept.join(texts, ["lang", "digest"]).select("lang", "digest", "own", "n_lang", F.monotonically_increasing_id().alias("id"), term)
    kept = saved(kept, "kept-terms")
    return kept, by_source.drop("docs").join(kept.drop("term"), ["lang", "digest", "own"]).drop("digest", "own")


def _likely(n: str, total: str) -> Column:
    """A term's smoothed share in billionths, from 1; exact for any count."""
    return F.expr(f"1 + coalesce((cast({n} + {SMOOTHING} as decimal(19, 0)) * {UNIT}) div nullif({total} + {SMOOTHING} * n_terms, 0), 0)")


def _differences(table: pa.Table) -> pa.Table:
    """Sum of differences over the terms of a block, for each two sources. Rows
    without a term hold each source's share for a term that it lacks."""
    blank = pc.is_null(table.column("id"))
    sources = table.filter(blank).combine_chunks()
    counted = table.filter(pc.invert(blank))
    name = sources.column("source").combine_chunks()
    ids, term = np.unique(counted.column("id").to_numpy(), return_inverse=True)
    shares = np.repeat(sources.column("p").to_numpy()[:, None], len(ids), axis=1)
    shares[pc.index_in(counted.column("source"), value_set=name).to_numpy(), term] = counted.column("p").to_numpy()
    pairs = [(i, np.abs(shares[i + 1:] - shares[i]).sum(axis=1)) for i in range(len(name))]
    one = np.concatenate([np.full(len(found), i) for i, found in pairs])
    two = np.concatenate([np.arange(i + 1, len(name)) for i, _ in pairs])
    return pa.table({
        "lang": pa.repeat(table.column("lang")[0], len(one)), "one": name.take(pa.array(one)), "two": name.take(pa.array(two)),
        "value": np.concatenate([found for _, found in pairs])})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, ranks: int = TERM_RANKS, bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the terms that they use.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns are not read,
    and nulls are empty strings. Only terms in at least ``least_docs`` documents
    of the language count. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``. Part ``pair`` has every other source of the language
    and its distance, the summed difference of all terms' shares. Part ``term``
    has up to ``ranks`` terms that the source uses more than its language does,
    with that difference. Shares are in billionths. Sources without any such
    term are compared too; repeated rows count each; an empty table gives an
    empty result. Digests have ``bits`` bits.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept, counted = kept_terms(saved(term_counts(docs, bits), "term-counts"), least_docs)
    counted = saved(counted, "source-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sizes = Window.partitionBy("lang")
    groups = groups.fillna(0).withColumn("sources", F.count("*").over(sizes)).withColumn(
        "parts", F.ceil((F.col("n_terms") + 1) / F.greatest(F.lit(CELLS) / F.col("sources"), F.col("sources"))))
    groups = saved(groups, "sources")

    shares = counted.join(sent(groups), ["lang", "source"]).select(
        "lang", "source", "id", "parts", _likely("n", "total").alias("p"), _likely("n_lang", "total_lang").alias("q"))
    blank = groups.select("lang", "source", F.lit(None).cast("long").alias("id"), _likely("0", "total").alias("p"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("block"))
    blocks = shares.select("lang", "source", "id", "p", F.pmod(F.xxhash64("id"), F.col("parts")).alias("block")).unionByName(blank)
    pairs = blocks.groupBy("lang", "block").applyInArrow(_differences, "lang string, one string, two string, value bigint")
    pairs = pairs.groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", "value", both).withColumn("part", F.lit("pair"))

    source = Window.partitionBy("lang", "source")
    over = shares.where("p > q").select("lang", "source", "id", (F.col("p") - F.col("q")).alias("value"))
    # equal values go by text, which only these terms get
    over = over.withColumn("rank", F.rank().over(source.orderBy(F.desc("value")))).where(F.col("rank") <= ranks).drop("rank")
    over = over.join(kept.select("id", F.col("term").alias("item")), "id").drop("id").withColumn("part", F.lit("term"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    found = over.unionByName(pairs).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= ranks))
    return found.select("lang", "source", "part", "item", "value", "rank")


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of every language, and what sets each apart."""
    return source_divergence(documents(spark, tables))
