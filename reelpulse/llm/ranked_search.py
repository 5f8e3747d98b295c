"""Ranked lexical search over an index that is stratified by document length.

A term's part of a score depends on its occurrences ``tf`` and on the
document's normaliser ``m``, which grows with its length. Documents of equal
``m`` form a stratum, whose postings are kept by term and ``tf``, so that a
part is computed once for all documents with the same three. The best parts of
a stratum bound the scores in it: strata are visited from the highest bound on,
and those that can't reach the best documents found are left out.

A set of queries is searched in two passes over the documents. The first keeps
the occurrences of the queries' terms; in the second, each task indexes its own
documents, some thousands at a time, and returns the best of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelpulse.llm.slices import byte_set, equal_slices, gathered, hashed, terms
from reelpulse.llm.storage import documents, saved
from reelpulse.llm.text_blocks import LOWER, text_blocks
from reelpulse.tables import load_table

BEST = 10
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Letters, digits and every byte of other characters.
TERM_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Terms of the queries that are searched together; more queries take more passes.
BLOCK_TERMS = 500_000
#: Documents and postings indexed at once.
INDEX_DOCS, INDEX_POSTINGS = 50_000, 4_000_000
#: Documents in the strata that are visited first.
FIRST_DOCS = 500
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def query_terms(text: str | None) -> Counter:
    """How often each term occurs in a query."""
    return Counter(TERM.findall((text or "").translate(_TO_LOWER)))


def query_blocks(queries: DataFrame, most: int = BLOCK_TERMS) -> Iterator[list[tuple]]:
    """The queries, as their id and terms, in lists of at most ``most`` terms
    or a single query."""
    block, size = [], 0
    for query_id, text in queries.toLocalIterator():
        found = query_terms(text)
        if block and size + len(found) > most:
            yield block
            block, size = [], 0
        block.append((query_id, found))
        size += len(found)
    if block:
        yield block


class Terms:
    """Finds the numbers of given terms in texts. Terms are looked up by hash
    and told apart by their bytes."""

    def __init__(self, words: list[str]):
        encoded = [word.encode() for word in words]
        self.data = np.frombuffer(b"".join(encoded), np.uint8)
        self.sizes = np.array([len(word) for word in encoded], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        hashes = hashed(self.data, self.starts, self.starts + self.sizes)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]
        self.alike = int(np.unique(hashes, return_counts=True)[1].max(initial=0))  # terms with one hash

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the term that each slice holds, or -1."""
        found, hashes = np.full(len(starts), -1), hashed(data, starts, ends)
        first = np.searchsorted(self.hashes, hashes)
        for step in range(self.alike):
            at = np.minimum(first + step, len(self.hashes) - 1)
            rows = np.flatnonzero(self.hashes[at] == hashes)
            term = self.order[at[rows]]
            same = self.sizes[term] == (ends - starts)[rows]
            rows, term = rows[same], term[same]
            same = equal_slices(data, starts[rows], self.data, self.starts[term], self.sizes[term])
            found[rows[same]] = term[same]
        return found


def term_counts(docs: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and, of ``words``, the numbers
    of those that occur in it with their occurrences (``found``, ``tf``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(words)
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1), 1 << 20):
                data, n = LOWER[data], len(bounds) - 1
                starts, ends, text = terms(data, bounds, TERM_BYTES)
                number = known.numbers(data, starts, ends)
                hit = number >= 0
                keys, tf = np.unique(text[hit] * len(words) + number[hit], return_counts=True)
                text_of, number = np.divmod(keys, len(words))
                offsets = pa.array(np.searchsorted(text_of, np.arange(n + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.bincount(text, minlength=n).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(number.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(tf.astype(np.int32)))],
                    ["doc_id", "n", "found", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n bigint, found array<int>, tf array<int>")


def weights(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """The weight of terms that occur in so many of ``n_docs`` documents."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)


class StratifiedIndex:
    """Postings of some documents, by term, normaliser and occurrences."""

    def __init__(self, m: np.ndarray, lists: np.ndarray, term: np.ndarray, tf: np.ndarray):
        """``m`` is each document's normaliser, ``lists`` the number of its postings."""
        self.order = np.argsort(m, kind="stable")
        self.strata, begin = np.unique(m[self.order], return_index=True)
        self.sizes = np.diff(np.append(begin, len(m)))
        place = np.empty(len(m), np.int64)
        place[self.order] = np.arange(len(m))
        stratum = np.repeat(np.arange(len(self.strata)), self.sizes)
        doc = np.repeat(place, lists)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        stratum = stratum[self.doc]
        changed = lambda *columns: np.flatnonzero(np.concatenate([[len(term) > 0], np.any([c[1:] != c[:-1] for c in columns], axis=0)])[:len(term)])
        equal = changed(term, stratum, tf)
        impact = 1_000_000_000 * tf[equal] // (1000 * tf[equal] + 8 * self.strata[stratum[equal]])
        self.impact = np.repeat(impact, np.diff(np.append(equal, len(term))))
        # a term's postings in one stratum are a run, whose last one has the highest part
        self.run = changed(term, stratum)
        self.run_size = np.diff(np.append(self.run, len(term)))
        self.run_stratum, self.run_best = stratum[self.run], self.impact[self.run + self.run_size - 1]
        self.run_term = term[self.run]

    def best(self, term: np.ndarray, weight: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, and their scores: all
        that reach ``least`` and the k-th best of them. ``term`` is sorted, and
        ``weight`` is what each term counts in this query."""
        low, high = np.searchsorted(self.run_term, term), np.searchsorted(self.run_term, term, "right")
        runs, weight = gathered(low, high - low), np.repeat(weight, high - low)
        bounds = np.zeros(len(self.strata), np.int64)
        np.add.at(bounds, self.run_stratum[runs], weight * self.run_best[runs])
        visits = np.argsort(-bounds, kind="stable")
        first = int(np.searchsorted(np.cumsum(self.sizes[visits]), max(FIRST_DOCS, k))) + 1
        scores = np.zeros(len(self.order), np.int64)
        for now in (visits[:first], visits[first:]):
            visited = np.zeros(len(self.strata), bool)
            visited[now[bounds[now] >= least]] = True
            chosen = visited[self.run_stratum[runs]]
            own, size = runs[chosen], self.run_size[runs[chosen]]
            postings = gathered(self.run[own], size)
            np.add.at(scores, self.doc[postings], np.repeat(weight[chosen], size) * self.impact[postings])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= least)
        return self.order[found], scores[found]


def _best_documents(counts: DataFrame, block: list[tuple], numbers: dict[str, int], weight: np.ndarray, n_docs: int, n_terms: int,
                    k: int, id_type: pa.DataType) -> DataFrame:
    """For each query of the block, the best documents of every task."""
    asked = []
    for _, found in block:
        own = sorted((numbers[word], times) for word, times in found.items())
        asked.append((np.array([number for number, _ in own], np.int64), np.array([weight[number] * times for number, times in own], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(block), np.int64)
        held, docs, postings = [], 0, 0

        def ranked() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            found, ids = table.column("found").combine_chunks(), table.column("doc_id").combine_chunks()
            lists = np.diff(found.offsets.to_numpy())
            m = 25 + 75 * table.column("n").to_numpy() * n_docs // n_terms
            index = StratifiedIndex(
                m, lists, found.flatten().to_numpy().astype(np.int64), table.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64))
            place = np.empty(len(ids), np.int64)
            place[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            best = []
            for i, (term, counted) in enumerate(asked):
                doc, score = index.best(term, counted, k, int(least[i]))
                order = np.lexsort((place[doc], -score))[:k]
                if len(order) == k:
                    least[i] = max(least[i], score[order[-1]])
                best.append((np.full(len(order), i), doc[order], score[order]))
            query, doc, score = (np.concatenate(x) for x in zip(*best))
            return pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(doc)), pa.array(score)], ["query", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            docs, postings = docs + batch.num_rows, postings + len(batch.column(2).flatten())
            if docs >= INDEX_DOCS or postings >= INDEX_POSTINGS:
                yield ranked()
                held, docs, postings = [], 0, 0
        if held:
            yield ranked()

    return counts.where("n > 0").select("doc_id", "n", "found", "tf").mapInArrow(
        search, f"query bigint, doc_id {counts.schema['doc_id'].dataType.simpleString()}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each query.

    ``docs`` has ``doc_id`` and ``text``; ``queries`` an id and a text, as its
    first two columns. Returns the query's id under its own name, ``rank``
    (from 1), ``doc_id`` and ``score``. Of equal scores, the smaller ``doc_id``
    goes first, and a missing one before all. Documents without any term of the
    query score nothing and are left out, so a null, empty or unknown query has
    no rows. Repeated documents and queries are ranked each. Empty tables give
    an empty result.
    """
    spark, query_id = docs.sparkSession, queries.schema[0]
    kind = docs.schema["doc_id"].dataType
    results = None
    for block in query_blocks(queries.select(queries.columns[0], queries.columns[1])):
        words = sorted(set().union(*[found for _, found in block]))
        if not words:
            continue
        counts = saved(term_counts(docs, words), "term-counts")
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        frequencies = np.zeros(len(words), np.int64)
        for number, df in counts.select(F.explode("found").alias("term")).groupBy("term").count().collect():  # a row for each term of the block
            frequencies[number] = df
        best = _best_documents(counts, block, {word: i for i, word in enumerate(words)}, weights(frequencies, n_docs), n_docs, n_terms, k, kind)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, own) for i, (own, _) in enumerate(block)], f"query bigint, _own {query_id.dataType.simpleString()}")
        best = saved(best.join(F.broadcast(names), "query").select(F.col("_own").alias(query_id.name), "rank", "doc_id", "score"), "best-documents")
        results = best if results is None else results.union(best)
    if results is None:
        return spark.createDataFrame([], f"`{query_id.name}` {query_id.dataType.simpleString()}, rank int, doc_id {kind.simpleString()}, score bigint")
    return results


def search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return rank_documents(documents(spark, tables), load_table(spark, tables, "benchmark").select("item_id", "text"))
