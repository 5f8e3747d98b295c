"""Mix sources to target weights, with DataFrame functions only.

Every document gets a hash-random key. Equal ranges of keys split a source
into slices of similar size, so a hot source is spread over many tasks. Prefix
sums over the slices' word totals, then within each slice, give every document
its place in its source's random order; the source is cut where its budget
ends. A budget above the source's size repeats the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelpulse.llm.storage import documents, saved, unused

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SLICE_ROWS = 50_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total size of all sources by weight.

    ``sources`` has one row per source (``source``, ``source_size``). Sources
    take the weights in turn, in code point order with null last. A target
    stops at ``max_epochs`` times its source's size, and what is above goes to
    the other sources by weight. All targets therefore equal
    ``min(cap, weight * level)`` for one common level: the highest that fits
    when the sources whose caps a rising level meets first are set to them.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not
    read. Returns a row per document: ``doc_id``, ``size`` (its words),
    ``source``, ``source_size``, ``target`` and ``taken``. Whole epochs take
    every document once each; the last, partial one takes documents in random
    order up to the target's exact word, so the last document is cut. Null and
    empty texts have size 0 and nothing taken; null is a source of its own;
    repeated rows each count; an empty table gives an empty result. The order
    depends on ``doc_id`` and size alone, so reruns agree.
    """
    sized = saved(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("key", F.xxhash64("doc_id", "size")), "mix-sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(per_source.select("source", "source_size"), weights, max_epochs)
    plan = (
        per_source.select(F.col("source").alias("s"), F.ceil(F.col("rows") / SLICE_ROWS).alias("slices"))
        .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    )
    placed = (
        sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("slice", F.pmod(F.shiftrightunsigned("key", 16), F.col("slices")))
    )
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "slice").agg(F.sum("size").alias("total"))
        .select(F.col("source").alias("s"), F.col("slice").alias("p"), F.coalesce(F.sum("total").over(in_source), F.lit(0)).alias("offset"))
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    before = F.col("offset") + F.col("within")
    return (
        placed.withColumn("within", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
        .select("doc_id", "size", "source", "source_size", "target",
                (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: ``docs`` repeated as often as taken, the last copy cut
    after the last word taken. Documents without words are left out. Expects
    unique ``doc_id`` values; rows without one are left out too."""
    own_id, words, size = (unused(docs, name) for name in ("_id", "_words", "_size"))
    decided = mix_sources(docs, weights, max_epochs).where("taken > 0").select(
        F.col("doc_id").alias(own_id), F.explode(F.expr("transform(sequence(0, (taken - 1) div size), i -> least(size, taken - i * size))")).alias(words), F.col("size").alias(size))
    # each piece is the white space before a word and the word itself
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col(words) == F.col(size), F.col("text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col(words).cast("int")), ""))
    joined = docs.join(decided, docs["doc_id"] == decided[own_id])
    return joined.select(*[cut.alias("text") if c == "text" else F.length(cut).cast("long").alias(c) if c == "n_chars" else docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to weight."""
    return mix_sources(documents(spark, tables)).select("doc_id", "size", "source_size", "target", "taken")
