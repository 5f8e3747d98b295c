"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelpulse.llm.language_id import UNDETERMINED, held_out, identify, learn
from reelpulse.llm.mixing import mixed_documents
from reelpulse.llm.near_duplicates import near_duplicates
from reelpulse.llm.packing import TOKENIZER, pack
from reelpulse.llm.secrets import find_secrets
from reelpulse.llm.storage import documents, saved, sent, unused


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every text an id of its own.

    Rows that repeat both ``doc_id`` and text become one. Where different texts
    share a ``doc_id``, one keeps it; the others, and rows without one, get a
    negative id made from a hash of their old id and text.
    """
    text, old, first = F.xxhash64("text"), unused(docs, "_id"), unused(docs, "_first")
    shared = docs.groupBy(F.col("doc_id").alias(old)).agg(F.count("*").alias("rows"), F.min(text).alias(first))
    shared = saved(shared.where(f"rows > 1 or {old} is null").drop("rows"), "shared-ids")
    if shared.isEmpty():
        return docs
    shared, same = sent(shared), F.col("doc_id").eqNullSafe(F.col(old))
    own = F.when(F.col("doc_id").isNotNull() & (text == F.col(first)), F.col("doc_id")).otherwise(
        -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    renamed = docs.join(shared, same).dropDuplicates(["doc_id", "text"]).withColumn("doc_id", own).select(docs.columns)
    return docs.join(shared, same, "left_anti").unionByName(saved(renamed, "own-ids"))


def _with_rows(docs: DataFrame) -> DataFrame:
    """The texts, with the rest of each row as ``doc_id``, so that what is found
    in a text comes back with its row, without a join."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc_id"), "text")


def _as_before(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return found.select(*[changed.get(c, F.col("text") if c == "text" else F.col("doc_id")[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without text in a language: nothing to read, or no letters.
    Those without a language label get the predicted one."""
    net = learn(docs, ~F.coalesce(held_out(4, 2), F.lit(False)))
    if net is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(_with_rows(docs), net, with_text=True).where(F.col("lang_pred") != UNDETERMINED)
    return _as_before(found, docs, lang=F.coalesce("doc_id.lang", "lang_pred"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, under an id of its own."""
    docs = with_own_ids(docs)
    return docs.join(near_duplicates(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret in a text by its kind in brackets."""
    found = find_secrets(_with_rows(docs), with_text=True)
    # overlapping secrets are replaced once, from the first one's start
    steps = F.expr("""aggregate(secrets, named_struct('text', '', 'at', 0L), (a, s) -> if(s.start < a.at,
        named_struct('text', a.text, 'at', greatest(a.at, s.end)),
        named_struct('text', concat(a.text, substring(text, cast(a.at + 1 as int), cast(s.start - a.at as int)), '[', s.kind, ']'), 'at', s.end)),
        a -> concat(a.text, substring(text, cast(a.at + 1 as int))))""")
    clean = found.withColumn("text", F.when(F.size("secrets") > 0, steps).otherwise(F.col("text")))
    return _as_before(clean, docs, n_chars=F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's share, repeating or cutting documents. Those without
    words, whose text is null, empty or blank, are left out."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4,096. A null or
    empty text is its end mark alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("secret removal", without_secrets),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
