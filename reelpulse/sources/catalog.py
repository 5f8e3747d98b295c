"""Catalog CSV readers and the staging job that turns CSV into Parquet.

Catalog exports quote fields holding commas, quotes or newlines and double
the quotes inside them, so records can span lines. Such files are read with
``multiLine``, which makes each file one task. Where a file is larger than
``LARGE_FILE``, records are found block by block instead, by many tasks
(``sources.csv_records``); the rows are the same. Staging once to Parquet lets
every later job read only the columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.sources.csv_records import csv_records
from reelpulse.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

# The most that one task reads of a file: some 10 seconds' work. Finding records
# by block takes about ten times the CPU time, so smaller files stay whole.
LARGE_FILE = 4 * 128 * 1024 * 1024

# Marker for unquoted empty fields, so that they read as NULL while a quoted
# empty field reads as ''. It cannot occur in text.
_UNQUOTED_EMPTY = "\u0000\u0001"

_CSV_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "nullValue": _UNQUOTED_EMPTY,
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _not_header(columns: list[str]) -> F.Column:
    """False for a record that repeats the header line."""
    same = reduce(lambda a, b: a & b, [F.col(f"`{c}`") == F.lit(c) for c in columns])
    return ~F.coalesce(same, F.lit(False))


def _fields(spark: SparkSession, paths: str | list[str], schema: str, large_file: int) -> DataFrame:
    """The parsed records with their ``file``."""
    large = spark.read.format("binaryFile").load(paths).where(F.col("length") > large_file).select("path")
    if large.isEmpty():
        return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(paths).select(F.col("_metadata.file_path").alias("file"), "*")
    # out of a one-row generator, so that filters on the fields don't parse a record again
    parsed = F.from_csv("record", schema, {**_CSV_OPTIONS, "lineSep": "\n"})
    return csv_records(spark, paths).select("file", F.inline(F.array(parsed)))


def read_catalog_csv(spark: SparkSession, paths: str | list[str], with_file: bool = False, large_file: int = LARGE_FILE) -> DataFrame:
    """Read CSV files with a header line into the twelve catalog columns.

    All columns are strings, kept exactly (padding, quotes, newlines); an
    empty unquoted field is NULL and a quoted empty field is ``''``. With
    ``with_file``, the column ``file`` names the file of each record.
    """
    df = _fields(spark, paths, CATALOG_SCHEMA, large_file).where(_not_header(CATALOG_COLUMNS))
    return df if with_file else df.drop("file")


def read_catalog_positional(spark: SparkSession, paths: str | list[str], large_file: int = LARGE_FILE) -> DataFrame:
    """Read CSV records by field position, as the report jobs do.

    Records with fewer than twelve fields are skipped and fields after the
    twelfth are ignored; every empty field is NULL. A short record leaves the
    last column NULL and is marked corrupt by the parser; a record whose last
    field is really empty is told apart by counting its fields.
    """
    df = _fields(spark, paths, CATALOG_SCHEMA + ", _corrupt_record string", large_file)
    unquoted = F.regexp_replace(F.col("_corrupt_record"), r'"[^"]*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    whole = (
        F.col("description").isNotNull()
        | F.col("_corrupt_record").isNull()
        | (n_fields >= len(CATALOG_COLUMNS))
    )
    kept = df.where(whole & _not_header(CATALOG_COLUMNS))
    return kept.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in CATALOG_COLUMNS])


def stage_catalog(spark: SparkSession, paths: str | list[str], target: str) -> DataFrame:
    """Load catalog CSV files into Parquet at ``target``, replacing any copy
    already there, and return the staged data set."""
    read_catalog_csv(spark, paths).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
