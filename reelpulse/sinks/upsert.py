"""Tables of streaming aggregates, written through ``foreachBatch``.

Each micro-batch's rows go to their own ``batch_id=N`` folder, which a replayed
batch overwrites, so a restart never duplicates rows. A reader combines the
rows of one key: it takes the newest (``latest``), where every batch brings a
key's new total, or their sum (``totals``), where it only brings what is added.

Batches are grouped in ``since=N`` folders. The first batch of a group also
takes over the combined rows of the group before, so readers need a single
group, however long the stream has run.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.session import delete_folder, folder_names, path_exists

#: Micro-batches in one group.
GROUP_BATCHES = 100
FILE_ROWS = 1_000_000


def _groups(spark: SparkSession, table: str) -> list[int]:
    """First batches of the groups that can be read, in order."""
    found = sorted(int(name.removeprefix("since=")) for name in folder_names(spark, table) if name.startswith("since="))
    return [n for n in found if path_exists(spark, f"{table}/since={n}/batch_id={n}/_SUCCESS")]


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of each key's other columns over all batches."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys and c != "batch_id"])


def batch_writer(table: str, keys: list[str], group_batches: int = GROUP_BATCHES,
                 combine: Callable[[DataFrame, list[str]], DataFrame] = newest) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds rows, to be combined by ``keys``.

    A group is deleted when two newer ones exist, which leaves readers the time
    of a whole group to finish. Only groups begun by this writer are deleted;
    those left by an earlier run stay, unread.
    """
    begun: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        older = [n for n in _groups(spark, table) if n < batch_id]
        opens = not older or batch_id - older[-1] >= group_batches
        since = batch_id if opens else older[-1]
        rows = batch
        if opens and older:
            stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            before = spark.read.schema(stamped.schema).parquet(f"{table}/since={older[-1]}")
            rows = combine(before.unionByName(stamped), keys).select(batch.columns)
        if opens and not path_exists(spark, f"{table}/since={since}"):
            begun.append(since)
        rows = rows.persist()
        rows.coalesce(1 + rows.count() // FILE_ROWS).write.mode("overwrite").parquet(f"{table}/since={since}/batch_id={batch_id}")
        rows.unpersist()
        for old in [n for n in begun if n in older[:-1]] if opens else []:
            delete_folder(spark, f"{table}/since={old}")
            begun.remove(old)

    return write


def _combined(spark: SparkSession, table: str, keys: list[str], schema: str, combine: Callable) -> DataFrame:
    groups = _groups(spark, table)
    if not groups:
        return spark.createDataFrame([], schema)
    return combine(spark.read.schema(schema + ", batch_id bigint").parquet(f"{table}/since={groups[-1]}"), keys)


def latest(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key of a table; none before its first batch."""
    return _combined(spark, table, keys, schema, newest)


def totals(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The sum per key of a table of partial counts; none before its first batch."""
    return _combined(spark, table, keys, schema, summed)
