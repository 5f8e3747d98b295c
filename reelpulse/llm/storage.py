"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import broadcast

from reelpulse.session import work_dir
from reelpulse.tables import load_table

#: Up to this many ids, or pairs of them (a few MB), are sent to every executor.
MAX_SENT_IDS = 200_000
TASK_ROWS = 50_000


def saved(df: DataFrame, job: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back,
    so that lost executors cost no more than the tasks they were running. Where
    ``rows`` bounds its size, small tables are written by a few tasks."""
    if rows is not None:
        df = df.coalesce(6 + rows // TASK_ROWS)
    spark, folder = df.sparkSession, work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "documents")


def sent(ids: DataFrame) -> DataFrame:
    """Rows of a few ids, for a join: they travel to the other side if counted
    to be few; otherwise both sides are shuffled."""
    return broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sampled(rate: float, *columns: str, seed: int = 11):
    """A condition true for about ``rate`` of the rows, by a hash of ``columns``."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) < int(rate * (1 << 30))
