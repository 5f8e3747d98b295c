"""Stream sources: relay lines and feed posts landed as Parquet files.

A socket cannot be replayed and every query would open its own connection,
so lines are landed once in files (``streaming.relay.land_lines``) and every
other query reads the landed files. Files are picked up in modification
order; ``max_files_per_trigger`` bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.tables import FEED_LINES_SCHEMA, FEED_POSTS_SCHEMA


def _file_stream(spark: SparkSession, schema: str, directory: str, pattern: str | None,
                 max_files_per_trigger: int | None, partitions: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(directory)
    return stream.repartition(int(partitions)) if partitions else stream


def relay_lines(spark: SparkSession, directory: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Stream of ``(line_id, arrived_at, value)`` rows from Parquet files.

    ``partitions`` spreads each micro-batch over that many tasks before any
    parsing; use it when lines land in few large files, since a file is read
    by one task.
    """
    return _file_stream(spark, FEED_LINES_SCHEMA, directory, pattern, max_files_per_trigger, partitions)


def feed_posts(spark: SparkSession, directory: str, pattern: str | None = None,
               max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Stream of feed posts from Parquet files (``partitions`` as for
    ``relay_lines``)."""
    return _file_stream(spark, FEED_POSTS_SCHEMA, directory, pattern, max_files_per_trigger, partitions)


def text_lines(spark: SparkSession, directory: str, pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (``value``) of text files landing in ``directory``; land them with
    ``streaming.relay.land_text_lines`` to give them a number and a time."""
    reader = spark.readStream.format("text")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(directory).select("value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines (``value``) from a TCP relay.

    A socket is not replayable and gives no sequence numbers, so use it only
    with ``streaming.relay.land_text_lines``, for the other queries to read."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
