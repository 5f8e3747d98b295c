"""Live sentiment jobs over relay lines.

Each job is a Structured Streaming query with its own checkpoint, reading
landed Parquet files, so it can be stopped and restarted at any point
without losing or repeating rows:

* append jobs (landing, scored log, topic posts, model labels) commit each
  micro-batch exactly once;
* running totals (labels, keywords) are kept in the state store, and the
  changed rows of every micro-batch are upserted into a table (``sinks.upsert``);
* windowed counts (timelines, sliding volume) keep no state at all: every
  micro-batch adds its own counts to a table, whose readers sum them. A line
  counts in its window however late it comes, and a stream that runs for years
  holds no more than one that has just begun.

Pass ``trigger={"availableNow": True}`` to process what has landed and stop,
or a processing-time trigger to run live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.relay import decode_lines, iso_utc, relay_line
from reelpulse.functions.sentiment import polarity_rounded
from reelpulse.functions.text import preview
from reelpulse.operators.model import predict
from reelpulse.operators.posts import (
    drop_blank_lines, filter_topics, keyword_words, parse_posts, with_lexicon_score,
)
from reelpulse.operators.timeline import pane_counts, sentiment_timeline
from reelpulse.session import move_folder, path_exists
from reelpulse.sinks.models import load_model, stored_versions
from reelpulse.sinks.upsert import batch_writer, summed

SCORE_EVERY = {"processingTime": "5 seconds"}
VOLUME_EVERY = {"processingTime": "10 seconds"}
#: Landed lines are numbered by at most so many tasks.
NUMBERING_TASKS = 4096
SCORED_LOG = (
    "line_id bigint, arrived_at timestamp, full_text string, text string, sentiment_tb string, sentiment_ml string, "
    "polarity double, timestamp string"
)


def accepted_posts(lines: DataFrame) -> DataFrame:
    """Relay lines decoded into ``(line_id, arrived_at, id, full_text,
    timestamp, ts)``; lines that do not yield a post are skipped."""
    return parse_posts(lines).withColumnRenamed("text", "full_text")


def write_decoded(lines: DataFrame, folder: str) -> None:
    """Decode lines in one pass into ``folder/outcome=post`` (posts) and
    ``folder/outcome=rejected`` (lines with their reason)."""
    decoded = decode_lines(lines.select("line_id", "arrived_at", "value")).select(
        "line_id", "arrived_at", "value", "reason", "id", F.col("text").alias("full_text"), "timestamp", "ts",
        F.when(F.col("reason").isNull(), F.lit("post")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    decoded.write.mode("overwrite").partitionBy("outcome").parquet(folder)


def score_lines(lines: DataFrame, lexicon: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored posts of relay lines: preview text, both labels, polarity
    rounded to 3 places, and the post's timestamp string."""
    posts = with_lexicon_score(accepted_posts(lines), lexicon, "full_text")
    posts = predict(posts, model, text="full_text")
    return posts.select(
        "line_id", "arrived_at", "full_text",
        preview("full_text").alias("text"), "sentiment_tb", "sentiment_ml",
        polarity_rounded("lex_score.s", "lex_score.h").alias("polarity"), "timestamp",
    )


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file sink; each micro-batch commits exactly once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", path
    )
    return _start(writer, trigger)


def upsert_to_table(df: DataFrame, keys: list[str], table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, upserting changed rows by ``keys``."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(table, keys)
    )
    return _start(writer, trigger)


def add_to_table(stream: DataFrame, count: Callable[[DataFrame], DataFrame], keys: list[str], table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Add the counts of each micro-batch to a table, to be summed by ``keys``."""
    add = batch_writer(table, keys, combine=summed)
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(lambda batch, batch_id: add(count(batch), batch_id)), trigger)


def publish(stream: DataFrame, transform: Callable[[DataFrame, int], DataFrame], log: str, checkpoint: str,
            trigger: dict | None = None, fmt: str = "parquet", mode: str = "append", **options: str) -> StreamingQuery:
    """Append each micro-batch, transformed as an ordinary DataFrame, to a log.

    A batch has a folder of its own, which gets its name once it is complete,
    so that no reader or follower sees a part of it. One that was written before
    a crash kept the checkpoint from noting it is left as it is when it comes
    again, so every row is seen once. Batches without rows write nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{log}/batch_id={batch_id}"
        if path_exists(spark, folder):
            return
        rows = transform(batch, batch_id).persist()
        if not rows.isEmpty():
            unfinished = f"{log}/_unfinished-{batch_id}"  # Spark's readers pass over such names
            rows.write.mode("overwrite").format(fmt).options(**options).save(unfinished)
            move_folder(spark, unfinished, folder)
        rows.unpersist()

    return _start(stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """The rows published so far; none if no batch had any."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(log)


def follow_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """The rows of a log as a stream, in the order in which they are published."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(log)


def land_lines(lines: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land raw lines with their arrival time and sequence number, unchanged."""
    return append_to_files(lines.select("line_id", "arrived_at", "value"), landing, checkpoint, trigger)


def land_text_lines(lines: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land lines of a source that numbers none, such as text files or a socket.

    A line's number is made of its micro-batch, task and place. Batches are
    counted on after a restart, so later lines have larger numbers and none is
    used twice: there is room for 8 million batches of 4,096 tasks of 268
    million lines. Lines of one batch arrive at the same time.
    """
    def number(batch: DataFrame, batch_id: int) -> DataFrame:
        place = F.monotonically_increasing_id()
        task, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
        line_id = F.lit(batch_id << 40).cast("bigint") + F.shiftleft(task, 28) + row
        return batch.coalesce(NUMBERING_TASKS).select(line_id.alias("line_id"), F.current_timestamp().alias("arrived_at"), "value")

    return publish(lines, number, landing, checkpoint, trigger)


def scored_log(lines: DataFrame, lexicon: DataFrame, model: PipelineModel, log: str, checkpoint: str,
               trigger: dict | None = SCORE_EVERY, fmt: str = "parquet") -> StreamingQuery:
    """Append scored posts to a durable log (``SCORED_LOG``), from which the
    running totals and the timeline can follow without scoring again.

    ``fmt="csv"`` writes the log as CSV part files with a header instead.
    """
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return publish(lines, lambda batch, _: score_lines(batch, lexicon, model), log, checkpoint, trigger, fmt,
                   **(options if fmt == "csv" else {}))


def running_label_counts(scored: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Posts per lexicon label since the start, of posts with ``sentiment_tb``."""
    totals = scored.groupBy(F.col("sentiment_tb").alias("sentiment")).agg(F.count(F.lit(1)).alias("n"))
    return upsert_to_table(totals, ["sentiment"], table, checkpoint, trigger)


def running_keyword_counts(posts: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Occurrences of each keyword since the start, in posts with ``full_text``."""
    totals = keyword_words(posts, "full_text").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return upsert_to_table(totals, ["word"], table, checkpoint, trigger)


def live_timeline(scored: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                  ts: str = "arrived_at", size: str = "5 seconds") -> StreamingQuery:
    """Posts per lexicon label in tumbling windows of ``ts``, as partial counts."""
    return add_to_table(scored, lambda batch: sentiment_timeline(batch, ts, size), ["window_start", "time"], table, checkpoint, trigger)


def sliding_volume(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = VOLUME_EVERY,
                   seconds: int = 10) -> StreamingQuery:
    """Non-blank lines per pane of arrival time, malformed and late ones
    included, as partial counts; sliding windows are made of the panes."""
    return add_to_table(lines, lambda batch: pane_counts(drop_blank_lines(batch), "arrived_at", seconds), ["pane_start"], table, checkpoint, trigger)


def topic_posts(posts: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                keywords: list[str] | None = None) -> StreamingQuery:
    kept = filter_topics(posts, keywords).select("post_id", "author_id", "text", "created_at", "arrived_at")
    return append_to_files(kept, sink, checkpoint, trigger)


def model_labels(lines: DataFrame, model: PipelineModel, sink: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Model label of each accepted line; every micro-batch is scored by one
    ``transform`` of the whole batch."""
    labelled = predict(accepted_posts(lines), model, text="full_text").select("line_id", "sentiment_ml")
    return append_to_files(labelled, sink, checkpoint, trigger)


def labels_of_stored_model(lines: DataFrame, store: str, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Label each accepted line by the newest model in a store, which is looked
    up for every micro-batch, and log the labels with the model's version."""
    def label(batch: DataFrame, _: int) -> DataFrame:
        version = stored_versions(batch.sparkSession, store)[-1]
        posts = predict(accepted_posts(batch), load_model(batch.sparkSession, store, version), text="full_text")
        return posts.select("line_id", F.lit(version).alias("model_version"), "sentiment_ml")

    return publish(lines, label, log, checkpoint, trigger)


def topic_lines(posts: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                keywords: list[str] | None = None) -> StreamingQuery:
    """Pass the posts on tracked topics on as relay lines, in text files that
    ``sources.relay.text_lines`` reads."""
    line = relay_line("post_id", "text", iso_utc("arrived_at")).alias("value")
    return append_to_files(filter_topics(posts, keywords).select(line), folder, checkpoint, trigger, fmt="text")


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to drain their input."""
    for q in queries:
        q.awaitTermination()
