"""An archive of posts that keeps the earliest delivery of each.

Feeds deliver posts again, minutes or days later. Two streams sort that out:

* ``log_deliveries`` writes the posts of every micro-batch once each to a log;
* ``archive_posts`` remembers for every post when it was first delivered and in
  which batch of the log, and appends the rows of new posts to the archive.

Stream state holds an id and a few numbers for a post, never its text. A later
delivery changes nothing. An earlier one that comes late, from a feed that is
out of order, is appended with a mark, and readers take it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from reelpulse.streaming.relay import follow_log, publish, read_log
from reelpulse.tables import FEED_POSTS_SCHEMA

DELIVERIES = FEED_POSTS_SCHEMA + ", landed bigint"
ARCHIVED = FEED_POSTS_SCHEMA + ", earlier boolean"
#: Up to this many ids are sent to every executor.
MAX_SENT_IDS = 200_000


def earliest(posts: DataFrame) -> DataFrame:
    """The earliest delivery of each post."""
    values = [c for c in posts.columns if c != "post_id"]
    first = posts.groupBy("post_id").agg(F.min_by(F.struct(*values), "arrived_at").alias("first"))
    return first.select("post_id", "first.*").select(posts.columns)


def log_deliveries(posts: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log each micro-batch's earliest delivery of every post in it."""
    return publish(posts, lambda batch, batch_id: earliest(batch).withColumn("landed", F.lit(batch_id).cast("bigint")), log, checkpoint, trigger)


def archive_posts(spark: SparkSession, log: str, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the posts that are new in the log of deliveries to the archive."""
    deliveries = follow_log(spark, log, DELIVERIES).select("post_id", "arrived_at", "landed", F.current_timestamp().alias("seen"))
    # the time of a micro-batch is the same for all its rows, and when it is repeated
    first = F.min(F.struct("arrived_at", "landed", "seen")).alias("first")
    posts = deliveries.groupBy("post_id").agg(first, F.min("seen").alias("since"), F.max("seen").alias("now"))

    def rows_of(changed: DataFrame, _: int) -> DataFrame:
        new = changed.where("first.seen = now").select("post_id", "first.landed", (F.col("since") < F.col("now")).alias("earlier")).persist()
        low, high = new.agg(F.min("landed"), F.max("landed")).first()
        logged = read_log(changed.sparkSession, log, DELIVERIES).where(F.col("landed").between(low, high))
        return logged.join(new, ["post_id", "landed"]).drop("landed")

    return publish(posts, rows_of, archive, checkpoint, trigger, mode="update")


def archived_posts(spark: SparkSession, archive: str) -> DataFrame:
    """One row for each post archived so far."""
    rows = read_log(spark, archive, ARCHIVED)
    replaced = earliest(rows.where("earlier").drop("earlier"))
    n = replaced.count()
    if not n:
        return rows.drop("earlier")
    ids = replaced.select("post_id")
    kept = rows.where("not earlier").drop("earlier").join(broadcast(ids) if n <= MAX_SENT_IDS else ids, "post_id", "left_anti")
    return kept.unionByName(replaced)
