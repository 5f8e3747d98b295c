"""The post archive over several batches, restarts and deliveries out of order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelpulse.sources.relay import feed_posts
from reelpulse.streaming import archive
from reelpulse.tables import FEED_POSTS_SCHEMA, load_table
from tests.compare import rows_of

DRAIN = {"availableNow": True}


def deliver(spark, posts, out):
    """Land posts as files and bring the archive up to date, from its checkpoint."""
    posts.write.mode("append").parquet(f"{out}/feed")
    archive.log_deliveries(feed_posts(spark, f"{out}/feed", max_files_per_trigger=2), f"{out}/log", f"{out}/ck1", DRAIN).awaitTermination()
    archive.archive_posts(spark, f"{out}/log", f"{out}/posts", f"{out}/ck2", DRAIN).awaitTermination()
    return archive.archived_posts(spark, f"{out}/posts")


def test_a_second_delivery_of_the_whole_feed_changes_nothing(spark, sf0001, tmp_path):
    feed, out = load_table(spark, sf0001, "feed_posts"), str(tmp_path)
    noon = dt.datetime(2026, 3, 15)
    for part in (feed.where(F.col("arrived_at") < noon), feed.where(F.col("arrived_at") >= noon)):
        got = deliver(spark, part.repartitionByRange(4, "arrived_at"), out)
    first = rows_of(got)
    assert first == rows_of(archive.earliest(feed)) and got.count() == feed.select("post_id").distinct().count()
    again = feed.withColumn("arrived_at", F.col("arrived_at") + F.expr("interval 3 days")).withColumn("text", F.lit("changed"))
    assert rows_of(deliver(spark, again.repartition(3), out)) == first
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/posts").count() == len(first)


def test_an_earlier_delivery_that_comes_late_is_taken(spark, tmp_path):
    def post(post_id, day, text):
        return post_id, 1, text, dt.datetime(2026, 3, 1), "en", False, dt.datetime(2026, 3, day)

    rows = [[post("a", 9, "ninth"), post("b", 9, None)], [post("a", 7, "seventh"), post("a", 8, "eighth"), post("c", 7, "")], [post("a", 5, "fifth"), post("b", 9, None)]]
    for part in rows:
        got = deliver(spark, spark.createDataFrame(part, FEED_POSTS_SCHEMA).coalesce(1), str(tmp_path))
    assert sorted((r.post_id, r.text) for r in got.collect()) == [("a", "fifth"), ("b", None), ("c", "")]
