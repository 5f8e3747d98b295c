"""Post jobs over ``feed_posts``, ``feed_lines`` and ``sentiment_lexicon``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.operators import posts as ops
from reelpulse.operators import summaries as summary_ops
from reelpulse.operators import timeline as tl
from reelpulse.session import stored, work_dir
from reelpulse.streaming.relay import accepted_posts, write_decoded
from reelpulse.tables import FEED_LINES, FEED_POSTS, SENTIMENT_LEXICON, load_spread, load_table


def posts(spark: SparkSession, tables: str) -> DataFrame:
    """Feed posts that have text; every row counts, repeats included."""
    return ops.with_text(load_spread(spark, tables, FEED_POSTS))


def lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """The sentiment lexicon: word and score in thousandths."""
    return load_table(spark, tables, SENTIMENT_LEXICON)


def scored_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts with their lexicon sums, polarity and label."""
    return ops.with_lexicon_score(posts(spark, tables), lexicon(spark, tables))


def post_polarity(spark: SparkSession, tables: str) -> DataFrame:
    """Unrounded lexicon polarity and label of every post."""
    return scored_posts(spark, tables).select("post_id", "arrived_at", "polarity", "sentiment_tb")


def post_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """One row per keyword occurrence, with its position in the post."""
    occ = ops.keyword_occurrences(posts(spark, tables), keep=["post_id", "arrived_at"])
    return occ.select("post_id", "arrived_at", F.col("pos").cast("int").alias("pos"), "word")


def top_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent keywords over all posts."""
    return ops.top_keywords(posts(spark, tables))


def approx_top_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of the 20 most frequent keywords."""
    return ops.approx_top_keywords(posts(spark, tables))


def keyword_sentiment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Keyword occurrences split by the lexicon label of their post."""
    return ops.keyword_sentiment_counts(scored_posts(spark, tables))


def lexicon_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per lexicon label, largest first."""
    return ops.label_counts(scored_posts(spark, tables), "sentiment_tb")


def lexicon_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of posts per lexicon label, in percent."""
    from reelpulse.operators.catalog import share_of_total

    return share_of_total(ops.label_counts(scored_posts(spark, tables), "sentiment_tb"))


def filter_topic_posts(spark: SparkSession, tables: str) -> DataFrame:
    """English non-repost posts that mention a tracked topic."""
    feed = load_spread(spark, tables, FEED_POSTS)
    return ops.filter_topics(feed).select("post_id", "author_id", "text", "created_at", "arrived_at")


def sentiment_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per lexicon label in 5-second windows of creation time."""
    return tl.sentiment_timeline(scored_posts(spark, tables), "created_at")


def recent_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """The latest 50 non-empty windows of the timeline, oldest first."""
    return tl.recent_windows(sentiment_timeline(spark, tables))


def cumulative_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of each label over the timeline."""
    return tl.cumulative_counts(stored(sentiment_timeline(spark, tables).drop("time"), "timeline"))


def cumulative_sentiment_share(spark: SparkSession, tables: str) -> DataFrame:
    """Running share of each label over the timeline, in percent."""
    return tl.cumulative_share(cumulative_sentiment(spark, tables))


def timeline_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean posts per non-empty window for each label."""
    return tl.timeline_means(sentiment_timeline(spark, tables))


def topic_sentiment_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """The sentiment timeline of the tracked-topic posts only."""
    topics = ops.with_text(ops.filter_topics(load_spread(spark, tables, FEED_POSTS)))
    scored = ops.with_lexicon_score(topics, lexicon(spark, tables))
    return tl.sentiment_timeline(scored, "created_at").select("window_start", "pos", "neg", "neu")


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The relay lines as received."""
    return load_spread(spark, tables, FEED_LINES)


def parse_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Posts decoded from the relay lines."""
    return accepted_posts(lines(spark, tables)).select(
        "line_id", "id", F.col("full_text").alias("text"), "timestamp", "ts", "arrived_at"
    )


def feed_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the lines once, writing parsed posts and rejected lines (with
    their reason) to separate folders, and return the rejected lines."""
    out = work_dir(spark, "relay-parse")
    write_decoded(lines(spark, tables), out)
    written = spark.read.schema("line_id bigint, value string, reason string, outcome string").parquet(out)
    return written.where("outcome = 'rejected'").select("line_id", "value", "reason")


def sliding_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank relay lines per 30-second window sliding every 10 seconds."""
    return tl.sliding_counts(ops.drop_blank_lines(lines(spark, tables)), "arrived_at")


def keyword_leaders_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Leading keywords of every hour and day, from one stored summary per hour."""
    summaries = stored(summary_ops.keyword_summaries(posts(spark, tables)), "keyword-summaries")
    return summary_ops.keyword_leaders(summaries, "hour").unionByName(summary_ops.keyword_leaders(summaries, "day"))


def topic_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Sizes and overlaps of the topics' audiences, from one stored summary per topic and day."""
    feed = load_spread(spark, tables, FEED_POSTS)
    return summary_ops.audience_overlap(stored(summary_ops.audience_summaries(feed), "audience-summaries"))
