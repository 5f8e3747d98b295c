"""Small summaries of the feed that are stored once and combined at will.

A summary's size is bounded, however many posts it covers, and summaries of
neighbouring periods combine into that of the whole: questions about any period
are answered without reading a post again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelpulse.functions.text import mentions_any
from reelpulse.operators.posts import TOPIC_KEYWORDS, filter_topics, keyword_words

#: Words that an hour's summary tracks; counts are then off by less than a thousandth of all.
TRACKED_WORDS = 10_000
#: An audience's sketch keeps 2^14 accounts, and is exact up to as many.
LG_ACCOUNTS = 14


def keyword_summaries(posts: DataFrame, ts: str = "created_at", tracked: int = TRACKED_WORDS) -> DataFrame:
    """``hour`` and ``summary``, a sketch of the hour's frequent keywords."""
    words = keyword_words(posts.withColumn("hour", F.date_trunc("hour", ts)), keep=["hour"])
    return words.groupBy("hour").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("summary"))


def keyword_leaders(summaries: DataFrame, period: str, k: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """The ``k`` leading keywords of every ``period`` (hour, day, week, ...)."""
    combined = summaries.groupBy(F.date_trunc(period, "hour").alias("period_start")).agg(
        F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    top = combined.select("period_start", F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("e"))
    top = top.select(F.lit(period).alias("period"), "period_start", F.col("e.item").alias("word"), F.col("e.count").alias("n"))
    rank = F.row_number().over(Window.partitionBy("period_start").orderBy(F.desc("n"), "word"))
    return top.select("period", "period_start", rank.alias("rank"), "word", "n")


def audience_summaries(posts: DataFrame, topics: list[str] | None = None, ts: str = "created_at") -> DataFrame:
    """``topic``, ``day`` and ``accounts``, a sketch of the accounts that posted
    about the topic on that day."""
    topics = topics or TOPIC_KEYWORDS
    about = F.filter(F.array(*[F.when(mentions_any("text", [topic]), F.lit(topic.lower())) for topic in topics]), lambda t: t.isNotNull())
    rows = filter_topics(posts, topics).select(F.date_trunc("day", ts).alias("day"), "author_id", F.explode(about).alias("topic"))
    return rows.groupBy("topic", "day").agg(F.theta_sketch_agg("author_id", LG_ACCOUNTS).alias("accounts"))


def audience_overlap(summaries: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """How many accounts each two topics have, alone, together and in common,
    over the days in ``summaries``. All pairs of topics are reported."""
    topics = sorted(topic.lower() for topic in topics or TOPIC_KEYWORDS)
    whole = summaries.groupBy("topic").agg(F.theta_union_agg("accounts", LG_ACCOUNTS).alias("accounts"))
    # one row with a sketch for each topic
    row = whole.agg(*[F.max(F.when(F.col("topic") == topic, F.col("accounts"))).alias(f"s{i}") for i, topic in enumerate(topics)])

    def size(*sketches: Column) -> Column:
        return F.coalesce(*[F.theta_sketch_estimate(sketch) for sketch in sketches], F.lit(0).cast("bigint"))

    pairs = []
    for i, j in combinations(range(len(topics)), 2):
        a, b = F.col(f"s{i}"), F.col(f"s{j}")
        pairs.append(F.struct(
            F.lit(topics[i]).alias("topic_a"), F.lit(topics[j]).alias("topic_b"), size(a).alias("n_a"), size(b).alias("n_b"),
            size(F.theta_intersection(a, b)).alias("n_both"), size(F.theta_union(a, b, LG_ACCOUNTS), a, b).alias("n_either")))
    return row.select(F.inline(F.array(*pairs)))
