"""Operators over short posts: lexicon sentiment, keywords and topics.

They work on batch and streaming DataFrames alike. Scoring is a per-row
expression: the lexicon travels to the tasks inside the plan, so scoring
needs no shuffle and no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions.sentiment import (
    LABEL_NEGATIVE, LABEL_NEUTRAL, LABEL_POSITIVE, is_large, lexicon_lookup, polarity_of,
    sentiment_label, with_joined_sums, with_score_sums,
)
from reelpulse.functions.relay import decode_lines
from reelpulse.functions.text import WHITESPACE_CLASS, is_filled, keyword_piece_ok, keyword_pieces, mentions_any

TOPIC_KEYWORDS = ["python", "bigdata", "machinelearning", "AI"]



def drop_blank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop empty lines and lines of white space only."""
    return lines.where(is_filled(value))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Relay lines ``(line_id, arrived_at, value)`` decoded into posts
    ``(line_id, arrived_at, id, text, timestamp, ts)``; blank lines, invalid
    JSON and records without usable text are skipped."""
    decoded = decode_lines(lines.select("line_id", "arrived_at", "value"))
    return decoded.where(F.col("reason").isNull()).select("line_id", "arrived_at", "id", "text", "timestamp", "ts")


def line_rejects(lines: DataFrame) -> DataFrame:
    """``(line_id, value, reason)`` of the lines that do not yield a post."""
    decoded = decode_lines(lines.select("line_id", "value"))
    return decoded.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def with_text(posts: DataFrame, text: str = "text") -> DataFrame:
    """Posts that have text: not NULL and not ``''`` (blank text counts)."""
    return posts.where(F.col(text).isNotNull() & (F.col(text) != ""))


def with_lexicon_score(posts: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lex_score`` (weighted sum ``s`` and hit count ``h``),
    ``polarity`` (unrounded) and ``sentiment_tb``.

    The lexicon is looked up in the row, without a shuffle, unless it is so
    large that it must be joined. A stream then scores batch by batch, as
    ``streaming.relay.scored_log`` does.
    """
    if not is_large(lexicon):
        scored = with_score_sums(posts, F.col(text), lexicon_lookup(lexicon))
    elif posts.isStreaming:
        raise ValueError("score a stream inside foreachBatch when its lexicon is large")
    else:
        scored = with_joined_sums(posts, text, lexicon)
    s, h = F.col("lex_score.s"), F.col("lex_score.h")
    return scored.withColumn("polarity", polarity_of(s, h)).withColumn("sentiment_tb", sentiment_label(s, h))


def label_counts(scored: DataFrame, label: str, out: str = "sentiment") -> DataFrame:
    """Rows per label, largest first, ties by label."""
    return (
        scored.groupBy(F.col(label).alias(out))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), out)
    )


def keyword_occurrences(posts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per keyword occurrence with its 0-based position ``pos``."""
    keep = keep or []
    return posts.select(*keep, F.posexplode(keyword_pieces(F.col(text))).alias("pos", "word"))


def keyword_words(posts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Keyword occurrences as a flat generator followed by a filter: cheaper
    than building the filtered array when positions are not needed."""
    keep = keep or []
    pieces = posts.select(*keep, F.explode(F.split(F.col(text), WHITESPACE_CLASS + "+")).alias("piece"))
    return pieces.where(keyword_piece_ok(F.col("piece"))).select(*keep, F.lower("piece").alias("word"))


def keyword_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    return keyword_words(posts, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_keywords(posts: DataFrame, k: int = 20, text: str = "text") -> DataFrame:
    return keyword_counts(posts, text).orderBy(F.desc("n"), "word").limit(k)


def approx_top_keywords(posts: DataFrame, k: int = 20, tracked: int = 10000, text: str = "text") -> DataFrame:
    """Frequent-items sketch of the keywords: each task keeps a fixed-size
    summary and only the summaries are merged, so no per-word shuffle."""
    words = keyword_words(posts, text)
    sketch = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return sketch.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("n")
    )


def keyword_sentiment_counts(scored: DataFrame, text: str = "text") -> DataFrame:
    return (
        keyword_words(scored, text, keep=["sentiment_tb"])
        .groupBy("word", "sentiment_tb")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def filter_topics(posts: DataFrame, keywords: list[str] | None = None, lang: str = "en",
                  text: str = "text") -> DataFrame:
    """English non-reposts that mention a tracked keyword as a whole word."""
    keywords = keywords or TOPIC_KEYWORDS
    return posts.where(
        (F.col("lang") == lang)
        & (F.col("is_retweet") == F.lit(False))
        & F.coalesce(mentions_any(F.col(text), keywords), F.lit(False))
    )


def count_label(label: Column, value: str) -> Column:
    return F.count_if(label == F.lit(value))


def label_columns(label: str = "sentiment_tb") -> list[Column]:
    """The three per-label counts of a timeline row."""
    c = F.col(label)
    return [
        count_label(c, LABEL_POSITIVE).alias("pos"),
        count_label(c, LABEL_NEGATIVE).alias("neg"),
        count_label(c, LABEL_NEUTRAL).alias("neu"),
    ]
