"""Stored summaries against exact counts over the posts themselves."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from reelpulse.operators import summaries
from reelpulse.operators.posts import filter_topics, keyword_words
from reelpulse.plans import posts


def exact_counts(spark, tables):
    counts = defaultdict(Counter)
    words = keyword_words(posts.posts(spark, tables), keep=["created_at"])
    for period in ("hour", "day"):
        for row in words.groupBy(F.date_trunc(period, "created_at").alias("start"), "word").count().collect():
            counts[period, row.start][row.word] = row["count"]
    return counts


def test_leaders_of_every_period_stay_within_the_error(spark, sf001):
    got, exact = defaultdict(list), exact_counts(spark, sf001)
    for r in posts.keyword_leaders_by_period(spark, sf001).collect():
        got[r.period, r.period_start].append((r["rank"], -r.n, r.word))
    assert got.keys() == exact.keys()
    for period, counts in exact.items():
        rows, total = sorted(got[period]), sum(counts.values())
        assert [rank for rank, _, _ in rows] == list(range(1, min(20, len(counts)) + 1))
        assert [row[1:] for row in rows] == sorted(set(row[1:] for row in rows))
        cut = sorted(counts.values(), reverse=True)[len(rows) - 1]
        assert all(abs(-n - counts[word]) <= total / 1000 and counts[word] >= cut - total / 500 for _, n, word in rows)


def test_few_tracked_words_still_find_the_leaders(spark):
    texts = [("2026-03-14 10:00:00", "often " * 500 + " ".join(f"word{i:04}" for i in range(900))), ("2026-03-14 11:30:00", "often other other")]
    rows = spark.createDataFrame(texts, "at string, text string").select(F.to_timestamp("at").alias("created_at"), "text")
    stored = summaries.keyword_summaries(rows, tracked=60)
    day = summaries.keyword_leaders(stored, "day", 1, 60).first()
    assert day.word == "often" and abs(day.n - 501) <= 1403 * 3.5 / 64


def test_audiences_equal_exact_sets(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_posts.parquet")
    accounts = {topic.lower(): {r[0] for r in filter_topics(feed, [topic]).select("author_id").distinct().collect()} for topic in ("python", "bigdata", "machinelearning", "AI")}
    expected = [(a, b, len(accounts[a]), len(accounts[b]), len(accounts[a] & accounts[b]), len(accounts[a] | accounts[b])) for a, b in combinations(sorted(accounts), 2)]
    assert sorted(map(tuple, posts.topic_audience_overlap(spark, sf001).collect())) == expected  # exact below 16,384 accounts
    none = summaries.audience_overlap(summaries.audience_summaries(feed.limit(0))).collect()
    assert len(none) == 6 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in none)
