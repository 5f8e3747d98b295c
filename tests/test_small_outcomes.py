"""Jobs on tables that leave them little or nothing, and on changed tables.

The rows are made up for the tests, with results written out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelpulse.operators import timeline as tl
from reelpulse.plans import catalog, model, posts, streams
from reelpulse.sinks.scored_csv import SCORED_SCHEMA, read_scored_csv, write_scored_csv
from reelpulse.tables import CATALOG_SCHEMA, FEED_LINES_SCHEMA, FEED_POSTS_SCHEMA

NOON = dt.datetime(2026, 3, 14, 12)


def title(show: str, kind: str, country: str | None, year: str, genres: str) -> tuple:
    return (show, kind, "t", None, None, country, None, year, None, "90 min", genres, None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("small"))
    titles = [
        title("s1", "Movie", "France, Spain", "2001", "Drama"), title("s2", "Movie", "France", "2001", "Drama, Comedy"),
        title("s3", "TV Show", "Spain", "2000", "Drama"), title("s4", "Movie", "Chad", "2001", "Comedy")]
    feed = [(str(i), 1, text, NOON + dt.timedelta(seconds=s), "en", False, NOON) for i, (text, s) in enumerate(
        [("great python news", 1), ("awful news", 2), ("plain news", 9), ("great python", 9)])]
    lines = [(1, NOON, "{bad"), (2, NOON, "")]
    for name, rows, schema in [
        ("catalog_titles", titles, CATALOG_SCHEMA), ("feed_posts", feed, FEED_POSTS_SCHEMA), ("feed_lines", lines, FEED_LINES_SCHEMA),
        ("sentiment_lexicon", [("great", 800), ("awful", -900)], "word string, milli int"), ("stop_words", [("the",)], "word string"),
        ("labelled_posts", [(1, "great", 1), (2, "awful", 0), (3, "plain", 2)], "text_id bigint, text string, label bigint"),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_catalog_reports_by_hand(spark, tables):
    assert rows(catalog.catalog_rejects(spark, tables)) == []
    assert rows(catalog.yearly_trend(spark, tables)) == [(2000, "TV Show", 1), (2001, "Movie", 3)]
    assert [r[-1] for r in rows(catalog.type_share(spark, tables))] == [75.0, 25.0]
    assert [r[-1] for r in rows(catalog.top_country_share(spark, tables))][-1] in (20.0, 25.0)
    assert rows(catalog.leading_countries_per_year(spark, tables)) == [
        ("2000", 1, "Spain", 1), ("2001", 1, "France", 2), ("2001", 2, "Chad", 1), ("2001", 3, "Spain", 1)]


def test_an_empty_country_list_is_a_value(spark):
    from reelpulse.operators.catalog import approx_catalog_distinct

    raw = spark.createDataFrame([title("a", "Movie", c, "2000", "x") for c in ("", "A", "B", None, "A")], CATALOG_SCHEMA)
    assert tuple(approx_catalog_distinct(raw).first()) == (3, 2, 1)


def test_post_reports_by_hand(spark, tables):
    assert sorted(rows(posts.lexicon_share(spark, tables)))[-1][-1] == 50.0
    assert sorted(rows(posts.topic_sentiment_timeline(spark, tables))) == [(NOON, 1, 0, 0), (NOON + dt.timedelta(seconds=5), 1, 0, 0)]
    assert rows(posts.timeline_means(spark, tables)) == [(1.0, 0.5, 0.5)]
    assert rows(tl.timeline_means(posts.sentiment_timeline(spark, tables).limit(0))) == [(None, None, None)]
    counts = {(r.word, r.sentiment_tb if "sentiment_tb" in r else r[1]): r.n for r in posts.keyword_sentiment_counts(spark, tables).collect()}
    assert counts == {("great", "Positif"): 2, ("python", "Positif"): 2, ("news", "Positif"): 1, ("awful", "Négatif"): 1,
                      ("news", "Négatif"): 1, ("plain", "Neutre"): 1, ("news", "Neutre"): 1}
    assert streams.stream_topic_posts(spark, tables).count() == 2
    assert rows(streams.stream_creation_timeline(spark, tables).orderBy("window_start").drop("time")) == [
        (NOON, 1, 1, 0), (NOON + dt.timedelta(seconds=5), 1, 0, 1)]


def test_streams_without_a_single_post(spark, tables):
    assert {r.sink: r.rows for r in streams.sentiment_stream_app(spark, tables).collect()} == {
        "scored_log": 0, "label_totals": 0, "keyword_totals": 0, "timeline": 0, "sliding_volume": 3, "saved_results": 0}
    assert streams.stream_scored_posts(spark, tables).isEmpty()
    assert streams.running_top_keywords(spark, tables).isEmpty()
    assert streams.stream_recent_timeline(spark, tables).isEmpty()
    assert {r.reason for r in posts.feed_line_rejects(spark, tables).collect()} == {"not_json", "blank"}


def test_earlier_csv_does_not_outlive_an_empty_result(spark, tmp_path):
    folder = str(tmp_path / "csv")
    scored = spark.createDataFrame([("a", "Neutre", "Neutre", 0.0, "")], SCORED_SCHEMA)
    assert not write_scored_csv(scored.limit(0), folder) and not (tmp_path / "csv").exists()
    assert write_scored_csv(scored, folder) and read_scored_csv(spark, folder).count() == 1
    assert not write_scored_csv(scored.limit(0), folder) and read_scored_csv(spark, folder).isEmpty()
    assert not list((tmp_path / "csv").glob("**/*.csv"))


def test_model_follows_its_table(spark, tables):
    first = model.sentiment_model(spark, tables)
    assert model.sentiment_model(spark, tables) is first
    turned = [(1, "great", 0), (2, "awful", 1), (3, "plain", 2)]
    spark.createDataFrame(turned, "text_id bigint, text string, label bigint").write.mode("overwrite").parquet(f"{tables}/labelled_posts.parquet")
    assert {r.post_id: r.sentiment_ml for r in model.predict_sentiment(spark, tables).collect()}["1"] == "Positif"
