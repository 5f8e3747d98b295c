"""Every job that SQL can state equals its DuckDB statement, on the sf0.01
tables and on the small tables with nulls, repeats and odd values."""

from __future__ import annotations

import os

import pytest

from reelpulse.plans import catalog, catalog_sql, posts, posts_sql, streams
from tests.compare import duck, ordered_rows, ordered_sql_rows, rows_of, sql_rows
from tests.conftest import data_dir

PAIRS = [
    (catalog.publish_catalog_reports, catalog_sql.CATALOG_REPORT_LINES_SQL),
    (catalog.clean_catalog, catalog_sql.CLEAN_CATALOG_SQL),
    (catalog.catalog_rejects, catalog_sql.CATALOG_REJECTS_SQL),
    (catalog.catalog_cleaning_counts, catalog_sql.CATALOG_CLEANING_COUNTS_SQL),
    (catalog.type_distribution, catalog_sql.TYPE_DISTRIBUTION_SQL),
    (catalog.type_share, catalog_sql.TYPE_SHARE_SQL),
    (catalog.top_country_share, catalog_sql.TOP_COUNTRY_SHARE_SQL),
    (catalog.genre_duration_bands, catalog_sql.GENRE_DURATION_BANDS_SQL),
    (catalog.title_minutes, catalog_sql.TITLE_MINUTES_SQL),
    (catalog.genre_path_reconciliation, catalog_sql.GENRE_PATH_RECONCILIATION_SQL),
    (catalog.genre_type_counts, catalog_sql.GENRE_TYPE_COUNTS_SQL),
    (catalog.country_year_counts, catalog_sql.COUNTRY_YEAR_COUNTS_SQL),
    (catalog.genre_duration_totals, catalog_sql.GENRE_DURATION_TOTALS_SQL),
    (catalog.top_genres, catalog_sql.TOP_GENRES_SQL),
    (catalog.yearly_trend, catalog_sql.YEARLY_TREND_SQL),
    (catalog.top_countries, catalog_sql.TOP_COUNTRIES_SQL),
    (catalog.longest_genres, catalog_sql.LONGEST_GENRES_SQL),
    (catalog.describe_year, catalog_sql.DESCRIBE_YEAR_SQL),
    (catalog.catalog_summary, catalog_sql.CATALOG_SUMMARY_SQL),
    (catalog.mean_of_genre_means, catalog_sql.MEAN_OF_GENRE_MEANS_SQL),
    (catalog.catalog_dashboard, catalog_sql.CATALOG_DASHBOARD_SQL),
    (streams.archive_posts, posts_sql.EARLIEST_POSTS_SQL),
    (streams.land_feed_lines, posts_sql.FEED_LINES_SQL),
    (posts.parse_feed_lines, posts_sql.PARSE_FEED_LINES_SQL),
    (posts.feed_line_rejects, posts_sql.FEED_LINE_REJECTS_SQL),
    (posts.sliding_volume, posts_sql.SLIDING_VOLUME_SQL),
    (posts.filter_topic_posts, posts_sql.FILTER_TOPIC_POSTS_SQL),
    (posts.post_polarity, posts_sql.POST_POLARITY_SQL),
    (posts.post_keywords, posts_sql.POST_KEYWORDS_SQL),
    (posts.top_keywords, posts_sql.TOP_KEYWORDS_SQL),
    (posts.keyword_sentiment_counts, posts_sql.KEYWORD_SENTIMENT_COUNTS_SQL),
    (posts.lexicon_distribution, posts_sql.LEXICON_DISTRIBUTION_SQL),
    (posts.lexicon_share, posts_sql.LEXICON_SHARE_SQL),
    (posts.sentiment_timeline, posts_sql.SENTIMENT_TIMELINE_SQL),
    (posts.recent_timeline, posts_sql.RECENT_TIMELINE_SQL),
    (posts.cumulative_sentiment, posts_sql.CUMULATIVE_SENTIMENT_SQL),
    (posts.cumulative_sentiment_share, posts_sql.CUMULATIVE_SENTIMENT_SHARE_SQL),
    (posts.timeline_means, posts_sql.TIMELINE_MEANS_SQL),
    (posts.topic_sentiment_timeline, posts_sql.TOPIC_SENTIMENT_TIMELINE_SQL),
    (streams.running_sentiment_counts, posts_sql.RUNNING_SENTIMENT_COUNTS_SQL),
    (streams.running_keyword_counts, posts_sql.RUNNING_KEYWORD_COUNTS_SQL),
    (streams.running_top_keywords, posts_sql.RUNNING_TOP_KEYWORDS_SQL),
    (streams.stream_sentiment_timeline, posts_sql.ARRIVAL_TIMELINE_SQL),
    (streams.stream_sliding_volume, posts_sql.SLIDING_VOLUME_SQL),
    (streams.stream_topic_posts, posts_sql.FILTER_TOPIC_POSTS_SQL),
]

# Jobs whose row order is part of the result.
ORDERED = {
    catalog.genre_type_counts, catalog.country_year_counts, catalog.genre_duration_totals,
    catalog.type_distribution, catalog.top_genres, catalog.top_countries, catalog.yearly_trend,
    catalog.longest_genres, posts.top_keywords, posts.lexicon_distribution, posts.recent_timeline,
}

_CONS = {}


def _tables(folder: str) -> str:
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def _con(folder: str):
    if folder not in _CONS:
        _CONS[folder] = duck(_tables(folder))
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_sql(spark, folder, job, sql):
    tables = _tables(folder)
    con = _con(folder)
    result = job(spark, tables)
    if job in ORDERED:
        assert ordered_rows(result) == ordered_sql_rows(con, sql)
    else:
        assert rows_of(result) == sql_rows(con, sql)
