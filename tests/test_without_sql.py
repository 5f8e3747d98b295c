"""Jobs that SQL cannot fully state, checked by brute force and by laws."""

from __future__ import annotations

import struct

from reelpulse.operators import model as ml
from reelpulse.plans import catalog, model, posts, posts_sql
from tests.compare import duck, rows_of, sql_rows


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32 (signed result), written out for the check."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_term_buckets_by_brute_force(spark, sf001):
    texts = model.labelled_texts(spark, sf001)
    stops = model.stops(spark, sf001)
    got = {(r.text_id, r.bucket): r.tf for r in ml.hashed_term_counts(texts, stops).collect()}
    expected: dict[tuple[int, int], float] = {}
    for r in ml.remove_stop_words(texts, stops).collect():
        for term in r.filtered:
            key = (r.text_id, murmur3_32(term.encode("utf-8")) % 1000)
            expected[key] = expected.get(key, 0.0) + 1.0
    assert got == expected


def test_scored_posts_match_statement_apart_from_model(spark, sf001):
    got = model.score_posts(spark, sf001).drop("sentiment_ml")
    assert rows_of(got) == sql_rows(duck(sf001), posts_sql.SCORED_POSTS_WITHOUT_MODEL_SQL)


def test_batch_report_parts_equal_single_jobs(spark, sf001):
    report = catalog.catalog_batch_report(spark, sf001)
    types = {(r.key, r.n) for r in report.where("analysis = 'types'").collect()}
    assert types == {(r.type, r.n) for r in catalog.type_distribution(spark, sf001).collect()}
    genres = {(r.key, r.n) for r in report.where("analysis = 'top_genres'").collect()}
    assert genres == {(r.genre, r.n) for r in catalog.top_genres(spark, sf001).collect()}
    stats = {r.key: r.value for r in report.where("analysis = 'year_stats'").collect()}
    desc = catalog.describe_year(spark, sf001).first()
    assert stats["min"] == desc["min"] and stats["max"] == desc["max"]


def test_stream_app_counts(spark, sf0001):
    from reelpulse.plans import streams

    sinks = {r.sink: r.rows for r in streams.sentiment_stream_app(spark, sf0001).collect()}
    accepted = posts.parse_feed_lines(spark, sf0001).count()
    assert sinks["scored_log"] == accepted == sinks["saved_results"]
    from reelpulse.operators.posts import parse_posts, with_lexicon_score

    scored = with_lexicon_score(parse_posts(posts.lines(spark, sf0001)), posts.lexicon(spark, sf0001))
    assert sinks["label_totals"] == scored.select("sentiment_tb").distinct().count()
    assert sinks["sliding_volume"] == posts.sliding_volume(spark, sf0001).count()


def test_written_csv_equals_scored_lines(spark, sf0001):
    from reelpulse.streaming.relay import score_lines

    back = model.write_scored_csv(spark, sf0001)
    scored = score_lines(posts.lines(spark, sf0001), posts.lexicon(spark, sf0001), model.sentiment_model(spark, sf0001))
    assert rows_of(back) == rows_of(scored.select("text", "sentiment_tb", "sentiment_ml", "polarity", "timestamp"))
