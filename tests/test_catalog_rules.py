"""Cleaning and report rules of the two catalog paths on hand-made rows."""

from __future__ import annotations

from pyspark.sql import Row

from reelpulse.operators import catalog as ops
from reelpulse.operators.cleaning import catalog_rejects, clean_catalog, cleaning_counts
from reelpulse.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

BASE = dict(show_id="s1", type="Movie", title="T", director=None, cast=None, country="A",
            date_added="March 7, 2024", release_year="2000", rating="PG", duration="90 min",
            listed_in="X", description="d")


def titles(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, show_id=f"s{i}")
        row.update(change)
        rows.append(tuple(row[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_batch_cleaning_rules(spark):
    df = titles(spark, {}, {"country": None}, {"type": None}, {"listed_in": None}, {"release_year": None},
                {"release_year": "n/a"}, {"release_year": "1949"}, {"release_year": "2024"},
                {"release_year": "1950"}, {"release_year": "2023"}, {"release_year": " 2019"},
                {"release_year": "2019.0"}, {"country": ""})
    kept = {r.show_id: r.release_year for r in clean_catalog(df).collect()}
    assert kept == {"s0": 2000, "s8": 1950, "s9": 2023, "s10": 2019, "s11": 2019, "s12": 2000}
    reasons = {r.show_id: r.reason for r in catalog_rejects(df).collect()}
    assert reasons == {"s1": "missing_country", "s2": "missing_type", "s3": "missing_listed_in",
                       "s4": "missing_release_year", "s5": "bad_year", "s6": "year_out_of_range",
                       "s7": "year_out_of_range"}
    assert cleaning_counts(df).first() == Row(n_raw=13, n_clean=6)


def test_first_failing_rule_wins(spark):
    df = titles(spark, {"type": None, "country": None, "release_year": "n/a"})
    assert catalog_rejects(df).first().reason == "missing_type"


def test_report_path_keeps_what_batch_path_drops(spark):
    df = titles(spark, {"country": None}, {"type": None}, {"listed_in": None}, {"release_year": None},
                {"release_year": "n/a"}, {"release_year": "1949"})
    genres = {(r.genre, r.type): r.n for r in ops.genre_type_counts(df).collect()}
    # no country and year 1949 count; a missing type is the group ''
    assert genres == {("X", "Movie"): 3, ("X", ""): 1}
    countries = {(r.country, r.release_year): r.n for r in ops.country_year_counts(df).collect()}
    assert countries == {("A", "2000"): 2, ("A", "1949"): 1}
    totals = ops.genre_duration_totals(df).collect()
    assert [(r.genre, r.n_films) for r in totals] == [("X", 4)]


def test_padding_and_lists(spark):
    df = titles(spark, {"type": " Movie", "country": "A, B,", "listed_in": "X ,X"})
    assert [(r.genre, r.type, r.n) for r in ops.genre_type_counts(df).collect()] == [("X", "Movie", 2)]
    clean = clean_catalog(df)
    assert sorted((r.country, r.n) for r in ops.top_countries(clean).collect()) == [("", 1), ("A", 1), ("B", 1)]
    assert sorted((r.genre, r.n) for r in ops.top_genres(clean).collect()) == [("X", 1), ("X ", 1)]
    assert [(r.type, r.n) for r in ops.type_distribution(clean).collect()] == [(" Movie", 1)]
    assert ops.longest_genres(clean, min_films=1).count() == 0


def test_tab_and_no_break_space_are_stripped(spark):
    df = titles(spark, {"type": "\tMovie ", "listed_in": "　X\t, Y"})
    rows = sorted((r.genre, r.type) for r in ops.genre_type_counts(df).collect())
    assert rows == [("X", "Movie"), ("Y", "Movie")]


def test_durations(spark):
    df = titles(spark, {"duration": "95MIN"}, {"duration": "95 mins"}, {"duration": " 93 min"},
                {"duration": "3 Seasons"}, {"duration": "about 90 min"}, {"duration": "1h 35"},
                {"duration": None}, {"duration": "unknown"})
    got = [(r.minutes_strict, r.minutes_loose) for r in ops.title_minutes(df).orderBy("show_id").collect()]
    assert got == [(95, 95), (95, 95), (93, 93), (None, 3), (None, 90), (None, 1), (None, None), (None, None)]


def test_rounded_mean_is_half_up(spark):
    # 107/40 = 2.675 and 801/8 = 100.125 sit on ties
    rows = [{"listed_in": "G", "duration": f"{m} min"} for m in [2] * 13 + [3] * 27]
    df = titles(spark, *rows)
    assert ops.genre_duration_totals(df).first().avg_minutes == 2.68
    df2 = titles(spark, *([{"listed_in": "H", "duration": "100 min"}] * 7 + [{"listed_in": "H", "duration": "101 min"}]))
    assert ops.genre_duration_totals(df2).first().avg_minutes == 100.13


def test_longest_genres_threshold_counts_missing_minutes(spark):
    rows = [{"listed_in": "Long", "duration": "200 min"}] * 19 + [{"listed_in": "Long", "duration": None}]
    rows += [{"listed_in": "Short", "duration": "80 min"}] * 19
    got = ops.longest_genres(clean_catalog(titles(spark, *rows))).collect()
    assert [(r.genre, r.avg_duration, r.n_films) for r in got] == [("Long", 200.0, 20)]


def test_top_k_ties_go_to_smaller_key(spark):
    rows = [{"listed_in": g} for g in "ABCDEFGHIJKLMNOPQ"]
    got = ops.top_genres(clean_catalog(titles(spark, *rows))).collect()
    assert [r.genre for r in got] == list("ABCDEFGHIJKLMNO")


def test_empty_catalog(spark):
    df = spark.createDataFrame([], CATALOG_SCHEMA)
    assert ops.genre_type_counts(df).count() == 0
    assert cleaning_counts(df).first() == Row(n_raw=0, n_clean=0)
    stats = ops.describe_year(clean_catalog(df)).first()
    assert stats.n == 0 and stats.mean is None
    assert ops.mean_of_genre_means(ops.genre_duration_totals(df)).first().mean_minutes is None


def test_summary_counts_elements_and_lists(spark):
    df = titles(spark, {"country": "A, B"}, {"country": "B,A", "release_year": "1925"},
                {"country": None, "type": " TV Show", "release_year": "n/a"})
    r = ops.catalog_summary(df).first()
    assert (r.n, r.n_movies, r.n_shows, r.n_country_lists, r.n_countries, r.n_genres) == (3, 2, 1, 2, 2, 1)
    assert (r.first_year, r.last_year) == (1925, 2000)


def test_duration_bands(spark):
    totals = spark.createDataFrame([("a", 1, 95, 95.0), ("b", 1, 90, 90.0), ("c", 1, 89, 89.99)],
                                   "genre string, n_films bigint, total_minutes bigint, avg_minutes double")
    got = {r.genre: r.band for r in ops.with_duration_band(totals).collect()}
    assert got == {"a": "long", "b": "medium", "c": "short"}


def test_named_cleaning_steps(spark):
    from reelpulse.operators.cleaning import (
        drop_incomplete, filter_type, filter_year_range, require_digits, require_nonblank,
    )

    df = titles(spark, {}, {"country": None}, {"release_year": " 1960 "}, {"release_year": "19x"},
                {"type": " Movie"}, {"listed_in": "\t"})
    assert drop_incomplete(df, ["country"]).count() == 5
    assert sorted(r.release_year for r in filter_year_range(df, 1950, 1999).collect()) == [1960]
    assert require_digits(df, "release_year").count() == 5
    assert require_nonblank(df, ["listed_in", "country"]).count() == 4
    assert filter_type(df, "Movie").count() == 5
    assert filter_type(df, "Movie", strip=True).count() == 6
    with_minutes = ops.with_minutes_loose(ops.with_minutes_strict(titles(spark, {"duration": "2 Seasons"})))
    assert (with_minutes.first().minutes, with_minutes.first().duration_min) == (None, 2)
    exploded = ops.explode_list_trimmed(titles(spark, {"listed_in": " A,, B ,"}), "listed_in", "g")
    assert [r.g for r in exploded.collect()] == ["A", "B"]
    raw = ops.explode_list_raw(titles(spark, {"listed_in": " A,, B ,"}), "listed_in", "g")
    assert [r.g for r in raw.collect()] == [" A", "", "B ", ""]
