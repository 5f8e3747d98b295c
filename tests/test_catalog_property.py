"""Report-path counts agree with a plain Python count on generated catalog rows."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from reelpulse.operators import catalog as ops
from reelpulse.operators.cleaning import clean_catalog
from reelpulse.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

PADS = ["", " ", "\t", "\xa0", "　"]
NAMES = ["Drama", "drama", "Comedy", "", " ", "Sci-Fi & Fantasy"]
lists = st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(PADS), st.sampled_from(NAMES), st.sampled_from(PADS)),
                                      max_size=4).map(lambda es: ",".join(a + n + b for a, n, b in es)))
years = st.one_of(st.none(), st.sampled_from(["2001", " 1999", "2019.0", "n/a", "", "1949", "2023 ", "１９９９"]))
types = st.one_of(st.none(), st.sampled_from(["Movie", " Movie", "movie", "TV Show", "Movie\xa0"]))
durations = st.one_of(st.none(), st.sampled_from(["90 min", "95MIN", " 93 mins", "3 Seasons", "about 90 min", "1h 35"]))
rows = st.tuples(types, lists, years, lists, durations)


def strict_minutes(d):
    m = re.match(r"([0-9]+)\s*min", d.strip(), re.IGNORECASE) if d is not None else None
    return int(m.group(1)) if m else None


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=30, max_size=120))
def test_report_counts_match_plain_counts(spark, batch):
    data = []
    for i, (t, genres, y, countries, d) in enumerate(batch):
        row = dict.fromkeys(CATALOG_COLUMNS)
        row.update(show_id=f"s{i}", title="T", type=t, listed_in=genres, release_year=y, country=countries, duration=d)
        data.append(tuple(row[c] for c in CATALOG_COLUMNS))
    df = spark.createDataFrame(data, CATALOG_SCHEMA)

    def elements(v):
        return [e.strip() for e in v.split(",") if e.strip()] if v is not None else []

    want_genres = Counter()
    want_countries = Counter()
    want_minutes: dict[str, list[int]] = {}
    for t, genres, y, countries, d in batch:
        if (genres or "").strip() and (y or "").strip():
            for g in elements(genres):
                want_genres[(g, (t or "").strip())] += 1
        ys = (y or "").strip()
        if (countries or "").strip() and re.fullmatch(r"[0-9]+", ys):
            for c in elements(countries):
                want_countries[(c, ys)] += 1
        m = strict_minutes(d)
        if (t or "").strip() == "Movie" and m is not None and (genres or "").strip():
            for g in elements(genres):
                want_minutes.setdefault(g, []).append(m)
    assert {(r.genre, r.type): r.n for r in ops.genre_type_counts(df).collect()} == dict(want_genres)
    assert {(r.country, r.release_year): r.n for r in ops.country_year_counts(df).collect()} == dict(want_countries)
    got = {r.genre: (r.n_films, r.total_minutes) for r in ops.genre_duration_totals(df).collect()}
    assert got == {g: (len(v), sum(v)) for g, v in want_minutes.items()}
    clean = {r.show_id for r in clean_catalog(df).collect()}
    want_clean = set()
    for i, (t, genres, y, countries, d) in enumerate(batch):
        m = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]*)?[\x00-\x20]*", y or "")
        if None not in (t, genres, y, countries) and m and 1950 <= int(m.group(1)) <= 2023:
            want_clean.add(f"s{i}")
    assert clean == want_clean


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lists, min_size=20, max_size=80))
def test_batch_split_matches_python_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, listed_in string")
    got = Counter(r.g for r in ops.explode_list_raw(df, "listed_in", "g").collect())
    want = Counter(e for v in values if v is not None for e in re.split(r",[ \t\n\x0b\f\r]*", v))
    assert got == want
