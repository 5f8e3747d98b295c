"""Reports that follow files as they are added, rewritten and removed."""

from __future__ import annotations

import pytest

from reelpulse.operators import catalog as ops
from reelpulse.sinks import report_store
from reelpulse.sinks.report_store import read_reports, refresh_reports
from reelpulse.sources.catalog import read_catalog_csv
from reelpulse.tables import CATALOG_COLUMNS
from tests.compare import rows_of


def export(rows):
    """A made-up export file."""
    return "\n".join([",".join(CATALOG_COLUMNS), *[f's{i},{kind},t,,,"{country}",,{year},,{minutes} min,"{genres}",d' for i, (kind, country, year, minutes, genres) in enumerate(rows)]]) + "\n"


A = export([("Movie", "India, Japan", 2001, 90, "Drama, Comedy"), ("TV Show", "India", 2002, 10, "Drama")])
B = export([("Movie", "Japan", 2001, 101, "Drama")])
C = export([("Movie", "Peru", 1999, 80, "Silent")])


def full_count(spark, folder):
    titles = read_catalog_csv(spark, [str(path) for path in folder.rglob("*.csv")])
    genres = [("genre_count", r.genre, r.type, r.n, None, None) for r in ops.genre_type_counts(titles).collect()]
    countries = [("country_year", r.country, r.release_year, r.n, None, None) for r in ops.country_year_counts(titles).collect()]
    films = [("duration_avg", r.genre, "", r.n_films, r.total_minutes, r.avg_minutes) for r in ops.genre_duration_totals(titles).collect()]
    return sorted([*genres, *countries, *films], key=str)


def test_reports_equal_a_full_count_after_every_change(spark, tmp_path):
    files, store = tmp_path / "exports", str(tmp_path / "store")
    (files / "more data").mkdir(parents=True)

    def check(read):
        assert refresh_reports(spark, str(files), store) == read
        assert sorted(map(tuple, read_reports(spark, store).collect()), key=str) == full_count(spark, files)
        assert refresh_reports(spark, str(files), store) == 0  # nothing changed since

    assert rows_of(read_reports(spark, store)) == []
    (files / "a.csv").write_text(A)
    (files / "b.csv").write_text(B)
    check(2)
    (files / "more data/c.csv").write_text(C)
    check(1)
    (files / "b.csv").write_text(B + C.split("\n", 1)[1])
    check(1)
    (files / "a.csv").unlink()
    check(0)
    assert len(list((tmp_path / "store/covered").iterdir())) == 4


def test_a_failed_refresh_counts_no_file_twice(spark, tmp_path, monkeypatch):
    files, store = tmp_path / "exports", str(tmp_path / "store")
    files.mkdir()
    (files / "a.csv").write_text(A)
    refresh_reports(spark, str(files), store)
    before = rows_of(read_reports(spark, store))
    (files / "b.csv").write_text(B)
    with monkeypatch.context() as broken:
        broken.setattr(report_store, "move_folder", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_reports(spark, str(files), store)
    assert rows_of(read_reports(spark, store)) == before
    assert refresh_reports(spark, str(files), store) == 1
    assert sorted(map(tuple, read_reports(spark, store).collect()), key=str) == full_count(spark, files)
