"""CSV readers, staging, report files and the scored-post CSV."""

from __future__ import annotations

import glob
import os

import pytest

from reelpulse.plans.catalog import publish_reports
from reelpulse.sinks.reports import read_lines, write_tsv
from reelpulse.sinks.scored_csv import read_scored_csv, write_scored_csv
from reelpulse.sources.catalog import LARGE_FILE, read_catalog_csv, read_catalog_positional, stage_catalog
from reelpulse.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

HEADER = ",".join(CATALOG_COLUMNS)
# Made-up export records: quoted commas and newlines, doubled quotes, padding,
# an empty quoted field, NULLs, a repeated header, 11 and 13 fields.
RECORDS = [
    's1,Movie,"The ""Cut"", part 1",,"A, B",United States,"March 7, 2024",2001,PG,90 min,Drama,"Line one\nline two, é"',
    's2, Movie ,Plain,,,"",,2002,R,95MIN,"Drama, Comedy",Synopsis',
    HEADER,
    "s3,Movie,Short,,,India,,2003,R,90 min,Drama",
    "s4,Movie,Long,,,India,,2004,R,90 min,Drama,desc,extra",
    "s5,TV Show,Empty last,,,India,,2005,R,1 Season,Drama,",
]


def write_export(tmp_path, records, files=1):
    folder = tmp_path / "export"
    folder.mkdir()
    for i in range(files):
        (folder / f"part-{i}.csv").write_text(HEADER + "\n" + "\n".join(records) + "\n", encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize("large_file", [LARGE_FILE, 0])
def test_header_reader_keeps_values_exactly(spark, tmp_path, large_file):
    rows = {r.show_id: r for r in read_catalog_csv(spark, write_export(tmp_path, RECORDS), large_file=large_file).collect()}
    assert set(rows) == {"s1", "s2", "s3", "s4", "s5"}
    assert rows["s1"].title == 'The "Cut", part 1'
    assert rows["s1"].description == "Line one\nline two, é"
    assert rows["s1"].director is None and rows["s1"].cast == "A, B"
    assert rows["s2"].type == " Movie " and rows["s2"].country == ""
    assert rows["s3"].description is None


@pytest.mark.parametrize("large_file", [LARGE_FILE, 0])
def test_positional_reader_drops_short_records(spark, tmp_path, large_file):
    rows = {r.show_id: r for r in read_catalog_positional(spark, write_export(tmp_path, RECORDS, files=2), large_file).collect()}
    assert set(rows) == {"s1", "s2", "s4", "s5"}
    assert rows["s4"].description == "desc"
    assert rows["s5"].description is None and rows["s2"].country is None
    assert rows["s2"].type == " Movie "
    assert read_catalog_positional(spark, str(tmp_path / "export")).count() == 8


def test_staging_replaces_previous_copy(spark, tmp_path):
    source = write_export(tmp_path, RECORDS)
    target = str(tmp_path / "staged")
    stage_catalog(spark, source, target)
    staged = stage_catalog(spark, source, target)
    assert staged.count() == 5
    assert staged.columns == CATALOG_COLUMNS


def test_tsv_report_is_one_sorted_file(spark, tmp_path):
    df = spark.createDataFrame([("b", "", 2), ("a", "x", 2), ("c", "y", 5)], "genre string, type string, n bigint")
    folder = str(tmp_path / "genre_count")
    write_tsv(df, folder, [("n", False), ("genre", True), ("type", True)])
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read() == "c\ty\t5\na\tx\t2\nb\t\t2\n"
    write_tsv(df.limit(1), folder, [("n", False)], header=["Genre", "Type", "N"])
    lines = [r.line for r in read_lines(spark, folder, "r").orderBy("line_no").collect()]
    assert lines[0] == "Genre\tType\tN" and len(lines) == 2


def test_published_reports(spark, tmp_path):
    rows = [("s1", "Movie", "T", None, None, "A", None, "2000", None, "93 min", "X, Y", None),
            ("s2", " Movie", "T", None, None, "A, B", None, "2001", None, "100 min", "X", None)]
    out = publish_reports(spark, spark.createDataFrame(rows, CATALOG_SCHEMA), str(tmp_path / "out"))
    got = {(r.report, r.line_no): r.line for r in out.collect()}
    assert got[("genre_count", 1)] == "X\tMovie\t2"
    assert got[("duration_avg", 1)] == "Genre\tNombre_Films\tTotal_Minutes\tMoyenne_Minutes"
    assert got[("duration_avg", 2)] == "X\t2\t193\t96.5"
    assert got[("duration_avg", 3)] == "Y\t1\t93\t93.0"
    assert [got[("country_year", i)] for i in (1, 2, 3)] == ["A\t2000\t1", "A\t2001\t1", "B\t2001\t1"]


def test_scored_csv_round_trip(spark, tmp_path):
    # made-up scored posts with quotes, commas, newlines and padding
    rows = [('say "hi", ok', "Positif", "Neutre", 0.25, ""), (" pad\nnext ", "Neutre", "Inconnu", -0.1,
                                                              "2026-03-14T00:00:07.851193")]
    df = spark.createDataFrame(rows, "text string, sentiment_tb string, sentiment_ml string, polarity double, "
                                     "timestamp string")
    folder = str(tmp_path / "results")
    assert write_scored_csv(df, folder)
    header = open(sorted(glob.glob(os.path.join(folder, "part-*.csv")))[0], encoding="utf-8").readline()
    assert header == "text,sentiment_tb,sentiment_ml,polarity,timestamp\n"
    assert sorted(read_scored_csv(spark, folder).collect()) == sorted(df.collect())


def test_scored_csv_writes_nothing_for_no_rows(spark, tmp_path):
    df = spark.createDataFrame([], "text string, sentiment_tb string, sentiment_ml string, polarity double, "
                                   "timestamp string")
    folder = tmp_path / "results"
    assert not write_scored_csv(df, str(folder))
    assert not folder.exists()
