"""Records of CSV files that are read in small blocks, against Python's csv."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from reelpulse.sources.catalog import read_catalog_csv, read_catalog_positional
from reelpulse.sources.csv_records import csv_records
from reelpulse.tables import CATALOG_COLUMNS

BLOCK = "spark.sql.files.maxPartitionBytes"
# pieces of made-up field values, chosen to look like record ends inside quotes
PIECES = ['"', ",", "\n", '",\n"', "word", " ", "é", '""', "\n\n", "x,y", "\r\n"]


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 1,500 bytes, often inside a quoted field."""
    before = {key: spark.conf.get(key) for key in (BLOCK, "spark.sql.files.openCostInBytes")}
    spark.conf.set(BLOCK, "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def made_up_titles(seed, n):
    rng = random.Random(seed)
    field = lambda: "".join(rng.choice(PIECES) for _ in range(rng.choice([1, 1, 2, 5, 9]))) if rng.random() < 0.4 else "plain"
    rows = [[f"s{seed}-{i}"] + [field() for _ in CATALOG_COLUMNS[1:]] for i in range(n)]
    rows[n // 2][-1] = "long, \"text\"\n" * 150  # over several blocks
    return rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fields_equal_those_written(spark, tmp_path, small_blocks, line_end):
    expected = []
    for seed in range(2):
        rows = made_up_titles(seed, 60)
        expected += rows
        with open(tmp_path / f"{seed}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=line_end).writerows([CATALOG_COLUMNS, *rows])
    found = read_catalog_csv(spark, str(tmp_path), with_file=True, large_file=0)
    assert sorted(map(list, found.drop("file").collect())) == sorted(expected)
    assert {row.file[-5:]: row["count"] for row in found.groupBy("file").count().collect()} == {f"{i}.csv": 60 for i in range(2)}


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_blocks):
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([CATALOG_COLUMNS, *made_up_titles(7, 60)])
    lines = spark.read.text(str(tmp_path)).select(F.spark_partition_id().alias("task"))
    assert lines.distinct().count() > 3


@pytest.mark.parametrize("reader", [read_catalog_csv, read_catalog_positional])
def test_a_file_over_half_a_gigabyte_is_not_left_to_one_task(spark, tmp_path, capsys, reader):
    with open(tmp_path / "large.csv", "wb") as out:
        out.truncate(600 << 20)  # takes no space on disk; only the plan is made, nothing is read
    reader(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "FileScan csv" not in plan


def test_stray_quotes_and_empty_lines(spark, tmp_path, small_blocks):
    # a quote inside an unquoted field is text; it opens nothing
    records = ['5" disk,a', 'b,"c\n\nd"', '"e""",f', ' "g,h', '"",""', 'i,"last\nline"']
    (tmp_path / "odd.csv").write_text("k,v\n\n" + "\n".join(records), encoding="utf-8")
    assert sorted(row.record for row in csv_records(spark, str(tmp_path)).collect()) == sorted(records)


def test_files_without_records(spark, tmp_path, small_blocks):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("k,v\n")
    assert csv_records(spark, str(tmp_path)).collect() == []
