"""Catalog reports that follow a changing set of export files.

A store holds the counts of each file apart, and lists of the files that the
reports cover. A refresh compares the newest list with the files now present,
counts only those that are new or rewritten, and adds a new list. The reports
are the sums over the files of the newest list, so a removed file takes its
counts with it.

The list comes last and appears at once. A refresh that fails before leaves the
reports as they were, and the next one counts the same files again, in place of
what the failed one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.functions.numbers import mean_half_up
from reelpulse.operators.catalog import country_year_counts, genre_duration_totals, genre_type_counts
from reelpulse.session import folder_names, move_folder
from reelpulse.sources.catalog import read_catalog_csv

FILE = "file string, size bigint, modified timestamp"
COVERED = FILE + ", run int"
COUNTS = "file string, report string, key string, sub_key string, n bigint, total_minutes bigint"
REPORTS = "report string, key string, sub_key string, n bigint, total_minutes bigint, avg_minutes double"


def counts_by_file(titles: DataFrame) -> DataFrame:
    """The entries of the three reports, apart for each ``file``."""
    by, none = ("file",), F.lit(None).cast("bigint")
    entry = lambda report, key, sub_key, n, minutes: [F.lit(report).alias("report"), F.col(key).alias("key"), sub_key.alias("sub_key"), F.col(n).alias("n"), minutes.alias("total_minutes")]
    genres = genre_type_counts(titles, by).select("file", *entry("genre_count", "genre", F.col("type"), "n", none))
    countries = country_year_counts(titles, by).select("file", *entry("country_year", "country", F.col("release_year"), "n", none))
    films = genre_duration_totals(titles, by).select("file", *entry("duration_avg", "genre", F.lit(""), "n_films", F.col("total_minutes")))
    return genres.unionByName(countries).unionByName(films)


def _runs(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name.removeprefix("run=")) for name in folder_names(spark, f"{store}/covered") if name.startswith("run="))


def covered_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that the reports cover, with the run that counted each."""
    runs = _runs(spark, store)
    return spark.read.schema(COVERED).parquet(f"{store}/covered/run={runs[-1]}") if runs else spark.createDataFrame([], COVERED)


def refresh_reports(spark: SparkSession, exports: str, store: str) -> int:
    """Bring the store up to date with the CSV files in the folder ``exports``
    and its subfolders. Returns how many files were read."""
    present = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(exports).select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified")).persist()
    before, run = covered_files(spark, store), max(_runs(spark, store), default=0) + 1
    known = present.join(before, ["file", "size", "modified"]).select("file", "size", "modified", "run").persist()
    # a name for each file, as Spark's own list of a table's files
    new = [row.path for row in present.join(known, "file", "left_anti").select("path").collect()]
    if new or known.count() < before.count():
        if new:
            titles = read_catalog_csv(spark, new, with_file=True)
            counts_by_file(titles).write.mode("overwrite").parquet(f"{store}/counts/run={run}")
        now = known.unionByName(present.join(known, "file", "left_anti").drop("path").withColumn("run", F.lit(run)))
        now.coalesce(1).write.mode("overwrite").parquet(f"{store}/covered/_unfinished-{run}")
        move_folder(spark, f"{store}/covered/_unfinished-{run}", f"{store}/covered/run={run}")
    present.unpersist()
    known.unpersist()
    return len(new)


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """The three reports over the files covered: ``report``, ``key``,
    ``sub_key``, ``n`` and, for running times, total and mean minutes."""
    covered = covered_files(spark, store).select("file", "run")
    runs = sorted(row.run for row in covered.select("run").distinct().collect())
    if not runs:
        return spark.createDataFrame([], REPORTS)
    counts = spark.read.schema(COUNTS + ", run int").option("basePath", f"{store}/counts").parquet(*[f"{store}/counts/run={run}" for run in runs])
    totals = counts.join(F.broadcast(covered), ["file", "run"]).groupBy("report", "key", "sub_key").agg(
        F.sum("n").alias("n"), F.sum("total_minutes").alias("total_minutes"))
    return totals.withColumn("avg_minutes", mean_half_up("total_minutes", "n", 2))
