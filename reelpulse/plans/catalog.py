"""Catalog jobs over the ``catalog_titles`` table found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.operators import catalog as ops
from reelpulse.functions.numbers import year_as_int
from reelpulse.operators.cleaning import clean_catalog as clean_of, cleaning_counts, rejection_reason
from reelpulse.session import stored, work_dir
from reelpulse.sinks.reports import read_lines, write_tsv
from reelpulse.tables import CATALOG_TITLES, load_spread

DURATION_HEADER = ["Genre", "Nombre_Films", "Total_Minutes", "Moyenne_Minutes"]
REPORT_FOLDERS = ("genre_count", "country_year", "duration_avg")


def titles(spark: SparkSession, tables: str) -> DataFrame:
    """The raw catalog, every field a string as exported."""
    return load_spread(spark, tables, CATALOG_TITLES)


def clean(spark: SparkSession, tables: str) -> DataFrame:
    """The batch path's cleaned catalog (see ``operators.cleaning``)."""
    return clean_of(titles(spark, tables))


def write_genre_report(counts: DataFrame, folder: str) -> None:
    """Genre report file: genre, type, count; largest first."""
    write_tsv(counts, folder, [("n", False), ("genre", True), ("type", True)])


def write_country_report(counts: DataFrame, folder: str) -> None:
    """Country report file: country, year, count; in key order."""
    write_tsv(counts, folder, [("country", True), ("release_year", True)])


def write_duration_report(totals: DataFrame, folder: str) -> None:
    """Duration report file with its header; most films first."""
    write_tsv(totals, folder, [("n_films", False), ("genre", True)], header=DURATION_HEADER)


def publish_reports(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Stage the catalog as Parquet under ``out/staged`` (replacing any old
    copy), write the three reports from the staged copy, and return the
    lines of the three files."""
    staged = f"{out}/staged"
    source.write.mode("overwrite").parquet(staged)
    raw = spark.read.parquet(staged)
    write_genre_report(ops.genre_type_counts(raw), f"{out}/genre_count")
    write_country_report(ops.country_year_counts(raw), f"{out}/country_year")
    write_duration_report(ops.genre_duration_totals(raw), f"{out}/duration_avg")
    parts = [read_lines(spark, f"{out}/{name}", name) for name in REPORT_FOLDERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_catalog_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the catalog and publish the three report files; returns their lines."""
    return publish_reports(spark, titles(spark, tables), work_dir(spark, "catalog-reports"))


def genre_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Genre entries per genre and type over the raw catalog, also written as the genre report."""
    counts = stored(ops.genre_type_counts(titles(spark, tables)), "genre-counts")
    write_genre_report(counts, f"{work_dir(spark, 'reports')}/genre_count")
    return counts


def country_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Titles per listed country and year over the raw catalog, also written as the country report."""
    counts = stored(ops.country_year_counts(titles(spark, tables)), "country-counts")
    write_country_report(counts, f"{work_dir(spark, 'reports')}/country_year")
    return counts


def genre_duration_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Movies, total and mean minutes per genre, also written as the duration report."""
    totals = stored(ops.genre_duration_totals(titles(spark, tables)), "duration-totals")
    write_duration_report(totals, f"{work_dir(spark, 'reports')}/duration_avg")
    return totals


def genre_duration_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Duration totals per genre with the length band used to colour the chart."""
    return ops.with_duration_band(ops.genre_duration_totals(titles(spark, tables)))


def mean_of_genre_means(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted mean of the per-genre mean durations (the chart's reference line)."""
    return ops.mean_of_genre_means(ops.genre_duration_totals(titles(spark, tables)))


def clean_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Titles that pass the batch cleaning, year as an integer."""
    return clean(spark, tables)


def catalog_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the catalog in one pass, writing clean rows and rejected rows
    (with their reason) to separate folders, and return the rejected ones."""
    out = work_dir(spark, "catalog-cleaning")
    split_by_cleaning(titles(spark, tables), out)
    written = spark.read.schema("show_id string, reason string, outcome string").parquet(out)
    return written.where("outcome = 'rejected'").select("show_id", "reason")


def split_by_cleaning(raw: DataFrame, folder: str) -> None:
    """Write ``folder/outcome=clean`` (clean rows, year as an integer) and
    ``folder/outcome=rejected`` (all columns plus the failed rule)."""
    reason = rejection_reason()
    labelled = raw.select(
        *raw.columns, year_as_int("release_year").alias("year"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    labelled.write.mode("overwrite").partitionBy("outcome").parquet(folder)


def leading_countries_per_year(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The leading producing countries of each release year over the raw catalog."""
    return ops.leading_countries(ops.country_year_counts(titles(spark, tables)), k)


def catalog_cleaning_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows before and after the batch cleaning."""
    return cleaning_counts(titles(spark, tables))


def type_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Clean titles per type, largest first."""
    return ops.type_distribution(clean(spark, tables))


def type_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each type among clean titles, in percent."""
    return ops.share_of_total(ops.type_distribution(clean(spark, tables)))


def top_genres(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 most frequent genre entries among clean titles."""
    return ops.top_genres(clean(spark, tables))


def top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 most frequent country entries among clean titles."""
    return ops.top_countries(clean(spark, tables))


def top_country_share(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 leading countries with their share of the ten, in percent."""
    return ops.share_of_total(ops.top_countries(clean(spark, tables)))


def yearly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Clean titles per release year and type, in year order."""
    return ops.yearly_trend(clean(spark, tables))


def longest_genres(spark: SparkSession, tables: str) -> DataFrame:
    """The 12 genres with the longest mean movie duration among those with 20 or more movies."""
    return ops.longest_genres(clean(spark, tables))


def describe_year(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the clean release years."""
    return ops.describe_year(clean(spark, tables))


def catalog_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Headline figures of the raw catalog in one row."""
    return ops.catalog_summary(titles(spark, tables))


def catalog_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Chart data for the whole dashboard: leading genres and countries, running
    times with their mean, and the headline figures."""
    raw = titles(spark, tables)
    reports = [stored(report(raw), "dashboard-report") for report in (ops.genre_type_counts, ops.country_year_counts, ops.genre_duration_totals)]
    return ops.catalog_dashboard(*reports, ops.catalog_summary(raw))


def approx_catalog_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimates of the distinct country lists, countries and genres."""
    return ops.approx_catalog_distinct(titles(spark, tables))


def title_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Running time of every title under the strict and the loose rule."""
    return ops.title_minutes(titles(spark, tables))


def genre_path_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per-genre counts of the report path next to those of the batch path."""
    raw = titles(spark, tables)
    return ops.genre_path_reconciliation(raw, clean_of(raw))


def catalog_batch_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole batch analysis in one long table.

    Columns: ``analysis`` (types, top_genres, yearly_trend, top_countries,
    longest_genres, year_stats), ``key`` and ``sub_key`` naming the group,
    ``n`` its count and ``value`` its measure where there is one (mean
    minutes, or for year_stats one statistic per row).
    """
    c = stored(clean(spark, tables).select("type", "country", "listed_in", "release_year", "duration"), "clean-catalog")

    def part(name: str, df: DataFrame, key: str, sub_key=None, n="n", value=None) -> DataFrame:
        return df.select(
            F.lit(name).alias("analysis"),
            F.col(key).cast("string").alias("key"),
            (F.col(sub_key).cast("string") if sub_key else F.lit(None).cast("string")).alias("sub_key"),
            (F.col(n).cast("bigint") if n else F.lit(None).cast("bigint")).alias("n"),
            (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"),
        )

    stats = ops.describe_year(c)
    year_stats = stats.select(
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in ["mean", "stddev", "min", "max"]
        ])).alias("e"), "n",
    ).select(F.col("e.stat").alias("stat"), "n", F.col("e.v").alias("v"))
    parts = [
        part("types", ops.type_distribution(c), "type"),
        part("top_genres", ops.top_genres(c), "genre"),
        part("yearly_trend", ops.yearly_trend(c), "release_year", "type"),
        part("top_countries", ops.top_countries(c), "country"),
        part("longest_genres", ops.longest_genres(c), "genre", n="n_films", value="avg_duration"),
        part("year_stats", year_stats, "stat", value="v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
