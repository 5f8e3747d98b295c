"""Catalog reports.

``titles`` is the raw catalog (all strings); ``clean`` is the output of
``cleaning.clean_catalog``. The report-path functions (``genre_type_counts``,
``country_year_counts``, ``genre_duration_totals``) strip values and split
lists on bare commas; the batch-path functions split at a comma plus the
white space after it and compare values exactly as stored. Every grouping is
a hash aggregate with a partial stage before its shuffle, so a country on a
third of all rows is pre-counted inside each task rather than sent whole to
one reducer. Ties in every ordering are broken by the group keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelpulse.functions.numbers import digits_only, int_div, mean_half_up, minutes_loose, minutes_strict
from reelpulse.functions.text import split_list_raw, ustrip
from reelpulse.operators.cleaning import filter_type, require_digits, require_nonblank


def explode_list_trimmed(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row per stripped, non-empty comma-separated element of ``column``;
    repeats are kept."""
    exploded = df.withColumn(out, F.explode(F.split(F.col(column), ",")))
    return exploded.withColumn(out, ustrip(out)).where(F.col(out) != "")


def explode_list_raw(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row per element of ``column`` split at a comma plus the white space
    after it; padding, repeats and empty elements are kept."""
    return df.withColumn(out, F.explode(split_list_raw(column)))


def with_minutes_strict(df: DataFrame, column: str = "duration", out: str = "minutes") -> DataFrame:
    """Add ``out``: minutes of a ``N min`` duration, else NULL."""
    return df.withColumn(out, minutes_strict(column))


def with_minutes_loose(df: DataFrame, column: str = "duration", out: str = "duration_min") -> DataFrame:
    """Add ``out``: the first number in the duration, whatever its unit."""
    return df.withColumn(out, minutes_loose(column))


def top_k(df: DataFrame, measure: str, keys: list[str], k: int) -> DataFrame:
    """Largest ``k`` rows by ``measure`` (NULLs last), ties by ``keys``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in keys]).limit(k)


# --- report path -----------------------------------------------------------

def genre_type_counts(titles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Genre entries per (genre, stripped type) over rows with genres and a
    year; apart for each value of the columns ``by``."""
    used = require_nonblank(titles, ["listed_in", "release_year"]).select(
        *by, "listed_in", F.coalesce(ustrip("type"), F.lit("")).alias("type")
    )
    return (
        explode_list_trimmed(used, "listed_in", "genre")
        .groupBy(*by, "genre", "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "genre", "type")
    )


def country_year_counts(titles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Titles per (country element, year text) over rows with a country and
    an all-digit year; no range check. Apart for each value of ``by``."""
    used = require_digits(require_nonblank(titles, ["country"]), "release_year").select(
        *by, "country", ustrip("release_year").alias("release_year")
    )
    return (
        explode_list_trimmed(used, "country", "country")
        .groupBy(*by, "country", "release_year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("country", "release_year")
    )


def genre_duration_totals(titles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Movies, total and mean minutes per genre; movies need ``N min``. Apart
    for each value of ``by``."""
    movies = with_minutes_strict(
        require_nonblank(filter_type(titles, "Movie", strip=True), ["listed_in"]).select(*by, "listed_in", "duration")
    ).where(F.col("minutes").isNotNull())
    return (
        explode_list_trimmed(movies, "listed_in", "genre")
        .groupBy(*by, "genre")
        .agg(F.count(F.lit(1)).alias("n_films"), F.sum("minutes").alias("total_minutes"))
        .withColumn("avg_minutes", mean_half_up("total_minutes", "n_films", 2))
        .orderBy(F.desc("n_films"), "genre")
    )


def with_duration_band(totals: DataFrame, medium_from: float = 90, long_from: float = 95) -> DataFrame:
    """Length band of each genre's rounded mean, as used to colour charts."""
    avg = F.col("avg_minutes")
    band = F.when(avg >= long_from, "long").when(avg >= medium_from, "medium").otherwise("short")
    return totals.withColumn("band", band)


def mean_of_genre_means(totals: DataFrame) -> DataFrame:
    """Plain mean of the per-genre rounded means, every genre weighing the same.

    The rounded means are whole hundredths, so the mean is one division of
    integer sums and comes out the same in every engine.
    """
    units = int_div(200 * F.col("total_minutes") + F.col("n_films"), 2 * F.col("n_films"))
    return totals.agg(
        (F.sum(units).cast("double") / (F.count(F.lit(1)) * 100).cast("double")).alias("mean_minutes")
    )


def catalog_summary(titles: DataFrame) -> DataFrame:
    """Headline figures of the raw catalog in one row.

    The two element counts explode lists and run as scalar subqueries next
    to the main one-pass aggregate, so no table is joined or collected.
    """
    year = F.when(digits_only("release_year"), ustrip("release_year").try_cast("int"))
    kind = ustrip("type")
    countries = explode_list_trimmed(titles.select("country"), "country", "e").agg(F.count_distinct("e"))
    genres = explode_list_trimmed(titles.select("listed_in"), "listed_in", "e").agg(F.count_distinct("e"))
    return titles.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kind == "Movie").alias("n_movies"),
        F.count_if(kind == "TV Show").alias("n_shows"),
        F.count_distinct("country").alias("n_country_lists"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    ).select(
        "n", "n_movies", "n_shows", "n_country_lists",
        countries.scalar().alias("n_countries"), genres.scalar().alias("n_genres"),
        "first_year", "last_year",
    )


def approx_catalog_distinct(titles: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimates of the distinct country lists, countries and genres.

    HLL sketches are mergeable and fixed in size (2^lg_k registers), so the
    count needs no shuffle of the values themselves; below a few hundred
    values the sketch keeps exact coupons and its estimate is exact.
    """
    def estimate(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)))

    countries = explode_list_trimmed(titles.select("country"), "country", "e")
    genres = explode_list_trimmed(titles.select("listed_in"), "listed_in", "e")
    # sketches leave out the empty string, which is a value like others
    lists = titles.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("country", lg_k)).alias("n"),
        F.coalesce(F.max(F.col("country") == ""), F.lit(False)).cast("bigint").alias("empty"))
    return lists.select(
        (F.col("n") + F.col("empty")).alias("n_country_lists"),
        estimate(countries, "e").scalar().alias("n_countries"),
        estimate(genres, "e").scalar().alias("n_genres"),
    )


def leading_countries(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most titles in each year of ``country_year_counts``,
    ranked from 1; equal counts go by country."""
    order = Window.partitionBy("release_year").orderBy(F.desc("n"), "country")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("release_year", "rank", "country", "n").orderBy("release_year", "rank")


def catalog_dashboard(genres: DataFrame, countries: DataFrame, durations: DataFrame, summary: DataFrame) -> DataFrame:
    """The dashboard's charts in one table, an element a row, from the three
    reports (``genre_type_counts``, ``country_year_counts``,
    ``genre_duration_totals``) and ``catalog_summary``."""
    by_value = Window.partitionBy(F.lit(0)).orderBy(F.desc("value"), "label")

    def panel(name: str, rows: DataFrame, position: Column | None = None, pct: Column | None = None, band: Column | None = None) -> DataFrame:
        return rows.select(
            F.lit(name).alias("panel"), (F.row_number().over(by_value) if position is None else position).cast("int").alias("position"),
            "label", F.col("value").cast("double").alias("value"), (F.lit(None) if pct is None else pct).cast("double").alias("pct"),
            (F.lit(None) if band is None else band).cast("string").alias("band"))

    leading = lambda counts, key: top_k(counts.groupBy(F.col(key).alias("label")).agg(F.sum("n").alias("value")), "value", ["label"], 10)
    films = with_duration_band(durations).select(F.col("genre").alias("label"), F.col("avg_minutes").alias("value"), "band")
    figures = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for i, c in enumerate(summary.columns, 1)]
    mean = mean_of_genre_means(durations).select(F.lit("mean").alias("label"), F.col("mean_minutes").alias("value"))
    panels = [
        panel("genres", leading(genres, "genre")),
        panel("countries", share_of_total(leading(countries, "country"), "value"), pct=F.col("pct")),
        panel("durations", films, band=F.col("band")),
        panel("duration_mean", mean, F.lit(1)),
        panel("summary", summary.select(F.inline(F.array(*figures))), F.col("position")),
    ]
    return reduce(DataFrame.unionByName, panels)


# --- batch path --------------------------------------------------------------

def type_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("type").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "type")


def share_of_total(counts: DataFrame, measure: str = "n", out: str = "pct") -> DataFrame:
    """Add each row's percentage of the measure's total over all rows.

    Meant for small aggregated tables (a pie chart's slices): the total is a
    window over the whole table.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return counts.withColumn(out, F.lit(100.0) * F.col(measure) / total)


def top_genres(clean: DataFrame, k: int = 15) -> DataFrame:
    counts = explode_list_raw(clean.select("listed_in"), "listed_in", "genre").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k(counts, "n", ["genre"], k)


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    counts = explode_list_raw(clean.select("country"), "country", "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k(counts, "n", ["country"], k)


def yearly_trend(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("release_year", "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("release_year", "type")
    )


def longest_genres(clean: DataFrame, min_films: int = 20, k: int = 12) -> DataFrame:
    """Genres with the highest mean movie length among those with enough movies.

    The mean skips titles without a number in their duration; the film count
    and the threshold include them.
    """
    movies = with_minutes_loose(filter_type(clean, "Movie").select("listed_in", "duration"), out="minutes")
    per_genre = (
        explode_list_raw(movies, "listed_in", "genre")
        .groupBy("genre")
        .agg(F.avg("minutes").alias("avg_duration"), F.count(F.lit(1)).alias("n_films"))
        .where(F.col("n_films") >= min_films)
    )
    return top_k(per_genre, "avg_duration", ["genre"], k).select("genre", "avg_duration", "n_films")


def describe_year(clean: DataFrame) -> DataFrame:
    y = F.col("release_year")
    return clean.agg(
        F.count(y).alias("n"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("stddev"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
    )


def title_minutes(titles: DataFrame) -> DataFrame:
    """Running time of every title under the strict and the loose rule."""
    return titles.select(
        "show_id", "type", "duration",
        minutes_strict("duration").alias("minutes_strict"),
        minutes_loose("duration").alias("minutes_loose"),
    )


def genre_path_reconciliation(titles: DataFrame, clean: DataFrame) -> DataFrame:
    """Per-genre counts of the report path next to the batch path.

    Both sides are aggregated before the full outer join, so the join sees
    one row per genre and side.
    """
    report = (
        genre_type_counts(titles).groupBy("genre").agg(F.sum("n").alias("n_report"))
    )
    batch = (
        explode_list_raw(clean.select("listed_in"), "listed_in", "genre")
        .groupBy("genre").agg(F.count(F.lit(1)).alias("n_batch"))
    )
    return report.join(batch, "genre", "full_outer").select(
        "genre",
        F.coalesce("n_report", F.lit(0)).cast("bigint").alias("n_report"),
        F.coalesce("n_batch", F.lit(0)).cast("bigint").alias("n_batch"),
    )
