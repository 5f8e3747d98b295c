"""DuckDB statements giving the results of the catalog jobs.

Each constant is named for what it computes and reads ``catalog_titles``
as a view; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from reelpulse.plans.sql_parts import (
    CLEAN_CTE, GENRE_TOTALS_SELECT, YEAR_INT, filled, minutes_loose, minutes_strict, raw_split, strip,
    trimmed_split,
)

GENRE_TYPE_COUNTS_SQL = f"""
SELECT genre, type, count(*) AS n
FROM (SELECT unnest({trimmed_split('listed_in')}) AS genre, coalesce({strip('type')}, '') AS type
      FROM catalog_titles WHERE {filled('listed_in')} AND {filled('release_year')})
GROUP BY genre, type ORDER BY n DESC, genre, type"""

COUNTRY_YEAR_COUNTS_SQL = f"""
SELECT country, release_year, count(*) AS n
FROM (SELECT unnest({trimmed_split('country')}) AS country, {strip('release_year')} AS release_year
      FROM catalog_titles
      WHERE {filled('country')} AND coalesce(regexp_full_match({strip('release_year')}, '[0-9]+'), false))
GROUP BY country, release_year ORDER BY country, release_year"""

GENRE_DURATION_TOTALS_SQL = f"""
{GENRE_TOTALS_SELECT}
ORDER BY n_films DESC, genre"""

GENRE_DURATION_BANDS_SQL = f"""
SELECT *, CASE WHEN avg_minutes >= 95 THEN 'long' WHEN avg_minutes >= 90 THEN 'medium' ELSE 'short' END AS band
FROM ({GENRE_TOTALS_SELECT})"""

MEAN_OF_GENRE_MEANS_SQL = f"""
SELECT CAST(sum((200 * total_minutes + n_films) // (2 * n_films)) AS DOUBLE) / CAST(100 * count(*) AS DOUBLE)
       AS mean_minutes
FROM ({GENRE_TOTALS_SELECT})"""

CATALOG_REPORT_LINES_SQL = f"""
WITH g AS ({GENRE_TYPE_COUNTS_SQL}),
c AS ({COUNTRY_YEAR_COUNTS_SQL}),
d AS ({GENRE_TOTALS_SELECT})
SELECT 'genre_count' AS report, CAST(row_number() OVER (ORDER BY n DESC, genre, type) AS INTEGER) AS line_no,
       genre || chr(9) || type || chr(9) || CAST(n AS VARCHAR) AS line FROM g
UNION ALL
SELECT 'country_year', CAST(row_number() OVER (ORDER BY country, release_year) AS INTEGER),
       country || chr(9) || release_year || chr(9) || CAST(n AS VARCHAR) FROM c
UNION ALL
SELECT 'duration_avg', 1, 'Genre' || chr(9) || 'Nombre_Films' || chr(9) || 'Total_Minutes' || chr(9) || 'Moyenne_Minutes'
UNION ALL
SELECT 'duration_avg', CAST(1 + row_number() OVER (ORDER BY n_films DESC, genre) AS INTEGER),
       genre || chr(9) || CAST(n_films AS VARCHAR) || chr(9) || CAST(total_minutes AS VARCHAR) || chr(9)
       || CAST(avg_minutes AS VARCHAR) FROM d"""

CLEAN_CATALOG_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean"""

CATALOG_REJECTS_SQL = f"""
SELECT show_id, reason FROM (
  SELECT show_id,
    CASE WHEN type IS NULL THEN 'missing_type'
         WHEN listed_in IS NULL THEN 'missing_listed_in'
         WHEN release_year IS NULL THEN 'missing_release_year'
         WHEN country IS NULL THEN 'missing_country'
         WHEN {YEAR_INT} IS NULL THEN 'bad_year'
         WHEN {YEAR_INT} NOT BETWEEN 1950 AND 2023 THEN 'year_out_of_range' END AS reason
  FROM catalog_titles)
WHERE reason IS NOT NULL"""

CATALOG_CLEANING_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM catalog_titles) AS n_raw, (SELECT count(*) FROM clean) AS n_clean"""

TYPE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT type, count(*) AS n FROM clean GROUP BY type ORDER BY n DESC, type"""

TYPE_SHARE_SQL = f"""
WITH {CLEAN_CTE}
SELECT type, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM clean GROUP BY type"""

TOP_GENRES_SQL = f"""
WITH {CLEAN_CTE}
SELECT genre, count(*) AS n FROM (SELECT unnest({raw_split('listed_in')}) AS genre FROM clean)
GROUP BY genre ORDER BY n DESC, genre LIMIT 15"""

TOP_COUNTRIES_SQL = f"""
WITH {CLEAN_CTE}
SELECT country, count(*) AS n FROM (SELECT unnest({raw_split('country')}) AS country FROM clean)
GROUP BY country ORDER BY n DESC, country LIMIT 10"""

TOP_COUNTRY_SHARE_SQL = f"""
SELECT country, n, 100.0 * n / sum(n) OVER () AS pct FROM ({TOP_COUNTRIES_SQL})"""

YEARLY_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT release_year, type, count(*) AS n FROM clean GROUP BY release_year, type ORDER BY release_year, type"""

LONGEST_GENRES_SQL = f"""
WITH {CLEAN_CTE}
SELECT genre, avg(minutes) AS avg_duration, count(*) AS n_films
FROM (SELECT unnest({raw_split('listed_in')}) AS genre, {minutes_loose('duration')} AS minutes
      FROM clean WHERE type = 'Movie')
GROUP BY genre HAVING count(*) >= 20
ORDER BY avg_duration DESC NULLS LAST, genre LIMIT 12"""

DESCRIBE_YEAR_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(release_year) AS n, avg(release_year) AS mean, stddev_samp(release_year) AS stddev,
       min(release_year) AS min, max(release_year) AS max
FROM clean"""

CATALOG_SUMMARY_SQL = f"""
SELECT count(*) AS n,
       count_if({strip('type')} = 'Movie') AS n_movies,
       count_if({strip('type')} = 'TV Show') AS n_shows,
       count(DISTINCT country) AS n_country_lists,
       (SELECT count(DISTINCT e) FROM (SELECT unnest({trimmed_split('country')}) AS e FROM catalog_titles))
         AS n_countries,
       (SELECT count(DISTINCT e) FROM (SELECT unnest({trimmed_split('listed_in')}) AS e FROM catalog_titles))
         AS n_genres,
       min(CASE WHEN regexp_full_match({strip('release_year')}, '[0-9]+')
                THEN TRY_CAST({strip('release_year')} AS INTEGER) END) AS first_year,
       max(CASE WHEN regexp_full_match({strip('release_year')}, '[0-9]+')
                THEN TRY_CAST({strip('release_year')} AS INTEGER) END) AS last_year
FROM catalog_titles"""

TITLE_MINUTES_SQL = f"""
SELECT show_id, type, duration, {minutes_strict('duration')} AS minutes_strict,
       {minutes_loose('duration')} AS minutes_loose
FROM catalog_titles"""

GENRE_PATH_RECONCILIATION_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT genre, sum(n) AS n_report FROM ({GENRE_TYPE_COUNTS_SQL}) GROUP BY genre),
b AS (SELECT genre, count(*) AS n_batch FROM (SELECT unnest({raw_split('listed_in')}) AS genre FROM clean)
      GROUP BY genre)
SELECT coalesce(r.genre, b.genre) AS genre, CAST(coalesce(n_report, 0) AS BIGINT) AS n_report,
       CAST(coalesce(n_batch, 0) AS BIGINT) AS n_batch
FROM r FULL OUTER JOIN b ON r.genre = b.genre"""

_SUMMARY_COLUMNS = ["n", "n_movies", "n_shows", "n_country_lists", "n_countries", "n_genres", "first_year", "last_year"]
_SUMMARY_ROWS = " UNION ALL ".join(f"SELECT {i} AS position, '{c}' AS label, {c} AS value FROM summary" for i, c in enumerate(_SUMMARY_COLUMNS, 1))

CATALOG_DASHBOARD_SQL = f"""
WITH summary AS ({CATALOG_SUMMARY_SQL}), films AS ({GENRE_DURATION_BANDS_SQL}),
genres AS (SELECT genre AS label, sum(n) AS value FROM ({GENRE_TYPE_COUNTS_SQL}) GROUP BY genre ORDER BY value DESC, label LIMIT 10),
countries AS (SELECT country AS label, sum(n) AS value FROM ({COUNTRY_YEAR_COUNTS_SQL}) GROUP BY country ORDER BY value DESC, label LIMIT 10),
charts AS (
    SELECT 'genres' AS panel, label, value, NULL AS pct, NULL AS band FROM genres
    UNION ALL SELECT 'countries', label, value, 100.0 * value / sum(value) OVER (), NULL FROM countries
    UNION ALL SELECT 'durations', genre, avg_minutes, NULL, band FROM films
    UNION ALL SELECT 'duration_mean', 'mean', mean_minutes, NULL, NULL FROM ({MEAN_OF_GENRE_MEANS_SQL}))
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY value DESC, label) AS position, label,
       CAST(value AS DOUBLE) AS value, CAST(pct AS DOUBLE) AS pct, band FROM charts
UNION ALL SELECT 'summary', position, label, CAST(value AS DOUBLE), NULL, NULL FROM ({_SUMMARY_ROWS})"""

CATALOG_TITLES_SQL = "SELECT * FROM catalog_titles"

# Read by position, every empty field is NULL.
CATALOG_FIELDS_BY_POSITION_SQL = "SELECT " + ", ".join(
    f"NULLIF(\"{c}\", '') AS \"{c}\"" for c in [
        "show_id", "type", "title", "director", "cast", "country", "date_added",
        "release_year", "rating", "duration", "listed_in", "description",
    ]
) + " FROM catalog_titles"
