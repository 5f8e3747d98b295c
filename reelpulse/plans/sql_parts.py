"""Fragments shared by the DuckDB statements that state the jobs' results.

The statements read the input tables as views named after them; they serve
as independent checks of the Spark jobs and follow the same definitions:
Unicode white space as in Python's str.isspace(), lists split at commas,
integer arithmetic for every rounding and threshold.
"""

from __future__ import annotations

from reelpulse.functions.text import WHITESPACE, WHITESPACE_CLASS

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
WS_RUN = WHITESPACE_CLASS + "+"
ASCII_WS_CLASS = r"[\t\n\x0B\f\r ]"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def filled(x: str) -> str:
    return f"coalesce({strip(x)}, '') <> ''"


def raw_split(x: str) -> str:
    return f"string_split_regex({x}, ',{ASCII_WS_CLASS}*')"


def trimmed_split(x: str) -> str:
    return f"list_filter(list_transform(string_split({x}, ','), lambda e: {strip('e')}), lambda e: e <> '')"


YEAR_INT = (
    r"TRY_CAST(regexp_extract(release_year, '^[\x00-\x20]*([+-]?[0-9]+)(?:\.[0-9]*)?[\x00-\x20]*$', 1)"
    " AS INTEGER)"
)

CLEAN_CTE = f"""clean AS (
  SELECT * REPLACE ({YEAR_INT} AS release_year) FROM catalog_titles
  WHERE type IS NOT NULL AND listed_in IS NOT NULL AND release_year IS NOT NULL AND country IS NOT NULL
    AND coalesce({YEAR_INT} BETWEEN 1950 AND 2023, false))"""


def minutes_strict(x: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({strip(x)}, '(?i)^([0-9]+){WHITESPACE_CLASS}*min', 1), '')"
            " AS BIGINT)")


def minutes_loose(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '([0-9]+)', 1), '') AS INTEGER)"


GENRE_TOTALS_SELECT = f"""SELECT genre, count(*) AS n_films, sum(minutes) AS total_minutes,
         CAST((200 * sum(minutes) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_minutes
  FROM (SELECT unnest({trimmed_split('listed_in')}) AS genre, minutes
        FROM (SELECT listed_in, {strip('type')} AS t, {minutes_strict('duration')} AS minutes FROM catalog_titles)
        WHERE t = 'Movie' AND minutes IS NOT NULL AND {filled('listed_in')})
  GROUP BY genre"""


def keywords(x: str) -> str:
    pieces = f"string_split_regex({x}, '{WS_RUN}')"
    kept = f"list_filter({pieces}, lambda p: length(p) > 3 AND NOT starts_with(p, '#') AND NOT starts_with(p, '@'))"
    return f"list_transform({kept}, lambda p: lower(p))"


def scored_ctes(source: str, text: str = "text") -> str:
    """CTEs ``toks``, ``hits``, ``sums`` and ``scored`` (all of ``source``
    plus s, h, polarity, sentiment_tb); ``source`` must have a ``rid`` key."""
    return f"""toks AS (
  SELECT rid, unnest(t) AS tok, generate_subscripts(t, 1) AS i, t
  FROM (SELECT rid, regexp_extract_all(lower({text}), '[\\p{{L}}'']+') AS t FROM {source})),
hits AS (
  SELECT toks.rid, l.milli * CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -5
                                  WHEN i > 1 AND t[i - 1] = 'very' THEN 13 ELSE 10 END AS sw
  FROM toks JOIN sentiment_lexicon l ON l.word = toks.tok),
sums AS (SELECT rid, sum(sw) AS s, count(*) AS h FROM hits GROUP BY rid),
scored AS (
  SELECT src.*, coalesce(s, 0) AS s, coalesce(h, 0) AS h,
         CASE WHEN coalesce(h, 0) = 0 THEN 0.0
              ELSE greatest(-1.0, least(1.0, CAST(s AS DOUBLE) / CAST(10000 * h AS DOUBLE))) END AS polarity,
         CASE WHEN coalesce(s, 0) > 1000 * coalesce(h, 0) THEN 'Positif'
              WHEN coalesce(s, 0) < -1000 * coalesce(h, 0) THEN 'Négatif' ELSE 'Neutre' END AS sentiment_tb
  FROM {source} src LEFT JOIN sums USING (rid))"""


POSTS_CTE = """posts AS (
  SELECT row_number() OVER () AS rid, * FROM feed_posts WHERE text IS NOT NULL AND text <> '')"""

TOPIC_CONDITION = (
    "lang = 'en' AND is_retweet = false AND "
    "list_has_any(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'), ['python', 'bigdata', 'machinelearning', 'ai'])"
)


def json_string(doc: str, member: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{member}') = 'VARCHAR' THEN {doc} ->> '$.{member}' END"


DECODED_CTE = f"""decoded AS (
  SELECT line_id, arrived_at, value, s,
    CASE WHEN s = '' THEN 'blank'
         WHEN NOT json_valid(s) THEN 'not_json'
         WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(s, '$.text') IS NULL OR json_type(s, '$.text') = 'NULL' THEN 'no_text'
         WHEN json_type(s, '$.text') <> 'VARCHAR' THEN 'text_not_string'
         WHEN s ->> '$.text' = '' THEN 'empty_text' END AS reason
  FROM (SELECT *, {strip('value')} AS s FROM feed_lines)),
accepted AS (
  SELECT line_id AS rid, line_id, arrived_at, {json_string('s', 'id')} AS id, s ->> '$.text' AS text,
         coalesce({json_string('s', 'timestamp')}, '') AS "timestamp"
  FROM decoded WHERE reason IS NULL)"""


def window_start(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


def clock(ts: str) -> str:
    secs = f"(epoch_us({ts}) // 1000000 % 86400)"
    return f"printf('%02d:%02d:%02d', {secs} // 3600, {secs} % 3600 // 60, {secs} % 60)"


def timeline_select(source: str, ts: str) -> str:
    return f"""SELECT ws AS window_start, {clock('ws')} AS time,
         count_if(sentiment_tb = 'Positif') AS pos, count_if(sentiment_tb = 'Négatif') AS neg,
         count_if(sentiment_tb = 'Neutre') AS neu
  FROM (SELECT {window_start(ts, 5)} AS ws, sentiment_tb FROM {source}) GROUP BY ws"""


SLIDING_SELECT = f"""SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, count(*) AS n
  FROM (SELECT (epoch_us(arrived_at) // 10000000) * 10 - k * 10 AS ws
        FROM feed_lines, unnest([0, 1, 2]) AS u(k) WHERE {strip('value')} <> '')
  GROUP BY ws"""
