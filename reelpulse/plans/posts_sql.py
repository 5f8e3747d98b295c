"""DuckDB statements giving the results of the post and relay jobs.

They read ``feed_posts``, ``feed_lines``, ``sentiment_lexicon``,
``labelled_posts`` and ``stop_words`` as views. Jobs whose output includes
the fitted model's labels have none: the fit is checked by held-out
accuracy instead.
"""

from __future__ import annotations

from reelpulse.plans.sql_parts import (
    ASCII_WS_CLASS, DECODED_CTE, POSTS_CTE, SLIDING_SELECT, TOPIC_CONDITION, keywords, scored_ctes,
    timeline_select,
)

_SCORED_POSTS = f"WITH {POSTS_CTE},\n{scored_ctes('posts')}"
_SCORED_LINES = f"WITH {DECODED_CTE},\n{scored_ctes('accepted')}"

POST_POLARITY_SQL = f"""
{_SCORED_POSTS}
SELECT post_id, arrived_at, polarity, sentiment_tb FROM scored"""

LEXICON_DISTRIBUTION_SQL = f"""
{_SCORED_POSTS}
SELECT sentiment_tb AS sentiment, count(*) AS n FROM scored GROUP BY sentiment_tb ORDER BY n DESC, sentiment"""

LEXICON_SHARE_SQL = f"""
{_SCORED_POSTS}
SELECT sentiment_tb AS sentiment, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM scored GROUP BY sentiment_tb"""

KEYWORD_SENTIMENT_COUNTS_SQL = f"""
{_SCORED_POSTS}
SELECT word, sentiment_tb, count(*) AS n
FROM (SELECT unnest({keywords('text')}) AS word, sentiment_tb FROM scored)
GROUP BY word, sentiment_tb"""

POST_KEYWORDS_SQL = f"""
WITH {POSTS_CTE}
SELECT post_id, arrived_at, CAST(generate_subscripts(k, 1) - 1 AS INTEGER) AS pos, unnest(k) AS word
FROM (SELECT post_id, arrived_at, {keywords('text')} AS k FROM posts)"""

TOP_KEYWORDS_SQL = f"""
WITH {POSTS_CTE}
SELECT word, count(*) AS n FROM (SELECT unnest({keywords('text')}) AS word FROM posts)
GROUP BY word ORDER BY n DESC, word LIMIT 20"""

FILTER_TOPIC_POSTS_SQL = f"""
SELECT post_id, author_id, text, created_at, arrived_at FROM feed_posts WHERE {TOPIC_CONDITION}"""

SENTIMENT_TIMELINE_SQL = f"""
{_SCORED_POSTS}
{timeline_select('scored', 'created_at')}"""

RECENT_TIMELINE_SQL = f"""
SELECT * FROM ({SENTIMENT_TIMELINE_SQL} ORDER BY window_start DESC LIMIT 50) ORDER BY window_start"""

CUMULATIVE_SENTIMENT_SQL = f"""
SELECT window_start, pos, neg, neu,
       CAST(sum(pos) OVER w AS BIGINT) AS cum_pos, CAST(sum(neg) OVER w AS BIGINT) AS cum_neg,
       CAST(sum(neu) OVER w AS BIGINT) AS cum_neu
FROM ({SENTIMENT_TIMELINE_SQL})
WINDOW w AS (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CUMULATIVE_SENTIMENT_SHARE_SQL = f"""
SELECT window_start, 100.0 * cum_pos / (cum_pos + cum_neg + cum_neu) AS pct_pos,
       100.0 * cum_neg / (cum_pos + cum_neg + cum_neu) AS pct_neg,
       100.0 * cum_neu / (cum_pos + cum_neg + cum_neu) AS pct_neu
FROM ({CUMULATIVE_SENTIMENT_SQL})"""

TIMELINE_MEANS_SQL = f"""
SELECT avg(pos) AS avg_pos, avg(neg) AS avg_neg, avg(neu) AS avg_neu FROM ({SENTIMENT_TIMELINE_SQL})"""

TOPIC_SENTIMENT_TIMELINE_SQL = f"""
WITH topics AS (SELECT row_number() OVER () AS rid, * FROM feed_posts WHERE {TOPIC_CONDITION} AND text <> ''),
{scored_ctes('topics')}
SELECT window_start, pos, neg, neu FROM ({timeline_select('scored', 'created_at')})"""

PARSE_FEED_LINES_SQL = f"""
WITH {DECODED_CTE}
SELECT line_id, id, text, "timestamp",
       CASE WHEN "timestamp" <> '' THEN TRY_CAST("timestamp" || 'Z' AS TIMESTAMPTZ) END AS ts, arrived_at
FROM accepted"""

FEED_LINE_REJECTS_SQL = f"""
WITH {DECODED_CTE}
SELECT line_id, value, reason FROM decoded WHERE reason IS NOT NULL"""

SLIDING_VOLUME_SQL = SLIDING_SELECT

EARLIEST_POSTS_SQL = """
SELECT * EXCLUDE (delivery) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY arrived_at) AS delivery FROM feed_posts) WHERE delivery = 1"""

FEED_LINES_SQL = "SELECT line_id, arrived_at, value FROM feed_lines"

RUNNING_SENTIMENT_COUNTS_SQL = f"""
{_SCORED_LINES}
SELECT sentiment_tb AS sentiment, count(*) AS n FROM scored GROUP BY sentiment_tb"""

RUNNING_KEYWORD_COUNTS_SQL = f"""
WITH {DECODED_CTE}
SELECT word, count(*) AS n FROM (SELECT unnest({keywords('text')}) AS word FROM accepted) GROUP BY word"""

RUNNING_TOP_KEYWORDS_SQL = f"""
SELECT word, n FROM ({RUNNING_KEYWORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 20"""

ARRIVAL_TIMELINE_SQL = f"""
{_SCORED_LINES}
{timeline_select('scored', 'arrived_at')}"""


def _tokens(x: str) -> str:
    lowered = f"lower({x})"
    trimmed = f"rtrim({lowered}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')"
    return (f"CASE WHEN {x} <> '' AND {trimmed} = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE string_split_regex({trimmed}, '{ASCII_WS_CLASS}') END")


TOKENIZE_POSTS_SQL = f"""
SELECT text_id, {_tokens('text')} AS words FROM labelled_posts WHERE text IS NOT NULL"""

REMOVE_STOP_WORDS_SQL = f"""
WITH sw AS (SELECT list(lower(word)) AS stops FROM stop_words)
SELECT text_id, list_filter({_tokens('text')}, lambda t: NOT list_contains(stops, lower(t))) AS filtered
FROM labelled_posts, sw WHERE text IS NOT NULL"""

# The scored log without the model's label: preview, lexicon label, polarity
# rounded to 3 places (halves away from zero) and the creation time.
SCORED_POSTS_WITHOUT_MODEL_SQL = f"""
{_SCORED_POSTS}
SELECT post_id, arrived_at,
       CASE WHEN length(text) > 80 THEN substring(text, 1, 80) || '...' ELSE text END AS text,
       sentiment_tb,
       CASE WHEN h = 0 THEN 0.0
            ELSE sign(s) * least((2000 * abs(s) + 10000 * h) // (20000 * h), 1000) / 1000.0 END AS polarity,
       created_at AS "timestamp"
FROM scored"""
