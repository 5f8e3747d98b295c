"""Lexicon sentiment: polarity of a text from a table of scored words.

Tokens are maximal runs of Unicode letters and apostrophes in the
lower-cased text. A token found in the lexicon is a hit; it weighs -5 right
after ``not``, ``no`` or ``never``, 13 right after ``very`` and 10 otherwise.
The polarity is ``sum(milli * weight) / (10000 * hits)`` clamped to [-1, 1],
and 0 without hits. Labels compare the exact integer sums, so the +-0.1
boundary falls in the same place in every engine.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions.numbers import int_div
from reelpulse.functions.text import col_of

TOKEN_PATTERN = r"[\p{L}']+"
NEGATORS = ["not", "no", "never"]
INTENSIFIERS = ["very"]
WEIGHT_NEGATED, WEIGHT_INTENSIFIED, WEIGHT_PLAIN = -5, 13, 10
LABEL_POSITIVE, LABEL_NEGATIVE, LABEL_NEUTRAL = "Positif", "Négatif", "Neutre"
THRESHOLD_MILLI = 100  # 0.1 in thousandths


def lexicon_tokens(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0)


#: Lexicons of up to so many words travel inside the plan; larger ones are joined.
MAX_PLANNED_WORDS = 50_000


def is_large(lexicon: DataFrame) -> bool:
    """Whether a lexicon has too many words to travel inside the plan."""
    return lexicon.limit(MAX_PLANNED_WORDS + 1).count() > MAX_PLANNED_WORDS


def lexicon_lookup(lexicon: DataFrame, word: str = "word", milli: str = "milli") -> Callable[[Column], Column]:
    """A function from a token column to its milli score (NULL if absent).

    The word list, which must not be large, is read into the driver and travels inside the plan, so
    that batches and streams score in the row. A score is put together from
    its binary digits, each of which has the set of words where it is 1: a
    token costs one set lookup if it is not in the lexicon, and one for each
    digit if it is, whatever the number of words.
    """
    rows = [(w, int(m)) for w, m in lexicon.select(word, milli).collect() if w is not None and m is not None]

    def lookup(tok: Column) -> Column:
        if not rows:
            return F.lit(None).cast("bigint")
        low = min(m for _, m in rows)
        score = F.lit(low).cast("bigint")
        for digit in range((max(m for _, m in rows) - low).bit_length()):
            words = [w for w, m in rows if (m - low) >> digit & 1]
            if words:
                score = score + F.when(tok.isin(words), F.lit(1 << digit)).otherwise(0)
        return F.when(tok.isin([w for w, _ in rows]), score)

    return lookup


def _weight(prev: Column) -> Column:
    return (
        F.when(prev.isin(*NEGATORS), F.lit(WEIGHT_NEGATED))
        .when(prev.isin(*INTENSIFIERS), F.lit(WEIGHT_INTENSIFIED))
        .otherwise(F.lit(WEIGHT_PLAIN))
    ).cast("bigint")


def with_score_sums(df: DataFrame, text: str | Column, lookup: Callable[[Column], Column],
                    out: str = "lex_score") -> DataFrame:
    """Add ``out = struct(s, h)``: the weighted milli sum and hit count.

    Tokens and their scores are kept as intermediate columns so that each
    token is looked up once; the weight of a hit depends on the token
    before it.
    """
    toks = df.withColumn("_toks", lexicon_tokens(text))
    vals = toks.withColumn("_vals", F.transform("_toks", lookup))
    weighted = F.transform(
        "_vals",
        lambda v, i: F.coalesce(v * _weight(F.coalesce(F.get(F.col("_toks"), i - 1), F.lit(""))),
                                F.lit(0).cast("bigint")),
    )
    s = F.aggregate(weighted, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    h = F.size(F.filter("_vals", lambda v: v.isNotNull())).cast("bigint")
    return vals.withColumn(out, F.struct(s.alias("s"), h.alias("h"))).drop("_toks", "_vals")


def with_joined_sums(df: DataFrame, text: str, lexicon: DataFrame, out: str = "lex_score") -> DataFrame:
    """``with_score_sums`` for a lexicon of any size: the tokens of each distinct
    text are joined with it, and the sums go back to the texts' rows."""
    tokens = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct().withColumn("_toks", lexicon_tokens("_text"))
    weighted = F.transform("_toks", lambda tok, i: F.struct(
        tok.alias("word"), _weight(F.coalesce(F.get(F.col("_toks"), i - 1), F.lit(""))).alias("_weight")))
    hits = tokens.select("_text", F.inline(weighted)).join(lexicon.select("word", "milli").where("milli is not null"), "word")
    sums = hits.groupBy("_text").agg(F.sum(F.col("milli") * F.col("_weight")).alias("_s"), F.count(F.lit(1)).alias("_h"))
    none = F.lit(0).cast("bigint")
    score = F.struct(F.coalesce("_s", none).alias("s"), F.coalesce("_h", none).alias("h"))
    return df.join(sums, F.col(text) == F.col("_text"), "left").withColumn(out, score).drop("_text", "_s", "_h")


def polarity_of(s: str | Column, h: str | Column) -> Column:
    """Unrounded polarity from the sums, clamped to [-1, 1]."""
    s, h = col_of(s), col_of(h)
    raw = s.cast("double") / (h * 10000).cast("double")
    return F.when(h == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def polarity_rounded(s: str | Column, h: str | Column, places: int = 3) -> Column:
    """Polarity rounded to ``places`` decimals, halves away from zero, exactly."""
    s, h = col_of(s), col_of(h)
    scale = 10 ** places
    # |s| / (10000 h) * scale + 1/2 == (2 |s| scale + 10000 h) / (20000 h)
    units = int_div(2 * scale * F.abs(s) + 10000 * h, 20000 * h)
    units = F.least(units, F.lit(scale).cast("bigint"))
    return F.when(h == 0, F.lit(0.0)).otherwise(F.signum(s) * units / F.lit(float(scale)))


def sentiment_label(s: str | Column, h: str | Column) -> Column:
    """``Positif`` above 0.1, ``Négatif`` below -0.1, else ``Neutre``."""
    s, h = col_of(s), col_of(h)
    return (
        F.when(s > h * (THRESHOLD_MILLI * 10), F.lit(LABEL_POSITIVE))
        .when(s < -h * (THRESHOLD_MILLI * 10), F.lit(LABEL_NEGATIVE))
        .otherwise(F.lit(LABEL_NEUTRAL))
    )
