"""Match posts against many tracking rules at once.

A rule is a list of words that a post must all hold. Each rule is looked up by
its rarest word only, so that a post meets few rules that it doesn't match, and
rules with a word that no post has are never tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import broadcast

from reelpulse.functions.text import col_of

WORD = r"[\p{L}\p{N}_]+"
#: Up to this many rules are sent to every executor; more are joined by a shuffle.
MAX_SENT_RULES = 200_000


def distinct_words(text: str | Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD), 0))


def indexed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """``rule``, its ``needed`` words, and the one that the fewest posts have
    (``rarest``). ``words`` has a row for every word of every post."""
    listed = rules.select("rule", distinct_words("rule").alias("needed")).where("size(needed) > 0").distinct()
    single = listed.select("rule", "needed", F.explode("needed").alias("word"))
    asked = single.select("word").distinct()
    seen = words.join(broadcast(asked) if asked.count() <= MAX_SENT_RULES else asked, "word", "left_semi").groupBy("word").count()
    found = single.join(seen, "word").groupBy("rule", "needed").agg(F.min(F.struct("count", "word")).alias("least"), F.count("*").alias("n"))
    return found.where(F.col("n") == F.size("needed")).select("rule", "needed", F.col("least.word").alias("rarest"))


def match_rules(posts: DataFrame, rules: DataFrame, lang: str = "en") -> DataFrame:
    """Every post in ``lang`` that is no repost, with each ``rule`` it matches.

    Case, order, distance and repetition of the words don't matter. Equal rules
    count once, and rules without words match nothing.
    """
    tried = posts.where((F.col("lang") == lang) & (F.col("is_retweet") == F.lit(False)) & F.col("text").isNotNull())
    tried = tried.withColumn("_words", distinct_words("text"))
    index = indexed_rules(rules, tried.select(F.explode("_words").alias("word"))).persist()
    index = broadcast(index) if index.count() <= MAX_SENT_RULES else index
    met = tried.select("*", F.explode("_words").alias("_word")).join(index, F.col("_word") == F.col("rarest"))
    return met.where(F.size(F.array_except("needed", "_words")) == 0).select(*posts.columns, "rule")
