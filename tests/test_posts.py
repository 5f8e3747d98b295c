"""Lexicon scoring, keywords, topics and relay-line decoding on hand-made rows."""

from __future__ import annotations

import pytest
from reelpulse.functions.sentiment import polarity_rounded
from reelpulse.functions.text import preview
from reelpulse.operators import posts as ops

# A small made-up lexicon for the tests.
LEXICON = [("good", 600), ("bad", -600), ("fine", 100), ("slow", -100), ("superb", 1000),
           ("never", -200), ("génial", 800), ("tiny", 1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, milli int")


def score(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    out = ops.with_lexicon_score(df, lexicon).withColumn(
        "rounded", polarity_rounded("lex_score.s", "lex_score.h")
    )
    return [(r.polarity, r.sentiment_tb, r.rounded) for r in out.orderBy("id").collect()]


def test_thresholds_are_strict(spark, lexicon):
    got = score(spark, lexicon, ["fine", "slow", "fine fine fine fine tiny tiny tiny tiny tiny",
                                 "nothing here", ""])
    assert got[0] == (0.1, "Neutre", 0.1)
    assert got[1] == (-0.1, "Neutre", -0.1)
    assert got[2][1] == "Neutre"
    assert got[3] == (0.0, "Neutre", 0.0)
    assert got[4] == (0.0, "Neutre", 0.0)


def test_just_above_threshold_is_positive_but_rounds_to_threshold(spark):
    lex = spark.createDataFrame([("fine", 100), ("fair", 102)], "word string, milli int")
    (p, label, rounded), = score(spark, lex, ["fine fine fine fine fair"])
    assert (p, label, rounded) == (0.1004, "Positif", 0.1)


def test_weights_after_negators_and_intensifier(spark, lexicon):
    got = score(spark, lexicon, ["not good", "very good", "never good", "good", "Not GOOD!", "no bad"])
    # never is itself a hit (-200 x 10) and negates good (600 x -5)
    assert [g[0] for g in got] == [-0.3, 0.78, (-2000 - 3000) / 20000, 0.6, -0.3, 0.3]
    assert [g[1] for g in got] == ["Négatif", "Positif", "Négatif", "Positif", "Négatif", "Positif"]


def test_accents_case_and_clamp(spark, lexicon):
    got = score(spark, lexicon, ["C'est GÉNIAL", "superb superb very superb"])
    assert got[0][0] == 0.8
    assert got[1][0] == 1.0 and got[1][2] == 1.0


def test_rounding_halves_away_from_zero(spark, lexicon):
    lex = spark.createDataFrame([("up", 123), ("upp", 124), ("down", -123), ("downn", -124)],
                                "word string, milli int")
    got = score(spark, lex, ["up upp", "down downn"])
    assert [g[2] for g in got] == [0.124, -0.124]


def test_lexicon_of_any_size(spark, lexicon):
    texts = ["not good", "very good superb", "bad bad", "never good", "", "no words here", "good"]
    more = spark.range(5000).selectExpr("translate(cast(id as string), '0123456789', 'abcdefghij') || 'zz' word", "cast(id % 2001 - 1000 as int) milli")
    large = lexicon.select("word", "milli").union(more)
    assert score(spark, large, texts) == score(spark, lexicon, texts)
    # word number 2000 scores 1000 thousandths, number 1001 scores 1, number 0 scores -1000
    assert [g[2] for g in score(spark, large, ["caaazz", "baabzz", "azz"])] == [1.0, 0.001, -1.0]


def test_keywords(spark):
    df = spark.createDataFrame([("This this #tags @name the wow!",), ("a bcde\tFGHI",)], "text string")
    got = [r.word for r in ops.keyword_occurrences(df).collect()]
    assert got == ["this", "this", "wow!", "bcde", "fghi"]
    words = sorted(r.word for r in ops.keyword_words(df).collect())
    assert words == sorted(got)


def test_top_keywords_ties(spark):
    df = spark.createDataFrame([(" ".join(f"word{i:02d}" for i in range(25)),)], "text string")
    got = [r.word for r in ops.top_keywords(df).collect()]
    assert got == [f"word{i:02d}" for i in range(20)]


def test_topics(spark):
    rows = [("en", False, "I love #MachineLearning"), ("en", False, "BigData rocks"),
            ("en", False, "aid is not ai_x"), ("en", False, "pythonic code"), ("en", None, "python"),
            ("fr", False, "python"), ("en", True, "python"), ("en", False, None), ("en", False, "AI!")]
    df = spark.createDataFrame(rows, "lang string, is_retweet boolean, text string")
    got = [r.text for r in ops.filter_topics(df).collect()]
    assert got == ["I love #MachineLearning", "BigData rocks", "AI!"]


def test_preview(spark):
    df = spark.createDataFrame([("x" * 80,), ("é" * 81,)], "text string")
    got = [r.p for r in df.select(preview("text").alias("p")).collect()]
    assert [len(g) for g in got] == [80, 83] and got[1].endswith("...")


def test_label_counts_order(spark):
    df = spark.createDataFrame([("Neutre",), ("Positif",), ("Positif",), ("Négatif",)], "sentiment_tb string")
    assert [(r.sentiment, r.n) for r in ops.label_counts(df, "sentiment_tb").collect()] == [
        ("Positif", 2), ("Neutre", 1), ("Négatif", 1)]


def test_blank_lines_dropped(spark):
    df = spark.createDataFrame([("",), ("  \t",), ("　",), ("{bad",)], "value string")
    assert [r.value for r in ops.drop_blank_lines(df).collect()] == ["{bad"]
