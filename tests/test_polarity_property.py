"""Lexicon scores agree with a plain Python scorer on generated texts."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings, strategies as st

from reelpulse.functions.sentiment import polarity_rounded
from reelpulse.operators.posts import with_lexicon_score

# A small made-up lexicon for the test.
LEXICON = {"good": 600, "bad": -600, "great": 800, "awful": -1000, "fine": 100, "never": -200,
           "génial": 800, "l'été": 300}
WORDS = list(LEXICON) + ["not", "no", "very", "the", "cat", "Good", "VERY", "NOT", "été", "l'"]
SEPARATORS = [" ", "  ", ", ", "! ", "\t", "\n", "-", " #", " @", "'"]

texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=12).map(
    lambda parts: "".join(w + s for w, s in parts)
)


def expected(text: str) -> tuple[int, int]:
    toks = regex.findall(r"[\p{L}']+", text.lower())
    s = h = 0
    for i, t in enumerate(toks):
        if t in LEXICON:
            prev = toks[i - 1] if i else ""
            w = -5 if prev in ("not", "no", "never") else 13 if prev == "very" else 10
            s += LEXICON[t] * w
            h += 1
    return s, h


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=50, max_size=150))
def test_scores_match_plain_scorer(spark, batch):
    lex = spark.createDataFrame(list(LEXICON.items()), "word string, milli int")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "n int, text string")
    scored = with_lexicon_score(df, lex).withColumn("rounded", polarity_rounded("lex_score.s", "lex_score.h"))
    for r in scored.collect():
        s, h = expected(batch[r.n])
        assert (r.lex_score.s, r.lex_score.h) == (s, h), batch[r.n]
        p = 0.0 if h == 0 else max(-1.0, min(1.0, s / (10000 * h)))
        assert r.polarity == p
        label = "Positif" if s > 1000 * h else "Négatif" if s < -1000 * h else "Neutre"
        assert r.sentiment_tb == label
