"""A lexicon that is joined scores like one that travels inside the plan."""

from __future__ import annotations

import pytest

from reelpulse.functions import sentiment
from reelpulse.operators import model as ml
from reelpulse.operators.posts import with_lexicon_score
from reelpulse.plans.posts import lexicon, posts
from reelpulse.plans.streams import labelled_stream
from reelpulse.tables import STOP_WORDS, load_table
from tests.compare import rows_of


def test_joined_lexicon_gives_the_same_scores(spark, sf0001, monkeypatch):
    rows, words = posts(spark, sf0001).select("post_id", "arrived_at", "text"), lexicon(spark, sf0001)
    columns = "post_id", "arrived_at", "lex_score.s", "lex_score.h", "polarity", "sentiment_tb"
    planned = rows_of(with_lexicon_score(rows, words).select(*columns))
    monkeypatch.setattr(sentiment, "MAX_PLANNED_WORDS", 10)
    assert rows_of(with_lexicon_score(rows, words).select(*columns)) == planned
    with pytest.raises(ValueError):
        labelled_stream(spark, sf0001)


def test_stop_word_lists_are_bounded(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ml, "MAX_STOP_WORDS", 100)
    with pytest.raises(ValueError):
        ml.stop_word_list(load_table(spark, sf0001, STOP_WORDS))
