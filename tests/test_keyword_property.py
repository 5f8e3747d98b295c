"""Keyword extraction on generated texts made of pieces with a known keyword."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st

from reelpulse.operators.posts import keyword_occurrences, keyword_words

#: Each piece of text with the keyword it gives, written out by hand.
KEYWORD_OF = {
    "This": "this", "this": "this", "#tags": None, "@name": None, "wow!": "wow!", "the": None, "Été": None, "naïve": "naïve",
    "ABCD": "abcd", "abc": None, "aébç": "aébç", "日本語です": "日本語です", "xxxxx": "xxxxx",
}
GAPS = [" ", "  ", "\t", "\n", "\u00a0", "\u3000", "\u2009", "\x1c", " \r\n"]
texts = st.lists(st.tuples(st.sampled_from(GAPS), st.sampled_from(sorted(KEYWORD_OF))), max_size=10)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=30, max_size=100))
def test_keywords_of_known_pieces(spark, batch):
    rows = [(i, "".join(gap + piece for gap, piece in text)) for i, text in enumerate(batch)]
    df = spark.createDataFrame(rows, "n int, text string")
    in_order = sorted((r.n, r.pos, r.word) for r in keyword_occurrences(df, keep=["n"]).collect())
    known = [(i, KEYWORD_OF[piece]) for i, text in enumerate(batch) for _, piece in text if KEYWORD_OF[piece]]
    assert [(n, word) for n, _, word in in_order] == known
    assert sorted((r.n, r.word) for r in keyword_words(df, keep=["n"]).collect()) == sorted(known)
