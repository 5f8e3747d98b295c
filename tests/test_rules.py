"""Rule matching against trying every rule on every post."""

from __future__ import annotations

import re

import pytest

from reelpulse.operators import rules
from reelpulse.tables import load_table


def words(text):
    return set(re.findall(r"\w+", (text or "").lower()))


@pytest.mark.parametrize("most", [200_000, 0])  # sent to the tasks, and joined by a shuffle
def test_equals_every_rule_on_every_post(spark, sf0001, monkeypatch, most):
    monkeypatch.setattr(rules, "MAX_SENT_RULES", most)
    feed = load_table(spark, sf0001, "feed_posts").select("post_id", "text", "lang", "is_retweet")
    listed = ["the great", "GREAT, the!", "love", "is is is", "no such_word", "", "?!", None, "the great", "python the", "not the game is", "Été"]
    got = rules.match_rules(feed, spark.createDataFrame([(rule,) for rule in listed], "rule string"))
    tried = {rule for rule in listed if words(rule)}
    expected = [(p.post_id, rule) for p in feed.collect() if p.lang == "en" and p.is_retweet is False for rule in tried if words(rule) <= words(p.text)]
    assert expected and sorted((r.post_id, r.rule) for r in got.collect()) == sorted(expected)
