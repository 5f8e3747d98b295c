"""Topic posts passed on as relay lines, and read back."""

from __future__ import annotations

import json
from collections import Counter
from reelpulse.operators.posts import filter_topics
from reelpulse.plans import streams
from reelpulse.tables import load_table


def test_every_topic_post_is_passed_on(spark, sf0001):
    posts = filter_topics(load_table(spark, sf0001, "feed_posts"))
    sent = Counter((r.post_id, r.arrived_at, r.text) for r in posts.collect())
    assert Counter((r.post_id, r.arrived_at, json.loads(r.value)["text"]) for r in streams.relay_topic_posts(spark, sf0001).collect()) == sent
