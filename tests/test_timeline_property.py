"""Window counts agree with plain Python bucketing on generated times."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from reelpulse.operators import timeline as tl

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2026, 3, 14, 23, 58)
events = st.tuples(st.integers(0, 400_000_000), st.sampled_from(["Positif", "Négatif", "Neutre"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(events, min_size=10, max_size=200))
def test_windows_match_python_buckets(spark, batch):
    rows = [(BASE + dt.timedelta(microseconds=us), label) for us, label in batch]
    df = spark.createDataFrame(rows, "ts timestamp, sentiment_tb string")

    def micros(t):
        return (t - EPOCH) // dt.timedelta(microseconds=1)

    tumbling = Counter()
    for t, label in rows:
        start = EPOCH + dt.timedelta(seconds=micros(t) // 5_000_000 * 5)
        tumbling[(start, label)] += 1
    got = {r.window_start: (r.pos, r.neg, r.neu, r.time) for r in tl.sentiment_timeline(df, "ts").collect()}
    starts = {s for s, _ in tumbling}
    assert set(got) == starts
    for s in starts:
        want = (tumbling[(s, "Positif")], tumbling[(s, "Négatif")], tumbling[(s, "Neutre")], s.strftime("%H:%M:%S"))
        assert got[s] == want

    sliding = Counter()
    for t, _ in rows:
        last = micros(t) // 10_000_000 * 10
        for k in range(3):
            sliding[EPOCH + dt.timedelta(seconds=last - 10 * k)] += 1
    got_sliding = {r.window_start: r.n for r in tl.sliding_counts(df, "ts").collect()}
    assert got_sliding == dict(sliding)
