"""Sketch-based jobs stay inside their error bounds."""

from __future__ import annotations

import os

import pytest

from reelpulse.operators.posts import keyword_counts
from reelpulse.plans import catalog, posts
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    est = catalog.approx_catalog_distinct(spark, tables).first()
    exact = catalog.catalog_summary(spark, tables).first()
    for name in ["n_country_lists", "n_countries", "n_genres"]:
        e, x = est[name], exact[name]
        if x < 100:
            assert e == x, name
        else:
            assert abs(e - x) <= 0.05 * x, name


def test_top_keyword_estimates(spark, sf001):
    approx = {r.word: r.n for r in posts.approx_top_keywords(spark, sf001).collect()}
    exact = {r.word: r.n for r in keyword_counts(posts.posts(spark, sf001)).collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(approx) == 20
    for word, n in approx.items():
        assert abs(n - exact[word]) <= 0.001 * total
        assert exact[word] >= c20 - 0.002 * total
