"""Estimates stay within their stated error of the exact values."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from tests import plain_rules as rules
from wordmill.plans import feed


@pytest.fixture(scope="module")
def scale_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def feed_rows(scale_dir):
    return rules.read_rows(scale_dir, "line_feed", "producer, line, landed_at")


@pytest.fixture(scope="module")
def exact_counts(feed_rows):
    return Counter(w for _, line, _ in feed_rows for w in rules.whitespace_tokens(line))


def test_vocabulary_size_within_two_percent(spark, scale_dir, exact_counts):
    est = feed.approx_vocabulary_size(spark, scale_dir).first().n_words_estimate
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_distinct_per_producer_within_five_percent(spark, scale_dir, feed_rows):
    exact = {}
    for producer, line, _ in feed_rows:
        exact.setdefault(producer, set()).update(rules.whitespace_tokens(line))
    got = {r.producer: r.n_words_estimate for r in feed.approx_distinct_words_per_producer(spark, scale_dir).collect()}
    assert set(got) == set(exact)
    for p, words in exact.items():
        assert abs(got[p] - len(words)) <= 0.05 * max(len(words), 1)


def test_distinct_per_day_within_five_percent(spark, scale_dir, feed_rows):
    exact = {}
    for _, line, landed in feed_rows:
        exact.setdefault(landed.date(), set()).update(rules.normalized_tokens(line))
    got = {r.day: r.n_words_estimate for r in feed.approx_distinct_words_per_day(spark, scale_dir).collect()}
    assert set(got) == set(exact)
    for d, words in exact.items():
        assert abs(got[d] - len(words)) <= 0.05 * len(words)


def test_heavy_hitters(spark, scale_dir, exact_counts):
    n = sum(exact_counts.values())
    got = {r.word: r.est_cnt for r in feed.approx_heavy_hitters(spark, scale_dir).collect()}
    for w, c in exact_counts.items():
        if c >= 0.001 * n:
            assert abs(got[w] - c) <= 0.01 * c
        if c < 0.0005 * n:
            assert w not in got


def test_count_quantiles_within_rank_error(spark, scale_dir, exact_counts):
    counts = sorted(exact_counts.values())
    n = len(counts)
    for r in feed.approx_count_quantiles(spark, scale_dir).collect():
        lo = max(1, math.floor((r.q - 0.001) * n))
        hi = min(n, math.ceil((r.q + 0.001) * n))
        assert r.cnt_at_q in counts[lo - 1:hi]


def test_sampled_counts_of_frequent_words(spark, scale_dir, exact_counts):
    got = {r.word: r.est_cnt for r in feed.sampled_word_count(spark, scale_dir, seed=11).collect()}
    frequent = {w: c for w, c in exact_counts.items() if c >= 10_000}
    for w, c in frequent.items():
        assert abs(got[w] - c) <= 0.1 * c
