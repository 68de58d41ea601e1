"""Tokenizer and normalizer rules, on hand-written lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import plain_rules as rules
from wordmill.functions.text import normalize, normalized_tokens, normalized_words, token_count, whitespace_tokens

CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("  a\t\tb\f", ["a", "b"], ["a", "b"]),
    ("Don't STOP, don't!", ["Don't", "STOP,", "don't!"], ["dont", "stop", "dont"]),
    ("don’t", ["don’t"], ["don", "t"]),
    ("", [], [""]),
    ("--- !!!", ["---", "!!!"], [""]),
    ("snake_case x-ray 3.14", ["snake_case", "x-ray", "3.14"], ["snake_case", "x", "ray", "3", "14"]),
    ("Café über", ["Café", "über"], ["caf", "ber"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a", "b"]),
    ("你好", ["你好"], [""]),
    ("a　b c​d", ["a　b", "c​d"], ["a", "b", "c", "d"]),
    ("İX K", ["İX", "K"], ["i", "x", "k"]),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "i INT, line STRING")
    rows = df.select("i", whitespace_tokens("line").alias("ws"), normalized_tokens("line").alias("nt"),
                     normalize("line").alias("norm"), token_count("line").alias("n"),
                     normalized_words("line").alias("words")).collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_whitespace_tokens(tokenized, i):
    line, ws, _ = CASES[i]
    assert tokenized[i].ws == ws == rules.whitespace_tokens(line)
    assert tokenized[i].n == len(ws)


@pytest.mark.parametrize("i", range(len(CASES)))
def test_normalized_tokens(tokenized, i):
    line, _, nt = CASES[i]
    assert tokenized[i].nt == nt == rules.normalized_tokens(line)
    assert tokenized[i].words == [word for word in nt if word]


def test_normalization_is_idempotent(spark, tokenized):
    norms = spark.createDataFrame([(r.norm,) for r in tokenized.values()], "line STRING")
    again = norms.select((normalize("line") == F.col("line")).alias("same")).collect()
    assert all(r.same for r in again)


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line STRING")
    assert df.select(F.explode(whitespace_tokens("line"))).count() == 0
    assert df.select(token_count("line").alias("n")).first().n == 0
