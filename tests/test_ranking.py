"""Keywords, searches, completions and suggestions against plain Python on small made-up rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from tests import plain_rules as rules
from wordmill.operators import ranking
from wordmill.plans import search


def test_keywords_match_plain_counts(spark, small_dir):
    counts = {f[0]: Counter(w for w in rules.normalized_tokens(f[4]) if w) for f in rules.readable_files(small_dir)}
    counts = {file_id: c for file_id, c in counts.items() if c}
    holding = Counter(w for c in counts.values() for w in c)
    want = set()
    for file_id, c in counts.items():
        scores = {w: n * math.log(len(counts) / holding[w]) for w, n in c.items()}
        best = sorted(c, key=lambda w: (-round(scores[w], 9), w))[:10]
        want |= {(file_id, i, w, c[w], round(scores[w], 6)) for i, w in enumerate(best, 1)}
    got = {(r.file_id, r.rank, r.word, r.cnt, round(r.score, 6)) for r in search.file_keywords(spark, small_dir).collect()}
    assert got == want


def one_slip(word: str) -> set[str]:
    """Every word over a, b and c that one slip makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    for c in "abc":
        made |= {a + c + b for a, b in cuts} | {a + c + b[1:] for a, b in cuts if b}
    return made - {word}


def test_suggestions_are_all_the_words_one_slip_away(spark):
    words = ["".join(p) for n in (1, 2, 3, 4) for p in itertools.product("abc", repeat=n)]
    known = {w: i % 7 for i, w in enumerate(words) if i % 5 == 0}
    unknown = [w for w in words if w not in known] + ["a" * 5000]
    got = ranking.spelling_suggestions(spark.createDataFrame([(w, 2) for w in unknown], "word STRING, cnt BIGINT"),
                                       spark.createDataFrame(list(known.items()), "word STRING, cnt BIGINT")).collect()
    assert len(got) == len(unknown)
    for r in got:
        near = sorted((-known[w], w) for w in one_slip(r.word) & set(known)) if len(r.word) < 10 else []
        assert (r.suggestion, r.suggestion_cnt) == ((near[0][1], -near[0][0]) if near else (None, None)), r


def test_searches_in_blocks_give_the_same_documents(spark):
    # Made-up documents and searches, with null and blank texts and two equal documents.
    texts = ["red fox", "Red RED hen", "the blue hen", None, "", "red fox", "?!"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    searches = spark.createDataFrame([(1, "fox red fox"), (2, "hen"), (3, None), (4, "zebra"), (5, "blue red")],
                                     "item_id BIGINT, text STRING")
    whole = sorted(map(tuple, ranking.ranked_search(documents, searches, 2).collect()))
    assert [r[:3] for r in whole if r[0] == 1] == [(1, 1, 0), (1, 2, 5)]
    assert {r[0] for r in whole} == {1, 2, 5}
    assert whole == sorted(map(tuple, ranking.ranked_search(documents, searches, 2, block_words=2).collect()))
    assert whole == sorted(map(tuple, ranking.ranked_search(documents, searches, 2, task_pairs=1).collect()))
    assert ranking.ranked_search(documents.where("false"), searches, 2).count() == 0
    assert ranking.ranked_search(documents, searches.where("false"), 2).count() == 0


def test_completions_count_characters_not_bytes(spark):
    totals = spark.createDataFrame([("é😀x", 5), ("éa", 5), ("", 9), ("é", 1)], "word STRING, cnt BIGINT")
    got = sorted((r.beginning, r["rank"], r.word) for r in ranking.word_completions(totals, 2).collect())
    assert got == sorted([("é", 1, "éa"), ("é", 2, "é😀x"), ("éa", 1, "éa"), ("é😀", 1, "é😀x"), ("é😀x", 1, "é😀x")])


def test_rarity_without_stored_words(spark):
    lines = spark.createDataFrame([("f", 1, "a b"), ("f", 2, " "), ("f", 3, None)], "feed_file STRING, line_no BIGINT, line STRING")
    rows = ranking.line_rarity(lines, spark.createDataFrame([], "word STRING, cnt BIGINT")).collect()
    assert [tuple(r) for r in rows] == [("f", 1, 2, 2, 0.0)]


def test_rarity_looks_frequent_words_up_where_their_lines_are(spark, monkeypatch):
    # Made-up lines: "a" and the unknown "x" are frequent, each "w" is not.
    monkeypatch.setattr(ranking, "FREQUENT", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("f", i, f"a a x x w{i}") for i in range(40)], "feed_file STRING, line_no BIGINT, line STRING")
        totals = spark.createDataFrame([("a", 6), ("w1", 2), ("w2", 0)], "word STRING, cnt BIGINT")
        rarity = ranking.line_rarity(lines, totals)
        assert "BroadcastHashJoin" in rarity._jdf.queryExecution().executedPlan().toString()
        got = {r.line_no: (r.n_tokens, r.n_unknown, round(r.rarity, 9)) for r in rarity.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for i in range(40):
        seen = [6, 6, 0, 0, 2 if i == 1 else 0]
        assert got[i] == (5, seen.count(0), round(sum(math.log(11 / (c + 1)) for c in seen) / 5, 9))


def test_more_documents_are_scored_by_more_tasks(spark):
    documents = spark.range(100).selectExpr("id AS doc_id", "'red fox' AS text")
    searches = spark.createDataFrame([(1, "fox"), (2, "red")], "item_id BIGINT, text STRING")
    found = ranking.ranked_search(documents, searches, 2, task_pairs=10)
    assert "hashpartitioning(doc_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert ", 21)" in plan
