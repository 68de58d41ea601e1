"""Topics of small made-up documents about two subjects."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from wordmill.operators.topics import document_topics
from wordmill.plans import search

FRUIT = "apple pear plum cherry grape lemon melon fig".split()
TOOLS = "hammer saw drill wrench chisel pliers file vice".split()


def test_two_subjects_become_two_topics(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices((FRUIT, TOOLS)[i % 2], k=30)) for i in range(60)]
    rows = [*enumerate(texts), (0, texts[0]), (100, None), (101, " ?! "), (102, "unseen words only")]
    got = document_topics(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), topics=2).collect()
    shares, words = defaultdict(dict), {}
    for r in got:
        shares[r.doc_id][r.topic] = r.share
        words[r.topic] = r.words
    assert set(shares) == set(range(60)) and len(got) == 2 * 61
    assert all(abs(sum(s.values()) - 1) < 1e-6 for s in shares.values())
    main = [max(shares[i], key=shares[i].get) for i in range(60)]
    assert len(set(main[::2])) == len(set(main[1::2])) == 1 and main[0] != main[1]
    assert set(words[main[0]][:8]) == set(FRUIT) and set(words[main[1]][:8]) == set(TOOLS)


def test_no_topics_without_shared_words(spark):
    for rows in ([], [(1, None)], [(1, "one"), (2, "two")]):
        assert document_topics(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), topics=3).count() == 0


def test_texts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return " ".join((FRUIT, TOOLS)[i % 2])

    documents = spark.range(20).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert document_topics(documents, topics=2, passes=1).count() == 40
    assert read.value == 20


def test_every_document_with_words_has_all_topics(spark, small_dir):
    got = search.document_topics(spark, small_dir, n=4).groupBy("doc_id").count().collect()
    assert got and {r["count"] for r in got} == {4}
