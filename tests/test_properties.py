"""Algebraic laws of the operators, and the file layouts of the writing jobs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_rules as rules
from wordmill.operators import counting, merges, sinks
from wordmill.plans import files as file_jobs
from wordmill.plans import keyed
from wordmill.sources.store import VersionedTable

KEYED = "word STRING, cnt BIGINT"
# Made-up lines for the tests, with separators, case and punctuation variety.
line_text = st.text(alphabet=st.sampled_from(list("ab A'.\t\fé") + ["\x0b", "\xa0"]), max_size=12)


def as_dict(df):
    return {r.word: r.cnt for r in df.collect()}


@settings(max_examples=15, deadline=None)
@given(lines=st.lists(line_text, max_size=12), parts=st.integers(1, 5))
def test_counts_do_not_depend_on_partitioning_and_sum_to_tokens(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    want = Counter(w for x in lines for w in rules.whitespace_tokens(x))
    assert as_dict(counting.word_count(df.repartition(parts))) == dict(want)
    shards = counting.shard_word_counts(df.withColumn("s", df.line.substr(1, 1)), "s")
    assert as_dict(counting.sum_by_key(shards)) == dict(want)
    normalized = as_dict(counting.normalized_word_count(df.repartition(parts)))
    assert sum(normalized.values()) == sum(len(rules.normalized_tokens(x)) for x in lines)


deltas = st.lists(st.tuples(st.sampled_from(["a", "b", ""]), st.integers(-3, 9)), max_size=8)


@settings(max_examples=15, deadline=None)
@given(x=deltas, y=deltas, z=deltas)
def test_merge_add_is_associative_and_commutative(spark, x, y, z):
    empty = spark.createDataFrame([], KEYED)

    def df(rows):
        return spark.createDataFrame(rows, KEYED)
    left = merges.merge_add(merges.merge_add(merges.merge_add(empty, df(x)), df(y)), df(z))
    right = merges.merge_add(merges.merge_add(merges.merge_add(empty, df(z)), df(x)), df(y))
    assert as_dict(left) == as_dict(right)


def test_listing_of_a_missing_table_is_empty(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "never-written"))
    assert keyed.list_keyed_table(table.read(), os.path.join(scratch, "listing")) == 0
    assert spark.read.text(os.path.join(scratch, "listing")).count() == 0


def test_export_writes_one_ordered_file_and_refuses_to_overwrite(spark, scratch):
    table = spark.createDataFrame([("b", 2), ("", 1), ("B", 3), ("é", 4), ("a\tb", 5)], KEYED)
    out = os.path.join(scratch, "export")
    sinks.single_sorted_file(table.repartition(3), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as f:
        lines = f.read().split(b"\n")
    assert lines[-1] == b""
    keys = [line.split(b"\t", 1)[0] for line in lines[:-1]]
    assert keys == sorted(keys) and keys[0] == b""
    numbered = sinks.read_lines_numbered(spark, out).collect()
    assert sorted(r.line_index for r in numbered) == list(range(1, 6))
    try:
        sinks.single_sorted_file(table, out)
        raise AssertionError("second export should fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path" in str(exc).lower()


def test_export_sorts_and_writes_in_several_tasks(spark, scratch):
    table = spark.range(0, 3000, 1, 6).selectExpr("CAST(id AS STRING) AS word", "id AS cnt")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("export", "export")
    try:
        sinks.single_sorted_file(table, os.path.join(scratch, "wide"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("export") for s in tracker.getJobInfo(j).stageIds]
    last = max((s for s in stages if s and s.numCompletedTasks), key=lambda s: s.stageId)
    assert last.numTasks > 1
    with open(os.path.join(scratch, "wide", "part-00000.txt"), "rb") as f:
        assert f.read().splitlines() == [b"%d\t%d" % (int(w), int(w)) for w in sorted(map(str, range(3000)))]


def test_late_counts_add_to_their_day_and_leave_other_days(spark, scratch):
    out = os.path.join(scratch, "by-day")
    schema = "day DATE, word STRING, cnt BIGINT"
    file_jobs.write_counts_by_day(spark.createDataFrame([(date(2026, 1, 1), "a", 1), (date(2026, 1, 2), "b", 2)], schema), out)
    file_jobs.write_counts_by_day(spark.createDataFrame([(date(2026, 1, 2), "c", 5), (date(2026, 1, 2), "b", 1)], schema), out)
    rows = sorted((str(r.day), r.word, r.cnt) for r in spark.read.parquet(out).collect())
    assert rows == [("2026-01-01", "a", 1), ("2026-01-02", "b", 3), ("2026-01-02", "c", 5)]


def test_vocabulary_merges_are_idempotent(spark):
    table = spark.createDataFrame([("test", 1993)], KEYED)
    words = spark.createDataFrame([("test", 1), ("x", 1)], KEYED)
    once = merges.insert_if_absent(table, words)
    assert as_dict(once) == {"test": 1993, "x": 1}
    assert as_dict(merges.insert_if_absent(once, words)) == as_dict(once)


def test_batch_stored_and_streamed_counts_agree_from_empty(spark, scratch):
    from datetime import datetime

    from wordmill.sources.tables import SCHEMAS
    from wordmill.streaming import jobs

    # Made-up lines, with repeats and separator variety.
    lines = ["the cat the", 'The "cat" the', "", "  a\tb\fc  ", "the"]
    batch = as_dict(counting.word_count(spark.createDataFrame([(x,) for x in lines], "line STRING")))

    stored = VersionedTable(spark, os.path.join(scratch, "stored"))
    text = "\n".join(lines).encode()
    files = spark.createDataFrame([(1, 1, "in/f.txt", datetime(2026, 1, 1), bytearray(text))],
                                  "file_id BIGINT, source_id BIGINT, path STRING, landed_at TIMESTAMP, body BINARY")
    file_jobs.add_file_counts(stored, files)

    feed_rows = [("f", i + 1, "p", x, datetime(2026, 1, 1), datetime(2026, 1, 1)) for i, x in enumerate(lines)]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(feed_rows, SCHEMAS["line_feed"]).write.parquet(os.path.join(landing, "r0"))
    streamed = VersionedTable(spark, os.path.join(scratch, "streamed"))
    jobs.start_token_increments(jobs.table_stream(spark, landing, "line_feed"), streamed,
                                os.path.join(scratch, "ck")).awaitTermination()

    assert batch == as_dict(stored.read()) == as_dict(streamed.read())
    assert batch == {"the": 4, "cat": 1, "The": 1, '"cat"': 1, "a": 1, "b": 1, "c": 1}
