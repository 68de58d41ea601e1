"""Keyed merges, the change log, delta validation and the versioned table store."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordmill.operators import merges, sinks
from wordmill.sources.store import CommitConflict, VersionedTable

KEYED = "word STRING, cnt BIGINT"


def as_dict(df):
    return {r.word: r.cnt for r in df.collect()}


@pytest.fixture(scope="module")
def table_and_rows(spark):
    return (spark.createDataFrame([("a", 2), ("b", 5)], KEYED), spark.createDataFrame([("b", 3), ("c", 7)], KEYED))


def test_three_merges(table_and_rows):
    table, rows = table_and_rows
    assert as_dict(merges.upsert_overwrite(table, rows)) == {"a": 2, "b": 3, "c": 7}
    assert as_dict(merges.insert_if_absent(table, rows)) == {"a": 2, "b": 5, "c": 7}
    assert as_dict(merges.merge_add(table, rows)) == {"a": 2, "b": 8, "c": 7}


def test_listing_and_count(table_and_rows):
    table, _ = table_and_rows
    assert sorted(r.entry for r in sinks.listing(table).collect()) == ["a  ->  2", "b  ->  5"]


def test_merges_are_idempotent_where_they_should_be(table_and_rows):
    table, rows = table_and_rows
    once = merges.upsert_overwrite(table, rows)
    assert as_dict(merges.upsert_overwrite(once, rows)) == as_dict(once)
    once = merges.insert_if_absent(table, rows)
    assert as_dict(merges.insert_if_absent(once, rows)) == as_dict(once)


def test_repeated_keys_settle_by_order(spark):
    table = spark.createDataFrame([("a", 1)], KEYED)
    rows = spark.createDataFrame([("a", 9, 1), ("a", 4, 2), ("n", 5, 3), ("n", 2, 3)], "word STRING, cnt BIGINT, seq BIGINT")
    assert as_dict(merges.upsert_overwrite(table, rows, order="seq")) == {"a": 4, "n": 5}
    assert as_dict(merges.insert_if_absent(table, rows, order="seq")) == {"a": 1, "n": 2}


def test_merge_add_overflow_is_an_error(spark):
    table = spark.createDataFrame([("a", 2**63 - 1)], KEYED)
    with pytest.raises(Exception):
        merges.merge_add(table, spark.createDataFrame([("a", 1)], KEYED)).collect()


# -- the change log: a sequential fold, checked against a plain loop ---------------------------

UPDATE_SCHEMA = "change_set BIGINT, seq BIGINT, op STRING, word STRING, cnt BIGINT"


def fold(stored: dict, updates: list[tuple]) -> dict:
    state = dict(stored)
    valid = [u for u in updates if u[2].strip().lower() in merges.VALID_OPS and u[4] is not None]
    for cs, seq, op, word, cnt in sorted(valid, key=lambda u: (u[0], u[1], u[4], u[2].strip().lower())):
        op = op.strip().lower()
        if op == "put":
            state[word] = cnt
        elif op == "put_if_absent":
            state.setdefault(word, cnt)
        else:
            state[word] = state.get(word, 0) + cnt
    return state


update_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6),
                                 st.sampled_from(["put", "put_if_absent", "add", " ADD ", "delete"]),
                                 st.sampled_from(["a", "b", "c", ""]),
                                 st.one_of(st.none(), st.integers(-5, 50))), max_size=25)


@settings(max_examples=25, deadline=None)
@given(stored=st.dictionaries(st.sampled_from(["a", "b", "x"]), st.integers(1, 9)), updates=update_rows)
def test_change_log_matches_sequential_fold(spark, stored, updates):
    table = spark.createDataFrame(list(stored.items()), KEYED)
    log = spark.createDataFrame(updates, UPDATE_SCHEMA)
    assert as_dict(merges.apply_change_log(table, log)) == fold(stored, updates)


def test_change_log_in_two_parts_equals_whole(spark):
    rng = random.Random(7)
    # Made-up log rows for the test.
    updates = [(cs, seq, rng.choice(["put", "add", "put_if_absent"]), rng.choice("abcd"), rng.randint(1, 9))
               for cs in range(1, 5) for seq in range(cs * 10, cs * 10 + 6)]
    stored = spark.createDataFrame([("a", 100)], KEYED)
    whole = merges.apply_change_log(stored, spark.createDataFrame(updates, UPDATE_SCHEMA))
    first = merges.apply_change_log(stored, spark.createDataFrame([u for u in updates if u[0] <= 2], UPDATE_SCHEMA))
    second = merges.apply_change_log(first, spark.createDataFrame([u for u in updates if u[0] > 2], UPDATE_SCHEMA))
    assert as_dict(whole) == as_dict(second)


def test_quarantine_reasons(spark):
    log = spark.createDataFrame([(1, 1, "PUT", "a", 1), (1, 2, " add ", "a", None), (1, 3, "delete", "b", None)],
                                UPDATE_SCHEMA)
    assert sorted((r.seq, r.reason) for r in merges.change_log_quarantine(log).collect()) == [(2, "null_cnt"), (3, "unknown_op")]


def test_deltas_count_latest_sending_once(spark):
    from datetime import datetime
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    # Made-up shard sendings: a retry, an identical repeat, and invalid rows.
    rows = [(1, "s", "a", 5, t1), (1, "s", "a", 5, t2), (1, "s", "a", 5, t2), (1, "s", "", 1, t2),
            (1, "s", None, 3, t2), (1, "s", "z", 0, t2), (2, "s", "a", 1, t1)]
    deltas = spark.createDataFrame(rows, "batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, sent_at TIMESTAMP")
    got = sorted((r.batch_id, r.word, r.cnt) for r in merges.counted_deltas(deltas).collect())
    assert got == [(1, "", 1), (1, "a", 5), (2, "a", 1)]
    reasons = sorted(r.reason for r in merges.delta_quarantine(deltas).collect())
    assert reasons == ["non_positive_cnt", "null_word"]


# -- the versioned store -----------------------------------------------------------------------

def test_new_table_reads_empty(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    assert t.latest() is None and t.read().count() == 0


def test_layers_fold_onto_snapshot(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    t.commit(spark.createDataFrame([("a", 1), ("b", 2)], KEYED), 0)
    t.commit(spark.createDataFrame([("b", 7), ("c", 3)], KEYED), 1, kind="upsert")
    t.commit(spark.createDataFrame([("c", 4)], KEYED), 2, kind="upsert")
    assert as_dict(t.read()) == {"a": 1, "b": 7, "c": 4}
    assert as_dict(t.read(1)) == {"a": 1, "b": 7, "c": 3}
    t.compact()
    assert as_dict(t.read()) == {"a": 1, "b": 7, "c": 4}

    adds = VersionedTable(spark, os.path.join(scratch, "adds"))
    adds.commit(spark.createDataFrame([("a", 1)], KEYED), 0)
    adds.commit(spark.createDataFrame([("a", 2), ("b", 1)], KEYED), 1, kind="add")
    assert as_dict(adds.read()) == {"a": 3, "b": 1}


def test_conflicting_commit_is_refused_and_half_written_versions_ignored(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    t.commit(spark.createDataFrame([("a", 1)], KEYED), 0)
    with pytest.raises(CommitConflict):
        t.commit(spark.createDataFrame([("a", 2)], KEYED), 0)
    # A data folder of a run that failed before publishing its commit record.
    spark.createDataFrame([("a", 99)], KEYED).write.parquet(os.path.join(scratch, "t", "v000001-deadbeef"))
    assert as_dict(t.read()) == {"a": 1}


def test_partitioned_output_layout(spark, scratch):
    counts = spark.createDataFrame([('"cat"', 1), ("The", 1), ("cat", 1), ("the", 3)], KEYED)
    one = os.path.join(scratch, "one")
    sinks.partitioned_sorted_output(counts, one, n=1)
    parts = [f for f in os.listdir(one) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(one, parts[0]), encoding="utf-8").read() == '"cat"\t1\nThe\t1\ncat\t1\nthe\t3\n'
    with pytest.raises(Exception):
        sinks.partitioned_sorted_output(counts, one, n=1)
    words = spark.range(500).selectExpr("concat('w', id) AS word", "id AS cnt")
    ten = os.path.join(scratch, "ten")
    sinks.partitioned_sorted_output(words, ten, n=10)
    seen = []
    for f in sorted(x for x in os.listdir(ten) if x.startswith("part-")):
        keys = [line.split("\t")[0] for line in open(os.path.join(ten, f), encoding="utf-8").read().splitlines()]
        assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
        seen += keys
    assert len(seen) == len(set(seen)) == 500


def test_folding_layers_keeps_the_table(spark, scratch):
    kinds = {"upsert": {"a": 4, "b": 3, "c": 5}, "add": {"a": 1 + 2 + 4, "b": 3, "c": 5}}
    for kind, want in kinds.items():
        t = VersionedTable(spark, os.path.join(scratch, kind))
        t.commit(spark.createDataFrame([("a", 1)], KEYED), 0)
        layers = [[("a", 2), ("b", 3)], [("c", 5)], [("a", 4)]]
        for v, rows in enumerate(layers, start=1):
            t.commit(spark.createDataFrame(rows, KEYED), v, kind=kind, fold_every=2)
        assert as_dict(t.read()) == want
        assert [t.commit_info(v)["kind"] for v in t.versions()] == ["snapshot", kind, "snapshot", kind]


def test_losing_writer_rebases_and_keeps_both_updates(spark, scratch):
    from datetime import datetime

    from wordmill.plans import keyed

    schema = "batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, sent_at TIMESTAMP"
    t = datetime(2026, 1, 1)
    mine = spark.createDataFrame([(1, "s", "a", 2, t), (1, "s", "b", 1, t)], schema)
    theirs = spark.createDataFrame([(2, "s", "a", 10, t)], schema)
    root = os.path.join(scratch, "t")

    class Racing(VersionedTable):
        """Lets another job commit first, the moment this one tries to commit."""
        raced = False

        def commit(self, df, version, **kw):
            if not Racing.raced:
                Racing.raced = True
                keyed.apply_deltas_versioned(VersionedTable(spark, root), theirs)
            return super().commit(df, version, **kw)

    VersionedTable(spark, root).commit(spark.createDataFrame([("a", 1)], KEYED), 0)
    keyed.apply_deltas_versioned(Racing(spark, root), mine)
    table = VersionedTable(spark, root)
    assert as_dict(table.read()) == {"a": 13, "b": 1}
    assert table.latest() == 2 and table.applied_inline_ids() == {1, 2}
