"""Stored-table jobs on small made-up inputs, the command line, and plan hygiene."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

from wordmill.__main__ import main as cli
from wordmill.operators import counting
from wordmill.plans import feed, files, keyed
from wordmill.sources.files import read_binary_folder, read_text_folder
from wordmill.sources.store import VersionedTable


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line STRING")


def files_df(spark, texts):
    rows = [(i, 1, f"in/f{i}.txt", datetime(2026, 1, 1), bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id BIGINT, source_id BIGINT, path STRING, landed_at TIMESTAMP, body BINARY")


def test_incremental_counts_accumulate(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    batch = files_df(spark, ["a b a"])
    files.add_file_counts(table, batch)
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 2, "b": 1}
    files.add_file_counts(table, batch)
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 4, "b": 2}
    assert table.latest() == 1 and {r.word: r.cnt for r in table.read(0).collect()} == {"a": 2, "b": 1}


def test_vocabulary_keeps_seed_and_is_idempotent(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "v"))
    text = lines_df(spark, ["Test the TEST", "", "the end."])
    seen = files.build_vocabulary(table, text, seed=files.VOCABULARY_SEED)
    want = {"test": 1993, "the": 1, "": 1, "end": 1}
    assert {r.word: r.cnt for r in table.read().collect()} == want
    assert seen.get["n_tokens"] == 6  # three, one empty token, two
    files.build_vocabulary(table, text, seed=files.VOCABULARY_SEED)
    assert {r.word: r.cnt for r in table.read().collect()} == want


def test_resumable_load_never_counts_a_file_twice(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "r"))
    batch = files_df(spark, ["x y", "y z", "z"])
    assert files.load_files_in_order(table, batch, max_files=2) == 2
    assert files.load_files_in_order(table, batch, max_files=2) == 1
    assert files.load_files_in_order(table, batch, max_files=2) == 0
    assert {r.word: r.cnt for r in table.read().collect()} == {"x": 1, "y": 2, "z": 2}


def test_racing_loaders_count_a_file_once(spark, scratch):
    root, batch = os.path.join(scratch, "race"), files_df(spark, ["x y", "y z", "z"])

    class Overtaken(VersionedTable):
        """A table that another loader commits to just before this one's first commit."""

        overtaken = False

        def commit(self, *args, **kwargs):
            if not self.overtaken:
                self.overtaken = True
                assert files.load_files_in_order(VersionedTable(spark, root), batch, max_files=2) == 2
            return super().commit(*args, **kwargs)

    assert files.load_files_in_order(Overtaken(spark, root), batch) == 1
    assert {r.word: r.cnt for r in VersionedTable(spark, root).read().collect()} == {"x": 1, "y": 2, "z": 2}


def test_rerun_keeps_one_copy_of_invalid_deltas(spark, scratch):
    table, out = VersionedTable(spark, os.path.join(scratch, "q")), os.path.join(scratch, "invalid")
    # Made-up deltas, one of them without a word.
    deltas = spark.createDataFrame([(1, "s1", "a", 2, datetime(2026, 1, 1)), (1, "s1", None, 3, datetime(2026, 1, 1))],
                                   "batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, sent_at TIMESTAMP")
    for _ in range(2):
        keyed.apply_deltas_versioned(table, deltas, quarantine_path=out)
        assert spark.read.parquet(out).count() == 1


def test_folder_reader_skips_hidden_names_with_an_equals_sign(spark, scratch):
    folder = os.path.join(scratch, "tree")
    os.makedirs(folder)
    for name in ("_x=1.txt", "x=1.txt"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(name)
    assert [tuple(r) for r in read_text_folder(spark, folder).collect()] == [("x=1.txt", "x=1.txt")]


def test_delta_loads_rerun_adds_nothing(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "d"))
    t = datetime(2026, 1, 1)
    deltas = spark.createDataFrame([(1, "s1", "a", 2, t), (2, "s1", "a", 3, t)],
                                   "batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, sent_at TIMESTAMP")
    keyed.apply_deltas_versioned(table, deltas.where("batch_id = 1"))
    keyed.apply_deltas_versioned(table, deltas)
    keyed.apply_deltas_versioned(table, deltas)
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 5}
    assert table.latest() == 1


def test_change_sets_apply_once_and_invalid_rows_are_set_aside(spark, scratch):
    table, out = VersionedTable(spark, os.path.join(scratch, "c")), os.path.join(scratch, "skipped")
    table.commit(spark.createDataFrame([("a", 1), ("b", 1)], "word STRING, cnt BIGINT"), 0)
    table.commit(spark.createDataFrame([("a", 1)], "word STRING, cnt BIGINT"), 1, kind="add")
    # Made-up changes, two of them without a known operation or a value.
    rows = [(1, 1, "add", "a", 5), (1, 2, "drop", "a", 5), (2, 1, " PUT ", "c", 7), (2, 2, "add", "c", None), (2, 3, "add", "a", 1)]
    updates = spark.createDataFrame(rows, "change_set BIGINT, seq BIGINT, op STRING, word STRING, cnt BIGINT")
    assert keyed.apply_changes_versioned(table, updates.where("change_set = 1"), out) == 1
    assert keyed.apply_changes_versioned(table, updates, out) == 1
    assert keyed.apply_changes_versioned(table, updates, out) == 0
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 8, "b": 1, "c": 7}
    assert sorted((r.change_set, r.reason) for r in spark.read.parquet(out).collect()) == [(1, "unknown_op"), (2, "null_cnt")]


def test_command_line_folder_jobs(spark, scratch):
    tree = os.path.join(scratch, "landing", "src", "2026", "01", "01")
    os.makedirs(tree)
    with open(os.path.join(tree, "a.txt"), "wb") as f:
        f.write(b"b a\r\na")
    with open(os.path.join(tree, "b.txt.gz"), "wb") as f:
        f.write(gzip.compress(b"c\n"))
    with open(os.path.join(tree, "_SUCCESS"), "wb") as f:
        f.write(b"")
    landing, table, out = os.path.join(scratch, "landing"), os.path.join(scratch, "table"), os.path.join(scratch, "out")
    rows = read_binary_folder(spark, landing).collect()
    assert sorted(r.path for r in rows) == ["src/2026/01/01/a.txt", "src/2026/01/01/b.txt.gz"]
    files.add_file_counts(VersionedTable(spark, table), read_binary_folder(spark, landing))
    assert {r.word: r.cnt for r in VersionedTable(spark, table).read().collect()} == {"a": 2, "b": 1, "c": 1}
    assert cli(["count-to-files", landing, out, "--files", "1"]) == 0
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0]), encoding="utf-8") as fh:
        assert fh.read() == "a\t2\nb\t1\nc\t1\n"


def test_no_python_in_feed_plans(spark, small_dir):
    for job in (feed.word_count, feed.normalized_word_count, feed.top_words, feed.document_frequency,
                feed.heaps_fit, feed.approx_vocabulary_size):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan, job.__name__


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark, small_dir):
    wc = _plan(feed.word_count(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in wc or "struct<line:string>" in wc
    merged = _plan(keyed.merge_add(spark, small_dir))
    assert "IsNotNull(word)" in merged and "IsNotNull(cnt)" in merged
    late = _plan(feed.late_feed_files(spark, small_dir))
    assert "line:" not in late.split("ReadSchema")[-1].split("\n")[0]


def test_document_frequency_keeps_no_count_per_line(spark):
    rows = [("f", 1, "b a b"), ("f", 2, "a"), ("g", 1, "B ... b"), ("g", 2, "--")]
    got = counting.document_frequency(spark.createDataFrame(rows, "feed_file string, line_no long, line string"))
    assert sorted(map(tuple, got.collect())) == [("a", 1, 2, 2), ("b", 2, 2, 4)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate" in step and "line_no" in step]
