"""Loads of whole folders, withdrawals, day counts and the word index."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime

import pytest

from tests import plain_rules as rules
from wordmill.__main__ import main as cli
from wordmill.operators import merges
from wordmill.plans import files, index, keyed
from wordmill.sources.store import VersionedTable
from wordmill.streaming import jobs


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def counts(table: VersionedTable, version: int | None = None) -> dict:
    rows = table.read(version).collect()
    got = {r.word: r.cnt for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.fixture()
def split_size(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_files_are_read_in_splits_without_cutting_words(spark, scratch, split_size):
    landing = f"{scratch}/in"
    text = "".join(f"wörd{i % 50} x{i} y\tlast{i % 3}{end}" for i, end in zip(range(3000), ["\n", "\r\n", "\r"] * 1000))
    write(landing, "a/big [1].txt", text)
    write(landing, "b/end.txt", "no end")
    write(landing, "_hidden.txt", "hidden")
    want = Counter(rules.whitespace_tokens(text)) + Counter(["no", "end"])
    for size in ("997b", "64m"):
        split_size(size)
        parts = spark.read.text(f"{landing}/a").rdd.getNumPartitions()
        assert (parts > 20) == (size == "997b")
        table = VersionedTable(spark, f"{scratch}/t{size}")
        assert files.add_text_folder(table, landing) == 2
        assert counts(table) == want


def test_folder_load_adds_each_file_once(spark, scratch):
    landing, table = f"{scratch}/in", VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.createDataFrame([("a", 5)], "word STRING, cnt BIGINT"), 0)
    write(landing, "1.txt", "a b")
    assert files.add_text_folder(table, landing) == 1 and files.add_text_folder(table, landing) == 0
    write(landing, "2.txt", "b c")
    assert files.add_text_folder(table, landing) == 1
    assert counts(table) == {"a": 6, "b": 2, "c": 1} and counts(table, 0) == {"a": 5} and table.latest() == 2


def test_live_count_reports_and_never_counts_twice(spark, scratch, capsys):
    landing, root = f"{scratch}/in", f"{scratch}/t"
    write(landing, "1.txt", "a b\na")
    reports = []
    for text in ("c", None):
        jobs.live_count(spark, landing, VersionedTable(spark, root), report=lambda *r: reports.append(r)).awaitTermination()
        if text:
            write(landing, "2.txt", text)
    assert [tokens for tokens, _ in reports] == [3, 4] and all(at > 1_600_000_000 for _, at in reports)
    versions = VersionedTable(spark, root).versions()
    cli(["live-count", root, landing])
    assert VersionedTable(spark, root).versions() == versions
    write(landing, "3.txt", "a d")
    cli(["live-count", root, landing])
    assert "tokens so far: 6" in capsys.readouterr().out
    assert counts(VersionedTable(spark, root)) == {"a": 3, "b": 1, "c": 1, "d": 1}


def landed(spark, rows):
    rows = [(i, s, p, datetime(2026, 1, d), bytearray(t.encode())) for i, s, p, d, t in rows]
    return spark.createDataFrame(rows, "file_id BIGINT, source_id BIGINT, path STRING, landed_at TIMESTAMP, body BINARY")


def test_withdrawn_files_leave_no_trace(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    batch = landed(spark, [(1, 1, "a.txt", 1, "x y"), (2, 2, "b.txt", 1, "x only"), (3, 2, "c.txt", 1, "late")])
    files.load_files_in_order(table, batch.where("file_id < 3"))
    assert files.withdraw_files(table, batch.where("source_id = 2")) == 1  # the third was never loaded
    assert counts(table) == {"x": 1, "y": 1} and counts(table, 0) == {"x": 2, "y": 1, "only": 1}
    assert files.withdraw_files(table, batch.where("source_id = 2")) == 0
    assert files.load_files_in_order(table, batch) == 1 and counts(table) == {"x": 1, "y": 1, "late": 1}
    assert files.withdraw_files(VersionedTable(spark, f"{scratch}/none"), batch) == 0


def test_source_withdrawal_equals_counting_the_rest(spark, small_dir):
    mail = {i for i, kind in rules.read_rows(small_dir, "source_dirs", "source_id, kind") if kind == "mail"}
    want = Counter(dict(rules.read_rows(small_dir, "word_totals", "word, cnt")))
    for _, source, _, _, text in rules.readable_files(small_dir):
        if source not in mail:
            want.update(rules.whitespace_tokens(text))
    assert {r.word: r.cnt for r in files.source_withdrawal(spark, small_dir).collect()} == dict(want)


def test_late_files_change_only_their_days(spark, scratch):
    batch = landed(spark, [(1, 1, "s/2026/01/01/a", 1, "x y"), (2, 1, "s/2026/01/01/b", 3, "x z"), (3, 1, "s/2026/01/02/c", 3, "x"),
                           (4, 1, "s/2026/01/05/d", 5, "x"), (5, 1, "_SUCCESS", 5, "")])
    stored = []
    for name, late in (("one", [[2, 3]]), ("two", [[3], [2]])):
        table = VersionedTable(spark, f"{scratch}/{name}", ["day", "word"], files.DAY_COUNTS_SCHEMA)
        files.add_day_counts(table, batch.where("file_id IN (1, 4, 5)"))
        changes = [tuple(r) for ids in late for r in files.add_day_counts(table, batch.where(batch.file_id.isin(ids))).collect()]
        assert {(d.day, *r) for d, *r in changes} == {(1, "x", 1, 2), (1, "z", 0, 1), (2, "x", 0, 1)}
        stored.append(sorted(map(tuple, table.read().collect())))
    assert stored[0] == stored[1] and len(stored[0]) == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_file_corrections_equal_counting_files(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.exists(data_dir):
        pytest.skip(f"no {scale} tables")
    before, late = Counter(), Counter()
    for _, _, path, landed_at, text in rules.readable_files(data_dir):
        day = datetime.strptime("/".join(path.split("/")[-4:-1]), "%Y/%m/%d").date()
        (late if landed_at.date() > day else before).update((day, w) for w in rules.whitespace_tokens(text))
    got = {(r.day, r.word): (r.cnt_before, r.cnt_after) for r in files.late_file_corrections(spark, data_dir).collect()}
    assert got == {key: (before[key], before[key] + n) for key, n in late.items()}


def test_index_finds_the_lines_of_a_word_in_a_part_of_the_files(spark, small_dir, scratch):
    path = f"{scratch}/index"
    index.write_index(spark.read.parquet(f"{small_dir}/text_files.parquet"), path)
    want: dict[str, dict[int, list[int]]] = {}
    for file_id, _, _, _, text in rules.readable_files(small_dir):
        for number, line in enumerate(rules.lines_of(text), 1):
            for word in set(rules.normalized_tokens(line)) - {""}:
                want.setdefault(word, {}).setdefault(file_id, []).append(number)
    rows = index.read_index(spark, path).collect()
    assert {(r.word, r.file_id): r.line_nos for r in rows} == {(w, f): n for w, held in want.items() for f, n in held.items()}
    word = max(want, key=lambda w: (len(want[w]), w))
    found = index.find_word(spark, path, f"'{word.upper()}")
    assert {r.file_id: r.line_nos for r in found.collect()} == want[word]
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and f"EqualTo(word,{word})" in plan
    buckets = [f for f in os.listdir(path) if f.startswith("bucket=")]
    for bucket in buckets:
        os.makedirs(f"{scratch}/parts/{bucket}")
        os.symlink(f"{path}/{bucket}", f"{scratch}/parts/{bucket}/{bucket}")
    holding = [b for b in buckets if index.find_word(spark, f"{scratch}/parts/{b}", word).count()]
    assert len(holding) == 1 < len(buckets)
    assert index.find_word(spark, path, "not-there").count() == 0


def test_history_gives_every_past_table(spark, small_dir):
    totals = spark.read.parquet(f"{small_dir}/word_totals.parquet")
    updates = spark.read.parquet(f"{small_dir}/key_updates.parquet")
    history = merges.entry_history(totals, updates).cache()
    sets = sorted(r[0] for r in updates.select("change_set").distinct().collect())
    for change_set in (sets[0] - 1, sets[len(sets) // 2], sets[-1]):
        want = merges.apply_change_log(totals, updates.where(updates.change_set <= change_set))
        got = merges.entries_after(history, change_set)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    history.unpersist()


def test_listing_of_a_table_that_was_never_stored(spark, small_dir, scratch):
    shutil.copy(f"{small_dir}/key_updates.parquet", scratch)
    assert keyed.keyed_table_listing(spark, scratch).count() == 0
    assert keyed.keyed_table_count(spark, scratch).first()[0] == 0
