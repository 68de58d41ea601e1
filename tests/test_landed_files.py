"""Landed text files: the folder reader's rules, and the jobs over landed files."""

from __future__ import annotations

import gzip
import os
from collections import Counter
from datetime import datetime

import pytest


from tests import plain_rules as rules
from wordmill.plans import files as file_jobs
from wordmill.sources.files import file_lines, read_text_folder

# Made-up landed files covering every decoding rule: BOM, mixed line ends, gzip,
# empty files, hidden names and marker folders, a final line without terminator.
MADE_UP_FILES = [
    (1, "in/2026/01/02/a.txt", b"\xef\xbb\xbfa b\r\nc\rd\n\ne"),
    (2, "in/2026/01/03/b.txt.gz", gzip.compress(b"z\n")),
    (3, "in/2026/01/03/empty.txt", b""),
    (4, "in/2026/01/03/_SUCCESS", b""),
    (5, "in/2026/01/03/.b.txt.crc", b"\x00\x01\xff"),
    (6, "in/2026/01/04/_temporary/0/c.txt", b"hidden words\n"),
    (7, "in/2026/01/04/d (copy).txt", b"\xef\xbb\xbfa b\nc\nd\n\ne\n"),
    (8, "in/2026/01/04/blank.txt", b"\n\n"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(fid, 1, p, datetime(2026, 1, 2), bytearray(b)) for fid, p, b in MADE_UP_FILES]
    return spark.createDataFrame(rows, "file_id BIGINT, source_id BIGINT, path STRING, landed_at TIMESTAMP, body BINARY")


def test_file_lines_follow_reader_rules(made_up):
    got = Counter((r.path, r.line) for r in file_lines(made_up).collect())
    want = Counter()
    for _, p, b in MADE_UP_FILES:
        if not rules.hidden(p):
            for line in rules.lines_of(rules.decoded(p, b)):
                want[(p, line)] += 1
    assert got == want
    assert sorted(line for p, line in got.elements() if p.endswith("a.txt")) == ["", "a b", "c", "d", "e"]


def test_folder_reader_matches_file_rows(spark, made_up, scratch):
    for _, p, b in MADE_UP_FILES:
        target = os.path.join(scratch, "tree", p)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(b)
    from_folder = Counter((r.path, r.line) for r in read_text_folder(spark, os.path.join(scratch, "tree")).collect())
    from_rows = Counter((r.path, r.line) for r in file_lines(made_up).collect())
    assert from_folder == from_rows


def test_manifest_on_made_up_files(spark, made_up, monkeypatch):
    monkeypatch.setattr(file_jobs, "_files", lambda s, d: made_up)
    got = {r.file_id: r for r in file_jobs.file_landing_manifest(spark, "unused").collect()}
    assert got[1].status == "read" and got[1].had_bom and got[1].n_lines == 5 and got[1].n_tokens == 5
    assert got[2].status == "read" and got[2].compressed and got[2].n_lines == 1
    assert got[3].status == "empty" and got[3].n_lines == 0
    assert {got[i].status for i in (4, 5, 6)} == {"skipped_hidden"}
    assert got[8].status == "read" and got[8].n_lines == 2 and got[8].n_tokens == 0


def test_duplicate_texts_ignore_line_ends_and_bom(spark, made_up, monkeypatch):
    monkeypatch.setattr(file_jobs, "_files", lambda s, d: made_up)
    rows = file_jobs.duplicate_file_texts(spark, "unused").collect()
    assert [(r.first_file_id, r.n_files, r.file_ids) for r in rows] == [(1, 2, [1, 7])]


# -- the jobs over the generated landed files, against plain-Python statements of them ------

@pytest.fixture(scope="module")
def readable(small_dir):
    return rules.readable_files(small_dir)




def test_text_scan(spark, small_dir, readable):
    got = Counter((r.path, r.line) for r in file_jobs.text_scan(spark, small_dir).collect())
    want = Counter((p, line) for _, _, p, _, t in readable for line in rules.lines_of(t))
    assert got == want


def test_file_word_counts(spark, small_dir, readable):
    got = {(r.file_id, r.word): r.cnt for r in file_jobs.file_word_counts(spark, small_dir).collect()}
    want = Counter((fid, w) for fid, _, _, _, t in readable for w in rules.whitespace_tokens(t))
    assert got == dict(want)


def test_word_count_by_source_kind(spark, small_dir, readable):
    kinds = dict(rules.read_rows(small_dir, "source_dirs", "source_id, kind"))
    got = {(r.kind, r.word): r.cnt for r in file_jobs.word_count_by_source_kind(spark, small_dir).collect()}
    want = Counter((kinds.get(sid), w) for _, sid, _, _, t in readable for w in rules.whitespace_tokens(t))
    assert got == dict(want)


def test_counts_by_content_date(spark, small_dir, readable):
    got = {(str(r.day), r.word): r.cnt for r in file_jobs.counts_by_content_date(spark, small_dir).collect()}
    want = Counter(("-".join(p.split("/")[-4:-1]), w) for _, _, p, _, t in readable
                   for w in rules.whitespace_tokens(t))
    assert got == dict(want)


def test_incremental_word_count_adds_to_stored_totals(spark, small_dir, readable):
    want = Counter(dict(rules.read_rows(small_dir, "word_totals", "word, cnt")))
    want.update(w for *_, t in readable for w in rules.whitespace_tokens(t))
    got = {r.word: r.cnt for r in file_jobs.incremental_word_count(spark, small_dir).collect()}
    assert got == dict(want)


def test_resumable_load_equals_one_load(spark, small_dir):
    once = {r.word: r.cnt for r in file_jobs.incremental_word_count(spark, small_dir).collect()}
    resumed = {r.word: r.cnt for r in file_jobs.resumable_file_load(spark, small_dir, runs=4).collect()}
    assert resumed == once


def test_vocabulary_build(spark, small_dir, readable):
    words = {w for *_, t in readable for line in rules.lines_of(t) for w in rules.normalized_tokens(line)}
    want = {w: 1 for w in words}
    want["test"] = 1993
    got = {r.word: r.cnt for r in file_jobs.vocabulary_build(spark, small_dir).collect()}
    assert got == want


def test_manifest_token_total_matches_readable_tokens(spark, small_dir, readable):
    rows = file_jobs.file_landing_manifest(spark, small_dir).collect()
    assert len(rows) == len(rules.read_rows(small_dir, "text_files", "file_id"))
    read_tokens = sum(r.n_tokens for r in rows if r.status == "read")
    assert read_tokens == sum(len(rules.whitespace_tokens(t)) for *_, t in readable)
    assert all(r.n_lines == 0 and r.n_tokens == 0 for r in rows if r.status != "read")
    assert not any(r.had_bom for r in rows if r.status == "skipped_hidden")


def test_duplicate_texts_match_plain_grouping(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    groups = {}
    for fid, _, _, _, text in rules.readable_files(data_dir):
        lines = rules.lines_of(text)
        if lines:
            groups.setdefault(tuple(lines), []).append(fid)
    want = sorted((min(v), len(v), sorted(v)) for v in groups.values() if len(v) > 1)
    got = sorted((r.first_file_id, r.n_files, list(r.file_ids))
                 for r in file_jobs.duplicate_file_texts(spark, data_dir).collect())
    assert got == want
