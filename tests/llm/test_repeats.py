"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wordmill.llm import repeats


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - i + p >= max(shortest, 2 * p):
                found.setdefault((i, end - i + p), p)
            i = max(end, i + 1) if end > i else i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_every_difference_is_covered():
    a, b = np.ogrid[:repeats.SPAN, :repeats.SPAN]
    steps = repeats._STEPS
    assert repeats._IN_COVER[(a + steps) % repeats.SPAN].all() and repeats._IN_COVER[(b + steps) % repeats.SPAN].all()


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_trying_everything(letters):
    rng = np.random.default_rng(letters)
    for size in (0, 1, 2, 11, 12, 13, 60, 200, 400):
        words = rng.integers(0, letters, size)
        for a, p in ((size // 3, 7), (size // 2, 45)):
            if size > a + 2 * p:
                words[a:a + 5 * p] = np.tile(words[a:a + p], 5)[:len(words[a:a + 5 * p])]
        for shortest in (12, 5):
            assert list(map(tuple, repeats.find_runs(words, shortest).tolist())) == all_runs(words.tolist(), shortest)


def test_agreement_equals_counting():
    rng = np.random.default_rng(5)
    words = np.concatenate([np.tile(rng.integers(0, 3, 40), 6), rng.integers(0, 2, 150)])
    index, n = repeats.Agreement(words), len(words)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
    a, b = a[a != b], b[a != b]
    common = np.zeros((n + 1, n + 1), int)
    for i in range(n - 1, -1, -1):
        common[i, :n] = np.where(words[i] == words, common[i + 1, 1:] + 1, 0)
    assert (index.words_from(a, b) == common[a, b]).all()


def test_documents(spark):
    menu = "Home News Sport Contact"  # made-up texts that repeat a line of a page's menu
    texts = [None, "", " \n", "one two three", "x " + f"{menu}\n" * 4 + "the end", "a\x0b" * 30_000, f"{menu} " * 2, "é\xa0e " * 12]
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(4, texts[4], "r"), (None, "b " * 12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in repeats.periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r["runs"]] for i, r in got.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(1, 16, 4)], 5: [(0, 30_000, 1)], 6: [], 7: [(0, 12, 1)], None: [(0, 12, 1)]}
    assert [got[i]["collapsed"] for i in (0, 1, 2, 3, 4, 5, 7)] == [
        "", "", "", "one two three", f"x {menu} the end", "a", "é\xa0e"]
    assert repeats.periodic_runs(docs.limit(0)).count() == 0

    digests = {r["doc_id"]: r for r in repeats.run_digests(repeats.periodic_runs(docs)).collect()}
    row = digests[4]
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 1, 16, 4, 4000)
    assert row["runs_sha256"] == hashlib.sha256(b"1,16,4\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(f"x {menu} the end".encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert list(digests[0][1:]) == [0, None, None, None, None, empty, empty]
