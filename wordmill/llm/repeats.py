"""Stretches of a text that repeat themselves, word for word.

A run is a stretch of words with a period: words that many places apart are identical, over
at least two periods, and the stretch can't be made longer. For every period p, a run holds
two neighbouring points of the grid 0, p, 2p, ..., so it is enough to ask how far the words
agree forwards and backwards from such pairs. There are about n log n of them.

How far two places agree is looked up in an index: only suffixes that start in a difference
cover are sorted. From any two places a few words lead to two that are both in the cover;
there the answer is the smallest value of a range of the sorted suffixes' common lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo SPAN is the difference of two members of COVER.
SPAN = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Pairs of grid points looked at together.
PAIRS = 1 << 20
ROWS_AT_ONCE = 500
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"

_IN_COVER = np.isin(np.arange(SPAN), COVER)


def _steps_to_cover() -> np.ndarray:
    """Steps that lead from two places, by their remainders, to two that are both in the cover."""
    step, a, b = np.ogrid[:SPAN, :SPAN, :SPAN]
    return (_IN_COVER[(a + step) % SPAN] & _IN_COVER[(b + step) % SPAN]).argmax(0)


_STEPS = _steps_to_cover()


class Agreement:
    """How many words agree from any two places of a text on, after sorting the cover's suffixes."""

    def __init__(self, words: np.ndarray) -> None:
        self.n = n = len(words)
        self.words = np.concatenate([words + 1, np.zeros(2 * SPAN, words.dtype)])  # 0 stands for the end
        starts = np.flatnonzero(_IN_COVER[np.arange(n) % SPAN])
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, SPAN)[starts].astype(">u4")
        ranks = np.unique(np.ascontiguousarray(blocks).view(f"V{4 * SPAN}").ravel(), return_inverse=True)[1].ravel()
        levels, size = [self._by_place(starts, ranks)], SPAN
        while len(ranks) and ranks.max() + 1 < len(ranks):
            after = levels[-1][np.minimum(starts + size, n)]
            ranks = np.unique(ranks * (len(ranks) + 1) + after + 1, return_inverse=True)[1]
            levels.append(self._by_place(starts, ranks))
            size *= 2
        self.order = levels[-1]
        self.common = self._range_minima(self._neighbours(starts[np.argsort(ranks)], levels))

    def _by_place(self, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        found = np.full(self.n + 1, -1)
        found[starts] = ranks
        return found

    def _neighbours(self, starts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted suffix has in common with the one before it."""
        a, b = starts[:-1], starts[1:]
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            x, y = (levels[level][np.minimum(s + common, self.n)] for s in (a, b))
            common += ((x == y) & (x >= 0)) * (SPAN << level)
        return np.concatenate([[0], common + self._step_by_step(a + common, b + common, SPAN)])

    def _step_by_step(self, a: np.ndarray, b: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, up to ``most``."""
        common, alive = np.zeros(len(a), np.int64), np.arange(len(a))
        limit = np.broadcast_to(most, a.shape)
        for step in range(SPAN):
            alive = alive[step < limit[alive]]
            x, y = (self.words[np.minimum(s[alive] + step, self.n)] for s in (a, b))
            alive = alive[(x == y) & (x > 0)]
            if not len(alive):
                break
            common[alive] += 1
        return common

    @staticmethod
    def _range_minima(values: np.ndarray) -> np.ndarray:
        """Row k holds the smallest of the 2**k values from each place on."""
        rows = [values]
        while 2 << len(rows) - 1 <= len(values):
            half = 1 << len(rows) - 1
            row = rows[-1].copy()
            row[:-half] = np.minimum(row[:-half], rows[-1][half:])
            rows.append(row)
        return np.stack(rows)

    def words_from(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, two different places each."""
        steps = _STEPS[a % SPAN, b % SPAN]
        common = self._step_by_step(a, b, steps)
        met = np.flatnonzero((common == steps) & (np.maximum(a, b) + steps < self.n))
        x, y = self.order[a[met] + steps[met]], self.order[b[met] + steps[met]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        row = np.frexp(high - low + 1)[1] - 1
        common[met] += np.minimum(self.common[row, low], self.common[row, high - (1 << row) + 1])
        return common


def _grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p for which i and i + p are neighbours on the grid of p, PAIRS at a time."""
    periods = np.arange(1, n // 2 + 1)
    times = (n - 1) // np.maximum(periods, 1)
    ends = np.cumsum(times)
    low = 0
    while low < len(periods):
        done = ends[low] - times[low]
        high = max(low + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        p = np.repeat(periods[low:high], times[low:high])
        yield (np.arange(len(p)) - np.repeat(ends[low:high] - times[low:high] - done, times[low:high])) * p, p
        low = high


def _near(words: np.ndarray, i: np.ndarray, p: np.ndarray, most: int) -> np.ndarray:
    """Which pairs agree on ``most`` words in a row around them."""
    edge = np.full(most, -1, words.dtype)
    padded = np.concatenate([edge, words, edge])
    total = np.zeros(len(i), np.int64)
    for way, first in ((1, most), (-1, most - 1)):
        alive = np.arange(len(i))
        for step in range(most):
            at = i[alive] + first + way * step
            alive = alive[padded[at] == padded[at + p[alive]]]
            if not len(alive):
                break
            total[alive] += 1
    return total >= most


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """start, length and smallest period of every run of at least ``shortest`` words, by start, then period.

    ``words`` has a non-negative number for each word, equal for equal words.
    """
    n, found, ahead, back = len(words), [np.zeros((0, 3), np.int64)], None, None
    for i, p in _grid(n):
        same = words[i] == words[i + p]
        i, p = i[same], p[same]
        hopeful = _near(words, i, p, (shortest + 1) // 2)
        i, p = i[hopeful], p[hopeful]
        if not len(i):
            continue
        if ahead is None:
            ahead, back = Agreement(words), Agreement(words[::-1])
        before = back.words_from(n - i - p, n - i)
        length = before + ahead.words_from(i, i + p) + p
        runs = np.stack([i - before, length, p], 1)[length >= np.maximum(shortest, 2 * p)]
        found[0] = _smallest_periods(np.concatenate([found[0], runs]))
    return found[0][np.lexsort((found[0][:, 2], found[0][:, 0]))]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs with the same words the one with the smallest period; the others' are its multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with only the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, d in zip(words, np.cumsum(depth).tolist(), strict=False) if not d])


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """doc_id, runs and collapsed text of every row of doc_id and text.

    Words are what white space (space, tab, LF, VT, FF, CR) separates and count from 0; case
    matters. ``runs`` lists start, length and smallest period of each run of at least
    ``shortest`` words and two periods, by start, then period. ``collapsed`` keeps the first
    period of each run. Null, empty and blank texts have no runs and collapse to an empty
    text. Each row is judged by itself, repeated ids too; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                runs, texts = [], []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    runs.append(find_runs(_numbered(words), shortest))
                    texts.append(collapsed(words, runs[-1]))
                columns = (pa.array(c) for c in np.concatenate(runs).T)
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.binary())],
                                                 ["doc_id", "runs", "collapsed"])

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        read, f"doc_id bigint, runs {RUN}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"])))
    rows = found.withColumn("longest", longest)
    length, period = -F.col("longest.n"), F.col("longest.period")
    return rows.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * -longest.n div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
