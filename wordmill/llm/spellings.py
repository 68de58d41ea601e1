"""Groups words that differ in one letter, and names each variant's common form.

Pairs of near words are found by pivotal grams. All pairs of letters (grams) have one order,
rarest first. A word is filed under its rarest grams, its prefix. Two of these that don't
overlap are its pivots. One edit leaves all letters up to the end of the first pivot as they
are, or all from the start of the second one. So of two near words one has such a pivot among
the other's prefix, with the same letters between it and that end. Only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.storage import stored

#: Latin letters without and with marks.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Slots that count how often grams, beginnings and ends of words occur; what shares a slot only adds comparisons.
SLOTS = 1 << 18
#: Grams in a prefix. Three are enough for two pivots; more give a choice of rarer ones.
PREFIX = 6


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """word and n, its occurrences in all texts, of lower-cased words that are long and frequent enough.

    A word is a run of LETTERS that no letter precedes or follows; only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _slots(word: str) -> np.ndarray:
    """A slot for each gram, for the letters up to its end, and for those from its start."""
    codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    powers = np.cumprod(np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64))
    grams = codes[:-1] * powers[1] + codes[1:] * powers[0]
    heads, tails = np.cumsum(codes * powers), np.cumsum(codes[::-1] * powers)[::-1]
    return (np.stack([grams, heads[1:] + np.uint64(1), tails[:-1] + np.uint64(2)]) * powers[0] >> np.uint64(46)).astype(np.int64)


def rarity(words: DataFrame) -> np.ndarray:
    """How often each slot occurs in all words. The table has SLOTS entries however many words there are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for word in batch["word"]:
                np.add.at(total, _slots(word).ravel(), 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counts = words.select("word").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SLOTS, np.int64)
    total[counts["slot"]] = counts["n"]
    return total


def pivots(places: list[int], costs: list[list[int]]) -> list[int]:
    """Places of grams that don't overlap, one for each list of ``costs``, with the smallest sum of costs.

    Goes through the grams by place. The best choice of m up to a gram either leaves it out
    or adds it to the best m - 1 of those that end before it.
    """
    none: tuple[float, list[int]] = (float("inf"), [])
    best = [[(0.0, []), *[none] * len(costs)]]
    for at, place in enumerate(places):
        apart = best[sum(p < place - 1 for p in places[:at])]
        taken = [(apart[m][0] + cost[at], [*apart[m][1], place]) for m, cost in enumerate(costs)]
        best.append([best[-1][0], *map(min, best[-1][1:], taken)])
    return best[-1][-1][1]


def signature(word: str, counts: np.ndarray) -> tuple[list[int], list[int]]:
    """Places of the grams in the prefix, and of the two pivots, of a word of at least four letters.

    If the last gram of the prefix occurs again, two more places than the prefix is long belong
    to it too: an edit puts at most two new grams before one that it leaves whole.
    """
    slots = _slots(word)
    order = counts[slots[0]] * SLOTS + slots[0]
    ranked = np.argsort(order, kind="stable")
    first, last = np.sort(ranked[:PREFIX]), order[ranked[:PREFIX][-1]]
    before = int((order < last).sum())
    prefix = ranked[:before + PREFIX + 2]
    return prefix[order[prefix] <= last].tolist(), pivots(first.tolist(), counts[slots[1:, first]].tolist())


def _key(word: Column, place: Column, end: str, length: Column) -> Column:
    """Hash of all letters from one end of a word to the far side of the gram at ``place``, and of a word's length."""
    part = F.substring(word, F.lit(1), place + 2) if end == "head" else F.substring(word, place + 1, F.length(word))
    return F.xxhash64(F.lit(end), part, length)


def near_words(words: DataFrame) -> DataFrame:
    """a and b of every two words that one inserted, deleted or replaced letter turns into each other; both ways round."""
    held = words.sparkSession.sparkContext.broadcast(rarity(words))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = [signature(word, held.value) for word in batch["word"]]
            yield batch.assign(prefix=[s[0] for s in signs], pivots=[s[1] for s in signs])

    signed = stored(words.select("word").mapInPandas(sign, "word string, prefix array<int>, pivots array<int>"), "grams")
    word, length = F.col("word"), F.length("word")
    filed = signed.select(word, F.explode("prefix").alias("place")).select(word.alias("a"), F.explode(F.array(
        *(_key(word, F.col("place"), end, length) for end in ("head", "tail")))).alias("key"))
    sought = signed.select(word.alias("b"), F.explode(F.array(
        *(_key(word, F.get("pivots", F.lit(i)), end, length + longer)
          for i, end in enumerate(("head", "tail")) for longer in (-1, 0, 1)))).alias("key"))
    met = filed.join(sought, "key").where("a != b").where(F.levenshtein("a", "b", 1) == 1)
    return met.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")) \
        .select("p.a", "p.b").distinct()


def _roots(words: DataFrame) -> DataFrame:
    """word and root of every word with a form: the last word that its forms lead to.

    Each round doubles the steps taken. Forms are ever more frequent, so there are no circles.
    """
    steps = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(further, "root", "left_semi").head(1):
            return steps
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word in the column text.

    Words (see ``word_counts``) have at least ``least_length`` letters, four or more, and
    ``least_count`` occurrences, n. Near words differ in one letter; n_near counts them. The
    form is the most frequent near word, the first in code-point order among equals, if it
    occurs ``ratio`` times as often; form_n is its count. The root is where a chain of forms
    ends, the word itself if it has none. Null texts have no words; other columns are ignored.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need at least four letters and forms a ratio of 2 or more")
    words = stored(word_counts(docs, least_length, least_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form"))).alias("best"))
    taken: Column = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best.n")).alias("form_n")), "forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
