"""Rankings and scores built from word counts: keywords, searches, rarity, completions, suggestions.

Each per-group ranking is a ``row_number() <= n`` filter, which Spark applies within every
task before the shuffle, so a group sends at most ``n`` rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import normalized_tokens, whitespace_tokens
from wordmill.operators.counting import count_tokens

# Parameters of the search score: how soon repeats of a word stop counting, and how much length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Searched words sent to every task at a time, about 100 MB; more searches are answered in several blocks.
BLOCK_WORDS = 2_000_000
# Pairs of a search and a document that a task may have to add up, some 200 MB.
TASK_PAIRS = 1_000_000
# A word that makes up at least one in so many tokens is frequent; there can't be more such words than this.
FREQUENT = 1 << 16


def _best(rows: DataFrame, group: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each ``group`` in ``order``, numbered from 1 in ``rank``."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def file_keywords(texts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words that set each file apart: ``file_id, rank, word, cnt, score``.

    ``texts`` holds ``file_id, text``. A word scores its occurrences in the file times the
    logarithm of files with words / files holding the word; ties go to the word that sorts first.
    """
    words = texts.select("file_id", F.explode(F.array_remove(normalized_tokens("text"), "")).alias("word"))
    counts = count_tokens(words, by=["file_id"])
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    has_words = normalized_tokens("text") != F.array(F.lit(""))
    total = texts.where(has_words).agg(F.count(F.lit(1)).alias("all_files"))
    scored = (counts.join(holding, "word").crossJoin(F.broadcast(total))  # one row
              .withColumn("score", F.col("cnt") * F.log(F.col("all_files") / F.col("n_files"))))
    return _best(scored, "file_id", n, F.round("score", 9).desc(), F.col("word")).select(
        "file_id", "rank", "word", "cnt", "score")


def line_rarity(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """How rare each line's words are in ``totals``: ``feed_file, line_no, n_tokens, n_unknown, rarity``.

    ``lines`` holds every line once. A token's rarity is ln((T + V + 1) / (cnt + 1)), with T the
    sum and V the number of the positive stored counts and cnt 0 for an unknown word; a line's is
    the mean over its tokens. Lines without tokens are left out. Frequent words, most of all tokens,
    are looked up where their lines are; only tokens of other words move to meet their count, so
    no task gathers the tokens of a frequent word.
    """
    key = ["feed_file", "line_no"]
    known = totals.where(F.col("cnt") > 0)
    size = known.agg((F.coalesce(F.sum("cnt"), F.lit(0)) + F.count(F.lit(1)) + 1).alias("size"))
    tokens = lines.select(*key, F.explode(whitespace_tokens("line")).alias("word"))
    counts = count_tokens(tokens).withColumnRenamed("cnt", "times")
    everything = counts.agg(F.sum("times").alias("n_all"))
    frequent = (counts.crossJoin(F.broadcast(everything))  # one row
                .where(F.col("times") * FREQUENT >= F.col("n_all")).select("word").join(known, "word", "left"))
    looked_up = tokens.join(F.broadcast(frequent), "word").select(*key, "cnt")
    others = tokens.join(F.broadcast(frequent), "word", "left_anti").join(known, "word", "left").select(*key, "cnt")
    seen = F.coalesce("cnt", F.lit(0))
    return (looked_up.unionByName(others).crossJoin(F.broadcast(size))  # one row
            .groupBy(*key).agg(F.count(F.lit(1)).alias("n_tokens"), F.count_if(F.col("cnt").isNull()).alias("n_unknown"),
                               F.avg(F.log(F.col("size") / (seen + 1))).alias("rarity")))


def word_completions(totals: DataFrame, n: int) -> DataFrame:
    """For every beginning of a stored word, the ``n`` most frequent words it leads to.

    ``beginning, rank, word, cnt``; a word completes itself, and ties go to the word that sorts
    first by UTF-8 bytes. The empty word has no beginning.
    """
    lengths = totals.where(F.col("word") != "").select(
        "word", "cnt", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("k"))
    beginnings = lengths.select(F.substring("word", F.lit(1), F.col("k")).alias("beginning"), "word", "cnt")
    return _best(beginnings, "beginning", n, F.col("cnt").desc(), F.col("word")).select("beginning", "rank", "word", "cnt")


def _without_one(words: DataFrame, name: str) -> DataFrame:
    """Each word as it is (``at`` 0) and without each of its characters: ``<name>, rest, at, gone``."""
    at = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length(name))))
    before = F.substring(name, F.lit(1), F.col("at") - 1)
    rest = F.when(F.col("at") == 0, F.col(name)).otherwise(
        F.concat(before, F.substring(name, F.col("at") + 1, F.char_length(name))))
    gone = F.when(F.col("at") > 0, F.substring(name, F.col("at"), F.lit(1)))
    return at.withColumn("rest", rest).withColumn("gone", gone)


def spelling_suggestions(counts: DataFrame, known: DataFrame) -> DataFrame:
    """For each counted word that isn't known, the most frequent known word one slip away.

    ``word, cnt, suggestion, suggestion_cnt``, the last two null without one; ties go to the word
    that sorts first. A slip is one character inserted, deleted or replaced, or two neighbours
    swapped. Two such words are equal once each has lost at most one character, so they meet in
    an equi-join on what is left; where the lost characters stood tells slips from other pairs.
    A word more than one character longer than every known one is never taken apart.
    """
    unknown = counts.join(known, "word", "left_anti")
    longest = known.agg((F.max(F.char_length("word")) + 1).alias("longest"))
    near = unknown.select("word").crossJoin(F.broadcast(longest)).where(F.char_length("word") <= F.col("longest"))  # one row
    mine = _without_one(near.select("word"), "word").alias("mine")
    theirs = _without_one(known.select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt")),
                          "suggestion").alias("theirs")
    i, j = F.col("mine.at"), F.col("theirs.at")
    slip = (i == j) | (i == 0) | (j == 0) | ((F.abs(i - j) == 1) & (F.col("mine.gone") == F.col("theirs.gone")))
    best = (mine.join(theirs, (F.col("mine.rest") == F.col("theirs.rest")) & slip)
            .groupBy("word").agg(F.min(F.struct((-F.col("suggestion_cnt")).alias("less"), "suggestion")).alias("best")))
    return unknown.join(best, "word", "left").select(
        "word", "cnt", F.col("best.suggestion").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt"))


def ranked_search(documents: DataFrame, searches: DataFrame, n: int, block_words: int = BLOCK_WORDS,
                  task_pairs: int = TASK_PAIRS) -> DataFrame:
    """The ``n`` best documents for each search: ``item_id, rank, doc_id, score``.

    ``documents`` holds ``doc_id, text`` and ``searches`` ``item_id, text``; rows of one ``item_id``
    are one search for all their words. Scores are BM25 over normalized words, ties go to the
    smaller ``doc_id``. Only searched words of the documents are moved, once, to tasks that hold
    whole documents; each task scores them against the searches' words, which it is sent in
    blocks of bounded size, and passes on its ``n`` best documents per search. The more documents
    and searches there are, the more tasks share them, so that a task's scores fit its memory.
    """
    def words(text: str) -> Column:
        return F.array_remove(F.coalesce(normalized_tokens(text), F.array().cast("array<string>")), "")

    wanted = searches.select("item_id", F.explode(words("text")).alias("word")).distinct()
    tokens = documents.select("doc_id", words("text").alias("words")).withColumn("length", F.size("words")).where("length > 0")
    corpus = tokens.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("length").alias("mean_length"))
    n_words, n_searches = wanted.agg(F.count(F.lit(1)), F.count_distinct("item_id")).first()
    n_blocks = n_words // block_words + 1
    n_tasks = max(documents.sparkSession.sparkContext.defaultParallelism,
                  documents.count() * n_searches // (n_blocks * task_pairs) + 1)
    counts = (tokens.select("doc_id", "length", F.explode("words").alias("word"))
              .join(wanted.select("word").distinct(), "word", "left_semi")
              .repartition(n_tasks, "doc_id").groupBy("doc_id", "length", "word").agg(F.count(F.lit(1)).alias("f")))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weights = (wanted.join(holding, "word").crossJoin(F.broadcast(corpus))  # one row
               .withColumn("weight", F.log(1 + (F.col("n_docs") - F.col("n") + 0.5) / (F.col("n") + 0.5)))
               .select("item_id", "word", "weight", "mean_length"))

    def block(b: int) -> DataFrame:
        sent = weights.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b)
        damped = F.col("f") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
        scores = (counts.join(F.broadcast(sent), "word").groupBy("item_id", "doc_id")
                  .agg(F.sum(F.col("weight") * (SATURATION + 1) * F.col("f") / damped).alias("score")))
        return _best(scores, "item_id", n, F.round("score", 9).desc(), F.col("doc_id"))

    return reduce(DataFrame.unionByName, map(block, range(n_blocks))).select("item_id", "rank", "doc_id", "score")
