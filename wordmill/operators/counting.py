"""Word counting operators.

Every count is a ``groupBy`` over exploded tokens. Spark plans it as a partial
aggregate before the shuffle and a final one after it, so a frequent word collapses
to one row per task before anything moves: hot keys do not skew the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import normalized_tokens, whitespace_tokens


def tokenize_whitespace(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace token of ``col``: the ``keep`` columns and ``word``."""
    keep = keep or []
    return df.select(*keep, F.explode(whitespace_tokens(col)).alias("word"))


def tokenize_normalized(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per normalized token of each line in ``col`` (one empty token for a wordless line)."""
    keep = keep or []
    return df.select(*keep, F.explode(normalized_tokens(col)).alias("word"))


def count_tokens(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each ``word`` within each group of ``by``: ``*by, word, cnt``."""
    by = by or []
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Total occurrences of each whitespace token of ``col``: ``word, cnt``."""
    return count_tokens(tokenize_whitespace(df, col))


def normalized_word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Total occurrences of each normalized token of ``col``: ``word, cnt``."""
    return count_tokens(tokenize_normalized(df, col))


def shard_word_counts(df: DataFrame, shard: str, col: str = "line") -> DataFrame:
    """Partial counts per shard: ``shard, word, cnt``, mergeable later with ``sum_by_key``."""
    return count_tokens(tokenize_whitespace(df, col, keep=[shard]), by=[shard])


def sum_by_key(df: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Sum of ``value`` per ``key``, as ``key, cnt``; usable as partial or final step."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias("cnt"))


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words with the highest ``cnt``: ``rank, word, cnt``.

    Ties go to the word that sorts first by UTF-8 bytes (Spark's string order).
    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of the small
    partial results, so no task sees more than ``n`` rows per partition.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def top_words_per_group(counts: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` most frequent words of each ``group``: ``group, rank, word, cnt``.

    A ``row_number`` filter lets Spark insert a per-partition group limit before the
    shuffle, so a large group sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy(group).orderBy(F.col("cnt").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(group, F.col("rank").cast("int").alias("rank"), "word", "cnt"))


def case_variant_groups(counts: DataFrame) -> DataFrame:
    """Spellings that fold to the same lower-case form, for forms with two or more.

    ``folded, n_spellings, spellings`` (ascending by UTF-8 bytes), ``cnt`` (all spellings).
    Only distinct spellings reach the group, so a group holds one row per spelling.
    """
    return (counts.withColumn("folded", F.lower("word"))
            .groupBy("folded")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("word")).alias("spellings"),
                 F.sum("cnt").cast("bigint").alias("cnt"))
            .where(F.col("n_spellings") >= 2))


def distinct_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per line key, by default ``(feed_file, line_no)``; copies are identical."""
    return df.dropDuplicates(key or ["feed_file", "line_no"])


def document_frequency(lines: DataFrame, col: str = "line",
                       file_col: str = "feed_file", line_col: str = "line_no") -> DataFrame:
    """Per normalized word (the empty token left out): files and lines holding it, occurrences.

    Words are sorted within their line, where a word's first occurrence counts the line, so
    lines are never part of a key: counts collapse to one row per (file, word) and then per word.
    """
    words = lines.select(file_col, F.array_sort(F.array_remove(normalized_tokens(col), "")).alias("words"))
    marked = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))
    tokens = words.select(file_col, F.inline(marked)).where(F.col("word").isNotNull())
    per_file = tokens.groupBy("word", file_col).agg(F.count_if(F.col("word") != F.col("before")).alias("nl"),
                                                    F.count(F.lit(1)).alias("c"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("nl").cast("bigint").alias("n_lines"),
                                        F.sum("c").cast("bigint").alias("cnt"))


def next_word_frequencies(lines: DataFrame, col: str = "line") -> DataFrame:
    """Neighbouring normalized words of each line: ``word, next_word, cnt`` and ``share`` of the first word's pairs.

    Pairs and then first words are counted by aggregates, so no task gathers the followers of
    a frequent word; adaptive execution splits such a word in the join that brings the sums.
    """
    words = F.array_remove(normalized_tokens(col), "")
    pairs = F.arrays_zip(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))).alias("word"),
                         F.slice(words, 2, F.size(words)).alias("next_word"))
    counts = lines.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    return counts.join(totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def trending_words(lines: DataFrame, n: int, col: str = "line") -> DataFrame:
    """The ``n`` words of each ``day`` with the highest growth against the week before.

    ``day, rank, word, cnt, cnt_week_before, growth``, with growth = (7 cnt + 7) /
    (cnt_week_before + 7), ties to the word that sorts first. The first seven calendar days
    have no full week before them and give no rows.
    """
    counts = count_tokens(tokenize_normalized(lines, col, keep=["day"]).where(F.col("word") != ""), by=["day"])
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    before = F.coalesce(F.sum("cnt").over(week), F.lit(0)).cast("bigint")
    first = lines.agg(F.min("day").alias("first_day"))
    grown = (counts.withColumn("cnt_week_before", before).join(F.broadcast(first), F.col("day") >= F.date_add("first_day", 7))
             .withColumn("growth", (7 * F.col("cnt") + 7) / (F.col("cnt_week_before") + 7)))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("growth").desc(), "word"))
    return grown.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "day", "rank", "word", "cnt", "cnt_week_before", "growth")
