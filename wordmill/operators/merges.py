"""Keyed-table merges and change validation.

Each merge takes a table ``(word, cnt)`` unique on ``word`` and a set of changes, and
returns the next table. Untouched keys are kept, new keys are inserted; the merges
differ only in what happens to a key on both sides. Changes are always reduced to
one row per key before they meet the table, so the join is one-to-one and a word
repeated a million times in the changes costs one row in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_OPS = ("put", "put_if_absent", "add")


def upsert_overwrite(table: DataFrame, rows: DataFrame, order: str | None = None) -> DataFrame:
    """The incoming value wins. With repeated keys, the row with the highest ``order``
    wins, ties to the larger ``cnt``; without ``order``, the largest ``cnt``."""
    winner = (F.max_by("cnt", F.struct(order, "cnt")) if order else F.max("cnt")).alias("cnt")
    incoming = rows.groupBy("word").agg(winner)
    kept = table.join(incoming.select("word"), "word", "left_anti")
    return kept.unionByName(incoming)


def insert_if_absent(table: DataFrame, rows: DataFrame, order: str | None = None) -> DataFrame:
    """The stored value wins; a new word is inserted once, with its lowest-``order`` row,
    ties to the smaller ``cnt`` (without ``order``: the smallest ``cnt``)."""
    first = (F.min_by("cnt", F.struct(order, "cnt")) if order else F.min("cnt")).alias("cnt")
    incoming = rows.groupBy("word").agg(first)
    added = incoming.join(table.select("word"), "word", "left_anti")
    return table.unionByName(added)


def merge_add(table: DataFrame, deltas: DataFrame) -> DataFrame:
    """The incoming values are added to the stored one; absent words start at 0.

    Sums run in 64-bit integers; under ANSI mode an overflow is an error, never a wrap.
    """
    per_word = deltas.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("d"))
    joined = table.join(per_word, "word", "full_outer")
    return joined.select("word", (F.coalesce("cnt", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("cnt"))


# -- count deltas sent by shard tasks --------------------------------------------------

def delta_reason() -> Column:
    """Why a count-delta row cannot be applied, or null when it can."""
    return (F.when(F.col("word").isNull(), "null_word")
            .when(F.col("cnt").isNull(), "null_cnt")
            .when(F.col("cnt") <= 0, "non_positive_cnt"))


def delta_quarantine(deltas: DataFrame) -> DataFrame:
    """Every invalid delta row, repeats included, with its ``reason``."""
    return deltas.withColumn("reason", delta_reason()).where(F.col("reason").isNotNull())


def latest_sendings(deltas: DataFrame) -> DataFrame:
    """Rows of the latest sending of each ``(batch_id, shard)``, without identical repeats.

    The latest ``sent_at`` per pair is a small aggregate joined back on the pair, so a
    pair with many rows never has to sit in one window partition.
    """
    last = deltas.groupBy("batch_id", "shard").agg(F.max("sent_at").alias("sent_at"))
    return deltas.join(last, ["batch_id", "shard", "sent_at"], "left_semi").dropDuplicates()


def counted_deltas(deltas: DataFrame) -> DataFrame:
    """Valid rows of each pair's latest sending (chosen over all its rows), identical rows once."""
    return latest_sendings(deltas).where(delta_reason().isNull())


def batch_delta_totals(deltas: DataFrame) -> DataFrame:
    """One combined delta per ``(batch_id, word)`` with the number of contributing shards."""
    return (counted_deltas(deltas).groupBy("batch_id", "word")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"),
                 F.countDistinct("shard").alias("n_shards")))


def repeated_shard_sends(deltas: DataFrame) -> DataFrame:
    """Pairs sent more than once or holding identical repeated rows."""
    distinct_rows = (deltas.groupBy("batch_id", "shard", "word", "cnt", "sent_at")
                     .agg(F.count(F.lit(1)).alias("n")))
    per_pair = distinct_rows.groupBy("batch_id", "shard").agg(
        F.countDistinct("sent_at").alias("n_sendings"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"))
    return (per_pair.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
            .where((F.col("n_sendings") > 1) | (F.col("n_repeated") > 0))
            .select("batch_id", "shard", "n_sendings", "n_rows", "n_repeated",
                    "first_sent_at", "last_sent_at"))


# -- the key-update log ------------------------------------------------------------------

def normalized_op() -> Column:
    return F.lower(F.trim(F.col("op")))


def change_reason() -> Column:
    """Why a key-update row cannot be applied, or null when it can."""
    return (F.when(~normalized_op().isin(*VALID_OPS), "unknown_op")
            .when(F.col("cnt").isNull(), "null_cnt"))


def change_log_quarantine(updates: DataFrame) -> DataFrame:
    return (updates.withColumn("reason", change_reason()).where(F.col("reason").isNotNull())
            .select("change_set", "seq", "op", "word", "cnt", "reason"))


def apply_change_log(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply valid log rows one at a time in (change_set, seq, cnt, op) order.

    ``put`` sets the value, ``put_if_absent`` sets it only when the word has none, and
    ``add`` adds to it (0 when absent). Once a word has a value it keeps one, so the
    final value of a word is its *anchor* plus the adds after the anchor, where the
    anchor is the last ``put``; without one, the stored value; without that, the
    word's first row when it is a ``put_if_absent``, else 0 before all rows. The anchor
    is one grouped aggregate per word, and the adds after it a second one after a join
    on the word, so a word with millions of updates never has to be ordered in one task.
    """
    valid = (updates.where(change_reason().isNull())
             .select("word", "cnt", F.struct("change_set", "seq", "cnt", normalized_op().alias("op"))
                     .alias("pos"), normalized_op().alias("op")))
    marks = valid.groupBy("word").agg(
        F.max(F.when(F.col("op") == "put", F.col("pos"))).alias("last_put"),
        F.min("pos").alias("first"))
    stored = table.select("word", F.col("cnt").alias("stored"))
    anchors = (marks.join(stored, "word", "left")
               .withColumn("anchor_pos",
                           F.when(F.col("last_put").isNotNull(), F.col("last_put"))
                           .when(F.col("stored").isNull() & (F.col("first.op") == "put_if_absent"),
                                 F.col("first")))
               .withColumn("anchor_val",
                           F.when(F.col("last_put").isNotNull(), F.col("last_put.cnt"))
                           .when(F.col("stored").isNotNull(), F.col("stored"))
                           .when(F.col("first.op") == "put_if_absent", F.col("first.cnt"))
                           .otherwise(F.lit(0)))
               .select("word", "anchor_pos", "anchor_val"))
    adds = (valid.where(F.col("op") == "add").join(anchors, "word")
            .where(F.col("anchor_pos").isNull() | (F.col("pos") > F.col("anchor_pos")))
            .groupBy("word").agg(F.sum("cnt").cast("bigint").alias("added")))
    changed = (anchors.join(adds, "word", "left")
               .select("word", (F.col("anchor_val") + F.coalesce("added", F.lit(0))).cast("bigint")
                       .alias("new_cnt")))
    return (table.join(changed, "word", "full_outer")
            .select("word", F.coalesce(F.col("new_cnt"), F.col("cnt")).alias("cnt")))


def entry_history(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Every span over which an entry kept one value: ``word, from_change_set, to_change_set, cnt``.

    The log is applied as in ``apply_change_log``; what a word holds at the end of a change
    set counts. ``from_change_set`` is null for stored values, ``to_change_set`` for current
    ones. The operations of a word within a set are first combined into one, by aggregates, so
    only one row per word and set has to be put in order.
    """
    pos = F.struct("seq", "cnt", normalized_op().alias("op"))
    valid = updates.where(change_reason().isNull()).select("word", "change_set", "cnt", normalized_op().alias("op"), pos.alias("pos"))
    key = ["word", "change_set"]
    marks = valid.groupBy(*key).agg(F.max(F.when(F.col("op") == "put", F.col("pos"))).alias("put"), F.min("pos").alias("first"))
    adds = (valid.where(F.col("op") == "add").join(marks.select(*key, "put"), key)
            .where(F.col("put").isNull() | (F.col("pos") > F.col("put"))).groupBy(*key).agg(F.sum("cnt").alias("added")))
    added = F.coalesce("added", F.lit(0))
    # what the set adds to a value, what it sets, and what it makes of a missing value
    sets = marks.join(adds, key, "left").select(
        *key, added.alias("added"), (F.col("put.cnt") + added).alias("put"),
        (added + F.when(F.col("first.op") == "put_if_absent", F.col("first.cnt")).otherwise(0)).alias("fresh"))
    stored = table.select("word", F.lit(None).cast("bigint").alias("change_set"), F.lit(0).alias("added"),
                          F.col("cnt").alias("put"), F.col("cnt").alias("fresh"))

    in_order = Window.partitionBy("word").orderBy(F.col("change_set").asc_nulls_first())
    start = F.coalesce("put", F.when(F.row_number().over(in_order) == 1, F.col("fresh")))
    rows = stored.unionByName(sets).withColumn("start", start)
    rows = rows.withColumn("part", F.count("start").over(in_order))  # sums begin anew where a value is set
    within = Window.partitionBy("word", "part").orderBy(F.col("change_set").asc_nulls_first())
    rows = rows.withColumn("cnt", F.sum(F.coalesce("start", "added")).over(within).cast("bigint"))
    changed = rows.withColumn("before", F.lag("cnt").over(in_order)).where("before IS NULL OR before != cnt")
    return changed.select("word", F.col("change_set").alias("from_change_set"),
                          F.lead("change_set").over(in_order).alias("to_change_set"), "cnt")


def entries_after(history: DataFrame, change_set: int) -> DataFrame:
    """The table as it was after ``change_set``, from an ``entry_history``: ``word, cnt``."""
    begun = F.col("from_change_set").isNull() | (F.col("from_change_set") <= change_set)
    open_still = F.col("to_change_set").isNull() | (F.col("to_change_set") > change_set)
    return history.where(begun & open_still).select("word", "cnt")
