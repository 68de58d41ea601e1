"""Jobs on the stored keyed table (``word_totals``) and the changes sent to it.

Merges of ``key_updates`` and ``count_deltas`` into the stored totals, their audits
(quarantines, repeated sendings), the versioned jobs that store each result as a new
table version, and the table's listing and export.
"""

from __future__ import annotations

import logging
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators import merges, sinks
from wordmill.session import new_run_dir, shared_dir
from wordmill.sources.store import CommitConflict, VersionedTable
from wordmill.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored totals; no rows if nothing has been stored yet."""
    try:
        return read_table(spark, data_dir, "word_totals")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["word_totals"])


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_updates")


def _deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_deltas")


# -- plain merges ----------------------------------------------------------------------

def upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key updates with a value replace stored values; the highest ``seq`` wins per word."""
    rows = _updates(spark, data_dir).where(F.col("cnt").isNotNull())
    return merges.upsert_overwrite(_totals(spark, data_dir), rows, order="seq")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key updates with a value only insert new words; the lowest ``seq`` row supplies it."""
    rows = _updates(spark, data_dir).where(F.col("cnt").isNotNull())
    return merges.insert_if_absent(_totals(spark, data_dir), rows, order="seq")


def merge_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delta with a word and a value is added to the stored totals, as given."""
    deltas = _deltas(spark, data_dir).where(F.col("word").isNotNull() & F.col("cnt").isNotNull())
    return merges.merge_add(_totals(spark, data_dir), deltas)


def entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each stored entry has had over the log, with the change sets it held between."""
    return merges.entry_history(_totals(spark, data_dir), _updates(spark, data_dir))


def change_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.change_log_quarantine(_updates(spark, data_dir))


def delta_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.delta_quarantine(_deltas(spark, data_dir)).select(
        "batch_id", "shard", "word", "cnt", "sent_at", "reason")


def repeated_shard_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.repeated_shard_sends(_deltas(spark, data_dir))


def batch_delta_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.batch_delta_totals(_deltas(spark, data_dir))


def entries_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table size, new words and total count after each batch, added in batch order.

    Instead of replaying the batches one by one, each word's first batch and each
    batch's delta sum are grouped aggregates; the growth is then a running sum over
    the (few) batches.
    """
    totals = _totals(spark, data_dir)
    deltas = _deltas(spark, data_dir)
    counted = merges.counted_deltas(deltas)
    first_batch = counted.groupBy("word").agg(F.min("batch_id").alias("batch_id"))
    new_words = (first_batch.join(totals.select("word"), "word", "left_anti")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_new")))
    added = counted.groupBy("batch_id").agg(F.sum("cnt").alias("added"))
    batches = deltas.select("batch_id").distinct()
    n0 = totals.select(F.count(F.lit(1))).scalar()
    c0 = totals.select(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_batch = (batches.join(new_words, "batch_id", "left").join(added, "batch_id", "left")
                 .fillna(0, ["n_new", "added"])
                 .select("batch_id", "n_new",
                         F.sum("n_new").over(upto).alias("new_so_far"),
                         F.sum("added").over(upto).alias("added_so_far")))
    return per_batch.select("batch_id",
                            (n0 + F.col("new_so_far")).cast("bigint").alias("n_entries"),
                            F.col("n_new").cast("bigint").alias("n_new"),
                            (c0 + F.col("added_so_far")).cast("bigint").alias("total_cnt"))


# -- listing and export ------------------------------------------------------------------

def keyed_table_scan(spark: SparkSession, table_root: str) -> DataFrame:
    """Open the keyed table at ``table_root``; a table never written reads as empty."""
    return VersionedTable(spark, table_root).read()


def list_keyed_table(table: DataFrame, out_path: str) -> int:
    """Write ``word  ->  cnt`` lines to ``out_path`` and return the number of entries.

    The entries are counted while they are written, in the same pass.
    """
    written = Observation("listing")
    sinks.listing(table).observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").text(out_path)
    n = int(written.get.get("n") or 0)
    log.info("keyed table holds %d entries", n)
    return n


def keyed_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals as a keyed table, reopen it, write its listing and return the lines."""
    root = new_run_dir(spark, "keyed-listing")
    table = VersionedTable(spark, f"{root}/table")
    table.commit(_totals(spark, data_dir), 0)
    list_keyed_table(table.read(), f"{root}/listing")
    return spark.read.text(f"{root}/listing").withColumnRenamed("value", "entry")


def keyed_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored entry rendered as ``word  ->  cnt`` (column ``entry``), unordered."""
    return sinks.listing(_totals(spark, data_dir))


def keyed_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of entries (distinct words) of the stored table: ``n_entries``."""
    return _totals(spark, data_dir).agg(F.count(F.lit(1)).alias("n_entries"))


def keyed_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals as a keyed table and reopen it."""
    root = new_run_dir(spark, "keyed-scan")
    VersionedTable(spark, root).commit(_totals(spark, data_dir), 0)
    return keyed_table_scan(spark, root)


def export_totals_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals as one byte-ordered ``word<TAB>cnt`` file and parse it back."""
    out = new_run_dir(spark, "export-tsv")
    sinks.single_sorted_file(_totals(spark, data_dir), out)
    numbered = sinks.read_lines_numbered(spark, out)
    return numbered.select("line_index",
                           F.regexp_extract("value", r"^([^\t]*)\t", 1).alias("word"),
                           F.regexp_extract("value", r"\t(.*)$", 1).cast("bigint").alias("cnt"))


# -- versioned jobs on deltas and changes --------------------------------------------------------------

LOAD_FOLD_EVERY = 16  # additive load layers a stored table stacks before a load writes a snapshot


def apply_deltas_versioned(table: VersionedTable, deltas: DataFrame, quarantine_path: str | None = None) -> int:
    """Add the counted deltas of batches not yet in ``table`` and commit a new version.

    Invalid rows go to ``quarantine_path`` with their reason, in one partition per batch
    that a rerun replaces. The version is an
    additive layer holding one row per word of the new batches, so a load writes what
    it adds rather than the whole table. The applied batch ids are recorded with it,
    so a rerun adds nothing. When another writer commits first, the job checks which
    of its batches are still missing and claims the next version. Returns the version.
    """
    shared_dir(table.spark)  # checkpoint() below needs the shared folder
    if quarantine_path:
        merges.delta_quarantine(deltas).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path)
    counted = merges.counted_deltas(deltas)
    per_batch_word = counted.groupBy("batch_id", "word").agg(F.sum("cnt").alias("cnt")).checkpoint()
    batch_ids = [r.batch_id for r in per_batch_word.select("batch_id").distinct().collect()]
    while True:
        base_version = table.latest()
        done = table.applied_inline_ids(base_version) if base_version is not None else set()
        todo = [b for b in batch_ids if b not in done]
        if not todo:
            return base_version if base_version is not None else -1
        delta = (per_batch_word.where(F.col("batch_id").isin(todo))
                 .groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt")))
        try:
            return table.commit(delta, (base_version if base_version is not None else -1) + 1, kind="add",
                                inline_ids=sorted(done | set(todo)), fold_every=LOAD_FOLD_EVERY,
                                meta={"job": "apply_count_deltas", "batches": todo})
        except CommitConflict:
            continue


def apply_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deltas, count one sending per pair, add them to the totals as a new version."""
    root = new_run_dir(spark, "apply-deltas")
    table = VersionedTable(spark, f"{root}/table")
    table.commit(_totals(spark, data_dir), 0)
    deltas = _deltas(spark, data_dir)
    apply_deltas_versioned(table, deltas, quarantine_path=f"{root}/quarantine")
    apply_deltas_versioned(table, deltas)  # a rerun finds every batch applied and adds nothing
    return table.read()


def apply_changes_versioned(table: VersionedTable, updates: DataFrame, quarantine_path: str | None = None) -> int:
    """Apply the change sets of ``updates`` not yet in ``table``, in order, as one new version.

    Invalid rows are skipped and go to ``quarantine_path`` with their reason, in one partition
    per change set that a rerun replaces. The version holds the words that changed and records
    its change sets as applied, so a rerun applies none of them again. A set that arrives after
    later ones were applied is applied on top of them. When another writer commits first, the
    job starts over from that version. Returns the number of change sets applied.
    """
    if quarantine_path:
        merges.change_log_quarantine(updates).repartition("change_set").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("change_set").parquet(quarantine_path)
    while True:
        version = table.latest()
        sets = updates.select(F.col("change_set").alias("id")).distinct()
        pending = sets.join(table.applied_ids(version), "id", "left_anti").cache()
        try:
            n = pending.count()
            if n:
                fresh = updates.join(pending, updates["change_set"] == pending["id"], "left_semi")
                current = table.read(version).join(fresh.select("word").distinct(), "word", "left_semi")
                table.commit(merges.apply_change_log(current, fresh), 0 if version is None else version + 1,
                             kind="upsert", ids=pending, fold_every=LOAD_FOLD_EVERY, meta={"job": "apply_change_log"})
            return n
        except CommitConflict:
            continue
        finally:
            pending.unpersist()


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the key-update log onto the stored totals, each change set once, and set invalid rows aside."""
    root = new_run_dir(spark, "change-log")
    table = VersionedTable(spark, f"{root}/table")
    table.commit(_totals(spark, data_dir), 0)
    applied = apply_changes_versioned(table, _updates(spark, data_dir), quarantine_path=f"{root}/quarantine")
    log.info("applied %d change sets; rows that could not be applied are in %s/quarantine", applied, root)
    return table.read()


def concurrent_delta_loads(spark: SparkSession, data_dir: str, n_jobs: int = 3) -> DataFrame:
    """Several jobs add disjoint sets of batches to one table at the same time.

    Each job commits optimistically; a job that loses the race for a version rebases on
    the winner and retries, so no committed update is lost or applied twice.
    """
    root = new_run_dir(spark, "concurrent-deltas")
    table = VersionedTable(spark, f"{root}/table")
    table.commit(_totals(spark, data_dir), 0)
    deltas = _deltas(spark, data_dir)
    job = F.pmod(F.xxhash64("batch_id"), F.lit(n_jobs))
    errors: list[BaseException] = []

    def run(i: int) -> None:
        try:
            apply_deltas_versioned(VersionedTable(spark, f"{root}/table"), deltas.where(job == i))
        except BaseException as exc:  # surfaced after join
            errors.append(exc)

    threads = [threading.Thread(target=run, args=(i,)) for i in range(n_jobs)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return table.read()


# -- reference SQL (DuckDB dialect) over the same tables, used by the tests ------------------

# Rows of each (batch_id, shard)'s latest sending that are valid, identical rows once.
_COUNTED_DELTAS = r"""
WITH latest AS (SELECT batch_id, shard, max(sent_at) AS sent_at FROM count_deltas GROUP BY batch_id, shard),
counted AS (SELECT DISTINCT d.batch_id, d.shard, d.word, d.cnt, d.sent_at
            FROM count_deltas d JOIN latest l
              ON d.batch_id = l.batch_id AND d.shard = l.shard AND d.sent_at = l.sent_at
            WHERE d.word IS NOT NULL AND d.cnt IS NOT NULL AND d.cnt > 0)
"""

UPSERT_OVERWRITE_SQL = r"""
WITH ch AS (SELECT word, cnt FROM key_updates WHERE cnt IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY word ORDER BY seq DESC, cnt DESC) = 1)
SELECT word, cnt FROM ch
UNION ALL SELECT word, cnt FROM word_totals WHERE word NOT IN (SELECT word FROM ch)
"""

INSERT_IF_ABSENT_SQL = r"""
WITH ch AS (SELECT word, cnt FROM key_updates WHERE cnt IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY word ORDER BY seq, cnt) = 1)
SELECT word, cnt FROM word_totals
UNION ALL SELECT word, cnt FROM ch WHERE word NOT IN (SELECT word FROM word_totals)
"""

MERGE_ADD_SQL = r"""
SELECT word, CAST(coalesce(t.cnt, 0) + coalesce(d.s, 0) AS BIGINT) AS cnt
FROM word_totals t
FULL JOIN (SELECT word, sum(cnt) AS s FROM count_deltas WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY word) d
USING (word)
"""

APPLY_CHANGE_LOG_SQL = r"""
WITH RECURSIVE v AS (
  SELECT word, cnt, lower(trim(op)) AS op,
         row_number() OVER (PARTITION BY word ORDER BY change_set, seq, cnt, lower(trim(op))) AS rn
  FROM key_updates WHERE lower(trim(op)) IN ('put', 'put_if_absent', 'add') AND cnt IS NOT NULL),
words AS (SELECT DISTINCT word FROM v),
s(word, rn, has, val) AS (
  SELECT w.word, 0, t.cnt IS NOT NULL, t.cnt FROM words w LEFT JOIN word_totals t USING (word)
  UNION ALL
  SELECT s.word, s.rn + 1, TRUE,
         CASE v.op WHEN 'put' THEN v.cnt
                   WHEN 'put_if_absent' THEN CASE WHEN s.has THEN s.val ELSE v.cnt END
                   ELSE coalesce(s.val, 0) + v.cnt END
  FROM s JOIN v ON v.word = s.word AND v.rn = s.rn + 1)
SELECT word, CAST(arg_max(val, rn) AS BIGINT) AS cnt FROM s GROUP BY word HAVING arg_max(val, rn) IS NOT NULL
UNION ALL SELECT word, cnt FROM word_totals WHERE word NOT IN (SELECT word FROM words)
"""

ENTRY_HISTORY_SQL = r"""
WITH RECURSIVE v AS (
  SELECT change_set, word, cnt, lower(trim(op)) AS op,
         row_number() OVER (PARTITION BY word ORDER BY change_set, seq, cnt, lower(trim(op))) AS rn
  FROM key_updates WHERE lower(trim(op)) IN ('put', 'put_if_absent', 'add') AND cnt IS NOT NULL),
words AS (SELECT word FROM v UNION SELECT word FROM word_totals),
s(word, rn, change_set, val) AS (
  SELECT w.word, 0, CAST(NULL AS BIGINT), t.cnt FROM words w LEFT JOIN word_totals t USING (word)
  UNION ALL
  SELECT s.word, s.rn + 1, v.change_set,
         CASE v.op WHEN 'put' THEN v.cnt WHEN 'put_if_absent' THEN coalesce(s.val, v.cnt) ELSE coalesce(s.val, 0) + v.cnt END
  FROM s JOIN v ON v.word = s.word AND v.rn = s.rn + 1),
ends AS (SELECT word, change_set, arg_max(val, rn) AS cnt FROM s WHERE val IS NOT NULL GROUP BY word, change_set),
changes AS (SELECT *, lag(cnt) OVER (PARTITION BY word ORDER BY change_set NULLS FIRST) AS before FROM ends)
SELECT word, change_set AS from_change_set,
       lead(change_set) OVER (PARTITION BY word ORDER BY change_set NULLS FIRST) AS to_change_set, CAST(cnt AS BIGINT) AS cnt
FROM changes WHERE before IS NULL OR before <> cnt
"""

CHANGE_LOG_QUARANTINE_SQL = r"""
SELECT change_set, seq, op, word, cnt,
       CASE WHEN lower(trim(op)) NOT IN ('put', 'put_if_absent', 'add') THEN 'unknown_op' ELSE 'null_cnt' END AS reason
FROM key_updates
WHERE lower(trim(op)) NOT IN ('put', 'put_if_absent', 'add') OR cnt IS NULL
"""

DELTA_QUARANTINE_SQL = r"""
SELECT batch_id, shard, word, cnt, sent_at,
       CASE WHEN word IS NULL THEN 'null_word' WHEN cnt IS NULL THEN 'null_cnt' ELSE 'non_positive_cnt' END AS reason
FROM count_deltas WHERE word IS NULL OR cnt IS NULL OR cnt <= 0
"""

REPEATED_SHARD_SENDS_SQL = r"""
WITH d AS (SELECT batch_id, shard, word, cnt, sent_at, count(*) AS n FROM count_deltas GROUP BY ALL)
SELECT batch_id, shard, count(DISTINCT sent_at) AS n_sendings, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM d GROUP BY batch_id, shard
HAVING count(DISTINCT sent_at) > 1 OR sum(n) > count(*)
"""

BATCH_DELTA_TOTALS_SQL = _COUNTED_DELTAS + r"""
SELECT batch_id, word, CAST(sum(cnt) AS BIGINT) AS cnt, count(DISTINCT shard) AS n_shards
FROM counted GROUP BY batch_id, word
"""

APPLY_COUNT_DELTAS_SQL = _COUNTED_DELTAS + r"""
SELECT word, CAST(coalesce(t.cnt, 0) + coalesce(d.s, 0) AS BIGINT) AS cnt
FROM word_totals t FULL JOIN (SELECT word, sum(cnt) AS s FROM counted GROUP BY word) d USING (word)
"""

ENTRIES_AFTER_EACH_BATCH_SQL = _COUNTED_DELTAS + r"""
, batches AS (SELECT DISTINCT batch_id FROM count_deltas),
firsts AS (SELECT word, min(batch_id) AS batch_id FROM counted GROUP BY word),
news AS (SELECT batch_id, count(*) AS n_new FROM firsts WHERE word NOT IN (SELECT word FROM word_totals) GROUP BY batch_id),
added AS (SELECT batch_id, sum(cnt) AS added FROM counted GROUP BY batch_id),
b AS (SELECT batch_id, coalesce(n_new, 0) AS n_new, coalesce(added, 0) AS added
      FROM batches LEFT JOIN news USING (batch_id) LEFT JOIN added USING (batch_id))
SELECT batch_id,
       CAST((SELECT count(*) FROM word_totals) + sum(n_new) OVER (ORDER BY batch_id) AS BIGINT) AS n_entries,
       CAST(n_new AS BIGINT) AS n_new,
       CAST((SELECT coalesce(sum(cnt), 0) FROM word_totals) + sum(added) OVER (ORDER BY batch_id) AS BIGINT) AS total_cnt
FROM b
"""

KEYED_TABLE_LISTING_SQL = r"""
SELECT word || '  ->  ' || CAST(cnt AS VARCHAR) AS entry FROM word_totals
"""

KEYED_TABLE_COUNT_SQL = r"""
SELECT count(*) AS n_entries FROM word_totals
"""

KEYED_TABLE_SCAN_SQL = r"""
SELECT word, cnt FROM word_totals
"""

EXPORT_TOTALS_TSV_SQL = r"""
SELECT row_number() OVER (ORDER BY word) AS line_index, word, cnt FROM word_totals
"""
