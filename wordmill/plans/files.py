"""Jobs over landed text files (``text_files`` rows of path and raw bytes).

Files are decoded with the folder reader's rules (see ``wordmill.sources.files``).
Whitespace tokens never span a line end, so counts tokenize a file's whole text at
once; jobs that need lines (normalized tokens, line counts) split it first.
"""

from __future__ import annotations

import logging
import math
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import normalized_tokens, token_count, whitespace_tokens
from wordmill.functions.time import utc_day
from wordmill.operators import counting, merges, sinks
from wordmill.session import new_run_dir, shared_dir
from wordmill.sources.files import (
    BOM, file_lines, is_compressed, is_hidden, raw_text, read_text_folder, readable_files,
    relative_path, split_lines, strip_bom,
)
from wordmill.sources.store import CommitConflict, VersionedTable
from wordmill.sources.tables import read_table, spread

log = logging.getLogger(__name__)

VOCABULARY_SEED = [("test", 1993)]  # the seed row every vocabulary starts with
CONTENT_DATE_PATTERN = r"(\d{4})/(\d{2})/(\d{2})/[^/]+$"  # <yyyy>/<mm>/<dd>/<file name>


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_files"))


def _file_tokens(files: DataFrame, keep: list[str]) -> DataFrame:
    return readable_files(files).select(*keep, F.explode(whitespace_tokens("text")).alias("word"))


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every readable landed file: ``path, line``."""
    return file_lines(_files(spark, data_dir)).select("path", "line")


def file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file word counts, deltas for later merges: ``file_id, word, cnt``."""
    return counting.count_tokens(_file_tokens(_files(spark, data_dir), ["file_id"]), by=["file_id"])


def landed_word_count(files: DataFrame) -> DataFrame:
    """Whitespace-token counts over all readable files: ``word, cnt``."""
    return counting.count_tokens(_file_tokens(files, []))


def word_count_by_source_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind of source folder: ``kind, word, cnt``.

    Counts are taken per source folder first, so the join with the folder table meets
    one row per (folder, word) rather than one per token.
    """
    per_source = counting.count_tokens(_file_tokens(_files(spark, data_dir), ["source_id"]),
                                       by=["source_id"])
    kinds = read_table(spark, data_dir, "source_dirs").select("source_id", "kind")
    return (per_source.join(kinds, "source_id", "left")
            .groupBy("kind", "word").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def file_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file: whether it was read or skipped and why, lines and tokens."""
    files = _files(spark, data_dir)
    hidden = is_hidden("path")
    raw = F.when(~hidden, raw_text("path", "body"))
    staged = files.select("file_id", "path", hidden.alias("hidden"),
                          is_compressed("path").alias("compressed"), raw.alias("raw"))
    text = strip_bom(F.col("raw"))
    status = (F.when(F.col("hidden"), "skipped_hidden").when(text == "", "empty").otherwise("read"))
    read = status == "read"
    return staged.select(
        "file_id", "path", status.alias("status"), "compressed",
        F.coalesce(~F.col("hidden") & F.startswith(F.col("raw"), F.lit(BOM)), F.lit(False)).alias("had_bom"),
        F.when(read, F.size(split_lines(text))).otherwise(0).cast("bigint").alias("n_lines"),
        F.when(read, token_count(text)).otherwise(0).cast("bigint").alias("n_tokens"))


def duplicate_file_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of readable files with equal line sequences: ``first_file_id, n_files, file_ids``.

    Files are grouped by a SHA-256 of their lines joined with LF (line-end style and
    byte-order mark do not matter); only digests cross the network for that. Files of
    groups with two or more members are then compared in full with the group's first
    file, so a group holds only files truly equal to it.
    """
    readable = readable_files(_files(spark, data_dir))
    lines = split_lines("text")
    content = (readable.where(F.size(lines) > 0)
               .select("file_id", F.concat_ws("\n", lines).alias("content")))
    digests = content.select("file_id", F.sha2("content", 256).alias("digest"),
                             F.length("content").alias("n_chars"))
    groups = (digests.groupBy("digest", "n_chars")
              .agg(F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2))
    candidates = digests.join(groups, ["digest", "n_chars"]).select("file_id", "first_file_id")
    involved = content.join(candidates.select("file_id"), "file_id", "left_semi")
    firsts = involved.select(F.col("file_id").alias("first_file_id"), F.col("content").alias("first_content"))
    members = (candidates.join(involved, "file_id").join(firsts, "first_file_id")
               .where(F.col("content") == F.col("first_content")))
    return (members.groupBy("first_file_id")
            .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("file_id")).alias("file_ids"))
            .where(F.col("n_files") >= 2))


def content_day() -> Column:
    """The date that a file's path ends with, before its name."""
    return F.make_date(*(F.regexp_extract("path", CONTENT_DATE_PATTERN, i).try_cast("int") for i in (1, 2, 3)))


def content_date_counts(files: DataFrame) -> DataFrame:
    """Counts per content date taken from the path: ``day, word, cnt``."""
    toks = _file_tokens(files.withColumn("day", content_day()), ["day"])
    return counting.count_tokens(toks, by=["day"])


def write_counts_by_day(counts: DataFrame, path: str) -> None:
    """Add counts to a table partitioned by ``day``; only days present in ``counts`` are rewritten.

    A day that is stored already keeps its counts and gets the new ones on top, so files
    that land late add to their own day.

    The ``rebalance`` hint lets adaptive execution size the writer tasks from the data:
    a day holding most of the rows is split over several tasks, and small days are
    combined, so neither one huge task nor a flood of tiny files comes out.
    """
    spark = counts.sparkSession
    shared_dir(spark)  # checkpoint() below needs the shared folder
    try:
        stored = spark.read.schema(counts.schema).parquet(path).select(counts.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = counts.limit(0)
    days = counts.select(F.col("day").alias("new_day")).distinct()
    stored = stored.join(days, F.col("day").eqNullSafe(F.col("new_day")), "left_semi")
    counts = (counts.unionByName(stored).groupBy("day", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
              .checkpoint())  # the days read are replaced below
    (counts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def counts_by_content_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per content date, write the days that received files, read the result back."""
    out = new_run_dir(spark, "content-date")
    write_counts_by_day(content_date_counts(_files(spark, data_dir)), out)
    return spark.read.schema("word STRING, cnt BIGINT, day DATE").parquet(out).select("day", "word", "cnt")


def word_count_to_files(spark: SparkSession, input_dir: str, output_dir: str, n_files: int = 10) -> None:
    """Count the tokens of every readable file under ``input_dir`` into ``output_dir``.

    Writes at most ``n_files`` files of ``word<TAB>cnt`` lines, each word in one file,
    ascending by bytes within a file; fails without writing if ``output_dir`` exists.
    """
    lines = read_text_folder(spark, input_dir)
    sinks.partitioned_sorted_output(counting.word_count(lines), output_dir, n_files)


# -- jobs on a stored table -------------------------------------------------------------

LOAD_FOLD_EVERY = 16  # additive load layers a stored table stacks before a load writes a snapshot


def add_file_counts(table: VersionedTable, files: DataFrame, file_ids: DataFrame | None = None) -> int:
    """Add the word counts of ``files`` to the stored table as its next version.

    The version is an additive layer of this load's counts, so a load writes what it
    adds, and readers see the latest complete version (empty if none) plus nothing
    half-written. ``file_ids`` are recorded as applied. If another writer claims the
    version first, the same layer is committed as the following one.
    """
    shared_dir(table.spark)  # checkpoint() below needs the shared folder
    counts = landed_word_count(files).checkpoint()
    while True:
        base_version = table.latest()
        try:
            return table.commit(counts, (base_version if base_version is not None else -1) + 1, kind="add",
                                ids=file_ids, fold_every=LOAD_FOLD_EVERY, meta={"job": "add_file_counts"})
        except CommitConflict:
            continue


def incremental_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the totals, add one load of text files, and read the next table version."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'incremental')}/table")
    table.commit(read_table(spark, data_dir, "word_totals"), 0)
    add_file_counts(table, _files(spark, data_dir))
    return table.read()


def load_files_in_order(table: VersionedTable, files: DataFrame, max_files: int | None = None) -> int:
    """Load up to ``max_files`` files not loaded yet, oldest landing first; commit one version.

    The loaded ``file_id`` values are committed together with the table, so a stopped
    load resumes exactly where the last committed version ends. If another loader commits
    first, the files still missing are chosen and counted again, so none is added twice.
    Returns how many files this run loaded.
    """
    shared_dir(table.spark)  # checkpoint() below needs the shared folder
    while True:
        base_version = table.latest()
        ids = _pending_ids(table, base_version, files, max_files)
        n = ids.count()
        if not n:
            return 0
        counts = landed_word_count(files.join(ids, "file_id", "left_semi"))
        try:
            table.commit(counts, (base_version if base_version is not None else -1) + 1, kind="add",
                         ids=ids.toDF("id"), fold_every=LOAD_FOLD_EVERY, meta={"job": "load_files_in_order"})
            return n
        except CommitConflict:
            continue


def _pending_ids(table: VersionedTable, version: int | None, files: DataFrame, max_files: int | None) -> DataFrame:
    """``file_id`` of the oldest files that ``version`` doesn't hold yet."""
    done = table.applied_ids(-1 if version is None else version).withColumnRenamed("id", "file_id")
    pending = files.select("file_id", "landed_at").join(done, "file_id", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("landed_at", "file_id").limit(max_files)
    return pending.select("file_id").checkpoint()


def resumable_file_load(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Load all files into the stored totals over several runs, then read the final table."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'resumable')}/table")
    table.commit(read_table(spark, data_dir, "word_totals"), 0)
    files = _files(spark, data_dir)
    per_run = max(1, math.ceil(files.count() / runs))
    while load_files_in_order(table, files, per_run):
        pass
    return table.read()


def add_text_folder(table: VersionedTable, folder: str) -> int:
    """Add the words of every text file under ``folder`` that ``table`` doesn't hold yet; returns how many.

    Files may be of any size: Spark reads a large one in splits, by several tasks, and a line
    that a split cuts belongs whole to the task where it starts. So no task holds a file, only
    a line has to fit one; gzip files can't be split and are read by one task each. The names
    read are committed with the counts. A run that finds nothing new changes nothing.
    """
    spark = table.spark
    shared_dir(spark)  # checkpoint() below needs the shared folder
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = listed.select("path", relative_path("path", folder).alias("name")).where(~is_hidden("name"))
    while True:
        version = table.latest()
        done = table.applied_ids(-1 if version is None else version, schema="name STRING")
        new = listed.join(done, "name", "left_anti").checkpoint()
        # the reader takes names as patterns, so what a pattern would expand is escaped
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]) for r in new.select("path").collect()]
        if not paths:
            return 0
        counts = counting.word_count(spark.read.text(paths), "value")
        try:
            table.commit(counts, (version if version is not None else -1) + 1, kind="add", ids=new.select("name"),
                         fold_every=LOAD_FOLD_EVERY, meta={"job": "add_text_folder"})
            return len(paths)
        except CommitConflict:
            continue


def withdraw_files(table: VersionedTable, files: DataFrame) -> int:
    """Take the words of ``files`` back out of a table that ``load_files_in_order`` filled; returns how many files.

    Only files that were loaded and not withdrawn before are taken out, so a repeated
    withdrawal changes nothing, and a later load leaves them out. Their counts are committed
    as a layer of negative values; a word that nothing else holds is gone. Earlier versions
    still show the counts with the files.
    """
    shared_dir(table.spark)  # checkpoint() below needs the shared folder
    while True:
        version = table.latest()
        if version is None:
            return 0
        loaded = table.applied_ids(version, job="load_files_in_order")
        present = loaded.join(table.applied_ids(version, job="withdraw_files"), "id", "left_anti")
        ids = files.select(F.col("file_id").alias("id")).join(present, "id", "left_semi").distinct().checkpoint()
        n = ids.count()
        if not n:
            return 0
        counts = landed_word_count(files.join(ids.withColumnRenamed("id", "file_id"), "file_id", "left_semi"))
        try:
            table.commit(counts.select("word", (-F.col("cnt")).alias("cnt")), version + 1, kind="add", ids=ids,
                         fold_every=LOAD_FOLD_EVERY, meta={"job": "withdraw_files"})
            return n
        except CommitConflict:
            continue


def source_withdrawal(spark: SparkSession, data_dir: str, kind: str = "mail") -> DataFrame:
    """Load all files into the stored totals, then withdraw those from source folders of one kind."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'withdrawal')}/table")
    table.commit(read_table(spark, data_dir, "word_totals"), 0)
    files = _files(spark, data_dir)
    load_files_in_order(table, files)
    sources = read_table(spark, data_dir, "source_dirs").where(F.col("kind") == kind).select("source_id")
    withdraw_files(table, files.join(sources, "source_id", "left_semi"))
    return table.read()


DAY_COUNTS_SCHEMA = "day DATE, word STRING, cnt BIGINT"


def add_day_counts(table: VersionedTable, files: DataFrame) -> DataFrame:
    """Add ``files`` to the counts per content date in ``table``, and return every count that this changed.

    ``table`` has the key day and word and DAY_COUNTS_SCHEMA. The new counts are a layer of
    their own: days without new files stay as they are, and the version before keeps its
    counts. Returns ``day, word, cnt_before, cnt_after``, for those who have read that version.
    """
    shared_dir(table.spark)  # checkpoint() below needs the shared folder
    counts = content_date_counts(files).checkpoint()
    while True:
        version = table.latest()
        try:
            table.commit(counts, (version if version is not None else -1) + 1, kind="add",
                         fold_every=LOAD_FOLD_EVERY, meta={"job": "add_day_counts"})
            break
        except CommitConflict:
            continue
    before = table.read(version) if version is not None else table.empty()
    both = (before.select("day", "word", F.col("cnt").alias("old"), F.lit(0).alias("new"))
            .unionByName(counts.select("day", "word", F.lit(0).alias("old"), F.col("cnt").alias("new"))))
    return (both.groupBy("day", "word").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).where("new > 0")
            .select("day", "word", F.col("old").alias("cnt_before"), (F.col("old") + F.col("new")).alias("cnt_after")))


def late_file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the day counts of the files that came in time, add the late ones, and list what they change."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'day-counts')}/table", ["day", "word"], DAY_COUNTS_SCHEMA)
    files = _files(spark, data_dir)
    late = F.coalesce(utc_day("landed_at") > content_day(), F.lit(False))
    add_day_counts(table, files.where(~late))
    return add_day_counts(table, files.where(late))


def build_vocabulary(table: VersionedTable, lines: DataFrame, seed: list[tuple[str, int]] | None = None,
                     col: str = "line") -> Observation:
    """Put ``seed`` rows, then add every normalized token not yet stored with value 1.

    Stored values win over incoming tokens, so the seed survives and a rerun changes
    nothing. The number of tokens ingested is observed while the tokens flow, and
    returned as an ``Observation`` holding ``n_tokens``.
    """
    spark = lines.sparkSession
    version = table.latest()
    current = table.read(version) if version is not None else table.empty()
    if seed:
        current = merges.upsert_overwrite(current, spark.createDataFrame(seed, "word STRING, cnt BIGINT"))
    ingested = Observation("vocabulary_ingest")
    tokens = (lines.select(F.explode(normalized_tokens(col)).alias("word"))
              .observe(ingested, F.count(F.lit(1)).alias("n_tokens")))
    words = tokens.groupBy("word").agg(F.lit(1).cast("bigint").alias("cnt"))
    table.commit(merges.insert_if_absent(current, words), (version if version is not None else -1) + 1,
                 meta={"job": "vocabulary_build"})
    log.info("vocabulary ingested %s tokens", ingested.get.get("n_tokens"))
    return ingested


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the readable files' normalized tokens, seeded with ``test`` -> 1993."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'vocabulary')}/table")
    build_vocabulary(table, file_lines(_files(spark, data_dir)), seed=VOCABULARY_SEED)
    return table.read()
