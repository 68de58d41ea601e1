"""Streaming jobs over landed feed chunks, change streams and text-file folders.

Each ``start_*`` function declares the streaming plan and starts it; the caller waits
for it (``awaitTermination``) and reads the job's table afterwards. Counts are kept in
the job's versioned table, one additive layer per micro-batch, so a batch writes only
what it counted; Spark's state store (RocksDB-backed when the session enables it) holds
only what must be remembered between batches, such as recently landed lines for
deduplication and per-hour sketches.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.text import normalized_tokens, whitespace_tokens
from wordmill.functions.time import MICROS_PER_HOUR, utc_hour
from wordmill.operators import merges
from wordmill.sources.files import is_hidden, relative_path
from wordmill.sources.store import CommitConflict, VersionedTable
from wordmill.sources.tables import SCHEMAS
from wordmill.streaming.epochs import FIRST_BATCH_VERSION, batch_version, ensure_started, once_per_batch

LINE_KEY = ["feed_file", "line_no"]
ANY_AGE = "36500d"  # files are read however much older they are than the newest one
LATE_ALLOWANCE_MICROS = 2 * MICROS_PER_HOUR
FOLD_EVERY = 32  # layers a stream's table stacks before a batch writes a folded snapshot


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet chunks of table ``name`` landing anywhere under ``folder``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_feed_lines(feed: DataFrame) -> DataFrame:
    """Drop copies of a line (same ``feed_file`` and ``line_no``, landed together) from a feed stream.

    There is no watermark: one would drop every line that lands behind it, copy or not.
    The keys seen stay in the state store, on disk, so a copy is known however late it
    comes and the result doesn't depend on how the input is cut into batches.
    """
    return feed.dropDuplicates(LINE_KEY + ["landed_at"])


def _start(df_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# -- running counts ----------------------------------------------------------------------

def start_running_counts(tokens: DataFrame, key: list[str], table: VersionedTable, checkpoint: str,
                         initial: DataFrame | None = None, available_now: bool = True,
                         report: Callable[[int, int], None] | None = None) -> StreamingQuery:
    """Keep ``cnt`` per ``key`` = starting count (0 if absent) + occurrences in the stream.

    ``tokens`` is a stream with the ``key`` columns; ``initial`` rows become version 0
    of ``table`` on the first run. Counts add up, so each batch commits only its own
    counts as an additive layer: a batch costs what it holds, never a pass over the
    stored totals, and the table itself is the durable state. Every ``FOLD_EVERY``
    batches the layers are folded into a snapshot. After each batch ``report`` is called
    with the tokens counted so far, earlier runs included, and the time in epoch seconds.
    """
    ensure_started(table, initial)

    def counted(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))

    def apply(counts: DataFrame, batch_id: int, previous: int | None) -> None:
        before = table.commit_info(previous)["meta"].get("tokens_so_far", 0) if previous is not None else 0
        total = before + counts.agg(F.sum("cnt")).first()[0]
        table.commit(counts, batch_version(batch_id), kind="add", fold_every=FOLD_EVERY, meta={"tokens_so_far": total})
        if report:
            report(total, int(time.time()))

    return _start(tokens.writeStream.foreachBatch(once_per_batch(table, apply, counted)), checkpoint, available_now)


def start_token_increments(feed: DataFrame, table: VersionedTable, checkpoint: str,
                           initial: DataFrame | None = None, deduplicate: bool = True) -> StreamingQuery:
    """Running whitespace-token counts of a feed stream on top of ``initial`` totals."""
    lines = distinct_feed_lines(feed) if deduplicate else feed
    tokens = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    return start_running_counts(tokens, ["word"], table, checkpoint, initial)


def start_producer_counts(feed: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Running counts per producer and whitespace token over distinct lines."""
    tokens = distinct_feed_lines(feed).select("producer", F.explode(whitespace_tokens("line")).alias("word"))
    return start_running_counts(tokens, ["producer", "word"], table, checkpoint)


def _small_files_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose streams spend few tasks on a batch of small files.

    By default Spark looks up the files of a batch with a task for each, and keeps cached counts
    in as many partitions as any shuffle. The reports of all these tasks to the driver would
    outweigh the text. A stream lists files with the session that opened it, while it runs.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    own.conf.set(listing, min(int(spark.conf.get(listing)), 4 * spark.sparkContext.defaultParallelism))
    own.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
    return own


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files landing anywhere under ``folder``.

    The file source lists the tree, skips names starting with ``_`` or ``.``, reads
    ``.gz`` files decompressed and records every path it has read in its checkpoint,
    so a restart never reads a file twice.
    """
    reader = _small_files_session(spark).readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).where(~is_hidden(relative_path("_metadata.file_path", folder)))


def start_file_word_counts(spark: SparkSession, folder: str, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Running whitespace-token counts of every readable text file landing under ``folder``."""
    tokens = text_folder_stream(spark, folder).select(F.explode(whitespace_tokens("value")).alias("word"))
    return start_running_counts(tokens, ["word"], table, checkpoint)


def live_count(spark: SparkSession, folder: str, table: VersionedTable, initial: DataFrame | None = None,
               report: Callable[[int, int], None] | None = None, watch: bool = False,
               files_per_batch: int = 1000) -> StreamingQuery:
    """Add every token of the text files landing under ``folder`` to the stored totals in ``table``.

    ``initial`` totals are stored on the first run. The job stops once it has read what has
    landed, or with ``watch`` goes on waiting for files. Its checkpoint lies beside the
    table's versions, so a restart, or another run of the same command, never counts a file
    twice. Readers see the totals as of the last finished batch all the while.
    """
    tokens = text_folder_stream(spark, folder, files_per_batch).select(F.explode(whitespace_tokens("value")).alias("word"))
    return start_running_counts(tokens, ["word"], table, f"{table.root}/_live-count", initial, not watch, report)


# -- vocabulary and ingest metrics -------------------------------------------------------

VOCABULARY_SCHEMA = "word STRING, first_landed_at TIMESTAMP"


def start_vocabulary_stream(feed: DataFrame, known: DataFrame, table: VersionedTable,
                            checkpoint: str) -> StreamingQuery:
    """Append each normalized token the first time it appears, unless it is ``known``.

    The state store keeps, per word, its earliest landing time and the timestamps of
    the first and the latest micro-batch that held it (``current_timestamp`` is fixed
    per batch and kept across replays). A word is new in a batch exactly when both are
    that batch's, so no batch has to look at the words emitted before it.
    ``first_landed_at`` is the earliest landing time of a line holding the word.
    """
    ensure_started(table, None)
    known_words = known.select("word").distinct()
    words = (feed.select("landed_at", F.explode(normalized_tokens("line")).alias("word"),
                         F.current_timestamp().alias("batch_at"))
             .groupBy("word").agg(F.min("landed_at").alias("first_landed_at"),
                                  F.min("batch_at").alias("first_batch"),
                                  F.max("batch_at").alias("last_batch")))

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        new = (batch.where(F.col("first_batch") == F.col("last_batch"))
               .select("word", "first_landed_at").join(known_words, "word", "left_anti"))
        table.commit(new, batch_version(batch_id), kind="append", fold_every=FOLD_EVERY)

    writer = words.writeStream.outputMode("update").foreachBatch(once_per_batch(table, apply))
    return _start(writer, checkpoint)


def start_observed_counts(feed: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Running normalized-token counts, with ingest metrics observed beside the flow.

    Each batch observes ``n_lines`` and ``n_tokens`` while its tokens are counted; the
    stream publishes them as the observed metric ``ingest`` of every batch, and each
    commit stores its batch's values with its start and duration, so totals and progress
    survive stops and restarts exactly. A batch may be one file, which one task reads, so its
    lines are dealt out to all cores, where each is normalized once.
    """
    ensure_started(table, None)
    began = {}
    metrics_of_lines = [F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("words")).alias("n_tokens")]
    dealt = feed.select("line").repartition(feed.sparkSession.sparkContext.defaultParallelism)
    published = dealt.select(normalized_tokens("line").alias("words")).observe("ingest", *metrics_of_lines)

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        seen = Observation(f"ingest-{batch_id}")
        counts = (batch.observe(seen, *metrics_of_lines).select(F.explode("words").alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

        def metrics() -> dict:
            got = seen.get
            started, clock = began.pop(batch_id)
            return {"n_lines": int(got.get("n_lines") or 0), "n_tokens": int(got.get("n_tokens") or 0),
                    "started": started, "seconds": time.monotonic() - clock}

        table.commit(counts, batch_version(batch_id), kind="add", meta_after_write=metrics,
                     fold_every=FOLD_EVERY)

    counted = once_per_batch(table, apply)

    def timed(batch: DataFrame, batch_id: int) -> None:
        began[batch_id] = datetime.now(timezone.utc).isoformat(timespec="milliseconds"), time.monotonic()
        counted(batch, batch_id)

    return _start(published.writeStream.foreachBatch(timed), checkpoint)


def ingest_totals(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Lines and normalized tokens ingested over all committed batches: ``n_lines, n_tokens``."""
    lines = tokens = 0
    for v in table.versions():
        meta = table.commit_info(v).get("meta", {})
        lines += meta.get("n_lines", 0)
        tokens += meta.get("n_tokens", 0)
    return spark.createDataFrame([(lines, tokens)], "n_lines BIGINT, n_tokens BIGINT")


def progress_report(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Ingest rate of every micro-batch that ``start_observed_counts`` committed, like a progress ticker.

    ``batch_id, n_rows, n_tokens``, ``seconds`` of wall-clock time from the start of the
    batch until its counts were written, ``tokens_per_second`` and ``started``. It covers
    all runs of the stream, however many batches they had, also while one is running.
    """
    rows = []
    for v in table.versions():
        meta = table.commit_info(v).get("meta", {})
        if "n_tokens" in meta:
            tokens, seconds = meta["n_tokens"], meta.get("seconds")
            rows.append((v - FIRST_BATCH_VERSION, meta["n_lines"], tokens, seconds,
                         tokens / seconds if seconds else None, meta.get("started")))
    return spark.createDataFrame(rows, "batch_id BIGINT, n_rows BIGINT, n_tokens BIGINT, seconds DOUBLE, "
                                       "tokens_per_second DOUBLE, started STRING")


# -- hourly counts with a lateness allowance ------------------------------------------------

HOURLY_SCHEMA = "window_start TIMESTAMP, word STRING, cnt BIGINT"


def _largest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


def written_before(lines: DataFrame) -> DataFrame:
    """Per ``landed_at``: ``g``, its largest ``w``, and ``before``, the largest of earlier landings.

    Landing times are ordered within their hour only; whole hours add one row each.
    """
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    hour = Window.partitionBy("hour").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    landings = lines.groupBy("landed_at").agg(F.max("w").alias("g")).withColumn("hour", utc_hour("landed_at"))
    hours = (landings.groupBy("hour").agg(F.max("g").alias("g"), F.min("landed_at").alias("landed_at"))
             .select("hour", F.max("g").over(earlier).alias("hours_before")))
    within = landings.withColumn("within", F.max("g").over(hour))
    return (within.join(hours, within["hour"].eqNullSafe(hours["hour"]))
            .select("landed_at", "g", F.greatest("within", "hours_before").alias("before")))


def start_hourly_counts(feed: DataFrame, table: VersionedTable, closed: VersionedTable, checkpoint: str,
                        allowance_micros: int = LATE_ALLOWANCE_MICROS) -> StreamingQuery:
    """Count tokens per writing hour, dropping lines more than the allowance behind.

    A line is late when its ``written_at`` is more than the allowance before the largest
    ``written_at`` of lines that landed strictly earlier. Within a batch that maximum is
    a running maximum over the batch's landing times. Each commit carries the last landing
    time with the maximum before it and the maximum overall, so lines that landed together
    are judged alike in whatever batches they come. Counts are committed as additive
    layers; an hour is emitted to ``closed`` once the maximum before the last landing is so
    far past it that neither a later line nor one that landed together with the newest can
    enter it. Only a line that is read after lines of later landings can add to an emitted hour.
    """
    ensure_started(table, None)
    ensure_started(closed, None)
    lines = distinct_feed_lines(feed).where(F.col("written_at").isNotNull())

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        carried = table.commit_info(previous).get("meta", {}) if previous is not None else {}
        prev_max, prev_earlier, prev_landed = (
            carried.get(k) for k in ("max_written_us", "earlier_written_us", "last_landed_us"))
        lines_us = batch.select("landed_at", F.unix_micros("written_at").alias("w"), "line")
        before = written_before(lines_us).cache()
        newest = before.agg(F.max("g").alias("g"), F.max(F.unix_micros("landed_at")).alias("landed"),
                            F.max_by("before", "landed_at").alias("before")).first()
        floor = F.lit(prev_max).cast("bigint")
        if prev_landed is not None:
            floor = F.when(F.unix_micros("landed_at") > prev_landed, floor).otherwise(F.lit(prev_earlier).cast("bigint"))
        floor = F.greatest(F.col("before"), floor)
        kept = lines_us.join(before, "landed_at").where(
            floor.isNull() | (F.col("w") >= floor - F.lit(allowance_micros)))
        hour_start = F.timestamp_micros(F.col("w") - F.pmod("w", F.lit(MICROS_PER_HOUR)))
        counts = (kept.select(hour_start.alias("window_start"), F.explode(whitespace_tokens("line")).alias("word"))
                  .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))).cache()
        new_max = _largest(prev_max, newest["g"])
        if newest["landed"] is None or prev_landed is not None and newest["landed"] < prev_landed:
            landed, earlier = prev_landed, _largest(prev_earlier, newest["g"])
        else:
            landed = newest["landed"]
            earlier = _largest(prev_earlier if landed == prev_landed else prev_max, newest["before"])
        version = batch_version(batch_id)
        if earlier is not None:
            # hours starting at or before a time, compared with a literal so that the scan can skip files
            def over_by(written: int) -> Column:
                return F.col("window_start") <= F.timestamp_micros(F.lit(written - allowance_micros - MICROS_PER_HOUR))

            closing = over_by(earlier)
            if prev_earlier is None:
                done = table.read(previous).unionByName(counts).where(closing)
            else:
                done = (table.read(previous).where(closing & ~over_by(prev_earlier))
                        .unionByName(counts.where(closing)))
            done = done.groupBy("window_start", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
            try:
                closed.commit(done, version, kind="add", fold_every=FOLD_EVERY)
            except CommitConflict:
                pass  # emitted before a restart; the table commit below was still missing
        table.commit(counts, version, kind="add", fold_every=FOLD_EVERY, meta={
            "max_written_us": new_max, "earlier_written_us": earlier, "last_landed_us": landed})
        counts.unpersist()
        before.unpersist()

    writer = lines.writeStream.foreachBatch(once_per_batch(table, apply))
    return _start(writer, checkpoint)


# -- change streams into the stored totals ------------------------------------------------

def start_delta_stream(deltas: DataFrame, table: VersionedTable, quarantine: VersionedTable, checkpoint: str,
                       initial: DataFrame | None = None) -> StreamingQuery:
    """Add shard deltas to the totals, each ``(batch_id, shard)`` once, from its earliest sending.

    Invalid rows go to ``quarantine`` with their reason. Applied pairs are recorded with
    their ``sent_at`` in each commit: a later sending of a pair (a retry) adds nothing,
    while the rest of a sending that is split over several batches still counts. Identical
    rows count once; the rows seen are kept in the state store, without expiry.
    """
    ensure_started(table, initial)
    ensure_started(quarantine, None)
    pair = ["batch_id", "shard"]
    sending_schema = "batch_id BIGINT, shard STRING, sent_at TIMESTAMP"

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        version = batch_version(batch_id)
        try:
            quarantine.commit(merges.delta_quarantine(batch).drop("sent_at"), version, kind="append",
                              fold_every=FOLD_EVERY)
        except CommitConflict:
            pass
        earliest = batch.groupBy(*pair).agg(F.min("sent_at").alias("sent_at"))
        done = table.applied_ids(previous, schema=sending_schema)
        fresh = earliest.join(done, pair, "left_anti").cache()
        rows = (batch.join(fresh.unionByName(done), [*pair, "sent_at"], "left_semi")
                .where(merges.delta_reason().isNull()))
        delta = rows.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        table.commit(delta, version, kind="add", ids=fresh.select(*pair, "sent_at"),
                     fold_every=FOLD_EVERY)
        fresh.unpersist()

    writer = deltas.dropDuplicates().writeStream.foreachBatch(once_per_batch(table, apply))
    return _start(writer, checkpoint)


def start_change_stream(updates: DataFrame, table: VersionedTable, checkpoint: str,
                        initial: DataFrame | None = None) -> StreamingQuery:
    """Apply whole change sets of key updates (put, put_if_absent, add) in arrival order.

    Each batch reads the current values of the words it touches and commits their new
    values as an upsert.
    """
    ensure_started(table, initial)

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        touched = batch.select("word").distinct()
        current = table.read(previous).join(touched, "word", "left_semi")
        table.commit(merges.apply_change_log(current, batch), batch_version(batch_id), kind="upsert",
                     fold_every=FOLD_EVERY)

    writer = updates.writeStream.foreachBatch(once_per_batch(table, apply))
    return _start(writer, checkpoint)


# -- deduplicated copy and distinct-word sketches --------------------------------------------

def start_dedup_feed(feed: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append each ``(feed_file, line_no)`` line once to a Parquet table at ``out_path``.

    The file sink's commit log makes the output exactly-once across restarts.
    """
    writer = (distinct_feed_lines(feed).writeStream.format("parquet").outputMode("append")
              .option("path", out_path))
    return _start(writer, checkpoint)


SKETCH_SCHEMA = "hour TIMESTAMP, sketch BINARY"


def start_hourly_sketches(feed: DataFrame, table: VersionedTable, checkpoint: str, lg_k: int = 16) -> StreamingQuery:
    """Keep one mergeable HLL sketch of normalized words per landing hour.

    The sketches live in the state store; each batch upserts those of the hours it
    touched. Sketch unions are idempotent, so the overall estimate is the union of the
    hourly sketches.
    """
    ensure_started(table, None)
    tokens = feed.select(utc_hour("landed_at").alias("hour"), F.explode(normalized_tokens("line")).alias("word"))
    sketches = tokens.groupBy("hour").agg(F.hll_sketch_agg(F.concat(F.lit("."), "word"), lg_k).alias("sketch"))

    def apply(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        table.commit(batch, batch_version(batch_id), kind="upsert", fold_every=FOLD_EVERY)

    writer = sketches.writeStream.outputMode("update").foreachBatch(once_per_batch(table, apply))
    return _start(writer, checkpoint)


def sketch_estimates(table: VersionedTable) -> DataFrame:
    """Estimated distinct words per hour, plus one row with a null hour for all hours."""
    sketches = table.read()
    hourly = sketches.select("hour", F.hll_sketch_estimate("sketch").cast("double").alias("n_words_estimate"))
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_words_estimate"))
    return hourly.unionByName(overall.select(F.lit(None).cast("timestamp").alias("hour"), "n_words_estimate"))
