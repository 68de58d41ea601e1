"""Exact deduplication with streaming state.

Documents pass once as a stream of fingerprints: digest of the normalised text, document
id, length, and the file and row where the full text lies. Keyed state in RocksDB, on the
executors' disks with changelogs in the shared checkpoint, holds one entry per digest and
never expires, so a copy is found however much later it arrives. Texts of equal digest
are then read from their location and compared in full before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.llm.storage import filed, located, stored
from wordmill.session import new_run_dir

#: State on disk; a batch stores what it changed, not a copy of the whole state, and files
#: take only the space they fill, however many partitions the state has.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COMPARED_PER_TASK = 512


def squeezed(text: Column) -> Column:
    """The text without space, tab, LF, VT, FF and CR; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in (" ", "\n", "\t", "\r", "\x0b", "\x0c"):
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, n_chars, digest, file, row of every document."""
    return located(docs, "doc_id", "text").select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        digest(squeezed(F.col("text"))).alias("digest"), "file", "row")


def _best() -> Column:
    """Longest original text first, then smallest id (null last), then location."""
    return F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "file", "row"))


def start_copy_state(prints: DataFrame, groups_dir: str, checkpoint: str) -> StreamingQuery:
    """Take the stream ``prints`` into the state and write every changed digest group.

    Started again with the same folders it goes on from the state it left, so later loads
    are matched with everything seen before. A repeated micro-batch overwrites its own
    output.
    """
    spark = prints.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        groups = prints.groupBy("digest").agg(_best().alias("keep"), F.count("*").alias("group_size"))
        return (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .foreachBatch(lambda batch, epoch: batch.write.mode("overwrite").parquet(f"{groups_dir}/epoch={epoch}"))
                .start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def copy_groups(spark: SparkSession, groups_dir: str) -> DataFrame:
    """digest, keep, group_size as of the last micro-batch that touched the digest."""
    keep = "struct<shortness bigint, unnamed boolean, doc_id bigint, file string, row bigint>"
    changes = spark.read.schema(f"digest string, keep {keep}, group_size long, epoch long").parquet(groups_dir)
    latest = F.max_by(F.struct("keep", "group_size"), "epoch").alias("latest")
    return changes.groupBy("digest").agg(latest).select("digest", "latest.keep", "latest.group_size")


def _unequal(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents whose text differs from the kept text of equal digest, in groups of their own.

    Only texts of digests seen more than once are compared. The copies of one text are
    spread over as many keys as their number needs, and the kept text goes to each.
    """
    repeated = stored(groups.where("group_size > 1").select(
        "digest", F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row"),
        F.ceil(F.col("group_size") / COMPARED_PER_TASK).cast("int").alias("shares")), "repeated-digests")
    texts = located(docs, "doc_id", "text").select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), "file", "row",
        squeezed(F.col("text")).alias("content"), digest(squeezed(F.col("text"))).alias("digest"))
    few = repeated.select(F.xxhash64("digest").alias("key"))
    texts = texts.join(few, F.xxhash64(texts.digest) == few.key, "left_semi").join(repeated, "digest")
    is_kept = (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    texts = stored(texts.withColumn("is_kept", is_kept), "repeated-texts")
    kept = texts.where("is_kept").select(
        "digest", F.col("content").alias("kept_content"), F.explode(F.expr("sequence(0, shares - 1)")).alias("share"))
    others = texts.where("not is_kept").withColumn(
        "share", F.pmod(F.xxhash64("file", "row"), F.col("shares")).cast("int"))
    odd = stored(others.join(kept, ["digest", "share"]).where("content != kept_content")
                 .select("digest", "content", "doc_id", "n_chars", "file", "row"), "unequal-texts")
    own = odd.groupBy("digest", "content").agg(_best().alias("own_keep"), F.count("*").alias("own_size"))
    return odd.join(own, ["digest", "content"]).select("digest", "file", "row", "own_keep", "own_size")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, digest, file, row, keep_id (doc_id of the row that stays), group_size
    and kept. Equal are texts that match after white space is deleted; a null text equals
    an empty one. The longest original stays, then the smallest doc_id (a null id last);
    of identical rows the first one stored stays. An empty table gives no rows.
    """
    spark, docs = docs.sparkSession, filed(docs)
    prints = stored(fingerprints(docs, digest), "fingerprints")
    state = new_run_dir(spark, "copy-state")
    stream = spark.readStream.schema(prints.schema).parquet(prints.inputFiles()[0].rpartition("/")[0])
    start_copy_state(stream, f"{state}/groups", f"{state}/checkpoint").awaitTermination()
    groups = stored(copy_groups(spark, f"{state}/groups"), "copy-groups")

    odd = _unequal(docs, groups, digest)
    lost = odd.groupBy("digest").agg(F.count("*").alias("lost"))
    groups = groups.join(lost, "digest", "left").withColumn(
        "group_size", F.col("group_size") - F.coalesce("lost", F.lit(0)))
    rows = prints.join(groups, "digest").join(odd.drop("digest"), ["file", "row"], "left")
    keep = F.coalesce("own_keep", "keep")
    return rows.select(
        "doc_id", "digest", "file", "row", keep["doc_id"].alias("keep_id"),
        F.coalesce("own_size", "group_size").alias("group_size"),
        ((keep["file"] == F.col("file")) & (keep["row"] == F.col("row"))).alias("kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``exact_copies`` doesn't keep; all columns stay."""
    docs = filed(docs)
    copies = exact_copies(docs).where("not kept").select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    return located(docs, *docs.columns, file="_file", row="_row").join(
        stored(copies, "copies"), ["_file", "_row"], "left_anti").select(docs.columns)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    copies = exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
