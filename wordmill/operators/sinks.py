"""Text sinks: tab-separated results, sorted file layouts and keyed-table listings.

Output is written with the text writer, never CSV: keys are written raw, so a token
holding a quote or an empty key keeps its exact bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTING_SEPARATOR = "  ->  "  # between key and value in a keyed-table listing


def tsv_line(word: str = "word", cnt: str = "cnt") -> Column:
    return F.concat_ws("\t", F.col(word), F.col(cnt).cast("string"))


def tsv_sink(df: DataFrame, path: str) -> None:
    """Write ``word<TAB>cnt`` lines, no header or quoting; fail if ``path`` exists."""
    df.select(tsv_line().alias("value")).write.mode("errorifexists").text(path)


def partitioned_sorted_output(df: DataFrame, path: str, n: int = 10) -> None:
    """Write at most ``n`` files; each word in exactly one, ascending by bytes within a file.

    The hash exchange moves only distinct words (the input is already aggregated).
    """
    laid_out = df.repartition(n, "word").sortWithinPartitions("word")
    tsv_sink(laid_out, path)


def single_sorted_file(df: DataFrame, path: str) -> None:
    """Write one totally ordered ``word<TAB>cnt`` file; fail if ``path`` exists.

    Ranges of words are sorted and written in parallel, then joined as bytes.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop
    fs = hadoop.fs.Path(path).getFileSystem(conf)
    if fs.exists(hadoop.fs.Path(path)):
        raise FileExistsError(f"{path} already exists")
    ranges = hadoop.fs.Path(f"{path}/_ranges-{uuid.uuid4().hex}")
    df.orderBy("word").select(tsv_line().alias("value")).write.option("compression", "none").text(ranges.toString())
    joined = hadoop.fs.Path(ranges, "joined")
    out = fs.create(joined, False)
    try:
        for part in sorted((f.getPath() for f in fs.listStatus(ranges)), key=lambda p: p.getName()):
            if part.getName().startswith("part-"):
                rows = fs.open(part)
                try:
                    hadoop.io.IOUtils.copyBytes(rows, out, 1 << 20, False)
                finally:
                    rows.close()
    finally:
        out.close()
    if not fs.rename(joined, hadoop.fs.Path(f"{path}/part-00000.txt")):
        raise OSError(f"could not publish the file in {path}")
    fs.delete(ranges, True)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>cnt`` lines back, splitting at the first tab."""
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", r"^([^\t]*)\t", 1).alias("word"),
                        F.regexp_extract("value", r"\t(.*)$", 1).cast("bigint").alias("cnt"))


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file with their 1-based position, as ``line_index, value``.

    Splits of the file may be read in any order, so positions come from each split's
    byte offset: split sizes and offsets form a small table, and each row adds its
    place within its split. No sort of the lines is needed.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_m"))
    splits = raw.groupBy("_start").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select("_start", "_m0", (F.sum("_n").over(Window.orderBy("_start")) - F.col("_n")).alias("_off"))
    return (raw.join(F.broadcast(offsets), "_start")
            .select((F.col("_off") + F.col("_m") - F.col("_m0") + 1).alias("line_index"), "value"))


def listing(table: DataFrame) -> DataFrame:
    """Each entry as ``word  ->  cnt`` in column ``entry``."""
    return table.select(F.concat(F.col("word"), F.lit(LISTING_SEPARATOR),
                                 F.col("cnt").cast("string")).alias("entry"))
