"""A word index over landed text files: which lines of which files hold a word.

The index is a Parquet table in folders by a hash of the word, sorted by word within each
file. A lookup reads the one folder its word can be in, and there only the row groups whose
range of words takes it in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import normalize, normalized_tokens
from wordmill.session import new_run_dir
from wordmill.sources.files import file_lines
from wordmill.sources.tables import read_table, spread

BUCKETS = 64
INDEX_SCHEMA = "word STRING, file_id BIGINT, line_nos ARRAY<BIGINT>, bucket INT"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def index_words(files: DataFrame) -> DataFrame:
    """``word, file_id, line_nos`` for every normalized word of every readable file, lines ascending."""
    words = F.array_remove(F.array_distinct(normalized_tokens("line")), "")
    lines = file_lines(files).select(F.explode(words).alias("word"), "file_id", F.col("line_no").cast("bigint").alias("line_no"))
    return lines.groupBy("word", "file_id").agg(F.array_sort(F.collect_list("line_no")).alias("line_nos"))


def write_index(files: DataFrame, path: str) -> None:
    """Write the index of ``files`` to ``path``; fail if it exists. A folder with much in it is written by several tasks."""
    rows = index_words(files).withColumn("bucket", _bucket(F.col("word"))).hint("rebalance", "bucket")
    rows.sortWithinPartitions("bucket", "word", "file_id").write.mode("errorifexists").partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path).select("word", "file_id", "line_nos")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``file_id, line_nos`` of the files that hold ``word``, whatever its case and apostrophes."""
    key, bucket = spark.range(1).select(normalize(F.lit(word)).alias("key")).select("key", _bucket(F.col("key"))).first()
    rows = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return rows.where((F.col("bucket") == bucket) & (F.col("word") == key)).select("file_id", "line_nos")


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all landed text files and read the index back."""
    path = new_run_dir(spark, "word-index")
    write_index(spread(read_table(spark, data_dir, "text_files")), path)
    return read_index(spark, path)
