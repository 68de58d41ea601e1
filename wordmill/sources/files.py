"""Landed text files: the folder reader's rules, applied to files held as rows.

A landed file is a row ``(path, body)`` with the raw bytes, the same shape Spark's
``binaryFile`` source produces. The rules follow Hadoop's text input, which is what a
folder of text files is read with:

* a file is hidden, and skipped, when any folder or file name in its path starts with
  ``_`` or ``.`` (markers such as ``_SUCCESS``, ``.crc`` files, ``_temporary/`` trees);
* a name ending ``.gz`` holds gzip-compressed text;
* one leading UTF-8 byte-order mark is dropped;
* lines end at LF, CR or CRLF, and a final terminator starts no further line.

Only gunzip has no built-in Spark function. It runs as an Arrow-batched pandas UDF that
receives bytes for ``.gz`` rows only; every other row passes a null and stays JVM-side.
``read_text_folder`` reads a real folder tree with Spark's own text source, which applies
the same rules.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A path is hidden when a folder or file name in it starts with '_' or '.'.
HIDDEN_PATH_PATTERN = r"(^|/)[_.]"
BOM = "\ufeff"  # UTF-8 byte-order mark, as a character


@F.pandas_udf(T.BinaryType())
def gunzip(body: pd.Series) -> pd.Series:
    """Decompress gzip bodies; nulls pass through."""
    return body.map(lambda b: None if b is None else gzip.decompress(b))


def is_hidden(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(HIDDEN_PATH_PATTERN)


def is_compressed(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".gz")


def raw_text(path: str = "path", body: str = "body") -> Column:
    """The file's text after decompression, with any byte-order mark still in place.

    Hidden files may be half written, so they are not decompressed.

    Bytes are reinterpreted as UTF-8 without validation, as the text reader does.
    """
    data = F.coalesce(gunzip(F.when(is_compressed(path) & ~is_hidden(path), F.col(body))), F.col(body))
    return data.cast("string")


def strip_bom(text: Column) -> Column:
    """Drop one leading UTF-8 byte-order mark."""
    return F.regexp_replace(text, "^\ufeff", "")


def split_lines(text: str | Column) -> Column:
    """array<string> of the lines of ``text``; empty for empty text.

    CRLF and lone CR are first turned into LF, so the split uses a single character.
    A terminator at the very end does not start another line.
    """
    t = F.col(text) if isinstance(text, str) else text
    unified = F.regexp_replace(t, "\r\n?", "\n")
    parts = F.split(unified, "\n")
    return (F.when(unified == "", F.array().cast("array<string>"))
            .when(unified.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def readable_files(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Non-hidden files with their decoded ``text``; the ``body`` column is replaced."""
    return (files.where(~is_hidden(path))
            .withColumn("text", strip_bom(raw_text(path, body)))
            .drop(body))


def file_lines(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """One row per line of every readable file: all other columns, ``line_no`` (1-based), ``line``."""
    readable = readable_files(files, path, body)
    keep = [c for c in readable.columns if c != "text"]
    return readable.select(*keep, F.posexplode(split_lines("text")).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no") + 1)


def relative_path(file_path: str, folder: str) -> Column:
    """Location below ``folder`` of the file that the URI in column ``file_path`` names."""
    base = folder.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    base = base.lstrip("/")
    # percent-decode the URI, keeping a literal '+' as it is
    uri = F.url_decode(F.regexp_replace(F.col(file_path), r"\+", "%2B"))
    return F.regexp_extract(uri, r"^.*?\Q" + base + r"\E/(.*)$", 1)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every readable file under ``folder`` as ``(path, line)`` rows.

    Spark's text source lists the tree recursively, skips hidden names, decompresses by
    extension, drops a leading byte-order mark and ends lines at LF, CR or CRLF. ``path``
    is the file's location relative to ``folder``.
    """
    root = spark.read.format("text").option("recursiveFileLookup", "true").load(folder)
    lines = root.select(relative_path("_metadata.file_path", folder).alias("path"), F.col("value").alias("line"))
    return lines.where(~is_hidden("path"))


def read_binary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files under ``folder`` as rows ``(path, landed_at, body)``, path relative to ``folder``.

    Uses Spark's ``binaryFile`` source, which lists the tree, skips hidden names and
    keeps the raw bytes, so ``readable_files`` and ``file_lines`` apply to the rows.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select(relative_path("path", folder).alias("path"), F.col("modificationTime").alias("landed_at"),
                      F.col("content").alias("body"))
