"""Folds and bounded samples by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, from its doc_id; null ids fall into fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def sampled_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows of each label: those whose id has the smallest hash.

    Spark keeps ``size`` rows per label and task before anything moves.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
