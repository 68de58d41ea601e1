"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage and survives lost executors: whoever reads it later reads
files, not blocks that only one executor held.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Spark knows the size of a written table before it plans a join, so a small one is sent to
    the tasks that hold the other side, whose rows stay where they are.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filed(df: DataFrame) -> DataFrame:
    """``df`` itself if its rows come straight from files, else a stored copy."""
    try:
        df.select("_metadata.row_index")
        return df
    except AnalysisException:
        return stored(df, "filed")


def located(df: DataFrame, *columns: str, file: str = "file", row: str = "row") -> DataFrame:
    """``columns`` of a filed table plus where each row lies, so that repeated rows differ."""
    return df.select(*columns, F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
