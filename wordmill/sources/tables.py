"""Reading the service's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder. The
schemas are fixed here so that a reader never infers types and streams can be declared
over the same shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "source_dirs": "source_id BIGINT, name STRING, kind STRING, owner STRING, created_at TIMESTAMP",
    "text_files": "file_id BIGINT, source_id BIGINT, path STRING, landed_at TIMESTAMP, body BINARY",
    "line_feed": ("feed_file STRING, line_no BIGINT, producer STRING, line STRING, "
                  "written_at TIMESTAMP, landed_at TIMESTAMP"),
    "word_totals": "word STRING, cnt BIGINT",
    "count_deltas": "batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, sent_at TIMESTAMP",
    "key_updates": ("change_set BIGINT, seq BIGINT, op STRING, word STRING, cnt BIGINT, "
                    "written_at TIMESTAMP"),
    "vocab_seeds": "word STRING, cnt BIGINT, note STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; known tables are read with their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its scan yields fewer splits than there are cores.

    A Parquet file written as one row group is read by one task, which would then do
    all the tokenizing alone. A round-robin exchange of the raw rows fixes that. Inputs
    that already have at least one split per core, as any large input does, are
    returned unchanged, so the extra exchange never happens at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
