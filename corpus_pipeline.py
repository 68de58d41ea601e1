"""A corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, exact copies go, of each group of near copies one document stays,
secrets are masked, and what is left is tokenized and packed. Every stage takes the
documents its predecessor kept and is written as Parquet, so a stage that fails is
repeated from stored files.

    python corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.exact_dedup import without_copies
from wordmill.llm.ngram_join import similar_documents
from wordmill.llm.packing import pack_documents, vocabulary_file
from wordmill.llm.sampling import fold
from wordmill.llm.secret_spans import masked, secret_spans
from wordmill.llm.storage import stored
from wordmill.llm.toxicity import TOXIC_FROM, toxicity, train_toxicity
from wordmill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below TOXIC_FROM; a third of the labels stays unseen for tests."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(3) != 1)
    return docs.where(toxicity(F.col("text"), train_toxicity(docs, labels)) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the longest original with the smallest id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by four fifths of its five-word shingles."""
    copies = similar_documents(docs, n=5, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; ``n_chars`` follows."""
    found = secret_spans(docs)
    text = masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in pieces that fill training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.countDistinct("doc_id").alias("documents")).show()
