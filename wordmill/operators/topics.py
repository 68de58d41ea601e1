"""Topics of documents, learned from their word counts by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import normalized_words
from wordmill.session import new_run_dir

#: Topics are made of at most this many words, those in most documents, so that the model has a bounded size.
VOCABULARY = 1 << 16
#: A word that more than this share of the documents hold says nothing about a topic.
COMMON = 0.5
TOPIC_WORDS = 10

RESULT = "doc_id BIGINT, topic INT, share DOUBLE, words ARRAY<STRING>"


def document_topics(documents: DataFrame, topics: int, passes: int = 20, seed: int = 7) -> DataFrame:
    """Each document's share in each topic: ``doc_id, topic, share, words``.

    ``documents`` holds ``doc_id, text``. A document has one row per topic, numbered from 0, and
    its shares add up to 1; ``words`` are the topic's heaviest words, heaviest first. Topics are
    learned from normalized words that two documents or more hold, but not more than half of all.
    A document without such words has no rows; rows that repeat a document are scored alike.

    Texts are normalized once; their words stay on the executors' disks until they are counted.
    The counts are stored and read by every pass. A pass learns from a random fifth of the
    documents; what it sends to the driver is one matrix of topics by vocabulary, however many
    documents there are.
    """
    spark = documents.sparkSession
    words = documents.select("doc_id", F.concat_ws(" ", normalized_words("text")).alias("words"))
    words.persist(StorageLevel.DISK_ONLY)
    tokens = words.where("words != ''").select("doc_id", F.split("words", " ").alias("tokens"))
    holding = tokens.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").count()
    telling = holding.where((F.col("count") >= 2) & (F.col("count") <= COMMON * tokens.count()))
    vocabulary = [r["word"] for r in telling.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()]
    if not vocabulary:
        words.unpersist()
        return spark.createDataFrame([], RESULT)

    path = new_run_dir(spark, "word-counts")
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="features")
    counter.transform(tokens).select("doc_id", "features").write.parquet(path)
    words.unpersist()
    counts = spark.read.parquet(path)
    model = LDA(k=topics, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=0.2, learningOffset=10.0).fit(counts)
    heaviest = [(r["topic"], [vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(TOPIC_WORDS).collect()]

    shares = model.transform(counts).select("doc_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    named = spark.createDataFrame(heaviest, "topic INT, words ARRAY<STRING>")
    return (shares.where("share > 0")  # all are 0 without a word of the vocabulary
            .join(F.broadcast(named), "topic")  # one row per topic
            .select("doc_id", "topic", "share", "words"))
