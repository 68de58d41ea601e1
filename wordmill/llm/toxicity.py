"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings. Besides a weight, each term has a vector; the dot
product of two terms' vectors is what they add when they occur together, so an insult next
to a mention of a group can score higher than the two apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.sampling import fold, sampled_per_class
from wordmill.llm.storage import stored
from wordmill.llm.words import word_hashes

PREFIXES = (4, 5)
#: Training uses at most so many labelled documents of each class.
SAMPLE = 3000
TELLING_TERMS = 1536
FREQUENT_TERMS = 256
LEAST_DOCS = 4
#: Standard errors by which a telling term's share of toxic and other documents must differ.
CLEAR_GAP = 4.0
FACTORS = 4
STEPS = 300
SHRINK = 1e-3
TOXIC_FROM = 0.7
SEED = 7


@dataclass(frozen=True)
class FactorizationMachine:
    """terms: sorted hashes; bias, weights and factors as fitted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Probability of the toxic class for the terms at these places."""
        v = self.factors[present]
        pairs = 0.5 * float((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum() + pairs, -30, 30))))


def document_terms(text: str | None) -> np.ndarray:
    """Distinct hashed terms of a text."""
    return np.unique(word_hashes(text or "", PREFIXES))


def present_terms(known: np.ndarray) -> Callable[[str | None], np.ndarray]:
    """A function that gives the places in ``known``, sorted, of the terms of a text."""
    mask = np.zeros(1 << 20, bool)
    mask[known & np.uint64(mask.size - 1)] = True

    def places(text: str | None) -> np.ndarray:
        found = word_hashes(text or "", PREFIXES)
        found = found[mask[found & np.uint64(mask.size - 1)]]
        at = np.searchsorted(known, found)
        at[at == len(known)] = 0
        return np.unique(at[known[at] == found]) if len(known) else at

    return places


def fit(present: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray) -> FactorizationMachine:
    """Fit by full-batch Adam on the log loss, both classes weighing the same."""
    n, k = len(terms), FACTORS
    x = np.zeros((len(present), n), np.float32)
    for row, at in enumerate(present):
        x[row, at] = 1
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum())).astype(np.float32)
    rng = np.random.default_rng(SEED)
    params = [np.zeros(1, np.float32), np.zeros(n, np.float32), rng.normal(0, 0.01, (n, k)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        bias, w, v = params
        sums = x @ v
        logit = bias + x @ w + 0.5 * ((sums ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * share
        back = x.T @ error
        slopes = [error.sum(keepdims=True), back + SHRINK * w,
                  x.T @ (error[:, None] * sums) - back[:, None] * v + SHRINK * v]
        for p, m, s, g in zip(params, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(params[0][0]), params[1], params[2])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic 0 or 1).

    At most SAMPLE documents per class take part. Ids without a label, null ids and null
    labels are left out; an id labelled both ways counts as toxic. The terms kept are those
    that differ most between the classes and the most frequent ones. Without any labelled
    document every score is 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = stored(sampled_per_class(known, "toxic", SAMPLE), "toxicity-sample")
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: document_terms(t).view(np.int64)), "array<long>")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-texts")

    split = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = max(1, split.get(1, 0)), max(1, split.get(0, 0))
    counts = (sample.select("toxic", F.explode(terms("text")).alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where(F.col("bad") + F.col("good") >= LEAST_DOCS))
    gap = F.col("bad") / bad - F.col("good") / good
    share = (F.col("bad") + F.col("good")) / (bad + good)
    telling = gap * gap / (share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    counts = stored(counts, "toxicity-terms")
    best = [counts.where(telling >= CLEAR_GAP ** 2).orderBy(telling.desc(), "term").limit(TELLING_TERMS),
            counts.orderBy((F.col("bad") + F.col("good")).desc(), "term").limit(FREQUENT_TERMS)]
    kept = best[0].union(best[1]).select("term").toPandas()["term"].to_numpy(np.int64)
    kept = np.unique(kept.view(np.uint64))

    @F.pandas_udf("array<int>")
    def places(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = present_terms(kept)
        for batch in texts:
            yield batch.map(lambda t: find(t).astype(np.int32))

    rows = sample.select("doc_id", "toxic", places("text").alias("at")).orderBy("doc_id").toPandas()
    return fit([np.asarray(at, np.int64) for at in rows["at"]], rows["toxic"].to_numpy(np.float32), kept)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a whole text is toxic; null and empty texts get that of no terms."""
    held = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = present_terms(held.value.terms)
        for batch in texts:
            yield pd.Series([held.value.score(find(t)) for t in batch], dtype="float64")

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model that never saw the held-out third of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(3) != 1))
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
