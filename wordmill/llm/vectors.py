"""Near-duplicate vectors by spherical-cap filters.

Filter directions come from random product codes: the space is turned at random and cut
into blocks, and every combination of one codeword per block is a direction. A vector
belongs to the filters inside its cap, the directions closest to it, which are decoded
from the blocks without going through all combinations. Vectors that share a filter are
compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.components import components
from wordmill.llm.storage import stored

#: Vectors of one filter compared by a task at once are at most two shares of this many.
SHARE = 1024


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes of ``words`` codewords in each of two blocks.

    ``cap`` is the number of directions of a code that a vector's cap takes in. With these
    values two vectors at a cosine of 0.93 share a filter with a probability above 0.99.
    """

    codes: int = 2
    words: int = 1024
    cap: int = 10
    seed: int = 11

    def filters(self, unit: np.ndarray) -> np.ndarray:
        """Filter numbers of each row of unit vectors."""
        size = unit.shape[1]
        found = []
        for code in range(self.codes):
            rng = np.random.default_rng((self.seed, code, size))
            turned = unit @ np.linalg.qr(rng.normal(size=(size, size)))[0]
            sums, numbers = np.zeros((len(unit), 1)), np.zeros((len(unit), 1), np.int64)
            for block in np.array_split(turned, 2, axis=1):
                words = rng.normal(size=(block.shape[1], self.words))
                scores = block @ (words / np.maximum(np.linalg.norm(words, axis=0), 1e-12))
                best = np.argpartition(-scores, min(self.cap, self.words) - 1, axis=1)[:, :self.cap]
                # the best sums are made of the best parts
                sums = (sums[:, :, None] + np.take_along_axis(scores, best, 1)[:, None, :]).reshape(len(unit), -1)
                numbers = (numbers[:, :, None] * self.words + best[:, None, :]).reshape(len(unit), -1)
                kept = np.argsort(-sums, axis=1, kind="stable")[:, :self.cap]
                sums, numbers = np.take_along_axis(sums, kept, 1), np.take_along_axis(numbers, kept, 1)
            found.append(numbers + code * self.words ** 2)
        return np.concatenate(found, axis=1)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_filters(caps: CapFilters):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].map(len)):
                yield rows.assign(filters=list(caps.filters(unit_rows(rows["embedding"]))))

    return assign


def _linked(threshold: float):
    """Compare the vectors of one filter, or two shares of them."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        here, low, high = key[2], key[3], key[4]
        ids, unit, share = rows["vec_id"].to_numpy(), unit_rows(rows["embedding"]), rows["share"].to_numpy()
        close = unit @ unit.T >= threshold
        np.fill_diagonal(close, False)
        if low != high:
            close &= share[:, None] != share[None, :]
        if not close.any():
            return pd.DataFrame({"vec_id": ids[:0], "n_links": ids[:0], "root": ids[:0]})
        root, before = ids, None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(close, root[None, :], np.iinfo(np.int64).max).min(1))
        # a pair counts under the smallest filter that both have
        codes, place, times = np.unique(np.stack(rows["filters"].to_numpy()), return_inverse=True, return_counts=True)
        has = np.zeros((len(rows), len(codes)), np.float32)
        has[np.arange(len(rows))[:, None], place.reshape(len(rows), -1)] = 1
        has = has[:, (codes < here) & (times > 1)]
        counted = close & (has @ has.T == 0)
        kept = close.any(1)
        return pd.DataFrame({"vec_id": ids, "n_links": counted.sum(1), "root": root})[kept]

    return compare


def near_vectors(vectors: DataFrame, threshold: float, caps: CapFilters = CapFilters()) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vec_id of vec_id, embedding and label.

    Two vectors are linked if their labels and lengths are equal and their cosine is at
    least ``threshold``. Without a label, or when null, empty, zero, or with a null or
    non-finite component, a vector is linked with nothing. Rows that repeat an id count as
    one vector, the smallest by label and components. Other columns are ignored.

    A filter that many vectors share is cut into shares that are compared two by two, so a
    task never holds more than two of them.
    """
    rows = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select(
        "vec_id", "v.label", F.col("v.embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
                        & F.exists("embedding", lambda x: x != 0))
    schema = "vec_id long, label int, embedding array<double>, filters array<long>"
    placed = usable.mapInPandas(_with_filters(caps), schema)
    places = placed.select("*", F.size("embedding").alias("size"), F.explode("filters").alias("filter"))

    held = ["label", "size", "filter"]
    shares = places.groupBy(held).agg(F.count("*").alias("n")).where("n > 1").select(
        *held, F.ceil(F.col("n") / SHARE).cast("int").alias("shares"))
    places = places.join(shares, held).withColumn("share", F.pmod(F.xxhash64("vec_id"), F.col("shares")).cast("int"))
    others = F.explode(F.expr("sequence(0, shares - 1)")).alias("other")
    places = places.select("vec_id", "embedding", "filters", "share", *held, others).withColumns(
        {"low": F.least("share", "other"), "high": F.greatest("share", "other")})
    found = places.groupBy(*held, "low", "high").applyInPandas(_linked(threshold), "vec_id long, n_links long, root long")
    return _summed(rows.select("vec_id"), found)


def _summed(ids: DataFrame, found: DataFrame) -> DataFrame:
    found = stored(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select("vec_id", "root")).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return ids.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of equal label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93)
