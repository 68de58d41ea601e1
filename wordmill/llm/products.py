"""Exact search for the vectors with the largest inner products.

The distances of every vector to a set of pivots are computed beforehand. For a query and a
candidate, the difference of their distances to a pivot is a lower bound of the distance
between them; the largest over all pivots counts. With the lengths of both vectors it gives an
upper bound of their inner product. A query takes candidates in the order of their bounds and
stops as soon as no bound reaches the scores it has.

Queries and candidates are cut into blocks, and each block of the one meets each of the other,
so a task holds one of each however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.storage import stored

PIVOTS = 32
#: Vectors that pivots are chosen from.
SAMPLE = 2048
#: Distinct vectors in a block.
BLOCK = 8192
#: Squared lengths from here on leave products that double precision can't hold exactly.
LARGEST = float(1 << 52)


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors of the sample that are far apart: each the farthest from those before it."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T, 0))


def best_of_block(query: np.ndarray, to_pivots: np.ndarray, vectors: np.ndarray, table: np.ndarray, lengths: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` largest products with ``query``, ties to the first place.

    ``table`` holds a row of distances for each pivot, ``lengths`` the squared length of each vector.
    """
    square = query @ query
    apart = np.abs(table - to_pivots[:, None]).max(0)
    bounds = (square + lengths - apart ** 2) / 2 + 1e-9 * (square + lengths)  # rounding must not lower a bound
    order = np.argsort(-bounds, kind="stable")
    places, scores, done, step = order[:0], bounds[:0], 0, 4 * k
    while done < len(order) and (len(places) < k or bounds[order[done]] >= scores[-1]):
        part = order[done:done + step]
        few = 4 * len(part) < len(vectors)  # else one product with all is faster than picking rows
        places, scores = np.append(places, part), np.append(scores, vectors[part] @ query if few else (vectors @ query)[part])
        if len(scores) > k:
            high = scores >= np.partition(scores, -k)[-k]
            places, scores = places[high], scores[high]
        first = np.lexsort((places, -scores))[:k]
        places, scores, done, step = places[first], scores[first], done + step, 4 * step
    return places, scores


def _search(k: int):
    """The ``k`` largest products of each query of a block with the vectors of another."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "id": [], "score": []}, dtype="int64")
        vectors, table, ids = np.stack(held["vector"]), np.stack(held["distances"], axis=1), held["id"].to_numpy()
        lengths = (vectors ** 2).sum(1)
        found = [best_of_block(*query, vectors, table, lengths, k) for query in zip(asked["vector"], asked["distances"], strict=True)]
        places, scores = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame({"query": np.repeat(asked["id"].to_numpy(), [len(at) for at, _ in found]), "id": ids[places],
                             "score": scores.astype("int64")})

    return search


def _measured(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add the distances to the pivots; to zero for lengths of vectors that have no pivots."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                found = distances(np.stack(part["vector"]), pivots.get(size, np.zeros((1, size))))
                yield part.assign(distances=list(found))

    return rows.mapInPandas(measure, "id long, size int, vector array<double>, distances array<double>")


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each query with the largest score, ties to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _products(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """query, id and score of the ``k`` vectors held (id, size, vector) with the largest products for each asked."""
    sample = held.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("size", "vector").toPandas()
    pivots = {size: choose_pivots(np.stack(part["vector"]), PIVOTS) for size, part in sample.groupby("size") if size}
    own, others = {}, {"asked": "held", "held": "asked"}
    tables = {"asked": stored(_measured(asked, pivots), "asked-vectors"), "held": stored(_measured(held, pivots), "pivot-table")}
    for side, table in tables.items():
        own[side] = F.lit(max(1, -(-table.count() // BLOCK))).cast("long")
    met = [table.select(F.lit(side == "asked").alias("asks"), "*", F.pmod(F.xxhash64("id"), own[side]).alias(side),
                        F.explode(F.sequence(F.lit(0).cast("long"), own[others[side]] - 1)).alias(others[side]))
           for side, table in tables.items()]
    blocks = met[0].unionByName(met[1]).groupBy("size", "asked", "held")
    return _ranked(blocks.applyInPandas(_search(k), "query long, id long, score long"), k)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of every query with the other vectors.

    ``vectors`` has vec_id and embedding, an array of whole numbers; other columns are ignored.
    ``is_query`` is a condition on vec_id. Equal scores rank by vec_id; with fewer than ``k``
    other vectors a query gets them all. Vectors of unlike length don't meet. Rows without an
    id, vectors that are null or hold a null, and those too long for exact products
    (LARGEST) take no part. Rows that repeat an id count once, with the smallest vector.

    Equal vectors are searched for, and compared, as one. Only the first k + 1 ids of each can
    be in a result, so a vector that many rows share costs no more than another.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").cast("array<double>").alias("vector"))
    rows = stored(rows.where(whole).where(square < LARGEST).withColumn("size", F.size("vector")), "vectors")

    first = Window.partitionBy("vector").orderBy("vec_id")
    held = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy("size", "vector").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    held = stored(held.withColumn("id", F.get("ids", F.lit(0))), "distinct-vectors")
    queries = rows.where(is_query)
    asked = stored(queries.groupBy("size", "vector").agg(F.min("vec_id").alias("id")), "distinct-queries")

    columns = ["id", "size", "vector"]
    best = _products(asked.select(columns), held.select(columns), k + 1).join(held.select("id", "ids"), "id")
    best = _ranked(best.select("query", "score", F.explode("ids").alias("id")), k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))).alias("best"))
    named = queries.select("vec_id", "vector").join(asked.select("vector", F.col("id").alias("query")), "vector").join(lists, "query")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("vec_id")), 1, k)
    return named.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.less")).alias("score"))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest products, components counted in 64ths."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return largest_products(vectors.select("vec_id", F.when(sound, steps).alias("embedding")), F.col("vec_id") % 20 == 0)
