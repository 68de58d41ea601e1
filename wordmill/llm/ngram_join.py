"""Exact Jaccard self-join of documents on word n-grams.

Two similar documents have one of their rarest n-grams in common, so documents meet under
those: as many of each document as its size asks for. Where they meet, short sketches of their
sets rule out pairs that differ in too many n-grams. The rest falls into small groups, and in
each the document by n-gram incidence matrix is multiplied with its transpose, in blocks of
columns, until what is left can't lift any pair to the bound that its sizes set.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.components import components
from wordmill.llm.storage import stored
from wordmill.llm.words import mixed, word_hashes

#: Documents multiplied by a task at once are at most two shares of this many.
SHARE = 512
COLUMNS = 4096
#: Slots that count how many documents hold an n-gram, and the parts they are added up in.
SLOTS, PARTS = 1 << 22, 64


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of words; of all words together if there are fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i:len(words) - size + 1 + i] + np.uint64(size))
    return np.unique(total)


def prefix_size(n: int, percent: int) -> int:
    """How many of its ``n`` n-grams a set can lack in a similar one, and one more."""
    return n + percent * -n // 100 + 1


def rarest(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, of which any similar set has one among its own rarest.

    All sets order n-grams alike: by how many documents their slot has, then by hash. The
    numbers returned hold both.
    """
    if not len(grams):
        return grams
    size = prefix_size(len(grams), percent)
    order = counts[grams & np.uint64(len(counts) - 1)].astype(np.uint64) << np.uint64(47) | grams >> np.uint64(17)
    return np.partition(order, size - 1)[:size]


def ngram_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall on each slot of hashes, up to 65,535.

    All documents count. The table has SLOTS entries however many n-grams there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(slots, ngram_set(text.as_py(), n) & np.uint64(SLOTS - 1), 1)
        parts = [zlib.compress(part.astype(np.uint32).tobytes(), 1) for part in np.split(slots, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(zlib.decompress(c.as_py()), np.uint32).astype(np.int64) for b in batches for c in b.column("counts"))
        top = np.minimum(total, 65535).astype(np.uint16).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([top], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.uint16) if rows else np.zeros(1, np.uint16)


def sketch(grams: np.ndarray, percent: int) -> bytes:
    """For each slot of hashes whether an odd number of the set's n-grams fall on it, as bits.

    An n-gram that one of two sets lacks changes one bit, so sketches never differ in more bits
    than their sets in n-grams. There are at least four times as many slots as similar sets may
    differ in n-grams, so sketches of unrelated sets differ in more.
    """
    slots = max(64, 1 << (4 * len(grams) * (100 - percent) // percent).bit_length())
    odd = np.bincount((grams >> np.uint64(20) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: tuple[int, int, bytes], b: tuple[int, int, bytes], percent: int) -> bool:
    """Whether sizes and sketches of two sets (id, size, sketch) leave room for similarity."""
    (_, n, x), (_, m, y) = (a, b) if len(a[2]) <= len(b[2]) else (b, a)
    if 100 * min(n, m) < percent * max(n, m):
        return False
    bits, size = int.from_bytes(y, "little"), 8 * len(y)
    while size > 8 * len(x):  # the shorter sketch has half the slots
        size //= 2
        bits = bits >> size ^ bits & (1 << size) - 1
    return (bits ^ int.from_bytes(x, "little")).bit_count() <= n + m - 2 * -(-percent * (n + m) // (100 + percent))


def possible_links(sets: list[tuple[int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of ids that tie together all sets that may be similar, fewer than there are sets."""
    while sets:
        reached = [sets.pop()]
        while reached and sets:
            one, far = reached.pop(), []
            for other in sets:
                if may_be_similar(one, other, percent):
                    yield one[0], other[0]
                    reached.append(other)
                else:
                    far.append(other)
            sets = far


def _summaries(n: int, percent: int, counts: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                keys.append(rarest(grams, counts.value, percent).view(np.int64))
                sketches.append(sketch(grams, percent))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists,
                 pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "digest", "rarest", "sketch"])

    return summarize


def _meetings(grams: DataFrame) -> DataFrame:
    """``meeting, id`` for rows of gram and id: one meeting for all n-grams that the same ids have.

    A meeting is named by a hash of its ids. Should two get one name, their ids meet as well.
    """
    ids = F.bit_xor(F.xxhash64("id")).over(Window.partitionBy("gram"))
    return grams.select(ids.alias("meeting"), "id").distinct()


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links between ids that tie together all pairs that may be similar.

    ``sets`` has id, n, rarest and sketch. N-grams under which the same sets meet, as near copies
    do under most of theirs, are one meeting, so a sketch moves once for all of them. Where many
    sets meet, as in a large group of near copies, links leave as a forest.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        links = (pair for _, met in groupby(rows, lambda row: row[0]) for pair in possible_links([row[1:] for row in met], percent))
        while some := list(islice(links, 1 << 16)):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()) for ids in zip(*some)], ["a", "b"])

    # a smaller set is similar to none but equal ones
    grams = sets.where((100 - percent) * F.col("n") >= percent).select("id", "n", F.explode("rarest").alias("gram"))
    by_size = Window.partitionBy("gram").orderBy("n")
    near = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    return (_meetings(grams.withColumn("near", near).where("near"))
            .join(sets.select("id", "n", "sketch"), "id").select("meeting", "id", "n", "sketch")
            .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(link, "a long, b long"))


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``percent`` of their union in common, each with itself too."""
    grams, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[where] > 1                       # an n-gram of one set adds to no overlap
    column = np.cumsum(times > 1) - 1
    owner, column = owner[shared], column[where[shared]]
    total = sizes[:, None] + sizes[None, :]
    needed = -(-percent * total // (100 + percent))  # smallest overlap that makes a link
    overlap = np.zeros(total.shape, np.float32)
    left = np.bincount(owner, minlength=len(sets))   # n-grams of each set in the blocks to come
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
        left = left - np.bincount(owner[a:b], minlength=len(sets))
        if not np.triu(overlap + np.minimum(left[:, None], left[None, :]) >= needed, 1).any():
            break
    return (overlap >= needed) | np.eye(len(sets), dtype=bool)


def _multiplied(n: int, percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links among the documents of one group, or between two shares of it, as a forest."""
    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        linked = overlaps([ngram_set(text, n) for text in rows["text"]], percent)
        root, before = ids, None
        while before is None or (root != before).any():
            before = root
            root = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
        return pd.DataFrame({"doc_id": ids, "root": root})[root != ids]

    return multiply


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of doc_id and text.

    Two documents are linked when the distinct n-grams of words that both have are at
    least ``percent`` of those that either has; the component is named by its smallest id.
    A document of fewer words is one n-gram. Null, empty and blank texts have none and are
    linked with nothing, nor is a row without an id. Other columns are ignored.

    Documents of equal sets are joined by digest, and one stands for all. A group of
    candidates is cut into shares that are multiplied two by two; links leave a task as a
    forest, so neither memory nor output grows with the number of pairs.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(ngram_counts(docs, n))
    schema = "doc_id long, n_shingles long, digest binary, rarest array<long>, sketch binary"
    rows = stored(docs.mapInArrow(_summaries(n, percent, counts), schema), "ngram-sets")
    first = F.min_by(F.struct(F.col("n_shingles").alias("n"), "rarest", "sketch"), "doc_id").alias("first")
    sets = rows.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sets = stored(sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"), first), "distinct-sets")
    groups = stored(components(_candidates(sets.select(F.col("first_id").alias("id"), "first.*"), percent)), "ngram-groups")

    shares = groups.groupBy("component").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    others = F.explode(F.expr("sequence(0, shares - 1)")).alias("other")
    members = groups.join(shares, "component").select(
        F.col("id").alias("doc_id"), "component", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int").alias("share"), "shares")
    texts = docs.join(members, "doc_id").select("*", others).withColumns(
        {"low": F.least("share", "other"), "high": F.greatest("share", "other")})
    links = texts.groupBy("component", "low", "high").applyInPandas(_multiplied(n, percent), "doc_id long, root long")

    names = components(links)
    named = sets.select("digest", "first_id").join(names, F.col("first_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def ngram_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
