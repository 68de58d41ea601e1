"""Language identification by prediction by partial matching.

For each language a byte context tree of up to three bytes holds how often each byte
followed. A byte that never followed its context there costs an escape and is then looked
for under the next shorter context. The statistics are frozen after training, and the
language whose tree gives the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.sampling import fold, sampled_per_class
from wordmill.llm.storage import stored

#: Training uses at most so many documents of each language.
SAMPLE = 600
ORDER = 3
BLOCK = 1 << 20
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def text_bytes(text: str) -> np.ndarray:
    """Lower-case bytes of the text after as many line feeds as a context has bytes."""
    return np.frombuffer(b"\n" * ORDER + text.lower().encode(), np.uint8)


def grams(codes: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one number."""
    wide = codes.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


@dataclass(frozen=True)
class ContextTrees:
    """Context trees of all languages, merged into tables.

    ``children[d]`` gives the node of a string of d + 1 bytes from the node of its first
    d bytes and its last byte, 0 if no language has it. ``cost[d]`` is the code length in
    bits of the last byte of a node's string after the others, and ``escape[d]`` the cost
    of leaving the node's string as a context, for each language.
    """

    languages: tuple[str, ...]
    children: tuple[np.ndarray, ...]
    cost: tuple[np.ndarray, ...]
    escape: tuple[np.ndarray, ...]

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of the bytes after the first ORDER, for each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(codes) - ORDER, BLOCK):
            total += self._bits(codes[start:start + BLOCK + ORDER])
        return total

    def _bits(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        at = np.arange(ORDER, len(codes))  # bytes still to be coded
        for depth in range(ORDER, -1, -1):
            context = np.zeros(len(at), np.int32)
            for place in range(depth):
                context = self.children[place][context * 256 + codes[at - depth + place]]
            node = self.children[depth][context * 256 + codes[at]]
            total += self.cost[depth][node].sum(0, dtype=np.float64)
            missed = node == 0
            at = at[missed]
            if not len(at):
                break
            total += self.escape[depth][context[missed]].sum(0, dtype=np.float64)
        return total


def build_trees(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> ContextTrees:
    """Trees from counts of ``gram`` by place of the language in ``languages``."""
    size = len(languages)
    children, costs, escapes = [], [], []
    shorter, shorter_cost = np.zeros(1, np.int64), np.full((1, size), 8.0)
    for depth in range(ORDER + 1):
        strings, where = np.unique(gram & (256 ** (depth + 1) - 1), return_inverse=True)
        parent = np.searchsorted(shorter, strings >> 8)
        seen = np.zeros((len(strings), size))
        np.add.at(seen, (where, language), count)
        total, kinds = np.zeros((len(shorter), size)), np.zeros((len(shorter), size))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        weight = np.maximum(total + kinds, 1)
        leave = -np.log2(np.where(total > 0, kinds / weight, 1))
        fallback = shorter_cost[np.searchsorted(shorter, strings & (256 ** depth - 1))]
        cost = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / weight[parent]), leave[parent] + fallback)

        root = int(depth > 0)  # node 0 stands for the empty string, below it for strings unknown
        table = np.zeros((len(shorter) + root) * 256, np.int32)
        table[(parent + root) * 256 + (strings & 255)] = np.arange(1, len(strings) + 1)
        children.append(table)
        costs.append(np.vstack([np.zeros(size), cost]).astype(np.float32))
        # what no language has seen after the empty string costs a plain byte
        escapes.append((np.vstack([np.zeros(size), leave]) if depth else leave + 8).astype(np.float32))
        shorter, shorter_cost = strings, cost
    return ContextTrees(tuple(languages), tuple(children), tuple(costs), tuple(escapes))


def train_languages(docs: DataFrame) -> ContextTrees:
    """Learn from doc_id, text and lang; rows with a null among them are left out.

    At most SAMPLE documents of each language take part, each with its whole text. Bytes
    are counted where the documents lie; only the counts, bounded by the sample, move.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    chosen = stored(sampled_per_class(known.select("doc_id", "lang"), "lang", SAMPLE), "language-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes = [np.concatenate([np.full(ORDER, 10, np.uint8), text_bytes(t)]) for t in texts]
                found, times = np.unique(np.concatenate([grams(c) for c in codes]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "n": times.astype(np.int64)})

    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    place = rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    return build_trees(languages, place, rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def predicted_language(text: Column, trees: ContextTrees) -> Column:
    """Struct of lang and score, the posterior of that language under equal priors.

    ``und`` and 0 if the text is null or has no letter, or if no language was learned.
    """
    held = SparkSession.getActiveSession().sparkContext.broadcast(trees)

    def predict(text: str | None) -> tuple[str, float]:
        if not text or not held.value.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        bits = held.value.bits(text_bytes(text))
        best = int(bits.argmin())
        return held.value.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())

    @F.pandas_udf("lang string, score double")
    def predictions(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([predict(t) for t in batch], columns=["lang", "score"])

    return predictions(text)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by trees that never saw the held-out quarter of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predicted_language(F.col("text"), train_languages(docs.where(fold(4) != 2)))
    rows = docs.select("doc_id", (fold(4) == 2).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
