"""Byte-level BPE encoding and decoding.

Text is cut before each single space that starts a word; no token crosses such a cut, so
each piece has the same ids wherever it stands. New pieces are split by the token pattern.
A minimal perfect hash over the vocabulary resolves a whole pre-token in one probe; one
that isn't in the vocabulary is merged from its bytes, kept as a linked list, taking the
best pair from a heap. Ids of recent pieces are remembered up to a fixed number.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.workers import worker_copy

#: White space as Unicode defines it, for a pattern that does not depend on a library's own classes.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern that the rank files are made for.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+"
           .replace("SPACE", SPACE))
WORD_START = re.compile(r" (?=[^\s\x1c-\x1f\x85])")
LOOSE_SPACE = re.compile(r" (?=[\s\x1c-\x1f\x85]|\Z)")
REMEMBERED = 900_000
ROWS_AT_ONCE = 256
PRIME = (1 << 61) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank from a file of base64 tokens, one to a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from byte strings to their ids.

    Keys fall into buckets; each bucket has a multiplier that sends its keys to free
    slots, largest buckets first. A bucket of one key stores its slot itself, as a negative
    number. There are as many slots as keys, and a probe compares the key it finds. Python's
    own string hash differs between processes, so each process builds its own table.
    """

    def __init__(self, table: dict[bytes, int]) -> None:
        n = self.size = len(table)
        hashes = {key: hash(key) for key in table}
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for key, h in hashes.items():
            buckets[h % n].append(key)
        self.moves = [0] * n
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        order = sorted((b for b in range(n) if buckets[b]), key=lambda b: -len(buckets[b]))
        free = iter(range(n))
        for b in order:
            keys = buckets[b]
            if len(keys) == 1:
                slot = next(s for s in free if self.slots[s] is None)
                self.moves[b], places = -slot - 1, [slot]
            else:
                move, places = 0, []
                while len(set(places)) < len(keys) or any(self.slots[s] is not None for s in places):
                    move += 1
                    places = [self._slot(hashes[key], move) for key in keys]
                self.moves[b] = move
            for key, slot in zip(keys, places, strict=True):
                self.slots[slot] = (key, table[key])

    def _slot(self, h: int, move: int) -> int:
        return (h ^ move * 0x9E3779B97F4A7C15) % PRIME % self.size

    def get(self, key: bytes) -> int | None:
        """The id of ``key``; None if the table doesn't hold it."""
        h = hash(key)
        move = self.moves[h % self.size]
        found = self.slots[-move - 1 if move < 0 else self._slot(h, move)]
        return found[1] if found and found[0] == key else None


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word's parts after merging neighbours, lowest rank first, leftmost first.

    A part is known by the byte where it starts. A heap entry holds the rank of a pair and
    its start; it is stale once the pair at that start has another rank.
    """
    get, n = ranks.get, len(word)
    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    pair = [get(word[i:i + 2], -1) for i in range(n)]
    pair[-1] = -1
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry >> 32:
            continue
        middle = ends[i]
        end = ends[i] = ends[middle]
        before[end], pair[middle] = i, -1
        pair[i] = rank = get(word[i:ends[end]], -1) if end < n else -1
        if rank >= 0:
            heappush(heap, rank << 32 | i)
        if i:
            left = before[i]
            pair[left] = rank = get(word[left:end], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return ids


class PieceMemory:
    """Ids of whole texts, as 32-bit integers, from the ids of their pieces.

    ``encode`` gives the ids of each of a list of strings. Pieces met before are looked up;
    past ``limit`` pieces the memory starts anew, so it stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = REMEMBERED) -> None:
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            starts = [m.start() for m in WORD_START.finditer(text)]
            first = text[:starts[0]] if starts else text
            words = [text[a + 1:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=False)]
        else:
            first, *words = text.split(" ")
        known = self.known
        if new := list(set(words).difference(known)):
            if len(known) + len(new) > self.limit:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self.encode([" " + w for w in new]), strict=True))
        return b"".join([*self.encode([first]), *map(known.__getitem__, words)])


class BytePairs:
    """Encoder and decoder for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.whole = ranks, PerfectHash(ranks)
        self.split = regex.compile(PATTERN).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ids = PieceMemory(self.encode).ids

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids: list[int] = []
            for token in [piece] if piece[1:].isalpha() and piece[0] == " " else self.split(piece):
                word = token.encode()
                known = self.whole.get(word)
                ids += merged(word, self.ranks) if known is None else (known,)
            yield array("i", ids).tobytes()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _ids_column(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids (array of int) of every row of doc_id and text.

    No special tokens: their strings are ordinary text. Null and empty texts have no ids.
    Other columns are ignored. The vocabulary is broadcast; its size is fixed.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = worker_copy(held, BytePairs)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [pairs.ids(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _ids_column(ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to doc_id and ids."""
    held = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = worker_copy(held, BytePairs)
        for batch in batches:
            texts = [pairs.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def bpe_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = decode_ids(encode_texts(docs, ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
